"""Linear models, fitted by MLlib and handed back as column expressions.

They are fitted from sums over all examples, without sampling, so the same examples give the same
model however they are partitioned. As an expression, a model is applied inside generated code.
"""

from collections.abc import Callable, Mapping

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, exp, lit

# Just enough shrinkage to settle features that are constant or that repeat each other.
_RIDGE_PENALTY = 1e-3

Features = Mapping[str, Column]


def fit_linear_regression(
    examples: DataFrame, features: Features, label: Column
) -> Column:
    """The least-squares prediction of ``label``. A null feature counts as 0; no examples give 0."""
    return _fit_linear_model(
        GeneralizedLinearRegression(regParam=_RIDGE_PENALTY),
        examples,
        features,
        label,
        lambda score: score,
    )


def fit_logistic_regression(
    examples: DataFrame, features: Features, label: Column
) -> Column:
    """The probability that ``label`` is true, by logistic regression; no examples give one half."""
    learner = LogisticRegression(regParam=_RIDGE_PENALTY, family="binomial")
    return _fit_linear_model(
        learner, examples, features, label, lambda score: 1 / (1 + exp(-score))
    )


def _fit_linear_model(
    learner: Estimator,
    examples: DataFrame,
    features: Features,
    label: Column,
    link: Callable[[Column], Column],
) -> Column:
    values = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features.values()
    ]
    vectors = examples.select(
        array_to_vector(array(*values)), label.cast("double")
    ).toDF("features", "label")
    lowest, highest = vectors.agg(F.min("label"), F.max("label")).first()
    if lowest == highest:
        # There is nothing to learn from no examples, or from ones that all agree.
        return link(lit(0.0)) if lowest is None else lit(lowest)
    model = learner.fit(vectors)
    terms = (
        value * float(weight)
        for value, weight in zip(values, model.coefficients.toArray(), strict=True)
    )
    return link(sum(terms, lit(model.intercept)))
