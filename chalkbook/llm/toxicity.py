"""Document toxicity scoring, based on the clauses matched by an abusive-language grammar."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from chalkbook.llm.abuse_grammar import DEFAULT_FACTORS, Clause, ClauseMatcher
from chalkbook.llm.abuse_lexicon import SEED_LEXICON
from chalkbook.llm.per_row import compute_columns, sanitized_text

_RESULT_SCHEMA = "score double, clauses array<struct<start: int, end: int, weight: double, patterns: array<string>>>"

# Added to the word count when computing density, so that a single word cannot saturate it.
_SMOOTHING_WORDS = 20


class ToxicityModel(NamedTuple):
    """The grammar's lexicon and weights, and the coefficients that map a text's total weight to a score.

    The defaults work without labelled data. ``fit_toxicity`` fits all of them to a corpus.
    """

    lexicon: Mapping[str, str] = SEED_LEXICON
    factors: Mapping[str, float] = DEFAULT_FACTORS
    bias: float = -5.5
    amount_slope: float = 2.5
    density_slope: float = 2.0

    def log_odds(
        self, weight: float | np.ndarray, word_count: int | np.ndarray
    ) -> float | np.ndarray:
        """Return the log-odds that a text is toxic, given its total matched clause weight and word count."""
        per_hundred_words = 100 * weight / (word_count + _SMOOTHING_WORDS)
        return (
            self.bias
            + self.amount_slope * np.log1p(weight)
            + self.density_slope * np.log1p(per_hundred_words)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the full text, and the matched ``clauses`` it is based on.

    The score depends only on ``text``. A null or empty text has no clauses and the minimum score.
    Rows are scored independently, including duplicates, with no shuffle. Existing ``score`` and
    ``clauses`` columns are replaced.
    """
    return docs.withColumns(_score_columns(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``score_toxicity`` score is below ``threshold``, leaving all columns unchanged."""
    return docs.filter(_score_columns(model)["score"] < threshold)


def sigmoid(log_odds: float | np.ndarray) -> float | np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _score_columns(model: ToxicityModel) -> dict[str, Column]:
    def make_scorer():
        matcher = ClauseMatcher(model.lexicon, model.factors)

        def score(text: str) -> tuple[float, list[Clause]]:
            clauses = matcher.clauses(text)
            word_count = len(text.split()) if clauses else 0
            return (
                float(
                    sigmoid(
                        model.log_odds(
                            sum(clause.weight for clause in clauses), word_count
                        )
                    )
                ),
                clauses,
            )

        return score

    return compute_columns(sanitized_text(), _RESULT_SCHEMA, make_scorer)
