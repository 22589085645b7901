"""Body weight forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    floor,
    get,
    greatest,
    size,
    sort_array,
    when,
)

from chalkbook.functions.numbers import clip
from chalkbook.learning.linear import fit_linear_regression
from chalkbook.models.days import (
    daily_median_weights,
    athlete_date_window,
    trailing_days_window,
    with_day_number,
)
from chalkbook.schemas import DAY_KEY
from chalkbook.scratch import materialize

# A weight that deviates from the rolling five-point median by more than this fraction is treated as a typo.
_OUTLIER_FRACTION = 0.05
_TREND_WINDOW_DAYS = (14, 28, 56)


def body_weight_forecast(
    readings: DataFrame, cutoff: date, horizon_days: int = 14, max_change_lbs: float = 6
) -> DataFrame:
    """Forecast body weight ``horizon_days`` ahead for each weigh-in day after ``cutoff``.

    The forecast is the 7-day moving average, with outliers replaced, plus a trend term fitted by
    linear regression. ``actual_lbs`` is the weight on the target date, if one was recorded.

    Days with a change of ``max_change_lbs`` or more over the horizon are treated as typos and excluded
    from training, but still get a forecast. Pass infinity to disable this filter.
    """
    weight = col("day_weight_lbs")
    median = get("last_five", floor(size("last_five") / 2).cast("int"))
    history = materialize(
        with_day_number(daily_median_weights(readings))
        .withColumn(
            "last_five",
            sort_array(
                collect_list(weight).over(athlete_date_window().rowsBetween(-4, 0))
            ),
        )
        .withColumn(
            "clean",
            when(
                F.abs(weight - median) > _OUTLIER_FRACTION * F.abs(median), median
            ).otherwise(weight),
        )
        .select(
            *DAY_KEY,
            weight,
            "clean",
            avg("clean").over(trailing_days_window(7)).alias("level"),
            *(
                avg("clean").over(trailing_days_window(days)).alias(f"mean_{days}d")
                for days in _TREND_WINDOW_DAYS
            ),
            F.max(weight)
            .over(trailing_days_window(1, skip=-horizon_days))
            .alias("actual_lbs"),
        )
    )
    deviations = {
        name: col("level") - col(name)
        for name in ("clean", *(f"mean_{days}d" for days in _TREND_WINDOW_DAYS))
    }
    features = {
        name: clip(deviation, -max_change_lbs, max_change_lbs)
        for name, deviation in deviations.items()
    }
    change = col("actual_lbs") - col("level")
    train_df = history.filter(
        (col("logged_date") <= cutoff - timedelta(horizon_days))
        & change.isNotNull()
        & (greatest(*map(F.abs, (change, *deviations.values()))) < max_change_lbs)
    )
    forecast = col("level") + fit_linear_regression(train_df, features, change)
    return history.filter(col("logged_date") > cutoff).select(
        *DAY_KEY, weight, forecast.alias("forecast_lbs"), "actual_lbs"
    )
