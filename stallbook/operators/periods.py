"""Convert timestamped observations into validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each run of consecutive equal values per ``key`` into a row with ``valid_from`` and ``valid_to``.

    ``observations`` must have at most one row per key and second. Each period ends where the next begins,
    and the last is open-ended. Runs are first computed per day to avoid sorting a hot key in one task.
    Only each day's first and last runs are then sorted across days, to merge runs that span day boundaries.
    """
    day = F.col(time_col).cast("date")
    daily_window = Window.partitionBy(key, "_day").orderBy(time_col)
    daily_runs = (
        observations.withColumn("_day", day)
        .withColumn("_opens_day", F.row_number().over(daily_window) == 1)
        .withColumn(
            "_repeats", F.lag(value_col).over(daily_window).eqNullSafe(F.col(value_col))
        )
        .filter(F.col("_opens_day") | ~F.col("_repeats"))
        .withColumn("_end_in_day", F.lead(time_col).over(daily_window))
    )

    # Runs in the middle of a day are already complete and pass through in a separate window partition per day.
    is_boundary_run = F.col("_opens_day") | F.isnull("_end_in_day")
    cross_day_window = Window.partitionBy(key, "_inner_day")
    ascending_window = cross_day_window.orderBy(time_col)
    later_runs_window = cross_day_window.orderBy(F.desc(time_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = (F.row_number().over(ascending_window) > 1) & F.lag(
        value_col
    ).over(ascending_window).eqNullSafe(F.col(value_col))
    next_change = F.when(F.col("_starts"), F.col(time_col)).otherwise(
        F.col("_end_in_day")
    )
    return (
        daily_runs.withColumn("_inner_day", F.when(~is_boundary_run, F.col("_day")))
        .withColumn("_starts", ~(F.col("_opens_day") & is_continuation))
        .withColumn(
            "valid_to",
            F.coalesce("_end_in_day", F.min(next_change).over(later_runs_window)),
        )
        .filter("_starts")
        .select(key, F.col(time_col).alias("valid_from"), "valid_to", value_col)
    )
