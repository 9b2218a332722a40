"""Alarms with hysteresis: raised above an upper threshold and cleared only below a lower threshold.

Values below the clear threshold split a machine's history into *segments*. Each segment contains at most one alarm,
which starts at its first value above the raise threshold. Merging partial segments is associative, so they are first
computed per time slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrate.operators.timeline import STARTED_AT
from centrate.schema import MACHINE, PREDICTION, RECORDED_AT

ALARM_FIELDS = f"{MACHINE} string, raised_at timestamp, cleared_at timestamp, n_snapshots bigint, peak_prediction double"


def find_alarm_segments(
    scored_df: DataFrame, keys: Sequence[str], raise_above: float, clear_below: float
) -> DataFrame:
    """Find the partial segments in each group of scored snapshots. Predictions are compared at six decimal places."""
    rounded = F.round(PREDICTION, 6)
    event_time = F.col(RECORDED_AT)
    points = scored_df.select(
        *keys,
        event_time.alias(STARTED_AT),
        F.when(rounded > raise_above, event_time).alias("raised_at"),
        F.when(rounded < clear_below, event_time).alias("cleared_at"),
        (rounded >= clear_below).cast("long").alias("length"),
        F.when(rounded > raise_above, 1).alias("n_snapshots"),
        F.col(PREDICTION).alias("peak_prediction"),
    )
    window = Window.partitionBy(*keys).orderBy(STARTED_AT)
    # Keep a segment that raises no alarm only if it could be part of an alarm in another group.
    is_relevant = (
        F.isnotnull("raised_at")
        | F.isnull("cleared_at")
        | F.lag(STARTED_AT).over(window).isNull()
    )
    return (
        _merge_segments(points, keys)
        .withColumn("_matters", is_relevant)
        .where("_matters")
        .drop("_matters")
    )


def build_alarms(segments: DataFrame) -> DataFrame:
    """Merge all partial segments of each machine into alarms with the ``ALARM_FIELDS`` schema."""
    alarms = _merge_segments(segments, [MACHINE]).dropna(subset="raised_at")
    return alarms.drop(STARTED_AT, "length")


def _merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(STARTED_AT)
    segment_id = F.count("cleared_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = segments.withColumns(
        {"_stretch": segment_id, "_reached": F.sum("length").over(window)}
    )
    merged_df = numbered_df.groupBy(*keys, "_stretch").agg(
        F.min(STARTED_AT).alias(STARTED_AT),
        F.min("raised_at").alias("raised_at"),
        F.max("cleared_at").alias("cleared_at"),
        F.sum("length").alias("length"),
        (F.max("_reached") - F.min(F.col("_reached") - F.col("n_snapshots"))).alias(
            "n_snapshots"
        ),
        F.max("peak_prediction").alias("peak_prediction"),
    )
    return merged_df.drop("_stretch")
