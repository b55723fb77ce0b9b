"""Table profiles and descriptive summaries of events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.functions.columns import ratio
from eventlab.operators.features import ADD_TO_CART, PURCHASE, SEGMENT_HIGH, SEGMENT_LOW, segment
from eventlab.operators.quantiles import interpolated_quantiles

# Delay bands between event time and receipt: (name, exclusive upper end in seconds).
DELAY_BANDS = [
    ("negative", 0),
    ("under_1m", 60),
    ("under_1h", 3600),
    ("under_1d", 86400),
    ("under_7d", 7 * 86400),
]
OVER_LAST_BAND = "over_7d"
# Calendar feature columns and their allowed ranges, both ends included.
CALENDAR_RANGES = {
    "hour": (0, 23),
    "day_of_week": (1, 7),
    "day_of_month": (1, 31),
    "week_of_year": (1, 53),
    "month": (1, 12),
    "is_weekend": (0, 1),
}


def event_summary(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("action") == purchase).alias("purchase_events"),
    ).withColumn("other_events", F.col("total_events") - F.col("purchase_events"))


def describe_value(events: DataFrame, col: str = "value") -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 (interpolated), max."""
    basic = events.agg(
        F.count(col).alias("count"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("std"),
        F.min(col).alias("min"), F.max(col).alias("max"),
    )
    quartiles = interpolated_quantiles(events, col, [0.25, 0.5, 0.75])
    return beside(basic, quartiles).select(
        "count", "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max",
    )


def beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row results side by side (a one-row broadcast, a proven bound)."""
    return left.withColumn("_one", F.lit(1)).join(
        F.broadcast(right.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def report_statistics(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Counts and value statistics for the run report, one row."""
    return beside(event_summary(events, purchase), describe_value(events)).select(
        "total_events", "purchase_events", "other_events",
        F.col("count").alias("value_count"), F.col("mean").alias("value_mean"),
        F.col("std").alias("value_std"), F.col("min").alias("value_min"),
        F.col("p25").alias("value_q25"), F.col("p50").alias("value_q50"),
        F.col("p75").alias("value_q75"), F.col("max").alias("value_max"),
    )


def purchase_rate_by_hour_weekday(features: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    return features.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == purchase).alias("purchases"),
        F.avg("value").alias("avg_value"),
    ).select("day_of_week", "hour", "events", "purchases",
             ratio(F.col("purchases"), F.col("events")).alias("purchase_rate"), "avg_value")


def daily_action_summary(events: DataFrame) -> DataFrame:
    return events.groupBy(F.to_date("event_time").alias("event_date"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.sum("value").alias("total_value"),
    )


def late_arrival_profile(raw_events: DataFrame) -> DataFrame:
    """Counts per (receipt date, delay band); resent copies (same event_id) count once."""
    rows = raw_events.where(F.col("event_time").isNotNull()).select(
        "event_id", "event_time", "received_at"
    ).dropDuplicates(["event_id"])
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    band = F.lit(OVER_LAST_BAND)
    for name, upper in reversed(DELAY_BANDS):
        band = F.when(F.col("_delay") < F.lit(upper * 1_000_000), F.lit(name)).otherwise(band)
    return (
        rows.withColumn("_delay", delay)
        .groupBy(F.to_date("received_at").alias("received_date"), band.alias("band"))
        .agg(F.count(F.lit(1)).alias("events"), F.max("_delay").alias("_max"))
        .select("received_date", "band", "events",
                F.expr("(_max - pmod(_max, 1000000)) div 1000000").alias("max_delay_seconds"))
    )


def segment_conversion_funnel(features: DataFrame, view: str = "view", cart: str = ADD_TO_CART,
                              purchase: str = PURCHASE) -> DataFrame:
    """Distinct viewers, cart adders and buyers per segment, all segments present."""
    per_user = features.groupBy("user_segment", "user_id").agg(
        F.max((F.col("action") == view).cast("int")).alias("_viewed"),
        F.max((F.col("action") == cart).cast("int")).alias("_carted"),
        F.max((F.col("action") == purchase).cast("int")).alias("_bought"),
    )
    return _funnel_from_flags(per_user, features.sparkSession)


def _funnel_from_flags(per_user: DataFrame, spark) -> DataFrame:
    per_segment = per_user.groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_viewed").alias("viewers"),
        F.sum("_carted").alias("carters"), F.sum("_bought").alias("buyers"),
    )
    segments = spark.range(3).select(F.col("id").cast("int").alias("user_segment"))
    # The per-segment table has at most three rows: a proven bound for a broadcast.
    filled = segments.join(F.broadcast(per_segment), "user_segment", "left").select(
        "user_segment",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("users", "viewers", "carters", "buyers")],
    )
    return filled.withColumns({
        "cart_rate": ratio(F.col("carters"), F.col("viewers")),
        "buy_rate": ratio(F.col("buyers"), F.col("carters")),
    })


def segment_conversion_funnel_from_events(events: DataFrame, view: str = "view", cart: str = ADD_TO_CART,
                                          purchase: str = PURCHASE, low: int = SEGMENT_LOW,
                                          high: int = SEGMENT_HIGH) -> DataFrame:
    """The funnel straight from clean events: one aggregation per user gives both
    the segment (lifetime event count) and the funnel flags, so no per-row
    feature table or join is needed."""
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max((F.col("action") == view).cast("int")).alias("_viewed"),
        F.max((F.col("action") == cart).cast("int")).alias("_carted"),
        F.max((F.col("action") == purchase).cast("int")).alias("_bought"),
    )
    flags = per_user.select(segment(F.col("_n"), low, high).alias("user_segment"), "user_id",
                            "_viewed", "_carted", "_bought")
    return _funnel_from_flags(flags, events.sparkSession)


def audit_features(features: DataFrame, ranges: Mapping[str, tuple[int, int]] = CALENDAR_RANGES) -> DataFrame:
    """Per checked column: present, rows, nulls, non-null values out of range — one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, (lo, hi) in ranges.items():
        if name in features.columns:
            c = F.col(name)
            aggs += [F.count_if(c.isNull()).alias(f"{name}__nulls"),
                     F.count_if(c.isNotNull() & ((c < lo) | (c > hi))).alias(f"{name}__out")]
    counts = features.agg(*aggs)
    entries = []
    for name in ranges:
        present = name in features.columns
        entries.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(present).alias("present"),
            F.col("rows").alias("rows"),
            (F.col(f"{name}__nulls") if present else F.lit(None).cast("bigint")).alias("null_count"),
            (F.col(f"{name}__out") if present else F.lit(None).cast("bigint")).alias("out_of_range"),
        ))
    return counts.select(F.inline(F.array(*entries)))


def table_shape(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Row and top-level column counts of each table; one pass per table."""
    shapes = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in frames.items()
    ]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


def approx_daily_active_users(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct users per day; the sketch merges across partitions."""
    return events.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users_approx")
    )


def approx_value_quantiles(events: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.99),
                           relative_error: float = 0.01) -> DataFrame:
    """Exact row counts and sketch quantiles of value per action."""
    accuracy = int(2 / relative_error)
    q = F.percentile_approx("value", list(probs), accuracy)
    names = ["p" + f"{p * 100:g}".replace(".", "_") for p in probs]
    return events.groupBy("action").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "action", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )
