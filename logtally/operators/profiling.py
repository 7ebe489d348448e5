"""Data quality profiling of the log feeds: schema drift, field stats, lateness and key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures, text
from logtally.functions.clock import MINUTE, SECOND
from logtally.schema import LOG_FIELD_TYPES, LOG_FIELDS

LATENESS_ALLOWANCES_SECONDS = (10, 60, 600, 3600, 86_400)

# Grouping keys of the four core tables.
TABLE_KEYS = {
    "endpoint_method": ("endpoint", "method"),
    "minute_service": ("minute", "service"),
    "service_region": ("region", "service"),
    "user": ("user_id",),
}


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report each top-level field and JSON type, whether it is declared, and where it occurs.

    Raw lines are first aggregated by JSON skeleton, so only distinct skeletons are parsed.
    """
    members = F.explode(text.json_members(F.col("outline"))).alias(
        "field_name", "value"
    )
    return (
        lines.filter(F.col("raw_line").contains("{"))
        .groupBy("shard_id", text.json_skeleton(F.col("raw_line")).alias("outline"))
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
        .select("shard_id", "line_count", "first_line_id", members)
        .withColumn("json_type", text.skeleton_member_type(F.col("value")))
        .groupBy(
            "field_name",
            "json_type",
            F.col("field_name").isin(*LOG_FIELDS).alias("declared"),
        )
        .agg(
            *measures.sum_columns("line_count"),
            F.count_distinct("shard_id").alias("shard_count"),
            F.min("first_line_id").alias("first_line_id"),
        )
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts for each log field per arrival day.

    Takes all records, valid or not. Values are pre-aggregated map-side and shuffled by value,
    so even a day with a third of the rows is spread across all tasks.
    """

    def to_field_struct(name: str, data_type: str) -> Column:
        value = F.unix_micros(name) if data_type == "timestamp" else F.col(name)
        target_type = data_type if data_type in ("string", "double") else "bigint"
        value_cols = [
            (value if target_type == sql_type else F.lit(None))
            .cast(sql_type)
            .alias(f"as_{sql_type}")
            for sql_type in ("string", "double", "bigint")
        ]
        return F.struct(F.lit(LOG_FIELDS.index(name)).alias("field"), *value_cols)

    entries = F.array(
        *[to_field_struct(name, dtype) for name, dtype in LOG_FIELD_TYPES.items()]
    )
    is_null = F.isnull("as_string") & F.isnull("as_double") & F.isnull("as_bigint")
    is_blank = F.trim("as_string") == ""
    return (
        records.select(clock.utc_date("received_at").alias("received_day"), *LOG_FIELDS)
        .select("received_day", F.inline(entries))
        .groupBy("received_day", "field", "as_string", "as_double", "as_bigint")
        .agg(F.count("*").alias("rows"))
        .groupBy(
            "received_day", F.lit(list(LOG_FIELDS))[F.col("field")].alias("field_name")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null, F.col("rows")).otherwise(0)).alias("null_count"),
            F.sum(F.when(is_blank, F.col("rows")).otherwise(0)).alias("blank_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )


def arrival_lateness(
    records: DataFrame, allowances: Sequence[int] = LATENESS_ALLOWANCES_SECONDS
) -> DataFrame:
    """Count the requests per region that each watermark delay, in seconds, would drop as late."""
    delay = clock.micros_between("ts", "received_at")
    late_counts = [
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            F.count("*").alias("requests"),
            F.count_if(delay > clock.to_micros(seconds * SECOND)).alias(
                "late_requests"
            ),
        )
        for seconds in allowances
    ]
    return (
        records.groupBy("region")
        .agg(F.array(*late_counts).alias("losses"))
        .select("region", F.inline("losses"))
        .withColumn(
            "late_pct", measures.percent(F.col("late_requests"), F.col("requests"))
        )
    )


def key_skew_profile(requests: DataFrame) -> DataFrame:
    """Measure the skew of each core table's grouping keys in a single scan.

    Groups are ranked using a histogram of their sizes. With n requests there are fewer than
    sqrt(2n) distinct group sizes, so the ranking stays small regardless of the number of users.
    """
    key_columns = sorted({column for keys in TABLE_KEYS.values() for column in keys})
    key_name = F.coalesce(
        *[F.when(F.grouping(keys[0]) == 0, name) for name, keys in TABLE_KEYS.items()]
    )
    size_histogram = (
        requests.withColumn("minute", clock.window_index("ts", MINUTE))
        .groupingSets([list(keys) for keys in TABLE_KEYS.values()], *key_columns)
        .agg(key_name.alias("key_name"), F.count("*").alias("size"))
        .groupBy("key_name", "size")
        .agg(F.count("*").alias("groups"))
    )
    size, groups = F.col("size"), F.col("groups")
    key_window = Window.partitionBy("key_name")
    in_larger_groups = (
        F.sum(size * groups).over(key_window.orderBy(size.desc())) - size * groups
    )
    twice_remaining = F.col("total") - 2 * F.col("in_larger_groups")
    groups_needed = F.call_function("div", twice_remaining + 2 * size - 1, 2 * size)
    return (
        size_histogram.withColumns(
            {
                "total": F.sum(size * groups).over(key_window),
                "in_larger_groups": in_larger_groups,
            }
        )
        .groupBy("key_name")
        .agg(
            F.sum(groups).alias("group_count"),
            F.max(size).alias("largest_group"),
            measures.percent(F.max(size), F.max("total")).alias("largest_share_pct"),
            F.sum(F.when(twice_remaining > 0, F.least(groups, groups_needed))).alias(
                "groups_for_half"
            ),
            F.sum(F.when(size == 1, groups).otherwise(0)).alias(
                "single_request_groups"
            ),
        )
    )
