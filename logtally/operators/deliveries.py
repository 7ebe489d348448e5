"""Line counts, freshness and overlap of delivered log files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import MINUTE
from logtally.operators import parsing
from logtally.operators.joins import join_lookup
from logtally.sources.scratch import materialize


def shard_accounting(classified: DataFrame, shards: DataFrame) -> DataFrame:
    """Return line counts and the event time range per file, including empty and unlisted files."""
    event_time = F.when(F.col("outcome") == parsing.OK, F.col("ts"))
    counts = classified.groupBy("shard_id").agg(
        *parsing.line_count_aggregates(),
        F.min(event_time).alias("first_ts"),
        F.max(event_time).alias("last_ts"),
    )
    count_columns = [
        "physical_lines",
        "rows_parsed",
        "rows_rejected",
        "skipped_by_reader",
    ]
    return (
        shards.join(counts, "shard_id", "full")
        .fillna(0, count_columns)
        .withColumn("reject_rate_pct", parsing.reject_rate_pct())
        .select(
            "shard_id",
            "file_name",
            *count_columns,
            "reject_rate_pct",
            "first_ts",
            "last_ts",
        )
    )


def file_accounting(classified: DataFrame) -> DataFrame:
    """Return line counts, a ``damaged`` flag and any trailing ``fragment`` per ``source_file``."""
    is_truncated = F.col("outcome") == parsing.TRUNCATED
    fragment = F.nullif("raw_line", F.lit("")).alias("fragment")
    counts = classified.groupBy("source_file").agg(
        F.bool_or(is_truncated).alias("damaged"), *parsing.line_count_aggregates()
    )
    fragments = classified.filter(is_truncated).select("source_file", fragment)
    return counts.join(fragments, "source_file", "left")


def collector_freshness(requests: DataFrame, shards: DataFrame) -> DataFrame:
    """Compute request age at delivery and the latest delivery time per event day and collector.

    Files superseded by a redelivery are excluded. Files missing from ``shards`` are grouped under
    a null collector with a null age. Requests are pre-aggregated per file and day.
    """
    minute = clock.to_micros(MINUTE)
    shard_stats = requests.groupBy(
        "shard_id", clock.utc_date("ts").alias("event_day")
    ).agg(
        F.count("*").alias("requests"),
        F.avg(F.unix_micros("ts").cast("decimal(19, 0)")).alias("mean_instant"),
        F.min("ts").alias("oldest"),
    )
    replaced_shards = shards.select(F.col("replaces_shard_id").alias("shard_id"))
    mean_age = (F.unix_micros("delivered_at") - F.col("mean_instant")).cast(
        "double"
    ) / minute
    weight = F.when(F.col("delivered_at").isNotNull(), F.col("requests"))
    return (
        shard_stats.join(replaced_shards, "shard_id", "anti")
        .join(shards, "shard_id", "left")
        .groupBy("event_day", "collector")
        .agg(
            F.count("*").alias("shards"),
            *measures.sum_columns("requests"),
            (F.sum(mean_age * weight) / F.sum(weight)).alias("mean_age_minutes"),
            F.max(clock.micros_between("oldest", "delivered_at") / minute).alias(
                "max_age_minutes"
            ),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )


def shard_overlap(classified: DataFrame, shards: DataFrame) -> DataFrame:
    """Return the count and share of a file's distinct valid lines first seen in each other file.

    High overlap indicates a redelivery, and ``declared`` flags whether the file was registered as
    the other's replacement. Each line is attributed to its earliest delivery, with unlisted files
    ordered last, which avoids pairwise file comparisons. Only a digest of each line is shuffled.
    """
    digests = classified.filter(F.col("outcome") == parsing.OK).select(
        "shard_id", F.unhex(F.sha2("raw_line", 256)).alias("digest")
    )
    shard_digests = materialize(digests.distinct(), "line_digests")
    sort_key = F.struct(F.isnull("delivered_at"), "delivered_at", "shard_id")
    duplicates = materialize(
        join_lookup(
            shard_digests,
            shards.select("shard_id", "delivered_at"),
            ["shard_id"],
            "left",
        )
        .groupBy("digest")
        .agg(
            F.min(sort_key)["shard_id"].alias("first_shard_id"),
            F.count("*").alias("shards"),
        )
        .filter(F.col("shards") > 1),
        "repeated_lines",
    )
    return (
        join_lookup(shard_digests, duplicates.drop("shards"), ["digest"], "left")
        .groupBy("shard_id", "first_shard_id")
        .agg(F.count("*").alias("shared_lines"))
        .withColumn(
            "valid_lines", F.sum("shared_lines").over(Window.partitionBy("shard_id"))
        )
        .filter(F.col("shard_id") != F.col("first_shard_id"))
        .withColumn(
            "shared_pct", measures.percent(F.col("shared_lines"), F.col("valid_lines"))
        )
        .join(shards.select("shard_id", "replaces_shard_id"), "shard_id", "left")
        .withColumn(
            "declared", F.col("replaces_shard_id").eqNullSafe(F.col("first_shard_id"))
        )
        .drop("replaces_shard_id")
    )
