"""Diff the published tables of two batch runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.core import ENDPOINT_KEYS, HEALTH_KEYS, TIMELINE_KEYS
from logtally.sources import files

# Key columns, count columns and other measures per table. Latencies are excluded because they
# are approximate and can differ between otherwise identical runs.
_COMPARISON_SPECS = {
    "endpoint_stats": (
        ENDPOINT_KEYS,
        ("requests", "errors"),
        ("mb_served", "error_rate_pct"),
    ),
    "error_timeline": (TIMELINE_KEYS, ("requests", "errors"), ("error_rate_pct",)),
    "service_health": (HEALTH_KEYS, ("requests", "server_errors", "client_errors"), ()),
    "top_users": (("user_id",), ("requests", "errors"), ("mb",)),
}
_KEY_TYPES = {"window_start": "timestamp"} | dict.fromkeys(
    ("service", "region", "endpoint", "method", "user_id"), "string"
)


def compare_runs(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Return one row per table, key and measure that differs between two runs' outputs.

    A key present in only one run yields a row per measure, with ``change`` set to "added" or
    "removed"; other differences are "changed". The comparison is null-safe, and identical runs
    produce no rows.
    """
    table_diffs = [
        _compare_table(spark, old_dir, new_dir, name) for name in _COMPARISON_SPECS
    ]
    all_diffs = reduce(lambda acc, df: acc.unionByName(df, True), table_diffs)
    return all_diffs.select(
        "table_name", *_KEY_TYPES, "measure", "change", "old_value", "new_value"
    )


def _compare_table(
    spark: SparkSession, old_dir: str, new_dir: str, table_name: str
) -> DataFrame:
    keys, counts, other_measures = _COMPARISON_SPECS[table_name]
    column_types = {key: _KEY_TYPES[key] for key in keys}
    column_types |= dict.fromkeys(counts, "bigint") | dict.fromkeys(
        other_measures, "double"
    )
    reader = spark.read.schema(", ".join(map(" ".join, column_types.items())))
    values = F.struct(
        *[F.col(col).cast("double").alias(col) for col in (*counts, *other_measures)]
    )
    old_df, new_df = (
        reader.parquet(files.join_path(run_dir, table_name)).select(
            *keys, values.alias(side)
        )
        for side, run_dir in (("old", old_dir), ("new", new_dir))
    )
    value_pairs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col("old")[measure].alias("old_value"),
            F.col("new")[measure].alias("new_value"),
        )
        for measure in (*counts, *other_measures)
    ]
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .select(*keys, change.alias("change"), F.inline(F.array(*value_pairs)))
        .filter(
            (F.col("change") != "changed")
            | ~F.col("old_value").eqNullSafe(F.col("new_value"))
        )
        .withColumn("table_name", F.lit(table_name))
    )
