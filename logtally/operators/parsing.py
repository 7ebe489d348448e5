"""Parsing and validation of raw log lines.

Each physical line maps to one row with exactly one outcome. Valid requests, quarantined lines
and line counts are all derived from that DataFrame, so they are always consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import parse_event_time
from logtally.functions.measures import is_client_error, is_error, percent
from logtally.schema import log_schema

OK = "ok"
BLANK = "blank"
CORRUPT = "corrupt"
MISSING_TS = "missing_ts"
MISSING_STATUS = "missing_status"
BAD_TS = "bad_ts"
REJECT_REASONS = (CORRUPT, MISSING_TS, MISSING_STATUS, BAD_TS)
# The trailing fragment of a damaged file. Not counted as a line, and quarantined even if it parses.
TRUNCATED = "broken_off"

UNPARSED = "_unparsed"


def ensure_min_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition by ``line_id`` only if there are fewer partitions than cores.

    Input splits are sized by compressed bytes, and even a few megabytes take seconds to parse.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(cores, "line_id")
        if lines.rdd.getNumPartitions() < cores
        else lines
    )


def parse_log_json(text: Column | str, **field_types: str) -> Column:
    """Parse JSON using the log schema, with ``ts`` as a string and ``field_types`` as overrides.

    The struct's ``UNPARSED`` field is set if the text is not a JSON object or a field has the
    wrong type. Passing options also disables Spark's JSON schema pruning, which would hide type
    mismatches from queries that do not read the affected field.
    """
    schema = log_schema(ts="string", **field_types, **{UNPARSED: "string"})
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": UNPARSED})


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` in a batch or stream, adding the ten log fields and an ``outcome``.

    A line that is not ``ok`` gets the first matching outcome: ``blank``, ``corrupt`` (not a JSON
    object, or a mistyped numeric field), ``missing_ts``, ``missing_status`` or ``bad_ts``.
    For file sources, a row with ``broke_off`` set is ``broken_off`` regardless of its content.
    """
    # Generators are evaluated once per row. As plain columns, both parse expressions would be
    # duplicated into every filter pushed down past them.
    parsed = lines.select("*", F.inline(F.array(parse_log_json("raw_line")))).select(
        "*", F.explode(F.array(parse_event_time(F.col("ts")))).alias("event_time")
    )
    is_corrupt = F.col(UNPARSED).isNotNull()
    outcome = (
        F.when(
            ~is_corrupt & F.col("event_time").isNotNull() & F.col("status").isNotNull(),
            OK,
        )
        .when(~F.col("raw_line").rlike(r"\S"), BLANK)
        .when(is_corrupt, CORRUPT)
        .when(F.col("ts").isNull(), MISSING_TS)
        .when(F.col("status").isNull(), MISSING_STATUS)
        .otherwise(BAD_TS)
    )
    if "broke_off" in lines.columns:
        outcome = F.when(F.col("broke_off"), TRUNCATED).otherwise(outcome)
    return parsed.withColumns({"outcome": outcome, "ts": F.col("event_time")}).drop(
        UNPARSED, "event_time", "broke_off"
    )


def with_error_flags(requests: DataFrame) -> DataFrame:
    """Add ``is_error`` and ``is_client_error`` as 0 or 1."""
    return requests.withColumns(
        {
            "is_error": is_error().cast("int"),
            "is_client_error": is_client_error().cast("int"),
        }
    )


def valid_requests(classified: DataFrame) -> DataFrame:
    """Return ``ok`` lines as typed requests with error flags, keeping their lineage columns."""
    return with_error_flags(
        classified.filter(F.col("outcome") == OK).drop("outcome", "raw_line")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Filter already typed records to those with a non-null ``ts`` and ``status``."""
    return records.filter(F.col("ts").isNotNull() & F.col("status").isNotNull())


def is_rejected() -> Column:
    """Return whether a classified row is an invalid non-blank line or a truncated fragment."""
    return F.col("outcome").isin(*REJECT_REASONS, TRUNCATED)


def select_rejected_lines(
    classified: DataFrame, *lineage_cols: Column | str
) -> DataFrame:
    """Return rejected lines for quarantine, with their lineage columns, reason and full text."""
    return classified.filter(is_rejected()).select(
        *lineage_cols, F.col("outcome").alias("reason"), "raw_line"
    )


def clear_non_rejected_text(classified: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for non-rejected lines, which more than halves the stored size."""
    return classified.withColumn("raw_line", F.when(is_rejected(), F.col("raw_line")))


def line_count_aggregates() -> list[Column]:
    """Return aggregates that count each category of line directly, never by subtraction."""
    return [
        F.count_if(F.col("outcome") != TRUNCATED).alias("physical_lines"),
        F.count_if(F.col("outcome") == OK).alias("rows_parsed"),
        F.count_if(F.col("outcome").isin(*REJECT_REASONS)).alias("rows_rejected"),
        F.count_if(F.col("outcome") == BLANK).alias("skipped_by_reader"),
    ]


def reject_rate_pct() -> Column:
    """Compute the percentage of rejected or blank lines from ``line_count_aggregates``."""
    unusable = F.col("rows_rejected") + F.col("skipped_by_reader")
    return F.round(percent(unusable, F.greatest("physical_lines", F.lit(1))), 3)


def reconcile_line_counts(classified: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row reconciling the physical line count with parsed, rejected and blank counts."""
    accounted = (
        F.col("rows_parsed") + F.col("rows_rejected") + F.col("skipped_by_reader")
    )
    return classified.agg(*line_count_aggregates(), *extra_aggs).withColumns(
        {
            "unaccounted": F.col("physical_lines") - accounted,
            "reject_rate_pct": reject_rate_pct(),
        }
    )
