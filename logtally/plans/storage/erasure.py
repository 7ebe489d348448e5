"""Account erasure for the archive and quarantine tables, preserving row counts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.joins import join_lookup
from logtally.plans.storage.archive import Archive
from logtally.schema import QUARANTINE_SCHEMA
from logtally.sources import files
from logtally.sources.scratch import workspace
from logtally.sources.staged_table import StagedTable


def erase_accounts(
    spark: SparkSession, folder: str, accounts: Sequence[str]
) -> DataFrame:
    """Redact accounts from the archive and ``quarantine`` tables under ``folder``.

    Matching requests have ``user_id`` and ``user_agent`` set to null. A quarantined line's text is
    set to null if it contains an account ID that is not followed by a digit. No rows are deleted,
    unaffected partitions are not rewritten, and an interrupted run is safe to retry.

    Returns ``erased_rows``, ``stored_rows`` and the remaining distinct ``users`` per ``source``
    (a feed or "quarantine") and ``event_day``.
    """
    user_ids = pa.array(
        sorted({user_id for user_id in accounts if user_id is not None}), pa.string()
    )
    accounts_df = spark.createDataFrame(pa.table({"user_id": user_ids}))
    archive = Archive(spark, folder)
    erased_request_counts = archive.erase(accounts_df)
    quarantine = StagedTable(
        spark, files.join_path(folder, "quarantine"), QUARANTINE_SCHEMA
    )
    erased_line_count = _redact_lines(quarantine, accounts_df)

    archive_summary = (
        archive.read()
        .groupBy("feed", "event_day")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("user_id").alias("users"),
        )
        .join(erased_request_counts, ["feed", "event_day"], "left")
        .fillna({"erased_rows": 0})
        .select(
            F.col("feed").alias("source"),
            "event_day",
            "erased_rows",
            "stored_rows",
            "users",
        )
    )
    quarantine_summary = quarantine.read().agg(
        F.lit("quarantine").alias("source"),
        F.lit(erased_line_count).alias("erased_rows"),
        F.count("*").alias("stored_rows"),
    )
    return archive_summary.unionByName(quarantine_summary, allowMissingColumns=True)


def _redact_lines(quarantine: StagedTable, accounts: DataFrame) -> int:
    """Set ``raw_line`` to null where it mentions an account; return the redacted line count."""
    quarantine.recover()
    lines = quarantine.read().withColumn("digest", F.unhex(F.sha2("raw_line", 256)))
    with workspace() as store:
        mentions = store(
            _find_account_mentions(lines, accounts).withColumn("goes", F.lit(True)),
            "mentions",
        )
        flagged_lines = join_lookup(lines, mentions, ["digest"], "left")
        if redacted_count := flagged_lines.filter("goes").count():
            redacted_text = F.when(F.col("goes").isNull(), F.col("raw_line"))
            quarantine.replace_all(flagged_lines.withColumn("raw_line", redacted_text))
    quarantine.discard_staged()
    return redacted_count


def _find_account_mentions(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct digests of lines that mention an account.

    Substrings with the same first character and length as an account ID are extracted and
    semi-joined to ``accounts``. The cost therefore scales with the number of distinct
    (first character, length) pairs rather than the number of accounts.
    """
    first_chars_by_length = accounts.filter(F.col("user_id") != "").groupBy(
        F.length("user_id").alias("length")
    )
    first_chars_by_length = first_chars_by_length.agg(
        F.collect_set(F.ascii("user_id"))
    ).collect()
    candidates = [F.array().cast("array<string>")]
    for length, first_char_codes in first_chars_by_length:
        char_class = "".join(rf"\x{{{code:x}}}" for code in first_char_codes)
        pattern = rf"(?s)(?=([{char_class}].{{{length - 1}}})(?![0-9]))"
        candidates.append(F.regexp_extract_all("raw_line", F.lit(pattern), 1))
    candidate_id = F.explode(F.array_distinct(F.concat(*candidates))).alias("user_id")
    mentions = join_lookup(
        lines.select("digest", candidate_id), accounts, ["user_id"], "semi"
    )
    return mentions.select("digest").distinct()
