"""Tests that retries leave results unchanged and that skewed keys are spread across partitions."""

import pytest
from pyspark.sql import functions as F

from logtally.llm import chat, jobs, warc
from logtally.sources.scratch import materialize
from tests.llm.corpora import stored
from tests.support import make_df, temporary_conf, collect_tuples
from tests.test_lost_executors import assert_survives_lost_shuffle_files
from tests.test_query_plans import largest_partition_share


@pytest.mark.parametrize("job", [jobs.nearest_vectors, jobs.repeated_passages])
def test_recovers_from_lost_shuffle_files(spark, as_if_huge, sample_dir, job):
    assert_survives_lost_shuffle_files(job(spark, sample_dir))


def test_archive_writes_are_idempotent_on_task_retry(
    spark, as_if_huge, sample_dir, tmp_path, monkeypatch
):
    def run_twice(index_df, label):
        index_df.collect()
        return materialize(index_df, label)

    monkeypatch.setattr(warc, "materialize", run_twice)
    rows = stored(sample_dir, "pages")
    pages_df = make_df(spark, rows, "page_id bigint, url string, html string")
    warc.write_archives(
        pages_df, str(tmp_path), warc.ArchiveSettings(archive_bytes=100_000)
    )
    archived_ids = collect_tuples(
        warc.read_archives(spark, str(tmp_path)).select("page_id")
    )
    assert sorted(archived_ids) == sorted((row["page_id"],) for row in rows)


def test_skewed_conversation_is_spread_across_partitions(spark):
    events_df = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("conv_id"),
        *[F.col("id").alias(name) for name in ("turn", "message_id", "seq")],
        F.lit("message").alias("kind"),
        F.lit("assistant").alias("role"),
        F.md5(F.col("id").cast("string")).alias("text"),
    )
    with temporary_conf(spark, {"spark.sql.shuffle.partitions": 16}):
        assert (
            largest_partition_share(
                chat.render_conversations(chat.replay_events(events_df))
            )
            < 0.15
        )
