"""Test stored tables for idempotent updates, minimal rewrites and crash recovery."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logtally.plans.latency.jobs import merged_latency_percentiles
from logtally.plans.storage.archive import Archive
from logtally.plans.storage.incremental import (
    CorrectableTimeline,
    IncrementalTimeline,
    UserTotals,
)
from logtally.sources import files, parquet, scratch
from logtally.sources.layered_table import LayeredTable
from logtally.sources.merge_table import MergeTable
from logtally.sources.staged_table import StagedTable
from tests.support import (
    Crash,
    as_records,
    assert_same_rows,
    at,
    inject_crash,
    list_parquet_files,
    make_df,
    make_json_line,
    make_lines_df,
    make_records_df,
    request,
    rows_written_since,
    write_tables,
)

COUNTERS_SCHEMA = "day int, n bigint"
ROWS_AFTER_REWRITE = [(1, 7), (1, 7), (1, None), (2, 7), (2, 7), (2, None), (3, 3)]


def make_counters_df(spark, **counts_by_day):
    return make_df(
        spark,
        [{"day": int(day[1:]), "n": n} for day, n in counts_by_day.items()],
        COUNTERS_SCHEMA,
    )


def merge_counters(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("day")
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )


def make_shards_df(spark, replacements):
    rows = [
        {"shard_id": shard_id, "replaces_shard_id": replaced_id}
        for shard_id, replaced_id in replacements.items()
    ]
    return make_df(spark, rows, "shard_id bigint, replaces_shard_id bigint")


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), COUNTERS_SCHEMA, "day")
    assert table.merge("first", make_counters_df(spark, d1=1, d2=2), merge_counters)
    files_before = list_parquet_files(tmp_path / "rows" / "day=1")

    assert table.merge("second", make_counters_df(spark, d2=5, d3=3), merge_counters)
    assert not table.merge(
        "second", make_counters_df(spark, d2=5, d3=3), merge_counters
    )
    assert table.merge("nothing", make_counters_df(spark), merge_counters)
    assert (
        files_before and list_parquet_files(tmp_path / "rows" / "day=1") == files_before
    )
    assert_same_rows(table.read(), [(1, 1), (2, 7), (3, 3)])

    assert table.merge("emptying", make_counters_df(spark, d2=-7), merge_counters)
    assert_same_rows(table.read(), [(1, 1), (3, 3)])
    assert list_parquet_files(tmp_path / "rows" / "day=1") == files_before


@pytest.mark.parametrize("partition_by", [None, "day"])
@pytest.mark.parametrize("control_writes", range(4))
def test_merge_applies_changes_exactly_once_after_crash(
    spark, tmp_path, partition_by, control_writes
):
    def apply_changes():
        table = MergeTable(spark, str(tmp_path), COUNTERS_SCHEMA, partition_by)
        table.merge("first", make_counters_df(spark, d1=1, d2=2), merge_counters)
        table.merge("second", make_counters_df(spark, d2=5), merge_counters)
        return table

    with inject_crash(files, "write_json", after=control_writes), pytest.raises(Crash):
        apply_changes()
    assert_same_rows(apply_changes().read(), [(1, 1), (2, 7)])


def test_interrupted_overwrite_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    table = MergeTable(spark, str(tmp_path), COUNTERS_SCHEMA)
    table.merge("first", make_counters_df(spark, d1=1), merge_counters)
    original_write = parquet.replace_table

    def failing_write(df, path, partition_by):
        is_live_table = path == str(tmp_path / "rows")
        original_write(df.limit(0) if is_live_table else df, path, partition_by)
        if is_live_table:
            raise Crash

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(parquet, "replace_table", failing_write)
        table.merge("second", make_counters_df(spark, d1=1), merge_counters)
    table.merge("third", make_counters_df(spark, d2=1), merge_counters)
    assert table.applied_changes() == ["first", "second", "third"]
    assert_same_rows(table.read(), [(1, 2), (2, 1)])


@pytest.fixture
def staged_table(spark, tmp_path):
    table = StagedTable(spark, str(tmp_path / "rows"), COUNTERS_SCHEMA, "day")
    table.create(make_counters_df(spark, d1=1, d2=2, d3=3))
    return table


def rewrite_two_days(spark, table):
    """Overwrite the partitions for days 1 and 2 with three files each."""
    day = (F.col("id") % 2 + 1).alias("day")
    df = spark.range(6, numPartitions=3).select(
        day, F.when(F.col("id") < 4, 7).alias("n")
    )
    table.replace_partitions(df, [1, 2], rebalance=False)


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        (parquet, "replace_partitions", 0),
        (files, "move", 0),
        (files, "move", 1),
        (files, "move", 3),
        (files, "write_json", 1),
    ],
)
def test_staged_files_are_committed_exactly_once_after_crash(
    spark, staged_table, owner, step, after
):
    with inject_crash(owner, step, after), pytest.raises(Crash):
        rewrite_two_days(spark, staged_table)
    with inject_crash(files, "move", after=2), pytest.raises(Crash):
        staged_table.recover()
    staged_table.recover()
    assert_same_rows(staged_table.read(), ROWS_AFTER_REWRITE)


def test_cached_table_reads_all_rewritten_files(spark, staged_table):
    with scratch.cached(staged_table.read()) as cached_df:
        assert cached_df.count() == 3
        rewrite_two_days(spark, staged_table)
        assert_same_rows(staged_table.read(), ROWS_AFTER_REWRITE)


def test_recovery_copies_all_files_when_intent_has_no_file_list(
    spark, staged_table, tmp_path
):
    with inject_crash(files, "write_json"), pytest.raises(Crash):
        rewrite_two_days(spark, staged_table)
    intent = {"whole_table": False, "receipt": None}
    files.write_json(spark, str(tmp_path / "rows_staged" / "intent.json"), intent)
    staged_table.recover()
    assert_same_rows(staged_table.read(), ROWS_AFTER_REWRITE)


def test_out_of_order_loads_update_existing_windows_idempotently(spark, tmp_path):
    timeline = IncrementalTimeline(spark, str(tmp_path))
    loads = {
        2: [request(), request(ts=at(days=1))],
        1: [request(status=500), request(service=None)],
    }
    merged = [
        timeline.merge_load(load_id, make_records_df(spark, loads[load_id]))
        for load_id in (2, 1, 2)
    ]
    assert merged == [True, True, False]
    assert_same_rows(
        timeline.read(),
        [
            (at(), "api", 2, 1, 50.0, 2),
            (at(), None, 1, 0, 0.0, 1),
            (at(days=1), "api", 1, 0, 0.0, 2),
        ],
    )


def test_next_run_processes_shards_from_failed_run(spark, tmp_path):
    shards = {
        1: [make_json_line(), make_json_line(user_id=None)],
        2: [make_json_line(status=500)],
        3: [make_json_line(ts=at(days=1))],
    }
    lines_df = make_lines_df(spark, shards)
    totals = UserTotals(spark, str(tmp_path))

    def update(*shard_ids):
        return totals.update(lines_df, make_shards_df(spark, dict.fromkeys(shard_ids)))

    assert update(1)
    with inject_crash(files, "write_json"), pytest.raises(Crash):
        update(1, 2)
    assert update(1, 2, 3)
    assert not update(1, 2, 3)
    assert_same_rows(
        totals.read(),
        [("u1", 3, 1, 300, at(), at(days=1), 2), (None, 1, 0, 100, at(), at(), 1)],
    )


def test_single_request_update_writes_one_row_to_large_table(spark, tmp_path):
    raw_line = F.format_string(make_json_line(user_id="u%d"), "id").alias("raw_line")
    lines_df = spark.range(100_000).select(
        F.col("id").alias("line_id"), F.lit(1).alias("shard_id"), raw_line
    )
    totals = UserTotals(spark, str(tmp_path))
    totals.update(lines_df, make_shards_df(spark, {1: None}))
    files_before = list_parquet_files(tmp_path / "totals")

    totals.update(
        make_lines_df(spark, {2: [make_json_line()]}),
        make_shards_df(spark, {1: None, 2: None}),
    )
    assert rows_written_since(tmp_path / "totals", files_before) == 1
    assert_same_rows(totals.read().groupBy("requests").count(), [(1, 99_999), (2, 1)])


@pytest.mark.parametrize("control_writes", [0, 3, 4, 5])
def test_layers_are_compacted_and_applied_exactly_once_after_crash(
    spark, tmp_path, control_writes
):
    def apply_changes():
        table = LayeredTable(
            spark,
            str(tmp_path),
            COUNTERS_SCHEMA,
            lambda df: merge_counters(df, df.limit(0)),
        )
        for change_id in range(8):
            table.add(
                change_id,
                make_counters_df(spark, d1=1, d2=(-1) ** change_id).coalesce(1),
            )
        return table

    with inject_crash(files, "write_json", after=control_writes), pytest.raises(Crash):
        apply_changes()
    assert_same_rows(apply_changes().read(), [(1, 8)])
    # Layer directories are reused. An interrupted compaction is deferred until the next change,
    # which requires one extra directory.
    assert len(list(tmp_path.glob("layer-*"))) == (6 if control_writes == 4 else 5)


def test_replaced_shards_are_retracted_without_their_source_lines(spark, tmp_path):
    timeline = CorrectableTimeline(spark, str(tmp_path))
    batches = [
        (
            {
                1: [make_json_line()],
                2: [make_json_line(status=500), make_json_line(ts=at(days=1))],
            },
            {1: None, 2: None},
        ),
        (
            {3: [make_json_line(), make_json_line(service="web")]},
            {1: None, 2: None, 3: 2},
        ),
        (
            {4: [make_json_line(), make_json_line(), make_json_line(ts=at(hours=1))]},
            {1: None, 2: None, 3: 2, 4: 3},
        ),
    ]
    changed = [
        timeline.update(make_lines_df(spark, lines), make_shards_df(spark, shards))
        for lines, shards in [*batches, batches[-1]]
    ]
    assert changed == [True, True, True, False]
    assert_same_rows(
        timeline.read(),
        [(at(), "api", 3, 0, 0.0, 2), (at(hours=1), "api", 1, 0, 0.0, 0)],
    )


def test_replacement_shard_can_arrive_before_original(spark, tmp_path):
    timeline = CorrectableTimeline(spark, str(tmp_path))
    lines_df = make_lines_df(
        spark, {1: [make_json_line(status=500)], 2: [make_json_line()]}
    )
    for shards in ({}, {2: 1}, {1: None, 2: 1}):
        timeline.update(lines_df, make_shards_df(spark, shards))
    assert_same_rows(timeline.read(), [(at(), "api", 1, 0, 0.0, 0)])


@pytest.fixture
def archive(spark, tmp_path):
    rows = [
        request(ts=at(days=day), status=code)
        for day in range(3)
        for code in (200, 200, 500)
    ]
    stored = Archive(spark, str(tmp_path))
    stored.load({"records": make_records_df(spark, rows)})
    return stored


def summarize_archive_by_day(archive):
    aggregations = [F.count("*"), F.sum("requests"), F.sum("errors")]
    return archive.read().groupBy(F.day("event_day"), "tier").agg(*aggregations)


def test_reloading_a_day_leaves_other_partitions_unchanged(spark, archive, tmp_path):
    other_partition = tmp_path / "requests" / "event_day=2026-05-04"
    files_before = list_parquet_files(other_partition)
    corrected_df = make_records_df(
        spark, [request(ts=at(days=day)) for day in range(3)]
    )
    archive.load({"records": corrected_df}, days=[date(2026, 5, 5)])
    assert files_before and list_parquet_files(other_partition) == files_before
    assert_same_rows(
        summarize_archive_by_day(archive),
        [(4, "detail", 3, 3, 1), (5, "detail", 1, 1, 0), (6, "detail", 3, 3, 1)],
    )


@pytest.mark.parametrize("control_writes", range(2))
def test_retention_is_idempotent_after_crash(archive, tmp_path, control_writes):
    cutoff = date(2026, 5, 6)
    recent_partition = tmp_path / "requests" / "event_day=2026-05-06"
    files_before = list_parquet_files(recent_partition)
    with inject_crash(files, "write_json", after=control_writes), pytest.raises(Crash):
        archive.apply_retention(cutoff)
    archive.apply_retention(cutoff)
    assert archive.apply_retention(cutoff) == []
    assert files_before and list_parquet_files(recent_partition) == files_before
    assert_same_rows(
        summarize_archive_by_day(archive),
        [(4, "hourly", 1, 3, 1), (5, "hourly", 1, 3, 1), (6, "detail", 3, 3, 1)],
    )


@pytest.mark.parametrize("job", [merged_latency_percentiles])
def test_incremental_load_does_not_require_historical_requests(spark, tmp_path, job):
    rows = [
        request(ts=at(hours=hour), user_id=f"u{hour % 5}", latency_ms=float(hour))
        for hour in range(0, 48, 3)
    ]
    data_dirs = {}
    for name, subset in {"both": rows, "first": rows[:8], "second": rows[7:]}.items():
        (tmp_path / name).mkdir()
        data_dirs[name] = write_tables(tmp_path / name, request_log=as_records(subset))

    store_dir = str(tmp_path / "store")
    job(spark, data_dirs["first"], store_dir)
    updated_df = job(spark, data_dirs["second"], store_dir, days=[date(2026, 5, 5)])
    assert_same_rows(updated_df, job(spark, data_dirs["both"]))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    path, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cleanup_deletes_only_intermediate_scratch_tables(spark, tmp_path):
    def exists(df):
        return files.exists(spark, df.inputFiles()[0])

    published_df = parquet.publish(spark.range(3), "numbers", str(tmp_path))
    with scratch.workspace() as materialize_temp:
        intermediate_df = materialize_temp(published_df, "step")
        result_df = scratch.materialize(intermediate_df, "result")
    scratch.release(published_df)
    assert list(map(exists, (published_df, intermediate_df, result_df))) == [
        True,
        False,
        True,
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_falls_back_to_single_temp_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        [scratch.get_checkpoint_dir(session)]
        == [scratch.get_checkpoint_dir(session)]
        == checkpoint_dirs
    )
