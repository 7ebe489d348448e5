"""Replay of repaired lines from the quarantine table into the valid requests table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import parsing
from logtally.operators.joins import join_lookup
from logtally.operators.rejects import repair_quoted_numbers
from logtally.schema import QUARANTINE_SCHEMA, log_schema
from logtally.sources import files
from logtally.sources.parquet import list_partition_values, replace_table
from logtally.sources.scratch import materialize, release
from logtally.sources.staged_table import StagedTable

_REQUEST_SCHEMA = (
    f"line_id bigint, {log_schema()}, is_error int, is_client_error int, replay int"
)


class ParsedLogs:
    """The ``valid_requests`` and ``quarantine`` tables stored under one directory.

    Requests are partitioned by the ``replay`` that added them, with 0 for the initial load. A
    plain append could commit files left by an earlier, crashed write along with its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._requests_path = files.join_path(folder, "valid_requests")
        self._quarantine = StagedTable(
            spark, files.join_path(folder, "quarantine"), QUARANTINE_SCHEMA
        )
        self._marker = files.join_path(folder, "stored.json")

    def requests(self) -> DataFrame:
        """Read the valid requests table."""
        return self._spark.read.schema(_REQUEST_SCHEMA).parquet(self._requests_path)

    def quarantine(self) -> DataFrame:
        """Read the rejected lines from the quarantine table."""
        return self._quarantine.read()

    def is_stored(self) -> bool:
        """Return whether ``store`` has completed successfully."""
        return bool(files.read_json(self._spark, self._marker))

    def store(self, classified: DataFrame) -> None:
        """Overwrite both tables in a single pass over the classified lines."""
        self._quarantine.recover()
        files.write_json(self._spark, self._marker, {})
        lines = materialize(parsing.clear_non_rejected_text(classified), "parsed_lines")
        requests = (
            parsing.valid_requests(lines)
            .drop("shard_id")
            .withColumn("replay", F.lit(0))
        )
        replace_table(requests, self._requests_path, "replay")
        self._quarantine.create(
            parsing.select_rejected_lines(lines, "line_id", "shard_id")
        )
        files.write_json(self._spark, self._marker, {"complete": True})
        release(lines)

    def replay(self) -> DataFrame:
        """Repair lines rejected only for quoted numbers and return the requests added.

        Requests are written before their lines are removed from quarantine, and only if their
        ``line_id`` is not already stored, so an interrupted or repeated replay neither loses nor
        duplicates a line.
        """
        self._quarantine.recover()
        repair_results = materialize(
            repair_quoted_numbers(self.quarantine()), "repairs"
        )
        is_repaired = F.col("request").isNotNull()
        recovered = repair_results.filter(is_repaired).select("line_id", "request.*")
        stored_ids = self.requests().select("line_id")
        replayed_ids = join_lookup(
            stored_ids, recovered.select("line_id"), ["line_id"], "semi"
        )
        new_requests = parsing.with_error_flags(
            recovered.join(replayed_ids, "line_id", "anti")
        )
        last_replay = max(
            map(int, list_partition_values(self._spark, self._requests_path, "replay")),
            default=0,
        )
        new_requests.write.parquet(
            files.join_path(self._requests_path, f"replay={last_replay + 1}")
        )
        self._quarantine.replace_all(repair_results.filter(~is_repaired))
        release(repair_results)
        return (
            self.requests()
            .filter(F.col("replay") > last_replay)
            .select(recovered.columns)
        )
