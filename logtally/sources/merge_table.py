"""A Parquet table that applies each change exactly once by ID, even across crashes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sources import files, parquet
from logtally.sources.scratch import cached
from logtally.sources.staged_table import StagedTable

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class MergeTable:
    """Plain Parquet in ``<folder>/rows``, with per-change commit markers in ``<folder>/applied``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._table = StagedTable(
            spark, files.join_path(folder, "rows"), schema, partition_by
        )
        self._receipts = files.join_path(folder, "applied")

    def read(self) -> DataFrame:
        """Read the table, which is empty until the first change is applied."""
        if self._is_new():
            return parquet.empty_dataframe(self._spark, self._table.schema)
        return self._table.read()

    def applied_changes(self) -> list[str]:
        """Complete any interrupted commit, then return the IDs of all applied changes."""
        self._table.recover()
        return files.list_names(self._spark, self._receipts)

    def has_applied(self, change_id: str) -> bool:
        """Complete any interrupted commit, then return whether this change has been applied."""
        self._table.recover()
        return files.exists(self._spark, files.join_path(self._receipts, change_id))

    def merge(self, change_id: str, updates_df: DataFrame, combine: Combine) -> bool:
        """Apply a change idempotently by ID (such as "load-7") and return whether it was new.

        ``combine`` receives the existing rows of the partitions present in ``updates_df``, followed
        by ``updates_df``. It returns the full new contents of those partitions. Other partitions
        are neither read nor written.
        """
        if self.has_applied(change_id):
            return False
        table = self._table
        marker_path = files.join_path(self._receipts, change_id)
        if self._is_new():
            table.create(combine(self.read(), updates_df))
            files.write_json(self._spark, marker_path, {})
        elif table.partition_by is None:
            table.replace_all(combine(table.read(), updates_df), marker_path)
        else:
            with cached(updates_df):
                affected_partitions = updates_df.agg(
                    F.collect_set(table.partition_by)
                ).first()[0]
                existing_df = table.read().filter(
                    F.col(table.partition_by).isin(affected_partitions)
                )
                table.replace_partitions(
                    combine(existing_df, updates_df), affected_partitions, marker_path
                )
        return True

    def skip(self, change_id: str) -> None:
        """Mark a change as applied without modifying any rows."""
        if self._is_new():
            self._table.create(self.read())
        files.write_json(self._spark, files.join_path(self._receipts, change_id), {})

    def _is_new(self) -> bool:
        return not files.has_entries(self._spark, self._receipts)
