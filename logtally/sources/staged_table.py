"""Crash-safe overwrites of a Parquet table with data derived from the same table."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.session import use_whole_file_tasks
from logtally.sources import files, parquet
from logtally.sources.ordered_files import FileLayout, write_sorted


class StagedTable:
    """A plain Parquet table at ``path``, overwritten via a staging directory. Single writer only.

    An overwrite deletes old files before the new ones are in place, so the new data is first
    staged in full next to the table and an intent file is written. A crash before that point
    leaves the table unchanged. After it, ``recover`` completes the rewrite from the staged data.

    ``partition_by`` must name a non-null, low-cardinality column, such as a date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._staged = files.join_path(f"{path}_staged", "rows")
        self._intent = files.join_path(f"{path}_staged", "intent.json")

    def read(self) -> DataFrame:
        """Return the current table contents. Call again after a rewrite."""
        return self._load(self.path)

    def create(self, df: DataFrame) -> None:
        """Write the initial data without staging, as there is no existing data to lose."""
        parquet.replace_table(self._tidy(df), self.path, self.partition_by)

    def replace_all(self, df: DataFrame, marker_path: str | None = None) -> None:
        """Overwrite the table with ``df``, then write a success marker to ``marker_path``."""
        self._stage(df)
        self._commit(whole_table=True, receipt=marker_path)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: list,
        marker_path: str | None = None,
        layout: FileLayout | None = None,
        rebalance: bool = True,
        spans: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions unchanged.

        Data read directly from the table's own files can skip ``rebalance``, avoiding a shuffle.
        If ``layout`` is set, ``write_sorted`` stages the new files, using ``spans`` if provided.
        """
        self._stage(df, rebalance, layout, spans)
        staged_partitions = parquet.list_partition_values(
            self._spark, self._staged, self.partition_by
        )
        to_truncate = sorted(set(map(str, partitions)) - set(staged_partitions))
        to_move = [name for names in self._staged_files() for name in names[1:]]
        self._commit(
            whole_table=False,
            receipt=marker_path,
            emptied=to_truncate,
            layout=layout,
            to_move=to_move,
        )

    def recover(self) -> None:
        """Complete a rewrite that was committed but interrupted. Call it before reading."""
        intent = files.read_json(self._spark, self._intent)
        if not intent:
            return
        staged_df = self._load(self._staged)
        if intent["whole_table"]:
            parquet.replace_table(staged_df, self.path, self.partition_by)
        else:
            self._publish_partitions(
                intent.get("to_move", []), bool(intent.get("layout"))
            )
        parquet.truncate_partitions(
            staged_df, self.path, self.partition_by, intent.get("emptied", [])
        )
        if intent["receipt"]:
            files.write_json(self._spark, intent["receipt"], {})
        files.write_json(self._spark, self._intent, {})

    def discard_staged(self) -> None:
        """Clear the staging directory, which otherwise retains data from the last rewrite."""
        if files.exists(self._spark, self._staged):
            self._stage(parquet.empty_dataframe(self._spark, self.schema))

    def _stage(
        self,
        df: DataFrame,
        rebalance: bool = True,
        layout: FileLayout | None = None,
        spans: DataFrame | None = None,
    ) -> None:
        if files.read_json(self._spark, self._intent):
            raise RuntimeError(
                f"{self.path} has an interrupted rewrite; call recover() first"
            )
        df = self._tidy(df, rebalance)
        if layout:
            # Clear stale partitions from an earlier rewrite so they are not published again.
            self.discard_staged()
            write_sorted(df, self._staged, self.partition_by, layout, spans)
        else:
            parquet.replace_table(df, self._staged, self.partition_by)

    def _commit(self, **intent: object) -> None:
        files.write_json(self._spark, self._intent, intent)
        self.recover()

    def _publish_partitions(self, to_move: Sequence[str], keep_layout: bool) -> None:
        """Overwrite each partition with one staged file, then move the rest without reading them."""
        # If the first file was already moved, the overwrite is done and repeating it would lose rows.
        if not (
            to_move
            and files.exists(self._spark, files.join_path(self.path, to_move[0]))
        ):
            staged_files = {name for names in self._staged_files() for name in names}
            staged_df = self._load(
                self._staged, sorted(staged_files.difference(to_move))
            )
            with use_whole_file_tasks(self._spark) if keep_layout else nullcontext():
                parquet.replace_partitions(staged_df, self.path, self.partition_by)
        for name in to_move:
            files.move(
                self._spark,
                files.join_path(self._staged, name),
                files.join_path(self.path, name),
            )
        self._spark.catalog.refreshByPath(self.path)

    def _staged_files(self) -> list[list[str]]:
        """List each staged partition's file paths relative to the table root, smallest first."""
        paths = []
        for value in parquet.list_partition_values(
            self._spark, self._staged, self.partition_by
        ):
            partition_dir = f"{self.partition_by}={value}"
            names = files.list_by_size(
                self._spark, files.join_path(self._staged, partition_dir)
            )
            paths.append([files.join_path(partition_dir, name) for name in names])
        return paths

    def _tidy(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Cast to the table schema and optionally rebalance so small files do not accumulate."""
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        return (
            typed_df.hint("rebalance", *filter(None, [self.partition_by]))
            if rebalance
            else typed_df
        )

    def _load(self, path: str, relative_paths: Sequence[str] = ()) -> DataFrame:
        reader = self._spark.read.schema(self.schema)
        if relative_paths:
            reader = reader.option("basePath", path)
        paths = [files.join_path(path, name) for name in relative_paths] or [path]
        return reader.parquet(*paths).select(*self.schema.names)
