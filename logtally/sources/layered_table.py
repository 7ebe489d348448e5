"""A merge-on-read table whose write cost scales with the change size, not the table size."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.sources import files, parquet

_LAYERS_PER_MERGE = 4


class LayeredTable:
    """A single-writer table that stores numbered changes as Parquet layers, merged on read.

    ``resolve`` reduces rows from any layers to fewer rows with the same schema, for example by
    summing per key. Newer layers are compacted into an older one once their total size reaches
    its size, so each row is rewritten only O(log n) times. If ``order`` is given, layers are sorted
    by that column, which lets filters on it skip most of the data.

    A layer is committed once the manifest lists it. New layers never overwrite committed ones, and
    the manifest alternates between two files, so a crash always leaves the last commit intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
        order: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._resolve = resolve
        self._order = order

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows. ``predicate`` runs pre-merge, so must keep or drop whole keys."""
        df = self._load(self._manifest()["layers"])
        return self._resolve(df if predicate is None else df.filter(predicate))

    def last_change(self) -> int | None:
        """Return the ID of the latest committed change, if any."""
        return self._manifest()["change"]

    def has_applied(self, change_id: int) -> bool:
        """Return whether this change, or a later one, has been committed."""
        return (
            last_change_id := self.last_change()
        ) is not None and change_id <= last_change_id

    def add(self, change_id: int, df: DataFrame | None) -> None:
        """Commit a change, which may have no rows, unless it has already been applied."""
        if self.has_applied(change_id):
            return
        layers = self._manifest()["layers"]
        if df is not None:
            layers.append(self._write(df, layers))
        self._commit(change_id, layers)
        for start in range(len(layers) - _LAYERS_PER_MERGE + 1):
            if layers[start]["bytes"] <= sum(
                layer["bytes"] for layer in layers[start + 1 :]
            ):
                compacted_layer = self._write(
                    self._resolve(self._load(layers[start:])), layers
                )
                self._commit(change_id, [*layers[:start], compacted_layer])
                return

    def replace(self, change_id: int, df: DataFrame) -> None:
        """Replace all layers with ``df``, which may be derived from them. For small tables."""
        if not self.has_applied(change_id):
            self._commit(change_id, [self._write(df, self._manifest()["layers"])])

    def _write(self, df: DataFrame, committed_layers: list[dict]) -> dict:
        used_names = {layer["name"] for layer in committed_layers}
        name = next(
            name for name in map("layer-{}".format, count()) if name not in used_names
        )
        df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self._schema]
        )
        path = files.join_path(self._folder, name)
        parquet.replace_table(df.orderBy(self._order) if self._order else df, path)
        return {"name": name, "bytes": files.size(self._spark, path)}

    def _load(self, layers: list[dict]) -> DataFrame:
        if not layers:
            return parquet.empty_dataframe(self._spark, self._schema)
        paths = [files.join_path(self._folder, layer["name"]) for layer in layers]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _manifest(self) -> dict:
        manifests = [
            files.read_json(self._spark, self._manifest_path(slot)) for slot in (0, 1)
        ]
        initial = {"version": 0, "change": None, "layers": []}
        return max(
            filter(None, manifests),
            key=lambda manifest: manifest["version"],
            default=initial,
        )

    def _commit(self, change_id: int, layers: list[dict]) -> None:
        version = self._manifest()["version"] + 1
        manifest = {"version": version, "change": change_id, "layers": layers}
        files.write_json(self._spark, self._manifest_path(version % 2), manifest)

    def _manifest_path(self, slot: int) -> str:
        return files.join_path(self._folder, f"manifest-{slot}.json")
