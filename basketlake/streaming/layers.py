"""A merge-on-read table that a stream updates by appending small layers, as in an LSM tree.

Rewriting the table, or even one bucket, on every batch has a cost proportional to the table size.
Instead, each batch is compacted only with the newest layers of similar size. Layer sizes therefore
double with age, which keeps both the layer count and write amplification low.
"""

import re
from collections.abc import Callable
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlake.session import create_small_dataframe
from basketlake.sources import filesystem
from basketlake.sources.folders import Folder
from basketlake.sources.layouts import Layout

_MARKER = re.compile(r"_batches-(\d+)-(\d+)-rows-(\d+)")


class _Layer(NamedTuple):
    first_batch: int
    last_batch: int
    rows: int
    slot: int


class LayeredTable:
    """A table of the rows from all batches, with superseded rows removed by ``merge_fn``.

    ``merge_fn`` must give the same result whether or not subsets of the rows were merged first.
    It should avoid semi-joins, which Spark would repeat for every layer.

    A layer is active from when its commit marker is written until another marker covers its batches.
    Only then can its directory be reused, so an interrupted write leaves the old or the new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._merge = merge_fn

    def read(self) -> DataFrame:
        """Return the current rows by merging all active layers."""
        return self._merge(self.unmerged())

    def unmerged(self) -> DataFrame:
        """Return the union of all active layers, so callers can filter before merging."""
        return self._together(
            create_small_dataframe(self._spark, [], self._schema), self._layers()
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, skipping batches that are empty or already committed."""
        layers = self._layers()
        if (layers and layers[-1].last_batch >= batch_id) or not (
            row_count := df.count()
        ):
            return
        used_slots = {layer.slot for layer in layers}
        target = self._folder(next(slot for slot in count() if slot not in used_slots))
        layers_to_compact = []
        while layers and layers[-1].rows <= 2 * row_count:
            layers_to_compact.append(layers.pop())
            row_count += layers_to_compact[-1].rows
        target.replace(self._merge(self._together(df, layers_to_compact)))
        first_batch = (
            layers_to_compact[-1].first_batch if layers_to_compact else batch_id
        )
        marker = f"_batches-{first_batch}-{batch_id}-rows-{target.read().count()}"
        filesystem.write_marker(self._spark, f"{target.location}/{marker}")

    def _folder(self, slot: int) -> Folder:
        return Folder(
            self._spark, f"{self._location}/layer-{slot}", Layout(self._schema)
        )

    def _together(self, df: DataFrame, layers: list[_Layer]) -> DataFrame:
        layer_dfs = (self._folder(layer.slot).read() for layer in layers)
        return reduce(DataFrame.union, layer_dfs, df.select(self._schema.names))

    def _layers(self) -> list[_Layer]:
        """Return the active layers, oldest first."""
        committed_layers = [
            _Layer(*map(int, marker_match.groups()), slot=int(path.rpartition("-")[2]))
            for path in filesystem.list_subfolders(
                self._spark, self._location, "layer-*"
            )
            for marker_match in map(
                _MARKER.fullmatch, filesystem.list_names(self._spark, path)
            )
            if marker_match
        ]
        active_layers = []
        for layer in sorted(
            committed_layers, key=lambda layer: layer.last_batch, reverse=True
        ):
            if not active_layers or layer.last_batch < active_layers[-1].first_batch:
                active_layers.append(layer)
        return active_layers[::-1]
