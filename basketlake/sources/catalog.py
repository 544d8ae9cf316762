"""External catalog tables, which are queryable by name and retain their files when dropped."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from basketlake.sources.filesystem import qualify_path
from basketlake.sources.folders import (
    ALL_PARTITIONS,
    Folder,
    Partition,
    parse_partition,
)
from basketlake.sources.layouts import Layout

_PARTITIONS_PER_STATEMENT = 500


class MissingTableError(LookupError):
    """Raised when a required table is not in the catalog."""


@dataclass(frozen=True)
class TableAddress:
    """A table identifier, with optional locations for creating the table and its database."""

    database: str
    table: str
    location: str | None = None
    database_location: str | None = None

    @property
    def name(self) -> str:
        """The qualified name, quoted for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _layout_signature(layout: Layout) -> str:
    """Summarize the file format, partition keys and schema for write compatibility checks."""
    columns = sorted(column.simpleString().lower() for column in layout.schema)
    return f"{layout.file_format} by {layout.partition_keys} with {columns}"


def _build_create_statement(name: str, location: str, layout: Layout) -> str:
    columns = [
        f"{_quote_identifier(column.name)} {column.dataType.simpleString()}"
        + (
            f" COMMENT {_quote_literal(comment)}"
            if (comment := layout.comments.get(column.name))
            else ""
        )
        for column in layout.schema
    ]
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)})",
        f"USING {layout.file_format}",
    ]
    if layout.options:
        options = (
            f"{_quote_literal(key)} {_quote_literal(value)}"
            for key, value in layout.options.items()
        )
        clauses.append(f"OPTIONS ({', '.join(options)})")
    if layout.partition_keys:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, layout.partition_keys))})"
        )
    return " ".join([*clauses, f"LOCATION {_quote_literal(location)}"])


class Table(Folder):
    """A folder with a catalog entry. Each write registers the partitions that it adds."""

    def __init__(self, spark: SparkSession, name: str, location: str, layout: Layout):
        super().__init__(spark, location, layout)
        self.name = name

    @classmethod
    def open(
        cls, spark: SparkSession, address: TableAddress, layout: Layout | None = None
    ) -> "Table":
        """Open a table at its registered location, validating it against ``layout`` if given."""
        if not spark.catalog.tableExists(address.name):
            raise MissingTableError(f"The catalog has no table {address.name}")
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {address.name} AS JSON").first()[0]
        )
        catalog_layout = Layout(
            spark.table(address.name).schema,
            tuple(metadata.get("partition_columns", ())),
            metadata["provider"].lower(),
            metadata.get("storage_properties", {}),
        )
        if layout and _layout_signature(layout) != _layout_signature(catalog_layout):
            raise ValueError(
                f"{address.name} is {_layout_signature(catalog_layout)}; expected {_layout_signature(layout)}"
            )
        return cls(spark, address.name, metadata["location"], layout or catalog_layout)

    @classmethod
    def ensure(
        cls, spark: SparkSession, address: TableAddress, layout: Layout
    ) -> "Table":
        """Open a table, or create it and its database and register any existing partitions."""
        if spark.catalog.tableExists(address.name):
            return cls.open(spark, address, layout)
        if not address.location:
            raise MissingTableError(
                f"{address.name} does not exist; give a location to create it"
            )
        db_location = address.database_location
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(address.database)}"
            + (
                f" LOCATION {_quote_literal(qualify_path(spark, db_location))}"
                if db_location
                else ""
            )
        )
        spark.sql(
            _build_create_statement(
                address.name, qualify_path(spark, address.location), layout
            )
        )
        table = cls.open(spark, address, layout)
        table.register_folders()
        return table

    def read(self, partitions: Sequence[Partition] = ALL_PARTITIONS) -> DataFrame:
        """Read the given partitions from storage, or by default the whole table via the catalog."""
        if partitions is ALL_PARTITIONS:
            return self.spark.table(self.name).select(self.columns)
        return super().read(partitions)

    def registered_partitions(self) -> list[Partition]:
        """Return the partitions registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [parse_partition(path, len(self.keys)) for (path,) in partition_rows]

    def add_partitions(self, partitions: Iterable[Partition]) -> None:
        """Register partitions, skipping any that are already in the catalog."""
        self._alter("ADD IF NOT EXISTS", " ", partitions)
        self.spark.catalog.refreshTable(self.name)

    def register_folders(self) -> None:
        """Register every partition found in storage."""
        self._register(ALL_PARTITIONS)

    def _register(
        self, prefixes: Sequence[Partition], drop_missing: bool = False
    ) -> None:
        if self.keys and prefixes:
            stored = set(self.stored_partitions(prefixes))
            self._alter("ADD IF NOT EXISTS", " ", stored)
            if drop_missing:
                missing = set(self.registered_partitions()) - stored
                stale = [
                    p
                    for p in missing
                    if any(p[: len(prefix)] == prefix for prefix in prefixes)
                ]
                self._alter("DROP IF EXISTS", ", ", stale)
        self.spark.catalog.refreshTable(self.name)

    def _alter(
        self, action: str, separator: str, partitions: Iterable[Partition]
    ) -> None:
        def format_partition_spec(partition: Partition) -> str:
            pairs = zip(
                map(_quote_identifier, self.keys), map(_quote_literal, partition)
            )
            return f"PARTITION ({', '.join(map(' = '.join, pairs))})"

        for specs in batched(
            map(format_partition_spec, partitions), _PARTITIONS_PER_STATEMENT
        ):
            self.spark.sql(f"ALTER TABLE {self.name} {action} {separator.join(specs)}")
