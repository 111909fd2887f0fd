"""Manage named Parquet tables in a single Spark catalog schema."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finloom.functions.columns import quoted, sql_text
from finloom.session import run_concurrently
from finloom.sources.location import Journal, Location

log = logging.getLogger(__name__)

# Table names cannot contain a dot, so this suffix never collides with a managed table's directory.
VERSIONS_DIR_SUFFIX = ".versions"
VERSION_PREFIX = "version-"
REPLACED_INFIX = "_replaced_"
INVENTORY_SCHEMA = pa.schema(
    {"table_name": pa.string(), "row_count": pa.int64(), "error": pa.string()}
)


class Warehouse:
    """A catalog schema for job output tables, created if it does not exist.

    Tables are replaced by writing a new directory and then updating the catalog location, so a failed
    job leaves the previous version readable and no files are deleted. Each table also records its current
    location in a journal. A later session uses it to register tables missing from the catalog, either
    because there is no metastore or because a job was interrupted during a schema change.
    """

    def __init__(self, spark: SparkSession, schema: str, folder: str | None = None):
        self.spark = spark
        self.schema = ".".join(quoted(part) for part in schema.split("."))
        location_clause = (
            f"LOCATION {sql_text(Location(spark, folder))}" if folder else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} {location_clause}")
        self.folder = Location(
            spark, folder or spark.catalog.getDatabase(self.schema).locationUri
        )
        for name in self._stored_names():
            if not spark.catalog.tableExists(self._full_name(name)) and (
                entry := self._journal(name).latest()
            ):
                self._register(name, entry)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty schema in the session's shared directory."""
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex}",
            Location.scratch(spark, "warehouse").path,
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._full_name(name))

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables registered in this schema."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.schema}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def table_folder(self, name: str) -> Location:
        """Return the table's storage location from the catalog."""
        return Location(self.spark, self._describe(name)["Location"])

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Location:
        """Write a new version of a table without publishing it."""
        folder = self._home(name).fresh_child(VERSION_PREFIX)
        df.write.partitionBy(*partition_by).parquet(folder.path)
        return folder

    def publish(
        self,
        name: str,
        folder: Location,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Register the Parquet files in ``folder`` as table ``name``, replacing any existing table."""
        entry = {
            "folder": folder.path,
            "columns": schema.toNullable().toDDL(),
            "partition_by": partition_by,
        }
        if not folder.exists():
            folder.make_folder()
        self._journal(name).append(entry)
        self._register(name, entry)
        log.info("Wrote table %s", self._full_name(name))
        return self.table(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create a table or replace its data and schema, and return the stored table."""
        return self.publish(
            name, self.stage(name, df, partition_by), df.schema, partition_by
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run ``replace`` concurrently for several independent tables."""
        stored_dfs = run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, stored_dfs))

    def inventory(self) -> DataFrame:
        """Return each table's row count, or its error message if it cannot be read."""
        counts = run_concurrently(
            self.spark, [partial(self._count, name) for name in self.table_names()]
        )
        return self.spark.createDataFrame(
            pa.Table.from_pylist(counts, INVENTORY_SCHEMA)
        )

    def superseded_folders(self, name: str) -> list[str]:
        """List a table's old and incomplete version directories, which a retention policy may delete between runs."""
        entries = filter(
            None, (self._journal(table).latest() for table in self._stored_names())
        )
        active_paths = [entry["folder"] for entry in entries] + [
            self.table_folder(t).path for t in self.table_names()
        ]
        versions_dir = self._home(name)
        versions = [
            f"{versions_dir}/{child}"
            for child in versions_dir.names()
            if child.startswith(VERSION_PREFIX)
        ]
        replaced_pattern = re.compile(
            re.escape(name + REPLACED_INFIX) + "[0-9a-f]{32}", re.IGNORECASE
        )
        versions += [
            f"{self.folder}/{child}"
            for child in self.folder.names()
            if replaced_pattern.fullmatch(child)
        ]
        return [
            version
            for version in versions
            if not any(path.startswith(version) for path in active_paths)
        ]

    def _full_name(self, name: str) -> str:
        return f"{self.schema}.{quoted(name)}"

    def _home(self, name: str) -> Location:
        return self.folder / f"{name}{VERSIONS_DIR_SUFFIX}"

    def _stored_names(self) -> list[str]:
        return [
            name.removesuffix(VERSIONS_DIR_SUFFIX)
            for name in self.folder.names()
            if name.endswith(VERSIONS_DIR_SUFFIX)
        ]

    def _journal(self, name: str) -> Journal:
        return Journal(self._home(name) / "_journal")

    def _describe(self, name: str) -> dict[str, str]:
        return dict(
            row[:2]
            for row in self.spark.sql(
                f"DESC EXTENDED {self._full_name(name)}"
            ).collect()
        )

    def _partition_clauses(self, table: str) -> Iterator[str]:
        for (spec,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect():
            values = (map(unquote, part.split("=")) for part in spec.split("/"))
            yield f"PARTITION ({', '.join(f'{quoted(key)} = {sql_text(value)}' for key, value in values)})"

    def _unregister(self, name: str, managed: bool, partitioned: bool) -> None:
        """Drop a table from the catalog without deleting its files."""
        table = self._full_name(name)
        if managed:
            # Dropping a managed table deletes its data, so rename it and point it at an unused location first.
            renamed_table = self._full_name(f"{name}{REPLACED_INFIX}{uuid.uuid4().hex}")
            self.spark.sql(f"ALTER TABLE {table} RENAME TO {renamed_table}")
            unused_location = sql_text(self._home(name).fresh_child("unused-"))
            for partition_clause in [
                *(self._partition_clauses(renamed_table) if partitioned else []),
                "",
            ]:
                self.spark.sql(
                    f"ALTER TABLE {renamed_table} {partition_clause} SET LOCATION {unused_location}"
                )
            table = renamed_table
        self.spark.sql(f"DROP TABLE {table}")

    def _register(self, name: str, entry: dict) -> None:
        table = self._full_name(name)
        partition_cols = ", ".join(map(quoted, entry["partition_by"]))
        if self.spark.catalog.tableExists(table):
            metadata = self._describe(name)
            is_unpartitioned = (
                not partition_cols and "# Partition Information" not in metadata
            )
            is_external_parquet = (metadata["Type"], metadata.get("Provider")) == (
                "EXTERNAL",
                "parquet",
            )
            if (
                is_unpartitioned
                and is_external_parquet
                and self.table(name).schema.toDDL() == entry["columns"]
            ):
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION {sql_text(entry['folder'])}"
                )
                self.spark.catalog.refreshTable(table)
                return
            self._unregister(
                name,
                metadata["Type"] == "MANAGED",
                "# Partition Information" in metadata,
            )
        self.spark.sql(
            f"CREATE TABLE {table} ({entry['columns']}) USING parquet "
            f"{f'PARTITIONED BY ({partition_cols})' if partition_cols else ''} LOCATION {sql_text(entry['folder'])}"
        )
        if partition_cols:
            self.spark.catalog.recoverPartitions(table)

    def _count(self, name: str) -> dict:
        try:
            return {"table_name": name, "row_count": self.table(name).count()}
        except (PySparkException, Py4JJavaError) as exc:
            log.warning("Cannot read table %s", self._full_name(name))
            cause = (
                exc.java_exception.getMessage()
                if isinstance(exc, Py4JJavaError)
                else exc
            )
            return {"table_name": name, "error": str(cause).partition("\n")[0]}
