"""Streaming ingestion of CSV uploads. Files must not change once they have landed."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, monotonically_increasing_id

from finloom.functions.columns import quoted
from finloom.jobs.ingestion import DATA_SETS
from finloom.operators.expectations import first_failed_rule
from finloom.operators.uploads import apply_types, infer_types, classify_record_length
from finloom.operators.versions import dedup_by_key, upsert
from finloom.session import run_concurrently
from finloom.sources.csv_files import (
    CSV_GLOB,
    RECORD_METADATA_COLUMN,
    CsvFiles,
    column_names,
    record_text,
    scan_csv,
)
from finloom.sources.incremental import AppendTable, MergeTable
from finloom.sources.landing import Landing
from finloom.sources.location import Journal, Location
from finloom.streaming.job import StreamJob, cached

LOANS_DATASET = "treasury_loans_raw"
# Column types that consumers of the loan table rely on, regardless of the values in the initial uploads.
LOAN_TYPES = {
    "Loan_Id": "bigint",
    "Principal": "double",
    "Rate_Pct": "double",
    "Maturity": "date",
    "Secured": "boolean",
}


class TypedCsvStream(StreamJob):
    """Appends typed records from each new ``data_set`` file to ``table``, along with their source ``path``.

    The schema is inferred from the files present on the first run and then pinned, so later values that
    cannot be cast become null instead of changing a column's type. ``hints`` override the inferred types,
    since a single malformed value in the initial files would otherwise pin a column as string.
    """

    def __init__(
        self,
        folder: Location,
        landing: Landing,
        data_set: str,
        hints: Mapping[str, str] | None = None,
    ):
        super().__init__(folder)
        self.landing = landing
        self.source = f"csv/{data_set}"
        self.table = AppendTable(folder / "table")
        schema_journal = Journal(folder / "column_types")
        if schema_journal.latest() is None:
            types = self._infer_types() or dict.fromkeys(
                DATA_SETS.get(data_set, ()), "string"
            )
            if not types:
                raise FileNotFoundError(
                    f"No CSV file to take the columns from under {landing.root / self.source}"
                )
            schema_journal.append(
                {
                    name: (hints or {}).get(name, data_type)
                    for name, data_type in types.items()
                }
            )
        self.types: dict[str, str] = schema_journal.latest()

    def _infer_types(self) -> dict[str, str]:
        files = CsvFiles(self.landing, self.source)
        if not files.layouts:
            return {}
        inferred_df = infer_types(
            files.by_position(), files.headers, lit(self.source).alias("data_set")
        )
        types = dict(inferred_df.select("column_name", "inferred_type").collect())
        header = files.layouts[0]
        return {
            name: types[raw_name]
            for name, raw_name in zip(column_names(header), header)
        }

    def check_source(self) -> None:
        self.landing.require_streamable([self.source], CSV_GLOB)

    def arrivals(self) -> DataFrame:
        """Return the input stream for this job."""
        return scan_csv(self.landing, self.source, list(self.types), stream=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            records = CsvFiles.of_batch(self.landing, self.source, batch).match_headers(
                batch
            )
            typed_df = apply_types(records, self.types)
            self.table.append(
                typed_df.select(
                    *map(quoted, self.types), f"{RECORD_METADATA_COLUMN}.path"
                ),
                batch_id,
            )


class CsvMergeStream(StreamJob):
    """Upserts the latest record per ``key`` into ``table`` and appends invalid records to ``quarantine``.

    The latest record is the last one in the most recently modified file, so an older, late-arriving
    file never overwrites newer records.
    """

    def __init__(
        self,
        folder: Location,
        landing: Landing,
        data_set: str = "pnl_raw",
        header: Sequence[str] = DATA_SETS["pnl_raw"],
        key: str = "Line_Id",
    ):
        super().__init__(folder)
        self.landing = landing
        self.source = f"csv/{data_set}"
        self.header = header
        self.key = key
        self.table = MergeTable(folder / "table", [key])
        self.quarantine = AppendTable(folder / "quarantine")

    def check_source(self) -> None:
        self.landing.require_streamable([self.source], CSV_GLOB)

    def arrivals(self) -> DataFrame:
        """Return the input stream for this job."""
        return scan_csv(self.landing, self.source, self.header, stream=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Each file is read by a single task, so these IDs preserve row order within a file.
        indexed_df = batch.withColumn(
            RECORD_METADATA_COLUMN,
            col(RECORD_METADATA_COLUMN).withField(
                "position", monotonically_increasing_id()
            ),
        )
        with cached(indexed_df):
            records = CsvFiles.of_batch(
                self.landing, self.source, indexed_df
            ).match_headers(indexed_df)
            steps = (self._set_aside, self._merge)
            run_concurrently(
                self.folder.spark, [partial(step, records, batch_id) for step in steps]
            )

    def _rejected_by(self) -> Column:
        return first_failed_rule(
            {
                "field_count": classify_record_length() == "good",
                "has_key": isnotnull(self.key),
            }
        )

    def _set_aside(self, records: DataFrame, batch_id: int) -> None:
        validation_df = records.select(
            f"{RECORD_METADATA_COLUMN}.path",
            self._rejected_by().alias("rejected_by"),
            record_text(records).alias("raw_text"),
        )
        self.quarantine.append(validation_df.dropna(subset="rejected_by"), batch_id)

    def _merge(self, records: DataFrame, batch_id: int) -> None:
        version_cols = ["modified_at", "path"]
        metadata_cols = [
            f"{RECORD_METADATA_COLUMN}.{name}" for name in (*version_cols, "position")
        ]
        valid_df = records.where(self._rejected_by().isNull()).select(
            *self.header, *metadata_cols
        )
        latest_df = dedup_by_key(
            valid_df, [self.key], [*version_cols, "position"]
        ).drop("position")
        self.table.merge(
            latest_df, partial(upsert, keys=[self.key], version=version_cols), batch_id
        )
