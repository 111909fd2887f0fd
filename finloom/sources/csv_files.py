"""Readers for uploaded CSV files: UTF-8, a header row, doubled-quote escaping, and LF or CRLF line endings.

Spark parses the records, but would apply the first file's columns to every file. Each file's header is
therefore also read on the executors, and files with a different layout are aligned by column name. Hidden
files, which Spark's scan skips by name, are split into records on the executors and parsed the same way.
"""

import csv
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    from_csv,
    get,
    left,
    length,
    lit,
    max_by,
    nullif,
    regexp_count,
    regexp_replace,
    size,
    struct,
    timestamp_millis,
    to_csv,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from finloom.functions.columns import quoted
from finloom.operators.joins import lookup_join
from finloom.session import get_task_slots
from finloom.sources.landing import Landing, FileListing, open_file_system
from finloom.sources.tables import FILE_STREAM_OPTIONS

# Per-record metadata struct: path, modified_at, field_count, header_count and, when the record cannot be
# reconstructed from its fields, text.
RECORD_METADATA_COLUMN = "_record"
MAX_LAYOUTS = 1_000
CSV_GLOB = "*.csv"

HEADER_SCHEMA = pa.schema({"path": pa.string(), "header": pa.list_(pa.string())})
RECORD_TEXT_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_ms": pa.int64(), "text": pa.string()}
)
RECORDS_PER_BATCH = 10_000
UNCLOSED_QUOTE_PATTERN = re.compile(
    r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
)
# Spark only exposes a record's raw text on a schema mismatch, so an extra column is added to force one.
UNEVEN, SPARE = "_uneven_record", "_spare_field"
VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _read_header_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(uri)

    def read_header(path: str) -> list[str]:
        with fs.open_input_file(f"{root}/{path}") as file:
            text = io.TextIOWrapper(file, "utf-8-sig", errors="replace", newline="")
            return next(filter(None, csv.reader(text)), [])

    for batch in batches:
        paths = batch["path"].to_pylist()
        yield pa.record_batch(
            [paths, [read_header(path) for path in paths]], HEADER_SCHEMA
        )


def read_headers(landing: Landing, paths_df: DataFrame) -> DataFrame:
    """Return each file's ``path`` and ``header`` (empty for an empty file), reading only the start of the file."""
    return paths_df.mapInArrow(
        partial(_read_header_batches, landing.root.uri),
        from_arrow_schema(HEADER_SCHEMA),
    )


def column_names(header: Sequence[str]) -> list[str]:
    """Convert a header to unique column names, suffixing blank or duplicate names with their position."""
    names: dict[str, str] = {}
    for position, name in enumerate(header):
        while not name or name.lower() in names:
            name = f"{name}_c{position}"
        names[name.lower()] = name
    return list(names.values())


def _build_string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in names)


def _split_records(lines: Iterable[str], multiline: bool) -> Iterator[str]:
    """Yield non-blank CSV records without their trailing line endings."""
    buffer: list[str] = []
    for line in lines:
        in_quotes = multiline and UNCLOSED_QUOTE_PATTERN.fullmatch(
            f'"{line}' if buffer else line
        )
        buffer.append(line if in_quotes else line.removesuffix("\n").removesuffix("\r"))
        if not in_quotes:
            record, buffer = "".join(buffer), []
            if record if multiline else record.strip():
                yield record
    if buffer:
        yield "".join(buffer)


def _read_record_batches(
    uri: str, multiline: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['path']}") as file:
            lines = io.TextIOWrapper(
                file, "utf-8-sig", errors="replace", newline="\n" if multiline else ""
            )
            records = islice(_split_records(lines, multiline), 1, None)
            while chunk := list(islice(records, RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(
                    [entry | {"text": text} for text in chunk], RECORD_TEXT_SCHEMA
                )


def _count_fields(text: Column) -> Column:
    unquoted = regexp_replace(text, r'(?<![^,])"(?:[^"]++|"")*+"?', "")
    return regexp_count(unquoted, lit(",")) + 1


def scan_csv(
    landing: Landing,
    folder: str,
    names: Sequence[str],
    *,
    multiline: bool = True,
    stream: bool = False,
) -> DataFrame:
    """Read the CSV files under ``folder`` as a batch or stream, assigning column names by position.

    Fields are untrimmed strings. Empty and missing fields are null, and extra fields are dropped. Without
    ``multiline`` a line break always ends a record, which lets Spark split a large file across tasks.
    """
    reader = (
        landing.spark.readStream.options(**FILE_STREAM_OPTIONS)
        if stream
        else landing.spark.read
    )
    extra_column_ddl = f", {SPARE} boolean" if multiline else ""
    df = (
        reader.schema(
            f"{_build_string_schema(names)}{extra_column_ddl}, {UNEVEN} string"
        )
        .options(
            header=True,
            multiLine=multiline,
            columnNameOfCorruptRecord=UNEVEN,
            **VERBATIM_CSV_OPTIONS,
        )
        .options(
            recursiveFileLookup=True,
            pathGlobFilter=CSV_GLOB,
            **({"lineSep": "\n"} if multiline else {}),
        )
        .csv(landing.pattern(folder))
    )
    if multiline:
        df = _strip_line_endings(df, names)
    return _add_record_metadata(
        df, names, landing.source_path(), col("_metadata.file_modification_time")
    )


def _strip_line_endings(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Strip the CR left by a CRLF, preserving quoted CRs. Records are split on LF to support mixed line endings."""
    fields = [col(quoted(name)) for name in names]
    raw_text = col(UNEVEN)

    def strip_trailing_cr(index: int) -> Column:
        field = fields[index]
        is_last_unquoted = (_count_fields(raw_text) == index + 1) & ~raw_text.endswith(
            '\r"'
        )
        is_line_end = field.endswith("\r") & (
            ~raw_text.contains('\r"') | is_last_unquoted
        )
        return when(
            is_line_end, nullif(left(field, length(field) - 1), lit(""))
        ).otherwise(field)

    # A record with one extra field that is empty, true or false matches the schema, so its text must be rebuilt.
    full_text = coalesce(raw_text, to_csv(struct(*fields, SPARE), VERBATIM_CSV_OPTIONS))
    non_blank_df = df.where(~(fields[0].eqNullSafe("\r") & raw_text.eqNullSafe("")))
    return non_blank_df.withColumns(
        {name: strip_trailing_cr(i) for i, name in enumerate(names)}
        | {UNEVEN: full_text}
    )


def _read_listed_files(
    landing: Landing, files_df: DataFrame, names: Sequence[str], multiline: bool
) -> DataFrame:
    """Read the listed files directly, producing the same output as ``scan_csv``."""
    raw_df = files_df.mapInArrow(
        partial(_read_record_batches, landing.root.uri, multiline),
        from_arrow_schema(RECORD_TEXT_SCHEMA),
    )
    fields = from_csv(
        "text",
        _build_string_schema([*names, UNEVEN]),
        VERBATIM_CSV_OPTIONS | {"columnNameOfCorruptRecord": UNEVEN},
    )
    file_metadata = struct("path", timestamp_millis("modified_ms").alias("modified_at"))
    parsed_df = raw_df.select(
        fields.alias("fields"), file_metadata.alias(RECORD_METADATA_COLUMN)
    ).select("fields.*", RECORD_METADATA_COLUMN)
    return _add_record_metadata(
        parsed_df,
        names,
        col(RECORD_METADATA_COLUMN)["path"],
        col(RECORD_METADATA_COLUMN)["modified_at"],
    )


def _add_record_metadata(
    df: DataFrame, names: Sequence[str], path: Column, modified_at: Column
) -> DataFrame:
    raw_text = col(UNEVEN)
    metadata = struct(
        path.alias("path"),
        modified_at.alias("modified_at"),
        raw_text.alias("text"),
        coalesce(_count_fields(raw_text), lit(len(names))).alias("field_count"),
        lit(len(names)).alias("header_count"),
    )
    return df.select(*map(quoted, names), metadata.alias(RECORD_METADATA_COLUMN))


def field_names(df: DataFrame) -> list[str]:
    """Return the data column names, excluding the record metadata column."""
    return [name for name in df.columns if name != RECORD_METADATA_COLUMN]


def record_text(df: DataFrame) -> Column:
    """Return each record as CSV: the raw text on a field count mismatch, otherwise its serialized fields."""
    return coalesce(
        col(RECORD_METADATA_COLUMN)["text"],
        to_csv(struct(*map(quoted, field_names(df))), VERBATIM_CSV_OPTIONS),
    )


class CsvFiles:
    """The ``.csv`` files under a folder and their headers. Pass ``headers`` to avoid reading them again."""

    def __init__(self, landing: Landing, folder: str, headers: DataFrame | None = None):
        self.landing, self.folder = landing, folder
        self.headers = (
            read_headers(landing, self.listing.dealt()) if headers is None else headers
        )

    @classmethod
    def of_batch(cls, landing: Landing, folder: str, batch_df: DataFrame) -> "CsvFiles":
        """Create an instance for the source files of one ``scan_csv`` micro-batch."""
        paths_df = (
            batch_df.select(f"{RECORD_METADATA_COLUMN}.path")
            .distinct()
            .repartition(get_task_slots(landing.spark))
        )
        return cls(landing, folder, read_headers(landing, paths_df))

    @cached_property
    def listing(self) -> FileListing:
        return self.landing.listing([self.folder], CSV_GLOB)

    @cached_property
    def layouts(self) -> list[list[str]]:
        """The distinct non-empty headers, most frequent first."""
        counts_df = self.headers.where(size("header") > 0).groupBy("header").count()
        layouts = [
            row.header
            for row in counts_df.orderBy(desc("count"), "header").take(MAX_LAYOUTS + 1)
        ]
        if len(layouts) > MAX_LAYOUTS:
            raise ValueError(
                f"Over {MAX_LAYOUTS} different headers under {self.folder}; do the files lack headers?"
            )
        return layouts

    def by_position(self) -> DataFrame:
        """Read all records by field position, using the widest header as the schema."""
        widest_header = self.headers.agg(max_by("header", size("header"))).first()[0]
        return self._scan(widest_header or [""], multiline=True)

    def by_name(
        self, default_header: Sequence[str] = (), *, multiline: bool = True
    ) -> DataFrame:
        """Read all records, aligning columns by name. Falls back to ``default_header`` if there are no files."""
        return self.match_headers(
            self._scan(next(iter(self.layouts), default_header or [""]), multiline)
        )

    def match_headers(self, df: DataFrame) -> DataFrame:
        """Align ``scan_csv`` records with their source file's header, adding any extra columns."""
        scan_columns = field_names(df)
        layout_columns = [column_names(layout) for layout in self.layouts]
        if all(names == scan_columns for names in layout_columns):
            return df

        columns: dict[str, str] = {}
        for name in chain(scan_columns, *layout_columns):
            columns.setdefault(name.lower(), name)
        column_positions = [
            {name.lower(): i for i, name in enumerate(names)}
            for names in layout_columns
        ]
        positions_df = self.landing.spark.createDataFrame(
            list(zip(self.layouts, column_positions)),
            "header array<string>, place map<string, int>",
        )
        positional_columns = [f"_c{i}" for i in range(max(map(len, self.layouts)))]
        raw_df = df.select(
            col(RECORD_METADATA_COLUMN)
            .withField("text", record_text(df))
            .alias(RECORD_METADATA_COLUMN),
            f"{RECORD_METADATA_COLUMN}.path",
        )
        reparsed_df = raw_df.withColumn(
            "fields",
            from_csv(
                f"{RECORD_METADATA_COLUMN}.text",
                _build_string_schema(positional_columns),
                VERBATIM_CSV_OPTIONS,
            ),
        )
        fields = array(*(f"fields.{column}" for column in positional_columns))
        return lookup_join(
            reparsed_df,
            self.headers.join(broadcast(positions_df), "header"),
            ["path"],
            "inner",
        ).select(
            *(
                get(fields, col("place")[key]).alias(name)
                for key, name in columns.items()
            ),
            col(RECORD_METADATA_COLUMN)
            .withField("header_count", size("header"))
            .alias(RECORD_METADATA_COLUMN),
        )

    def _scan(self, header: Sequence[str], multiline: bool) -> DataFrame:
        names = column_names(header)
        df = scan_csv(self.landing, self.folder, names, multiline=multiline)
        if not self.listing.hidden_count:
            return df
        return df.union(
            _read_listed_files(
                self.landing, self.listing.dealt(only_hidden=True), names, multiline
            )
        )


def read_raw_csv(
    landing: Landing, folder: str, default_header: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV dataset with all columns as strings. Quoted fields may span lines."""
    return (
        CsvFiles(landing, folder).by_name(default_header).drop(RECORD_METADATA_COLUMN)
    )


def read_bronze_csv(
    landing: Landing, folder: str, default_header: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV dataset with all columns as strings and one record per line."""
    return (
        CsvFiles(landing, folder)
        .by_name(default_header, multiline=False)
        .drop(RECORD_METADATA_COLUMN)
    )


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as one CSV file per partition, each with a header and named in partition order."""
    df.write.options(header=True, **VERBATIM_CSV_OPTIONS).csv(folder)
