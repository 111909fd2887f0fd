"""File listing and readers for the landing zone, the directory tree where uploads arrive."""

import math
import os
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substr,
    timestamp_millis,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from finloom.functions.columns import string_array
from finloom.functions.text import file_name
from finloom.session import materialize_with_metrics, get_task_slots
from finloom.sources.location import Location, escape_glob
from finloom.sources.tables import FILE_STREAM_OPTIONS

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# One entry per listed file. A null size marks a folder that has not been listed yet.
FILE_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_ms": pa.int64(),
        "hidden": pa.bool_(),
    }
)
FILE_CONTENT_SCHEMA = FILE_ENTRY_SCHEMA.append(pa.field("content", pa.binary()))
# File and folder names that Spark's file sources skip.
HIDDEN_NAME_PATTERN = re.compile(
    r"(?s)(?!_metadata|_common_metadata)(?:_[^=]*|\..*|.*\._COPYING_)"
)
ENTRIES_PER_BATCH = 10_000
# After listing this many folders or entries, a task defers its remaining folders to the next pass.
FOLDERS_PER_TASK = 64
ENTRIES_PER_TASK = 100_000
MAX_NAMES_IN_ERROR = 20
BYTES_PER_TASK = 128 * 2**20
OPEN_COST_BYTES = 128 * 2**10


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve ``uri`` to a PyArrow file system and path, for use on executors."""
    fs, root = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
    return fs, root.rstrip("/")


def _list_children(
    fs: FileSystem, folder: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield ``(path, size, mtime_ns)`` for each child, or for ``folder`` if it is a file. Folders have no size."""
    folder_info = fs.get_file_info(folder)
    if fs.type_name == "local" and folder_info.type == FileType.Directory:
        # PyArrow loads the entire listing into memory; a local folder can be iterated lazily instead.
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_dir():
                    yield entry.path, None, None
                elif entry.is_file():
                    yield entry.path, entry.stat().st_size, entry.stat().st_mtime_ns
    else:
        for info in (
            [folder_info]
            if folder_info.is_file
            else fs.get_file_info(FileSelector(folder))
        ):
            if info.is_file or info.type == FileType.Directory:
                yield info.path, info.size, info.mtime_ns


def _list_folders(
    uri: str, name_pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List folders breadth-first, yielding matching files and any folders deferred by the per-task limits."""
    fs, root = open_file_system(uri)

    def walk(queue: deque) -> Iterator[tuple]:
        folder_budget = max(FOLDERS_PER_TASK, len(queue))
        entry_budget = ENTRIES_PER_TASK * len(queue)
        while queue and folder_budget > 0 and entry_budget > 0:
            (folder, parent_hidden), folder_budget = queue.popleft(), folder_budget - 1
            for full_path, size, mtime_ns in _list_children(
                fs, f"{root}/{folder}".rstrip("/")
            ):
                path, name, entry_budget = (
                    full_path[len(root) + 1 :],
                    full_path.rpartition("/")[2],
                    entry_budget - 1,
                )
                hidden = parent_hidden or bool(HIDDEN_NAME_PATTERN.fullmatch(name))
                if size is None and len(queue) < folder_budget:
                    queue.append((path, hidden))
                elif size is None or fnmatchcase(name, name_pattern):
                    yield path, size, mtime_ns and mtime_ns // 10**6, hidden
        yield from ((path, None, None, hidden) for path, hidden in queue)

    for batch in batches:
        entries = walk(
            deque(zip(batch["path"].to_pylist(), batch["hidden"].to_pylist()))
        )
        while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), FILE_ENTRY_SCHEMA)


def _read_files(
    uri: str, limit: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(uri)
    for batch in batches:
        for entry in batch.to_pylist():
            with fs.open_input_file(f"{root}/{entry['path']}") as file:
                content = file.read(None if limit is None else min(limit, file.size()))
            yield pa.RecordBatch.from_pylist(
                [entry | {"content": content}], FILE_CONTENT_SCHEMA
            )


@dataclass(frozen=True)
class FileListing:
    """A materialized file listing: ``path``, ``size_bytes``, ``modified_ms`` and ``hidden`` (skipped by Spark)."""

    files: DataFrame
    count: int
    hidden_count: int
    largest_bytes: int

    @property
    def tasks(self) -> int:
        """The task count needed to stay within ``BYTES_PER_TASK``, assuming every file is as big as the largest."""
        required_tasks = math.ceil(
            self.count * max(self.largest_bytes, OPEN_COST_BYTES) / BYTES_PER_TASK
        )
        return max(
            min(required_tasks, self.count), get_task_slots(self.files.sparkSession)
        )

    def dealt(self, *, only_hidden: bool = False) -> DataFrame:
        """Repartition the listing by path so the files can be read in parallel."""
        if only_hidden:
            return self.files.where("hidden").repartition(
                max(1, min(self.tasks, self.hidden_count)), "path"
            )
        return self.files.repartition(self.tasks, "path")


class Landing:
    """Readers for the files under ``root``. Every returned ``path`` is relative to it.

    Spark's file sources skip files and folders whose names start with ``_`` or ``.``, so batch reads list
    folders on the executors and read hidden files directly. Streams cannot, and fail rather than skip them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def data_set(self, name: str) -> str:
        """Return a CSV dataset's path: the folder ``csv/<name>`` if it exists, otherwise ``csv/<name>.csv``."""
        return (
            f"csv/{name}" if (self.root / f"csv/{name}").exists() else f"csv/{name}.csv"
        )

    def pattern(self, *folders: str) -> str:
        """Build a glob pattern matching the given subfolders, for use with Spark readers."""
        names = [escape_glob(folder) for folder in folders]
        return f"{self.root.pattern}/" + (
            names[0] if len(names) == 1 else "{" + ",".join(names) + "}"
        )

    def source_path(self) -> Column:
        """Return the relative path of each row's source file. Only valid in a file scan."""
        encoded = regexp_replace(col("_metadata.file_path"), r"\A[^/]*(?://[^/]*)?", "")
        decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
        return substr(
            decoded, lit(len(unquote(urlsplit(self.root.uri).path).rstrip("/")) + 2)
        )

    def listing(self, folders: Sequence[str], name_pattern: str = "*") -> FileListing:
        """Recursively list the files matching ``name_pattern`` under ``folders``. At least one folder must exist.

        Each task lists a bounded part of the tree, and unvisited folders are repartitioned for another pass.
        """
        existing_folders = [
            folder for folder in folders if (self.root / folder).exists()
        ]
        if not existing_folders:
            raise FileNotFoundError(
                f"None of {', '.join(folders)} exists under {self.root}"
            )
        pending_df = self.spark.range(1, numPartitions=1).select(
            explode(string_array(existing_folders)).alias("path"),
            lit(False).alias("hidden"),
        )
        is_file = col("size_bytes").isNotNull()
        metrics = (
            count_if(~is_file),
            count_if(is_file),
            count_if(is_file & col("hidden")),
            F.max("size_bytes"),
        )
        pass_results = []
        pending_count = len(existing_folders)
        while pending_count:
            listing_df = pending_df.mapInArrow(
                partial(_list_folders, self.root.uri, name_pattern),
                from_arrow_schema(FILE_ENTRY_SCHEMA),
            )
            entries_df, pending_count, *file_stats = materialize_with_metrics(
                listing_df, *metrics
            )
            pass_results.append(
                [entries_df.where(is_file), *(value or 0 for value in file_stats)]
            )
            num_partitions = max(
                get_task_slots(self.spark), (pending_count or 0) // FOLDERS_PER_TASK
            )
            pending_df = entries_df.where(~is_file).repartition(num_partitions, "path")
        file_dfs, file_counts, hidden_counts, max_sizes = zip(*pass_results)
        return FileListing(
            reduce(DataFrame.union, file_dfs),
            sum(file_counts),
            sum(hidden_counts),
            max(max_sizes),
        )

    def list_files(self, folder: str = "") -> DataFrame:
        """Recursively list the ``path`` and ``size_bytes`` of every file under ``folder``."""
        return self.listing([folder]).files.select("path", "size_bytes")

    def require_streamable(self, folders: Sequence[str], name_pattern: str) -> None:
        """Raise ``ValueError`` with example paths if a file stream would skip any matching files."""
        if not any((self.root / folder).exists() for folder in folders):
            return
        listing = self.listing(folders, name_pattern)
        if listing.hidden_count:
            names = [
                row.path
                for row in listing.files.where("hidden")
                .orderBy("path")
                .take(MAX_NAMES_IN_ERROR)
            ]
            raise ValueError(
                f"A stream cannot read {listing.hidden_count} files, such as {', '.join(names)}. "
                "Rename them so that no name in their path starts with _ or ."
            )

    def text_files(
        self, folder: str, suffix: str = ".txt", max_bytes: int | None = None
    ) -> DataFrame:
        """Read each text file as a row of ``path``, ``filename``, ``size_bytes``, ``truncated`` and ``content``.

        Invalid UTF-8, including a character split by ``max_bytes``, is replaced with U+FFFD. Bytes beyond
        the limit are never fetched.
        """
        return self._contents(
            self.listing([folder], f"*{suffix}").dealt(), max_bytes
        ).select(
            "path",
            file_name(col("path")).alias("filename"),
            "size_bytes",
            (length("content") < col("size_bytes")).alias("truncated"),
            make_valid_utf8(col("content").cast("string")).alias("content"),
        )

    def binary_files(
        self, folders: Sequence[str], name_pattern: str, *, stream: bool = False
    ) -> DataFrame:
        """Read the bytes and metadata of each non-empty file under ``folders`` as a batch or stream."""

        def select_non_empty_files(
            files_df: DataFrame, path: Column, modified_at: Column, size: Column
        ) -> DataFrame:
            metadata = {
                "path": path,
                "file_name": file_name(path),
                "modified_at": modified_at,
                "size_bytes": size,
            }
            return files_df.where(size > 0).select(
                *(value.alias(name) for name, value in metadata.items()), "content"
            )

        reader = (
            self.spark.readStream.options(**FILE_STREAM_OPTIONS)
            if stream
            else self.spark.read
        )
        scan_df = (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .options(recursiveFileLookup=True, pathGlobFilter=name_pattern)
            .load(self.pattern(*folders))
        )
        visible_df = select_non_empty_files(
            scan_df, self.source_path(), col("modificationTime"), col("length")
        )
        if stream:
            return visible_df
        listing = self.listing(folders, name_pattern)
        # Coalesce to avoid small output files: Spark assigns at most 32 input files per task, however small they are.
        visible_df = visible_df.coalesce(listing.tasks)
        if not listing.hidden_count:
            return visible_df
        hidden_df = self._contents(listing.dealt(only_hidden=True), None)
        return visible_df.union(
            select_non_empty_files(
                hidden_df,
                col("path"),
                timestamp_millis("modified_ms"),
                col("size_bytes"),
            )
        )

    def _contents(self, files_df: DataFrame, max_bytes: int | None) -> DataFrame:
        return files_df.mapInArrow(
            partial(_read_files, self.root.uri, max_bytes),
            from_arrow_schema(FILE_CONTENT_SCHEMA),
        )
