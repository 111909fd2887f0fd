"""Compact binary storage for the token ids of a corpus, with random access that decodes only the requested tokens.

A token set is a directory with ``files/*.dac`` and a Parquet ``manifest``, which lists the files in order.
Documents never span files. Each file starts with ``MAGIC``, the header size as a 64-bit integer, and
the header: a JSON list of each array's dtype and length. The arrays follow, each padded to 8 bytes:
document ids, their null mask, document offsets, the file's distinct token ids by descending frequency,
and the levels of the directly addressable codes that store each token's rank in that list.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from finloom.llm import addressable_codes as codes
from finloom.llm.columns import text_bytes
from finloom.llm.frames import running_offsets
from finloom.llm.ragged import Ragged, lengths_to_offsets
from finloom.llm.tasks import batch_builder, iter_slices
from finloom.llm.tokenizing import ID_TYPE, SharedTokenizer
from finloom.operators.joins import lookup_join
from finloom.session import materialize, get_shuffle_partitions
from finloom.sources.location import Location

MAGIC = b"TOKDAC\x00\x01"
ALIGNMENT = 8
FILE_TOKENS = 2**22
TEXT_BYTES_PER_TASK = 32 * 2**20
FILES_SCHEMA = "file string, n_docs bigint, n_tokens bigint, n_bytes bigint, first_doc_id bigint, last_doc_id bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
TOKENS_SCHEMA = "position bigint, token_id bigint"


@dataclass(frozen=True)
class TokenFile:
    """The arrays of one token file. After ``open`` they are views of its contents, memory-mapped where possible."""

    doc_ids: np.ndarray
    id_is_null: np.ndarray
    offsets: np.ndarray
    by_frequency: np.ndarray
    levels: list[codes.Level]

    @classmethod
    def of(cls, doc_ids: pa.Array, token_ids: Ragged) -> "TokenFile":
        counts = np.bincount(token_ids.values)
        by_frequency = np.argsort(-counts, kind="stable")
        levels = codes.encode(
            np.argsort(by_frequency).astype(np.uint32).take(token_ids.values)
        )
        used_ids = by_frequency[: np.count_nonzero(counts)].astype(ID_TYPE)
        return cls(
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_null()),
            token_ids.offsets,
            used_ids,
            levels,
        )

    @classmethod
    def open(cls, uri: str) -> "TokenFile":
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(path)
        ) as file:
            content = memoryview(file.read_buffer()).cast("B")
        if content[: len(MAGIC)] != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        header_start = len(MAGIC) + ALIGNMENT
        position = header_start + int.from_bytes(
            content[len(MAGIC) : header_start], "little"
        )
        arrays = []
        for dtype, length in json.loads(bytes(content[header_start:position])):
            position += -position % ALIGNMENT
            arrays.append(np.frombuffer(content, dtype, length, position))
            position += arrays[-1].nbytes
        step = len(codes.Level._fields)
        return cls(
            *arrays[:4],
            [codes.Level(*arrays[i : i + step]) for i in range(4, len(arrays), step)],
        )

    def write(self, file: BinaryIO) -> None:
        arrays = [
            self.doc_ids,
            self.id_is_null,
            self.offsets,
            self.by_frequency,
            *chain(*self.levels),
        ]
        header = json.dumps(
            [(array.dtype.str, len(array)) for array in arrays]
        ).encode()
        for part in [
            MAGIC,
            len(header).to_bytes(ALIGNMENT, "little"),
            header,
            *(array.tobytes() for array in arrays),
        ]:
            file.write(part + bytes(-len(part) % ALIGNMENT))

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        return self.by_frequency.take(codes.access(self.levels, positions))

    def tokens(self, start: int, count: int) -> np.ndarray:
        return self.by_frequency.take(codes.access_range(self.levels, start, count))


def _batch_by_token_count(
    slices: Iterable[tuple[pa.Array, Ragged]], target_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield batches of whole documents, flushing each once it reaches ``target_tokens``. The last may be smaller."""
    doc_ids = pa.array([], pa.int64())
    token_ids = Ragged(np.zeros(0, ID_TYPE), lengths_to_offsets([]))
    for new_doc_ids, new_token_ids in slices:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        token_ids = Ragged(
            np.append(token_ids.values, new_token_ids.values),
            lengths_to_offsets(np.append(token_ids.lengths, new_token_ids.lengths)),
        )
        while len(token_ids.values) >= target_tokens:
            num_docs = int(np.searchsorted(token_ids.offsets, target_tokens))
            yield doc_ids[:num_docs], token_ids.rows(0, num_docs)
            doc_ids = doc_ids[num_docs:]
            token_ids = token_ids.rows(num_docs, len(token_ids))
    if len(token_ids):
        yield doc_ids, token_ids


def write_token_set(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id`` in ascending ``doc_id`` order, and return the manifest.

    Texts are range-partitioned and sorted once, and each task tokenizes its partition and writes files of about
    ``file_tokens`` tokens. Each task attempt uses unique file names, and the manifest, which is written last,
    lists only the files from successful attempts. An existing token set is never overwritten.

    A null or empty text is written as just ``end_id``. Null document ids sort first. Rows with duplicate ids are
    all written, ordered by text hash. Tasks write through PyArrow, which must be able to access ``path``.
    """
    spark = docs.sparkSession
    root = Location(spark, path)
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    if (root / "manifest").exists():
        raise FileExistsError(f"{root} already holds a token set")
    (root / "files").make_folder()
    folder_uri = (root / "files").uri
    build_batch = batch_builder(FILES_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
        slices = (
            (doc_ids, tokenizer.encode(texts).append(end_id))
            for (doc_ids,), texts in iter_slices(batches)
        )
        for doc_ids, token_ids in _batch_by_token_count(slices, file_tokens):
            name = f"{uuid.uuid4().hex}.dac"
            with filesystem.open_output_stream(f"{folder}/{name}") as file:
                TokenFile.of(doc_ids, token_ids).write(file)
                file_size = file.tell()
            yield build_batch(
                [name],
                [len(token_ids)],
                [len(token_ids.values)],
                [file_size],
                doc_ids[:1],
                doc_ids[-1:],
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    num_partitions = max(
        get_shuffle_partitions(spark),
        (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // TEXT_BYTES_PER_TASK,
    )
    # Salt the key with the source partition id so that even identical rows can span several range partitions.
    keyed = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = ["doc_id", "text_hash"]
    sorted_texts = keyed.repartitionByRange(
        num_partitions, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    files = sorted_texts.select("doc_id", "text").mapInArrow(
        write_partition, FILES_SCHEMA
    )
    files = materialize(files.withColumn("place", monotonically_increasing_id()))
    running_offsets(files, ["place"], "n_tokens", "start")[0].drop(
        "place"
    ).write.parquet((root / "manifest").path)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a token set's manifest: one row per file, with its global token offset as ``start``."""
    return spark.read.schema(f"{FILES_SCHEMA}, start bigint").parquet(
        (Location(spark, path) / "manifest").pattern
    )


def read_token_set(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    folder_uri = (Location(spark, path) / "files").uri
    build_batch = batch_builder(DOCUMENTS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = TokenFile.open(f"{folder_uri}/{entry['file']}")
            token_ids = Ragged(file.tokens(0, file.offsets[-1]), file.offsets)
            doc_ids = pa.array(file.doc_ids, mask=file.id_is_null)
            yield build_batch(
                doc_ids,
                entry["start"] + token_ids.offsets[:-1],
                token_ids.lengths,
                token_ids.to_binary(),
            )

    files = read_manifest(spark, path).select("file", "start")
    return files.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, DOCUMENTS_SCHEMA
    )


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each ``position`` of a token set. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    folder_uri = (Location(spark, path) / "files").uri
    build_batch = batch_builder(TOKENS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (name, start), group in batch.to_pandas().groupby(["file", "start"]):
                requested = group["position"].to_numpy()
                yield build_batch(
                    requested,
                    TokenFile.open(f"{folder_uri}/{name}").tokens_at(requested - start),
                )

    # Bin files and positions by token offset to turn the range join into an equi-join.
    bins = expr(
        f"explode(sequence(start div {FILE_TOKENS}, (start + n_tokens - 1) div {FILE_TOKENS}))"
    )
    files = read_manifest(spark, path).select(
        "file", "start", "n_tokens", bins.alias("stretch")
    )
    requested = positions.selectExpr(
        "bigint(position) AS position", f"position div {FILE_TOKENS} AS stretch"
    )
    matched = lookup_join(requested, files, ["stretch"], "inner").where(
        "position >= start AND position - start < n_tokens"
    )
    return (
        matched.orderBy("position")
        .select("file", "start", "position")
        .mapInArrow(read_partition, TOKENS_SCHEMA)
    )
