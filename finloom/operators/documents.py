"""Financial document processing: page parsing, chunking, embedding and risk factor extraction."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from finloom.functions.columns import bind_once
from finloom.functions.models import EmbeddingModel, embed
from finloom.functions.text import find_all, full_match, split_sections, strip, words
from finloom.functions.vectors import hashed_embedding
from finloom.operators.joins import lookup_join
from finloom.operators.versions import dedup_by_key

ANNUAL_FILING = "10k"
EARNINGS_CALL = "call_transcripts"
# Document types, matching their source folder names.
DOC_TYPES = (ANNUAL_FILING, "10q", "annual_report", EARNINGS_CALL, "earning_releases")
RECENCY_ORDER = ["fiscal_year", "fiscal_quarter", "ingested_at", "doc_id"]
CHUNK_WORDS = 200
CHUNK_OVERLAP = 40

# Takes a file's bytes and returns the text of each page. Raises on failure.
Decoder = Callable[[bytes], Sequence[str]]


def _read_text_layer(content: Column) -> Column:
    text = try_validate_utf8(content.cast("string"))
    error = when(text.isNull(), "No text layer: the file is not valid UTF-8")
    return struct(split(text, "\f").alias("pages"), error.alias("error"))


def _run_decoder(content: Column, decoder: Decoder) -> Column:
    def try_decode(file_bytes: bytes) -> dict:
        try:
            return {"pages": list(decoder(file_bytes)) or [""]}
        except ImportError:
            # A missing dependency is a cluster setup problem and must not be reported as per-file parse errors.
            raise
        except Exception as exc:
            return {"error": f"{type(exc).__name__}: {exc}"}

    @arrow_udf("struct<pages: array<string>, error: string>")
    def decode(files: pa.Array) -> pa.Array:
        result_type = pa.struct({"pages": pa.list_(pa.string()), "error": pa.string()})
        return pa.array([try_decode(file.as_py()) for file in files], result_type)

    return decode(content)


def parse_documents(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Parse each file under ``docs/<doc_type>/`` into ``path``, ``doc_type`` and either ``pages`` or ``error``.

    Without a ``decoder``, files are read as UTF-8 text with pages separated by form feeds.
    """
    content = col("content")
    decoded = (
        _read_text_layer(content) if decoder is None else _run_decoder(content, decoder)
    )
    doc_type = nullif(regexp_extract("path", r"\A[^/]+/([^/]+)/", 1), lit(""))
    parsed = files.select("path", doc_type.alias("doc_type"), decoded.alias("decoded"))
    return parsed.select("path", "doc_type", "decoded.*")


def explode_pages(parsed: DataFrame) -> DataFrame:
    """Return one row per page, numbered from 1. A ``failed`` file yields one row with page 0 and its error."""
    return parsed.select("*", posexplode_outer("pages").alias("index", "text")).select(
        "path",
        coalesce(col("index") + 1, lit(0)).alias("page_no"),
        "doc_type",
        "text",
        isnotnull("error").alias("failed"),
        "error",
    )


def concat_pages(parsed: DataFrame) -> DataFrame:
    """Return one row per file with ``page_count`` and newline-joined ``text``, both null if parsing failed."""
    return parsed.select(
        "path",
        "doc_type",
        isnotnull("error").alias("failed"),
        array_size("pages").alias("page_count"),
        array_join("pages", "\n").alias("text"),
    )


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their errors."""
    return parsed.select("path", "doc_type", "error").dropna(subset="error")


def union_corpus(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Union document tables by column name, tagging each row with its source ``collection``."""
    tagged = [
        df.withColumn("collection", lit(name)) for name, df in collections.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def filter_by_doc_type(documents: DataFrame, doc_type: str) -> DataFrame:
    """Return the documents of the given type."""
    return documents.where(col("doc_type") == doc_type)


def latest_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest document per company and type, with ``extra_cols`` and ``doc_count``.

    Fiscal period takes precedence over ingestion time, so a late-arriving document never replaces a newer
    period. Deduplication runs on a narrow projection to avoid sorting large text columns.
    """
    candidates = documents.where(col("ticker").isNotNull()).select(
        "ticker", "doc_type", *RECENCY_ORDER
    )
    latest = dedup_by_key(
        candidates, ["ticker", "doc_type"], RECENCY_ORDER, "doc_count"
    )
    if extra_cols:
        latest = lookup_join(
            documents.select("doc_id", *extra_cols), latest, ["doc_id"], "inner"
        )
    return latest.select(
        "ticker",
        "doc_type",
        "doc_id",
        "fiscal_year",
        "fiscal_quarter",
        "doc_count",
        *extra_cols,
    )


def chunk_documents(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    size: int = CHUNK_WORDS,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Split ``text`` into overlapping chunks of up to ``size`` words, without crossing section boundaries.

    The ``keys`` columns are passed through. Chunking does not require a shuffle.
    """
    if not 0 <= overlap < size:
        raise ValueError("The overlap must be at least 0 and less than the chunk size")

    def build_chunks(section_name: Column, tokens: Column) -> Column:
        # Start a new chunk only if the previous one does not reach the end of the section.
        last_start = greatest(F.size(tokens) - overlap - 1, lit(0))
        starts = when(
            F.size(tokens) > 0, sequence(lit(0), last_start, lit(size - overlap))
        )
        return transform(
            starts.otherwise(array()),
            lambda start: struct(
                section_name.alias("section"),
                start.alias("word_offset"),
                least(F.size(tokens) - start, lit(size)).alias("word_count"),
                array_join(F.slice(tokens, start + 1, size), " ").alias("chunk_text"),
            ),
        )

    def chunk_section(section: Column) -> Column:
        return bind_once(
            words(section["body"]), lambda tokens: build_chunks(section["name"], tokens)
        )

    chunks = flatten(transform(split_sections(col("text")), chunk_section))
    return documents.select(
        *keys, posexplode(chunks).alias("chunk_no", "chunk")
    ).select(*keys, "chunk_no", "chunk.*")


def embed_chunks(chunks: DataFrame, model: EmbeddingModel | None = None) -> DataFrame:
    """Add an ``embedding`` for each chunk using ``model``, or hashed term counts if no model is given."""
    text = col("chunk_text")
    return chunks.withColumn(
        "embedding", hashed_embedding(text) if model is None else embed(text, model)
    )


def top_disclosed_risks(documents: DataFrame, count: int = 3) -> DataFrame:
    """Return the first ``count`` risks in each company's latest annual filing. Rank 0 means none were listed."""
    risk_sections = F.filter(
        split_sections(col("text")),
        lambda section: full_match(section["name"], "(?i)Risk Factors"),
    )
    risks = flatten(
        transform(
            risk_sections, lambda section: find_all(section["body"], r"(?md)^- (.*)", 1)
        )
    )
    filings = latest_documents(filter_by_doc_type(documents, ANNUAL_FILING), "text")
    return filings.select(
        "*", posexplode_outer(F.slice(risks, 1, count)).alias("index", "risk")
    ).select(
        "ticker",
        coalesce(col("index") + 1, lit(0)).alias("risk_rank"),
        "doc_id",
        strip(col("risk")).alias("risk"),
    )
