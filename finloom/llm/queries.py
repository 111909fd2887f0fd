"""Predefined queries and pipeline stages over a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    avg,
    col,
    crc32,
    sha2,
    size,
    xxhash64,
)

from finloom.llm.bpe import encode_texts
from finloom.llm.columns import hidden, restore_columns
from finloom.llm.jaccard_join import drop_near_duplicates, similar_groups
from finloom.llm.language_model import score_with_attention
from finloom.llm.licenses import COMMON_NOTICES, scan_licenses
from finloom.llm.packing import pack_documents
from finloom.llm.quality import score_quality
from finloom.llm.search import quantize, top_inner_products
from finloom.llm.token_files import read_token_set, write_token_set
from finloom.llm.tokenizing import tokenizer_file
from finloom.llm.toxicity import ToxicityModel, train_toxicity
from finloom.llm.unigrams import score_unigrams
from finloom.operators.joins import null_safe_join
from finloom.plans.definitions import load_sql_definition
from finloom.session import materialize, ensure_min_partitions
from finloom.sources.location import Location, escape_glob
from finloom.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def reference_sql(name: str) -> str:
    """Load the reference DuckDB SQL for query ``name``. Only available for queries expressible in SQL."""
    return load_sql_definition(name, [Path(__file__).parent / "sql"])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_min_partitions(scan(spark, data_dir, "documents"))


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def top_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th vector, with components quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 256)
    )
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, restriction score and first and last positions of ``COMMON_NOTICES`` matches."""
    findings = scan_licenses(read_documents(spark, data_dir))
    common_notices = F.filter(
        "notices", lambda notice: notice.phrase.isin(*COMMON_NOTICES)
    )
    return findings.withColumn("common", common_notices).select(
        "doc_id",
        "n_words",
        size("common").cast("bigint").alias("n_base"),
        array_min("common.word").alias("first_word"),
        array_max("common.word").alias("last_word"),
        array_join(array_sort(array_distinct("common.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 1,024-token sequences, with a checksum of its token ids."""
    return pack_sequences(spark, read_documents(spark, data_dir), data_dir).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the attention and unigram models, holding out one of seven folds."""
    docs = read_documents(spark, data_dir).withColumn("text_hash", xxhash64("text"))
    held_out = in_fold(2, 7)
    join_keys = ["doc_id", "text_hash"]
    unigram_scores = score_unigrams(docs, ~held_out, join_keys)
    attention_scores = score_with_attention(
        docs, tokenizer_file(WORD_TOKENIZER), ~held_out, join_keys
    )
    joined = null_safe_join(
        unigram_scores,
        materialize(attention_scores.dropDuplicates(join_keys)),
        join_keys,
        "inner",
    )
    return joined.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with ``source`` as the host and ``lang`` as the path, holding out a fifth of the labels."""
    held_out = in_fold(0, 5)
    labels = scan(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(
        read_documents(spark, data_dir), labels, col("source"), col("lang")
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "text_score",
        "site_prior",
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token set, read it back, and return each document's offset and checksum."""
    path = Location.scratch(spark, "tokens").path
    write_token_set(
        scan(spark, data_dir, "documents"),
        path,
        tokenizer_file(WORD_TOKENIZER),
        end_id=2,
    )
    return read_token_set(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return similar_groups(read_documents(spark, data_dir))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and decoded text."""
    encoded = encode_texts(
        read_documents(spark, data_dir),
        tokenizer_file(WORD_TOKENIZER),
        with_decoded=True,
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents and their labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = _train_toxicity_model(
        docs.where(~held_out), scan(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model from the positive labels. Negative labels are used only to estimate the class prior."""
    prior = labels.where(col("toxic").isin(0, 1)).agg(avg("toxic")).first()[0] or 0.0
    return train_toxicity(docs, labels.where(col("toxic") == 1), prior)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and their positive toxicity labels, then drop documents predicted to be toxic."""
    inputs = ensure_min_partitions(docs).select(*hidden(docs.columns), "doc_id", "text")
    model = _train_toxicity_model(inputs, scan(spark, data_dir, "labels"))
    return (
        model.score(inputs, inputs.columns[:-2])
        .where("predicted = 0")
        .select(*restore_columns(docs.columns))
    )


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents with a quality score of at least 0.5."""
    inputs = ensure_min_partitions(docs).select(
        *hidden(docs.columns), "doc_id", "text", "source", "lang"
    )
    labels = scan(spark, data_dir, "labels")
    scored = score_quality(
        inputs, labels, col("source"), col("lang"), inputs.columns[:-4]
    )
    return scored.where("predicted = 1").select(*restore_columns(docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the pieces with their token ids."""
    pieces = pack_documents(
        ensure_min_partitions(docs),
        tokenizer_file(BYTE_TOKENIZER),
        length=1024,
        end_id=0,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
