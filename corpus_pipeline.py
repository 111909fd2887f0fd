"""Build training sequences from raw documents: filter toxic and low-quality text, remove near-duplicates, and pack."""

from pyspark.sql import DataFrame, SparkSession

from finloom.llm import queries
from finloom.llm.frames import stage

STAGES = [
    ("toxicity", queries.remove_toxic),
    ("quality", queries.remove_low_quality),
    ("near_duplicates", queries.remove_near_duplicates),
    ("packing", queries.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` in ``sf_dir``, materializing each stage in the shared directory."""
    docs_df = queries.read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs_df = stage(transform(spark, docs_df, sf_dir), name)
    return docs_df
