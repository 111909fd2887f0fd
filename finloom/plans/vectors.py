"""Queries that index and search passage embeddings."""

from pyspark.sql import DataFrame, SparkSession

from finloom.jobs.vector_index import write_bucket_index, write_cell_index
from finloom.operators.neighbors import nearest_vectors
from finloom.operators.vector_cells import filter_valid_vectors
from finloom.sources.location import Location
from finloom.sources.tables import read_table


def _read_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(read_table(spark, data_dir, "embeddings"))


def bucket_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the vectors with random-hyperplane locality-sensitive hashing (LSH), which needs no training."""
    return write_bucket_index(
        _read_valid_vectors(spark, data_dir), Location.scratch(spark, "buckets")
    ).drop("embedding")


def train_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the vectors by k-means cells fitted to the data."""
    return write_cell_index(
        _read_valid_vectors(spark, data_dir), Location.scratch(spark, "cells")
    )


def nearest_vectors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors for each vector."""
    return nearest_vectors(_read_valid_vectors(spark, data_dir))
