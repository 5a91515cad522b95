"""Approximate jobs: vocabulary size, frequent words and triangle totals in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import sketches
from tessera.operators import text as text_ops
from tessera.plans.graph import edges
from tessera.sources.tables import load


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_ops.tokens(load(spark, data_dir, "book_lines").select("line"), "whitespace")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct white-space tokens (relative standard error 0.4%)."""
    return sketches.approx_distinct(_tokens(spark, data_dir), "word", 0.004, "n_words_est")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words above a 0.1% share of all tokens, with counts within 0.005% of the token total."""
    return sketches.frequent_items(_tokens(spark, data_dir), "word", phi=0.001, epsilon=0.0001)


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated triangles of the undirected simple citation graph."""
    return sketches.approx_triangle_count(edges(spark, data_dir))
