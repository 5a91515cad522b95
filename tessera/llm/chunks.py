"""Very long texts as overlapping chunks that many tasks can work on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import in_text_batches
from tessera.session import hand_over

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024


def by_length(docs: DataFrame, text_col: str, chunk: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose text fits into one chunk (null included), and rows whose text does not."""
    docs = in_text_batches(docs)
    longer = F.coalesce(F.char_length(text_col) > chunk, F.lit(False))
    return docs.where(~longer), docs.where(longer).withColumn("_text_key", F.sha2(F.col(text_col), 256))


def chunk_rows(long_docs: DataFrame, text_col: str, chunk: int, overlap: int) -> DataFrame:
    """``(_text_key, no, piece)``: chunks of the distinct long texts, dealt over all tasks.

    Each piece runs ``overlap`` characters into the next chunk. Copies of a text are cut once.
    """
    starts = F.sequence(F.lit(0), F.char_length(text_col) - 1, F.lit(chunk))
    return (
        long_docs.select("_text_key", text_col, F.posexplode(starts).alias("no", "start"))
        .select("_text_key", "no", F.substring(text_col, F.col("start") + 1, F.lit(chunk + overlap)).alias("piece"))
        .groupBy("_text_key", "no").agg(F.first("piece").alias("piece"))
    )


def with_results(long_docs: DataFrame, results: DataFrame) -> DataFrame:
    """``long_docs`` with the columns of ``results``, which has one row per ``_text_key``.

    The results are stored first: Spark splits a join partition full of copies of one text only if the other
    side is not itself grouped by the join key.
    """
    return long_docs.join(hand_over(results, "long-texts"), "_text_key").drop("_text_key")
