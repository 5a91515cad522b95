"""Exact duplicates: frequent texts are resolved by a broadcast table, the others by one shuffle.

A frequent-items summary (Misra-Gries, as kept by Spark's ``approx_top_k``) proposes digests that
many documents share. Their groups are then counted exactly, and the small table of winners is
broadcast, so documents in huge groups of copies never meet in one task. What remains has only
small groups and is shuffled on its digest. Texts are compared by the SHA-256 of their normalised
form; only the digests travel, never the texts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import hand_over

# Bounds of the frequent-items summary: digests proposed, and counters kept while scanning. Every
# digest with more than about a 5,000th of the rows is proposed.
PROPOSED = 2_000
COUNTERS = 20_000


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, keep_id, group_size, kept, text_sha256)``: one row per row of ``docs``.

    Of equal texts the row with the largest id stays. A null id sorts below all others. Rows that
    repeat an id with the same text are members of one group of which exactly one row is kept;
    rows that repeat an id with other texts are independent. Null and empty texts form one group.
    An empty table gives an empty result; other columns are ignored.
    """
    text = normalised(F.col(text_col))
    keyed = hand_over(
        docs.select(
            F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("at")).alias("row"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "digests",
    )
    hashed = keyed.withColumn("h", F.xxhash64("digest"))
    proposed = (
        hashed.agg(F.expr(f"approx_top_k(h, {PROPOSED}, {COUNTERS})").alias("top"))
        .select(F.explode("top").alias("t")).where("t.count > 1").select(F.col("t.item").alias("h"))
    )
    # Exact size and survivor of each proposed group: at most PROPOSED rows.
    winners = hand_over(
        hashed.join(F.broadcast(proposed), "h", "left_semi")
        .groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max("row").alias("keep")),
        "frequent",
    )
    frequent = keyed.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = keyed.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "row", F.count(F.lit(1)).over(group).alias("group_size"), F.max("row").over(group).alias("keep"))
    return frequent.unionByName(rest).select(
        F.col("row.id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each distinct text."""
    kept = exact_groups(docs, id_col, text_col).where("kept").select(F.concat_ws(" ", "text_sha256", id_col).alias("_key"))
    marked = docs.select(F.struct("*").alias("_row"), F.concat_ws(" ", F.sha2(normalised(F.col(text_col)), 256), id_col).alias("_key"))
    # A row that repeats both id and text of the survivor passes the join too; one of them stays.
    return marked.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")


# The same groups, computed in one pass by any engine that has the documents table.
EXACT_GROUPS_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
