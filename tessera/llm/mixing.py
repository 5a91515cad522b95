"""Mixing sources to target weights by systematic sampling.

Every source gets a target of words. Its documents are lined up by size, each with the same
expected number of copies, and one random offset per source decides how often each document is
taken: once for every whole number that the running total of expected copies crosses. Because
neighbours in the line have nearly the same size, the words taken come close to the target.

The running total needs no pass over a whole source: a source is cut into many small buckets in
line order, bucket totals are summed up first, and each bucket continues from its start value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.names import with_any_columns
from tessera.session import hand_over

WORD = r"[^\x20\x09-\x0D]+"
# Buckets of one source: size classes a twelfth of an octave wide, each dealt over so many parts that even if all
# documents were of one class, a part would hold no more than this many of them.
PARTS = 64
ROWS_PER_PART = 50_000
CLASSES_PER_OCTAVE = 12
OFFSET_STEPS = 1 << 20  # offsets are multiples of 2^-20, so that sums with whole copies stay exact


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``(key, source_size)``, one row per source.

    Sources in the order of ``key`` take the ``weights`` in turn and share ``share`` times the sum of all sizes.
    A target stops at ``most`` times its source's size and the excess goes to the others by
    weight, until no target is above its limit. A source is at its limit exactly if the level
    (words per unit of weight) that is left once all sources with a lower limit per weight are
    full reaches its own limit per weight.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("turn", (F.row_number().over(Window.orderBy("key")) - 1) % len(weights)).select(
        "key", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") + 1).cast("int")).alias("weight"),
        (F.lit(float(most)) * F.col("source_size")).alias("limit"),
        (F.lit(float(share)) * F.sum("source_size").over(everything)).alias("total"),
    )
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    full = ranked.withColumn("full", left * F.col("weight") >= F.col("limit") * weight_left)
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return full.select(
        "key", "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.try_divide(rest * F.col("weight"), open_weight)).alias("target"),
    )


@with_any_columns
def copies_to_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                  seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` added (such columns are replaced).

    ``size`` is the number of words and ``copies`` says how often the document is in the mix, at
    most ``most`` times rounded up. Null sources form one source, last in the order. Documents without
    words take part in the line but add nothing; a source without any word has target 0 and no
    copies. Repeated ids are separate documents. The same table gives the same mix.
    """
    parts = max(PARTS, docs.count() // ROWS_PER_PART)
    size_class = F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_OCTAVE)
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col(text_col))).withColumns({
        "_key": F.coalesce(F.concat(F.lit("s"), F.col(source_col)), F.lit("t")),
        "_class": size_class,
        "_part": F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(parts)),
        "_tie": F.xxhash64(F.col(id_col), F.col(text_col)),
    })
    # Needed three times, so the texts are read once for it.
    buckets = hand_over(
        sized.groupBy("_key", "_class", "_part").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "buckets")
    sources = source_targets(
        buckets.groupBy(F.col("_key").alias("key")).agg(F.sum("words").alias("source_size")), weights, share, most)
    before = Window.partitionBy("_key").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(sources, F.col("_key") == F.col("key"))
        .select("_key", "_class", "_part", "_before", "source_size", "target",
                F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("_expected"),
                (F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS).alias("_offset"))
    )
    line = Window.partitionBy("_key", "_class", "_part").orderBy("size", id_col, "_tie")
    placed = sized.withColumn("_at", F.row_number().over(line)).join(starts, ["_key", "_class", "_part"])
    position = F.col("_before") + F.col("_at")
    crossed = (F.floor(F.col("_offset") + position * F.col("_expected"))
               - F.floor(F.col("_offset") + (position - 1) * F.col("_expected")))
    return placed.withColumn("copies", crossed.cast("int")).drop(
        "_key", "_class", "_part", "_tie", "_at", "_before", "_expected", "_offset")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed table: every document as often as it is taken, with the columns of ``docs``."""
    packed = docs.select(F.struct("*").alias("_row"), id_col, text_col, source_col)
    taken = copies_to_mix(packed, id_col=id_col, text_col=text_col, source_col=source_col, **options).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
