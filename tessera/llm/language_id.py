"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a text or a language by rank. A document gets the
language whose profile is nearest by the out-of-place distance: for each n-gram of the document, how
far its rank is from the rank in the language, or a fixed penalty where the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.batches import in_text_batches
from tessera.llm.names import with_any_columns

PROFILE = 400  # n-grams in a profile
ROWS_PER_LANGUAGE = 2_000  # expected number of documents that a language is learned from
CODE_BITS = np.uint64(21)  # three code points fit into one 64-bit key
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters of the lower-cased words, and their counts.

    Words are runs of letters with a blank on both sides; a blank is code 0.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # of other characters, one blank after each word stays
    kept[0] = True
    codes = codes[kept]
    one, two, three = codes[1:], codes[:-1] << CODE_BITS | codes[1:], codes[:-2] << CODE_BITS * 2 | codes[1:-1] << CODE_BITS | codes[2:]
    return np.unique(np.concatenate([one[one > 0], two, three[codes[1:-1] > 0]]), return_counts=True)


def top_grams(text: str) -> np.ndarray:
    """The most frequent n-grams of ``text`` by rank; ties in the order of their keys. Empty without letters."""
    grams, counts = gram_counts(text)
    if not len(grams) or grams[-1] == 0:
        return grams[:0]
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


class Profiles(NamedTuple):
    """Ranks of all profile n-grams (sorted) in each language; ``PROFILE`` where a language lacks one."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance, scaled to 0..1."""
        grams = top_grams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == grams)[:, None], self.ranks[at], PROFILE)
        out_of_place = np.where(ranks == PROFILE, PROFILE, np.abs(ranks - np.arange(len(grams))[:, None]))
        distance = out_of_place.sum(0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (PROFILE * len(grams))


@with_any_columns
def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   rows_per_language: int = ROWS_PER_LANGUAGE) -> Profiles:
    """Profiles of all non-null languages of ``labelled``, each from about ``rows_per_language`` rows.

    Rows are chosen by a hash of their id, so the same table gives the same profiles.
    """
    known = in_text_batches(labelled).where(F.col(lang_col).isNotNull())
    share = known.groupBy(lang_col).agg((F.lit(float(rows_per_language)) / F.count(F.lit(1))).alias("_share"))
    # One row per language, so that the texts are drawn where they are read.
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.join(F.broadcast(share), lang_col).where(draw < F.col("_share")).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, counts = gram_counts(text.as_py() or "")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    totals = chosen.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.where("gram != 0").withColumn("rank", F.row_number().over(by_rank) - 1).where(F.col("rank") < PROFILE).toPandas()
    languages = sorted(top["lang"].unique())
    grams, at = np.unique(top["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), PROFILE, np.int64)
    ranks[at, np.searchsorted(np.array(languages, object), top["lang"].to_numpy(object))] = top["rank"]
    return Profiles(languages, grams, ranks)


def identify(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added; such columns are replaced.

    A null text and a text without letters are ``und`` with score 0. Of languages at the same
    distance the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [shared.value.nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    return in_text_batches(docs).drop("lang_pred", "score").withColumn("_found", nearest(text_col)).select("*", "_found.*").drop("_found")
