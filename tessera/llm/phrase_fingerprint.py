"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed like a compressor of the LZ78 family does: each phrase is the shortest stretch that
is not in the dictionary yet. Texts that would compress well together share phrases. The set of phrases
is kept as its smallest hash values, and two such signatures estimate how much the sets overlap
(the Lempel-Ziv Jaccard similarity of Raff and Nicholas, 2017).
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from tessera.llm.batches import in_text_batches
from tessera.session import hand_over

HASHES = 96  # kept per document; the estimate's standard error is at most about 0.05


class Parse(NamedTuple):
    """The distinct phrases of a text in order, where each ends, and their hash values."""

    phrases: list[str]
    ends: list[int]
    hashes: np.ndarray


def parse(text: str, known: Parse | None = None, same: int = 0) -> Parse:
    """Parse ``text``. If it shares its first ``same`` characters with the text of ``known``, their phrases are taken over."""
    n = bisect_right(known.ends, same) if known else 0
    phrases = known.phrases[:n] if known else []
    seen = set(phrases)
    phrase = ""
    for character in text[known.ends[n - 1]:] if n else text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrases.append(phrase)
            phrase = ""
    new = phrases[n:]
    hashes = np.fromiter((xxhash.xxh32_intdigest(p.encode("utf-8", "surrogatepass")) for p in new), np.uint32, len(new))
    return Parse(phrases, list(accumulate(map(len, phrases))), np.concatenate([known.hashes[:n], hashes]) if n else hashes)


def signature(parsed: Parse) -> np.ndarray:
    """The smallest distinct hash values of the phrases, ascending."""
    hashes = parsed.hashes
    if len(hashes) > 4 * HASHES:
        hashes = np.partition(hashes, 2 * HASHES)[:2 * HASHES]
    return np.unique(hashes)[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two phrase sets, 0 to 1; two empty texts are alike."""
    union = np.union1d(a, b)[:HASHES]
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).sum()) / len(union)


def edited(text: str, following: str) -> tuple[str, int]:
    """``text`` with its last quarter replaced by as many characters of ``following``, and the length kept."""
    kept = len(text) - len(text) // 4
    return text[:kept] + following[:len(text) // 4], kept


class Document(NamedTuple):
    """A document with its parse and signature, each computed once."""

    id: object
    text: str
    parsed: Parse
    signature: np.ndarray

    @classmethod
    def of(cls, id: object, text: str) -> Document:
        parsed = parse(text)
        return cls(id, text, parsed, signature(parsed))

    def compared(self, following: Document) -> dict:
        """One result row: this document against its edited text and against the next document."""
        text, kept = edited(self.text, following.text)
        changed = signature(parse(text, self.parsed, kept))
        return {
            "id": self.id, "n_chars": len(self.text),
            "edited_sha256": hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest(),
            "fingerprint": self.signature.astype(">u4").tobytes(), "edited_fingerprint": changed.astype(">u4").tobytes(),
            "near_edited": likeness(self.signature, changed), "near_next": likeness(self.signature, following.signature),
        }


RESULT = {"n_chars": "bigint", "edited_sha256": "binary", "fingerprint": "binary", "edited_fingerprint": "binary",
          "near_edited": "double", "near_next": "double"}


@arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Compressed texts: the one shuffle of whole texts moves less than half of the bytes."""
    pack = zstandard.ZstdCompressor(level=1)
    return pa.array((pack.compress(t.as_py() or b"") for t in texts), pa.binary())


def _unpacked(text: pa.Scalar) -> str:
    return zstandard.ZstdDecompressor().decompress(text.as_py()).decode("utf-8", "replace")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document, its edited text, and compare them with each other and the next document.

    The next document is the one that follows by ascending id (after the last comes the first), and in
    the edited text its beginning replaces the last quarter. Returns ``(<id_col>, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``; equal texts have
    equal fingerprints. Null counts as empty; null ids come first; rows that repeat an id follow each other in the order of
    a hash of their texts; a single document is followed by itself. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    fields = {"id": kind, **RESULT, "edge": "string", "part": "int", "text": "binary"}
    arrow = docs.select(F.col(id_col).alias("id")).limit(0).toArrow().schema.field("id").type
    types = {"id": arrow, "n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64(), "edge": pa.string(), "part": pa.int32()}
    schema = pa.schema([(name, types.get(name, pa.binary())) for name in fields])
    ddl = ", ".join(f"{name} {t}" for name, t in fields.items())

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare all neighbours within a range of ids; the ends of the range are left to be joined."""
        part, last, last_text = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = []
                for id, text in zip(*batch.slice(start, 1000).columns):
                    doc = Document.of(id.as_py(), _unpacked(text))
                    if last:
                        rows.append(last.compared(doc))
                    else:
                        rows.append({"id": doc.id, "edge": "first", "part": part, "text": text.as_py()})
                    last, last_text = doc, text
                yield pa.RecordBatch.from_pylist(rows, schema)
        if last:
            yield pa.RecordBatch.from_pylist([{"id": last.id, "edge": "last", "part": part, "text": last_text.as_py()}], schema)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id, text, following in zip(*batch.columns):
                row = Document.of(id.as_py(), _unpacked(text)).compared(Document.of(None, _unpacked(following)))
                yield pa.RecordBatch.from_pylist([row], schema)

    # Rows that share an id, or repeat whole, may fill several ranges.
    keyed = in_text_batches(docs).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tie"), F.monotonically_increasing_id().alias("row"), F.col(text_col).cast("binary").alias("text"))
    ranged = keyed.withColumn("text", _packed("text")).repartitionByRange("id", "tie", "row").sortWithinPartitions("id", "tie", "row").select("id", "text")
    found = hand_over(ranged.mapInArrow(neighbours, ddl), "phrases")
    # At most two rows per range: its first document follows the last one of the range before.
    # Only the numbers of the ranges are put in order in one place; their texts are joined.
    ranges = Window.orderBy("part")
    firsts = found.where("edge = 'first'")
    order = firsts.select("part", F.coalesce(F.lead("part").over(ranges), F.first("part").over(ranges)).alias("next"))
    lasts = (found.where("edge = 'last'").select("id", "text", "part").join(order, "part")
             .join(firsts.select(F.col("part").alias("next"), F.col("text").alias("following")), "next").select("id", "text", "following"))
    result = found.where("edge is null").unionByName(lasts.mapInArrow(ends, ddl))
    return result.select(
        F.col("id").alias(id_col), "n_chars", *(F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
        "near_edited", "near_next")
