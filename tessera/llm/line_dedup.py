"""Lines that many documents share, kept in an index that documents can be added to and taken out of again.

The index has two exact tables: which document holds which line, and for every repeated line the number of its
documents and the last of them. A sharded cuckoo filter stands in front of them. It holds a short fingerprint of each
repeated line, so that the far more numerous other lines are passed without a look into the exact tables. Unlike a
Bloom filter it can forget: when documents go, their lines are counted down, and a line that is no longer repeated
leaves the filter and is back in all texts.

Lines are compared by a digest of their key: the line without white space at its ends, A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.batches import in_text_batches
from tessera.session import hand_over

WHITE_SPACE = b" \t\n\r\x0b\x0c"
LINES_PER_SHARD = 1 << 17  # repeated lines that a shard is made for; it has room for twice as many
LINES_PER_PROBE = 1 << 19  # lines that a task compares with a shard
SLOTS = 4
KICKS = 500


class CuckooFilter:
    """An approximate set of 64-bit hashes: it never misses one that it holds, and can take one out again.

    A hash is held as a 16-bit fingerprint in one of two buckets; either is found from the other and the fingerprint.
    Only hashes that were added may be removed, and none may be added twice.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def with_room_for(cls, lines: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(1, int(lines / SLOTS / 0.9)).bit_length(), SLOTS), np.uint16))

    @classmethod
    def of(cls, stored: bytes) -> CuckooFilter:
        return cls(np.frombuffer(stored, np.uint16).reshape(-1, SLOTS).copy())

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(hashes >> np.uint64(48), np.uint64(1))
        first = hashes & np.uint64(len(self.table) - 1)
        return prints.astype(np.uint16), first.astype(np.int64), self._other(first, prints).astype(np.int64)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (prints * np.uint64(0x9E3779B1) >> np.uint64(7) & np.uint64(len(self.table) - 1))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(1)

    def add(self, hashes: np.ndarray) -> bool:
        """Whether there was room for all; if not, the filter must be made anew from the exact table."""
        for held, first, second in zip(*self._places(hashes)):
            bucket = first
            for kick in range(KICKS):
                free = np.flatnonzero(self.table[bucket] == 0)
                if not len(free) and not kick:
                    bucket = second
                    free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = held
                    break
                slot = kick % SLOTS
                held, self.table[bucket, slot] = self.table[bucket, slot], held
                bucket = int(self._other(np.uint64(bucket), np.uint64(held)))
            else:
                return False
        return True

    def remove(self, hashes: np.ndarray) -> None:
        for held, first, second in zip(*self._places(hashes)):
            bucket = first if (self.table[first] == held).any() else second
            self.table[bucket, np.flatnonzero(self.table[bucket] == held)[0]] = 0


class LineIndex(NamedTuple):
    """The state after some documents were added: tables that :func:`add` and :func:`remove` replace by new ones."""

    holders: DataFrame  # key, id: which documents hold which line, each pair once
    repeated: DataFrame  # key, n_docs, last: lines in at least min_docs documents
    filters: DataFrame  # shard, table: cuckoo filters of the repeated lines
    shards: int
    min_docs: int
    min_chars: int


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of the line's key; none for a key of fewer than ``min_chars`` characters."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return md5(key, usedforsecurity=False).digest()


def _holders(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [{k for line in (text.as_py() or b"").split(b"\n") if (k := line_key(line, min_chars))} for text in batch.column(1)]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
            yield pa.RecordBatch.from_arrays([pa.array((k for of_doc in keys for k in of_doc), pa.binary()), ids], ["key", "id"])

    kind = docs.schema[id_col].dataType.simpleString()
    given = in_text_batches(docs).where(F.col(id_col).isNotNull()).select(id_col, F.col(text_col).cast("binary"))
    return given.mapInArrow(rows, f"key binary, id {kind}").distinct()


def _counted(holders: DataFrame, min_docs: int) -> DataFrame:
    return holders.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("last")).where(F.col("n_docs") >= min_docs)


def _hashes(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards))


def _new_filters(repeated: DataFrame) -> tuple[DataFrame, int]:
    """Filters of all repeated lines, and the number of shards."""
    shards = repeated.count() // LINES_PER_SHARD + 1

    def built(lines: pa.Table) -> pa.Table:
        cuckoo = CuckooFilter.with_room_for(2 * len(lines))
        if not cuckoo.add(_hashes(lines["key"])):
            raise RuntimeError("a filter at half its load has no room")
        return pa.table({"shard": lines["shard"][:1], "table": pa.array([cuckoo.table.tobytes()], pa.binary())})

    filters = repeated.select(_shard(shards).alias("shard"), "key").groupBy("shard").applyInArrow(built, "shard long, table binary")
    return hand_over(filters, "line-filters"), shards


def build(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """Index the lines of ``docs`` whose keys have at least ``min_chars`` characters.

    A line is repeated if at least ``min_docs`` documents hold it. Null texts count as empty; rows that share an id are one
    document, and rows without an id are left out: they hold no line.
    """
    holders = hand_over(_holders(docs, id_col, text_col, min_chars), "line-holders")
    repeated = hand_over(_counted(holders, min_docs), "repeated-lines")
    return LineIndex(holders, repeated, *_new_filters(repeated), min_docs, min_chars)


def _revised(index: LineIndex, holders: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with other ``holders``, after the lines ``touched`` were counted again."""
    holders = hand_over(holders, "line-holders")
    now = hand_over(_counted(holders.join(touched, "key", "left_semi"), index.min_docs), "recounted")
    was = index.repeated.join(touched, "key", "left_semi")
    changes = now.join(was, "key", "left_anti").select("key", F.lit(True).alias("added")).unionByName(
        was.join(now, "key", "left_anti").select("key", F.lit(False).alias("added")))
    repeated = hand_over(index.repeated.join(touched, "key", "left_anti").unionByName(now), "repeated-lines")

    def updated(filters: pa.Table, lines: pa.Table) -> pa.Table:
        if not len(lines):
            return filters.append_column("fits", pa.array([True] * len(filters)))
        cuckoo = CuckooFilter.of(filters["table"][0].as_py()) if len(filters) else CuckooFilter.with_room_for(2 * len(lines))
        added = np.array(lines["added"].to_pylist(), bool)
        cuckoo.remove(_hashes(lines["key"])[~added])
        fits = cuckoo.add(_hashes(lines["key"])[added])
        shard = (filters if len(filters) else lines)["shard"][:1]
        return pa.table({"shard": shard, "table": pa.array([cuckoo.table.tobytes()], pa.binary()), "fits": pa.array([fits])})

    by_shard = changes.select(_shard(index.shards).alias("shard"), "key", "added").groupBy("shard")
    filters = hand_over(index.filters.groupBy("shard").cogroup(by_shard).applyInArrow(
        updated, "shard long, table binary, fits boolean"), "line-filters")
    if filters.where("NOT fits").isEmpty():
        return index._replace(holders=holders, repeated=repeated, filters=filters.drop("fits"))
    filters, shards = _new_filters(repeated)
    return index._replace(holders=holders, repeated=repeated, filters=filters, shards=shards)


def add(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index after ``docs`` came in; what it already knows of them changes nothing."""
    given = _holders(docs, id_col, text_col, index.min_chars)
    new = hand_over(given.join(index.holders, ["key", "id"], "left_anti"), "new-lines")
    return _revised(index, index.holders.unionByName(new), new.select("key").distinct())


def remove(index: LineIndex, ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
    """The index after the documents with these ids were deleted; unknown ids change nothing."""
    gone = ids.select(F.col(id_col).alias("id")).distinct()
    touched = hand_over(index.holders.join(gone, "id", "left_semi").select("key").distinct(), "lines-of-deleted")
    return _revised(index, index.holders.join(gone, "id", "left_anti"), touched)


def lines_to_drop(index: LineIndex) -> DataFrame:
    """``(id, keys)``: the repeated lines that each document loses, which is all but the last document that holds them."""
    def passed(lines: pa.Table, filters: pa.Table) -> pa.Table:
        lines = lines.select(["key", "id"])
        return lines.filter(CuckooFilter.of(filters["table"][0].as_py()).holds(_hashes(lines["key"]))) if len(filters) and len(lines) else lines[:0]

    # A shard with many lines, be it by one very frequent line, is dealt over several tasks with a copy of its filter each.
    lines = index.holders.withColumn("shard", _shard(index.shards))
    parts = hand_over(lines.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / LINES_PER_PROBE).alias("parts")), "shard-parts")
    dealt = lines.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    copies = index.filters.join(parts, "shard").select("shard", "table", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    candidates = hand_over(dealt.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInArrow(
        passed, index.holders.schema), "line-candidates")
    dropped = candidates.join(index.repeated, "key").where(F.col("id") != F.col("last"))
    return dropped.groupBy("id").agg(F.collect_list("key").alias("keys"))


def without_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of their texts, and ``n_lines`` and ``n_dropped`` added.

    ``n_lines`` counts the lines before. A repeated line stays only in the document with the largest id that holds it, there at
    every place. Documents that the index doesn't hold, and null and empty texts (one empty line), stay as they are. Columns
    named ``n_lines`` and ``n_dropped`` are replaced; an empty table gives an empty result.
    """
    min_chars = index.min_chars

    @arrow_udf("struct<text: string, n_dropped: bigint>")
    def kept(texts: pa.Array, keys: pa.Array) -> pa.Array:
        out, dropped = [], []
        for text, gone in zip(texts, keys):
            if not gone.is_valid or not text.is_valid:
                out.append(None)
                dropped.append(0)
                continue
            gone, lines = set(gone.as_py()), text.as_py().split(b"\n")
            left = [line for line in lines if line_key(line, min_chars) not in gone]
            out.append(b"\n".join(left).decode())
            dropped.append(len(lines) - len(left))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(dropped, pa.int64())], ["text", "n_dropped"])

    packed = in_text_batches(docs.drop("n_lines", "n_dropped")).select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    joined = packed.join(hand_over(lines_to_drop(index), "lines-to-drop"), "id", "left")
    text = F.col("doc").getField(text_col)
    done = joined.withColumn("kept", kept(F.when(F.col("keys").isNotNull(), text).cast("binary"), "keys"))
    n_lines = F.coalesce(F.regexp_count(text, F.lit("\n")), F.lit(0)).cast("long") + 1
    return done.select(
        *[F.coalesce("kept.text", text).alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns
          if c not in ("n_lines", "n_dropped")], n_lines.alias("n_lines"), F.col("kept.n_dropped").alias("n_dropped"))
