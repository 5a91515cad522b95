"""Line deduplication against a plain version, and its filter and index through additions and deletions."""

from __future__ import annotations

import string
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import line_dedup
from tessera.llm.line_dedup import CuckooFilter

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SHARED = [f"a line that several documents share, number {i}" for i in range(12)]


def key(line: str) -> str:
    return line.strip(" \t\n\r\x0b\x0c").translate(LOWER)


def plain(rows, held=None) -> list[tuple]:
    """``(id, text, n_lines, n_dropped)`` by definition; ``held`` are the documents in the index, by default all."""
    holders = defaultdict(set)
    for row in rows:
        if row.doc_id is not None and (held is None or row.doc_id in held):
            for line in (row.text or "").split("\n"):
                holders[key(line)].add(row.doc_id)
    out = []
    for row in rows:
        lines = (row.text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or row.doc_id not in holders[key(x)]
                or row.doc_id == max(holders[key(x)])]
        out.append((row.doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=repr)


def cleaned(docs, index) -> list[tuple]:
    left = line_dedup.without_repeated_lines(docs, index)
    return sorted(((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in left.collect()), key=repr)


def made_up(spark, n: int = 60):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        lines = [str(rng.choice(SHARED)) for _ in range(rng.integers(0, 6))] + [f"a line of document {i} alone", "short"]
        rows.append((i, "\n".join(rng.permutation([f"  {x.upper()}\t" if rng.random() < 0.3 else x for x in lines]))))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_documents_match_plain_version(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    expected = plain(docs.collect())
    assert cleaned(docs, line_dedup.build(docs)) == expected
    assert any(r[3] for r in expected)


def test_odd_rows(spark, odd_docs, no_docs):
    extra = spark.createDataFrame([
        (50, "É" * 10 + "\n" + "é" * 20, "key"), (51, "É" * 10 + "\n" + "é" * 20, "key"), (52, "\x0b" + "é" * 20 + "\r\n" + "É" * 10, None),
        (None, "é" * 20, None), (53, "é" * 20 + "\n" + "é" * 20, "shard"), (53, "é" * 20, "shard")], "doc_id long, text string, keys string")
    docs = odd_docs.unionByName(extra, allowMissingColumns=True)
    index = line_dedup.build(docs)
    assert cleaned(docs, index) == plain(docs.collect())
    left = line_dedup.without_repeated_lines(docs, index)
    assert left.columns == [*docs.columns, "n_lines", "n_dropped"] and left.where("keys = 'shard'").count() == 2
    nothing = line_dedup.build(no_docs)
    assert line_dedup.without_repeated_lines(no_docs, nothing).isEmpty()
    assert cleaned(docs, nothing) == plain(docs.collect(), held=set())


def test_additions_and_deletions(spark, monkeypatch):
    """Every state equals an index built from its documents alone; small shards and probes split the work."""
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 3)
    monkeypatch.setattr(line_dedup, "LINES_PER_PROBE", 20)
    docs = made_up(spark)
    rows = docs.collect()
    index = line_dedup.build(docs.where("doc_id < 10"))
    for change, ids in [(line_dedup.add, range(5, 60)), (line_dedup.remove, range(20, 70)), (line_dedup.remove, range(2, 20)),
                        (line_dedup.add, range(30, 40))]:
        held = {r.id for r in index.holders.collect()}
        held = held | set(ids) if change is line_dedup.add else held - set(ids)
        index = change(index, docs.where(F.col("doc_id").isin(list(ids))))
        assert cleaned(docs, index) == plain(rows, held)
        counted = {bytes(r.key): (r.n_docs, r.last) for r in line_dedup.build(docs.where(F.col("doc_id").isin(list(held)))).repeated.collect()}
        assert {bytes(r.key): (r.n_docs, r.last) for r in index.repeated.collect()} == counted


def test_one_line_in_all_documents(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('The same line in every document', char(10), id) AS text")
    left = line_dedup.without_repeated_lines(docs, line_dedup.build(docs))
    assert left.where("n_dropped = 0").first().doc_id == 29_999
    assert left.where("n_dropped = 1 AND text = string(doc_id)").count() == 29_999


def test_cuckoo_filter_forgets_only_what_was_removed():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 60_000).astype(np.uint64) * np.uint64(2)
    first, second, others = hashes[:20_000], hashes[20_000:40_000], hashes[40_000:]
    cuckoo = CuckooFilter.with_room_for(40_000)
    assert cuckoo.add(first) and cuckoo.add(second)
    assert cuckoo.holds(first).all() and cuckoo.holds(second).all() and cuckoo.holds(others).mean() < 0.001
    cuckoo.remove(first)
    again = CuckooFilter.of(cuckoo.table.tobytes())
    assert again.holds(second).all() and again.holds(first).mean() < 0.001
    assert not CuckooFilter.with_room_for(100).add(hashes[:1_000])
