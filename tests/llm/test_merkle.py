"""Merkle manifests against a plain level-by-level version."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tessera.llm import merkle

FIELDS = ["doc_id", "source", "lang", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def written(row) -> str:
    return "".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS)


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and per leaf its siblings from the leaf upwards in one string."""
    proofs, level, over = [""] * len(leaves), leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for i in range(0, len(level) - 1, 2):
            for a, b in ((i, i + 1), (i + 1, i)):
                for leaf in over[a]:
                    proofs[leaf] += level[b]
        over = [sum(over[i:i + 2], []) for i in range(0, len(level), 2)]
        level = [digest("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], proofs


def plain_manifest(rows) -> list[tuple]:
    trees = defaultdict(list)
    for row in rows:
        trees[row["lang"]].append((row["doc_id"], digest(written(row))))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = [plain_tree([leaf for _, leaf in sorted(trees[name])]) for name in names]
    root, upper = plain_tree([subroot for subroot, _ in parts])
    return sorted((doc_id, leaf, subroot, root, proof + above) for name, (subroot, proofs), above in zip(names, parts, upper)
                  for (doc_id, leaf), proof in zip(sorted(trees[name]), proofs))


def manifest(docs):
    leaves = docs.withColumn("leaf", merkle.record_hash(*FIELDS))
    return merkle.witnessed(leaves, "lang", "doc_id")


def compared(found) -> list[tuple]:
    return sorted(tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("path"))).collect())


def test_trees_of_every_small_size(spark, monkeypatch):
    """Blocks of four leaves, so that even small trees need several rounds."""
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 4)
    rows = [(100 * n + i, f"text {i}", None if n == 3 else f"l{n}", "s") for n in (1, 2, 3, 4, 5, 8, 17, 70) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(6)
    found = manifest(docs).cache()
    assert compared(found) == plain_manifest(docs.collect())
    assert found.where(merkle.folded(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    changed = merkle.folded(merkle.record_hash("doc_id", "source", "lang", F.lit("other")), F.col("path"))
    assert found.where(changed == F.col("root")).isEmpty()


def test_manifest_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert compared(manifest(docs)) == plain_manifest(docs.collect())


def test_manifest_of_odd_rows(odd_docs, no_docs):
    """Nulls, repeated rows and ids; other columns stay, whatever their names."""
    docs = odd_docs.withColumn("tree", F.lit("kept")).withColumn("root", F.lit("replaced"))
    found = manifest(docs)
    assert compared(found) == plain_manifest(odd_docs.collect())
    assert {r.tree for r in found.collect()} == {"kept"} and found.columns[-3:] == ["subroot", "root", "path"]
    assert manifest(no_docs).isEmpty()


def test_fields_cannot_run_into_each_other(spark):
    row = spark.range(1).select(
        merkle.record_hash(F.lit("ab"), F.lit("c")).alias("a"), merkle.record_hash(F.lit("a"), F.lit("bc")).alias("b"),
        merkle.record_hash(F.lit("-")).alias("dash"), merkle.record_hash(F.lit(None)).alias("null")).first()
    assert row.a != row.b and row.dash == digest("1:-") and row.null == digest("-")
