"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import string
from collections import Counter

import numpy as np
import xxhash

from tessera.llm import exact_dedup, simhash
from tests.oracle import assert_same

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def components(values: dict, linked) -> dict:
    """Smallest key reachable over links between ``values``, by plain search."""
    found = {}
    for start in sorted(values):
        if start in found:
            continue
        queue = [start]
        while queue:
            at = queue.pop()
            if at not in found:
                found[at] = start
                queue += [other for other in values if other not in found and linked(values[at], values[other])]
    return found


def test_exact_groups_match_sql(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    assert_same(exact_dedup.exact_groups(docs), sf_mid, exact_dedup.EXACT_GROUPS_SQL)


def test_exact_groups_of_odd_rows(odd_docs, odd_rows):
    got = exact_dedup.exact_groups(odd_docs).collect()
    sizes = Counter((r[1] or "").translate(LOWER) for r in odd_rows)
    digests = {hashlib.sha256(t.encode()).hexdigest(): n for t, n in sizes.items()}
    assert len(got) == len(odd_rows)
    assert all(r.group_size == digests[r.text_sha256] for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(digests.keys())
    stays = exact_dedup.drop_exact_duplicates(odd_docs)
    assert stays.columns == odd_docs.columns
    assert sorted((r.text or "").translate(LOWER) for r in stays.collect()) == sorted(sizes)


def test_one_text_held_by_most_rows(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'Same', concat('t', id)) AS text")
    kept = exact_dedup.exact_groups(docs).where("kept").collect()
    assert len(kept) == 20_000 - 6_667 + 1
    assert [r.doc_id for r in kept if r.group_size > 1] == [19_998]


def test_fingerprint_by_definition():
    text = "The cat  sat on\tThe mat ÄÖ The cat sat"
    words = text.translate(LOWER).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)


def test_near_duplicates_match_brute_force(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    prints = {r.doc_id: simhash.fingerprint(r.text.encode()) for r in docs.collect()}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] and len(r.fingerprint) == 16 for r in got)


def test_crowded_subtries_lose_no_link(spark, monkeypatch):
    """A dense cluster, dealt again below a low limit, still gives exactly the components of all pairs."""
    monkeypatch.setattr(simhash, "CROWDED", 40)
    monkeypatch.setattr(simhash, "FRONTIER", 1_000)
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 200)}
    for centre in list(prints)[:2]:
        prints |= {centre ^ sum(1 << int(b) for b in set(rng.integers(0, 63, rng.integers(1, 7)))) for _ in range(400)}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print bigint"), 3).collect()
    expected = components({p: p for p in prints}, lambda a, b: (a ^ b).bit_count() <= 3)
    near = {p: {p} for p in prints}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    assert components({p: p for p in prints}, lambda a, b: b in near[a]) == expected


def test_near_duplicates_of_odd_rows(odd_docs, odd_rows, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == len(odd_rows)
    assert {r.component_id for r in got if r.fingerprint == "0" * 16} == {0}
    stays = simhash.drop_near_duplicates(odd_docs)
    assert stays.columns == odd_docs.columns and stays.where("doc_id in (1, 2, 9)").isEmpty()
    assert simhash.near_duplicates(no_docs).isEmpty() and exact_dedup.exact_groups(no_docs).isEmpty()
