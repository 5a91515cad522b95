"""SimHash near-duplicates by a self-join of binary tries.

A fingerprint is a path of 64 bits in a binary trie. The join walks pairs of trie nodes downwards
together, adds one error where the two paths take different branches, and gives a pair up once
its errors exceed the budget.

Near the root almost no pair could be given up, so the fingerprints are first dealt into subtries.
With at most k differing bits, two fingerprints agree in at least 3 of k + 3 blocks of bits. For
every choice of 3 blocks there is one trie that tests these bits first; all pairs that differ in
them are pruned at once, and each remaining subtrie is one row that any task can join. A
subtrie with too many fingerprints is dealt again by the same rule on its remaining bits, after which
16 free bits are left (for k = 3): no subtrie can outgrow a task, however many near copies exist.

Inside a subtrie only a spanning set of links leaves the task (each fingerprint to the smallest
one it is connected to), so a cluster of n near copies gives at most n rows and not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import in_text_batches
from tessera.operators.iterative import connected_components
from tessera.session import hand_over

BITS = 64
HASH_SEED = 42
CROWDED = 8_192  # fingerprints in a subtrie beyond which it is dealt again
FRONTIER = 1 << 19  # node pairs that are walked at a time
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of UTF-8 text over its word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words are runs without ASCII white space. A text shorter than one shingle
    counts as one shingle. A bit is set if it is set in over half of the shingles' XXH64 values.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        n = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(runs), HASH_SEED) for _ in range(n)), np.uint64, n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, print)``: the 64 bits of each row's text as a bigint; null counts as empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return in_text_batches(docs).select(id_col, F.col(text_col).cast("binary")).mapInArrow(rows, f"id {kind}, print bigint")


def block_masks(bits: list[int], blocks: int, fixed: int = 3) -> list[int]:
    """For every choice of ``fixed`` out of ``blocks`` runs of ``bits``, the mask of their bits, as signed 64-bit."""
    runs = [sum(1 << int(b) for b in run) for run in np.array_split(bits, blocks)]
    masks = [sum(chosen) for chosen in combinations(runs, fixed)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _subtries(masks: list[int], trie: str) -> Column:
    """One entry per mask: which trie, and the bits of ``print`` that it tests first."""
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias(trie), F.col("print").bitwiseAND(F.lit(m)).alias(f"{trie}_path")) for i, m in enumerate(masks)]))


def join_tries(prints: np.ndarray, starts: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each subtrie: positions ``(member, smallest member connected to it)``.

    ``prints`` holds the sorted, distinct fingerprints of one subtrie after another and ``starts``
    where each begins (and the end). A node is the range of positions below it.
    """
    root = np.arange(len(prints))
    # zeros[b][i]: how many of the first i fingerprints have bit b unset; gives the middle of a range.
    zeros = {}
    for bit in range(BITS):
        z = np.zeros(len(prints) + 1, np.int64)
        np.cumsum(~(prints >> np.uint64(bit)) & np.uint64(1), out=z[1:])
        zeros[bit] = z
    first, last = starts[:-1], starts[1:]
    stack = [(BITS - 1, first, last, first, last, np.zeros(len(first), np.int64))]
    while stack:
        bit, a0, a1, b0, b1, errors = stack.pop()
        while bit >= 0 and len(a0):
            if len(a0) > FRONTIER:
                half = len(a0) // 2
                stack.append((bit, a0[half:], a1[half:], b0[half:], b1[half:], errors[half:]))
                a0, a1, b0, b1, errors = a0[:half], a1[:half], b0[:half], b1[:half], errors[:half]
                continue
            z = zeros[bit]
            am, bm = a0 + z[a1] - z[a0], b0 + z[b1] - z[b0]
            split = a0 != b0  # of a node with itself, one of the two mixed pairs is enough
            a0, a1, b0, b1, errors = (np.concatenate(x) for x in (
                (a0, am, a0, am[split]), (am, a1, am, a1[split]),
                (b0, bm, bm, b0[split]), (bm, b1, b1, bm[split]),
                (errors, errors, errors + 1, errors[split] + 1)))
            # Empty nodes, exhausted budgets, and a single fingerprint paired with itself end here.
            keep = (a1 > a0) & (b1 > b0) & (errors <= budget) & ((a0 != b0) | (a1 - a0 > 1))
            a0, a1, b0, b1, errors = a0[keep], a1[keep], b0[keep], b1[keep], errors[keep]
            bit -= 1
        a, b = a0, b0
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)``: links that connect all distinct fingerprints ``print`` within ``max_bits`` bits."""
    blocks = max_bits + 3
    masks = block_masks(list(range(BITS)), blocks)
    dealt = prints.select("print", _subtries(masks, "t").alias("s")).select("print", "s.*")
    crowded = hand_over(dealt.groupBy("t", "t_path").count().where(F.col("count") > CROWDED).select("t", "t_path"), "crowded")
    calm = dealt.join(crowded, ["t", "t_path"], "left_anti").select("print", "t", "t_path", F.lit(-1).alias("u"), F.lit(0).cast("long").alias("u_path"))
    within = []
    for i, mask in enumerate(masks):
        free = [b for b in range(BITS) if not mask >> b & 1]
        within.append(F.when(F.col("t") == i, F.array(*[
            F.struct(F.lit(j).alias("u"), F.col("print").bitwiseAND(F.lit(m)).alias("u_path"))
            for j, m in enumerate(block_masks(free, blocks))])))
    again = dealt.join(crowded, ["t", "t_path"], "left_semi").select(
        "print", "t", "t_path", F.explode(F.coalesce(*within)).alias("s")).select("print", "t", "t_path", "s.*")
    subtries = calm.unionByName(again).groupBy("t", "t_path", "u", "u_path").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
            flat = lists.flatten().to_numpy().view(np.uint64)
            flat = flat[np.lexsort((flat, np.repeat(np.arange(len(lists)), np.diff(starts))))]
            a, b = join_tries(flat, starts, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(flat[a].view(np.int64)), pa.array(flat[b].view(np.int64))], ["src", "dst"])

    return subtries.select("prints").mapInArrow(rows, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(<id_col>, fingerprint, component_id)``: one row per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id that can be reached over links, the own id included.
    Null and empty texts have fingerprint 0 and are linked like any others. Null ids are never the smallest (a component
    of null ids only has a null ``component_id``); repeated ids are separate rows. An empty table gives an empty
    result; other columns are ignored.
    """
    prints = hand_over(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    groups = hand_over(prints.groupBy("print").agg(F.min("id").alias("first")), "groups")
    members = connected_components(hand_over(near_links(groups, max_bits), "links"))
    linked = hand_over(members.join(groups, F.col("vertex") == F.col("print")).select("component", "print", "first"), "linked")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    labels = hand_over(
        groups.join(linked.join(smallest, "component").select("print", "smallest"), "print", "left")
        .select("print", F.coalesce("smallest", "first").alias("component_id")), "labels")
    return prints.join(labels, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: the smallest id of each component.

    Rows that share an id are one document here and stay or go together. Rows without an id stay
    only where no document of their component has one.
    """
    kept = near_duplicates(docs, shingle, max_bits, id_col, text_col).where(
        F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_id"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_id"]), "left_semi")
