"""Byte-level BPE: encoding by ranks, with very long texts cut into overlapping chunks.

A text is first split into pre-tokens by a pattern, and each pre-token is encoded by itself. Where a
pre-token starts is decided from left to right, so a chunk cut out of the middle of a text may
start with wrong pre-tokens. But the pattern never looks back: from the first position on that is a
boundary in both a chunk and the one before it, the two agree. Chunks therefore overlap; they
are split and encoded by different tasks, and stitched at the first common boundary. Decoding
concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.chunks import CHUNK_CHARS, OVERLAP_CHARS, by_length, chunk_rows, with_results
from tessera.llm.names import with_any_columns

# Contractions, words, numbers and symbols with one leading space, and runs of white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A boundary this close to the end of a chunk may depend on characters that the chunk lacks.
UNSURE = 8


@cache
def load_ranks(ranks_path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: one line per token, its bytes in base64 and its rank."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def id_lists(lists: Iterable[list[int]]) -> pa.ListArray:
    """Lists of ids as one Arrow array, without keeping a Python object for every id."""
    arrays = [np.array(ids, np.int32) for ids in lists]
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


class Piece(NamedTuple):
    """An encoded stretch of text: where its units start, in characters of the whole text, and their ids.

    A unit is a pre-token, or the whole middle of a piece, where no other piece begins or ends.
    """

    text: str
    starts: list[int]
    ids: list[list[int]]


def encode_piece(encoding: tiktoken.Encoding, text: str, start: int, overlap: int) -> Piece:
    """Split ``text``, which begins at ``start`` of the whole text, and encode its units."""
    cuts = [m.start() for m in regex.finditer(encoding._pat_str, text)]
    margin = overlap + UNSURE
    first = bisect_right(cuts, margin)
    last = max(first, bisect_left(cuts, len(text) - margin) - 1)
    # The middle must not end in white space: next to a word, its last character is a pre-token of its own.
    while last > first and text[cuts[last] - 1:cuts[last]].isspace():
        last -= 1
    cuts = cuts[:first + 1] + cuts[last:] if last > first else cuts
    return Piece(text, [start + at for at in cuts], [encoding.encode_ordinary(text[at:to]) for at, to in zip(cuts, [*cuts[1:], len(text)])])


def stitch(encoding: tiktoken.Encoding, pieces: list[Piece], overlap: int) -> list[int]:
    """The ids of the whole text from its overlapping pieces, in order."""
    ids: list[int] = []
    left = pieces[0]
    end = left.starts[0] + len(left.text)
    unbroken: list[str] = []  # what follows the left piece without a common boundary
    for right in pieces[1:]:
        ahead = {at: i for i, at in enumerate(right.starts)}
        common = None if unbroken else next((i for i, at in enumerate(left.starts) if at in ahead and at <= end - UNSURE), None)
        if common is None:
            # No boundary in the overlap, as in an endless word: split the chunks as one. To take no more than linear time, this is
            # only done once the text has doubled.
            unbroken.append(right.text[end - right.starts[0]:])
            end = right.starts[0] + len(right.text)
            if end - left.starts[0] >= 2 * len(left.text):
                left, unbroken = encode_piece(encoding, "".join([left.text, *unbroken]), left.starts[0], overlap), []
            continue
        for part in left.ids[:common]:
            ids += part
        at = left.starts[common]
        left = Piece(right.text[at - right.starts[0]:], right.starts[ahead[at]:], right.ids[ahead[at]:])
        end = at + len(left.text)
    if unbroken:
        left = encode_piece(encoding, "".join([left.text, *unbroken]), left.starts[0], overlap)
    for part in left.ids:
        ids += part
    return ids


@with_any_columns
def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", chunk: int = CHUNK_CHARS,
           overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with ``ids array<int>`` added (a column of that name is replaced).

    The ids are those of the whole text by the ranks, without special tokens; strings that look like
    special tokens are ordinary text. Null and empty texts have no ids. The file must be
    readable on every executor under the same path.
    """
    docs = docs.drop("ids")
    short, long = by_length(docs, text_col, chunk)

    # Marked below as not deterministic, so that a plan which uses the ids twice encodes once.
    @arrow_udf("array<int>")
    def whole(texts: pa.Array) -> pa.Array:
        encoding = load_ranks(ranks_path)
        return id_lists(encoding.encode_ordinary(t.as_py() or "") for t in texts)

    @arrow_udf("struct<starts: array<int>, ids: array<array<int>>>")
    def piece(texts: pa.Array, starts: pa.Array) -> pa.Array:
        encoding = load_ranks(ranks_path)
        found = [encode_piece(encoding, t.as_py(), at.as_py(), overlap) for t, at in zip(texts, starts)]
        return pa.array([{"starts": p.starts, "ids": p.ids} for p in found],
                        pa.struct([("starts", pa.list_(pa.int32())), ("ids", pa.list_(pa.list_(pa.int32())))]))

    @arrow_udf("array<int>")
    def stitched(texts: pa.Array) -> pa.Array:
        encoding = load_ranks(ranks_path)
        return id_lists(stitch(encoding, [Piece(p["piece"], p["e"]["starts"], p["e"]["ids"]) for p in t.as_py()], overlap) for t in texts)

    pieces = chunk_rows(long, text_col, chunk, overlap).withColumn("e", piece("piece", F.col("no") * chunk))
    ids = pieces.groupBy("_text_key").agg(F.array_sort(F.collect_list(F.struct("no", "piece", "e"))).alias("pieces")).select(
        "_text_key", stitched("pieces").alias("ids"))
    return short.withColumn("ids", whole.asNondeterministic()(text_col)).unionByName(with_results(long, ids))


def _python_lists(lists: pa.ListArray) -> Iterator[list[int]]:
    """The lists one by one; a null list is empty."""
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    return (values[a:b].tolist() for a, b in pairwise(offsets))


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of ids stands for."""
    @arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        encoding = load_ranks(ranks_path)
        return pa.array(map(encoding.decode_bytes, _python_lists(lists)), pa.binary())

    return joined(ids)


def digests(ids: Column, ranks_path: str) -> Column:
    """``struct<ids_sha256, decoded_sha256>``: digests of the ids, in decimal with spaces, and of the bytes they decode to."""
    @arrow_udf("struct<ids_sha256: string, decoded_sha256: string>")
    def hashed(lists: pa.Array) -> pa.Array:
        encoding = load_ranks(ranks_path)
        found = [(hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest(), hashlib.sha256(encoding.decode_bytes(x)).hexdigest())
                 for x in _python_lists(lists)]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["ids_sha256", "decoded_sha256"])

    return hashed(ids)
