"""Token counts by a compiled transducer instead of a tokenizer run per document.

What a chunk of text does to the transducer of :mod:`tessera.llm.count_transducer` is a small state map: the unfinished
word at its start, the tokens emitted in between, and the unfinished word at its end, which names the state it
leaves. Composing two maps is associative, so the chunks of a very long text are mapped by different tasks, and their
maps are composed in a tree: tasks first join neighbouring maps in groups, then the groups' maps.
"""

from __future__ import annotations

from functools import cache, partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.chunks import CHUNK_CHARS, by_length, chunk_rows, with_results
from tessera.llm.count_transducer import CountTransducer
from tessera.llm.names import with_any_columns

MAPS_AT_ONCE = 256  # two levels of so many maps cover the longest string that a row can hold
MAP_FIELDS = "head: string, tokens: bigint, tail: string"
MAP_TYPE = pa.struct([("head", pa.string()), ("tokens", pa.int64()), ("tail", pa.string())])


class StateMap(NamedTuple):
    """Effect of a stretch of text: unfinished words at both ends and the tokens between them.

    ``tail`` is None for a stretch in which no word surely ends; it is all ``head``.
    """

    head: str
    tokens: int
    tail: str | None


def state_map(transducer: CountTransducer, piece: str) -> StateMap:
    """The map of one chunk."""
    first = transducer.first_break(piece)
    if first is None:
        return StateMap(piece, 0, None)
    last = transducer.last_break(piece)
    return StateMap(piece[:first], transducer.count(piece[first:last]), piece[last:])


def compose(transducer: CountTransducer, left: StateMap, right: StateMap) -> StateMap:
    """The map of ``left`` followed by ``right``."""
    if left.tail is None:
        return StateMap(left.head + right.head, right.tokens, right.tail)
    if right.tail is None:
        return StateMap(left.head, left.tokens, left.tail + right.head)
    return StateMap(left.head, left.tokens + transducer.count(left.tail + right.head) + right.tokens, right.tail)


def finish(transducer: CountTransducer, whole: StateMap) -> int:
    """Tokens of a text whose map is ``whole``."""
    return transducer.count(whole.head) + whole.tokens + transducer.count(whole.tail or "")


@cache
def _transducer(tokenizer_path: str) -> CountTransducer:
    return CountTransducer(tokenizer_path)


@with_any_columns
def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", chunk: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with ``n_tokens`` added (a column of that name is replaced).

    The count is that of the tokenizer file for the whole text, without added special tokens; special
    strings inside a text count as the tokenizer reads them. It must be a word-level BPE with word ends. Null and empty texts have 0 tokens. The
    file must be readable on every executor under the same path.
    """
    docs = docs.drop("n_tokens")
    short, long = by_length(docs, text_col, chunk)

    @arrow_udf("bigint")
    def whole(texts: pa.Array) -> pa.Array:
        transducer = _transducer(tokenizer_path)
        return pa.array((transducer.count(t.as_py() or "") for t in texts), pa.int64())

    @arrow_udf(f"struct<{MAP_FIELDS}>")
    def mapped(pieces: pa.Array) -> pa.Array:
        transducer = _transducer(tokenizer_path)
        return pa.array([state_map(transducer, p.as_py())._asdict() for p in pieces], MAP_TYPE)

    @arrow_udf(f"struct<{MAP_FIELDS}>")
    def composed(runs: pa.Array) -> pa.Array:
        join = partial(compose, _transducer(tokenizer_path))
        return pa.array([reduce(join, (StateMap(**p["map"]) for p in run.as_py()))._asdict() for run in runs], MAP_TYPE)

    @arrow_udf("bigint")
    def finished(maps: pa.Array) -> pa.Array:
        transducer = _transducer(tokenizer_path)
        return pa.array((finish(transducer, StateMap(**m.as_py())) for m in maps), pa.int64())

    in_order = F.array_sort(F.collect_list(F.struct("no", "map"))).alias("run")
    maps = chunk_rows(long, text_col, chunk, overlap=0).select("_text_key", "no", mapped("piece").alias("map"))
    groups = maps.groupBy("_text_key", F.floor(F.col("no") / MAPS_AT_ONCE).alias("group")).agg(in_order)
    wholes = groups.select("_text_key", F.col("group").alias("no"), composed("run").alias("map")).groupBy("_text_key").agg(in_order)
    totals = wholes.select("_text_key", composed("run").alias("map")).select("_text_key", finished("map").alias("n_tokens"))
    return short.withColumn("n_tokens", whole(text_col)).unionByName(with_results(long, totals))
