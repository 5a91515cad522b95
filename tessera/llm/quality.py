"""Text quality by a factorisation machine (Rendle, 2010).

A document is a sparse vector of hashed words, structure statistics and its length. The score adds a
weight for each feature and one for each pair of features; pair weights are inner products of short
feature vectors, so their sum over all pairs takes linear time: half of the squared sum minus the sum of
squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.batches import in_text_batches
from tessera.llm.names import with_any_columns

LABELLED_ROWS = 5_000  # expected number of labelled documents that the model is fitted on
WORD_BUCKETS = 1 << 15
FACTORS = 8
EPOCHS = 12
BATCH = 64
RATE = 0.1
SHRINK = 1e-4
ACCEPTED = 0.7

# Structure statistics: the share of each ASCII byte that is no letter, of capitals and of other letters,
# then the shape of words and lines, and the length.
SYMBOLS = np.array([b for b in range(128) if not chr(b).isalpha()])
SHAPE = 6
SIZE = WORD_BUCKETS + len(SYMBOLS) + 2 + SHAPE


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the features of a text that are not zero."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    distinct = set(words)
    buckets = np.unique(np.fromiter((zlib.crc32(w) % WORD_BUCKETS for w in distinct), np.int64, len(distinct)))
    n = max(1, len(raw))
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    capitals = bytes_[65:91].sum()
    lines = raw.count(b"\n") + 1
    shape = [np.log1p(len(raw)) / 12, len(distinct) / max(1, len(words)), min(1.0, (n / max(1, len(words))) / 20),
             min(1.0, lines / max(1, len(words))), len(set(raw.split(b"\n"))) / lines, 1.0 if words else 0.0]
    structure = np.sqrt(np.concatenate([bytes_[SYMBOLS] / n, [capitals / n, 1 - (capitals + bytes_[SYMBOLS].sum()) / n]]))
    dense = np.concatenate([structure, shape])
    at = np.flatnonzero(dense)
    return (np.concatenate([buckets, WORD_BUCKETS + at]),
            np.concatenate([np.full(len(buckets), 1 / np.sqrt(max(1, len(buckets)))), dense[at]]))


class FactorisationMachine(NamedTuple):
    """Weights of a fitted model; ``factors`` has one short vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        """How likely the text has label 1, from 0 to 1."""
        at, x = features(text or "")
        terms = self.factors[at] * x[:, None]
        pairs = 0.5 * ((terms.sum(0) ** 2).sum() - (terms ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at] @ x + pairs, -30, 30))))


def fit(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss. Without any vectors the model answers 0.5."""
    rng = np.random.default_rng(seed)
    weights, factors = np.zeros(SIZE), rng.normal(0, 0.05, (SIZE, FACTORS))
    bias, bias_seen = 0.0, 1e-6
    weights_seen, factors_seen = np.full(SIZE, 1e-6), np.full((SIZE, FACTORS), 1e-6)
    for _ in range(EPOCHS):
        order = rng.permutation(len(vectors))
        for start in range(0, len(order), BATCH):
            rows = order[start:start + BATCH]
            at, x = (np.concatenate(p) for p in zip(*(vectors[i] for i in rows)))
            row = np.repeat(np.arange(len(rows)), [len(vectors[i][0]) for i in rows])
            begins = np.flatnonzero(np.diff(row, prepend=-1))
            terms = factors[at] * x[:, None]
            sums = np.add.reduceat(terms, begins)
            z = bias + np.add.reduceat(weights[at] * x, begins) + 0.5 * ((sums ** 2).sum(1) - np.add.reduceat((terms ** 2).sum(1), begins))
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[rows]) / len(rows)
            touched, where = np.unique(at, return_inverse=True)
            dw, dv = np.zeros(len(touched)), np.zeros((len(touched), FACTORS))
            np.add.at(dw, where, error[row] * x)
            np.add.at(dv, where, (error[row] * x)[:, None] * (sums[row] - terms))
            dw += SHRINK * weights[touched]
            dv += SHRINK * factors[touched]
            weights_seen[touched] += dw ** 2
            factors_seen[touched] += dv ** 2
            weights[touched] -= RATE * dw / np.sqrt(weights_seen[touched])
            factors[touched] -= RATE * dv / np.sqrt(factors_seen[touched])
            bias_seen += error.sum() ** 2
            bias -= RATE * error.sum() / np.sqrt(bias_seen)
    return FactorisationMachine(bias, weights, factors)


@with_any_columns
def learn(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> FactorisationMachine:
    """Fit a model on about ``rows`` of the labelled documents, chosen by a hash of their id.

    Rows of ``labels`` with a null label are ignored. The features are computed by the tasks that read the texts; only
    the chosen rows reach the driver.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("_label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([a for a, _ in found], pa.list_(pa.int64())), pa.array([x for _, x in found], pa.list_(pa.float64()))],
                ["id", "label", "at", "x"])

    kind = docs.schema[id_col].dataType.simpleString()
    # A few thousand ids and labels at most.
    sample = in_text_batches(docs).join(F.broadcast(chosen), id_col).select(id_col, "_label", text_col)
    table = sample.mapInArrow(vectors, f"id {kind}, label double, at array<bigint>, x array<double>").toArrow().sort_by("id")
    return fit([(a.values.to_numpy(), x.values.to_numpy()) for a, x in zip(table["at"], table["x"])], table["label"].to_numpy())


def score(text: Column, model: FactorisationMachine, spark: SparkSession) -> Column:
    """How likely each text has label 1, from 0 to 1.

    Null counts as empty; an empty text has no words and gets the score of its structure alone.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(t.as_py()) for t in texts), pa.float64())

    # Marked as not deterministic, so that a plan which uses the score twice computes it once.
    return scored.asNondeterministic()(text)


def accepted(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score of at least ``ACCEPTED``, all columns unchanged."""
    return docs.where(score(F.col(text_col), model, docs.sparkSession) >= ACCEPTED)
