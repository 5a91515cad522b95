"""Main text of web pages: boosted trees over the elements of a page, decoded from the top down.

Gradient-boosted trees judge for every block element whether the article or a part of it is inside,
from its text and link density, its tag and class names, its depth and its siblings. Single judgements can
contradict each other, so the page is decoded as a whole: an element can only belong to the article
if its parent does, and among all such choices the one with the highest total score is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.batches import in_text_batches
from tessera.llm.dom import Page
from tessera.llm.layouts import Layout

TRAINING_PAGES = 2_000
TREES = 20
DEPTH = 5


class Trees(NamedTuple):
    """Boosted regression trees as arrays, one row per tree; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, model: GBTClassificationModel) -> Trees:
        tables = []
        for tree, weight in zip(model.trees, model.treeWeights):
            rows: list[list[float]] = []

            def add(node) -> int:
                at = len(rows)
                rows.append([0, np.inf, at, at, weight * node.prediction()])
                if node.subtreeDepth():
                    split = node.split()
                    rows[at][:4] = split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild())
                return at

            add(tree._call_java("rootNode"))
            tables.append(rows)
        size = max(map(len, tables))
        padded = np.array([rows + [[0, np.inf, 0, 0, 0]] * (size - len(rows)) for rows in tables], float)
        return cls(*(padded[:, :, i].astype(int) if i in (0, 2, 3) else padded[:, :, i] for i in range(5)))

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Score of each row of features; above 0 means inside the article."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), int)
        row = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            goes_left = x[row, self.feature[tree, node]] <= self.threshold[tree, node]
            node = np.where(goes_left, self.left[tree, node], self.right[tree, node])
        return self.value[tree, node].sum(1)


def train(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 0) -> Trees:
    """Fit the trees on the elements of ``pages`` made-up pages."""
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                page = Page(Layout(number + seed * pages).page())
                marked = [i for i, m in enumerate(page.marks) if m is not None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([float(page.marks[i]) for i in marked]), pa.array(list(page.features()[marked]), pa.list_(pa.float64()))], ["label", "x"])

    nodes = spark.range(0, pages, 1, 4).mapInArrow(elements, "label double, x array<double>").select("label", array_to_vector("x").alias("features"))
    nodes = nodes.persist()
    try:
        return Trees.of(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(nodes))
    finally:
        nodes.unpersist()


def decode(parents: list[int], margins: np.ndarray) -> np.ndarray:
    """Which nodes belong to the article: the best-scoring set that holds the parent of each member.

    ``parents`` come before their children; node 0 is the root and always belongs.
    """
    best = margins.copy()
    for i in range(len(parents) - 1, 0, -1):
        if best[i] > 0:
            best[parents[i]] += best[i]
    inside = best > 0
    inside[0] = True
    for i in range(1, len(parents)):
        inside[i] &= inside[parents[i]]
    return inside


def main_text(html: str, trees: Trees) -> str:
    """The blocks of the article, one per line, white space within a block reduced to single spaces."""
    page = Page(html)
    if not page.runs:
        return ""
    inside = decode(page.parents, trees.margin(page.features()))
    if all(tag == "p" for tag in page.tags[1:]):  # nothing but paragraphs: no page furniture that they could be told from
        inside[:] = True
    return "\n".join(text for node, text, _ in page.runs if inside[node])


def extract(pages: DataFrame, trees: Trees, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` added (a column of that name is replaced): empty for null, empty and text-free pages."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    @arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py() or "", shared.value) for p in pages), pa.string())

    return in_text_batches(pages).withColumn("text", extracted.asNondeterministic()(html_col))
