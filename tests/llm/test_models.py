"""Learned operators by held-out accuracy: languages, quality and main texts of pages."""

from __future__ import annotations

import html
import re
import time

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tessera.llm import html_text, jobs, language_id, quality
from tessera.llm.dom import Page
from tessera.llm.layouts import Layout


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    got = jobs.document_languages(spark, sf_mid).where("held_out").join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_languages_of_odd_rows(odd_docs, odd_rows, no_docs):
    profiles = language_id.learn_profiles(odd_docs)
    got = language_id.identify(odd_docs, profiles).collect()
    assert len(got) == len(odd_rows)
    for row in got:
        letters = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred, row.score) == ("und", 0.0) if not letters else row.lang_pred == "en" and 0 <= row.score <= 1
    unlearned = language_id.learn_profiles(no_docs)
    assert {r.lang_pred for r in language_id.identify(odd_docs, unlearned).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    got = jobs.quality_scores(spark, sf_mid).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.95
    assert np.mean([r.predicted for r in got if r.quality == 1]) > 0.98


def test_pair_weights_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    text = "Some text, to be scored."
    at, x = quality.features(text)
    model = quality.FactorisationMachine(0.1, rng.normal(0, 0.1, quality.SIZE), rng.normal(0, 0.3, (quality.SIZE, quality.FACTORS)))
    pairs = sum(x[i] * x[j] * model.factors[at[i]] @ model.factors[at[j]] for i in range(len(at)) for j in range(i))
    assert model.score(text) == pytest.approx(1 / (1 + np.exp(-(0.1 + model.weights[at] @ x + pairs))))


def test_quality_of_odd_rows(odd_docs, odd_rows, spark):
    labels = spark.createDataFrame([(0, 1), (3, 1), (8, 0), (10, None)], "doc_id long, quality int")
    model = quality.learn(odd_docs, labels)
    scores = odd_docs.select(quality.score(F.col("text"), model, spark).alias("s")).collect()
    assert len(scores) == len(odd_rows) and all(0 <= r.s <= 1 for r in scores)
    assert quality.accepted(odd_docs, model).columns == odd_docs.columns
    assert quality.fit([], np.array([])).score("anything") == pytest.approx(0.5, abs=0.2)


@pytest.fixture(scope="module")
def trees(spark):
    return html_text.train(spark)


def test_main_texts_of_unseen_layouts(trees):
    right = 0
    for seed in range(90_000, 90_300):
        source = Layout(seed).page()
        page = Page(source)
        right += html_text.main_text(source, trees).split("\n") == [t for node, t, _ in page.runs if page.marks[node] == "1"]
    assert right > 285


def test_main_texts_of_pages(spark, sf_small, trees):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    for row in html_text.extract(pages, trees).collect():
        article = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert row.text == "\n".join(b for b in blocks if b)


@pytest.mark.parametrize("source,expected", [
    ("", ""), ("only text", "only text"), ("<p>a &amp; b&nbsp;c<br>d <script>x()</script>e", "a & b c d e"),
    ("<nav><a href=/>Home</a></nav><main><h2>News</h2>Loose text.<p>Body, and more of it.</p></main><aside><p>Related, dear reader.</p></aside>",
     "News\nLoose text.\nBody, and more of it."),
    ("<div class='cookie-banner'>We use cookies.</div><div class=content><h1>Title</h1><p>Short.</p><div class=ad>Buy!</div><p>End.</p></div>"
     "<div id=comments><p>Nice article, thanks.</p></div>", "Title\nShort.\nEnd."),
])
def test_main_text_of_small_pages(trees, source, expected):
    assert html_text.main_text(source, trees) == expected


PROSE = "<h1>A title</h1><p>The first paragraph, long enough to be one.</p><p>And a second one, which ends the article.</p>"


@pytest.mark.parametrize("start", ["<head><title>x</title>", "<html><head><meta charset=utf-8><title>x</title><style>p{}</style>", "<head><script>a()</script></head>", ""])
def test_no_page_is_lost_without_optional_tags(trees, start):
    assert html_text.main_text(start + PROSE, trees).split("\n") == re.findall(r">([^<>]+)</(?:h1|p)>", PROSE)


def test_text_after_an_unclosed_head(trees):
    assert html_text.main_text("<head><title>x</title>text", trees) == "text"


def test_controls_are_no_text(trees):
    source = f"<button>Share</button><label>Your name</label> {PROSE}<button>Send<p>The last paragraph, after a button that isn't closed.</p>"
    text = html_text.main_text(source, trees)
    assert text.endswith("isn't closed.") and "Share" not in text and "name" not in text and "Send" not in text


def test_stray_end_tags_take_no_time(trees):
    start = time.perf_counter()
    Page("<div>" * 20_000 + "text" + "</p></li>" * 20_000)
    assert time.perf_counter() - start < 2


def test_margins_equal_the_predictions_of_the_model(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 5))
    rows = spark.createDataFrame([(float(r[0] * r[1] > r[2]), r.tolist()) for r in x], "label double, x array<double>").select(
        "label", array_to_vector("x").alias("features"))
    model = GBTClassifier(maxIter=6, maxDepth=html_text.DEPTH).fit(rows)
    margins = html_text.Trees.of(model).margin(x)
    assert [float(m > 0) for m in margins] == [r.prediction for r in model.transform(rows).collect()]
    assert margins == pytest.approx([r.rawPrediction[1] for r in model.transform(rows).collect()])


def test_decoding_keeps_parents():
    inside = html_text.decode([-1, 0, 1, 1, 0, 4], np.array([0, -1, 3, -2, -5, 1.0]))
    assert inside.tolist() == [True, True, True, False, False, False]
