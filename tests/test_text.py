"""Tokenizers, sentences and word pairs on hand-made lines."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import text as ops


def lines_df(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")


def tokens_of(spark, line, mode):
    return [r.word for r in ops.tokens(lines_df(spark, [line]), mode).collect()]


def test_four_tokenizers_disagree_as_specified(spark):
    cases = {
        "": ([], [""], [""], []),
        " ": ([], [], [], []),
        " a  b ": (["a", "b"], ["", "a", "b"], ["", "a", "", "b"], ["a", "b"]),
        "a\tb": (["a", "b"], ["a", "b"], ["a\tb"], []),
        "a,b c!": (["a,b", "c!"], ["a,b", "c!"], ["a,b", "c!"], ["a", "b"]),
    }
    for line, expected in cases.items():
        got = tuple(tokens_of(spark, line, m) for m in ("whitespace", "regex_split", "single_space", "script_words"))
        assert got == expected, line


def test_vertical_tab_stays_inside_whitespace_tokens(spark):
    assert tokens_of(spark, "a\x0bb c\r\fd", "whitespace") == ["a\x0bb", "c", "d"]
    # Java white space includes the vertical tab, so the regex split cuts there.
    assert tokens_of(spark, "a\x0bb", "regex_split") == ["a", "b"]
    assert tokens_of(spark, " \t\x0b", "regex_split") == []


def test_sentences_and_pairs(spark):
    df = lines_df(spark, ["Red fox, red hen. Go!"])
    sents = ops.sentence_tokens(df).orderBy("sentence_no").collect()
    assert [(r.sentence_no, r.tokens) for r in sents] == [(1, ["red", "fox", "red", "hen"]), (2, ["go"])]
    pairs = {(r.w1, r.w2): r.n for r in ops.word_pair_counts(ops.sentence_tokens(df)).collect()}
    assert pairs == {("red", "fox"): 1, ("red", "hen"): 2, ("fox", "red"): 1, ("fox", "hen"): 1}
    bigrams = {(r.w1, r.w2): r.n for r in ops.bigram_counts(ops.sentence_tokens(df)).collect()}
    assert bigrams == {("red", "fox"): 1, ("fox", "red"): 1, ("red", "hen"): 1}


def test_sentence_cleaning_deletes_rather_than_splits(spark):
    df = lines_df(spark, ["I'll say feç. ...Wait?!  ", "..."])
    got = [(r.line_id, r.sentence_no, r.tokens) for r in ops.sentence_tokens(df).orderBy("line_id", "sentence_no").collect()]
    # The pieces are "I'll say feç", " ", "Wait" and "  ": tokenless pieces keep their numbers.
    assert got == [(0, 1, ["ill", "say", "fe"]), (0, 3, ["wait"])]


def test_pair_ranking_by_number_and_by_text(spark):
    counts = spark.createDataFrame([("a", "b", 9), ("c", "d", 10), ("e", "f", 100)], "w1 string, w2 string, n bigint")
    by_number = [r.n for r in ops.rank_pairs(counts, "number").orderBy("pos").collect()]
    by_text = [r.n for r in ops.rank_pairs(counts, "text").orderBy("pos").collect()]
    assert by_number == [100, 10, 9]
    assert by_text == [9, 100, 10]


def test_token_total_of_empty_input_is_zero(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert ops.token_total(empty).collect()[0].n_tokens == 0


def test_text_summary_counts(spark):
    df = spark.createDataFrame([("b1", "a a b"), ("b1", "  "), ("b2", "")], "book string, line string")
    got = {r.book: tuple(r)[1:] for r in ops.text_summary(df).collect()}
    assert got == {"b1": (2, 1, 3, 2), "b2": (1, 1, 0, 0)}


WORDS = st.sampled_from(["a", "b", "c", "A", "b.", "x?y", "é", ""])
LINES = st.lists(WORDS, max_size=12).map(lambda ws: " ".join(ws))


@settings(max_examples=15, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=6))
def test_pairs_match_brute_force(spark, lines):
    df = lines_df(spark, lines)
    sents = [r.tokens for r in ops.sentence_tokens(df).collect()]
    expected = Counter((t[i], t[j]) for t in sents for i in range(len(t)) for j in range(i + 1, len(t)) if t[i] != t[j])
    got = {(r.w1, r.w2): r.n for r in ops.word_pair_counts(ops.sentence_tokens(df)).collect()}
    assert got == dict(expected)


def test_pair_ranking_top_k(spark):
    counts = spark.createDataFrame([("a", "b", 9), ("c", "d", 10), ("e", "f", 100), ("a", "c", 10)],
                                   "w1 string, w2 string, n bigint")
    top = [(r.pos, r.w1, r.w2) for r in ops.rank_pairs(counts, "number", k=2).orderBy("pos").collect()]
    assert top == [(1, "e", "f"), (2, "a", "c")]


def test_collocations_match_the_formula(spark):
    counts = {("new", "york"): 40, ("new", "car"): 5, ("the", "car"): 50, ("the", "york"): 1, ("a", "car"): 60, ("rare", "pair"): 1}
    got = {(r.w1, r.w2): r.score for r in ops.collocations(spark.createDataFrame([(*k, n) for k, n in counts.items()], "w1 string, w2 string, n long")).collect()}
    total, expected = sum(counts.values()), {}
    for (a, b), n in counts.items():
        row, col = sum(c for k, c in counts.items() if k[0] == a), sum(c for k, c in counts.items() if k[1] == b)
        cells = [(n, row, col), (row - n, row, total - col), (col - n, total - row, col), (total - row - col + n, total - row, total - col)]
        score = 2 * sum(o * math.log(o / (r * c / total)) for o, r, c in cells if o)
        if n > row * col / total and score >= 10.83:
            expected[a, b] = score
    assert got == pytest.approx(expected) and ("new", "york") in got


def test_look_up_reads_the_index_rows_of_a_word(spark, scratch_dir):
    from tessera.plans.text import look_up, write_index

    lines = spark.createDataFrame([("b", 1, "x y x"), ("b", 3, "x"), ("c", 1, "X")], "book string, line_no int, line string")
    write_index(ops.inverted_index(lines), f"{scratch_dir}/index")
    found = look_up(spark, f"{scratch_dir}/index", "x")
    assert [tuple(r) for r in found.collect()] == [("x", "b", 3, [1, 3])]
    assert "EqualTo(word,x)" in found._jdf.queryExecution().executedPlan().toString()
