"""The tokenizer column expressions agree with plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import text as ops

ALPHABET = ["a", "B", "z", "9", "_", " ", " ", "\t", "\x0b", "\f", "\r", "\n", ".", "!", "?", ",", '"', "(", ")",
            "*", "'", "-", "é", "İ", "Σ", "ß"]
LINES = st.lists(st.sampled_from(ALPHABET), max_size=18).map("".join)


def rule_whitespace(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def rule_regex_split(line):
    stripped = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", line)
    if line == "":
        return [""]
    if stripped == "":
        return []
    return re.split(r"[ \t\n\x0b\f\r]+", stripped)


def rule_single_space(line):
    stripped = line.rstrip(" ")
    if line == "":
        return [""]
    if stripped == "":
        return []
    return stripped.split(" ")


def rule_script_words(line):
    return [t for t in re.split(r'[ ",()*]+', line) if re.fullmatch(r"[A-Za-z0-9_]+", t)]


def rule_sentences(line):
    out = []
    for no, piece in enumerate([p for p in re.split(r"[.?!]+", line) if p], start=1):
        cleaned = re.sub(r"[^a-z0-9 \t\n\x0b\f\r]", "", piece.lower())
        toks = [t for t in re.split(r"[ \t\n]+", cleaned) if t]
        if toks:
            out.append((no, toks))
    return out


RULES = {"whitespace": rule_whitespace, "regex_split": rule_regex_split, "single_space": rule_single_space,
        "script_words": rule_script_words}


@settings(max_examples=20, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=8))
def test_tokenizers_match_plain_python_rules(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    for mode, rule in RULES.items():
        got = sorted(r.word for r in ops.tokens(df, mode).collect())
        assert got == sorted(t for line in lines for t in rule(line)), mode
    got = sorted((r.line_id, r.sentence_no, r.tokens) for r in ops.sentence_tokens(df).collect())
    assert got == sorted((i, no, toks) for i, line in enumerate(lines) for no, toks in rule_sentences(line))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=20, max_size=60))
def test_word_groups_have_the_tokens_of_their_lines(spark, lines):
    table = spark.createDataFrame([(line,) for line in ["", " ", " a", "a b  c", "\t a\x0b b ", *lines]], "line string")
    groups = ops.word_group_counts(table)
    for mode in ops.TOKENIZERS:
        expected = {tuple(r) for r in ops.word_counts(table, mode).collect()}
        assert {tuple(r) for r in ops.word_counts(groups, mode, count_col="n").collect()} == expected, mode
