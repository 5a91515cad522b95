"""Repeated passages against a search of every place in every book."""

from __future__ import annotations

import random
import re
from math import ceil

from tessera.operators import passages as operator
from tessera.operators.passages import LEAST, repeated_passages
from tessera.session import hand_over

COLUMNS = "line_id bigint, book string, line_no int, line string"


def holds(tokens, run):
    return any(tokens[i:i + len(run)] == run for i in range(len(tokens) - len(run) + 1))


def brute_force(rows):
    books, line_of = {}, {}
    for line_id, book, line_no, line in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        for token in (line or "").split():
            books.setdefault(book, []).append(token)
            line_of.setdefault(book, []).append(line_no)
    found = set()
    for book, tokens in books.items():
        end = 0
        for i in range(len(tokens)):
            n, other = 0, None
            while i + n < len(tokens):
                holders = [b for b in books if b != book and holds(books[b], tokens[i:i + n + 1])]
                if not holders:
                    break
                n, other = n + 1, min(holders, key=str.encode)
            if n >= LEAST and i + n > end:
                found.add((book, i + 1, line_of[book][i], n, other))
            end = max(end, i + n)
    return found


def passages(spark, rows):
    got = [tuple(r) for r in repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()]
    assert len(got) == len(set(got))
    return set(got)


def as_lines(book, tokens, rng, first_id):
    rows = []
    while tokens:
        n = rng.randint(0, 5)
        rows.append((first_id + len(rows), book, len(rows) + 1, rng.choice([" ", "  ", "\t"]).join(tokens[:n]) or rng.choice([None, "", " "])))
        tokens = tokens[n:]
    return rows


def quoting_books(seed):
    rng, rows = random.Random(seed), []
    quotes = [[rng.choice("abc") for _ in range(n)] for n in (7, 13, 36)]
    for b in range(5):
        tokens = []
        for _ in range(4):
            quote = rng.choice(quotes)
            start = rng.randrange(len(quote) // 2)
            tokens += quote[start:start + rng.randint(5, 36)] + [rng.choice("abcdé") for _ in range(rng.randint(0, 9))]
        rows += as_lines(f"book {b}", tokens, rng, 1000 * b)
    return rows


def test_random_books_that_quote_each_other(spark):
    rows = quoting_books(5)
    expected = brute_force(rows)
    assert len({n for _, _, _, n, _ in expected}) > 5
    assert passages(spark, rows) == expected


def test_tokens_are_dealt_by_their_number(spark, monkeypatch):
    plans = {}

    def recorded(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return hand_over(df, name)

    monkeypatch.setattr(operator, "hand_over", recorded)
    monkeypatch.setattr(operator, "BLOCK", 7)
    monkeypatch.setattr(operator, "ROWS_A_TASK", 30, raising=False)
    rows = quoting_books(6) + [(9000, "long line", 1, "x y " + " ".join("abcabacb" * 4)), (9001, "long line", 2, "a b c")]
    assert passages(spark, rows) == brute_force(rows)
    tasks = ceil(sum(len((line or "").split()) for *_, line in rows) / 30)
    assert tasks > 8
    dealt = re.findall(r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM", plans["shared-names"])
    assert {("book", str(tasks)), ("name", str(tasks))} <= set(dealt)


def test_copies_repeats_in_one_book_and_runs_across_books(spark):
    words = "one two three four five six seven eight"
    rows = [(1, "a", 1, words), (2, "b", 1, words), (3, "c", 1, words + " nine"), (4, "d", 1, "x y z u v w x y z u v w"),
            (5, "e", 1, "four five six"), (6, "f", 1, "seven eight nine"), (7, "g", 1, None), (8, "h", 1, "Two three four five six seven")]
    assert passages(spark, rows) == {("a", 1, 1, 8, "b"), ("b", 1, 1, 8, "a"), ("c", 1, 1, 8, "a")}


def test_lines_travel_as_text(spark, monkeypatch):
    kinds = {}

    def recorded(df, name):
        kinds.setdefault(name, dict(df.dtypes))
        return hand_over(df, name)

    monkeypatch.setattr(operator, "hand_over", recorded)
    # A vertical tab and a no-break space belong to tokens; the second line of each book adds the last two tokens.
    rows = [(1, "a", 1, "\tone  two\x0b2 three\u00a03\ffour "), (2, "a", 2, "five\r six"), (3, "a", 3, " \t"), (3, "a", 3, None),
            (4, "b", 1, "x one two\x0b2 three\u00a03 four"), (5, "b", 1, ""), (6, "b", 2, "five six")]
    assert passages(spark, rows) == {("a", 1, 1, 6, "b"), ("b", 2, 1, 6, "a")}
    assert not [c for name in ("ordered-lines", "numbered-lines") for c, kind in kinds[name].items() if kind.startswith("array")]


def test_no_lines(spark):
    assert passages(spark, []) == set()
