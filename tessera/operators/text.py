"""Text operators: word counts under four tokenizers, sentence tokens and in-sentence word pairs.

Every count is ``explode`` followed by ``groupBy().count()``: Spark aggregates partially inside
each task before the shuffle (the combiner of a MapReduce job), so a handful of very frequent
words costs one row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import tokens as tok
from tessera.operators.ranking import top_k, with_positions
from tessera.session import hand_over

TOKENIZERS = {
    "whitespace": tok.whitespace_tokens,
    "regex_split": tok.regex_split_tokens,
    "single_space": tok.single_space_tokens,
    "script_words": tok.script_word_tokens,
}


def tokens(lines: DataFrame, mode: str = "whitespace", line_col: str = "line") -> DataFrame:
    """One row ``word`` per token of every line."""
    return lines.select(F.explode(TOKENIZERS[mode](F.col(line_col))).alias("word"))


def word_group_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line, n)``: distinct groups of words and how often they occur, to be counted instead of the lines.

    Where a text is counted under several tokenizers, they can share one pass over it this way: they give the same
    tokens for the groups, of which there are about as many as different words.
    """
    return lines.select(F.explode(tok.word_groups(F.col(line_col))).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def word_counts(lines: DataFrame, mode: str = "whitespace", line_col: str = "line", count_col: str | None = None) -> DataFrame:
    """``(word, n)``: occurrences of every distinct token; each line counts ``count_col`` times, if given."""
    if count_col is None:
        return tokens(lines, mode, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = lines.select(F.explode(TOKENIZERS[mode](F.col(line_col))).alias("word"), F.col(count_col).alias("n"))
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def ranked_word_counts(lines: DataFrame, mode: str, line_col: str = "line", count_col: str | None = None) -> DataFrame:
    """``(pos, n, word)`` ordered by count descending, then word by bytes."""
    counts = word_counts(lines, mode, line_col, count_col)
    return with_positions(counts, [F.desc("n"), F.asc("word")]).select("pos", "n", "word")


def token_total(word_counts_df: DataFrame) -> DataFrame:
    """One row ``n_tokens``: the sum of the counts (0 for no tokens), not the vocabulary size."""
    return word_counts_df.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"))


def sentence_tokens(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``(line_id, sentence_no, tokens)`` for every sentence of a line that has a token.

    Pieces between '.', '?' and '!' are numbered before tokenless pieces are dropped.
    """
    pieces = lines.select(F.col(id_col).alias("line_id"), F.posexplode(tok.sentence_pieces(F.col(line_col))).alias("p", "piece"))
    out = pieces.select(
        "line_id",
        (F.col("p") + 1).cast("int").alias("sentence_no"),
        tok.clean_sentence_tokens(F.col("piece")).alias("tokens"),
    )
    return out.where(F.size("tokens") > 0)


def word_pairs(sentences: DataFrame, max_gap: int | None = None, skip_equal: bool = True,
               tokens_col: str = "tokens") -> DataFrame:
    """``(w1, w2)`` rows: the word at each position paired with the words after it.

    ``max_gap=None`` pairs a word with every later word of its sentence; ``max_gap=1`` pairs
    adjacent words only. Two chained generators produce the pairs one token row at a time, so
    no array of all pairs of a long sentence is ever built.
    """
    toks = F.col(tokens_col)
    per_token = sentences.select(toks.alias("_t"), F.posexplode(toks).alias("_i", "w1"))
    start = F.col("_i") + 2  # 1-based index of the next token
    if max_gap is None:
        length = F.size("_t") - F.col("_i") - 1
    else:
        length = F.least(F.lit(max_gap), F.size("_t") - F.col("_i") - 1)
    pairs = per_token.select("w1", F.explode(F.slice("_t", start, length)).alias("w2"))
    if skip_equal:
        pairs = pairs.where(F.col("w1") != F.col("w2"))
    return pairs


def word_pair_counts(sentences: DataFrame, max_gap: int | None = None, skip_equal: bool = True) -> DataFrame:
    """``(w1, w2, n)``: occurrences of each ordered pair."""
    return word_pairs(sentences, max_gap, skip_equal).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))


def bigram_counts(sentences: DataFrame) -> DataFrame:
    """``(w1, w2, n)`` over adjacent words, equal neighbours included."""
    return word_pair_counts(sentences, max_gap=1, skip_equal=False)


def pair_order(order: str = "number") -> list[Column]:
    """Sort keys of ranked pairs; ``order`` as in :func:`rank_pairs`."""
    count = F.col("n") if order == "number" else F.col("n").cast("string")
    return [count.desc(), F.asc("w1"), F.asc("w2")]


def rank_pairs(pair_counts: DataFrame, order: str = "number", k: int | None = None) -> DataFrame:
    """``(pos, n, w1, w2)``: every pair by count descending, then w1, w2 (the first ``k`` if given).

    ``order="text"`` compares the counts as decimal text, as a job that keys its second round
    on the count written as text does (so 9 ranks above 100).
    """
    keys = pair_order(order)
    ranked = top_k(pair_counts, keys, k) if k is not None else with_positions(pair_counts, keys)
    return ranked.select(F.col("pos").cast("bigint").alias("pos"), "n", "w1", "w2")


def text_summary(lines: DataFrame, group_col: str = "book", line_col: str = "line") -> DataFrame:
    """Per group: lines, lines without tokens, tokens and distinct tokens.

    Counting per ``(group, word)`` first keeps the distinct count a plain count in the second
    aggregation; both aggregations combine partially before their shuffles.
    """
    toks = tok.whitespace_tokens(F.col(line_col))
    per_line = lines.select(F.col(group_col).alias("g"), toks.alias("t"))
    line_stats = per_line.groupBy("g").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.size("t") == 0).alias("n_blank"),
    )
    words = per_line.select("g", F.explode("t").alias("word")).groupBy("g", "word").agg(F.count(F.lit(1)).alias("c"))
    word_stats = words.groupBy("g").agg(F.sum("c").alias("n_tokens"), F.count(F.lit(1)).alias("n_words"))
    out = line_stats.join(word_stats, "g", "left")
    return out.select(
        F.col("g").alias(group_col),
        F.col("n_lines").cast("bigint"),
        F.col("n_blank").cast("bigint"),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
    )


def inverted_index(lines: DataFrame) -> DataFrame:
    """``(word, book, n, line_nos)``: how often and on which lines of a book each word stands."""
    words = lines.select("book", "line_no", F.explode(TOKENIZERS["whitespace"](F.col("line"))).alias("word"))
    per_line = words.groupBy("word", "book", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", "book").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def association(n: Column, row: Column, col: Column, total: Column | float) -> Column:
    """Log-likelihood ratio of a two-by-two table (Dunning, 1993): ``n`` of its ``total`` are in the first row and column."""
    def cell(observed, r, c):
        return F.when(observed > 0, observed * F.log(observed * total / (r * c))).otherwise(0.0)

    return 2 * (cell(n, row, col) + cell(row - n, row, total - col) + cell(col - n, total - row, col)
                + cell(total - row - col + n, total - row, total - col))


def collocations(bigrams: DataFrame, least: float = 10.83) -> DataFrame:
    """``(w1, w2, n, score)``: adjacent words that meet more often than chance explains.

    The score is that of :func:`association`; 10.83 is the 0.1% level.
    ``bigrams`` is read several times and should be a stored table.
    """
    # Stored first, so that Spark can split the pairs of a very frequent word.
    first = hand_over(bigrams.groupBy("w1").agg(F.sum("n").alias("row")), "first-words")
    second = hand_over(bigrams.groupBy("w2").agg(F.sum("n").alias("col")), "second-words")
    total = float(bigrams.agg(F.sum("n")).first()[0] or 0)
    t = bigrams.join(first, "w1").join(second, "w2")
    n, row, col = (F.col(c).cast("double") for c in ("n", "row", "col"))
    return t.where(n * total > row * col).select("w1", "w2", "n", association(n, row, col, total).alias("score")).where(F.col("score") >= least)


def keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(book, pos, word, n, score)``: the ``k`` words that set each book apart from the others.

    ``counts`` has ``book``, ``word`` and ``n``, is read several times and should be a stored table. Words that a book has no more often
    than its share of all tokens don't qualify.
    """
    books = hand_over(counts.groupBy("book").agg(F.sum("n").alias("in_book")), "book-totals")
    words = hand_over(counts.groupBy("word").agg(F.sum("n").alias("in_all")), "word-totals")
    total = books.agg(F.sum("in_book")).first()[0] or 0
    exact = [F.col(c).cast("decimal(19,0)") for c in ("n", "in_all", "in_book")]
    t = counts.join(words, "word").join(books, "book").where(exact[0] * F.lit(total).cast("decimal(19,0)") > exact[1] * exact[2])
    score = association(*[F.col(c).cast("double") for c in ("n", "in_all", "in_book")], float(total))
    place = F.row_number().over(Window.partitionBy("book").orderBy(F.desc("score"), "word"))
    return t.withColumn("score", score).withColumn("pos", place).where(F.col("pos") <= k).select("book", "pos", "word", "n", "score")
