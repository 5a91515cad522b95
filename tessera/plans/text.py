"""Text jobs over the ``book_lines`` table: word counts, totals, sentences and word pairs.

Each job is ``job(spark, data_dir) -> DataFrame``. Jobs that hand data from one round to the
next write the first round as text under the shared folder and read it back, as the two-round
originals did; the returned DataFrame is always the final result.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view per table; the tests
compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import passages
from tessera.operators import text as ops
from tessera.operators.sorting import read_sorted_files
from tessera.session import hand_over, new_output_dir
from tessera.sources import sinks
from tessera.sources.tables import load


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "book_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` over white-space tokens, case and punctuation kept."""
    return ops.word_counts(_lines(spark, data_dir).select("line"), "whitespace")


WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM book_lines)
GROUP BY word
"""


def write_word_count(spark: SparkSession, input_path: str, output_path: str, n_files: int = 2) -> None:
    """Count the words of text files under ``input_path``; write ``word<TAB>n`` lines.

    Fails if ``output_path`` exists.
    """
    lines = sinks.read_lines(spark, input_path)
    sinks.write_tsv(ops.word_counts(lines), output_path, ["word", "n"], n_files=n_files)


def word_count_regex_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` splitting on runs of white space; a leading blank gives an empty token."""
    return ops.word_counts(_lines(spark, data_dir).select("line"), "regex_split")


WORD_COUNT_REGEX_SPLIT_SQL = r"""
WITH t AS (SELECT line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM book_lines),
w AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN s = '' THEN []::VARCHAR[]
                     ELSE string_split_regex(s, '[ \t\n\x0B\f\r]+') END) AS word
  FROM t)
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word
"""


def word_count_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pos, n, word)`` splitting on single spaces, by count descending then word."""
    return ops.ranked_word_counts(_lines(spark, data_dir).select("line"), "single_space")


WORD_COUNT_RANKED_SQL = r"""
WITH t AS (SELECT line, regexp_replace(line, ' +$', '') AS s FROM book_lines),
w AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN s = '' THEN []::VARCHAR[]
                     ELSE string_split(s, ' ') END) AS word
  FROM t),
c AS (SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word ASC)::BIGINT AS pos, n, word FROM c
"""


def word_count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pos, n, word)`` over tokens made only of ASCII letters, digits and underscores."""
    return ops.ranked_word_counts(_lines(spark, data_dir).select("line"), "script_words")


WORD_COUNT_FILTERED_SQL = r"""
WITH w AS (SELECT unnest(regexp_split_to_array(line, '[ ",()*]+')) AS word FROM book_lines),
c AS (SELECT word, count(*)::BIGINT AS n FROM w
      WHERE regexp_full_match(word, '[A-Za-z0-9_]+') GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word ASC)::BIGINT AS pos, n, word FROM c
"""


def token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n_tokens``: round one writes per-word counts, round two sums them."""
    counts_dir = new_output_dir(spark, "word-counts")
    sinks.write_tsv(word_count(spark, data_dir), counts_dir, ["word", "n"])
    counts = sinks.read_lines(spark, counts_dir).select(
        F.element_at(F.split("line", "\t"), -1).cast("bigint").alias("n"))
    return ops.token_total(counts)


TOKEN_TOTAL_SQL = r"""
SELECT coalesce(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))), 0)::BIGINT AS n_tokens FROM book_lines
"""


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, sentence_no, tokens)``: cleaned, lower-cased tokens of every sentence."""
    return ops.sentence_tokens(_lines(spark, data_dir).select("line_id", "line"))


SENTENCES_SQL = r"""
WITH a AS (
  SELECT line_id, list_filter(regexp_split_to_array(line, '[.?!]+'), lambda x: x <> '') AS ps
  FROM book_lines),
b AS (SELECT line_id, unnest(ps) AS piece, generate_subscripts(ps, 1) AS sentence_no FROM a),
c AS (
  SELECT line_id, sentence_no::INTEGER AS sentence_no,
         list_filter(regexp_split_to_array(
             regexp_replace(lower(piece), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n]+'),
             lambda x: x <> '') AS tokens
  FROM b)
SELECT line_id, sentence_no, tokens FROM c WHERE len(tokens) > 0
"""

SENTENCE_TOKENS_SQL = SENTENCES_SQL

WORD_PAIR_COUNT_SQL = rf"""
WITH s AS ({SENTENCES_SQL}),
x AS (SELECT tokens, unnest(tokens) AS w1, generate_subscripts(tokens, 1) AS i FROM s),
y AS (SELECT w1, unnest(tokens[i + 1:]) AS w2 FROM x)
SELECT w1, w2, count(*)::BIGINT AS n FROM y WHERE w1 <> w2 GROUP BY w1, w2
"""

BIGRAM_COUNT_SQL = rf"""
WITH s AS ({SENTENCES_SQL}),
x AS (SELECT tokens, unnest(tokens) AS w1, generate_subscripts(tokens, 1) AS i FROM s),
y AS (SELECT w1, tokens[i + 1] AS w2 FROM x WHERE i < len(tokens))
SELECT w1, w2, count(*)::BIGINT AS n FROM y GROUP BY w1, w2
"""

WORD_PAIR_RANKED_SQL = rf"""
WITH p AS ({WORD_PAIR_COUNT_SQL})
SELECT row_number() OVER (ORDER BY n DESC, w1, w2)::BIGINT AS pos, n, w1, w2 FROM p
"""

WORD_PAIR_RANKED_AS_TEXT_SQL = rf"""
WITH p AS ({WORD_PAIR_COUNT_SQL})
SELECT row_number() OVER (ORDER BY n::VARCHAR DESC, w1, w2)::BIGINT AS pos, n, w1, w2 FROM p
"""


def pair_counts_from_text(lines: DataFrame) -> DataFrame:
    """Round one: count the word pairs of ``lines`` (``line_id``, ``line``) and write ``w1 w2<TAB>n`` lines; return them as read back.

    Tokens never hold a space, tab or newline, so the line splits back unambiguously.
    """
    spark = lines.sparkSession
    # Pairs grow with the square of a sentence, so sentences are dealt over all tasks first.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = ops.word_pair_counts(ops.sentence_tokens(lines).repartition(tasks, "line_id", "sentence_no"))
    out = new_output_dir(spark, "word-pairs")
    sinks.write_tsv(pairs, out, [F.concat_ws(" ", "w1", "w2"), "n"])
    back = sinks.read_lines(spark, out).select(F.split("line", "[ \t]").alias("f"))
    return back.select(F.get("f", 0).alias("w1"), F.get("f", 1).alias("w2"), F.get("f", 2).cast("bigint").alias("n"))


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(w1, w2, n)``: ordered pairs of differing words of one sentence, at any distance."""
    return pair_counts_from_text(_lines(spark, data_dir))


def write_ranked_pairs(pair_counts: DataFrame, path: str, order: str = "number") -> None:
    """Round two: ``n<TAB> w1 w2`` lines of every pair, most frequent first, in order across files."""
    line = F.concat(F.col("n").cast("string"), F.lit("\t "), F.col("w1"), F.lit(" "), F.col("w2"))
    sinks.write_sorted_files(pair_counts, path, line, ops.pair_order(order))


def _ranked_pairs(spark: SparkSession, data_dir: str, order: str) -> DataFrame:
    """Both rounds; the list is returned as read back from its files."""
    path = new_output_dir(spark, "ranked-pairs")
    write_ranked_pairs(pair_counts_from_text(_lines(spark, data_dir)), path, order)
    words = F.split(F.ltrim("words"), " ")
    return read_sorted_files(spark, path, "n", ["words"]).select(
        "pos", F.col("n").cast("bigint").alias("n"), F.get(words, 0).alias("w1"), F.get(words, 1).alias("w2"))


def word_pair_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pos, n, w1, w2)``: round two orders every pair by count, as a number."""
    return _ranked_pairs(spark, data_dir, "number")


def word_pair_ranked_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pos, n, w1, w2)`` with counts compared as decimal text, so that 9 ranks above 10."""
    return _ranked_pairs(spark, data_dir, "text")


def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(w1, w2, n)`` over adjacent words of a sentence, equal neighbours included."""
    return ops.bigram_counts(sentence_tokens(spark, data_dir))


def text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: lines, blank lines, tokens and distinct words."""
    return ops.text_summary(_lines(spark, data_dir).select("book", "line"))


TEXT_SUMMARY_SQL = r"""
WITH l AS (SELECT book, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM book_lines),
a AS (SELECT book, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE len(t) = 0)::BIGINT AS n_blank,
             sum(len(t))::BIGINT AS n_tokens FROM l GROUP BY book),
w AS (SELECT book, count(DISTINCT word)::BIGINT AS n_words
      FROM (SELECT book, unnest(t) AS word FROM l) GROUP BY book)
SELECT a.book, n_lines, n_blank, n_tokens, coalesce(n_words, 0)::BIGINT AS n_words
FROM a LEFT JOIN w ON a.book = w.book
"""


def write_index(index: DataFrame, path: str) -> None:
    """Write an inverted index in word order, so that a look-up reads only the parts whose range holds the word."""
    index.repartitionByRange("word", "book").sortWithinPartitions("word", "book").write.parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index rows of one word; the filter reaches the files' statistics."""
    return spark.read.parquet(path).where(F.col("word") == word)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every word of the corpus by book and line; written as a table and returned as read back."""
    path = new_output_dir(spark, "index")
    write_index(ops.inverted_index(_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


INVERTED_INDEX_SQL = r"""
WITH t AS (SELECT book, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM book_lines)
SELECT word, book, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos FROM t GROUP BY word, book
"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs that are more frequent than chance explains."""
    return ops.collocations(hand_over(bigram_count(spark, data_dir), "bigrams"))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each book apart from the others."""
    lines = _lines(spark, data_dir)
    tokens = ops.sentence_tokens(lines, id_col="book").select(F.col("line_id").alias("book"), F.explode("tokens").alias("word"))
    return ops.keywords(hand_over(tokens.groupBy("book", "word").agg(F.count(F.lit(1)).alias("n")), "book-words"))


BOOK_KEYWORDS_SQL = f"""
WITH t AS (SELECT book, unnest(tokens) AS word FROM ({SENTENCES_SQL}) JOIN book_lines USING (line_id)),
c AS (SELECT book, word, count(*) AS n FROM t GROUP BY ALL),
x AS (SELECT book, word, n, sum(n) OVER (PARTITION BY word)::DOUBLE AS w, sum(n) OVER (PARTITION BY book)::DOUBLE AS b, sum(n) OVER ()::DOUBLE AS total FROM c),
o AS (SELECT *, unnest([[n, w * b], [w - n, w * (total - b)], [b - n, (total - w) * b], [total - w - b + n, (total - w) * (total - b)]]) AS cell FROM x WHERE n * total > w * b),
s AS (SELECT book, word, n, 2 * sum(CASE WHEN cell[1] > 0 THEN cell[1] * ln(cell[1] * total / cell[2]) ELSE 0 END) AS score FROM o GROUP BY ALL)
SELECT book, (row_number() OVER (PARTITION BY book ORDER BY score DESC, word))::INTEGER AS pos, word, n, score FROM s QUALIFY pos <= 10
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotations, reprints and boilerplate: runs of six or more tokens that stand in more than one book."""
    return passages.repeated_passages(_lines(spark, data_dir))
