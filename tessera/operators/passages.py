"""Passages that stand word for word in more than one book.

All books together form one sequence of tokens. The longest shared run at a place is found by building, from the top, the
part of the sequence's suffix tree that belongs to more than one book (after Apostolico and others, "Parallel Construction
of a Suffix Tree", 1988). At first, places that share ``LEAST`` tokens hang on one node. Each round then halves
a step, and members of a node that go on alike for one more step, in more than one book, move to a new node below it.
At the end, the depth of a place's node is the length of its run, and the node knows the books that hold it.

Whether places go on alike is told by names: hashes of stretches whose lengths double, each made from two of
the half length. Names in one book alone are dropped, so all rounds but the first see only repeated text. The number of rounds
is the logarithm of the longest passage.

Each step deals its rows over tasks by their number, so a task holds about as many of them however large the books are.

Inside these steps a book goes by the number of its first token. Numbers follow the order of the books' names, so
the smallest number stands for the smallest name.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tokens import whitespace_tokens
from tessera.session import hand_over

LEAST = 6  # tokens of the shortest passage
BLOCK = 4096  # tokens, or lines to be numbered, that one window orders
ROWS_A_TASK = 500_000


def _tasks(table: DataFrame, rows: int) -> int:
    return max(table.sparkSession.sparkContext.defaultParallelism, ceil(rows / ROWS_A_TASK))


def _spread(table: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``table``, dealt by ``keys`` for a join or grouping of so many rows if these need more tasks than Spark's setting gives."""
    tasks = _tasks(table, rows)
    return table.repartition(tasks, *keys) if tasks > int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")) else table


def numbered_lines(lines: DataFrame, n_tokens: int) -> DataFrame:
    """``(book, line_no, text, n, at)``: lines with tokens; ``at`` numbers their first tokens through all ``n_tokens`` of all books.

    ``text`` has the ``n`` tokens of the line with single spaces between them, which takes far less room than a list.
    """
    tasks, order, tokens = _tasks(lines, n_tokens), ["book", "line_no", "line_id"], whitespace_tokens(F.col("line"))
    texts = lines.select(*order, F.concat_ws(" ", tokens).alias("text"), F.size(tokens).cast("bigint").alias("n")).where("n > 0")
    ordered = texts.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    # Row numbers ascend through all tasks, and those of two tasks are never in one block.
    ordered = hand_over(ordered, "ordered-lines").withColumn("block", F.floor(F.col("row") / BLOCK))

    def before(window):
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    blocks = ordered.groupBy("block").agg(F.sum("n").alias("n")).select("block", before(Window.orderBy("block")).alias("offset"))
    within = ordered.repartition(tasks, "block").withColumn("within", before(Window.partitionBy("block").orderBy("row")))
    # One row per block of lines.
    return within.join(F.broadcast(blocks), "block").select("book", "line_no", "text", "n", (F.col("offset") + F.col("within")).alias("at"))


def _names(lines: DataFrame, n_tokens: int) -> DataFrame:
    """``(at, book, line_no, name)`` of every ``LEAST`` consecutive tokens of a book."""
    more = LEAST - 1  # tokens after the end of a line that stretches beginning in it may need
    # A line belongs to the block of its last token. Its first tokens also go to the blocks of lines that end shortly before it.
    home = F.floor((F.col("at") + F.col("n") - 1) / BLOCK)
    near = F.array_distinct(F.array(home, F.floor((F.col("at") - 1) / BLOCK), F.floor((F.col("at") - more) / BLOCK)))
    dealt = lines.withColumn("home", home).withColumn("block", F.explode(near)).select(
        "book", "line_no", "at", "n", "block", F.substring_index("text", " ", more).alias("head"), F.when(F.col("block") == F.col("home"), F.col("text")).alias("text"))
    after = F.collect_list("head").over(Window.partitionBy("book", "block").orderBy("at").rowsBetween(1, more))
    whole = dealt.repartition(_tasks(lines, n_tokens), "book", "block").withColumn("after", after).where("text IS NOT NULL").select(
        "book", "line_no", "at", F.slice(F.split(F.concat_ws(" ", "text", "after"), " "), 1, F.col("n").cast("int") + more).alias("tokens")).where(F.size("tokens") >= LEAST)
    # Side by side, copies of the tokens that begin one token later each give the stretches.
    shifted = [F.slice("tokens", F.lit(i + 1), F.size("tokens") - more).alias(f"w{i}") for i in range(LEAST)]
    stretches = whole.select("book", "line_no", "at", F.posexplode(F.arrays_zip(*shifted)).alias("i", "stretch"))
    words = [F.col("stretch")[f"w{i}"] for i in range(LEAST)]
    return stretches.select((F.col("at") + F.col("i")).alias("at"), "book", "line_no", _hash(F.concat_ws(" ", *words)).alias("name"))


def _hash(value: Column) -> Column:
    return F.unhex(F.md5(value))


def _shared(names: DataFrame, rows: int) -> DataFrame:
    """Names, of at most so many rows, that stand in more than one book. Stored, so that Spark can split the places of a very frequent one."""
    several = _spread(names, rows, "name").groupBy("name").agg(F.min("book").alias("low"), F.max("book").alias("high")).where("low < high")
    return hand_over(names.join(_spread(hand_over(several.select("name"), "shared-names"), rows, "name"), "name", "left_semi"), "names")


def _doubled(names: DataFrame, shift: int, rows: int) -> DataFrame:
    """Names of stretches that are longer by ``shift``. Both halves have a token in common, so they are in one book."""
    second = _spread(names.select((F.col("at") - shift).alias("at"), F.col("name").alias("second")), rows, "at")
    return _shared(names.join(second, "at").select("at", "book", _hash(F.concat("name", "second")).alias("name")), rows)


def _nodes(members: DataFrame, *more: Column) -> DataFrame:
    """``(node, at, low, next)``: one place of each node and its two smallest books, from members that know the smallest, ``least``."""
    other = F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("next"))
    return members.groupBy("node").agg(F.min("at").alias("at"), F.min("low").alias("low"), F.min(other).alias("next"), *more)


def longest_runs(names: DataFrame) -> DataFrame:
    """``(at, book, n_tokens, other_book)``: at each place, the longest run that another book holds, and the smallest such book.

    ``names`` are the shared names of ``LEAST`` tokens and should be a stored table.
    """
    levels, step, rows = [], 8, names.count()
    longer = _doubled(names.select("at", "book", "name"), step + 1 - LEAST, rows)
    while not longer.isEmpty():
        levels.append((step, longer))
        longer = _doubled(longer, step, rows)
        step *= 2
    # A stretch that ends one step below a node, and begins above its end, tells how a member goes on.
    steps = [(s, -1, level) for s, level in reversed(levels)] + [(s, s - LEAST, names) for s in (4, 2, 1) if not names.isEmpty()]

    # Members of a node are places and, once there are any, the nodes below it, each with one or two smallest books.
    least = hand_over(_spread(names, rows, "name").groupBy("name").agg(F.min("book").alias("least")), "first-books")
    members = names.join(_spread(least, rows, "name"), "name").select(
        "at", F.col("book").alias("low"), F.lit(None).cast("bigint").alias("next"), F.col("name").alias("node"), F.lit(LEAST).alias("depth"), "least")
    found = hand_over(_nodes(_spread(members, rows, "node")), "nodes")
    members = hand_over(members.drop("least"), "members")
    for s, shift, level in steps:
        on = _spread(level.select(F.col("at").alias("from"), F.col("name").alias("way")), rows, "from")
        going = members.join(on, F.col("at") + F.col("depth") + shift == F.col("from"), "left").drop("from")
        highest = F.max(F.coalesce("next", "low"))
        alike = _spread(going.where("way IS NOT NULL"), rows, "node", "way").groupBy("node", "way").agg(
            F.min("low").alias("least"), highest.alias("highest"), F.count(F.lit(1)).alias("n")).where("n > 1 AND least < highest")
        alike = hand_over(alike.select("node", "way", "least", _hash(F.concat("node", "way", F.lit(str(s)))).alias("below")), "alike")
        moved = hand_over(going.join(_spread(alike, rows, "node", "way"), ["node", "way"], "left").select(
            "at", "low", "next", F.coalesce("below", "node").alias("node"), "least", F.col("node").alias("above"), F.col("depth").alias("above_depth")), "moved")
        new = hand_over(_nodes(_spread(moved.where("least IS NOT NULL"), rows, "node"), F.first("above").alias("above"), F.first("above_depth").alias("depth")), "nodes")
        depth = F.col("above_depth") + F.when(F.col("least").isNotNull(), s).otherwise(0)
        members = moved.select("at", "low", "next", "node", depth.alias("depth")).unionByName(
            new.select("at", "low", "next", F.col("above").alias("node"), "depth"))
        found = found.unionByName(new.select("node", "at", "low", "next"))
    books = hand_over(found.select("node", F.col("low").alias("first"), F.col("next").alias("second")), "node-books")
    other = F.when(F.col("first") == F.col("low"), F.col("second")).otherwise(F.col("first"))
    return members.where("next IS NULL").join(_spread(books, rows, "node"), "node").select(
        "at", F.col("low").alias("book"), F.col("depth").cast("bigint").alias("n_tokens"), other.alias("other_book"))


def repeated_passages(lines: DataFrame) -> DataFrame:
    """``(book, token_no, line_no, n_tokens, other_book)``: runs of at least ``LEAST`` tokens that another book holds too.

    ``lines`` has ``book``, ``line_no``, ``line_id`` and ``line``. A run that is part of a longer one at its place is left out.
    ``other_book`` is the smallest name among the other books that hold the whole passage. Null and blank lines have no tokens.
    """
    n_tokens = lines.agg(F.sum(F.size(whitespace_tokens(F.col("line"))).cast("bigint"))).first()[0] or 0
    numbered = hand_over(numbered_lines(lines, n_tokens), "numbered-lines")
    books = hand_over(numbered.groupBy("book").agg(F.min("at").alias("start")), "book-starts")
    by_number = numbered.join(books, "book").select(F.col("start").alias("book"), "line_no", "text", "n", "at")
    names = _shared(_names(by_number, n_tokens), n_tokens)
    runs = hand_over(longest_runs(names), "runs")
    # A run is part of a longer one exactly if the run one token earlier ends at the same token.
    within = runs.select((F.col("at") + 1).alias("at"), (F.col("n_tokens") - 1).alias("n_tokens"))
    passages = runs.withColumnRenamed("book", "start").join(within, ["at", "n_tokens"], "left_anti").join(names.select("at", "line_no"), "at")
    others = books.select(F.col("start").alias("other"), F.col("book").alias("other_book"))
    return passages.withColumnRenamed("other_book", "other").join(books, "start").join(others, "other").select(
        "book", (F.col("at") - F.col("start") + 1).alias("token_no"), "line_no", "n_tokens", "other_book")
