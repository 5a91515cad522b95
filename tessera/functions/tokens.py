"""Tokenizer column expressions.

The jobs split text in four different ways, and the ways disagree on white space and empty
tokens, so each is its own expression. All of them stay JVM-side (Java regular expressions
inside whole-stage code generation); none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the white-space tokenizer: space, tab, newline, carriage return, form feed.
# The vertical tab is deliberately absent: it stays inside tokens.
WHITESPACE_SEPARATORS = r"[ \t\n\r\f]"

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
JAVA_WHITESPACE = r"[ \t\n\x0B\f\r]"

# Delimiters of the script-language tokenizer: space, double quote, comma, parentheses, star.
SCRIPT_DELIMITERS = r"[ \",()*]"

# Characters that end a sentence.
SENTENCE_ENDS = r"[.?!]"

# What survives sentence cleaning: ASCII lower-case letters, digits and six white-space characters.
SENTENCE_DELETE = r"[^a-z0-9 \t\n\x0B\f\r]"

# Word separators inside a cleaned sentence: space, tab, newline (vertical tab, form feed and
# carriage return stay inside tokens).
SENTENCE_SEPARATORS = r"[ \t\n]"


def _non_empty(arr: Column) -> Column:
    # array_remove runs in generated code; a filter lambda would be interpreted per element.
    return F.array_remove(arr, "")


def whitespace_tokens(line: Column) -> Column:
    """Maximal runs of characters other than space, tab, newline, carriage return, form feed."""
    return _non_empty(F.split(line, WHITESPACE_SEPARATORS + "+"))


def regex_split_tokens(line: Column) -> Column:
    """Split on runs of Java white space after stripping it at the end of the line.

    A leading blank yields one empty first token, an empty line yields exactly one empty token,
    and a non-empty line of white space only yields none.
    """
    stripped = F.regexp_replace(line, JAVA_WHITESPACE + r"+\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, JAVA_WHITESPACE + "+"))
    )


def single_space_tokens(line: Column) -> Column:
    """Split at every single space after stripping trailing spaces; adjacent spaces give ''."""
    stripped = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def script_word_tokens(line: Column) -> Column:
    """Tokens between spaces, quotes, commas, parentheses and stars that are entirely [A-Za-z0-9_]."""
    return F.filter(F.split(line, SCRIPT_DELIMITERS + "+"), lambda t: t.rlike(r"\A[A-Za-z0-9_]+\z"))


def word_groups(line: Column) -> Column:
    """A line cut at every single space between two words.

    Words with other white space around them stay together, so each tokenizer of whole lines finds
    the same tokens in the groups as in the line, empty ones included.
    """
    return F.split(line, r"(?<=\S) (?=\S)")


def sentence_pieces(line: Column) -> Column:
    """The maximal non-empty runs of characters other than '.', '?' and '!', left to right."""
    return _non_empty(F.split(line, SENTENCE_ENDS + "+"))


def clean_sentence_tokens(piece: Column) -> Column:
    """Lower-case a sentence, delete all but ASCII letters, digits and white space, tokenize."""
    cleaned = F.regexp_replace(F.lower(piece), SENTENCE_DELETE, "")
    return _non_empty(F.split(cleaned, SENTENCE_SEPARATORS + "+"))
