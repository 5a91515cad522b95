"""The corpus jobs over named tables: each takes a session and a data folder and returns a table.

Models are learned from three quarters of the documents; the rest, chosen by a checksum of the document
id, is held out and marked, so that accuracy can be measured on any result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, chat, exact_dedup, html_text, language_id, line_dedup, mixing, phrase_fingerprint, quality, simhash, token_counts
from tessera.sources.tables import load

CONTEXT_TOKENS = 2048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(load(spark, data_dir, "documents"), shingle=3, max_bits=3)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from each speaker's perspective, with the ranges to learn."""
    return chat.perspectives(load(spark, data_dir, "conversations"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document and the one that stays."""
    return exact_dedup.exact_groups(load(spark, data_dir, "documents"))


def byte_bpe_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests for comparison."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode(load(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_bpe.digests(F.col("ids"), ranks).alias("d")).select(
        "doc_id", "n_tokens", "d.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return language_id.identify(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprint of every document, compared with an edited version and the next document."""
    return phrase_fingerprint.compare_with_next(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    labels = load(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = docs.withColumn("score", quality.score(F.col("text"), quality.learn(docs, labels), spark))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract(load(spark, data_dir, "pages").select("page_id", "url", "html"), html_text.train(spark))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with the target of its source."""
    return mixing.copies_to_mix(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as a digest, once lines of three or more documents stay only in the last of them."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    left = line_dedup.without_repeated_lines(docs, line_dedup.build(docs, min_docs=3, min_chars=20))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
