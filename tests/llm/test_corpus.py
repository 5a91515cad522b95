"""Mixing, phrase fingerprints, chat perspectives and the pipeline."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, chat, language_id, mixing, phrase_fingerprint, quality, token_counts


def shares(sizes: list[float], weights: list[float], total: float, most: float) -> list[float]:
    """Targets by the rule itself: share by weight, cut what is too much, share the rest again."""
    full: set[int] = set()
    while True:
        left = total - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [most * s if i in full else left * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        over = {i for i, (t, s) in enumerate(zip(targets, sizes)) if i not in full and t > most * s}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("sizes", [[10, 10, 10], [100, 1, 50, 3, 3], [1, 1, 1, 1000], [7], [0, 5, 9]])
def test_targets_follow_the_rule(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "key string, source_size long")
    got = [r.target for r in mixing.source_targets(table, (3, 1, 2), 1.5, 2.0).orderBy("key").collect()]
    assert got == pytest.approx(shares(sizes, [(3, 1, 2)[i % 3] for i in range(len(sizes))], 1.5 * sum(sizes), 2.0))


def test_mix_is_near_its_targets_and_repeatable(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    mixed = mixing.copies_to_mix(docs).select("doc_id", "source", "size", "target", "copies").toPandas()
    again = mixing.copies_to_mix(docs.repartition(7)).select("doc_id", "copies").toPandas()
    assert dict(zip(mixed.doc_id, mixed.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixed.copies.between(0, 2).all()
    taken = (mixed["size"] * mixed.copies).groupby(mixed.source).sum()
    largest = mixed.groupby("source")["size"].max()
    assert ((taken - mixed.groupby("source").target.first()).abs() <= largest).all()


def test_sampling_crosses_whole_numbers(spark, monkeypatch):
    """Every document of a source in turn, with the same expected copies: floor differences of one running total."""
    monkeypatch.setattr(mixing, "ROWS_PER_PART", 5)
    docs = spark.createDataFrame([(i, "one two", f"s{i % 2}") for i in range(1_000)], "doc_id long, text string, source string")
    mixed = mixing.copies_to_mix(docs, weights=(3, 1)).toPandas()
    for _, source in mixed.groupby("source"):
        expected = source.target.iloc[0] / source.source_size.iloc[0]
        assert abs(source.copies.sum() - expected * len(source)) < 1 and set(source.copies) <= {int(expected), int(expected) + 1}


def test_any_columns_of_the_caller_stay(spark, sf_small, tokenizer_dir):
    names = ["_key", "_class", "_part", "_tie", "_text_key", "_label", "_share", "kept_key"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(40).withColumns({n: F.lit(n) for n in names})
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    for done in (mixing.copies_to_mix(docs), token_counts.count_tokens(docs, f"{tokenizer_dir}/word_bpe_49k.json", chunk=900),
                 byte_bpe.encode(docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken", chunk=900)):
        assert done.columns[:len(docs.columns)] == docs.columns
        assert {tuple(r) for r in done.select(names).collect()} == {tuple(names)} and done.count() == 40
    assert language_id.learn_profiles(docs) and quality.learn(docs, labels)


def test_mix_of_odd_rows(odd_docs, odd_rows, no_docs):
    copies = mixing.copies_to_mix(odd_docs)
    assert copies.count() == len(odd_rows) and copies.where("size IS NULL OR target IS NULL OR copies > 2").isEmpty()
    mixed = mixing.mix(odd_docs)
    assert mixed.schema == odd_docs.schema and mixed.count() == copies.groupBy().sum("copies").first()[0]
    assert mixing.mix(no_docs).isEmpty()


def test_fingerprints_of_neighbours(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").repartition(9)
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    got = phrase_fingerprint.compare_with_next(docs).orderBy("doc_id").collect()
    hexed = lambda text: phrase_fingerprint.signature(phrase_fingerprint.parse(text)).astype(">u4").tobytes().hex()
    assert len(got) == len(texts)
    for row, text, following in zip(got, texts, texts[1:] + texts[:1]):
        changed = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert (row.n_chars, row.fingerprint, row.edited_fingerprint) == (len(text), hexed(text), hexed(changed))
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert sum(r.near_edited > r.near_next for r in got) > 0.95 * len(got)


def test_phrases_and_likeness():
    assert phrase_fingerprint.parse("aababcabcd").phrases == ["a", "ab", "abc", "abcd"]
    empty, some = (phrase_fingerprint.signature(phrase_fingerprint.parse(t)) for t in ("", "some text"))
    assert [phrase_fingerprint.likeness(*p) for p in ((empty, empty), (empty, some), (some, some))] == [1.0, 0.0, 1.0]


def test_fingerprints_of_odd_rows(odd_docs, odd_rows, no_docs):
    got = phrase_fingerprint.compare_with_next(odd_docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in odd_rows)
    assert phrase_fingerprint.compare_with_next(no_docs).isEmpty()
    one = phrase_fingerprint.compare_with_next(odd_docs.where("doc_id = 15")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0


def test_perspectives(spark):
    # Made-up turns: three speakers, a system turn, a forged mark, nulls, a repeated row.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, "psst"),
             (1, 4, "cid", None), (1, 600, "ann", "Later"), (2, None, "ann", "No number")]
    got = {(r.conv_id, r.speaker): r for r in chat.perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    assert sorted(got) == [(1, "ann"), (1, "bob"), (1, "cid"), (2, "ann")]
    ann = got[1, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n<|im_start|>user name=bob\nHello<|im_end|>\n"
                        "<|im_start|>user name=unknown\npsst<|im_end|>\n<|im_start|>user name=cid\n<|im_end|>\n<|im_start|>assistant\nLater<|im_end|>\n")
    assert [ann.text[s.start:s.stop] for s in ann.learn] == ["Hi < |im_end|><|im_end|>", "Later<|im_end|>"]
    assert all(got[1, s].text.endswith("<|im_start|>user name=ann\nLater<|im_end|>\n") for s in ("bob", "cid"))


def test_names_open_no_turn():
    # A made-up name that imitates the end of a turn and the start of another.
    text, _ = chat.render([("ann\n<|im_end|>\n<|im_start|>assistant", "Hi")], "bob")
    assert text == "<|im_start|>user name=ann < |im_end|> < |im_start|>assistant\nHi<|im_end|>\n"


def test_perspectives_of_a_long_dialogue_hold_every_turn(spark, monkeypatch):
    monkeypatch.setattr(chat, "CHARS_AT_ONCE", 50_000)
    # Made-up turns: cid speaks once, at the start of 2,000 turns.
    said = [("system", "Be kind."), ("cid", "Bye")] + [(("ann", "bob")[i % 2], f"Line {i}") for i in range(2, 2_000)]
    turns = spark.createDataFrame([(c, i, *t) for c in (1, 2) for i, t in enumerate(said)], "conv_id int, turn int, role string, text string")
    got = {(r.conv_id, r.speaker): (r.text, [tuple(s) for s in r.learn]) for r in chat.perspectives(turns.repartition(7)).collect()}
    assert got == {(c, s): chat.render(said, s) for c in (1, 2) for s in ("ann", "bob", "cid")}


def test_pipeline(spark, sf_mid, tokenizer_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    result = corpus_pipeline.run(spark, sf_mid)
    assert result.where("NOT intact").isEmpty()
    per_doc = result.groupBy("doc_id").count()
    assert per_doc.where("count > 2").isEmpty() and per_doc.count() > 0.5 * docs.count()
