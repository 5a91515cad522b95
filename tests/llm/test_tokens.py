"""Token counts and byte-level BPE against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import random
from cProfile import Profile
from functools import partial

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, count_transducer, token_counts
from tessera.llm.count_transducer import CountTransducer

# Fragments that meet at chunk edges: contractions, white space, special strings, combining marks.
PARTS = ["'ll", "'", "l", "s", " ", "  ", "\n", "\t\n", "word", "Ünï", "é", "é", "12", "!?", "<|endoftext|>", "<|end", "中文", "\x1c", "Σ", "ς", "\xa0"]


@pytest.fixture(scope="module")
def texts(odd_rows) -> list[str | None]:
    rng = random.Random(7)
    return [r[1] for r in odd_rows] + ["".join(rng.choices(PARTS, k=rng.choice([1, 5, 60, 900]))) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)


@pytest.mark.parametrize("chunk", [token_counts.CHUNK_CHARS, 301])
def test_counts_equal_the_tokenizer(docs, texts, tokenizer_dir, chunk, monkeypatch):
    monkeypatch.setattr(token_counts, "MAPS_AT_ONCE", 3)
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    got = token_counts.count_tokens(docs, path, chunk=chunk).select("doc_id", "n_tokens").collect()
    assert len(got) == len(texts) and dict(map(tuple, got)) == expected


@pytest.mark.parametrize("chunk,overlap", [(byte_bpe.CHUNK_CHARS, byte_bpe.OVERLAP_CHARS), (301, 40)])
def test_ids_equal_one_pass_and_decode_to_the_text(docs, texts, tokenizer_dir, chunk, overlap):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    encoding = byte_bpe.load_ranks(path)
    encoded = byte_bpe.encode(docs, path, chunk=chunk, overlap=overlap)
    got = {r[0]: (r[1], bytes(r[2])) for r in encoded.select("doc_id", "ids", byte_bpe.decoded(F.col("ids"), path)).collect()}
    assert got == {i: (encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_text_without_a_break_is_encoded_in_linear_time(tokenizer_dir, monkeypatch):
    encoding = byte_bpe.load_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    text = "".join(random.Random(3).choices("abcdefgh", k=60_000)) + " and an end"
    pieces = [byte_bpe.encode_piece(encoding, text[at:at + 540], at, 40) for at in range(0, len(text), 500)]
    plain, encoded = byte_bpe.encode_piece, []
    monkeypatch.setattr(byte_bpe, "encode_piece", lambda e, t, *more: encoded.append(len(t)) or plain(e, t, *more))
    assert byte_bpe.stitch(encoding, pieces, 40) == encoding.encode_ordinary(text)
    assert sum(encoded) < 4 * len(text)


@pytest.fixture(scope="module")
def transducer(tokenizer_dir) -> CountTransducer:
    return CountTransducer(f"{tokenizer_dir}/word_bpe_49k.json")


def test_transducer_counts_as_the_tokenizer_does(transducer, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(count_transducer, "MAX_TRANSITIONS", 5_000)  # states are dropped and compiled again on the way
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    rng = random.Random(5)
    tokens = [t.removesuffix("</w>") for t in tokenizer.get_vocab()]
    texts = ["".join(rng.choices(source, k=rng.randint(1, most))) for source, most in (
        (tokens, 5), ("aabehinorst", 40), (PARTS, 30), ("a", 90), ("'srevlmtd! ", 12), ([chr(c) for c in range(1, 0x3000)], 12)) for _ in range(300)]
    assert [transducer.count(t) for t in texts] == [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_new_words_compare_no_tokens_again(tokenizer_dir):
    rng = random.Random(11)
    syllables = ("th", "er", "in", "ou", "ble", "tion", "a", "st")  # the words are made up
    words = list({"".join(rng.choices(syllables, k=6)) for _ in range(8_000)})
    fresh = CountTransducer(f"{tokenizer_dir}/word_bpe_49k.json")
    fresh.count(" ".join(words[:4_000]))
    profile = Profile()
    profile.runcall(fresh.count, " ".join(words[4_000:]))
    compared = sum(e.callcount for e in profile.getstats() if getattr(e.code, "co_name", "") == "_edge")
    assert compared < len(words[4_000:]) / 2


def test_other_kinds_of_tokenizers_are_refused(tokenizer_dir):
    with pytest.raises(ValueError, match="word ends"):
        CountTransducer(f"{tokenizer_dir}/byte_bpe_50k.json")


def test_state_maps_compose_in_any_grouping(transducer):
    text = "don't  split the<|endoftext|>words, e\u0301t 12ab please"
    for a in range(0, len(text), 3):
        for b in range(a, len(text), 5):
            x, y, z = (token_counts.state_map(transducer, p) for p in (text[:a], text[a:b], text[b:]))
            join = partial(token_counts.compose, transducer)
            assert join(join(x, y), z) == join(x, join(y, z))
            assert token_counts.finish(transducer, join(join(x, y), z)) == transducer.count(text)


def test_empty_table(no_docs, tokenizer_dir):
    assert token_counts.count_tokens(no_docs, f"{tokenizer_dir}/word_bpe_49k.json").isEmpty()
    assert byte_bpe.encode(no_docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken").isEmpty()
