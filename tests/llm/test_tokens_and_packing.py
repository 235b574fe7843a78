"""Token counts and packing against the tokenizer library and exact round trips."""

import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np

from changelake.llm import packing
from changelake.llm.packing import (
    best_fit, bin_completion, packed_documents, packed_sequences, token_pieces)
from changelake.llm.token_counts import load_tokenizer, spliced_ids, token_counts

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "\n\n  a", "don't  stop <|endoftext|>now", "é́   x\x1cy", "日本語 текст 🙂"]


def made_up_text(rng, size):
    parts = ["the", " the", "  ", "\n", "\n\n ", "'ll", "12345", "é", "🙂", "!!!", " ...", "a" * 40,
             "<|endoftext|>", "<|endo", " x y", "ing "]
    return "".join(rng.choices(parts, k=size))


def test_spliced_chunks_equal_one_encoding():
    rng = random.Random(5)
    for path in (BYTE_LEVEL, WORD_LEVEL):
        tokenizer = load_tokenizer(path)
        for text in [made_up_text(rng, 300) for _ in range(40)] + ["a" * 900, " " * 900, "ab " * 300]:
            for chunk, overlap in ((60, 5), (150, 40)):
                ids = [i for run in spliced_ids(tokenizer, text, chunk, overlap) for i in run]
                assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts(spark):
    rng = random.Random(6)
    texts = ODD + [made_up_text(rng, 20_000), "x y"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "x y"), (1, "")],
                                 "doc_id long, text string").selectExpr("*", "0 AS n_tokens")
    whole = load_tokenizer(BYTE_LEVEL)
    expected = [(d, len((t or "").encode()), n := len(whole.encode(t or "").ids), n > 1024)
                for d, t in list(enumerate(texts)) + [(None, "x y"), (1, "")]]
    found = [tuple(r) for r in token_counts(docs, BYTE_LEVEL).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert token_counts(docs.where("false"), BYTE_LEVEL).collect() == []


def test_word_by_word_equals_whole_texts():
    rng = random.Random(11)
    tokens, whole = packing.WordTokens(WORD_LEVEL, memory=10_000), load_tokenizer(WORD_LEVEL)
    parts = ["The", "the,", "THE.", "don't", "J\u030c", "<|STARTOFTEXT|>", "<|startoftext|>,", "x..", ".", ",",
             "a1.", "e\u0301,", "É.", "\u0301", "It's,", "\xa0b", "it.s", "A", "İ", "ΑΣ", "ΑΣ."]
    for _ in range(500):
        text = rng.choice([" ", "\n", " \t "]).join(rng.choices(parts, k=9) + [str(rng.random())])
        assert np.frombuffer(tokens.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token(spark):
    rng = random.Random(7)
    texts = ODD + [made_up_text(rng, rng.choice([3, 30, 90, 400])) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plan = packed_documents(docs, WORD_LEVEL, capacity=64).cache()
    tokenizer = load_tokenizer(WORD_LEVEL)
    ids = {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
           for d, t in enumerate(texts)}
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in plan.collect():
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 64 * r.piece and r.length == len(own)
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        pieces[r.doc_id][r.piece] = own
        sequences[r.sequence_id].append((r.offset, own))
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in pieces.items()} == ids
    whole = {}
    for name, members in sequences.items():
        whole[name] = []
        for offset, own in sorted(members):
            assert offset == len(whole[name])
            whole[name] += own
        assert len(whole[name]) <= 64
    made = packed_sequences(token_pieces(docs, WORD_LEVEL, 64), plan).collect()
    assert {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in made} == whole
    assert packed_documents(docs.where("false"), WORD_LEVEL).collect() == []


def test_completion_never_needs_more_than_best_fit():
    rng = random.Random(8)
    better = 0
    for _ in range(200):
        lengths = [rng.randint(1, 60) if rng.random() < .3 else rng.randint(20, 50) for _ in range(40)]
        fitted, found = best_fit(lengths, 100), bin_completion(lengths, 100)
        assert sorted(sum(found, [])) == sorted(lengths) and max(map(sum, found)) <= 100
        assert len(found) <= len(fitted)
        better += len(found) < len(fitted)
    assert better


def fewest_sequences(lengths, capacity):
    """The least number of sequences, over all ways to fill them one piece after another."""
    best = {0: (0, 0)}  # pieces used: sequences begun, and room taken in the last one
    for used in range(1, 1 << len(lengths)):
        ways = []
        for piece, length in enumerate(lengths):
            if used >> piece & 1:
                begun, taken = best[used ^ 1 << piece]
                fits = begun and taken + length <= capacity
                ways.append((begun, taken + length) if fits else (begun + 1, length))
        best[used] = min(ways)
    return best[(1 << len(lengths)) - 1][0]


def test_completion_finds_the_fewest_sequences_for_few_pieces():
    rng = random.Random(9)
    better = 0
    for _ in range(400):
        capacity = rng.choice([10, 30, 100])
        low = rng.choice([1, capacity // 5])
        lengths = [rng.randint(low, capacity * 3 // 5) for _ in range(rng.randint(1, 11))]
        found = bin_completion(lengths, capacity, tries=100_000, branches=100_000)
        assert sorted(sum(found, [])) == sorted(lengths) and max(map(sum, found)) <= capacity
        assert len(found) == fewest_sequences(lengths, capacity), lengths
        better += len(found) < len(best_fit(lengths, capacity))
    assert better
    assert bin_completion([], 10) == []


def test_a_long_unbroken_run_takes_seconds():
    tokenizer = load_tokenizer(BYTE_LEVEL)
    text, started = "abcdefgh" * 125_000, time.monotonic()
    ids = [i for run in spliced_ids(tokenizer, text) for i in run]
    assert time.monotonic() - started < 30
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
