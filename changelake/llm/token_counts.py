"""Exact token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts longer than this many characters are encoded chunk by chunk.
CHUNK_CHARS = 50_000
#: Characters that a chunk shares with the one before it, at first.
OVERLAP_CHARS = 500
#: Characters encoded in one call, which bounds the memory of the encodings.
CALL_CHARS = 400_000


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, one per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _ends(encoding, text: str, start: int) -> dict[int, int]:
    """Places in the text where a pre-token ends, with the number of tokens up to there.

    Ends after white space are left out: tokenizers may trim white space from offsets.
    """
    spans: dict[int, list[int]] = {}
    for place, (word, (low, high)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is not None and high > low:
            spans.setdefault(word, [0, 0])[:] = high, place + 1
    return {start + end: count for end, count in spans.values()
            if not text[start + end - 1].isspace()}


def spliced_ids(tokenizer, text: str, chunk: int = CHUNK_CHARS,
                overlap: int = OVERLAP_CHARS) -> Iterator[list[int]]:
    """Token ids of a text in consecutive runs, as one encoding of the text would give.

    A pre-tokenizer reads from left to right and remembers nothing, so two chunks that both
    end a pre-token at one place agree on all that follows; runs are joined at such places
    only.  Where the overlap has none, it is doubled, back to the last joint if need be, and
    then the chunk grows.  Places within reach of a special token cut off by the chunk's end
    do not count.
    """
    reach = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()),
                default=0) + 1
    encode = lambda low, high: tokenizer.encode(text[low:high], add_special_tokens=False)
    joint, low, high, done = 0, 0, min(chunk, len(text)), 0
    current = encode(low, high)
    while high < len(text):
        ends, shared = _ends(current, text, low), overlap
        while True:
            start = max(joint, high - shared)
            # A chunk without any joint is encoded again with as much text behind it.
            stop = min(len(text), high + (chunk if start > joint else max(chunk, high - joint)))
            following = encode(start, stop)
            if start == joint:
                low, high, current, done = start, stop, following, 0
                break
            common = [end for end in _ends(following, text, start).items()
                      if end[0] in ends and end[0] <= high - reach and ends[end[0]] > done]
            if common:
                joint, skipped = common[-1]
                yield current.ids[done:ends[joint]]
                low, high, current, done = start, stop, following, skipped
                break
            shared *= 2
    yield current.ids[done:]


def _count(tokenizer, texts: list[str]) -> list[int]:
    counts, waiting, held = [0] * len(texts), [], 0

    def flush() -> None:
        encoded = tokenizer.encode_batch_fast([texts[i] for i in waiting], add_special_tokens=False)
        for i, encoding in zip(waiting, encoded):
            counts[i] = len(encoding)
        waiting.clear()

    for i, text in enumerate(texts):
        if len(text) > CHUNK_CHARS:
            counts[i] = sum(map(len, spliced_ids(tokenizer, text)))
            continue
        waiting.append(i)
        held += len(text)
        if held > CALL_CHARS:
            flush()
            held = 0
    flush()
    return counts


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Tokens are counted over the whole text without added special tokens; special strings
    inside a text count as the tokenizer treats them.  A null text counts as empty.  Rows
    that repeat, or have no id, are counted like any other.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                tokens = _count(tokenizer, [t or "" for t in part.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(tokens, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).alias("text"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
