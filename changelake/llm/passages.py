"""Removal of word windows that an earlier document already holds.

1. Equal texts are one version, owned by the smallest id; later copies go as a whole.
2. Every window is filed under its smallest word run by hash (its minimizer).  Equal windows
   have equal minimizers, so only stretches whose minimizer several versions share are kept.
3. The kept stretches are dealt to shards by minimizer.  Each shard builds an FM-index of its
   stretches and streams them through it, which reports the windows of smaller owners.
   A minimizer with many stretches is indexed in several shards and searched in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fm_index import PassageIndex
from .tables import small_side, stored
from .words import shingle_hashes, word_hashes

#: Words of a minimizer, stretches of one minimizer in a shard, and stretches in a shard.
RUN_WORDS = 12
SAME_STRETCHES = 2_000
SHARD_STRETCHES = 10_000
REMEMBERED = 1 << 20


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimizer, first word and end of each run of windows with the same minimizer."""
    if len(words) < window:
        empty = np.empty(0, np.int64)
        return empty, empty, empty
    size = min(RUN_WORDS, window)
    runs = shingle_hashes(words, size)
    view = np.lib.stride_tricks.sliding_window_view(runs, window - size + 1)
    smallest = view.min(axis=1)
    starts = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    ends = np.append(starts[1:], len(smallest)) + window - 1
    return smallest[starts].view(np.int64), starts, ends


def _filed(docs: DataFrame, window: int) -> DataFrame:
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 500):
                columns: list[list[np.ndarray]] = [[], [], [], []]
                part = batch.slice(at, 500)
                for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                    if key in seen:
                        continue
                    if len(seen) < REMEMBERED:
                        seen.add(key)
                    found = stretches(word_hashes(text.as_py()), window)
                    for column, values in zip(columns, (*found, np.full(len(found[0]), key))):
                        column.append(values)
                if columns[0]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c).astype(np.int64)) for c in columns],
                        ["minimizer", "start", "end", "version"])

    return docs.select("version", "text").mapInArrow(
        file, "minimizer long, start long, end long, version long")


def _with_words(docs: DataFrame) -> DataFrame:
    """One row per wanted stretch, with its word hashes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                owner, version, text, wanted = (c[row].as_py() for c in batch.columns)
                words = word_hashes(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["minimizer"] for w in wanted], pa.int64()),
                     pa.array([owner] * len(wanted), pa.int64()),
                     pa.array([version] * len(wanted), pa.int64()),
                     pa.array([w["start"] for w in wanted], pa.int64()),
                     pa.array([words[w["start"]:w["end"]].tobytes() for w in wanted], pa.binary())],
                    ["minimizer", "owner", "version", "start", "words"])

    return docs.select("owner", "version", "text", "wanted").mapInArrow(
        read, "minimizer long, owner long, version long, start long, words binary")


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(version, owner, spans)`` for every text that repeats others, at least in part.

    ``version`` is the ``xxhash64`` of the text and ``owner`` its smallest id.  ``spans`` are
    the stretches of words (start, end) covered by windows of ``window`` words that also
    occur in a text of a smaller owner.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"),
        F.col(text_col).alias("text"))
    versions = stored(texts.groupBy("version").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")), "versions")

    filed = stored(_filed(texts, window), "stretches")
    shared = (filed.groupBy("minimizer").agg(F.min("version").alias("low"), F.max("version").alias("high"),
                                             F.count("*").alias("n"))
              .where("low < high").select("minimizer", "n"))
    wanted = stored(filed.join(shared, "minimizer").groupBy("version")
                    .agg(F.collect_list(F.struct("minimizer", "start", "end", "n")).alias("wanted"))
                    .join(versions, "version"), "wanted-stretches")
    found = stored(_with_words(
        texts.join(small_side(wanted.select("version", "owner", "wanted"), 800), "version")
        .where("doc_id = owner")), "stretch-words")

    shards = max(1, -(-found.count() // SHARD_STRETCHES))
    busy = stored(shared.where(f"n > {SAME_STRETCHES}")
                  .select("minimizer", F.ceil(F.col("n") / SAME_STRETCHES).alias("blocks")), "busy")
    spread = (found.join(small_side(busy), "minimizer", "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("indexed", F.pmod(F.xxhash64("version"), "blocks") == F.col("block"))
              .withColumn("shard", F.pmod(F.xxhash64("minimizer", "block"), F.lit(shards))))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        words = [np.frombuffer(w, np.uint64) for w in rows["words"]]
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        chosen = rows["indexed"].to_numpy(bool)
        if not chosen.any():
            return pd.DataFrame({"version": [], "start": [], "end": []}, dtype="int64")
        index = PassageIndex([w for w, c in zip(words, chosen) if c],
                             rows["owner"].to_numpy()[chosen], window)
        places = np.sort(index.earlier_windows(np.concatenate(words), ends - lengths, ends,
                                               rows["owner"].to_numpy()))
        row = np.searchsorted(ends, places, side="right")
        first = np.ones(len(places), bool)
        first[1:] = (places[1:] != places[:-1] + 1) | (row[1:] != row[:-1])
        last = np.append(first[1:], True)[:len(places)]
        row_of, start = row[first], places[first] - (ends - lengths)[row[first]]
        own = rows["start"].to_numpy()[row_of]
        return pd.DataFrame({"version": rows["version"].to_numpy()[row_of], "start": own + start,
                             "end": own + start + places[last] - places[first] + window})

    spans = (spread.select("shard", "owner", "version", "start", "words", "indexed")
             .groupBy("shard").applyInPandas(search, "version long, start long, end long")
             .groupBy("version").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    return (versions.join(spans, "version", "left").where("spans IS NOT NULL OR last > owner")
            .select("version", "owner", "spans"))


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space.  A word goes if a window of
    ``window`` words covers it whose words also stand in a row with a smaller id; windows
    are judged on the input.  What is left is joined by single spaces.  Null and empty texts
    have no words.  A row without an id loses nothing and costs others nothing; rows that
    share an id do not affect each other.
    """
    plan = stored(repeated_passages(docs, window, id_col, text_col), "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.slice(at, 500)
                for doc, text, owner, spans in zip(*(part.column(i) for i in range(4))):
                    doc, owner = doc.as_py(), owner.as_py()
                    words = (text.as_py() or "").encode().split()
                    keep = np.ones(len(words), bool)
                    if None not in (doc, owner) and doc > owner and len(words) >= window:
                        keep[:] = False
                    elif doc is not None:
                        for span in spans.as_py() or ():
                            keep[span["start"]:span["end"]] = False
                    kept = b" ".join(w for w, k in zip(words, keep) if k) if len(words) else b""
                    rows.append((doc, len(words), int(len(keep) - keep.sum()), kept.decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    ["doc_id", "n_words", "n_removed", "kept_text"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return (rows.join(small_side(plan, 100), F.xxhash64("text") == plan["version"], "left")
            .select("doc_id", "text", "owner", "spans")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string"))
