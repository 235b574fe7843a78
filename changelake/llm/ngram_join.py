"""Similarity self-join of documents on word n-gram sets (Jaccard), exact at any size.

1. Each text becomes a set of shingle hashes.  Equal sets are one *version*, so copies
   cost nothing further.
2. Versions are dealt to tiles by the size of their sets; linked sets lie in one band of
   sizes or in neighbouring ones.  Within a tile the hash space is cut into more parts
   than two linked sets can have differences, so linked sets agree entirely on some part:
   a tile row is a version under the hash of one of its parts.
3. Rows that share a part are candidates.  Every part names a few leaders.  In small parts that
   settles all pairs; in larger ones every version is compared with the leaders it meets
   most often, and then with the versions of other groups that it shares a part with.
4. A comparison first bounds the overlap from above by the bit counts of hashed bitmaps;
   what passes is decided by intersecting the sorted hash arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import connected_components
from .tables import small_side, stored
from .words import mix, shingle_set

#: A tile has this many parts beyond the possible differences, and one more for every so many
#: differences.  Two linked sets then agree on more parts than hold fewer than two elements,
#: which a common line could fill; only sets with unusually many such parts file them too.
SPARE_PARTS = 4
SPARE_SHARE = 6
#: Longest bitmap in 64-bit words; larger sets fill it more and are bounded less tightly.
BITMAP_WORDS = 64
#: Words of the short bitmap that tile rows carry.
BRIEF_WORDS = 16
#: Leaders that a part names, and leaders that a version is compared with.
LEADERS = 4
#: Parts by which a pair that shares several is recognised, to report it once.
MARKS = 6
#: Texts whose versions one task remembers, to file copies in its own rows once.
REMEMBERED = 1 << 20


def band_of(size: int, percent: int) -> int:
    """Band of a set size: linked sets differ by at most one band."""
    return int(math.log(size) / (math.log(100 / percent) * (1 + 1e-9)))


def _largest(band: int, percent: int) -> int:
    return int(math.exp((band + 1) * math.log(100 / percent) * (1 + 1e-9)) * (1 + 1e-9))


def differences(size: int, largest: int, percent: int) -> int:
    """Most elements in just one of two linked sets, given one size and a bound on both."""
    return (100 - percent) * (size + min(largest, 100 * size // percent)) // (100 + percent)


def version_of(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def part_keys(shingles: np.ndarray, band: int, percent: int) -> np.ndarray:
    """The tile rows of a set in one band; the lowest bit tells odd bands from even ones."""
    largest = _largest(band, percent)
    allowed = differences(largest, largest, percent)
    if not allowed:
        return np.empty(0, np.int64)
    parts = allowed + SPARE_PARTS + allowed // SPARE_SHARE
    part = (shingles >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    sums = np.add.reduceat(mix(shingles[order]), starts)
    used = part[starts]
    full = np.diff(np.append(starts, len(part))) > 1
    if parts - full.sum() < parts - differences(len(shingles), largest, percent):
        used, sums = used[full], sums[full]
    else:
        empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), used)
        used, sums = np.concatenate((used, empty)), np.concatenate((sums, np.zeros_like(empty)))
    keys = mix(sums + mix(used * np.uint64(1009) + np.uint64(band + 1)))
    return ((keys & ~np.uint64(1)) | np.uint64(band & 1)).view(np.int64)


def bitmap(shingles: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Hashed bitmap of a set, as long for every set of a tile."""
    return _bits(shingles, min(BITMAP_WORDS, 1 << (6 * _largest(band, percent) // 64).bit_length()))


def _bits(shingles: np.ndarray, words: int) -> np.ndarray:
    bits = np.zeros(words * 64, np.uint8)
    bits[(shingles % np.uint64(words * 64)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _arrays(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(text.as_py(), words) for text in batch.column(1))
            rows = [(version_of(s) if len(s) else None, len(s)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([v for v, _ in rows], pa.int64()),
                 pa.array([n for _, n in rows], pa.int64())],
                ["doc_id", "text_key", "version", "n_shingles"])

    return (docs.withColumn("text_key", F.xxhash64("text"))
            .mapInArrow(describe, "doc_id long, text_key long, version long, n_shingles long"))


def _tile_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, versions, held = [], [], 0
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                version = version_of(shingles) if len(shingles) else None
                if version is None or version in seen:
                    continue
                if len(seen) < REMEMBERED:
                    seen.add(version)
                band = band_of(len(shingles), percent)
                for tile in (band, band + 1):
                    keys.append(part_keys(shingles, tile, percent))
                    versions.append(np.full(len(keys[-1]), version, np.int64))
                    held += len(keys[-1])
                if held > 500_000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys)), pa.array(np.concatenate(versions))],
                        ["part", "version"])
                    keys, versions, held = [], [], 0
            if held:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.concatenate(versions))],
                    ["part", "version"])

    return docs.mapInArrow(deal, "part long, version long")


def _contents(docs: DataFrame, wanted: DataFrame, words: int, percent: int) -> DataFrame:
    """Hash array and bitmaps (of the even and the odd tile) of each wanted version."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            versions, bands, arrays, even, odd, brief = [], [], [], [], [], []
            for text, version in zip(batch.column(0), batch.column(1).to_pylist()):
                shingles = shingle_set(text.as_py(), words)
                if not len(shingles) or version_of(shingles) != version:
                    continue
                band = band_of(len(shingles), percent)
                maps = {tile & 1: bitmap(shingles, tile, percent) for tile in (band, band + 1)}
                versions.append(version)
                bands.append(band)
                arrays.append(shingles)
                even.append(maps[0])
                odd.append(maps[1])
                brief.append(_bits(shingles, BRIEF_WORDS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(versions, pa.int64()), pa.array(bands, pa.int32()), _arrays(arrays),
                 _arrays(even), _arrays(odd), _arrays(brief)],
                ["version", "band", "shingles", "even", "odd", "brief"])

    return (docs.join(small_side(wanted), "doc_id").select("text", "version")
            .mapInArrow(read, "version long, band int, shingles array<long>, "
                              "even array<long>, odd array<long>, brief array<long>"))


def _may_link(x: str, y: str, only_x: str, only_y: str, percent: int) -> str:
    """False only where bits that one bitmap has alone prove too small an overlap."""
    return f"""{percent} * ({x}.size + {y}.size) <= {100 + percent} * least(
        {x}.size - ({only_x}), {y}.size - ({only_y}))"""


def _promising(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their bitmaps, taken from a tile that both are in, let pass."""
    bits = contents.selectExpr("version", "band", "size(shingles) AS size", "even", "odd")
    own = "if(greatest(x.band, y.band) & 1 = 0, {0}.even, {0}.odd)"
    only = lambda p, q: (f"aggregate(zip_with({own.format(p)}, {own.format(q)}, "
                         "(v, w) -> bit_count(v & ~w)), 0, (n, c) -> n + c)")
    return (bits.alias("x").join(small_side(pairs), F.expr("a = x.version"))
            .join(bits.alias("y"), F.expr("b = y.version"))
            .where("abs(x.band - y.band) <= 1")
            .where(_may_link("x", "y", only("x", "y"), only("y", "x"), percent)).select("a", "b"))


def _linked(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact overlap reaches the threshold."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (x.values.to_numpy() for x in (left, right))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                kept.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    arrays = contents.select("version", "shingles")
    ends = small_side(stored(pairs.select("b").distinct(), "pair-ends"))
    both = (arrays.toDF("a", "left").join(small_side(pairs), "a")
            .join(arrays.toDF("b", "right").join(ends, "b", "left_semi"), "b")
            .select("a", "b", "left", "right"))
    return both.mapInArrow(decide, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, text_key)`` per row of ``docs``.

    Two documents link when their sets of ``words``-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the smallest id
    reachable over links.  A text of fewer words is one shingle; a null, empty or blank
    text has none and links with nothing.  A row without an id keeps its ``n_shingles``, has
    a null component and links nobody.  Rows that repeat an id are described one by one;
    ``text_key``, the ``xxhash64`` of the text, tells them apart.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    sets = stored(_sets(texts, words), "shingle-sets")
    texts = texts.where("doc_id IS NOT NULL")
    versions = (sets.where("version IS NOT NULL AND doc_id IS NOT NULL").groupBy("version")
                .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")))

    by_part = Window.partitionBy("part").orderBy("version")
    shared = stored(
        _tile_rows(texts, words, percent)
        .withColumn("before", F.lag("version").over(by_part))
        .withColumn("after", F.lead("version").over(by_part))
        .where("before < version OR after > version")
        .select("part", "version").distinct(), "tile-rows")
    wanted = stored(versions.join(shared.select("version").distinct(), "version"), "versions")
    contents = stored(_contents(texts, wanted.select("doc_id", "version"), words, percent),
                      "shingle-arrays")

    parts = shared.groupBy("part").agg(
        F.count("*").alias("n"), F.array_distinct(F.array(*[F.min_by(
            "version", F.xxhash64("version", F.lit(n))) for n in range(LEADERS)])).alias("leaders"))
    met = (shared.join(parts, "part").withColumn("settled", F.expr("size(leaders) >= n - 1"))
           .withColumn("leader", F.explode("leaders")).where("version != leader")
           .groupBy("version", "leader").agg(F.bool_or("settled").alias("settled"), F.count("*").alias("n")))
    order = F.row_number().over(Window.partitionBy("version").orderBy(F.desc("n"), "leader"))
    nearest = (met.withColumn("order", order).where(f"settled OR order <= {LEADERS}")
               .select(F.least("version", "leader").alias("a"), F.greatest("version", "leader").alias("b"))
               .distinct())
    nearest = stored(_promising(stored(nearest, "met"), contents, percent), "pairs")
    links = stored(_linked(nearest, contents, percent), "links")
    groups = connected_components(links)

    rows = (shared.join(wanted.select("version", "size"), "version")
            .join(groups.withColumnRenamed("node", "version"), "version", "left")
            .withColumn("group", F.coalesce("component", "version")))
    mixed = (rows.groupBy("part").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").join(parts.where("size(leaders) < n - 1"), "part").select("part"))
    open_rows = stored(rows.join(mixed, "part").select("part", "version", "group", "size"), "open-rows")
    marks = open_rows.groupBy("version").agg(F.slice(F.sort_array(F.collect_list("part")), 1, MARKS)
                                             .alias("marks"))
    brief = [f"b{n}" for n in range(BRIEF_WORDS)]
    tiles = (open_rows.join(marks, "version")
             .join(contents.select("version", *[F.col("brief")[n].alias(b) for n, b in enumerate(brief)]),
                   "version"))
    only = lambda p, q: " + ".join(f"bit_count({p}.{b} & ~{q}.{b})" for b in brief)
    across = (tiles.alias("x").join(tiles.alias("y"), F.expr("x.part = y.part"))
              .where("x.group < y.group")
              .where(f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)")
              .where(_may_link("x", "y", only("x", "y"), only("y", "x"), percent))
              .where("NOT exists(x.marks, p -> p < x.part AND array_contains(y.marks, p))")
              .select(F.col("x.version").alias("a"), F.col("y.version").alias("b")).distinct())
    across = stored(_promising(stored(across, "met"), contents, percent), "pairs")
    links = links.union(stored(_linked(across, contents, percent), "links"))

    groups = stored(connected_components(links).withColumnRenamed("node", "version"), "groups")
    smallest = (versions.join(groups, "version").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    named = (versions.select("version", F.col("doc_id").alias("own"))
             .join(groups.join(smallest, "component"), "version", "left")
             .select("version", F.coalesce("component_id", "own").alias("component_id")))
    return (sets.join(named, "version", "left")
            .select("doc_id", "n_shingles", F.when(
                F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                .alias("component_id"), "text_key"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of similar ones, columns unchanged.

    Texts without shingles and rows without an id belong to no group and stay.  Of rows that
    repeat an id and a text one stays.
    """
    keys = ["__id", "__key"]
    found = stored(similar_documents(docs, id_col, text_col, words, percent)
                   .where("n_shingles > 0 AND doc_id IS NOT NULL")
                   .select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"),
                           "component_id"), "similar")
    first = found.groupBy("component_id").agg(F.min(F.struct(*keys)).alias("first"))
    dropped = stored(found.join(first, "component_id").where(F.struct(*keys) != F.col("first"))
                     .select(*keys).distinct(), "dropped")
    same = (docs[id_col] == F.col("__id")) & (F.xxhash64(docs[text_col]) == F.col("__key"))
    kept = docs.join(small_side(dropped), same, "left_anti")
    repeated = stored(found.groupBy(*keys).count().where("count > 1").select(*keys), "repeated")
    if repeated.isEmpty():
        return kept
    same = (kept[id_col] == F.col("__id")) & (F.xxhash64(kept[text_col]) == F.col("__key"))
    once = kept.join(small_side(repeated), same, "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(small_side(repeated), same, "left_anti").unionByName(once)
