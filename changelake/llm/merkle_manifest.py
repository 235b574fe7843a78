"""A Merkle tree over a table's rows, grown per group and then over the groups.

Every row is a leaf.  The rows of a group stand in order, and 16 consecutive nodes become one
parent until a single node is left; the groups' roots are joined in the same way.  A parent
keeps a copy of its hash state before each child slot.  To check a row against the root, the
state before its slot takes the row's present digest and the siblings to the right, and what
comes out replaces the parent one level up; siblings to the left are never read again.

Nodes are handled in blocks of two levels, so a task holds 256 nodes of a group at a time and
a group of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import small_side, stored

#: Children of a node, and nodes of a block: the children of one parent's 16 children.
RUN = 16
BLOCK = RUN * RUN
#: Characters of a digest in lower-case hexadecimal.
DIGEST = 64

_BLOCKS = ("key string, block long, size long, "
           "members array<struct<place: long, id: string, digest: string, present: string>>")
_PATH = "array<struct<before: string, after: string>>"


def row_digest(fields: Iterable[Column]) -> Column:
    """The SHA-256 of a row: per field its bytes' count, a colon and its text; '-' for null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _levels(size: int) -> int:
    """Levels of a block of a group with ``size`` nodes on this level."""
    return 0 if size == 1 else 1 if size <= RUN else 2


class Parents:
    """The parents of consecutive nodes, with their hash states before each child slot."""

    def __init__(self, nodes: list[str]):
        self.runs = ["".join(nodes[at:at + RUN]) for at in range(0, len(nodes), RUN)]
        self.states, self.digests = [], []
        for run in self.runs:
            state = hashlib.sha256()
            for at in range(0, len(run), DIGEST):
                self.states.append(state.copy())
                state.update(run[at:at + DIGEST].encode())
            self.digests.append(state.hexdigest())

    def siblings(self, child: int) -> tuple[str, str]:
        """The digests of a child's siblings to the left and to the right."""
        run, at = self.runs[child // RUN], child % RUN * DIGEST
        return run[:at], run[at + DIGEST:]


def resumed(state, digest: str, after: str) -> str:
    """A parent's digest from its state before one child, that child and those after it."""
    state = state.copy()
    state.update((digest + after).encode())
    return state.hexdigest()


def _block_levels(digests: list[str], size: int) -> list[Parents]:
    levels = []
    for _ in range(_levels(size)):
        levels.append(Parents(digests))
        digests = levels[-1].digests
    return levels


def _with_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the digest of the node on top of each."""
    for batch in batches:
        tops = []
        for size, members in zip(batch.column(2).to_pylist(), batch.column(3)):
            digests = members.values.field("digest").to_pylist()
            levels = _block_levels(digests, size)
            tops.append(levels[-1].digests[0] if levels else digests[0])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())],
                                         [*batch.schema.names, "digest"])


def _member_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of a block, the siblings on its way to the root."""
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    kinds = {"key": pa.string(), "place": pa.int64(), "id": pa.string(), "digest": pa.string(),
             "path": pa.list_(step), "subroot": pa.string(), "root": pa.string()}
    for batch in batches:
        for block in batch.to_pylist():
            levels = _block_levels([m["digest"] for m in block["members"]], block["size"])
            rows = []
            for child, member in enumerate(block["members"]):
                own = [level.siblings(child // RUN ** height) for height, level in enumerate(levels)]
                path = [{"before": before, "after": after} for before, after in own] + block["path"]
                rows.append((block["key"], member["place"], member["id"], member["digest"], path,
                             block["subroot"], block["root"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(zip(*rows), kinds.values())], list(kinds))


def _paths_of_members(blocks: DataFrame) -> DataFrame:
    return blocks.select("key", "size", "members", "path", "subroot", "root").mapInArrow(
        _member_paths, f"key string, place long, id string, digest string, path {_PATH}, subroot string, root string")


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every leaf of a block with its proof and the root that its present digest leads to."""
    names = ["id", "position", "leaf", "subroot", "root", "proof", "folded_root"]
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 5]
    for batch in batches:
        for block in batch.to_pylist():
            levels = _block_levels([m["digest"] for m in block["members"]], block["size"])
            above = [(hashlib.sha256(step["before"].encode()), step["after"]) for step in block["path"]]
            proof_above = "".join(step["before"] + step["after"] for step in block["path"])
            rows = []
            for child, member in enumerate(block["members"]):
                digest, proof = member["present"], []
                for level in levels:
                    before, after = level.siblings(child)
                    digest = resumed(level.states[child], digest, after)
                    proof += before, after
                    child //= RUN
                for state, after in above:
                    digest = resumed(state, digest, after)
                rows.append((member["id"], member["place"], member["digest"], block["subroot"], block["root"],
                             "".join(proof) + proof_above, digest))
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)


def _placed(nodes: DataFrame) -> DataFrame:
    """Number the nodes of every key from 0 in the order of ``id`` and digest.

    One sort over all keys; a key that spans many partitions is numbered through their counts.
    ``nodes`` has the columns of a block's members, ``key`` and the order ``rank``.
    """
    order = ["key", "rank", "digest", "copy"]
    rows = stored(nodes.withColumn("copy", F.monotonically_increasing_id())
                  .repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("at", F.monotonically_increasing_id()).drop("rank", "copy"), "places")
    part = F.shiftright("at", 33).alias("part")
    key = Window.partitionBy("key")
    earlier = F.sum("n").over(key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = (rows.groupBy("key", part).agg(F.count("*").alias("n"), F.min("at").alias("first"))
              .select("key", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(key).alias("size")))
    return (rows.withColumn("part", part).join(small_side(stored(counts, "counts"), 100), ["key", "part"])
            .withColumn("place", F.col("at") + F.col("shift")))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every second level, from the leaves up, each with the digest on its top."""
    stages = []
    while True:
        member = F.struct("place", "id", "digest", "present")
        blocks = (nodes.groupBy("key", F.expr(f"place DIV {BLOCK}").alias("block"), "size")
                  .agg(F.array_sort(F.collect_list(member)).alias("members"))
                  .mapInArrow(_with_digest, f"{_BLOCKS}, digest string"))
        stages.append(stored(blocks, "blocks"))
        higher = stages[-1].where(F.col("size") > BLOCK)
        if higher.isEmpty():
            return stages
        nodes = higher.select("key", F.col("block").alias("place"), F.lit(None).cast("string").alias("id"), "digest",
                              F.lit(None).cast("string").alias("present"),
                              F.ceil(F.col("size") / BLOCK).alias("size"))


def _with_paths(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks, each with the siblings between it and the root.

    ``tops`` holds these siblings for the root of every key.
    """
    above = None
    for height, blocks in reversed(list(enumerate(stages))):
        row_bytes = 2 * RUN * DIGEST * (len(stages) - height + 3)
        blocks = blocks.drop("digest")
        found = blocks.where(F.col("size") <= BLOCK).join(small_side(tops, row_bytes), ["key", "block"])
        if above is not None:
            found = found.unionByName(blocks.where(F.col("size") > BLOCK)
                                      .join(small_side(above, row_bytes), ["key", "block"]))
        if height:
            above = stored(_paths_of_members(found).select(
                "key", F.col("place").alias("block"), "path", "subroot", "root"), "paths")
    return found


def row_proofs(docs: DataFrame, fields: Iterable[str] = ("doc_id", "source", "lang", "n_chars", "text"),
               received: dict[str, str] | None = None, id_col: str = "doc_id",
               group_col: str = "source") -> DataFrame:
    """Check every row of a table, as it was received, against the tree over the table.

    ``received`` names, for fields that another copy of the table may hold differently, the
    column with that copy's value.  Returns ``(doc_id, position, leaf, subroot, root, proof,
    folded_root, verified)``: the row's digest and its place in its group, the roots of the
    group and of the table, the digests of all siblings on the way (level by level, left to
    right), the root that the received row leads to, and whether it is the table's.

    A group's rows stand by id, null first, rows with one id by digest.  Rows without a group
    form one, which stands first.  Rows that repeat are leaves of their own.  Null fields count as
    such and not as empty texts.  An empty table has no rows to check.
    """
    received = received or {}
    group, doc, nothing = F.col(group_col).cast("string"), F.col(id_col).cast("long"), F.lit(None).cast("string")
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("key"), doc.alias("rank"),
        doc.cast("string").alias("id"), row_digest(F.col(f) for f in fields).alias("digest"),
        row_digest(F.col(received.get(f, f)) for f in fields).alias("present")), "leaves")
    stages = _grow(_placed(leaves))
    roots = reduce(DataFrame.unionByName, [
        blocks.where(F.col("size") <= BLOCK).select("key", "digest") for blocks in stages])
    groups = _grow(_placed(roots.select(F.lit("").alias("key"), F.col("key").alias("rank"),
                                        F.col("key").alias("id"), "digest", nothing.alias("present"))))
    root = groups[-1].select("key", "block", F.expr(f"CAST(array() AS {_PATH})").alias("path"),
                             nothing.alias("subroot"), F.col("digest").alias("root"))
    tops = stored(_paths_of_members(_with_paths(groups, root)).select(
        F.col("id").alias("key"), F.lit(0).cast("long").alias("block"), "path",
        F.col("digest").alias("subroot"), "root"), "paths")
    return (_with_paths(stages, tops).select("size", "members", "path", "subroot", "root")
            .mapInArrow(_folded, "id string, position long, leaf string, subroot string, root string, "
                                 "proof string, folded_root string")
            .select(F.col("id").cast("long").alias("doc_id"), "position", "leaf", "subroot", "root", "proof",
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
