"""The tree over a table against a plain recursive one, on made-up rows."""

import hashlib
import random


from changelake.llm import merkle_manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """The root over ``nodes`` and, for each, its siblings and a function that folds it."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, joined = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for slot in range(len(run)):
                for i in groups[at + slot]:
                    paths[i].append((run[:slot], run[slot + 1:]))
            parents.append(digest(*run))
            joined.append([i for group in groups[at:at + 16] for i in group])
        nodes, groups = parents, joined
    return nodes[0], paths


def by_recursion(rows):
    """``rows`` are pairs of a stored row and its received form."""
    order = lambda value: (value is not None, value)
    sources = sorted({row[1] for row, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((pair for pair in rows if pair[0][1] == source),
                     key=lambda pair: (order(pair[0][0]), leaf(pair[0])))
        trees.append((own, *climb([leaf(row) for row, _ in own])))
    root, above = climb([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, paths), upper in zip(trees, above):
        for place, ((row, received), path) in enumerate(zip(own, paths)):
            folded = leaf(received)
            for before, after in path + upper:
                folded = digest(*before, folded, *after)
            proof = "".join("".join(before + after) for before, after in path + upper)
            found.append((row[0], place, leaf(row), subroot, root, proof, folded, folded == root))
    return sorted(found, key=str)


def check(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars int, text string, seen string, key string, place int"
    table = spark.createDataFrame([(*row, received[4], "k", 1) for row, received in rows], schema)
    found = merkle_manifest.row_proofs(table.repartition(3), FIELDS, {"text": "seen"})
    assert sorted(map(tuple, found.collect()), key=str) == by_recursion(rows)


def test_tree_equals_recursion(spark):
    rng = random.Random(5)
    rows = []
    for source, count in (("a", 1), ("b", 16), ("É", 17), (None, 40), ("", 256), ("z", 257), ("hot", 4100)):
        for number in range(count):
            text = rng.choice([None, "", "Aé\n", "plain", f"Text {number}"])
            row = (rng.choice([None, number, number, 7]), source, rng.choice([None, "en"]), number, text)
            lower = text and text.lower() if rng.random() < 0.2 else text
            rows.append((row, (*row[:4], lower)))
    rows += rows[:20]
    check(spark, rows)


def test_small_tables(spark):
    row = (1, "a", "en", 3, "Abc")
    check(spark, [(row, row)])
    check(spark, [(row, (*row[:4], "abc"))])
    check(spark, [((n, f"s{n:03}", None, 0, "T"), (n, f"s{n:03}", None, 0, "Tt"[n % 2])) for n in range(300)])
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle_manifest.row_proofs(empty, ("doc_id", "text")).collect() == []
