"""The similarity join against comparing every pair."""

import random
import re

from changelake.llm.ngram_join import keep_one_per_group, similar_documents


def by_brute_force(rows, words, percent):
    sets = {}
    for doc, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+",
                           re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        sets[doc] = {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {doc: new if g == old else g for doc, g in group.items()}
    return {(doc, len(sets[doc]), group[doc]) for doc in sets}


def made_up_texts(seed, groups=12, copies=9):
    """Groups of edited copies around the threshold, short texts and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(400)]
    texts = [None, "", " \n\t ", "one", "One", "one two", "ONE two", "É a b c d", "é a b c d"]
    for _ in range(groups):
        words = rng.choices(vocabulary, k=rng.choice([6, 20, 45, 90, 300]))
        for _ in range(copies):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own + rng.choices(vocabulary, k=rng.choice([0, 0, 1, 2]))))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_comparing_all_pairs(spark):
    for seed, words, percent in ((1, 4, 85), (2, 5, 80)):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        found = {tuple(r)[:3] for r in similar_documents(docs, words=words, percent=percent).collect()}
        assert found == by_brute_force(rows, words, percent)


def test_rows_without_id_repeats_and_empty_tables(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (3, text), (9, None)],
                                 "doc_id long, text string").selectExpr("*", "1 AS version")
    found = sorted((tuple(r)[:3] for r in similar_documents(docs).collect()), key=str)
    assert found == sorted([(None, 4, None), (7, 4, 3), (7, 4, 3), (3, 4, 3), (9, 0, 9)], key=str)
    assert similar_documents(docs.where("false")).collect() == []
    kept = keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 9, 9, None, None]
