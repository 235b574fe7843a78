"""Piece ids against the library that defines them, on made-up and stored texts."""

import os
import random

from changelake.llm import piece_encoding

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_random_texts_equal_the_library():
    table, rng = piece_encoding.PrefixTable(MODEL), random.Random(3)
    pieces = list(table.ids)
    for _ in range(5000):
        text = "".join(rng.choice(pieces) if rng.random() < 0.8 else rng.choice("ab  \n\té中𝔘\x00aaaa▁the")
                       for _ in range(rng.randint(0, 8)))
        text = rng.choice([text, text.replace("▁", " ")])
        assert table.encode(text).tolist() == table.model.encode(text), repr(text)


def test_long_words_equal_the_library():
    table, rng = piece_encoding.PrefixTable(MODEL), random.Random(4)
    letters = "".join(rng.choices("abcdehilnorst", k=300_000))
    for text in (letters, "a" * 200_001, " " * 100_001, "中͸" * 50_000):
        assert table.encode(text).tolist() == table.model.encode(text)


def test_rows_keep_ids_and_texts(spark, folder):
    model = piece_encoding.prefix_table(MODEL).model
    rows = [(1, None), (2, ""), (2, ""), (None, " two  spaces "), (4, "tab\tnew\nline ÿ 𝔘"), (5, "</s> <0x0A>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS decoded")
    expected = sorted((doc, ids, model.decode(ids)) for doc, ids in
                      ((doc or 0, model.encode(text or "")) for doc, text in rows))
    found = piece_encoding.encode_texts(docs.repartition(2), MODEL).na.fill({"doc_id": 0})
    assert sorted(map(tuple, found.collect())) == expected
    assert piece_encoding.encode_texts(docs.where("false"), MODEL).collect() == []
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {row.doc_id: row.text for row in stored.select("doc_id", "text").collect()}
    for row in piece_encoding.encode_texts(stored, MODEL).collect():
        assert row.ids == model.encode(texts[row.doc_id] or "") and row.decoded == model.decode(row.ids)
