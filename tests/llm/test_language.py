"""Language identification: held-out accuracy, evidence, and odd rows."""

import os

from pyspark.sql import functions as F

from changelake.llm.language import (
    fit_text_model, identify_languages, keep_known_languages, page_evidence)


def test_held_out_accuracy_from_text_alone(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    held_out = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    model = fit_text_model(docs.where(~held_out), sample_rows=300)
    found = identify_languages(docs.where(held_out), model).join(docs, "doc_id")
    right, n, kept = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count("*"),
                               F.avg(F.col("accepted").cast("int"))).first()
    assert n > 300 and right > 0.99 and kept > 0.995


def test_rare_languages_are_fitted(spark):
    # Texts made up for the test.
    rare = "kaixo lagunak gaur eguraldi ona dago eta kalera goaz denok elkarrekin"
    rows = [(n, f"the weather is nice and the people are walking {n}", "en") for n in range(3000)]
    docs = spark.createDataFrame(rows + [(3000, rare, "eu")], "doc_id long, text string, lang string")
    model = fit_text_model(docs, sample_rows=40)
    assert model.languages == ("en", "eu")
    found = identify_languages(docs.where("doc_id >= 2990"), model, declared=F.col("lang")).collect()
    assert {r.doc_id: r.language for r in found}[3000] == "eu"


def test_other_evidence_decides_short_texts(spark):
    # Texts made up for the test.
    texts = {"en": "the weather is nice and the people are walking with their dogs",
             "fr": "le temps est beau et les gens se promènent avec leurs chiens"}
    rows = [(n, f"{texts[lang]} {n}", f"http://a.{lang}/{n}", f'<html lang="{lang}">')
            for n, lang in enumerate(["en", "fr"] * 60)]
    rows += [(200, "radio", "http://a.en/x", '<html lang="en">'), (201, "radio", "http://a.fr/x", '<HTML class=x lang=fr>'),
             (202, "", "http://a.fr/x", None), (203, None, None, None), (204, "123 !?", "http://a.fr/", ""),
             (205, "日本語の文章はここにありますが、言語は不明です。" * 4, "http://b.jp/", None), (None, texts["fr"], "", None),
             (0, rows[0][1], rows[0][2], rows[0][3])]
    pages = spark.createDataFrame(rows, "doc_id long, text string, url string, html string").selectExpr("*", "1 AS language")
    model = fit_text_model(pages.withColumn("lang", F.when(F.col("doc_id") < 100, page_evidence(
        F.col("url"), F.col("html"))["declared"])))
    evidence = page_evidence(F.col("url"), F.col("html"))
    found = {r.doc_id: r for r in identify_languages(pages, model, **evidence).collect()}
    assert [found[n].language for n in (0, 1, 200, 201, None)] == ["en", "fr", "en", "fr", "fr"]
    assert [(found[n].language, found[n].accepted) for n in range(202, 206)] == [("und", False)] * 4
    kept = keep_known_languages(pages, model, **evidence)
    assert kept.columns == pages.columns
    assert kept.count() == len(rows) - 4
    assert keep_known_languages(pages, model, languages=["fr"], **evidence).count() == 62
    empty = pages.where("false").withColumn("lang", F.lit("en"))
    assert keep_known_languages(empty, fit_text_model(empty)).collect() == []
