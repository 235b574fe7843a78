"""Language of documents from several kinds of evidence, fused by Bayes' rule.

The text's likelihood under each language comes from a byte trigram model.  To it are added
the likelihoods of the language declared in the page's markup and of its address suffix,
and a prior for its host.  These three are counted over all documents by grouped
aggregation.  A host's prior is smoothed towards that of its suffix, and this one towards
that of the whole corpus, so a small host says little of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .tables import labelled_sample, small_side, stored

BUCKETS = 1 << 16
#: Neighbouring trigrams repeat each other's evidence; their log-likelihoods are scaled so.
TEXT_WEIGHT = 0.2
#: Weight, in documents, of the wider prior or of no preference against counted documents.
SMOOTHING = 20.0
SLICE_BYTES = 1 << 18
UNKNOWN = "und"
#: Texts that each language may have in the sample, however many languages there are.
LEAST_TEXTS = 20


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the byte trigrams of the lower-cased text, letters and spaces only."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    data = np.frombuffer(f" {' '.join(letters.split())} ".encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return
    for at in range(0, len(data) - 2, SLICE_BYTES):
        part = data[at:at + SLICE_BYTES + 2]
        mixed = (part[:-2] * 65599 + part[1:-1]) * 65599 + part[2:]
        yield (mixed * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of trigram buckets: one column per language, the last for text in
    none of them, which finds every bucket equally likely."""

    languages: tuple[str, ...]
    table: np.ndarray

    def scores(self, text: str | None) -> list[float]:
        total = np.zeros(len(self.languages) + 1)
        for buckets in _trigrams(text or ""):
            total += self.table[buckets].sum(axis=0, dtype=float)
        return (TEXT_WEIGHT * total).tolist()


def fit_text_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang",
                   sample_rows: int = 2000, sample_chars: int = 20_000) -> TextModel:
    """Fit the trigram model on a sample of every label's rows.

    Labels share ``sample_rows`` evenly, with room for ``LEAST_TEXTS`` each.  The driver receives so
    many different texts, chosen by hash, and ``sample_chars`` characters of each.  Without labelled rows every text is of unknown language.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    languages = tuple(sorted(r.label for r in labelled.select("label").distinct().collect()))
    each = max(LEAST_TEXTS, sample_rows // max(1, len(languages)))
    rows = labelled_sample(labelled, each, sample_chars)
    counts = np.full((BUCKETS, len(languages) + 1), 0.05)
    for row in rows:
        for buckets in _trigrams(row.text):
            counts[:, languages.index(row.label)] += np.bincount(buckets, minlength=BUCKETS)
    counts[:, -1] = 1
    return TextModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _text_scores(docs: DataFrame, model: TextModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["text"]).columns, pa.array(scores, pa.list_(pa.float64()))],
                [*batch.drop_columns(["text"]).schema.names, "scores"])

    return docs.mapInArrow(score, docs.drop("text").schema.add("scores", ArrayType(DoubleType())))


def _counts(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """Documents by key and first guess, as one array per key."""
    return rows.groupBy(*keys).agg(F.array(*[
        F.sum((F.col("guess") == i).cast("double")) for i in range(n)]).alias("n"))


def _smoothed(counts: str, wider: str) -> Column:
    return F.expr(f"""transform({counts}, (c, i) -> (c + {SMOOTHING} * {wider}[i])
                      / (aggregate({counts}, double(0), (s, x) -> s + x) + {SMOOTHING}))""")


def identify_languages(docs: DataFrame, model: TextModel, id_col: str | None = "doc_id",
                       text_col: str = "text", declared: Column | None = None,
                       suffix: Column | None = None, host: Column | None = None,
                       certainty: float = 0.5) -> DataFrame:
    """``(doc_id, row_key, language, probability, accepted)`` for every row of ``docs``.

    ``declared``, ``suffix`` and ``host`` are what is known of each row; a null says
    nothing.  ``id_col`` may be None where only ``row_key`` is needed.  ``language`` is ``und`` where text in none of the model's languages explains
    the row best.  ``accepted`` is false for those rows, for texts without letters (null
    and empty ones too, with ``und`` and probability 0) and below ``certainty``.
    ``row_key`` is a hash of text and evidence: equal rows have equal results.
    """
    n = len(model.languages) + 1
    missing = F.lit(None).cast("string")
    parts = [missing if c is None else c.cast("string") for c in (declared, suffix, host)]
    scored = stored(_text_scores(docs.select(
        (F.lit(0) if id_col is None else F.col(id_col)).alias("doc_id"), row_key(docs, text_col, declared, suffix, host),
        *[c.alias(name) for c, name in zip(parts, ("declared", "suffix", "host"))],
        F.col(text_col).alias("text")), model), "text-scores")
    rows = scored.withColumn("guess", F.expr("array_position(scores, array_max(scores)) - 1"))
    told = rows.where("array_min(scores) < 0")

    total = told.agg(F.array(*[F.count_if(F.col("guess") == i).cast("double")
                               for i in range(n)]).alias("n")).first()["n"]
    overall = ((np.array(total) + 1) / (sum(total) + n)).tolist()
    flat = F.array(*[F.lit(x) for x in overall])

    # P(value | language): how often documents of the language carry the value.
    def likelihood(name: str) -> DataFrame:
        shares = F.expr("transform(n, (c, i) -> log((c + wide[i] * share * 20) / (wide[i] * (total + 20))))")
        return (_counts(told.where(F.col(name).isNotNull()), n, name)
                .withColumn("wide", flat).withColumn("total", F.lit(float(sum(total))))
                .withColumn("share", F.expr("aggregate(n, double(0), (s, x) -> s + x) / total"))
                .select(name, shares.alias(f"{name}_says")))

    suffixes = _counts(told.where("suffix IS NOT NULL"), n, "suffix").withColumn("wide", flat).select(
        "suffix", _smoothed("n", "wide").alias("suffix_prior"))
    hosts = (_counts(told.where("host IS NOT NULL"), n, "host", "suffix")
             .join(suffixes, "suffix", "left").withColumn("wide", F.coalesce("suffix_prior", flat))
             .select("host", F.col("suffix").alias("host_suffix"), _smoothed("n", "wide").alias("prior")))
    priors = stored(hosts, "host-priors")
    joined = (rows.join(small_side(stored(likelihood("declared"), "declared")), "declared", "left")
              .join(small_side(stored(likelihood("suffix"), "suffixes")), "suffix", "left")
              .join(small_side(priors.withColumnRenamed("host", "prior_host"), 200),
                    (F.col("host") == F.col("prior_host"))
                    & F.col("suffix").eqNullSafe(F.col("host_suffix")), "left")
              .withColumn("prior", F.coalesce("prior", flat)))
    fused = F.expr("""transform(scores, (s, i) -> s + log(prior[i])
        + coalesce(declared_says[i], double(0)) + coalesce(suffix_says[i], double(0)))""")
    names = F.array(*[F.lit(x) for x in (*model.languages, UNKNOWN)])
    best = joined.withColumn("fused", fused).withColumn("top", F.array_max("fused"))
    silent = F.array_min("scores") == 0
    language = F.when(silent, UNKNOWN).otherwise(names[F.expr("int(array_position(fused, top) - 1)")])
    probability = F.when(silent, 0.0).otherwise(
        F.expr("1 / aggregate(fused, double(0), (s, x) -> s + exp(x - top))"))
    return (best.select("doc_id", "row_key", language.alias("language"), probability.alias("probability"))
            .withColumn("accepted", (F.col("language") != UNKNOWN) & (F.col("probability") >= certainty)))


def row_key(docs: DataFrame, text_col: str, *evidence: Column | None) -> Column:
    return F.xxhash64(docs[text_col], *[F.lit("") if c is None else c for c in evidence]).alias("row_key")


def keep_known_languages(docs: DataFrame, model: TextModel, text_col: str = "text",
                         declared: Column | None = None, suffix: Column | None = None,
                         host: Column | None = None, languages: Sequence[str] | None = None,
                         **options) -> DataFrame:
    """The rows whose language is accepted (and one of ``languages``), columns unchanged."""
    found = identify_languages(docs, model, None, text_col, declared, suffix, host, **options)
    wanted = F.col("accepted") if languages is None else (
        F.col("accepted") & F.col("language").isin(list(languages)))
    rejected = stored(found.where(~wanted).select(F.col("row_key").alias("__key")).distinct(), "rejected")
    return docs.join(small_side(rejected), row_key(docs, text_col, declared, suffix, host)
                     == F.col("__key"), "left_anti")


def page_evidence(url: Column, html: Column) -> dict[str, Column]:
    """What a web page says of its language: markup, address suffix and host."""
    host = F.nullif(F.lower(F.regexp_extract(url, r"^[^:]+://([^/?#:]+)", 1)), F.lit(""))
    return {
        "declared": F.nullif(F.lower(F.regexp_extract(
            html, r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1)), F.lit("")),
        "suffix": F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit("")),
        "host": host,
    }
