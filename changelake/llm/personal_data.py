"""Personal data in texts: exact patterns, and identifiers that a skip-chain CRF links to them.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A conditional
random field then decides on the other tokens that may identify somebody, such as a number
repeated without its prefix.  Tokens are scored by their shape.  Neighbours share a potential,
and so do distant tokens that are equal or similar; loopy belief propagation makes them agree
throughout a document.  What it finds has the kind ``id``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import text_sample

KINDS = ("email", "ip", "card", "phone", "id")
ROUNDS = 20
#: Characters by which tokens are similar, from the end of their letters and digits.
TAIL = 7

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits before a match would have been part of it, so the start can be fixed.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Starts where a token does and never goes back, so long tokens without a digit cost no more.
_TOKEN = re.compile(r"(?<![^\s\"'<>|,;])[^\s\"'<>|,;0-9@]*+[0-9@][^\s\"'<>|,;]*")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` by start and then kind; positions count code points."""
    found: list[Span] = []
    last = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((start, last, 0))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*match.span(), 2))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _features(token: str) -> list[float]:
    digits = sum("0" <= c <= "9" for c in token)
    letters = sum(map(str.isalpha, token))
    return [1.0, digits < 4, 4 <= digits < 9, 9 <= digits < 12, 12 <= digits < 20, digits >= 20,
            letters > 0, letters > digits, "@" in token, token.count(".") > 1, "-" in token]


@dataclass(frozen=True)
class Document:
    """Candidate tokens of a text, what patterns say of them, and the pairs that share a
    potential."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    known: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def read_document(text: str, patterns: list[Span]) -> Document:
    spans, tails, links = [], {}, set()
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        while end > start and not text[end - 1].isalnum():
            end -= 1
        plain = "".join(filter(str.isalnum, text[start:end])).lower()
        if len(plain) < 5:
            continue
        for key in {plain, plain[-TAIL:]}:
            first, previous = tails.get(key, (None, None))
            links |= {(p, len(spans)) for p in (first, previous) if p not in (None, len(spans))}
            tails[key] = (len(spans) if first is None else first, len(spans))
        spans.append((start, end))
    starts = np.array([s for s, _ in spans] or [0])
    known = np.zeros(len(spans), bool)
    for start, end, _ in patterns:
        at = max(0, int(np.searchsorted(starts, start, side="right")) - 1)
        while at < len(spans) and spans[at][0] < end:
            known[at] |= spans[at][1] > start
            at += 1
    chain = [(i, i + 1) for i in range(len(spans) - 1) if spans[i + 1][0] - spans[i][1] <= 2]
    pairs = lambda p: np.array(sorted(p), np.int64).reshape(-1, 2)
    return Document(spans, np.array([_features(text[a:b]) for a, b in spans], float).reshape(len(spans), 11),
                    known, pairs(chain), pairs(links))


@dataclass(frozen=True)
class LinkModel:
    """Weights of token shapes, of neighbours that agree and of similar tokens that agree."""

    shape: np.ndarray
    chain: float
    skip: float

    def marginals(self, doc: Document) -> np.ndarray:
        """Probability that each token identifies somebody, by belief propagation."""
        own = np.where(doc.known, 12.0, doc.features @ self.shape)
        edges = np.concatenate((doc.chain, doc.skips))
        if not len(edges):
            return 1 / (1 + np.exp(-own))
        agree = np.repeat([self.chain, self.skip], [len(doc.chain), len(doc.skips)])
        source, target = np.concatenate((edges, edges[:, ::-1])).T
        agree, back = np.tile(agree, 2), np.roll(np.arange(2 * len(edges)), len(edges))
        sent = np.zeros(len(source))
        for _ in range(ROUNDS):
            belief = own + np.bincount(target, sent, len(own))
            other = belief[source] - sent[back]
            new = np.logaddexp(agree + other, 0) - np.logaddexp(other, agree)
            done = np.abs(new - sent).max() < 1e-3
            sent = (sent + new) / 2
            if done:
                break
        return 1 / (1 + np.exp(-np.clip(own + np.bincount(target, sent, len(own)), -50, 50)))


def fit_links(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000,
              sample_chars: int = 20_000) -> LinkModel:
    """Fit the field piece by piece on a sample of texts labelled by the patterns.

    The driver receives at most ``sample_rows`` different texts with a digit or ``@``, chosen by hash,
    and ``sample_chars`` characters of each.  The shape weights are a logistic regression; an
    agreement weight is the log odds with which linked tokens agree beyond chance.
    """
    rows = text_sample(docs.where(F.col(text_col).rlike("[0-9@]")).select(F.col(text_col).alias("text")),
                       sample_rows, sample_chars)
    read = [read_document(r.text, pattern_spans(r.text)) for r in rows]
    features = np.concatenate([d.features for d in read] or [np.zeros((0, 11))])
    known = np.concatenate([d.known for d in read] or [np.zeros(0, bool)])
    shape = np.zeros(11)
    for _ in range(400):
        error = known - 1 / (1 + np.exp(-features @ shape))
        shape += 2.0 * (features.T @ error / max(1, len(known)) - 0.001 * shape)
    share = (known.sum() + 1) / (len(known) + 2)
    chance = share ** 2 + (1 - share) ** 2

    def agreement(name: str) -> float:
        same = np.concatenate([d.known[getattr(d, name)[:, 0]] == d.known[getattr(d, name)[:, 1]]
                               for d in read] or [np.zeros(0, bool)])
        rate = (same.sum() + 20 * chance + 1) / (len(same) + 22)
        return float(np.clip(np.log(rate / (1 - rate)) - np.log(chance / (1 - chance)), 0, 4))

    return LinkModel(shape, agreement("chain"), max(1.0, agreement("skips")))


def personal_spans(text: str, model: LinkModel) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and all spans."""
    if not re.search("[0-9@]", text):
        return [], []
    base = pattern_spans(text)
    doc = read_document(text, base)
    linked = np.flatnonzero((model.marginals(doc) > 0.5) & ~doc.known) if len(doc.spans) else ()
    added = [(*doc.spans[i], KINDS.index("id")) for i in linked]
    return base, sorted(base + added, key=lambda s: (s[0], s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, model: LinkModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans)`` for every row.

    Counts and ``base_spans`` are those of the patterns; ``spans`` adds linked identifiers.
    Spans are written ``kind:start:end``, joined by commas; a null or empty text has none.
    Identifiers are looked for in every text, also where no pattern fits.  Repeated rows and
    rows without an id are searched like others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, every = [], [], []
            for text in batch.column(1):
                own, spans = personal_spans(text.as_py() or "", shared.value)
                counts.append([sum(s[2] == kind for s in own) for kind in range(4)])
                base.append(written(own))
                every.append(written(spans))
            numbers = np.array(counts, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers), pa.array(base, pa.string()),
                 pa.array(every, pa.string())],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_spans", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
              "base_spans string, spans string")
