"""Personal data: the patterns against plain regular expressions, and linked identifiers.

All addresses, numbers and cards here are made up for the test.
"""

import random
import re
import time

from changelake.llm.personal_data import (
    find_personal_data, fit_links, passes_luhn, pattern_spans, personal_spans, read_document)

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def by_plain_patterns(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == 3 and 9 <= len(digits) <= 15):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_patterns_equal_plain_ones():
    rng = random.Random(9)
    parts = ["a@b.c", "@", ".", "-", " ", "é", "1", "25", "4111111111111111", "+1 (017) 555-7713", "+", "x",
             "256", "10.0.0.1", "(", "5500 0000 0000 0004", "a.b", "007"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pattern_spans(text) == by_plain_patterns(text), text
    for text in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "+1 " * 50_000):
        pattern_spans(text)


def test_repeated_identifiers_are_linked(spark):
    rng = random.Random(3)
    number = lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(n, f"call {number()} or write to x{n}@mail.example.com, order {rng.randrange(10**5, 10**6)} "
                "of 2024-01-05, lot 77-1234-5") for n in range(200)]
    rows += [(300, "call +1 (212) 555-0199; later 212-555-0199 again, total 12345 of 2024-01-05"),
             (301, "only 12345 and 2024-01-05"), (302, None), (303, ""), (None, rows[0][1]), (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans")
    model = fit_links(docs)
    found = {r.doc_id: r for r in find_personal_data(docs, model).collect()}
    text = rows[200][1]
    at = text.index("212-")
    assert found[300].spans == f"phone:5:22,id:{at}:{at + 12}" and found[300].base_spans == "phone:5:22"
    assert [found[n].spans for n in (301, 302, 303)] == ["", "", ""]
    assert (found[0].n_email, found[0].n_phone, found[None].n_phone) == (1, 1, 1)
    assert "id:" not in found[0].spans
    empty = docs.where("false")
    assert find_personal_data(empty, fit_links(empty)).collect() == []
    assert personal_spans("", model) == ([], [])


def test_identifiers_are_found_where_no_pattern_fits(spark):
    rng = random.Random(4)
    rows = [(n, f"call +1{rng.randrange(10**9, 10**10)}, order {rng.randrange(10**5, 10**6)}") for n in range(200)]
    rows += [(300, "call 12125550199, again 12125550199"), (301, "order 123456, again 123456")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.base_spans, r.spans) for r in find_personal_data(docs, fit_links(docs)).collect()}
    assert found[300] == ("", "id:5:16,id:24:35") and found[301] == ("", "")


def test_a_long_text_without_spaces_takes_seconds():
    started = time.monotonic()
    doc = read_document("中" * 1_000_000 + " a1b2c3 " + "x" * 1_000_000 + "7", [])
    assert len(doc.spans) == 2 and time.monotonic() - started < 20
