"""Line, benchmark and address operators against plain Python on small made-up rows."""

import random
import re

from changelake.llm.decontaminate import contained_items, drop_contaminated
from changelake.llm.line_dedup import drop_boilerplate
from changelake.llm.url_rules import judge_pages, page_links


def test_lines_on_many_pages_of_a_host_go(spark):
    rows = [(n, f"Menu\n\nstory {n}\n Menu\t", "big") for n in range(30)]
    rows += [(n, "Menu\nstory", "small") for n in range(30, 35)]
    rows += [(40, "Menu", None), (41, None, "big"), (42, "", "big"), (43, "Menu", "big"), (43, "Menu", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS n_pages", "2 AS host")
    found = drop_boilerplate(docs)
    assert found.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in found.collect()]
    expected = [(d, t if s != "big" or t is None else
                 "\n".join(x for x in t.split("\n") if x.strip() != "Menu")) for d, t, s in rows]
    assert sorted(texts, key=str) == sorted(expected, key=str)
    gone = {r.doc_id: (r.n_lines, r.n_dropped) for r in drop_boilerplate(docs, counts=True).collect()}
    assert (gone[0], gone[30], gone[41], gone[43]) == ((4, 2), (2, 0), (0, 0), (1, 1))
    assert drop_boilerplate(docs.where("false")).collect() == []


def test_copies_do_not_make_their_own_text_boilerplate(spark):
    # Stories made up for the test: a third of the pages are exact copies, a third near copies.
    rng = random.Random(5)
    words = [f"w{n}" for n in range(2000)]
    story = lambda: [" ".join(rng.choices(words, k=25)) for _ in range(6)]
    copied, altered = story(), story()
    rows = [(n, "\n".join(["Home | News", *story()])) for n in range(100)]
    rows += [(n, "\n".join(["Home | News", *copied])) for n in range(100, 200)]
    for n in range(200, 300):
        lines = [line.split() for line in altered]
        lines[rng.randrange(6)][rng.randrange(25)] = f"other{n}"
        rows.append((n, "\n".join(["Home | News", *map(" ".join, lines)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'site' AS source")
    found = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert found == {n: text.removeprefix("Home | News\n") for n, text in rows}


def test_the_ratio_decides_on_small_hosts(spark):
    rows = [(n, f"Menu\nstory {n} of nine", "nine") for n in range(9)]
    rows += [(n, f"Menu\nstory {n} of two", "two") for n in range(10, 12)]
    rows += [(n, ("Rare\n" if n < 24 else "") + f"story {n} of fifty", "fifty") for n in range(20, 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert found == {n: text.removeprefix("Menu\n") if host == "nine" else text for n, text, host in rows}


def test_items_are_found_wherever_their_shingles_are(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(300)]
    items = [(n, " ".join(rng.choices(vocabulary, k=k))) for n, k in enumerate([3, 5, 9, 20, 40, 41, 90])]
    items += [(90, None), (91, " ,. "), (0, items[0][1])]
    docs = [(n, None) for n in range(2)] + [(2, ""), (None, items[3][1])]
    for n in range(3, 120):
        words = rng.choices(vocabulary, k=rng.choice([0, 5, 300]))
        item = rng.choice(items[:7])[1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            item[rng.randrange(len(item))] = "other"
        at = rng.randrange(len(words) + 1)
        docs.append((n, ", ".join(words[:at] + [w.upper() for w in item] + words[at:])))

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        size = min(5, len(words))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()

    expected = {(d, i, len(s), len(s & shingles(t))) for d, t in docs for i, x in items
                if (s := shingles(x)) and 100 * len(s & shingles(t)) >= 80 * len(s)}
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS size", "2 AS item_id")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contained_items(frame, benchmark).select("doc_id", "item_id", "n_shingles", "n_shared")
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 20
    kept = drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns
    leaked = {d for d, *_ in expected}
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(
        (d for d, _ in docs if d not in leaked), key=str)
    assert drop_contaminated(frame, benchmark.where("false")).count() == len(docs)
    assert contained_items(frame.where("false"), benchmark).collect() == []


def test_every_form_of_link_is_resolved(spark):
    page = "https://site.org/a/b/page.html?old=1#top"
    forms = {"HTTPS://Other.org/x": "HTTPS://Other.org/x", "//cdn.org/x": "https://cdn.org/x",
             "/x/y": "https://site.org/x/y", "other.html": "https://site.org/a/b/other.html",
             "./other.html": "https://site.org/a/b/other.html", "../x": "https://site.org/a/x",
             "../../../x/": "https://site.org/x/", "..": "https://site.org/a/",
             "?id=1&amp;p=../2": "https://site.org/a/b/page.html?id=1&p=../2",
             "#part": "https://site.org/a/b/page.html?old=1#part", "mailto:me": None}
    rows = [(f"{page}{n}", tag.format(link)) for n, link in enumerate(forms)
            for tag in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">')]
    found = page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    expected = [(f"{page}{n}", to) for n, to in enumerate(forms.values()) if to for _ in range(2)]
    assert sorted(map(tuple, found)) == sorted(expected)
    pages = spark.createDataFrame([(1, "http://site.org", '<link rel=canonical href="//b.net/x">'),
                                   (2, "http://b.net/x", None)], "page_id long, url string, html string")
    assert {r.verdict for r in judge_pages(pages, [("block", "b.net", "/")]).collect()} == {"block"}


def test_verdicts_follow_redirects_and_canonical_links(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
    link = '<head><LINK href="{}" rel=canonical></head>'
    rows = [(1, "http://A.Example.NET/en/1?x#y", None), (2, "https://b.net", ""), (3, "https://b.net/", ""),
            (4, "http://copy.org/1", link.format("http://b.net/")),
            (5, "http://copy.org/1?utm_source=q", "<p>"),
            (6, "http://mirror.org/2", '<meta http-equiv="refresh" content="0; url=http://copy.org/1">'),
            (7, "http://good.org/3", '<link rel="canonical" href="http://example.net/en/1">'),
            (8, None, None), (9, "no address", link.format("http://b.net/")), (10, "x://", None),
            (11, "http://example.com/de/1", None), (12, "http://badexample.com/de/1", None),
            (12, "http://badexample.com/de/1", None), (13, "http://moved.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host")
    moved = spark.createDataFrame([("http://moved.org", "http://mirror.org/2")], "source string, target string")
    found = {r.page_id: tuple(r)[1:] for r in judge_pages(pages, rules, moved).collect()}
    assert found == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("b.net", "", None, "block"), 3: ("b.net", "/", "net/", "block"),
        4: ("copy.org", "/1", None, "block"), 5: ("copy.org", "/1", None, "block"),
        6: ("mirror.org", "/2", None, "block"), 7: ("good.org", "/3", None, "allow"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("", "", None, "allow"),
        11: ("example.com", "/de/1", "example.com/de/", "block"),
        12: ("badexample.com", "/de/1", None, "allow"), 13: ("moved.org", "/", None, "block")}
    assert judge_pages(pages.where("false"), rules).collect() == []


def test_a_menu_is_dropped_from_pages_that_hold_little_else(spark):
    menu = [f"menu entry number {n} of this site" for n in range(12)]
    pages = [("site", "\n".join([*menu, f"own{n} words{n}"])) for n in range(200)]
    story = [f"line {n} of a long story that somebody wrote" for n in range(12)]
    pages += [("news", "\n".join([*story, f"edition {n}"])) for n in range(80)]
    pages += [("news", "\n".join(f"{n} other {m} text {n * m}" for m in range(12))) for n in range(100)]
    rows = drop_boilerplate(spark.createDataFrame(pages, "source string, text string")).collect()
    assert sorted(r.text for r in rows if r.source == "site") == sorted(f"own{n} words{n}" for n in range(200))
    assert sorted(r.text for r in rows if r.source == "news") == sorted(t for s, t in pages if s == "news")
