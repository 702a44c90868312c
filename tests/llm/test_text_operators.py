"""Decontamination, toxicity, personal data, licences and page texts against plain-Python versions, with odd rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, toxicity
from ledgerline.llm.html_extraction import extract, main_text
from ledgerline.llm.license_scan import scan_licenses
from ledgerline.llm.personal_data import find_personal_data, span_list


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_shared_windows_match_brute_force(spark, block_bytes):
    rng = np.random.default_rng(2)
    draw = lambda n: " ".join(rng.choice(["Ab", "cd", "É", "fg-h", "x9"], n))
    items = [(i, draw(n)) for i, n in enumerate([3, 6, 9, 20])] + [(7, "  "), (8, None), (1, "cd cd")]
    texts = [draw(n) for n in (0, 1, 5, 80, 400)] + [None, "", items[3][1] + " end", "lone word"] + [items[2][1]] * 2
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.matches(F.col("text"), bench, window_words=5, block_bytes=block_bytes)
    for row in docs.select("text", found.alias("f"), decontamination.hit_words(found).alias("hits")).collect():
        words, hit, named = words_of(row.text), set(), set()
        for item, text in items:
            item_words = words_of(text)
            size = min(5, len(item_words))
            for a in range(len(item_words) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == item_words[a : a + size]:
                        hit |= set(range(b, b + size))
                        named.add(str(item))
        assert (row.f["n_words"], row.hits, row.f["items"]) == (len(words), len(hit), sorted(named))


def test_contamination_share_and_columns(spark):
    bench = spark.createDataFrame([("b", "one two three")], "item_id string, text string")
    rows = [(1, "one two three " + "x " * 57, 0), (2, "one two three " + "x " * 58, 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, hits int")
    kept = decontamination.remove_contaminated(docs, bench, share=0.05)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.orderBy("doc_id").collect()] == [2, 3]
    assert decontamination.remove_contaminated(docs, bench.limit(0)).count() == 3
    order = decontamination.suffix_array(np.array([2, 1, 2, 1, 0]))
    assert order.tolist() == [4, 3, 1, 2, 0]


def test_severity_orders_texts(spark):
    # Made-up labels: "bad" marks grade 1, "vile" grade 2, with some noise.
    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        grade = int(rng.choice(3))
        filler = " ".join(f"w{x}" for x in rng.choice(40, 12))
        rows.append((f"{filler} {['', 'bad', 'vile'][grade]} n{i}", grade if rng.random() > 0.03 else 0))
    train = spark.createDataFrame(rows + [("x", None), (None, 0)], "text string, grade int")
    model = toxicity.fit(train)
    assert set(model.weights) == {b"bad", b"vile"} and (np.diff(model.thresholds) > 0).all()
    docs = spark.createDataFrame([(1, "w1 fine"), (2, "so Bad"), (3, "VILE!"), (4, None), (5, "")], "doc_id int, text string")
    got = [r[0] for r in docs.orderBy("doc_id").select(toxicity.severity(F.col("text"), model)).collect()]
    assert got[0] < 0.3 < 0.7 < got[1] < 1.4 < got[2] and got[0] == got[3] == got[4]
    assert [r.doc_id for r in toxicity.remove_toxic(docs, model).orderBy("doc_id").collect()] == [1, 4, 5]
    assert toxicity.remove_toxic(docs, toxicity.fit(train.limit(0))).count() == 5


def test_personal_data_spans(spark):
    # Invented addresses and numbers; the card and the IBAN only satisfy their checksums.
    texts = {
        "é mail a.b@c.de and x@y": "email:7:15",
        "a@b.c_d@e.f": "email:0:5,email:5:11",
        "1.2.3.4.5 300.1.1.1 01.2.3.255": "ip:0:7,ip:20:30",
        "pay 4111 1111 1111 1111, not 4111111111111112": "card:4:23",
        "+1 (017) 555-7713 or +1 23": "phone:0:17",
        "GB82 WEST 1234 5698 7654 32 GB83WEST12345698765432": "iban:0:27",
        "AT61 1904 3002 3457 3201 BIC X, BE68 5390 0754 7034 12": "iban:0:24,iban:32:51",
        "call 555-123-4567": "local_phone:5:17",
        "part 555-123-4567": "",
        "": "",
        "1" * 200_000 + "a" * 200_000: "",
    }
    docs = spark.createDataFrame([(t, 1) for t in texts] + [(None, 2)], "text string, spans int")
    got = {r[0]: r[1] for r in find_personal_data(docs).select("doc.text", span_list(F.col("spans"))).collect()}
    assert got == {**texts, None: ""}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_licenses_come_from_the_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/x.py", "print()"),
        (3, "a/b/y.py", "# Licensed under the Apache License, Version 2.0."),
        (4, "a/b/c/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/b/c/d/e/z.txt", None),
        (6, "ab/q.txt", ""),
        (7, None, "no licence is named here"),
    ]
    got = {r.doc_id: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "a"), 3: ("Apache-2.0", None), 4: ("GPL-3.0", None), 5: ("GPL-3.0", "a/b/c/d"), 6: (None, None), 7: (None, None)}


def test_main_text(spark, tables):
    page = """<html><head><title>t</title><script>var x="</p>";</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies to make this long notice longer than it should be</div>
      <article><h1>Head &amp; line</h1><p>First<br>part with <b>bold</b> text</p><div class=ad>Buy</div><p>Short.</p></article>
      <div id="comments"><p>A reader comment that is much longer than the whole article and goes on and on and on</p></div><footer>(c)</footer>"""
    assert main_text(page) == "Head & line\nFirst part with bold text\nShort."
    for odd in (None, "", "<", "<!-- open", "<nav>menu</nav>", "<div>" * 5000):
        assert isinstance(main_text(odd), str)
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    for row in pages.select("html", extract(F.col("html")).alias("text")).collect():
        article = row.html[row.html.index("<article>") : row.html.index("</article>")]
        assert "".join(main_text(article).split()) == "".join(row.text.split()) != ""


def test_wrappers_named_after_page_parts_keep_the_article():
    words = "The article goes on with a long sentence about the matter at hand."
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="page has-sidebar"', "form", 'div id="nav-comments"'):
        tag = wrapper.split()[0]
        for inner in ("article", "main", "section"):
            page = f"<body><nav>Menu</nav><{wrapper}><{inner}><h1>Head</h1><p>{words}</p><p>{words}</p></{inner}><div class=sidebar>Other things</div></{tag}><footer>(c)</footer></body>"
            assert main_text(page) == f"Head\n{words}\n{words}"
    comments = f'<body><div><p>{words}</p></div><div id="comments"><article><p>{words * 3}</p></article></div></body>'
    assert words * 3 not in main_text(comments.replace("article", "div"))


def test_sections_with_shorter_paragraphs_belong_to_the_article():
    long, short = "A very long paragraph with many words in it. " * 40, "A short paragraph of the same text."
    sections = [["First", long.strip(), long.strip()], ["Second", short, short], ["Third", short]]
    body = "".join(f"<section><h2>{s[0]}</h2>{''.join(f'<p>{p}</p>' for p in s[1:])}</section>" for s in sections)
    assert main_text(f"<body><nav>Menu</nav><div>{body}</div><footer>(c)</footer></body>") == "\n".join(x for s in sections for x in s)


def test_omitted_end_tags_and_sections_named_like_page_parts():
    words = "The article goes on with a long sentence about the matter at hand."
    page = f"<body><article><p class=ad>Buy now<p>{words}<p>{words}<ul><li class=share>Share this<li>One<li>Two</ul><table><tr><td class=promo>Offer<td>Cell<tr><td>Next</table>"
    assert main_text(page) == f"{words}\n{words}\nOne\nTwo\nCell\nNext"
    page = f"<body><article><p>{words}</p><section id='social-history'><p>Past.</p></section><div class='related-work'>Others.</div><div class='share-buttons'>Share</div></article>"
    assert main_text(page) == f"{words}\nPast.\nOthers."
    page = f"<body><div class=ad><div>Buy</div> now</div><p class=notice>Note</div><div>{words}</div>"
    assert main_text(page) == words


def test_large_tables_take_time_in_proportion():
    """A page of 5 MB without closing tags; time that grew with its square would take an hour."""
    cells = 300_000
    for cell in ("<tr><td>some cell text", "<div>some cell text"):
        assert main_text("<table>" + cell * cells).count("\n") == cells - 1


def test_equal_short_items_are_looked_at_once(spark):
    """Answer-only benchmarks hold the same short text thousands of times."""
    items = spark.createDataFrame([(i, "yes") for i in range(3000)] + [(9000, "or no")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "yes or no " * 20_000), (2, "maybe")], "doc_id int, text string")
    found = docs.select("doc_id", decontamination.matches(F.col("text"), items).alias("m")).select("doc_id", "m.items", decontamination.hit_words(F.col("m")).alias("n")).collect()
    assert [(r.doc_id, len(r["items"]), r.n) for r in found] == [(1, 3001, 60_000), (2, 0, 0)]
