"""Page text, archives and vector groups on small rows built here."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from strata.llm import vectors, warc, webtext

PAGE = (
    "<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body class='has-sidebar'><header>Top</header>"
    "<nav><ul><li>Menu</li></ul></nav>%s<article><h1>Head &amp; line</h1><p>One <b>bold</b><br>two&nbsp;x<p>Three"
    "<div class='share'>Share</div><script>var x = '</p>';</script><form><p>Mail</p></form></article>"
    "<section id='comments'><article><p>First!</p></article></section><footer>End</footer></body></html>"
)


def test_article_text_without_its_surroundings():
    assert webtext.main_text(PAGE % "") == "Head & line\n\nOne bold two x\n\nThree"
    assert webtext.main_text("") == "" and webtext.main_text("plain <i>text</i>") == "plain text"


def test_names_of_surroundings_do_not_remove_the_article():
    article = "<article><header class='entry-header'><h1>Head</h1></header><p>Text</p><div class='share'>Share</div></article>"
    comments = "<div class='comments'><article class='comment'><p>First!</p></article></div>"
    for around in ("%s%s", "<div class='content has-sidebar'><div class='sidebar'>Side</div>%s%s</div>", "<div class='page no-banner'><div id='main-menu-open'>%s</div>%s</div>"):
        assert webtext.main_text(around % (article, comments)) == "Head\n\nText"
    assert webtext.main_text("<div class='with-menu'><article><p>Text</p></article><div class='replies'><article><p>Me too</p></article></div></div>") == "Text"
    assert webtext.main_text("<div class='related-layout related'><h1>Head</h1><p>Text</p></div><div class='ad'>Buy</div>") == "Head\n\nText"


def test_subtrees_that_a_host_repeats_are_removed(spark):
    rows = [(k, f"http://a.example/{k}", f"<body><div>Call us today</div><div><h1>T{k}</h1><p>Text {k}</p></div></body>") for k in range(12)]
    rows += [(50, "http://b.example/", "<body><div>Call us today</div></body>"), (51, None, None), (52, "x", "")]
    texts = {r["page_id"]: (r["text"], r["n_chars"]) for r in webtext.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[k][0] == f"T{k}\n\nText {k}" for k in range(12))
    assert texts[50] == ("Call us today", 13) and texts[51] == texts[52] == ("", 0)


def test_boxes_on_a_small_part_of_a_large_host_are_removed(spark):
    rows = [(k, f"http://a.example/{k}", f"<body><h1>T{k}</h1><p>Text</p>{'<div>Call us</div>' if k < 8 else ''}</body>") for k in range(200)]
    texts = webtext.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in texts} == {k: f"T{k}\n\nText" for k in range(200)}


def test_copies_of_an_article_keep_its_lists(spark):
    rows = [(k, f"http://a.example/{k}", "<article><h1>Head</h1><p>Text</p><ul><li>One</li><li>Two</li></ul></article>") for k in range(9)]
    texts = webtext.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).select("text").distinct().collect()
    assert [r["text"] for r in texts] == ["Head\n\nText\n\nOne\n\nTwo"]


def test_archives_ignore_records_inside_payloads(spark, scratch):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = ["plain", f"x {inner} y", inner, None, "", "WARC/1.1\r\n", "plain", "é" * 5000, inner, "WARC/1.1\r\nContent-Length: 999999\r\n\r\n"]
    pages = spark.createDataFrame([(k, f"http://h/{k}\n", b) for k, b in enumerate(bodies)], "page_id long, url string, html string").coalesce(2)
    warc.write_warc(pages, f"{scratch}/archives")
    rows = {r["record_id"]: r for r in warc.read_warc(spark, f"{scratch}/archives", f"{scratch}/run").collect()}
    assert sorted(rows) == list(range(len(bodies)))
    for k, body in enumerate(bodies):
        data = (body or "").encode()
        first = next(j for j, other in enumerate(bodies) if (other or "") == (body or ""))
        want = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), True, "response" if first == k else "revisit", None if first == k else first)
        assert tuple(rows[k][c] for c in ("payload_bytes", "payload_digest", "sound", "record_type", "refers_to")) == want


def test_archives_keep_pages_without_an_id(spark, scratch):
    pages = spark.createDataFrame([(None, None, "same"), (None, "u", "same"), (4, "u", "same"), (2, "u", "same"), (None, "u", "alone"), (None, "u", "alone")], "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch}/archives")
    rows = warc.read_warc(spark, f"{scratch}/archives", f"{scratch}/run").collect()
    assert all(r.sound for r in rows)
    found = sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows), key=str)
    assert found == sorted([(None, "response", None, 4)] * 2 + [(None, "response", None, 5)] * 2 + [(2, "response", None, 4), (4, "revisit", 2, 4)], key=str)


def test_vector_groups_match_all_pairs(spark, scratch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 32))
    near = np.repeat(centres[:8], 12, axis=0) + rng.normal(scale=0.08, size=(96, 32))
    values = np.vstack([centres, near, near[:6]])
    labels = [k % 2 for k in range(len(values))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] * 32, [1.0] * 8]
    rows = [(k, v.tolist(), labels[k]) for k, v in enumerate(values)] + [(500 + k, v, 0) for k, v in enumerate(odd)] + [(600, values[0].tolist(), None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vectors.near_vectors(frame, f"{scratch}/run").collect()}
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    counts = np.array([got[k]["n_links"] for k in range(len(values))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.97 * linked.sum()
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k and got[k]["kept"] for k in (*range(500, 507), 600))
    for k in range(len(values)):
        assert got[k]["component_id"] <= k and got[k]["kept"] == (got[k]["component_id"] == k)


@pytest.mark.parametrize(("dimensions", "rows"), [(64, 60_000), (64, 10_000_000), (16, 20_000)])
def test_tables_bring_close_pairs_together_however_many_rows(dimensions, rows):
    rng = np.random.default_rng(11)
    one, aside = rng.normal(size=(2, 5000, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = 0.93 * one + (1 - 0.93**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    tables = vectors.choose_tables(one[:2000], rows, 0.93)
    assert all(2 ** table.shape[1] >= min(rows, 2**dimensions) / 4 for table in tables)
    met = np.any([((one @ table >= 0) == (other @ table >= 0)).all(axis=1) for table in tables], axis=0)
    assert met.mean() >= 0.97


def test_no_vectors(spark, scratch):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(frame, f"{scratch}/run").count() == 0
