"""Deduplication, repeated passages, mixing, quality, tokens and licences against plain Python on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import uuid
from pathlib import Path

import numpy as np
import pytest

from strata.llm import exact_dedup, licenses, minhash, mixing, pieces, quality, repeats
from strata.llm.graph import connected_components
from strata.llm.textbytes import shingle_set

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, kept string"


@pytest.fixture()
def run_dir(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def _docs(spark, texts):
    """Documents with ids from 0 up and extra columns whose names the operators use too."""
    return spark.createDataFrame([(k, t, f"s{k % 3}", "x", None) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random word sequences with exact copies, edited copies, one long text, and odd rows."""
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(60)]
    edited = []
    for text in base[:12] * 4:
        parts = text.split(" ")
        for _ in range(rng.randint(0, max(1, len(parts) // 12))):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        edited.append(" ".join(parts))
    odd = [None, "", " ", "\t\n", "one", "ONE", "a b", "A  b", "é 😀 é", " ".join(words * 20), "x" * 3000]
    return base + edited + odd + base[:5]


def test_components_of_paths_stars_and_self_links(spark, run_dir):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 120)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long"), run_dir).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 120)}


def test_near_duplicates_match_all_pairs(spark, run_dir, texts):
    rows = {r["doc_id"]: r for r in minhash.near_duplicates(_docs(spark, texts), run_dir, words=2).collect()}
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(lower))
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert [rows[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert [rows[k]["component_id"] for k in range(len(texts))] == root
    assert all(rows[k]["kept"] == (root[k] == k) for k in rows)


def test_near_duplicates_of_nothing(spark, run_dir):
    assert minhash.near_duplicates(_docs(spark, []), run_dir).count() == 0


def test_texts_are_shuffled_once_for_all_joins_on_their_id(spark, run_dir, monkeypatch):
    """Candidate pairs go to the stored texts, not the texts to the pairs; no table name is left behind."""
    joined, links = [], minhash._links
    monkeypatch.setattr(minhash, "_links", lambda pairs, texts, *rest: joined.append(texts) or links(pairs, texts, *rest))
    before = {t.name for t in spark.catalog.listTables()}
    minhash.near_duplicates(_docs(spark, ["a b c d", "a b c d e", "a b c d e f", "x y z"] * 3), run_dir, words=2)
    assert len(joined) == minhash.TURNS
    for texts in joined:
        pairs = spark.range(9).withColumnRenamed("id", "a")
        plan = pairs.hint("merge").join(texts, pairs["a"] == texts["id"])._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
    assert {t.name for t in spark.catalog.listTables()} == before


def test_exact_copies_and_a_second_batch(spark, run_dir, texts):
    index = exact_dedup.DigestIndex(spark, run_dir, f"digests_{uuid.uuid4().hex}")
    rows = exact_dedup.exact_duplicates(_docs(spark, texts), index).collect()
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest(), []).append(k)
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[r["text_sha256"]]
        assert r["doc_id"] in group and (r["keep_id"], r["group_size"], r["kept"]) == (group[0], len(group), r["doc_id"] == group[0])
    later = spark.createDataFrame([(900, texts[3]), (901, "new text"), (None, "only here")], "doc_id long, text string")
    kept = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.exact_duplicates(later, index).collect()}
    assert kept == {900: (3, False), 901: (901, True), None: (None, True)}
    assert index.read().count() == len(groups) + 1


@pytest.mark.parametrize("length", [20, 100])
def test_repeated_bytes_match_a_scan_of_all_strings(spark, run_dir, texts, length):
    # Made-up rows: one text is longer than what a task looks at in one go, and passages of it come again elsewhere.
    rng = random.Random(length)
    long = " ".join(f"{rng.randrange(10**6)}" for _ in range(45_000))
    shared = [long, "start " + long[262_000:262_400] + " end", long[:99], long[5:105], "ab" * 300, "x" * 99 + "ab" * 60]
    texts = [*texts, *shared]
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(_docs(spark, texts), run_dir, length=length).collect()}
    seen = set()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            if string in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(string)
        left = bytes(b for b, g in zip(data, gone) if not g)
        got = rows[k]
        assert (got["n_bytes"], got["n_removed"], got["n_spans"]) == (len(data), sum(gone), len(re.findall(rb"\x01+", bytes(gone))))
        assert bytes(got["kept"]) == left and got["kept_sha256"] == hashlib.sha256(left).hexdigest()


def test_repeated_bytes_of_nothing(spark, run_dir):
    assert repeats.remove_repeats(_docs(spark, []), run_dir).count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 0)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # Weights by name: a 5, b 2, c 1, null 5. Source a stops at 30, c at 0, and the rest is shared 2 to 5.
    assert targets == pytest.approx({"a": 30.0, "c": 0.0, "b": 1480 * 2 / 7, None: 1480 * 5 / 7})


def test_mix_meets_targets_and_agrees_on_reruns(spark, scratch):
    rng = random.Random(3)
    docs = _docs(spark, [" ".join("w" for _ in range(int(rng.paretovariate(1) * 5))) for _ in range(900)] + [None, ""])
    runs = [{r["doc_id"]: r for r in mixing.mix_sources(d, f"{scratch}/{k}").collect()} for k, d in enumerate((docs, docs.repartition(7)))]
    assert runs[0] == runs[1] and len(runs[0]) == 902
    for source in range(3):
        rows = [r for k, r in runs[0].items() if k % 3 == source]
        assert sum(r["size"] for r in rows) == rows[0]["source_size"]
        assert sum(r["taken"] for r in rows) == pytest.approx(rows[0]["target"], rel=0.02)
        assert all(r["taken"] == r["copies"] * r["size"] <= 3 * r["size"] for r in rows)


def test_quality_on_rows_that_were_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality.train(docs, labels)
    scored = docs.join(labels, "doc_id").where(quality.is_held_out(docs["doc_id"])).select("quality", quality.score(model, docs["text"]).alias("score")).collect()
    right = [(r["score"] >= 0.3) == (r["quality"] == 1) for r in scored]
    assert len(right) > 50 and np.mean(right) >= 0.95


def test_quality_without_labels_rejects_nothing(spark):
    docs = _docs(spark, ["some text", None, ""])
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality.score(model, docs["text"])).collect()] == [1.0, 1.0, 1.0]


def test_pieces_come_back_as_text_and_do_not_change(spark, texts):
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    more = texts + ["▁a ▁", "  two  spaces ", "\x00 zero"]
    docs = _docs(spark, more)
    coded = {r["doc_id"]: r for r in pieces.encode(docs, vocabulary).collect()}
    again = {r["doc_id"]: r for r in pieces.encode(docs.repartition(5), vocabulary).collect()}
    assert coded == again and all(r["lossless"] and r["n_pieces"] == len(r["pieces"]) for r in coded.values())
    decoded = {r["doc_id"]: r["text"] for r in pieces.decode(pieces.encode(docs, vocabulary), vocabulary).collect()}
    assert [decoded[k] for k in range(len(more))] == [t or "" for t in more]
    other = {r["doc_id"]: r for r in pieces.encode(docs, vocabulary, seed=1).collect()}
    assert coded != other


def test_long_words_and_runs_of_spaces_are_spelled_whole(spark):
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = {piece.decode(errors="replace") for piece, weight in zip(vocabulary.spelled, vocabulary.weights) if weight}
    signs = [c for c in "中国人大学生日本的一是不了在有我" if c in known]
    assert signs
    lines = ["".join(signs) * 400, "if x:\n" + "        y = 1\n" * 200, "a" * 5000]
    coded = {r["doc_id"]: r for r in pieces.encode(_docs(spark, lines), vocabulary).collect()}
    assert all(r["lossless"] for r in coded.values())
    assert not set(coded[0]["pieces"]) & set(vocabulary.byte_ids)
    assert any(len(vocabulary.spelled[k]) > 1 and not vocabulary.spelled[k].strip(b" ") for k in coded[1]["pieces"])


def test_licences_by_line_paragraph_and_text(spark):
    mit = licenses.TEMPLATES["MIT"][2]
    wrapped = "\n".join(" # " + mit[k : k + 70] for k in range(0, len(mit), 70)).replace("# ", "# ", 1)
    docs = _docs(spark, ["word\nReleased under the MIT license\nword", "Licensed under CC BY 4.0", mit.replace(". ", ".\n"), None, "", "licensed", wrapped])
    found = {(r["doc_id"], r["license"]) for r in licenses.license_passages(docs).collect()}
    assert {(0, "MIT"), (1, "CC-BY-4.0"), (2, "MIT")} <= found and {k for k, _ in found} <= {0, 1, 2, 6}


@pytest.mark.parametrize("name", sorted(path.stem for path in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")))
def test_complete_licences_in_any_layout(name):
    body = (Path(licenses.__file__).parent / "license_texts" / f"{name}.txt").read_text()
    commented = "\n".join(f" * {line}" for line in body.split("\n"))
    text = f"Some words of a file before it. {commented}\nint main() and so on"
    (start, end, found, value), = licenses.TemplateIndex(licenses.TEMPLATES, licenses.DICE).find(text)
    assert found == name and value > 0.98 and end - start > 0.9 * len(commented)


@pytest.mark.parametrize(("text", "name"), [
    ("This project is licensed under the MIT License.", "MIT"),
    ("As the authors say in their letter, all of it is released under the MIT license, and nobody has to ask first.", "MIT"),
    ("/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n *\n * This program is distributed in the hope that it will be useful,\n * but WITHOUT ANY WARRANTY.\n */", "GPL-3.0"),
    ("Code is available under the Apache License, Version 2.0, unless noted", "Apache-2.0"),
    ("Code is available under the Apache License, Version 1.1, unless noted", None),
    ("Distributed under the GNU Lesser General Public License v2.1 or later", "LGPL-2.1"),
    ("This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n#\n# License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.", "GPL-2.0"),
    ("SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
    ("SPDX-License-Identifier: BSL-1.0", None),
    ("Taxis are licensed under the law of the town", None),
    ("They hold a driving license under the law of the land", None),
])
def test_notices_within_other_words(text, name):
    assert [x[2] for x in licenses.TemplateIndex(licenses.TEMPLATES, licenses.DICE).find(text)] == ([name] if name else [])


def test_complete_licences_and_usual_wordings(spark):
    texts = {path.stem: path.read_text() for path in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    docs = _docs(spark, [*texts.values(), "This project is licensed under the MIT License."])
    found = {(r["doc_id"], r["license"]) for r in licenses.license_passages(docs).collect()}
    assert {*enumerate(texts), (len(texts), "MIT")} <= found


def test_shorter_texts_are_one_shingle():
    words = np.arange(1, 4, dtype=np.uint64)
    assert len(shingle_set(words, 5)) == 1 and len(shingle_set(words, 2)) == 2 and not len(shingle_set(words[:0], 2))
