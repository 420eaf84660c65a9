"""Dataset manifest, conversation prefixes and quality rules against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import merkle, prefixes, rules


@pytest.fixture()
def run_dir(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _plain_root(digests):
    while len(digests) > 1:
        digests = [_hash(*digests[k : k + 2]) for k in range(0, len(digests), 2)]
    return digests[0]


def _last(value):
    return (value is not None, value if value is not None else 0)


@pytest.mark.parametrize("band", [1, 2, 10])
def test_manifest_matches_plain_trees(spark, run_dir, monkeypatch, band):
    """Groups of 1 to 70 rows, null groups and ids, repeated ids, repeated rows, an accent, a clashing extra column."""
    monkeypatch.setattr(merkle, "BAND", band)
    rows = [(k, f"text {k}", lang, 1) for lang, size in (("de", 70), ("é", 5), ("en", 1), (None, 9), ("", 2)) for k in range(size)]
    rows += [(3, "text 3", "de", 1), (3, "other", "de", 1), (None, "no id", "de", 1), (8, None, "é", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, tree int")
    found = merkle.manifest(docs, run_dir, merkle.row_digest(F.col("doc_id"), F.col("text")), keep={"changed": merkle.row_digest(F.col("doc_id"), F.lit("changed"))})
    found = found.withColumns({"folded": merkle.fold(F.col("leaf"), F.col("proof")), "wrong": merkle.fold(F.col("changed"), F.col("proof"))}).collect()

    groups = defaultdict(list)
    for doc_id, text, lang, _ in rows:
        groups[lang].append((_last(doc_id), _leaf(doc_id, text)))
    subroots = {lang: _plain_root([leaf for _, leaf in sorted(group)]) for lang, group in groups.items()}
    root = _plain_root([subroots[lang] for lang in sorted(subroots, key=lambda g: (g is not None, (g or "").encode()))])
    assert Counter((r.doc_id, r.lang, r.leaf, r.subroot) for r in found) == Counter((i, g, _leaf(i, t), subroots[g]) for i, t, g, _ in rows)
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert all(r.wrong != root for r in found)


def test_manifest_of_one_row_and_of_none(spark, run_dir):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    only = merkle.manifest(docs, f"{run_dir}/one", merkle.row_digest(F.col("text"))).first()
    assert only.leaf == only.subroot == only.root == _leaf("a") and only.proof == []
    assert merkle.manifest(docs.limit(0), f"{run_dir}/none", merkle.row_digest(F.col("text"))).count() == 0


def _plain_trie(paths):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            members[paths[conv_id][:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return Counter(
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node], _hash(",".join(str(c) for c in m if len(paths[c]) == len(node))))
        for node, m in members.items()
    )


def test_prefix_trie_matches_plain_tree(spark, run_dir):
    """Invented turns: shared openings, copies, prefixes of others, a long conversation, turnless ones, null roles and texts."""
    rng = random.Random(5)
    paths = {c: tuple((rng.choice(["user", "assistant"]), rng.choice(["hi", "hé", "ok then", ""])) for _ in range(rng.randint(1, 6))) for c in range(-20, 150)}
    paths |= {200: paths[3], 201: paths[3], 202: paths[3] + (("user", "more"),), 203: (("", ""),), 204: (), 205: (("user", "hi"),) * 300}
    rows = [(c, k or None, role or None, text or None, 0) for c, path in paths.items() for k, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    schema = "conv_id long, turn int, role string, text string, depth int"
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's turn", 0)], schema)
    everyone = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = prefixes.prefix_trie(turns, run_dir, everyone).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(map(tuple, found)) == _plain_trie(paths)
    assert prefixes.prefix_trie(turns.limit(0), f"{run_dir}-none").count() == 0


def test_repeated_and_unordered_turns_have_a_fixed_place(spark, run_dir):
    rows = [(1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "a")]
    found = prefixes.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), run_dir)
    assert sorted((r.depth, r.n_convs) for r in found.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_every_key_has_a_slot_of_its_own():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = prefixes.SlotTable(keys[:4000])
    assert sorted(table.find(keys[:4000])) == list(range(4000))
    assert (table.find(keys[4000:]) == -1).all()


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain_counts(text):
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = ["", " \n\t", "a", "a a a", "a a a a", "a b c a b c", "x y z  q\x1c w", "# * é | Ä\n# * é | Ä\n \n \n#", "A a A a A a A"]
    texts += [" ".join(rng.choices(["a", "b", "é", "#", "c\nd", "\n", "\r\n"], k=rng.randint(1, 90))) for _ in range(200)]
    texts.append(" ".join(f"w{k % 70_000}" for k in range(140_001)))
    docs = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "doc_id long, text string").withColumn("id", F.lit("x")).withColumn("n_words", F.lit("x"))
    found = {r.doc_id: tuple(r)[1:6] for r in rules.text_counts(docs).collect()}
    assert found == {k: _plain_counts(t) for k, t in [*enumerate(texts), (len(texts), "")]}


def test_trees_keep_to_their_monotonic_columns():
    """The labels rise with the first column, which may only lower the score, and fall with the second, which is free."""
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    y = ((x[:, 0] - x[:, 1] + 0.4 * np.sin(9 * x[:, 0]) + 0.2 * rng.random(3000)) > 0.1).astype(float)
    grid = np.repeat(rng.random((200, 1, 3)), 50, axis=1)
    grid[:, :, 0] = np.linspace(0, 1, 50)
    for sign in (-1, 1):
        model = rules.BoostedTrees.fit(x, y, np.array([sign, 0, 0]))
        steps = np.diff(model.margin(grid.reshape(-1, 3)).reshape(200, 50), axis=1)
        assert (sign * steps >= -1e-9).all()
    assert ((model.score(x) >= 0.5) == y).mean() > 0.9


def test_rules_learn_from_labels(spark, data_root, run_dir):
    """Trees that never saw one fifth of the labels judge that fifth right."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    judged = rules.apply_rules(docs, labels.where(~held_out), run_dir).join(labels.where(held_out), "doc_id")
    right, rows = judged.agg(F.sum(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert rows > 50 and right / rows > 0.95
    assert judged.where("kept and base_failed").count() == 0


def test_rules_without_labels_or_rows(spark, run_dir):
    docs = spark.createDataFrame([(1, "word " * 49), (2, " ".join(map(str, range(50)))), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert [(r.base_failed, r.kept) for r in rules.apply_rules(docs, labels, run_dir).orderBy("n_words").collect()] == [(True, False), (True, False), (False, True)]
    assert rules.apply_rules(docs.limit(0), labels, f"{run_dir}-none").count() == 0
