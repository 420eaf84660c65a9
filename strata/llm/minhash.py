"""Near-duplicate documents: MinHash candidates from an inverted join, confirmed on full shingle sets.

Each distinct shingle set gets a signature of ``COORDINATES`` minima. The set is posted under its coordinate-value
pairs, rarest first. Two sets that agree in at least ``AGREE`` coordinates must share one of their
``COORDINATES - AGREE + 1`` rarest pairs, so only this prefix is posted and the frequent rest is skipped: text that
very many documents share does not create long posting lists. At a similarity of 0.8, about one pair in ten
thousand agrees in fewer than ``AGREE`` coordinates.

Large groups of copies never become all their pairs. First every document is compared with a few leaders of its
posting lists, which settles most of a group. Sets that still agree across components are gathered in cells, and each
cell is compared exactly, two bounded blocks at a time; a task returns one link for each two components it joins.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import connected_components
from strata.llm.textbytes import mix, shingle_set, text_slices, word_hashes

COORDINATES = 48
AGREE = 27
#: Leaders that a document is compared with in each turn, and turns before the open pairs are counted.
LEADERS = 2
TURNS = 2
#: Members of one posting list or hub, and bytes of text of one cell, that make a block.
BLOCK = 2048
BLOCK_BYTES = 4 << 20

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_PRINTS = "id long, n_shingles long, digest binary, signature array<int>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest 31-bit value of each coordinate's hash over a set."""
    low = np.full(COORDINATES, np.iinfo(np.int64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 4096):
        low = np.minimum(low, ((shingles[k : k + 4096, None] * _FACTORS) >> np.uint64(33)).min(axis=0))
    return low.astype(np.int32)


def _fingerprints(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_slices(batch.column(1)):
                hashes, begins = word_hashes(data, bounds)
                sets = [shingle_set(hashes[begins[k] : begins[k + 1]], words) for k in range(last - first)]
                signatures = np.array([signature(s) for s in sets], dtype=np.int32).reshape(-1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first:last],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, len(signatures) + 1, COORDINATES, dtype=np.int32), signatures),
                    ],
                    names=["id", "n_shingles", "digest", "signature"],
                )

    return run


def _postings(classes: DataFrame) -> DataFrame:
    """The rarest coordinate-value pairs of each set that another set has too: ``id, tokens``, rarest first."""
    every = classes.select("id", F.posexplode("signature")).select("id", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col")).alias("token"))
    shared = every.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ranked = every.join(shared, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"))
    # Pairs that no other set has come first in the prefix and match nothing.
    left = F.size("shared") - (AGREE - 1)
    return ranked.where(left > 0).select("id", F.slice("shared", F.lit(1), left)["token"].alias("tokens"))


def _with_components(postings: DataFrame, components: DataFrame) -> DataFrame:
    return postings.join(components, F.col("id") == F.col("node"), "left").select("id", "tokens", F.coalesce("component", "id").alias("component"))


def _sketches(classes: DataFrame) -> DataFrame:
    """What candidates are compared by: the size of each set and one byte a coordinate, which agree at least as often."""
    return classes.select("id", F.col("n_shingles").alias("size"), F.transform("signature", lambda x: (x.bitwiseAND(255) - 128).cast("byte")).alias("sketch"))


def _leader_pairs(postings: DataFrame, sketches: DataFrame, components: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each set with the most similar of the sets that lead its posting lists in this turn, by signature: ``a, b``."""
    lists = _with_components(postings, components).select("id", "component", F.explode("tokens").alias("token"))
    order = [F.min(F.struct(F.xxhash64("id", F.lit(turn * LEADERS + k)), "id", "component")) for k in range(LEADERS)]
    leaders = lists.groupBy("token").agg(F.array_distinct(F.array(*order)).alias("leaders"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    pairs = lists.join(leaders.select("token", "leaders"), "token").select("id", "component", F.explode("leaders").alias("leader")).where("component <> leader.component").select("id", F.col("leader.id").alias("leader"))
    ends = [sketches.select(F.col("id").alias(name), F.col("sketch").alias(f"of_{name}"), F.col("size").alias(f"size_{name}")) for name in ("id", "leader")]
    # The smaller set's share of the larger one is the most that they can be alike.
    alike = 100 * F.least("size_id", "size_leader") >= percent * F.greatest("size_id", "size_leader")
    signed = pairs.distinct().join(ends[0], "id").join(ends[1], "leader").where(alike)
    agree = F.size(F.filter(F.zip_with("of_id", "of_leader", lambda x, y: x == y), lambda same: same))
    near = signed.select("id", "leader", agree.alias("agree")).where(F.col("agree") >= AGREE)
    best = near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("agree", "leader")), asc=False).alias("best"))
    return best.select(F.col("id").alias("a"), F.explode(F.slice("best", 1, LEADERS)["leader"]).alias("b"))


def _merge(labels: np.ndarray, members: np.ndarray) -> None:
    """Give all rows that share a label with one of ``members`` the smallest of these labels."""
    old = np.unique(labels[members])
    if len(old) > 1:
        labels[np.isin(labels, old)] = old[0]


def _agreeing(percent: int):
    """Join the open sets of one block pair of a posting list that agree in enough coordinates: ``a, b``, a star each."""

    def run(table: pa.Table) -> pa.Table:
        ids, comps, blocks, sizes = (table.column(c).to_numpy() for c in ("id", "component", "block", "size"))
        signs = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        labels = np.arange(len(ids))
        one, two = table.column("one")[0].as_py(), table.column("two")[0].as_py()
        right = np.flatnonzero(blocks == two)
        for k in np.flatnonzero(blocks == one):
            alike = 100 * np.minimum(sizes[right], sizes[k]) >= percent * np.maximum(sizes[right], sizes[k])
            near = right[alike & (comps[right] != comps[k])]
            near = near[(signs[near] == signs[k]).sum(axis=1) >= AGREE]
            _merge(labels, np.append(near, k))
        joined = labels != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[labels[joined]]})

    return run


def _in_block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Deal each group, of ``blocks`` blocks, to tasks that hold two of them, so that every pair meets in one task."""
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("blocks", "other").groupBy(key, "one", "two")


def _open_cells(postings: DataFrame, sketches: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Star edges that join all sets of different components that agree in at least ``AGREE`` coordinates."""
    lists = _with_components(postings, components).select("id", "component", F.explode("tokens").alias("token"))
    mixed = lists.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = lists.join(mixed.where("low <> high").select("token", "blocks"), "token").join(sketches, "id")
    return _in_block_pairs(rows, "token").applyInArrow(_agreeing(percent), "a long, b long")


def _linked(words: int, percent: int):
    """Links between the components of one block pair of a cell, from exact intersection sizes of full sets."""

    def run(table: pa.Table) -> pa.Table:
        ids, comps, blocks = (table.column(c).to_numpy() for c in ("id", "component", "block"))
        sets = []
        for first, last, data, bounds in text_slices(table.column("text").combine_chunks()):
            hashes, begins = word_hashes(data, bounds)
            sets += [shingle_set(hashes[begins[k] : begins[k + 1]], words) for k in range(last - first)]
        sizes = np.array([len(x) for x in sets])
        owners = np.repeat(np.arange(len(sets)), sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        names, counts = np.unique(comps, return_counts=True)
        links = []
        # Rows of the largest component need no turn of their own: the others are compared with them.
        for k in np.flatnonzero(comps != names[counts.argmax()]):
            low, high = np.searchsorted(values, sets[k], "left"), np.searchsorted(values, sets[k], "right")
            runs = high - low
            places = np.arange(runs.sum()) + np.repeat(low - np.cumsum(runs) + runs, runs)
            shared = np.bincount(owners[places], minlength=len(sets))
            near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[k] - shared)) & (comps != comps[k]))
            links += [(ids[k], ids[near[j]]) for j in np.unique(comps[near], return_index=True)[1]]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return run


def _open_links(cells: DataFrame, components: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between components within each cell of agreeing sets: ``a, b``, at least one for each linked pair."""
    rows = texts.join(cells.select(F.col("node").alias("id"), F.col("component").alias("cell")), "id")
    rows = rows.join(components, F.col("id") == F.col("node"), "left").select("cell", "id", F.coalesce("component", "id").alias("component"), "text")
    blocks = rows.groupBy("cell").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int").alias("blocks"))
    return _in_block_pairs(rows.join(blocks, "cell"), "cell").applyInArrow(_linked(words, percent), "a long, b long")


def _confirm(words: int, percent: int):
    """Links between a hub, which comes first in its part, and the members after it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = part = None
        own = np.empty(0, np.uint64)
        for batch in batches:
            hubs, parts, members = (batch.column(k).to_pylist() for k in range(3))
            links = []
            for first, last, data, bounds in text_slices(batch.column(3)):
                hashes, begins = word_hashes(data, bounds)
                for k in range(first, last):
                    found = shingle_set(hashes[begins[k - first] : begins[k - first + 1]], words)
                    if members[k] is None:
                        hub, part, own = hubs[k], parts[k], found
                    elif (hub, part) == (hubs[k], parts[k]):
                        both = np.sort(np.concatenate([own, found]))
                        shared = int((both[1:] == both[:-1]).sum())
                        if 100 * shared >= percent * (len(both) - shared):
                            links.append((hub, members[k]))
            yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return run


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough. Hubs with many partners are dealt to several tasks."""
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = pairs.join(sizes, "b").select("a", "b", F.pmod(F.xxhash64("a"), "parts").alias("part"))
    members = dealt.join(texts, F.col("a") == F.col("id")).select(F.col("b").alias("hub"), "part", F.col("a").alias("member"), "text")
    hubs = dealt.select("b", "part").distinct().join(texts, F.col("b") == F.col("id")).select(F.col("b").alias("hub"), "part", F.lit(None).cast("long").alias("member"), "text")
    both = members.unionByName(hubs).repartition("hub", "part").sortWithinPartitions("hub", "part", F.asc_nulls_first("member"))
    return both.mapInArrow(_confirm(words, percent), "a long, b long")


def _stored_by_id(df: DataFrame, path: str) -> DataFrame:
    """Store rows in buckets of their ``id``: joins on it read them in place and shuffle only the other side."""
    spark = df.sparkSession
    # Joins shuffle a table again that has fewer buckets than the session has shuffle partitions.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"by_id_{uuid.uuid4().hex}"
    df.repartition(buckets, "id").write.bucketBy(buckets, "id").option("path", path).saveAsTable(name)
    stored = spark.table(name)
    # Only the name goes; the files stay at the path, where the frame reads them.
    spark.sql(f"DROP TABLE {name}")
    return stored


def near_duplicates(docs: DataFrame, run_dir: str, id_col: str = "doc_id", text: Column | str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of the set), ``component_id`` (smallest id reachable
    over links) and ``kept`` (whether that is the row's own id). A-Z compare in lower case. A text with fewer words
    is one shingle of all its words. Null, empty and blank texts have an empty set and are linked with nothing. Rows
    without an id are kept and have no component. Rows that share an id and a text give equal rows.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")

    whole = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).alias("text"))
    prints = stored(whole.mapInArrow(_fingerprints(words), _PRINTS), "prints")
    classes = prints.where("n_shingles > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"))
    classes = stored(classes, "classes")
    postings = stored(_postings(classes), "postings")
    sketches = _sketches(classes)
    texts = _stored_by_id(whole.join(postings.select("id"), "id", "left_semi"), f"{run_dir}/texts")

    components = spark.createDataFrame([], "node long, component long")
    for turn in range(TURNS + 1):
        if turn < TURNS:
            links = _links(_leader_pairs(postings, sketches, components, turn, percent), texts, words, percent)
        else:
            cells = connected_components(_open_cells(postings, sketches, components, percent), run_dir, "cells")
            links = _open_links(cells, components, texts, words, percent)
        stars = components.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(stars.unionByName(links), run_dir, f"components-{turn}")

    named = classes.select("digest", "id").join(components, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    labelled = prints.join(named, "digest", "left").withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
    return labelled.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
