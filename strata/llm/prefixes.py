"""Prefix trie over conversations: which opening turns are shared, by how many, and what reusing them saves.

Every distinct sequence of first turns is a node, known by a digest. Tasks build the trie of a slice of conversations in
flat numpy arrays: a minimal perfect hash gives each node a slot, counts are scattered into the slots and added up
through the slots of the parents, deepest nodes first. Spark then adds up the slices node by node. All sums over a
subtree are sums over the conversations below, so a node that a third of all conversations share costs one row a slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.textbytes import mix

_ROOT = bytes(16)
#: Ids that are joined into one text before the text is hashed.
_CHUNK = 50_000


class SlotTable:
    """A minimal perfect hash: each of n distinct 128-bit keys has a slot of its own among 0 to n-1.

    Keys that meet in a place of one level go on to the next. The table holds every slot's key, so a key that is not
    in the table is recognised.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, given = keys, 0
        while len(left):
            place = self._places(left, len(self._levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self._levels.append((alone, given + np.cumsum(alone) - 1))
            given += int(alone.sum())
            left = left[~alone[place]]
        self.keys = np.zeros_like(keys)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        for level, (alone, numbers) in enumerate(self._levels):
            open_ = np.flatnonzero(slots < 0)
            place = self._places(keys[open_], level, len(alone))
            slots[open_] = np.where(alone[place], numbers[place], -1)
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not in the table."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        slots = self._slots(keys)
        return np.where((self.keys[slots] == keys).all(axis=1), slots, -1)


class SliceTrie:
    """The trie of some conversations; ``paths`` holds for each the digests of its prefixes, 16 bytes a turn."""

    def __init__(self, paths: list[bytes]) -> None:
        sizes = np.array([len(p) // 16 for p in paths], dtype=np.int64)
        turns = np.frombuffer(b"".join([_ROOT, *paths]), dtype=np.uint64).reshape(-1, 2)
        first = 1 + np.cumsum(sizes) - sizes
        #: For each turn, its conversation and its depth. The root comes first and belongs to none.
        self.owner = np.append(-1, np.repeat(np.arange(len(paths)), sizes))
        self.depth = np.append(0, np.arange(1, len(turns)) - np.repeat(first, sizes) + 1)
        before = np.arange(-1, len(turns) - 1)
        before[first[sizes > 0]] = 0
        before[0] = 0
        distinct = np.unique(turns.view("V16").ravel(), return_index=True)[1]
        table = SlotTable(turns[distinct])
        self.slot = table.find(turns)
        self.ends = self.slot[np.where(sizes > 0, first + sizes - 1, 0)]
        self.keys = table.keys
        #: A turn that stands for each node, and the slot of each node's parent.
        self.sample = np.empty(len(distinct), dtype=np.int64)
        self.sample[self.slot[distinct]] = distinct
        self.parent = self.slot[before[self.sample]]

    def add_up(self, counts: np.ndarray) -> np.ndarray:
        """Add every node's counts to all nodes above it."""
        depth = self.depth[self.sample]
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[:-1]:
            np.add.at(counts, self.parent[level], counts[level])
        return counts


def _binary(keys: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys).tobytes())]).cast(pa.binary())


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _prefix_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``conv_id, path, chars``: each turn's digest covers all turns before it as well."""
    for batch in batches:
        turns = batch["turns"].flatten()
        steps, sizes = turns.field("step").to_pylist(), pc.list_value_length(batch["turns"])
        bounds = np.append(0, np.cumsum(sizes.to_numpy(zero_copy_only=False)))
        paths = []
        for first, last in zip(bounds, bounds[1:]):
            path = [_ROOT]
            for step in steps[first:last]:
                path.append(hashlib.blake2b(path[-1] + step, digest_size=16).digest())
            paths.append(b"".join(path[1:]))
        chars = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), turns.field("chars"))
        ends = pa.array([p[-16:] or _ROOT for p in paths], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, pa.binary()), ends, chars], ["conv_id", "path", "end", "chars"])


def _count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node of a slice: its parent, depth and text length, and how many conversations pass and end there."""
    for batch in batches:
        if not len(batch):
            continue
        trie = SliceTrie(batch["path"].to_pylist())
        ends = np.bincount(trie.ends, minlength=len(trie.keys))
        ids = batch["conv_id"].to_numpy()
        least = np.full(len(trie.keys), np.iinfo(np.int64).max)
        np.minimum.at(least, trie.slot[1:], ids[trie.owner[1:]])
        least[trie.slot[0]] = ids.min()
        chars = np.append(0, _flat(batch["chars"]))[trie.sample]
        columns = [_binary(trie.keys), _binary(trie.keys[trie.parent]), trie.depth[trie.sample], chars, trie.add_up(ends.copy()), ends, least]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "parent", "depth", "chars", "n_convs", "n_ends", "conv_id"])


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node of a slice: what the conversations of the slice add to its children, leaves and savings.

    A conversation brings in the nodes from depth ``top`` on: those whose smallest member it is.
    """
    for batch in batches:
        if not len(batch):
            continue
        trie = SliceTrie(batch["path"].to_pylist())
        own = np.flatnonzero(trie.depth >= np.append(batch["top"].to_numpy(), 1)[trie.owner])
        own = own[own > 0]
        children = np.bincount(trie.parent[trie.slot[own]], minlength=len(trie.keys))
        sums = np.zeros((len(trie.keys), 2), dtype=np.int64)
        np.add.at(sums[:, 0], trie.ends, batch["childless"].to_numpy(zero_copy_only=False).astype(np.int64))
        sums[trie.slot[own], 1] = _flat(batch["saved"])
        trie.add_up(sums)
        columns = [_binary(trie.keys), children, sums[:, 0].copy(), sums[:, 1].copy()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "n_children", "n_leaves", "saved_tokens"])


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by node and id become texts of up to ``_CHUNK`` ids: ``node, first, ids``."""
    for batch in batches:
        nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
        starts = [k for k in range(len(ids)) if k == 0 or nodes[k] != nodes[k - 1] or k % _CHUNK == 0]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([pa.array([nodes[k] for k in starts], pa.binary()), pa.array([ids[k] for k in starts], pa.int64()), pa.array(texts, pa.string())], ["node", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, ends_sha256`` from texts sorted by node and first id; only one text is held at a time."""
    open_, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"]):
            if node == open_:
                digest.update(b",")
            else:
                if digest:
                    done.append((open_, digest.hexdigest()))
                open_, digest = node, hashlib.sha256()
            digest.update(ids.as_py().encode())
        yield _hashes(done)
    if digest:
        yield _hashes([(open_, digest.hexdigest())])


def _hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, run_dir: str, everyone: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns (conv_id, turn, role, text)``, the empty one included.

    Columns: ``conv_id`` (smallest member: the conversations that start this way), ``depth`` (turns), ``parent_conv_id``
    (the parent's ``conv_id``; null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in the subtree, itself included), ``saved_tokens`` (characters that need no second pass when each node of the
    subtree is computed once) and ``ends_sha256`` (of the ids, ascending and joined by commas, that end here).

    Turns stand in the order of ``turn``, null first; equal ones in the order of their digests, so reruns agree, and
    repeated rows are repeated turns. Null roles and texts count as empty. Rows without a ``conv_id`` belong to no
    conversation and are left out. ``everyone (conv_id)`` adds conversations that may have no turn; they end at the
    root. Without conversations there are no nodes. A conversation is one row of a task: 16 bytes and a length a turn,
    never its texts. Other columns are not read.
    """
    spark = turns.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    steps = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", step.alias("step"), F.length(text).cast("long").alias("chars")).alias("turn"))
    if everyone is not None:
        steps = steps.unionByName(everyone.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().withColumn("turn", F.lit(None).cast(steps.schema["turn"].dataType)))
    whole = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["step"].alias("step"), t["chars"].alias("chars"))).alias("turns"))
    paths = stored(whole.mapInArrow(_prefix_digests, "conv_id long, path binary, end binary, chars array<long>"), "paths")

    parts = paths.select("conv_id", "path", "chars").mapInArrow(_count_nodes, "node binary, parent binary, depth long, chars long, n_convs long, n_ends long, conv_id long")
    same = [F.min(c).alias(c) for c in ("parent", "depth", "chars", "conv_id")]
    nodes = stored(parts.groupBy("node").agg(*same, F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends")), "nodes")

    # The nodes whose smallest member is one conversation are the last ones of its path.
    saved = F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max_by(F.col("n_convs") == F.col("n_ends"), "depth").alias("childless"), F.sort_array(F.collect_list(F.when(F.col("depth") > 0, saved))).alias("chain"))
    chains = paths.select("conv_id", "path").join(chains, "conv_id").select("path", "top", "childless", F.col("chain.saved").alias("saved"))
    sums = chains.mapInArrow(_sum_subtrees, "node binary, n_children long, n_leaves long, saved_tokens long")
    sums = sums.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    ends = paths.select(F.col("end").alias("node"), "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    ends = ends.mapInArrow(_join_ids, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    ends = ends.mapInArrow(_hash_ids, "node binary, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
