"""Merkle manifest of a dataset: one root for all rows, and for every row a proof that it belongs to that root.

Rows form one binary tree per group, and the roots of the groups form a tree above them. A node is labelled with the
interval of row ranks it covers, so ancestors are found by containment and siblings by what a parent's interval has
beyond the node's own. Levels are handled in bands of ten: a block holds the nodes of a band that share an ancestor at
its top, at most 1,024 of them, whatever the size of the dataset or of one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.stats import null_safe_join

#: Levels of a tree that are handled together.
BAND = 10


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in hex: each value as its length in UTF-8 bytes, a colon and the value; null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the row upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _down(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", value, F.lit(bits).cast("int"))


def _up(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftleft", value, F.lit(bits).cast("int"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Trees:
    """One binary tree for each value of ``tree``, over nodes in the order of ``key``, then of their digests.

    ``nodes`` has the columns ``tree, key, digest, kept``. Ranks come from a range sort and the row counts of its
    partitions, so no tree is gathered in one task.
    """

    def __init__(self, nodes: DataFrame, run_dir: str) -> None:
        order = ("tree", "key", "digest")
        ordered = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
        ordered = _stored(ordered, f"{run_dir}/ordered").withColumn("part", _down(F.col("at"), 33))
        parts = ordered.groupBy("part", "tree").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
        whole = Window.partitionBy("tree")
        earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = _stored(parts.withColumns({"before": F.coalesce(F.sum("rows").over(earlier), F.lit(0)), "size": F.sum("rows").over(whole)}), f"{run_dir}/parts")
        ranked = null_safe_join(ordered, parts.drop("rows"), ["part", "tree"], "inner")
        nodes = ranked.select("tree", "size", (F.col("before") + F.col("at") - F.col("first")).alias("lo"), "digest", "key", "kept")
        levels = max((parts.agg(F.max("size")).first()[0] or 1) - 1, 0).bit_length()
        self.blocks: list[DataFrame] = []
        for band in range(max(1, -(-levels // BAND))):
            self.blocks.append(_stored(_blocks(nodes, band * BAND), f"{run_dir}/band-{band}"))
            nodes = self.tops()

    def tops(self) -> DataFrame:
        """The topmost nodes built so far; in the end the root of every tree."""
        return self.blocks[-1].select("tree", "size", "lo", F.col("levels")[F.size("levels") - 1][0].alias("digest"))

    def proofs(self, above: DataFrame) -> DataFrame:
        """``tree, key, digest, kept, proof`` and what else ``above (tree, proof, ...)`` says of the whole tree.

        Blocks meet the block above them by containment of their intervals; each has at most 1,024 blocks below it,
        so no join key is hot.
        """
        more = [c for c in above.columns if c not in ("tree", "proof")]
        upper = null_safe_join(self.blocks[-1], above, ["tree"], "inner")
        for band in reversed(range(len(self.blocks) - 1)):
            over = upper.select("tree", F.col("lo").alias("over_lo"), F.col("hi").alias("over_hi"), F.col("levels").alias("over_levels"), "proof", *more)
            over = over.withColumn("bucket", _down(F.col("over_lo"), (band + 2) * BAND))
            lower = null_safe_join(self.blocks[band].withColumn("bucket", _down(F.col("lo"), (band + 2) * BAND)), over, ["tree", "bucket"], "inner")
            lower = lower.where("lo >= over_lo and hi <= over_hi")
            path = F.concat(_steps("over_levels", F.col("over_lo"), (band + 1) * BAND, F.col("lo")), "proof")
            upper = lower.select("tree", "lo", "hi", "levels", "members", path.alias("proof"), *more)
        found = F.transform("members", lambda m: F.struct(m["key"].alias("key"), m["digest"].alias("digest"), m["kept"].alias("kept"), F.concat(_steps("levels", F.col("lo"), 0, m["lo"]), "proof").alias("proof")))
        return upper.select("tree", *more, F.explode(found).alias("m")).select("tree", "m.*", *more)


def _blocks(nodes: DataFrame, low: int) -> DataFrame:
    """Nodes of level ``low`` in blocks, with the digests of every level up to the band's top or the tree's root."""
    depth = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    more = [c for c in ("key", "kept") if c in nodes.columns]
    blocks = nodes.groupBy("tree", "size", _down(F.col("lo"), low + BAND).alias("block")).agg(F.sort_array(F.collect_list(F.struct("lo", "digest", *more))).alias("members"))

    def parents(below: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(below, i * 2), F.coalesce(F.get(below, i * 2 + 1), F.lit(""))), 256))

    climbed = F.filter(F.sequence(F.lit(1), F.lit(BAND)), lambda k: k <= depth - low)
    levels = F.aggregate(climbed, F.array(F.col("members.digest")), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
    lo = _up(F.col("block"), low + BAND)
    return blocks.select("tree", "size", lo.alias("lo"), F.least("size", lo + (1 << (low + BAND))).alias("hi"), "members", levels.alias("levels"))


def _steps(levels: str, block_lo: Column, low: int, lo: Column) -> Column:
    """Siblings, level by level, on the way from the node that starts at rank ``lo`` to the top of its block.

    What the parent's interval has before the node's own interval is the sibling on the left, what it has after it
    the one on the right; a last node without a sibling has neither.
    """
    levels = F.col(levels)

    def step(k: Column) -> Column:
        bits = k - 1 + low
        own, parent = _up(_down(lo, bits), bits), _up(_down(lo, bits + 1), bits + 1)
        at = lambda start: F.coalesce(F.get(F.get(levels, k - 1), _down(start - block_lo, bits).cast("int")), F.lit(""))
        left = F.when(parent < own, at(parent)).otherwise("")
        right = F.when(parent == own, at(own + _up(F.lit(1).cast("long"), bits))).otherwise("")
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.filter(F.sequence(F.lit(1), F.lit(BAND)), lambda k: k < F.size(levels)), step)


def manifest(rows: DataFrame, run_dir: str, digest: Column, group: str = "lang", key: str = "doc_id", keep: Mapping[str, Column] | None = None) -> DataFrame:
    """A proof for every row of ``rows``: columns ``key, group, leaf, subroot, root, proof`` and those named in ``keep``.

    ``digest`` is a row's leaf, mostly :func:`row_digest` of its columns. Within a group, rows stand in the order of
    ``key``; groups stand in the order of their value. Null comes first in both and forms a group of its own. Two
    neighbours make a parent, whose digest is the SHA-256 of theirs in hex; a last node without a neighbour is hashed
    alone. ``proof`` lists for each level up to the root the digests left and right of the way there: ``fold(leaf,
    proof)`` is the root. Rows with equal keys stand in the order of their leaves, so reruns agree; repeated rows get a
    place and a proof each. An empty table has no rows and no root. Other columns of ``rows`` are not read.
    """
    kept = dict(keep or {"none": F.lit(None).cast("string")})
    leaves = _stored(rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), digest.alias("digest"), F.struct(*[c.alias(n) for n, c in kept.items()]).alias("kept")), f"{run_dir}/leaves")
    trees = _Trees(leaves, f"{run_dir}/groups")
    nothing = F.lit(None).cast("string")
    top = _Trees(trees.tops().select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", nothing.alias("kept")), f"{run_dir}/top")
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    groups = top.proofs(top.tops().select("tree", no_steps.alias("proof"), F.col("digest").alias("root")))
    proofs = trees.proofs(groups.select(F.col("key").alias("tree"), "proof", "root", F.col("digest").alias("subroot")))
    return proofs.select(F.col("key").alias(key), F.col("tree").alias(group), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col("kept")[n].alias(n) for n in keep or ()])
