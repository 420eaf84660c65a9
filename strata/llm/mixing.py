"""Mixing sources to target weights by pivotal dependent rounding, in Spark SQL expressions only.

A source's target divided by its size is how often each of its documents should be taken. The whole part is taken
for certain. The fractions are rounded together: two documents at a time exchange words until one of them is taken
wholly or not at all, in a random direction that keeps each document's expected share. A source's sum of words never
changes on the way, so it misses its target by at most half of its last document. Where that one is long, what it leaves
over is spread over the source's short documents and rounded once more.

The exchanges form a reduction tree. Each level deals the open documents to groups of about ``FAN_IN``, folds each
group to one open document, and passes that on. Random numbers come from the document's id and a seed, so reruns
agree however the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FAN_IN = 64
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: A document is short if what its source misses is this many times its size.
SHORT = 8


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space (U+0020, U+0009 to U+000D); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Share out the sum of all sizes by weight: ``source, source_size`` in, with ``target`` added.

    Sources take the weights in turn, ordered by code point with null last. No target exceeds ``most`` times its
    source's size; what is over is shared again by weight among the others. The sources with the least size per weight
    reach that limit first, so running sums in this order settle all of them at once. The table has a row per source.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    shares = weighted.withColumn("rate", left / F.sum("weight").over(rest))
    limit = most * F.col("source_size")
    shares = shares.withColumn("fits", F.col("rate") * F.col("weight") <= limit)
    rate = F.min(F.when(F.col("fits"), F.struct(F.col("source_size") / F.col("weight"), F.col("rate")))).over(whole)["rate"]
    target = F.when(F.col("source_size") == 0, 0.0).otherwise(F.least(F.coalesce(rate * F.col("weight"), limit), limit))
    return shares.select("source", "source_size", target.cast("double").alias("target"))


def _exchange(one: Column, two: Column, seed: int) -> Column:
    """Let two open documents exchange words: which one stays open, and what each has then."""
    gain, loss = F.least(two["part"], one["size"] - one["part"]), F.least(one["part"], two["size"] - two["part"])
    draw = F.pmod(F.xxhash64(one["id"], two["id"], F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    change = F.when(draw * (gain + loss) < loss, gain).otherwise(-loss)
    return F.struct(*[
        F.struct(x["size"].alias("size"), x["id"].alias("id"), part.alias("part"))
        for x, part in ((one, one["part"] + change), (two, two["part"] - change))
    ])


def _is_open(item: Column) -> Column:
    slack = 1e-9 * item["size"]
    return (item["part"] > slack) & (item["part"] < item["size"] - slack)


def _fold(items: Column, seed: int) -> Column:
    """Settle a group's documents one after another; the last item of the result is the one that may stay open.

    They come from long to short, so that the one left open is short and misses little when it is rounded.
    """

    def step(done: Column, item: Column) -> Column:
        last = F.element_at(done, -1)
        pair = _exchange(last, item, seed)
        # The settled document goes first, so that the open one meets the next.
        ordered = F.when(_is_open(pair["col1"]), F.array(pair["col2"], pair["col1"])).otherwise(F.array(pair["col1"], pair["col2"]))
        return F.concat(F.slice(done, F.lit(1), F.size(done) - 1), ordered)

    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), F.slice(items, 1, 1), step)


def rounded_parts(parts: DataFrame, run_dir: str, seed: int = 0, fan_in: int = FAN_IN) -> DataFrame:
    """Round fractional documents: ``source, id, size, part`` (0 < part < size, in words) in, ``id, extra`` out (0 or 1)."""
    spark = parts.sparkSession
    levels = []
    level = 0
    while True:
        groups = parts.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / fan_in).alias("groups"))
        dealt = parts.join(groups, F.col("source").eqNullSafe(F.col("of"))).withColumns({"part_of": F.pmod(F.xxhash64("id", F.lit(seed + level)), "groups"), "item": F.struct("size", "id", "part")})
        folded = dealt.groupBy("source", "part_of").agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"), F.max("groups").alias("groups"))
        settled = folded.select("source", "groups", F.posexplode(_fold(F.col("items"), seed + level)).alias("pos", "item"))
        path = f"{run_dir}/level-{level}"
        settled.select("source", "groups", "item.*").withColumn("open", _is_open(F.struct("size", "part"))).write.parquet(path)
        written = spark.read.parquet(path)
        # What is settled has all of its words or none; the last open document of a source goes to the nearer end.
        levels.append(written.where("not open or groups = 1").select("id", (F.col("part") * 2 > F.col("size")).cast("long").alias("extra")))
        parts = written.where("open and groups > 1").select("source", "id", "size", "part")
        if parts.isEmpty():
            break
        level += 1
    result = levels[0]
    for more in levels[1:]:
        result = result.unionByName(more)
    return result


def _once(extra: DataFrame) -> DataFrame:
    return extra.groupBy("id").agg(F.max("extra").alias("extra"))


def mix_sources(docs: DataFrame, run_dir: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often to take each document so that the sources' words come to their targets.

    Returns one row per input row: the id, ``size`` in words, ``source_size``, ``target`` (both of its source),
    ``copies`` (0 to ``most``) and ``taken`` (words taken, repeats counted). Documents without words are never taken.
    Rows without a source form one source. Rows that share an id must be equal, and are rounded alike.
    """
    spark = docs.sparkSession
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")).write.parquet(f"{run_dir}/sizes")
    sizes = spark.read.parquet(f"{run_dir}/sizes")
    source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).write.parquet(f"{run_dir}/targets")
    targets = spark.read.parquet(f"{run_dir}/targets").withColumnRenamed("source", "of")
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rated = rated.withColumn("whole", F.floor(F.col("rate") + 1e-9)).withColumn("part", F.greatest(F.lit(0.0), F.col("rate") - F.col("whole")) * F.col("size"))
    open_parts = rated.where((F.col("part") > 1e-9 * F.col("size")) & F.col("id").isNotNull())
    extra = rounded_parts(open_parts.select("source", "id", F.col("size").cast("double").alias("size"), "part"), f"{run_dir}/first", seed)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("long")
    columns = ["id", "source", "size", "source_size", "target", "copies"]
    rated.join(_once(extra), "id", "left").withColumn("copies", copies).select(columns).write.parquet(f"{run_dir}/copies")
    first = spark.read.parquet(f"{run_dir}/copies")

    misses = first.groupBy(F.col("source").alias("of")).agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("miss"))
    change = F.signum("miss").cast("long")
    room = (F.col("size") > 0) & (SHORT * F.col("size") <= F.abs("miss")) & (F.col("copies") + change).between(0, most) & F.col("id").isNotNull()
    short = first.join(misses, F.col("source").eqNullSafe(F.col("of"))).where(room).drop("of")
    spread = short.groupBy(F.col("source").alias("of")).agg((F.abs(F.max("miss")) / F.sum("size")).alias("share"))
    parts = short.join(spread, F.col("source").eqNullSafe(F.col("of"))).select("source", "id", F.col("size").cast("double").alias("size"), (F.least(F.lit(1.0), "share") * F.col("size")).alias("part"))
    more = _once(rounded_parts(parts, f"{run_dir}/second", seed + 1)).join(short.select("id", change.alias("change")).distinct(), "id")
    mixed = first.join(more, "id", "left").withColumn("copies", F.col("copies") + F.coalesce(F.col("extra") * F.col("change"), F.lit(0)))
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
