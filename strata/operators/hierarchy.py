"""Totals over reporting lines: each member points to at most one manager, lines may be of any depth or run in a circle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def circles(lines: DataFrame, run_dir: str) -> DataFrame:
    """Members of ``lines (member, manager)`` that run in a circle: ``member, manager, circle``, its smallest member.

    Pointers are doubled: after k turns each member points 2^k steps up, and those whose line has ended drop out. Once
    a turn leaves the set of targets as it was, only members of circles are left in it. The number of turns grows with
    the logarithm of the longest line.
    """
    ahead = lines.select("member", F.col("manager").alias("to"))
    turn, before = 0, -1
    while True:
        ahead = _stored(ahead, f"{run_dir}/ahead-{turn}")
        targets = ahead.select(F.col("to").alias("member")).distinct()
        count = targets.count()
        if count in (0, before):
            break
        turn, before = turn + 1, count
        ahead = ahead.join(ahead.select(F.col("member").alias("to"), F.col("to").alias("next")), "to").select("member", F.col("next").alias("to"))
    around = _stored(lines.join(targets, "member", "left_semi").withColumn("to", F.col("manager")).withColumn("circle", F.least("member", "to")), f"{run_dir}/circle-0")
    for turn in range(1, max(count, 1).bit_length() + 1):
        further = around.select(F.col("member").alias("to"), F.col("to").alias("next"), F.col("circle").alias("other"))
        around = around.join(further, "to").select("member", "manager", F.col("next").alias("to"), F.least("circle", "other").alias("circle"))
        around = _stored(around, f"{run_dir}/circle-{turn}")
    return around.select("member", "manager", "circle")


def span_of_control(lines: DataFrame, counted: DataFrame, run_dir: str) -> DataFrame:
    """How many counted people report to each manager: ``manager, counted, direct_reports, total_reports, levels``.

    ``lines (member, manager)`` has at most one row per member; a null manager or the member's own id means none.
    ``counted (member)`` lists the people to count, each once; lines pass through all others. ``counted`` in the result
    says whether the manager is one of them, ``levels`` is the greatest number of steps from a counted person below.
    Only managers with somebody below them are returned, those who never occur as a member included. In a circle
    everyone is below everyone else, and nobody is below themselves.

    Totals move up by doubled pointers: each turn adds what stands 2^k steps below, so a line of n levels takes about
    log2(n) turns, and pairs of people are never listed. A circle is cut at its smallest member first; its members share
    their total afterwards. The members of one circle are ordered in one task.
    """
    links = _stored(lines.where("manager is not null and manager <> member").select("member", "manager"), f"{run_dir}/links")
    loops = circles(links, run_dir)
    nothing = F.lit(None).cast(links.schema["manager"].dataType)
    no, yes = F.lit(False), F.lit(True)
    people = links.select("member", "manager", no.alias("counted"), no.alias("leads"))
    people = people.unionByName(links.select(F.col("manager").alias("member"), nothing.alias("manager"), no.alias("counted"), yes.alias("leads")))
    people = people.unionByName(counted.select("member", nothing.alias("manager"), yes.alias("counted"), no.alias("leads")))
    people = people.groupBy("member").agg(F.max("manager").alias("manager"), F.max("counted").alias("counted"), F.max("leads").alias("leads"))
    people = people.where("leads or manager is not null").join(loops.select("member", "circle"), "member", "left")
    cut = F.when(F.col("circle").isNull() | (F.col("circle") != F.col("member")), F.col("manager"))
    tree = people.select("member", "manager", "counted", "circle", cut.alias("to"), F.col("counted").cast("long").alias("total"), F.when(F.col("counted"), 0).alias("levels"), cut.isNotNull().cast("int").alias("height"))

    turn = 0
    while True:
        tree = _stored(tree, f"{run_dir}/tree-{turn}")
        moving = tree.where("to is not null")
        if moving.isEmpty():
            break
        below = moving.groupBy(F.col("to").alias("member")).agg(F.sum("total").alias("more"), (F.max("levels") + (1 << turn)).alias("deeper"))
        ahead = tree.select(F.col("member").alias("to"), F.col("to").alias("next"), F.col("height").alias("rest"))
        stepped = moving.select("member", "to").join(ahead, "to").select("member", "next", "rest")
        tree = tree.drop("to").join(stepped, "member", "left").join(below, "member", "left").select(
            "member", "manager", "counted", "circle", F.col("next").alias("to"), (F.col("total") + F.coalesce("more", F.lit(0))).alias("total"),
            F.greatest("levels", "deeper").alias("levels"), (F.col("height") + F.coalesce("rest", F.lit(0))).alias("height"),
        )
        turn += 1

    direct = tree.where("counted and manager is not null").groupBy(F.col("manager").alias("member")).agg(F.count("*").alias("direct_reports"))
    outside = tree.where("circle is null").join(loops.select(F.col("member").alias("manager")), "manager", "left_semi")
    outside = outside.groupBy(F.col("manager").alias("member")).agg((F.max("levels") + 1).alias("hanging"))
    around = tree.where("circle is not null").select("member", "circle", "counted", "height", "total").join(outside, "member", "left")
    ring = Window.partitionBy("circle")
    behind, ahead = ring.orderBy("height").rowsBetween(1, Window.unboundedFollowing), ring.orderBy("height").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest(F.when(F.col("counted"), 0), F.col("hanging")) + F.col("height")
    around = around.select(
        "member", F.max("total").over(ring).alias("shared"),
        F.greatest("hanging", F.max(reach).over(behind) - F.col("height"), F.max(reach).over(ahead) - F.col("height") + F.count("*").over(ring)).cast("int").alias("around"),
    )
    found = tree.join(direct, "member", "left").join(around, "member", "left")
    found = found.select(
        F.col("member").alias("manager"), "counted", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        (F.coalesce("shared", "total") - F.col("counted").cast("long")).alias("total_reports"), F.when(F.col("circle").isNull(), F.col("levels")).otherwise(F.col("around")).cast("int").alias("levels"),
    )
    return found.where("total_reports > 0")
