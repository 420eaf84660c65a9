"""Removal of repeated passages: every byte that lies in a long enough string which also starts earlier.

Strings are sorted into buckets of a shorter string inside them, and buckets that still hold different texts are refined
by identifiers of more bytes around it, round after round (bucket-pointer refinement). Only positions in shared buckets go on.

To start with few rows, every string is filed under the smallest identifier among its substrings of ``length - SPAN + 1``
bytes, the anchor, which equal strings have in common. Neighbouring strings with one anchor are a piece. Equal pieces
are settled as a whole by their first one. The first pieces of a bucket are then split where their anchors are equally far
away, so that equal strings stay in pieces of one bucket, until each piece is one string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.textbytes import mix, text_slices

LENGTH = 100
#: Strings that one anchor can stand for, at most, and how many times smaller the pieces of the next round are.
SPAN = 64
SPLIT = 4
SLICE = 1 << 18

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_PIECES = "id long, place long, bucket long, cover long"


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Substrings:
    """Identifiers of any substrings of some bytes, from running sums of a polynomial."""

    def __init__(self, longest: int) -> None:
        self.up, self.down = _powers(_BASE, longest), _powers(pow(_BASE, -1, 1 << 64), longest)

    def load(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self.up[: len(data)], out=self.sums[1:])

    def ids(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return mix((self.sums[starts + sizes] - self.sums[starts]) * self.down[starts])

    def ids_of_all(self, size: int) -> np.ndarray:
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def anchor_span(length: int) -> int:
    """The largest power of ``SPLIT`` that is below ``length`` and at most ``SPAN``."""
    span = 1
    while span * SPLIT < length and span < SPAN:
        span *= SPLIT
    return span


def _anchored(found: Substrings, data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The pieces of some texts: number of the text, start in ``data``, bytes to the anchor, strings, bucket and cover."""
    span = anchor_span(length)
    found.load(data)
    short = found.ids_of_all(length - span + 1)
    # The upper half of the identifier decides, then the place, so that equal strings have the same anchor.
    best = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
    reach = 1
    while reach < span:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    anchors = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchors)]
    inside = np.arange(len(anchors)) + length <= bounds[owners + 1]
    heads = inside.copy()
    heads[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(heads)
    before = np.append(0, np.cumsum(inside))
    counts = np.diff(np.append(before[starts], before[-1]))
    return owners[starts], starts, anchors[starts] - starts, counts, short[anchors[starts]], found.ids(starts, counts - 1 + length)


def _pieces(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Substrings(SLICE + length)
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, _, data, bounds in text_slices(batch.column(1), SLICE):
                # Only a text that is longer than a slice takes several turns. No string is lost where they meet.
                for at in range(0, len(data) - length + 1, SLICE):
                    part = data[at : at + SLICE + length - 1]
                    owners, starts, leads, counts, buckets, covers = _anchored(found, part, np.minimum(bounds, len(part)) if at == 0 else np.array([0, len(part)]), length)
                    places = (starts + at - bounds[owners]) << 16 | leads << 8 | counts
                    yield pa.RecordBatch.from_arrays([pa.array(keys[first + owners]), pa.array(places), pa.array(buckets.view(np.int64)), pa.array(covers.view(np.int64))], names=["id", "place", "bucket", "cover"])

    return run


def _cut(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, later in zip(*(batch.column(k) for k in range(3))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                gone = np.zeros(len(data) + 1, np.int64)
                if later.is_valid:
                    places = later.values.to_numpy()
                    np.add.at(gone, places >> 16, 1)
                    np.add.at(gone, (places >> 16) + (places & 255) - 1 + length, -1)
                gone = np.cumsum(gone[:-1]) > 0
                left = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append({"id": key.as_py(), "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept_sha256": hashlib.sha256(left).hexdigest(), "kept": left})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    return run


def _start() -> Column:
    return F.shiftright("place", 16)


def _count() -> Column:
    return F.col("place").bitwiseAND(255)


def _split(pieces: DataFrame, size: int, length: int) -> DataFrame:
    """Pieces of at most ``size`` strings, in buckets of the bytes that all strings as far from their anchor share."""
    lead = F.shiftright("place", 8).bitwiseAND(255)
    rows = pieces.select("id", "body", _start().alias("start"), lead.alias("lead"), (lead - _count() + 1).alias("least"))
    rows = rows.withColumn("part", F.explode(F.sequence(F.floor(F.col("least") / size), F.floor(F.col("lead") / size))))
    rows = rows.withColumns({"far": F.least("lead", F.col("part") * size + size - 1), "near": F.greatest("least", F.col("part") * size)})
    skipped, count = F.col("lead") - F.col("far"), F.col("far") - F.col("near") + 1
    place = F.shiftleft(F.col("start") + skipped, 16) + F.shiftleft("far", 8) + count
    body = F.substring("body", (skipped + 1).cast("int"), (count + length - 1).cast("int"))
    common = F.substring("body", (F.col("lead") - F.col("part") * size + 1).cast("int"), F.lit(length - size + 1))
    return rows.select("id", place.alias("place"), F.xxhash64(common).alias("bucket"), F.xxhash64(body).alias("cover"), body.alias("body"))


def remove_repeats(docs: DataFrame, run_dir: str, id_col: str = "doc_id", text: Column | str = "text", length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one. Strings are judged on the input and may
    overlap; none crosses documents. Returns per row the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and ``kept`` (the bytes left, which may cut a character). Null counts as empty. Ids must be unique
    and not null.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")

    text = F.col(text) if isinstance(text, str) else text
    whole = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    pieces = whole.mapInArrow(_pieces(length), _PIECES)
    later = None
    size = anchor_span(length)
    while True:
        buckets = stored(pieces.groupBy("bucket").count().where("count > 1").select("bucket"), f"buckets-{size}")
        shared = stored(pieces.join(buckets, "bucket"), f"shared-{size}")
        kinds = shared.groupBy("bucket", "cover").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("times"))
        kinds = stored(kinds, f"kinds-{size}")
        again = shared.join(kinds.where("times > 1"), ["bucket", "cover"]).where(F.struct("id", "place") != F.col("first")).select("id", "place")
        later = again if later is None else later.unionByName(again)
        if size == 1:
            break
        mixed = kinds.groupBy("bucket").count().where("count > 1").select("bucket")
        still = kinds.join(mixed, "bucket").select("first.*")
        if "body" in shared.columns:
            still = still.join(shared, ["id", "place"]).select("id", "place", "body")
        else:
            body = F.substring(F.col("text").cast("binary"), (_start() + 1).cast("int"), (_count() + length - 1).cast("int"))
            still = whole.join(still, "id").select("id", "place", body.alias("body"))
        size //= SPLIT
        pieces = _split(stored(still, f"open-{size}"), size, length)
    places = later.groupBy("id").agg(F.collect_list("place").alias("later"))
    ready = whole.join(places, "id", "left").select("id", "text", "later")
    return ready.mapInArrow(_cut(length), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("id", id_col)
