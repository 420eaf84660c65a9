"""WARC archives: write pages as records and read archives back, trusting no magic bytes inside payloads.

Reading cuts archives at every ``WARC/1.1`` line, so a payload that holds one gives false records. Each candidate says
where its successor must begin, by its own length. Pointer jumping from the start of each file doubles the known part
of the chain in every round, and only candidates on the chain are records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_CANDIDATE = "file string, at long, next long, record_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, sound boolean"


def _base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(T.StringType())
def payload_digest(payloads: pa.Array) -> pa.Array:
    """Bare upper-case base32 SHA-1 of each payload in UTF-8."""
    return pa.array([_base32_sha1(x.as_py().encode()) for x in payloads], pa.string())


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url: Column | str = "url", payload: Column | str = "html", least_bytes: int = 0) -> None:
    """Write one record per row as gzip-compressed archives under ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, that with the smallest id is a response; the others are revisit
    records without a body that refer to it. Null payloads count as empty. Rows without an id are
    always responses and come back without one.
    """
    url, payload = (F.col(c) if isinstance(c, str) else c for c in (url, payload))
    body = F.coalesce(payload, F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.coalesce(url, F.lit("")), r"\p{Cntrl}", "").alias("url"), body.alias("body"))
    rows = rows.withColumns({"digest": payload_digest("body"), "size": F.octet_length("body")})
    first = pages.select(F.col(id_col).cast("long").alias("first"), payload_digest(body).alias("digest"), F.octet_length(body).alias("n")).where(F.col("n") >= least_bytes).groupBy("digest").agg(F.min("first").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    marked = rows.join(first, "digest", "left")
    again = (F.col("id") != F.col("first")) & (F.col("size") >= least_bytes)
    again = F.coalesce(again, F.lit(False))
    fields = F.concat(
        F.lit(MAGIC), F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nWARC-Payload-Length: "), F.col("size"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Length: "), F.when(again, 0).otherwise(F.col("size")), F.lit(_END), F.when(again, "").otherwise(F.col("body")),
    )
    marked.select(fields.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _number(value: str | None) -> int | None:
    digits = (value or "").strip().removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.isdigit() else None


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every magic with a readable header, its successor, and a digest over its own payload, which may hold more magic."""
    file, at, open_ = None, 0, []
    schema = pa.schema([("file", pa.string()), ("at", pa.int64()), ("next", pa.int64()), ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("sound", pa.bool_())])
    magic = MAGIC.encode()
    for batch in batches:
        done = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
            piece = piece.as_py()
            if name != file:
                file, at, open_ = name, len(piece), []
                continue
            for item in open_:
                more = (magic + piece)[: item[1]]
                item[2].update(more)
                item[1] -= len(more)
            head, end, body = piece.partition(_END.encode())
            fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
            length = _number(fields.get("Content-Length"))
            if end and length is not None:
                row = {"file": name, "at": at, "next": at + len(magic) + len(head) + 2 * len(_END) + length, "record_id": _number(fields.get("WARC-Record-ID")), "record_type": fields.get("WARC-Type"), "refers_to": _number(fields.get("WARC-Refers-To")), "payload_bytes": _number(fields.get("WARC-Payload-Length")), "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")}
                open_.append([row, length - len(body[:length]), hashlib.sha1(body[:length])])
            at += len(magic) + len(piece)
            for row, _, digest in (item for item in open_ if not item[1]):
                done.append(row | {"sound": row["record_type"] == "revisit" or base64.b32encode(digest.digest()).decode() == row["payload_digest"]})
            open_ = [item for item in open_ if item[1]]
        yield pa.RecordBatch.from_pylist(done, schema=schema)


def read_warc(spark: SparkSession, path: str, run_dir: str) -> DataFrame:
    """Records of the compressed archives under ``path``: id, type, what they refer to, and size and digest of the payload.

    ``sound`` says whether a response's payload has the digest that its header states. Compressed files are read by one
    task each, a piece at a time. An archive that is cut short gives its complete records.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    pieces.mapInArrow(_candidates, _CANDIDATE).write.parquet(f"{run_dir}/candidates")
    found = spark.read.parquet(f"{run_dir}/candidates")
    jumps, reached = found.select("file", "at", "next"), found.where("at = 0").select("file", "at")
    known, turn = -1, 0
    while (count := reached.count()) > known:
        known = count
        onward = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached.unionByName(onward.join(found.select("file", "at"), ["file", "at"], "left_semi")).distinct().write.parquet(f"{run_dir}/reached-{turn}")
        far = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("to"))
        jumps.join(far, ["file", "next"]).select("file", "at", F.col("to").alias("next")).write.parquet(f"{run_dir}/jumps-{turn}")
        reached, jumps = spark.read.parquet(f"{run_dir}/reached-{turn}"), spark.read.parquet(f"{run_dir}/jumps-{turn}")
        turn += 1
    return found.join(reached, ["file", "at"], "left_semi").drop("file", "at", "next")
