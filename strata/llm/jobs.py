"""One runnable job per operator: each reads its table from ``data_dir`` and returns a row per document, page or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import exact_dedup, licenses, minhash, mixing, pieces, quality, repeats, rules, vectors, warc, webtext
from strata.session import new_run_dir


#: Documents with a lower score than this are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by two-word shingles at a similarity of 0.8."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), new_run_dir(spark, "near-duplicates"), words=2)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents, found through a digest index that starts empty."""
    path = new_run_dir(spark, "digest-index")
    index = exact_dedup.DigestIndex(spark, path, "digests_" + path.rpartition("-")[2])
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), index)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that sources come to weights 5, 2, 1 in turn."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"), new_run_dir(spark, "source-mix"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, by a classifier that has not seen the labels of held-out rows."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), quality.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def piece_vocabulary(model_file: str | None = None) -> pieces.Vocabulary:
    """The SentencePiece model in ``model_file``, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    return pieces.Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of each document, decoded again as a check."""
    return pieces.encode(_table(spark, data_dir, "documents"), piece_vocabulary())


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page without its site's template."""
    return webtext.page_texts(_table(spark, data_dir, "pages"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of at least 0.93."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), new_run_dir(spark, "similar-vectors"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.license_passages(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written as WARC records and read back."""
    run_dir = new_run_dir(spark, "page-archives")
    warc.write_warc(_table(spark, data_dir, "pages"), f"{run_dir}/archives")
    records = warc.read_warc(spark, f"{run_dir}/archives", run_dir)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "sound")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also start earlier."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), new_run_dir(spark, "repeated-passages")).drop("kept")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the plain limits and the boosted trees, with the counts that decide it."""
    judged = rules.apply_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), new_run_dir(spark, "quality-rules"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
