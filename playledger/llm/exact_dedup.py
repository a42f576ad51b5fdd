"""Finding documents with equal texts by merging runs of digests as a tree.

Each input partition reduces its digests to one sorted run. In each round, ``FAN_IN`` neighbouring runs become one;
every merge keeps one row per digest, with the document that stays and the number of documents so far. However often
a text occurs, a task meets it at most once per run, and only digests move between machines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.shared import staged

FAN_IN = 16
_KEY = ["text_sha256", "n_bytes"]


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)  # then lower() changes nothing else, and is faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_sha256 of the lower-cased text, n_bytes, and run, the partition that it came from."""
    text = lower_ascii(F.col("text"))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("n_bytes"),
        F.spark_partition_id().alias("run"),
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct text of :func:`text_digests`: keep_id (its largest doc_id) and group_size.

    Texts count as equal when digest and length are. The structure around the id makes Spark sort each run by
    digest and merge sorted runs instead of hashing them.
    """
    runs = digests.agg(F.max("run")).first()[0] or 0
    merged = digests.groupBy("run", *_KEY).agg(F.max(F.struct("doc_id")).alias("keep"), F.count("*").alias("group_size"))
    while runs:
        runs //= FAN_IN
        merged = merged.groupBy((F.col("run") / FAN_IN).cast("int").alias("run"), *_KEY).agg(
            F.max("keep").alias("keep"), F.sum("group_size").alias("group_size")
        )
    return merged.select(*_KEY, F.col("keep.doc_id").alias("keep_id"), "group_size")


def equal_texts(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, which row with an equal text stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Texts are equal when identical after lower-casing
    A-Z; null counts as empty; the largest doc_id stays, and a null doc_id only where its text has no other. Rows
    that repeat both text and doc_id are all marked as kept; :func:`without_copies` leaves one of them.
    """
    digests = staged(text_digests(docs))
    return digests.join(merge_runs(digests), _KEY).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest doc_id, and the columns as they were."""
    digests = staged(text_digests(docs))
    kept = merge_runs(digests).select(F.col("text_sha256").alias("_digest"), F.col("keep_id").alias("_keep"))
    digest, name = F.sha2(lower_ascii(docs["text"]), 256), "_".join(["digest", *docs.columns])  # a name that no column has
    match = (digest == F.col("_digest")) & docs["doc_id"].eqNullSafe(F.col("_keep"))
    out = docs.join(kept, match, "left_semi")
    repeated = digests.groupBy("doc_id", *_KEY).count().where("count > 1")
    return out if repeated.isEmpty() else out.withColumn(name, digest).dropDuplicates(["doc_id", name]).drop(name)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which of each group stays."""
    return equal_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
