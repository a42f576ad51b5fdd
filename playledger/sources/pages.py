"""Reading landed pages, either already parsed (Parquet) or as raw JSON lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.schemas import (
    CORRUPT_COLUMN,
    ITEMS_TYPE,
    LANDED_JSON_SCHEMA,
    LANDED_LINES_SCHEMA,
    PAGE_SCHEMA,
)

PAGE = "page"
CORRUPT = "corrupt"
NOT_A_PAGE = "not_a_page"


# Inputs with fewer splits than this (each at most spark.sql.files.maxPartitionBytes)
# count as small enough to redistribute.
SMALL_INPUT_SPLITS = 64


def spread(df: DataFrame) -> DataFrame:
    """Give a small scan one round-robin repartition to the default parallelism.

    Per-item validation is row-local and CPU-bound; an input of a few row groups
    would otherwise run it in a handful of tasks. Only scans with fewer than
    ``SMALL_INPUT_SPLITS`` splits (and fewer than the cluster has cores) are
    redistributed, so the shuffle is bounded by a few gigabytes whatever the
    cluster size, and large inputs are left untouched.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without RDD access plan the scan as it is
    return df.repartition(target) if splits < min(target, SMALL_INPUT_SPLITS) else df


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan parsed pages with the declared nested schema (no inference)."""
    return spread(spark.read.schema(PAGE_SCHEMA).parquet(path))


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed JSON text lines: file name, 1-based line number and the raw line."""
    return spread(spark.read.schema(LANDED_LINES_SCHEMA).parquet(path))


#: Only what the JSON standard allows.
STRICT_JSON = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false",
}


def _with_open_texts(kind: T.DataType) -> T.DataType:
    """The type with every string as a variant, which keeps the value's own JSON type."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(x.name, x.dataType if x.name == CORRUPT_COLUMN else _with_open_texts(x.dataType)) for x in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_open_texts(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _has_other_than_text(value: Column, kind: T.DataType) -> Column:
    """Whether any variant in ``value`` stands where ``kind`` declares a string, and holds neither a string nor null."""
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.exists(value, lambda x: _has_other_than_text(x, kind.elementType)), F.lit(False))
    if isinstance(kind, T.StructType):
        found = [_has_other_than_text(value.getField(x.name), x.dataType) for x in kind if not isinstance(x.dataType, (T.LongType, T.BooleanType))]
        return reduce(or_, found)
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def _status(doc: Column, line: Column) -> Column:
    """Tell pages from broken lines.

    A line the parser could not fit to the declared types keeps its text in the
    corrupt-record column. A well-formed top-level value that is not an object
    (an array or a scalar) is valid JSON without the page fields.
    """
    corrupt = doc.getField(CORRUPT_COLUMN).isNotNull()
    is_object = F.ltrim(line).startswith("{")
    valid_json = F.get_json_object(line, "$").isNotNull()
    has_fields = (
        doc.getField("listener_id").isNotNull()
        & doc.getField("page_id").isNotNull()
        & doc.getField("items").isNotNull()
    )
    return (
        F.when(corrupt & (is_object | ~valid_json), F.lit(CORRUPT))
        .when(corrupt, F.lit(NOT_A_PAGE))
        .when(has_fields, F.lit(PAGE))
        .otherwise(F.lit(NOT_A_PAGE))
    )


def _is_one_document(line: Column) -> Column:
    """Whether the whole line is one JSON value.

    The JSON reader stops after the first value, so two pages on one line, or text after a page, would go unseen. As a
    value of an object, the line must leave that object's other key, which no line can foresee, in its place.
    """
    end = F.xxhash64(line).cast("string")
    keys = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit(',"'), end, F.lit('":0}')))
    return F.coalesce(keys == F.array(F.lit("line"), end), F.lit(False))


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-blank line against the declared page schema.

    Returns file_name, line_no, line, status (page, corrupt or not_a_page) and,
    for pages, listener_id, page_id and items. A declared field of another JSON
    type makes a line corrupt; unknown fields are ignored, repeated ones too. Blank
    and white-space-only lines are dropped.
    """
    doc = F.from_json(F.col("line"), _with_open_texts(LANDED_JSON_SCHEMA), STRICT_JSON)
    parsed = lines.where(F.col("line").rlike(r"\S")).select(
        "file_name", "line_no", "line", doc.alias("doc")
    )
    declared = T.StructType([x for x in LANDED_JSON_SCHEMA if x.name != CORRUPT_COLUMN])
    fits = _is_one_document(F.col("line")) & ~_has_other_than_text(F.col("doc"), declared)
    status = F.when(fits, _status(F.col("doc"), F.col("line"))).otherwise(F.lit(CORRUPT))
    is_page = status == F.lit(PAGE)
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        F.when(is_page, F.col("doc.listener_id").cast("string")).alias("listener_id"),
        F.when(is_page, F.col("doc.page_id")).alias("page_id"),
        F.when(is_page, F.col("doc.items").cast(ITEMS_TYPE)).alias("items"),
    )


def read_landed_pages(parsed: DataFrame) -> DataFrame:
    """The line report: status plus page id, listener and item count of pages."""
    return parsed.select(
        "file_name",
        "line_no",
        "status",
        "page_id",
        "listener_id",
        F.size("items").alias("item_count"),
    ).withColumn("item_count", F.when(F.col("status") == PAGE, F.col("item_count")))


def landed_pages(parsed: DataFrame) -> DataFrame:
    """Pages from parsed lines, shaped like the parsed page table (no landing time)."""
    return parsed.where(F.col("status") == PAGE).select(
        "listener_id", "page_id", F.lit(None).cast("timestamp").alias("fetched_at"), "items"
    )


def broken_lines(parsed: DataFrame) -> DataFrame:
    """Lines that form no page, with file and line number for the rejects table."""
    return parsed.where(F.col("status") != PAGE).select("file_name", "line_no", "status", "line")
