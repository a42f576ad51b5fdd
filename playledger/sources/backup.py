"""CSV backups of a batch's deduplicated tables.

Each backup folder holds one table with a header row and a leading ``ordinal``
column: the winning row's position before deduplication. Folders are named by
the batch's minute label and batch id, so two runs in the same minute never
share a folder. Quoting is explicit so commas, quotes, newlines and leading or
trailing spaces survive a round trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.schemas import ALL_TABLES

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

ORDINAL_COLUMN = {"plays": "item_pos", "albums": "item_pos", "artists": "credit_ordinal",
                  "song_artists": "credit_ordinal"}


def label(ts: dt.datetime) -> str:
    """Minute-resolution UTC label, ``dd-MM-yyyy_HH-mm``."""
    aware = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return aware.astimezone(dt.timezone.utc).strftime("%d-%m-%Y_%H-%M")


def backup_path(root: str, batch_id: str, run_ts: dt.datetime, table: str) -> str:
    return f"{root.rstrip('/')}/{label(run_ts)}_{batch_id}/{table}"


def backup_schema(table: str) -> T.StructType:
    spec = ALL_TABLES[table]
    cols = [f for f in spec.schema.fields if f.name not in ("date_time_inserted", "index")]
    return T.StructType([T.StructField("ordinal", T.LongType()), T.StructField("page_id", T.LongType())] + cols)


def backup_frame(df: DataFrame, table: str) -> DataFrame:
    """Shape a deduplicated batch table for its backup: ordinal, page id, columns."""
    schema = backup_schema(table)
    with_ordinal = df.withColumn("ordinal", F.col(ORDINAL_COLUMN[table]).cast("long"))
    return with_ordinal.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def write_backups(batch, root: str, batch_id: str, run_ts: dt.datetime) -> None:
    """Write the four deduplicated batch tables as CSV folders."""
    for table in ("plays", "albums", "artists", "song_artists"):
        out = backup_frame(batch.table(table), table)
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(backup_path(root, batch_id, run_ts, table))


def read_backup(spark: SparkSession, root: str, batch_id: str, run_ts: dt.datetime, table: str) -> DataFrame:
    """Read one backup folder back with the table's types.

    The CSV reader gives null for an empty text. No backed-up text is null, so each null is an empty text again.
    """
    return spark.read.schema(backup_schema(table)).options(**CSV_OPTIONS).csv(
        backup_path(root, batch_id, run_ts, table)
    ).na.fill("")


def backup_exists(spark: SparkSession, root: str, batch_id: str, run_ts: dt.datetime, table: str) -> bool:
    from playledger.sources.fs import exists

    return exists(spark, backup_path(root, batch_id, run_ts, table))
