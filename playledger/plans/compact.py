"""Compaction: the store that many small loads left behind, rewritten into few files.

Every table is written once into a new root, data tables with one row per key.
The old store is only read, so a compaction that stops loses nothing; the new
one can be opened once its last marker is written. Loads then go on there: the
rewritten tables are its history, and batches loaded before still count as loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.schemas import ALL_TABLES, DATA_TABLES, TableSpec
from playledger.sources import fs
from playledger.sources.store import BATCH_COLUMN, COMMITS, Store


def one_row_per_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The smallest row of each key, whole: the same one however often it is computed."""
    others = [c for c in spec.columns if c not in spec.key]
    kept = rows.groupBy(*spec.key).agg(F.min(F.struct(*others)).alias("kept"))
    return kept.select(*[F.col(c) if c in spec.key else F.col(f"kept.{c}").alias(c) for c in spec.columns])


def compact_store(store: Store, root: str) -> Store:
    """Rewrite ``store`` into the new folder ``root`` and return the store there.

    Rows of a load that stopped half-way stay in the data tables, and its rerun
    adds what they lack; its log rows are left out, as the rerun writes them again.
    """
    spark, history = store.spark, f"{root.rstrip('/')}/_history"
    commits = store.committed_batches()
    commits.write.parquet(f"{history}/{COMMITS}")
    for spec in ALL_TABLES.values():
        rows = store.read(spec.name)
        if spec in DATA_TABLES:
            rows = one_row_per_key(rows, spec)
        elif BATCH_COLUMN in spec.columns:
            rows = rows.join(commits, BATCH_COLUMN, "left_semi").select(*spec.columns)
        writer = rows.hint("rebalance", *spec.partition_by).write
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(f"{history}/{spec.name}")
    fs.make_dirs(spark, f"{history}/_complete")
    return open_compacted(store, root)


def open_compacted(store: Store, root: str) -> Store:
    """The store that a finished compaction wrote to ``root``."""
    history = f"{root.rstrip('/')}/_history"
    if not fs.exists(store.spark, f"{history}/_complete"):
        raise ValueError(f"no finished compaction in {root}")
    return Store(store.spark, root, {name: f"{history}/{name}" for name in (*ALL_TABLES, COMMITS)})
