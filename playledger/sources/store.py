"""The append-only store: four data tables plus cursors, audit and rejects.

Layout: ``<root>/<table>/batch_id=<id>/`` holds the rows one load appended
(plays are further partitioned by ``date``). A finished load leaves a marker, and
running its batch again writes nothing. A load that stopped between table appends
has none: its rerun overwrites only its own folder and computes against the store
without it, so it converges, and a replayed streaming micro-batch neither loses
nor repeats rows. Existing history (tables written by earlier
loads elsewhere) can be layered underneath as read-only ``seed`` paths: they are
read, never copied or modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.schemas import ALL_TABLES, TableSpec
from playledger.sources import fs

BATCH_COLUMN = "batch_id"
#: Seed table (batch_id) of batches that were loaded into the history.
COMMITS = "commits"


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged data: the cluster's checkpoint directory.

    Read from the running context (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting; there is no machine-local fallback.
    """
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged data")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/playledger/{name}-{uuid.uuid4().hex[:12]}"


def observed(df: DataFrame, **metrics) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are collected by the next action."""
    obs = Observation()
    return df.observe(obs, *[m.alias(name) for name, m in metrics.items()]), obs


def observed_rows(obs: Observation, recount) -> int:
    """The observed row count, or ``recount()`` when the optimizer removed the
    observed node (it can prune a subtree it proves empty)."""
    try:
        return int(obs.get["rows"])
    except Exception:
        return int(recount())


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialise a DataFrame as Parquet and read it back, cutting its lineage.

    Later steps then reuse the result instead of recomputing it.
    """
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Stage a DataFrame and return its row count, observed during the write."""
    watched, obs = observed(df, rows=F.count(F.lit(1)))
    staged = stage(watched, path)
    return staged, observed_rows(obs, staged.count)


def empty_like(spark: SparkSession, table: str) -> DataFrame:
    """A typed DataFrame with a table's columns and no rows."""
    return spark.createDataFrame([], ALL_TABLES[table].schema)


class Store:
    """A set of keyed, append-only tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, seed: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = dict(seed or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: str) -> str:
        return f"{self.path(table)}/{BATCH_COLUMN}={batch_id}"

    def stage_path(self, batch_id: str, name: str) -> str:
        return f"{self.root}/_staging/{BATCH_COLUMN}={batch_id}/{name}"

    def _commit_path(self, batch_id: str) -> str:
        return f"{self.root}/_{COMMITS}/{BATCH_COLUMN}={batch_id}"

    def commit(self, batch_id: str) -> None:
        """Mark a batch as loaded, after everything else of it is written."""
        fs.make_dirs(self.spark, self._commit_path(batch_id))

    def is_committed(self, batch_id: str) -> bool:
        if fs.exists(self.spark, self._commit_path(batch_id)):
            return True
        return not self._seed_commits().where(F.col(BATCH_COLUMN) == F.lit(batch_id)).isEmpty()

    def _seed_commits(self) -> DataFrame:
        schema = f"{BATCH_COLUMN} string"
        if COMMITS not in self.seed:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.seed[COMMITS])

    def committed_batches(self) -> DataFrame:
        """batch_id of every finished load."""
        names = fs.children(self.spark, f"{self.root}/_{COMMITS}")
        own = [(name.removeprefix(f"{BATCH_COLUMN}="),) for name in names]
        return self._seed_commits().union(self.spark.createDataFrame(own, f"{BATCH_COLUMN} string")).distinct()

    def create_tables(self) -> None:
        """Create every table folder that does not exist yet (a metadata call each)."""
        for spec in ALL_TABLES.values():
            fs.make_dirs(self.spark, self.path(spec.name))

    @staticmethod
    def _data_columns(spec: TableSpec) -> list[str]:
        """Columns stored in the files; the batch id lives in the folder name."""
        return [c for c in spec.columns if c != BATCH_COLUMN]

    @classmethod
    def _own_schema(cls, spec: TableSpec) -> T.StructType:
        fields = [spec.schema[c] for c in cls._data_columns(spec)]
        return T.StructType(fields + [T.StructField(BATCH_COLUMN, T.StringType())])

    def read(self, table: str, exclude_batch: str | None = None, with_batch: bool = False,
             own_filter=None) -> DataFrame:
        """All rows of a table: the seed history plus every appended batch.

        ``exclude_batch`` leaves out one batch's own appends (partition pruning),
        which is how a rerun of that batch sees the store as it was before it.
        ``own_filter`` is applied to the appended folders only (for example a
        date partition filter, exact there because appended rows take their date
        from their key); seed history is always read whole.
        """
        spec = ALL_TABLES[table]
        if fs.exists(self.spark, self.path(table)):
            own = (
                self.spark.read.schema(self._own_schema(spec))
                .option("basePath", self.path(table))
                .parquet(self.path(table))
            )
        else:
            own = self.spark.createDataFrame([], self._own_schema(spec))
        if exclude_batch is not None:
            own = own.where(F.col(BATCH_COLUMN) != F.lit(exclude_batch))
        if own_filter is not None:
            own = own.where(own_filter)
        data = self._data_columns(spec)
        df = own.select(*data, BATCH_COLUMN)
        if table in self.seed:
            seed = self.spark.read.schema(spec.schema).parquet(self.seed[table])
            batch = F.col(BATCH_COLUMN) if BATCH_COLUMN in spec.columns else F.lit(None).cast("string").alias(BATCH_COLUMN)
            df = seed.select(*data, batch).unionByName(df)
        keep = with_batch or BATCH_COLUMN in spec.columns
        return df.select(*spec.columns, *([BATCH_COLUMN] if keep and BATCH_COLUMN not in spec.columns else []))

    def append(self, df: DataFrame, table: str, batch_id: str) -> int:
        """Write one batch's rows of a table, replacing that batch's earlier attempt.

        Returns the number of rows written, observed during the write. The rows
        may be computed from the store itself: a batch's reads leave out its own
        folder, so writing into that folder cannot change what is being read.
        """
        spec = ALL_TABLES[table]
        out = df.select(*self._data_columns(spec))
        if spec.partition_by:
            # Few files per partition value and batch; Spark splits a value with many rows over several tasks.
            out = out.hint("rebalance", *spec.partition_by)
        out, obs = observed(out, rows=F.count(F.lit(1)))  # after the shuffle, so rerun tasks don't count twice
        if spec.partition_by:
            writer = out.write.mode("overwrite").partitionBy(*spec.partition_by)
        else:
            writer = out.write.mode("overwrite")
        path = self.batch_path(table, batch_id)
        writer.parquet(path)
        schema = out.schema
        return observed_rows(obs, lambda: self.spark.read.schema(schema).parquet(path).count())
