"""The folder that Spark's driver and all executors share, and files that tasks write there."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``. Only a local session may lack it; it then gets a folder of its own."""
    context = spark.sparkContext
    current = context.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if configured is None:
            if not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            configured = "file://" + tempfile.mkdtemp(prefix="playledger-")
        context.setCheckpointDir(configured)
    return (configured or current).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, with the rows in the shared folder, so lost executors cost nothing.

    Spark deletes the files once nothing refers to them where ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`staged`, as a Parquet table, which takes less space for many rows."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str):
    """The pyarrow file system of a path in the shared folder, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "file://", 1))


def write_file(uri: str, chunks) -> int:
    """Write ``chunks`` of bytes to ``uri`` and return their total length.

    The file appears under its name only when complete, and a task that runs twice replaces it by an equal one.
    """
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    attempt, size = f"{path}.{uuid.uuid4().hex}", 0
    with store.open_output_stream(attempt) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    store.move(attempt, path)
    return size


def mapped(uri: str, kind: str, n: int) -> np.ndarray:
    """The file's ``n`` numbers, memory-mapped: pages are read when touched, and dropped when memory is short.

    A file in a remote store is first copied to the task's own temporary folder, where it has no name any more and
    vanishes with the mapping.
    """
    from pyarrow import fs

    if not n:
        return np.empty(0, kind)
    store, path = open_store(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r", shape=(n,))
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while chunk := source.read(8 << 20):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, kind, "r", shape=(n,))
