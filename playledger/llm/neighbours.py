"""Approximate nearest neighbours by inner product, with a tree of k-means clusters.

The tree is fitted on a bounded sample, and every vector goes to a leaf. A query visits leaves best bin first: a priority
queue holds nodes by the best product to be expected in them. How many leaves a query visits is calibrated: some queries
are compared with all vectors, and the visits widen until the leaves hold the wanted share of their true neighbours.

Neighbouring leaves lie together in parts of bounded size. A query goes once to each part it visits, and a task holds
one part while queries stream past. Of equal vectors only as many as a result can hold take part, the ones with the
smallest ids, so a vector that occurs millions of times costs no more than one that occurs a few times.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.shared import written

#: Vectors, and bytes of them, that the tree is fitted on at most.
SAMPLE_ROWS, SAMPLE_BYTES = 1 << 16, 64 << 20
BRANCHES = 16
LEAF_ROWS = 256
#: Vectors that a task holds: twice as many at most.
PART_ROWS = 1 << 14
#: Queries that are compared with all vectors to calibrate the visits.
CALIBRATION_QUERIES = 256
#: Queries that are compared with a part at once.
QUERY_BLOCK = 128


class Tree(NamedTuple):
    """Nodes from the root on. ``first`` is a node's first child, ``children`` their number, ``leaf`` a leaf's own number."""

    centre: np.ndarray
    reach: np.ndarray  # what the best of a node's vectors may add to its centre's product, for queries of length 1
    first: np.ndarray
    children: np.ndarray
    leaf: np.ndarray


def _clusters(x: np.ndarray, k: int, draw: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """The cluster of each row by Lloyd's k-means; clusters may be empty."""
    centre = x[draw.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = np.argmax(x @ centre.T - (centre**2).sum(1) / 2, axis=1)
        order = np.argsort(near, kind="stable")
        found, at = np.unique(near[order], return_index=True)
        centre[found] = np.add.reduceat(x[order], at) / np.diff(np.append(at, len(x)))[:, None]
    return near


def fit_tree(sample: np.ndarray, leaf_rows: int) -> Tree:
    """Split the sample into clusters until each has ``leaf_rows`` at most, or only equal vectors."""
    draw, waiting = np.random.default_rng(11), [sample]
    centre, reach, first, children = [], [], [], []
    for x in waiting:
        middle = x.mean(0) if len(x) else np.zeros(sample.shape[1])
        spread = np.sqrt(((x - middle) ** 2).sum(1).mean()) if len(x) else 0.0
        parts = []
        if len(x) > leaf_rows and spread > 1e-9 * np.sqrt((middle**2).sum()):
            near = _clusters(x, min(BRANCHES, len(x)), draw)
            parts = [x[near == k] for k in np.unique(near)]
        centre.append(middle)
        reach.append(spread * np.sqrt(2 * np.log(max(len(x), 2)) / sample.shape[1]))
        first.append(len(waiting))
        children.append(len(parts) if len(parts) > 1 else 0)
        waiting.extend(parts if len(parts) > 1 else [])
    inner = np.array(children) > 0
    return Tree(np.array(centre), np.array(reach), np.array(first), np.array(children), np.where(inner, -1, np.cumsum(~inner) - 1))


def leaves_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf of each row: from the root always to the closest child."""
    node = np.zeros(len(x), np.int64)
    while (inner := np.flatnonzero(tree.children[node])).size:
        for k in np.unique(node[inner]):
            rows = inner[node[inner] == k]
            centre = tree.centre[tree.first[k] : tree.first[k] + tree.children[k]]
            node[rows] = tree.first[k] + np.argmax(x[rows] @ centre.T - (centre**2).sum(1) / 2, axis=1)
    return tree.leaf[node]


def visits(tree: Tree, queries: np.ndarray, sizes: np.ndarray, leaves: int, least: int) -> Iterator[list[int]]:
    """For each query the leaves it visits, the best first: ``leaves``, or more until they hold ``least`` vectors."""
    keys = queries @ tree.centre.T + np.sqrt((queries**2).sum(1))[:, None] * tree.reach
    first, children, leaf, held = tree.first.tolist(), tree.children.tolist(), tree.leaf.tolist(), sizes.tolist()
    for key in (-keys).tolist():
        queue, found, seen = [(key[0], 0)], [], 0
        while queue and (len(found) < leaves or seen < least):
            node = heapq.heappop(queue)[1]
            if children[node]:
                for child in range(first[node], first[node] + children[node]):
                    heapq.heappush(queue, (key[child], child))
            else:
                found.append(leaf[node])
                seen += held[leaf[node]]
        yield found


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _best(close: np.ndarray, query: np.ndarray, x: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` best rows for one query, ties to the smaller id, and their products.

    ``close`` has products that may differ in their last digits. Those that could be among the best are computed again,
    always in the same order, so equal vectors have equal products.
    """
    some = np.flatnonzero(close > -np.inf)
    if len(some) > n:
        edge = np.partition(close[some], len(some) - n)[len(some) - n]
        some = some[close[some] >= edge - 1e-9 * (abs(edge) + np.sqrt((query**2).sum() * (x[some] ** 2).sum(1).max()))]
    score = (x[some] * query).sum(1)
    order = np.lexsort((ids[some], -score))[:n]
    return some[order], score[order]


def _usable(vectors: DataFrame, dims: int | None = None) -> DataFrame:
    """Rows with an id and a vector that isn't zero and has finite components only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = vectors.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return some if dims is None else some.where(F.size("vector") == dims)


def _leaf_rows(rows: DataFrame, tree: Tree, dims: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaves_of(shared.value, _matrix(batch["vector"], dims))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(leaf)], ["id", "vector", "leaf"])

    return rows.select("id", "vector").mapInArrow(place, "id long, vector array<double>, leaf long")


def _true_neighbours(placed: DataFrame, ids: np.ndarray, queries: np.ndarray, n: int) -> pd.DataFrame:
    """The leaves of the ``n`` nearest of all vectors for some queries, found by comparing them with every vector."""
    shared, dims = placed.sparkSession.sparkContext.broadcast(queries), queries.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = [(np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64))] * len(shared.value)
        for batch in batches:
            close, own, leaf = shared.value @ _matrix(batch["vector"], dims).T, batch["id"].to_numpy(), batch["leaf"].to_numpy()
            for k, row in enumerate(close):
                top = np.argpartition(-row, n)[: n + 1] if len(row) > n + 1 else np.arange(len(row))
                score, near, at = (np.concatenate(x) for x in zip(held[k], (row[top], own[top], leaf[top])))
                order = np.lexsort((near, -score))[: n + 1]
                held[k] = score[order], near[order], at[order]
        query = np.repeat(np.arange(len(held)), [len(x[0]) for x in held])
        score, near, at = (np.concatenate(x) for x in zip(*held))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, score, near, at)], ["query", "score", "id", "leaf"])

    own = placed.sparkSession.createDataFrame(pd.DataFrame({"query": np.arange(len(ids)), "own": ids}))
    near = placed.mapInArrow(compare, "query long, score double, id long, leaf long").join(F.broadcast(own), "query").where("id != own")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= n).select("query", "leaf").toPandas()


def _calibrated(placed: DataFrame, queries: DataFrame, tree: Tree, sizes: np.ndarray, n: int, recall: float) -> int:
    """How many leaves queries must visit so that these hold the share ``recall`` of the true neighbours."""
    some = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).toPandas()
    if some.empty:
        return 1
    vectors = np.array(some.vector.tolist(), np.float64)
    truth = _true_neighbours(placed, some.id.to_numpy(), vectors, n)
    wanted = list(truth.itertuples(index=False, name=None))
    leaves = 1
    while wanted and leaves < len(sizes):
        found = [{leaf: k for k, leaf in enumerate(x)} for x in visits(tree, vectors, sizes, leaves, 0)]
        place = np.sort([found[query].get(leaf, len(sizes)) for query, leaf in wanted])
        last = int(place[int(np.ceil(recall * len(place))) - 1])
        if last < len(sizes):
            return last + 1
        leaves *= 2
    return leaves


def _parts(sizes: np.ndarray, part_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The first part of each leaf, and how many it takes: small leaves share one, large ones are split."""
    pieces = -(-sizes // part_rows)
    small = pieces <= 1
    before = np.cumsum(sizes * small) - sizes * small
    first = before // part_rows
    own = int(first[small].max(initial=-1)) + 1
    return np.where(small, first, own + np.cumsum(pieces * ~small) - pieces), np.maximum(pieces, 1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, n: int = 20, recall: float = 0.95, leaf_rows: int = LEAF_ROWS, part_rows: int = PART_ROWS
) -> DataFrame:
    """The ``n`` vectors with the largest inner product that the tree finds for each query.

    Both tables have id and vector (an array of numbers). Returns query_id, rank (from 1), id and score, in double
    precision on the original vectors; ties go to the smaller id. A row with the query's own id is no neighbour. Each
    query gets ``n`` neighbours, or all there are. Rows take no part without an id, or if their vector is null, zero,
    of another length than most, or holds null, NaN or infinity. Rows that repeat an id are neighbours each for
    itself; repeated queries are answered once.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")) for x in (vectors, queries))
    lengths = _usable(vectors).groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    schema = "query_id long, rank int, id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    dims, rows = lengths["dims"], _usable(vectors, lengths["dims"])
    queries = _usable(queries, dims).distinct()

    wanted = min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * dims))
    share = int(min(1.0, wanted / lengths["count"]) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).select("vector").limit(wanted).toArrow()
    points = np.unique(_matrix(sample["vector"].combine_chunks(), dims), axis=0)
    tree = fit_tree(points, max(8, leaf_rows * min(wanted, lengths["count"]) // lengths["count"]))

    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    placed = written(_leaf_rows(rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= n + 1), tree, dims), "vectors")
    counted = placed.groupBy("leaf").count().toPandas()  # a row for each leaf of the tree at most
    sizes = np.zeros(int(tree.leaf.max()) + 1, np.int64)
    sizes[counted.leaf] = counted["count"]

    asked = written(queries.groupBy("vector").agg(F.min("id").alias("id")), "queries")
    leaves = _calibrated(placed, asked, tree, sizes, n, recall)
    first, pieces = _parts(sizes, part_rows)
    parts = spark.createDataFrame(pd.DataFrame({"leaf": np.arange(len(sizes)), "first": first, "pieces": pieces}))
    held = placed.join(F.broadcast(parts), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), F.col("pieces"))).alias("part"), F.lit(False).alias("asks"), "id", "vector", F.array("leaf").alias("leaves")
    )
    shared = spark.sparkContext.broadcast((tree, sizes, first, pieces))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, sizes, first, pieces = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BLOCK):
                block = batch.slice(start, QUERY_BLOCK)
                part, row, of = [], [], []
                for k, found in enumerate(visits(tree, _matrix(block["vector"], dims), sizes, leaves, n + 1)):
                    by_part: dict[int, list[int]] = {}
                    for leaf in found:
                        for p in range(first[leaf], first[leaf] + pieces[leaf]):
                            by_part.setdefault(p, []).append(leaf)
                    part += by_part
                    of += by_part.values()
                    row += [k] * len(by_part)
                columns = [pa.array(part, pa.int64()), pa.array([True] * len(part)), *(block[k].take(pa.array(row, pa.int64())) for k in ("id", "vector"))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(of, pa.list_(pa.int64()))], ["part", "asks", "id", "vector", "leaves"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, x = None, [], np.empty((0, dims))
        for batch in batches:
            parts, asks = batch["part"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                some = batch.slice(a, b - a)
                if part != parts[a]:
                    part, held, x = parts[a], [], np.empty((0, dims))
                if not asks[a]:
                    held.append((_matrix(some["vector"], dims), some["id"].to_numpy(), some["leaves"].flatten().to_numpy()))
                    continue
                if held:
                    x, ids, leaf = (np.concatenate(column) for column in zip(*held))
                    order = np.argsort(leaf, kind="stable")
                    x, ids = x[order], ids[order]
                    own, at = np.unique(leaf[order], return_index=True)
                    spans, held = dict(zip(own.tolist(), zip(at.tolist(), [*at[1:].tolist(), len(ids)]))), []
                if len(x):
                    for start in range(0, some.num_rows, QUERY_BLOCK):
                        yield _answers(some.slice(start, QUERY_BLOCK), x, ids, spans, n + 1, dims)

    asking = asked.select("id", "vector").mapInArrow(ask, "part long, asks boolean, id long, vector array<double>, leaves array<long>")
    met = held.unionByName(asking).repartition("part").sortWithinPartitions("part", "asks")
    best = met.mapInArrow(search, "query long, ids array<long>, scores array<double>").select("query", F.inline(F.arrays_zip("ids", "scores")))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("scores"), "ids"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= n + 1)
    best = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "ids", "scores"))).alias("best"))  # n + 1 at most
    found = queries.withColumnRenamed("id", "query_id").join(asked.withColumnRenamed("id", "query"), "vector").join(best, "query")
    others = F.slice(F.filter("best", lambda x: x["ids"] != F.col("query_id")), 1, n)
    found = found.select("query_id", F.posexplode(others)).select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.ids").alias("id"), F.col("col.scores").alias("score"))
    return found


def _answers(queries: pa.RecordBatch, x: np.ndarray, ids: np.ndarray, spans: dict[int, tuple[int, int]], n: int, dims: int) -> pa.RecordBatch:
    """The best rows of a part for some queries, among the leaves that each visits."""
    q, leaves = _matrix(queries["vector"], dims), queries["leaves"]
    close = np.full((len(q), len(x)), -np.inf)
    row = np.repeat(np.arange(len(q)), leaves.value_lengths().to_numpy())
    leaf = leaves.flatten().to_numpy()
    for k in np.unique(leaf):
        if k in spans:
            (a, b), who = spans[k], row[leaf == k]
            close[who, a:b] = q[who] @ x[a:b].T
    found = [_best(close[k], q[k], x, ids, n) for k in range(len(q))]
    at = pa.array(np.concatenate([[0], np.cumsum([len(some) for some, _ in found])]), pa.int32())
    lists = [pa.ListArray.from_arrays(at, np.concatenate(y)) for y in ([ids[some] for some, _ in found], [score for _, score in found])]
    return pa.RecordBatch.from_arrays([queries["id"], *lists], ["query", "ids", "scores"])


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest others of every 20th row of ``embeddings``: query_id, rank, vec_id, score."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("id % 20 = 0")).withColumnRenamed("id", "vec_id")
