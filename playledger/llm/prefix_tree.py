"""The tree of common beginnings of conversations, and what sharing them saves.

Every node is a sequence of turns with which conversations begin. Its subtree is summed up by the Euler-tour technique:
a tour enters and leaves each node once, so a subtree is one stretch of it. The tour is a linked list. Its arcs are ranked
by contraction: in each round coins decide which arcs their predecessor takes over, a quarter of them, until a short list
is left; then the rounds are undone. Sums along the ranked tour give the sums of all subtrees at once.

Nodes are named by their smallest conversation and their depth, which no other node shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.ordered import Run, in_order, scan
from playledger.llm.shared import written
from playledger.llm.textbatch import mix

#: Arcs that are ranked by one task, once contraction has come that far.
SHORT_LIST = 1 << 15
#: Conversations of a block share the beginning of its first one, of which they take up to ``SHARED_TURNS - 1`` turns.
BLOCK, SHARED_TURNS = 100, 6
_ROUNDS_A_PLAN = 8


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in its conversation: conv_id, place, a and b (128 bits of hash), and length.

    Turns go by ``turn`` (null first), then role and text. A null role or text is empty. Rows without conv_id drop out.
    """
    role, text = (F.coalesce(F.col(k).cast("string"), F.lit("")) for k in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    turns = turns.withColumns({"a": F.xxhash64("role", "text"), "b": F.xxhash64(F.lit(1), "role", "text"), "length": F.char_length("text").cast("long")})
    columns = ["conv_id", "a", "b", "length"]

    def number(batch: pa.RecordBatch, run: Run) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(batch[k] for k in columns), pa.array(run.place)], [*columns, "place"])

    ordered = in_order(turns, ["conv_id", "turn", "role", "text"], columns)
    return scan(ordered, ["conv_id"], number, "conv_id long, a long, b long, length long, place long", "a").drop("partition")


def with_shared_beginnings(turns: DataFrame) -> DataFrame:
    """Let the conversations of each block begin like its first one, for a number of turns that their id decides.

    ``turns`` is what :func:`ordered_turns` returns; the result has the same columns, and one more row for each
    conversation, with a null place, so that those without turns don't vanish.
    """
    taken = F.crc32(F.col("conv_id").cast("string")) % SHARED_TURNS
    columns = ["conv_id", "source", "place", "a", "b", "length"]
    own = turns.withColumn("source", F.lit(2)).where(F.col("place") >= taken).select(columns)
    each = turns.where("place = 0").select("conv_id", (F.col("conv_id") - F.col("conv_id") % BLOCK).alias("first"), taken.alias("taken"))
    first = turns.where((F.col("conv_id") % BLOCK == 0) & (F.col("place") < SHARED_TURNS)).withColumnRenamed("conv_id", "first")
    shared = each.join(first, "first").where("place < taken").withColumn("source", F.lit(1)).select(columns)
    start = each.select("conv_id", F.lit(0).alias("source"), F.lit(None).cast("long").alias("place"), *(F.lit(0).cast("long").alias(k) for k in ("a", "b", "length")))
    return start.unionByName(shared).unionByName(own)


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: conv_id, depth, its hash (a, b), the hash without its last turn, length, ends."""
    names = ["conv_id", "depth", "a", "b", "a_before", "b_before", "length", "ends"]

    def with_place(batch: pa.RecordBatch, run: Run) -> pa.RecordBatch:
        place = run.place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        placed = [np.where(run.place, mix(batch[k].to_numpy().view(np.uint64) + place).view(np.int64), 0) for k in ("a", "b")]
        return pa.RecordBatch.from_arrays([batch["conv_id"], *map(pa.array, (run.place, *placed)), batch["length"]], [*names[:4], "length"])

    def hashes(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [batch[k].to_numpy() for k in ("a", "b")]

    def follow(batch: pa.RecordBatch, run: Run) -> pa.RecordBatch:
        with_own = [x + y for x, y in zip(run.totals, hashes(batch))]
        columns = [batch["conv_id"], batch["depth"], *map(pa.array, (*with_own, *run.totals)), batch["length"], pa.array(run.last.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names)

    ordered = in_order(turns, ["conv_id", "source", "place"], ["conv_id", "a", "b", "length"])
    placed = scan(ordered, ["conv_id"], with_place, "conv_id long, depth long, a long, b long, length long", "a")
    return scan(placed, ["conv_id"], follow, ", ".join(f"{k} long" for k in names), "a", hashes)


def _nodes(beginnings: DataFrame) -> DataFrame:
    """One row per node: conv_id, depth, a, b, n_convs, ends, length, parent."""
    same = ["depth", "a", "b"]
    nodes = beginnings.groupBy(same).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("ends").alias("ends"), *(F.first(k).alias(k) for k in ("length", "a_before", "b_before"))
    )
    nodes = written(nodes, "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("a_before"), F.col("b").alias("b_before"), F.col("conv_id").alias("parent"))
    return nodes.join(above, ["depth", "a_before", "b_before"], "left").drop("a_before", "b_before")


def _enter(depth: Column) -> Column:
    return 2 * depth


def _leave(depth: Column) -> Column:
    return 2 * depth + 1


def euler_tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The arcs of a tour through the tree as a linked list, and each inner node's number of children.

    ``nodes`` has conv_id, depth, parent (the parent's conv_id, null for the root) and leaf. Children follow in order
    of their conv_id. An arc is named by conv_id and step: twice its node's depth, and 1 more where it leaves the node.
    The list has conv_id, step, next_id and next_step, null at its end.
    """
    names = ["conv_id", "depth", "parent", "previous", "place", "last"]

    def siblings(batch: pa.RecordBatch, run: Run) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(batch[k] for k in names[:3]), *map(pa.array, (run.previous, run.place, run.last.astype(np.int64)))], names)

    ordered = in_order(nodes.where("depth > 0"), ["parent", "depth", "conv_id"], ["conv_id", "depth", "parent"])
    family = written(scan(ordered, ["parent", "depth"], siblings, ", ".join(f"{k} long" for k in names), "conv_id"), "siblings")
    depth, eldest = F.col("depth"), F.col("place") == 0
    arc = lambda *x: [y.cast("long").alias(k) for k, y in zip(("conv_id", "step", "next_id", "next_step"), x)]
    null = F.lit(None)
    tour = [
        family.select(*arc(F.when(eldest, F.col("parent")).otherwise(F.col("previous")), F.when(eldest, _enter(depth - 1)).otherwise(_leave(depth)), F.col("conv_id"), _enter(depth))),
        family.where("last = 1").select(*arc(F.col("conv_id"), _leave(depth), F.col("parent"), _leave(depth - 1))),
        nodes.where("leaf").select(*arc(F.col("conv_id"), _enter(depth), F.col("conv_id"), _leave(depth))),
        nodes.where("depth = 0").select(*arc(F.col("conv_id"), _leave(depth), null, null)),
    ]
    children = family.where("last = 1").select(F.col("parent").alias("conv_id"), (depth - 1).alias("depth"), (F.col("place") + 1).alias("n_children"))
    return tour[0].union(tour[1]).union(tour[2]).union(tour[3]), children


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arcs = {(x["conv_id"], x["step"]): x for batch in batches for x in batch.to_pylist()}
    later = {(x["next_id"], x["next_step"]) for x in arcs.values()}
    at, position, found = next(iter(arcs.keys() - later), None), 0, []
    while at in arcs:
        found.append({"conv_id": at[0], "step": at[1], "position": position})
        at, position = (arcs[at]["next_id"], arcs[at]["next_step"]), position + arcs[at]["length"]
    if len(found) < len(arcs):
        raise ValueError("the arcs are not one list")
    yield pa.RecordBatch.from_pylist(found, pa.schema([(k, pa.int64()) for k in ("conv_id", "step", "position")]))


def rank_list(arcs: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """The position (from 0) of every arc of a linked list: conv_id, step, position.

    ``arcs`` has conv_id, step, next_id and next_step, which are null for the last one. In a round, an arc whose coin
    shows heads takes over the next one if that shows tails; what it took over stays in its row. Lists of ``short``
    arcs are walked by one task.
    """
    left, rounds = written(arcs.withColumn("length", F.lit(1).cast("long")), "tour"), []
    names = ["conv_id", "step", "next_id", "next_step", "length"]
    while left.count() > short:
        coin = lambda *of: F.xxhash64(*of, F.lit(len(rounds))) % 2 != 0
        tails, next_tails = coin("conv_id", "step"), F.col("next_id").isNotNull() & coin("next_id", "next_step")
        took = {k: F.lit(None).cast("long") for k in ("gone_id", "gone_step", "gone_after")}
        heads = left.where(~tails)
        taking = heads.where(next_tails).select(F.col("conv_id").alias("by_id"), F.col("step").alias("by_step"), F.col("next_id").alias("conv_id"), F.col("next_step").alias("step"), F.col("length").alias("before"))
        met = left.where(tails).join(taking, ["conv_id", "step"], "left")
        taken = F.col("by_id").isNotNull()
        met = met.select(
            F.coalesce("by_id", "conv_id").alias("conv_id"), F.coalesce("by_step", "step").alias("step"), "next_id", "next_step", (F.col("length") + F.coalesce("before", F.lit(0))).alias("length"),
            F.when(taken, F.col("conv_id")).alias("gone_id"), F.when(taken, F.col("step")).alias("gone_step"), F.col("before").alias("gone_after"),
        )
        rounds.append(written(heads.where(~next_tails).select(*names, *(x.alias(k) for k, x in took.items())).union(met), "tour"))
        left = rounds[-1].select(names)
    ranked = left.repartition(1).mapInArrow(_walk, "conv_id long, step long, position long")
    for k, arcs in enumerate(reversed(rounds), 1):
        both = arcs.join(ranked, ["conv_id", "step"]).select(
            F.inline(F.array(F.struct("conv_id", "step", "position"), F.struct(F.col("gone_id").alias("conv_id"), F.col("gone_step").alias("step"), (F.col("position") + F.col("gone_after")).alias("position"))))
        )
        ranked = both.where("conv_id is not null")
        if k % _ROUNDS_A_PLAN == 0:
            ranked = written(ranked, "ranks")
    return ranked


def subtree_sums(nodes: DataFrame, tour: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """Leaves and savings of each node's subtree, itself included: conv_id, depth, n_leaves, saved_tokens."""
    depth = F.floor(F.col("step") / 2).cast("long")
    arcs = rank_list(tour, short).withColumn("depth", depth).join(nodes.select("conv_id", "depth", "leaf", "saved"), ["conv_id", "depth"])
    enters = F.col("step") % 2 == 0
    arcs = arcs.select("conv_id", "step", "position", *(F.when(enters, F.col(k).cast("long")).otherwise(0).alias(k) for k in ("leaf", "saved")))
    names = ["conv_id", "step", "leaves", "savings"]

    def before(batch: pa.RecordBatch, run: Run) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch["conv_id"], batch["step"], *map(pa.array, run.totals)], names)

    ordered = in_order(arcs, ["position"], ["conv_id", "step", "leaf", "saved"])
    sums = scan(ordered, [], before, ", ".join(f"{k} long" for k in names), "step", lambda batch: [batch[k].to_numpy() for k in ("leaf", "saved")])
    gained = lambda k: F.sum(F.when(enters, -F.col(k)).otherwise(F.col(k)))
    return sums.groupBy("conv_id", depth.alias("depth")).agg(gained("leaves").alias("n_leaves"), gained("savings").alias("saved_tokens"))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that share a key (a, b, depth), in ascending order and joined by commas.

    Tasks first join stretches of ids, as one key may have most of them; then one task per key reads its stretches in
    order, one at a time.
    """
    key = ["depth", "a", "b"]
    schema = "depth long, a long, b long, first long, ids string"

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for x in batches if x.num_rows):
            of, ids = np.stack([batch[k].to_numpy() for k in key]), batch["conv_id"].to_pylist()
            at = [0, *(np.flatnonzero((of[:, 1:] != of[:, :-1]).any(0)) + 1).tolist()]
            text = [",".join(map(str, ids[a:b])) for a, b in zip(at, [*at[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([*map(pa.array, of[:, at]), pa.array([ids[k] for k in at], pa.int64()), pa.array(text)], [*key, "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            found = []
            for *of, ids in zip(*(batch[k].to_pylist() for k in (*key, "ids"))):
                if of == now:
                    digest.update(b"," + ids.encode())
                    continue
                found += [(*now, digest.hexdigest())] if now else []
                now, digest = of, hashlib.sha256(ids.encode())
            yield _digest_rows(found)
        yield _digest_rows([(*now, digest.hexdigest())] if now else [])

    parts = ends.select(*key, "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id").mapInArrow(stretches, schema)
    return parts.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(digests, "depth long, a long, b long, ends_sha256 string")


def _digest_rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.string())], ["depth", "a", "b", "ends_sha256"])


def prefix_tree(turns: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """The tree of all beginnings of the conversations in ``turns``, as :func:`with_shared_beginnings` returns them.

    Returns for each node conv_id (its smallest member), depth, parent_conv_id, n_convs (conversations that begin
    so), n_children, n_leaves and saved_tokens of its subtree, and ends_sha256 of the members that end there. Saved are
    the characters of a node's last turn, once for each member but one. Equal conversations share all nodes. No
    conversations give no rows.
    """
    beginnings = written(_beginnings(turns), "beginnings")
    leaf, saved = F.col("ends") == F.col("n_convs"), (F.col("n_convs") - 1) * F.col("length")
    nodes = written(_nodes(beginnings).withColumns({"leaf": leaf, "saved": saved}), "tree")
    tour, children = euler_tour(nodes)
    node = ["conv_id", "depth"]
    found = nodes.join(subtree_sums(nodes, tour, short), node).join(children, node, "left")
    found = found.join(id_digests(beginnings.where("ends = 1")), ["depth", "a", "b"], "left")
    none = F.lit(hashlib.sha256().hexdigest())
    return found.select(
        *node, F.col("parent").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )


def conversation_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix tree of ``conversations``, where those of each hundred share the beginning of its first one."""
    turns = written(ordered_turns(spark.read.parquet(f"{sf_dir}/conversations.parquet")), "turns")
    return prefix_tree(with_shared_beginnings(turns))
