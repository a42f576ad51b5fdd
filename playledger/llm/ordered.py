"""Places and running totals in tables that are sorted as a whole, however many partitions a group of rows spans.

A first pass sums up each partition in one small row. From these the driver works out what lies before and after every
partition, and a second pass starts there. So one group may hold most of a table, and still no task reads all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.shared import staged


class Run(NamedTuple):
    """What a batch's rows have before them: the row itself isn't counted."""

    place: np.ndarray  # rows before it in its group
    totals: list[np.ndarray]  # of these rows
    last: np.ndarray  # whether the next row belongs to another group
    previous: np.ndarray  # ``keep`` of the row before, in whatever group


class _State(NamedTuple):
    group: tuple | None = None
    place: int = 0
    totals: tuple = ()
    keep: int = 0


def in_order(rows: DataFrame, keys: list[str], columns: list, partitions: int | None = None) -> DataFrame:
    """The table's ``columns`` in ascending order of ``keys`` (null first), over partitions of about equal size.

    Spark chooses how many partitions there are, unless ``partitions`` says it. The column ``partition`` numbers them,
    as a task's own number is another one where tables are put together.
    """
    columns = [*columns, F.spark_partition_id().alias("partition")]
    return staged(rows.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys).select(*columns))


def _columns(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([batch[k].to_numpy().astype(np.int64) for k in names]) if names else np.empty((0, batch.num_rows), np.int64)


def _runs(batches: Iterator[pa.RecordBatch], group: list[str], values: Callable, keep: str, state: _State, after: tuple | None) -> Iterator[tuple]:
    """Each batch with its :class:`Run` and the state behind it; ``after`` is the group that follows the last row."""
    waiting = None
    for batch in (x for x in batches if x.num_rows):
        of, index = _columns(batch, group), np.arange(batch.num_rows)
        differs = (of[:, 1:] != of[:, :-1]).any(0)
        if waiting:
            waiting[1].last[-1] = waiting[2].group != tuple(of[:, 0])
            yield waiting
        start = np.maximum.accumulate(np.where(np.append(state.group != tuple(of[:, 0]), differs), index, -1))
        goes_on = start < 0
        place = np.where(goes_on, index + state.place, index - start)
        totals, own = [], values(batch)
        for k, x in enumerate(own):
            before = np.cumsum(x) - x  # wraps around beyond 64 bits
            carried = np.array([state.totals[k] if state.totals else 0])
            totals.append(np.where(goes_on, before + carried, before - before[start]))
        kept = batch[keep].to_numpy()
        run = Run(place, totals, np.append(differs, True), np.append(kept.dtype.type(state.keep), kept[:-1]))
        state = _State(tuple(of[:, -1].tolist()), int(place[-1]) + 1, tuple(int((x + y)[-1]) for x, y in zip(totals, own)), int(kept[-1]))
        waiting = batch, run, state
    if waiting:
        waiting[1].last[-1] = waiting[2].group != after
        yield waiting


def scan(ordered: DataFrame, group: list[str], make: Callable, schema: str, keep: str, values: Callable = lambda batch: []) -> DataFrame:
    """``make(batch, run)`` for all batches of a table that :func:`in_order` returned, or this function made of it.

    ``make`` returns a row for each of the batch's, in their order; the column ``partition`` is added.

    ``group`` names whole-number columns the table is sorted by, ``keep`` is a whole-number column, and
    ``values(batch)`` gives the 64-bit arrays whose running totals are asked for.
    """

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = state = None
        for batch, _, state in _runs(batches, group, values, keep, _State(), None):
            first = _columns(batch.slice(0, 1), group)[:, 0].tolist() if first is None else first
        if state:
            row = {"part": batch["partition"][0].as_py(), "first": first, "last": list(state.group)}
            yield pa.RecordBatch.from_pylist([row | {"place": state.place, "totals": list(state.totals), "keep": state.keep}], _PARTS)

    parts = sorted(ordered.mapInArrow(sum_up, "part int, first array<long>, last array<long>, place long, totals array<long>, keep long").collect())
    starts, state = {}, _State()
    for k, x in enumerate(parts):
        starts[x.part] = state, tuple(parts[k + 1].first) if k + 1 < len(parts) else None
        goes_on = tuple(x.first) == tuple(x.last) == state.group  # one group that began earlier
        totals = [(a + b + 2**63) % 2**64 - 2**63 for a, b in zip(x.totals, state.totals)] if goes_on else x.totals
        state = _State(tuple(x.last), x.place + state.place * goes_on, tuple(totals), x.keep)
    shared = ordered.sparkSession.sparkContext.broadcast(starts)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((x for x in batches if x.num_rows), None)
        if first is not None:
            state, after = shared.value[first["partition"][0].as_py()]
            for batch, run, _ in _runs(chain([first], batches), group, values, keep, state, after):
                yield make(batch, run).append_column("partition", batch["partition"])

    return ordered.mapInArrow(work, f"{schema}, partition int")


_PARTS = pa.schema(
    [("part", pa.int32()), ("first", pa.list_(pa.int64())), ("last", pa.list_(pa.int64())), ("place", pa.int64()), ("totals", pa.list_(pa.int64())), ("keep", pa.int64())]
)
