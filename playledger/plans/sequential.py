"""Loading deliveries one at a time, in arrival order.

Each delivery (page id) is loaded alone against the store as the previous loads
left it, so each load sees every earlier append; the bridge serials keep rising
across loads. The page ids are streamed to the driver in order
(``toLocalIterator``), one partition at a time, never collected whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.plans.load import load_batch
from playledger.sources.store import Store


def sequential_loads(pages: DataFrame, store: Store, batch_prefix: str = "delivery",
                     run_ts: dt.datetime | None = None, tables: tuple[str, ...] | None = None) -> list[str]:
    """Load every distinct page id alone, ascending; return the batch ids used.

    ``tables`` limits each load to some data tables (for example only the bridge,
    when the serial numbering is what is being rebuilt).
    """
    ids = pages.select("page_id").distinct().orderBy("page_id")
    batch_ids = []
    for row in ids.toLocalIterator():
        page_id = row["page_id"]
        batch_id = f"{batch_prefix}-{page_id}"
        one = pages.where(F.col("page_id") == F.lit(page_id))
        load_batch(one, store, batch_id, run_ts=run_ts, tables=tables)
        batch_ids.append(batch_id)
    return batch_ids
