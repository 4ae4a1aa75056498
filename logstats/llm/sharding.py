"""Contiguous shards of nearly equal size in bytes.

The rows are put in one global order, dealt over tasks.  Each task sums the
sizes of its own rows; the totals of the tasks before it, a table with one row
per task, give every row its place in the sum over all rows, which is cut at
equal targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstats.llm.arrow_rows import whole_rows
from logstats.session import stored


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """To rows of (``row``, ``size``) add the task's number, and the rows and bytes before each in the task."""
    rows = size = 0
    task = TaskContext.get().partitionId()
    for batch in batches:
        own = batch.column(1).to_numpy()
        sums = size + np.cumsum(own)
        n = len(own)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(n, task, np.int32)), pa.array(np.arange(rows, rows + n)), pa.array(sums - own)],
            names=["row", "size", "task", "rows_before", "bytes_before"])
        rows += n
        size = int(sums[-1]) if n else size


def assign_shards(docs: DataFrame, shards: int, order: list[str], text: str = "text", size: str | None = None) -> DataFrame:
    """Deal ``docs`` into ``shards`` runs of its rows in the order of the columns ``order``.

    Returns ``row`` (the row of ``docs`` whole), ``size``, ``shard`` from 0 and
    ``slot``, the row's place in its shard from 0.  A row's size is that in the
    column ``size`` or, without one, the bytes of ``text`` in UTF-8 and one for
    its end; a null text has no bytes.
    A shard ends at the row boundary nearest its target, so a row larger than
    a target may leave a neighbouring shard empty.  Nulls come first in the
    order.  Rows that are equal in it keep the order in which they are read
    and may fall into different shards; ``docs`` must read the same when a
    task is repeated, as tables do.
    """
    own = F.col(f"row.`{size}`") if size else F.coalesce(F.octet_length(F.col(f"row.`{text}`").cast("string")), F.lit(0)) + 1
    rows = whole_rows(docs).select("row", own.cast("long").alias("size"), F.monotonically_increasing_id().alias("read"))
    # The place read parts rows that are equal otherwise, however many.
    ordered = rows.orderBy(*[F.col(f"row.`{c}`") for c in order], "read").select("row", "size")
    fields = StructType([*ordered.schema, *StructType.fromDDL("task int, rows_before long, bytes_before long")])
    summed = stored(ordered.mapInArrow(_running_sums, fields), "running_sizes")
    totals = summed.groupBy("task").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    everything = Window.orderBy("task")  # one row for each task
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_first"),
                           F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_first"),
                           F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    # The middle of a row decides; decimals hold the product for any number of shards.
    middle = (2 * (F.col("bytes_first") + F.col("bytes_before")) + F.col("size")).cast("decimal(20,0)")
    shard = F.call_function("div", middle * F.lit(shards), (2 * F.col("all_bytes")).cast("decimal(20,0)"))
    placed = summed.join(totals, "task").select("row", "size", F.least(shard, F.lit(shards - 1)).cast("int").alias("shard"),
                                                (F.col("rows_first") + F.col("rows_before")).alias("place"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(firsts, "shard").select("row", "size", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, order: list[str], text: str = "text") -> None:
    """Write ``docs`` as Parquet folders ``shard=0``, ``shard=1``, ... under ``path``, which must not exist.

    A column of ``docs`` called shard, in any case, gives way to the folders' number.
    """
    placed = assign_shards(docs, shards, order, text=text)
    own = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "shard"]
    placed.select(*own, "shard").write.partitionBy("shard").parquet(path)
