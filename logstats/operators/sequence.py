"""Order-dependent steps inside a shard: running maxima over lines in ``line_no`` order.

A plain window partitioned by shard would send a whole shard to one task, and
one shard may hold a large share of all lines.  Instead every shard is cut
into blocks of ``block_rows`` consecutive line numbers:

1. inside each (shard, block) a window computes the running maximum;
2. the table of per-block maxima (one row per block) gets its own running
   maximum over the blocks of its shard;
3. the two are combined, so each line sees the maximum over all earlier lines.

Re-delivered copies are removed on (shard, block, line) before the rows are
grouped by block; the removal aggregates map-side first, so even a line that
was delivered a huge number of times sends one copy per task over the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstats.functions.times import idiv
from logstats.session import stored

DEFAULT_BLOCK_ROWS = 1 << 16


def distinct_lines_in_blocks(lines: DataFrame, shard: str = "file_id", order: str = "line_no",
                             block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per (shard, line), tagged with its block ``_blk``."""
    blocked = lines.withColumn("_blk", idiv(F.col(order), F.lit(block_rows)))
    return blocked.dropDuplicates([shard, "_blk", order])


def running_max(lines: DataFrame, value: Column, out: str, inclusive: bool,
                shard: str = "file_id", order: str = "line_no",
                block_rows: int = DEFAULT_BLOCK_ROWS, levels: int = 0) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier lines of the same shard (and the line itself
    when ``inclusive``); null when there is none.  Nulls in ``value`` are ignored.

    The maxima of earlier blocks come from a window over the block maxima of
    each shard, one row for ``block_rows`` lines: some 15,000 rows for a
    billion lines.  ``levels`` applies the procedure to the block maxima that
    many times first, for shards larger still.
    """
    tag = f"_rm{levels}"
    blk, v, local, before = f"{tag}_blk", f"{tag}_v", f"{tag}_local", f"{tag}_before"
    lines = lines.withColumn(blk, idiv(F.col(order), F.lit(block_rows)))
    frame_end = Window.currentRow if inclusive else -1
    in_block = Window.partitionBy(shard, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    with_local = lines.withColumn(v, value).withColumn(local, F.max(v).over(in_block))
    per_block = with_local.groupBy(shard, blk).agg(F.max(v).alias(f"{tag}_bmax"))
    if levels > 0:
        per_block = running_max(per_block, F.col(f"{tag}_bmax"), before, inclusive=False, shard=shard,
                                order=blk, block_rows=block_rows, levels=levels - 1)
    else:
        earlier = Window.partitionBy(shard).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        per_block = per_block.withColumn(before, F.max(f"{tag}_bmax").over(earlier))
    joined = with_local.join(per_block.select(shard, blk, before), on=[shard, blk], how="left")
    return joined.withColumn(out, F.greatest(F.col(local), F.col(before))).drop(blk, v, local, before)


def beside_heads(lines: DataFrame, head: Column, shard: str = "file_id", order: str = "line_no",
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``_place``: the block of the nearest head at or before each line; null when there is none.

    ``head`` is true for heads. A head and all lines that follow it share one
    ``_place``, so a window or grouping over (shard, ``_place``) finds them
    together. Only the first and last head of each block are looked up, one
    row for ``block_rows`` lines; the lines themselves are not shuffled for it.
    """
    marked = lines.withColumns({"_blk": idiv(F.col(order), F.lit(block_rows)), "_head": F.when(head, F.col(order))})
    blocks = marked.groupBy(shard, "_blk").agg(F.min("_head").alias("_first"), F.max("_head").alias("_last"))
    earlier = Window.partitionBy(shard).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(blocks.withColumn("_before", idiv(F.max("_last").over(earlier), F.lit(block_rows))), "block_heads")
    placed = marked.join(blocks.drop("_last"), on=[shard, "_blk"], how="left")
    return placed.withColumn("_place", F.when(F.col(order) >= F.col("_first"), F.col("_blk")).otherwise(F.col("_before"))) \
        .drop("_blk", "_head", "_first", "_before")
