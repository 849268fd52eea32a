"""Dense surrogate keys and size-checked lookup joins.

Dense numbering follows a total order over the rows, so it needs a global sort. A table of proven
small size (a dimension) is sorted inside one task. A larger one would overload that task, so it is
numbered thus:

1. store the rows, cut them into ranges by their number and sort each,
2. store every row with its sorted partition and its position in it as a table in the shared
   checkpoint folder, which cuts lineage: the range boundaries, which Spark samples, can no longer
   change when a task is retried on another executor,
3. count the stored rows of every partition (one small row per partition),
4. add each partition's running offset to the row's stored position.

Only step 3's per-partition counts reach the driver, and their number is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import uuid

from ..session import checkpoint_dir, join_path

# Largest lookup side that is shipped to every task. Above it a shuffle join is used instead.
BROADCAST_MAX_ROWS = 1_000_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    cols = []
    for c in order_by:
        col = F.col(c) if isinstance(c, str) else c
        cols.append(col.asc_nulls_last() if isinstance(c, str) else col)
    return cols


# Largest row count numbered inside one task. Above it rows are numbered by range partitions.
SINGLE_TASK_MAX_ROWS = 1_000_000

# Most rows that one task sorts on average: some 100 bytes each in memory, a few hundred with many texts.
SORTED_TASK_ROWS = 500_000


def dense_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    start: int = 1,
    id_type: str = "bigint",
    size_hint: int | None = None,
    known_rows: int | None = None,
) -> tuple[DataFrame, int]:
    """Number rows densely from ``start`` in ascending ``order_by`` order, NULLs last.

    Returns the numbered rows (id column first) and the row count. Rows that tie on every ordering
    column receive consecutive ids in an unspecified order, so callers order by every column whose
    value they keep; the numbered table is then the same on every recomputation.

    ``size_hint`` is a proven upper bound on the row count (for example the number of distinct
    values a dimension was built from). At most ``SINGLE_TASK_MAX_ROWS`` rows are sorted and numbered
    in one task and pinned with :func:`pin`; anything larger, or of unknown size, takes the distributed
    path. ``known_rows`` is the exact row count of an input that is already pinned: such a small input
    is numbered lazily, since sorting it again always gives the same numbering.
    """
    others = [c for c in df.columns if c != id_col]
    if known_rows is not None and known_rows <= SINGLE_TASK_MAX_ROWS:
        numbered = (
            df.coalesce(1)
            .sortWithinPartitions(*_order_columns(order_by))
            .withColumn(id_col, (F.monotonically_increasing_id() + F.lit(start)).cast(id_type))
            .select(id_col, *others)
        )
        return numbered, known_rows
    if size_hint is not None and size_hint <= SINGLE_TASK_MAX_ROWS:
        numbered = (
            df.coalesce(1)
            .sortWithinPartitions(*_order_columns(order_by))
            .withColumn(id_col, (F.monotonically_increasing_id() + F.lit(start)).cast(id_type))
            .select(id_col, *others)
        )
        pinned = pin(numbered)
        return pinned, pinned.count()
    return _dense_ids_distributed(df, id_col, order_by, start, id_type, others)


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: later plans read the stored rows instead of recomputing them, and a lost
    executor re-reads files rather than recomputing upstream work. Row order is not kept, so callers
    that need an order sort after pinning.
    """
    spark = df.sparkSession
    folder = join_path(checkpoint_dir(spark), f"pinned-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def range_partitions(df: DataFrame, rows: int) -> int:
    """Into how many ranges to sort ``rows`` rows: enough to use every core and for each to fit a task's memory."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // SORTED_TASK_ROWS))


def _dense_ids_distributed(df, id_col, order_by, start, id_type, others) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    folder = join_path(checkpoint_dir(spark), f"dense-{uuid.uuid4().hex}")
    # The sort reads its rows twice (boundary sampling, then the shuffle), so they are stored first. Their number
    # then costs nothing, and with it the ranges are cut so that none has to be spilled.
    staged = pin(df)
    rows, order = staged.count(), _order_columns(order_by)
    pid = F.spark_partition_id()
    ordered = staged.repartitionByRange(range_partitions(df, rows), *order).sortWithinPartitions(*order).select(
        "*",
        pid.alias("__dense_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _ROW_BITS)).alias("__dense_pos"),
    )
    # Each row's sorted partition and position are stored with it in the shared checkpoint folder, so
    # the numbering below no longer depends on how the sort partitioned the rows.
    ordered.write.parquet(folder)
    stored = spark.read.schema(ordered.schema).parquet(folder)
    # One row per sorted partition: bounded by the partition count, not by the data.
    counts = {r[0]: r[1] for r in stored.groupBy("__dense_pid").count().collect()}
    offsets, running = [], start
    for p in range(max(counts, default=0) + 1):
        offsets.append(F.lit(running).cast("bigint"))
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*offsets), F.col("__dense_pid") + 1)
    numbered = stored.withColumn(id_col, (offset + F.col("__dense_pos")).cast(id_type))
    return numbered.select(id_col, *others), rows


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table, broadcasting the lookup only when its size is proven small.

    ``lookup_rows`` is the lookup's row count when the caller already knows it (dense numbering
    returns it for free); otherwise it is counted here. Beyond ``BROADCAST_MAX_ROWS`` the join is left
    to a shuffle join, which adaptive execution splits if a key is skewed.
    """
    if lookup_rows is None:
        lookup_rows = lookup.count()
    side = F.broadcast(lookup) if lookup_rows <= BROADCAST_MAX_ROWS else lookup
    return rows.join(side, on, how)
