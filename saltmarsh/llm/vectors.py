"""What both vector searches share: reading vectors, dealing them into cells, and ranking what they find.

The rows of a cell are dealt over parts of bounded size, and queries come in blocks, so neither a cell
that holds a large share of all vectors nor a large query set has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 16_384
BLOCK_QUERIES = 8_192


def usable(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column with ``size`` finite components, and their vectors in double precision."""
    rows = np.flatnonzero(pc.equal(pc.list_value_length(column), size).fill_null(False).to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(-1, size) if size else np.zeros((0, 0))
    finite = np.isfinite(vectors).all(axis=1)
    return rows[finite], vectors[finite]


def common_length(df: DataFrame, vector: str) -> tuple[int, int]:
    """The most frequent vector length and its number of rows; (0, 0) without vectors."""
    row = (df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
           .orderBy(F.desc("count"), "size").first())
    return (row[0], row[1]) if row else (0, 0)


def sampled(df: DataFrame, ident: str, vector: str, size: int, total: int, rows: int) -> np.ndarray:
    """Vectors of about ``rows`` rows at most, chosen by a hash of their id."""
    share = min(1_000_000, 1_000_000 * rows // max(total, 1) + 1)
    chosen = df.where(F.pmod(F.xxhash64(F.lit("vectors"), F.col(ident)), F.lit(1_000_000)) < share)
    table = chosen.select(ident, vector).toArrow().sort_by(ident)
    return usable(table.column(vector).combine_chunks(), size)[1]


def pack(vectors: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(vectors, np.float64)], pa.binary())


def unpack(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def parts_of(cells: dict[int, int]) -> dict[int, int]:
    """Into how many parts each cell, given with its rows, is dealt."""
    return {cell: -(-rows // PART_ROWS) for cell, rows in cells.items()}


def search_cells(data: DataFrame, routed: DataFrame, queries: int, parts: dict[int, int],
                 search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], result: str) -> DataFrame:
    """Run ``search`` on every part of every cell with the queries that were ``routed`` to the cell."""
    blocks = queries // BLOCK_QUERIES + 1
    count = F.element_at(F.create_map(*[F.lit(x) for item in parts.items() for x in item]), F.col("cell"))
    dealt = (data.withColumn("part", F.pmod(F.xxhash64("vec_id"), count))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (routed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), count.cast("bigint") - 1)))
             .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")))
    keys = ["cell", "part", "block"]

    def run(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asking.empty:
            return pd.DataFrame({c.split()[0]: [] for c in result.split(", ")})
        return search(rows, asking)

    return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(run, result)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, ties to the smaller ``vec_id``, with their rank from 1."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
