"""Small helpers shared by the operators: reading input tables and keyed row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

# Words are runs of anything but the six ASCII white-space characters; bytes.split() without
# arguments cuts UTF-8 text at exactly these.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def crc_remainder(key: str | Column, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus``: a split that never changes."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % modulus


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of ``key`` so that reruns choose the same ones."""
    total = df.count()
    if total <= max_rows:
        return df
    share = int(max_rows / total * 1_000_000)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < share)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
