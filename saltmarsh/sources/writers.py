"""Sinks: layered catalog tables, snapshots, appends and text manifests.

Every write goes to a fresh, immutable version folder and only then is the catalog table pointed at
it (``ALTER TABLE ... SET LOCATION`` is a single catalog operation). Readers of a table name therefore
see either the old or the new contents, never a half-written mix, and a job that fails before the
switch leaves every table as it was. A rerun replaces a table's contents rather than appending. Old
version folders are left in place for the storage's own retention policy; nothing here deletes data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import pin, range_partitions
from ..session import join_path, new_version, storage_root

MAX_CONCURRENT_WRITES = 8

# The three namespaces of the sensor warehouse and what each holds.
LAYERS = {
    "source_layer": "Flat exports exactly as delivered",
    "transformed_layer": "Cleansed readings: dates, sensor model and serial split out",
    "destination_layer": "Keyed warehouse: dimensions, measurement fact, indicators and alerts",
}


def ensure_layers(spark: SparkSession, layers: dict[str, str] = LAYERS) -> None:
    """Create the namespaces (with their comments) if they do not exist."""
    for name, comment in layers.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} COMMENT '{comment}'")


@dataclass
class TableWrite:
    """One table to publish: its rows and optional layout."""

    df: DataFrame
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    fmt: str = "parquet"


def _prepare(write: TableWrite) -> DataFrame:
    df = write.df
    if write.partition_by or write.sort_by:
        keys = [*write.partition_by, *write.sort_by]
        # Range partitioning on (partition columns, sort columns) gives each task one contiguous slice,
        # so a waterbody with a third of the rows is split over many tasks and each task writes few files.
        # Finding the ranges reads the rows once more, so they are stored first. Sorted rows compress so well that their
        # size on disk says little of the memory that they take; the number of ranges therefore follows the number of rows.
        df = pin(df)
        ranges = range_partitions(df, df.count())
        df = df.repartitionByRange(ranges, *[F.col(k).asc_nulls_last() for k in keys]).sortWithinPartitions(*keys)
    return df


def _columns(schema) -> list[tuple]:
    """Names and types alone: whether a column may be NULL depends on how it was computed."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _register(spark: SparkSession, name: str, path: str, write: TableWrite, schema) -> None:
    """Point catalog table ``name`` at ``path``.

    The table is declared with the full written schema, partition columns included as ordinary
    columns, so the catalog tracks no partition list: the file index discovers the partition folders
    of whichever version the table points at and still prunes them, and switching versions is the
    single statement ``SET LOCATION``.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    if spark.catalog.tableExists(name):
        if _columns(spark.table(name).schema) == _columns(schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=write.fmt, schema=schema)


def publish_tables(spark: SparkSession, tables: dict[str, TableWrite], root: str | None = None) -> dict[str, str]:
    """Write every table to a new version folder, then point each catalog name at its folder.

    ``tables`` maps qualified names (``layer.table``) to :class:`TableWrite`. Returns name -> path.
    All tables are written before any name is switched, so a failure publishes nothing.
    """
    base = storage_root(spark, root)
    version = new_version()
    paths = {name: join_path(base, *name.split(".", 1), version) for name in tables}

    def write_one(name: str):
        write = tables[name]
        writer = _prepare(write).write.format(write.fmt)
        if write.partition_by:
            writer = writer.partitionBy(*write.partition_by)
        writer.save(paths[name])
        if write.fmt == "text":
            return spark.read.format(write.fmt).load(paths[name]).schema
        return write.df.schema

    # Independent tables are written by concurrent Spark jobs, so small tables do not queue behind
    # large ones; the scheduler shares the executors between them.
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, max(1, len(tables)))) as pool:
        schemas = dict(zip(tables, pool.map(write_one, list(tables))))
    for name, write in tables.items():
        _register(spark, name, paths[name], write, schemas[name])
    return paths


def append_rows(df: DataFrame, table: str, defaults: dict | None = None) -> None:
    """Append ``df`` to an existing table by column name, casting to the table's types.

    Columns missing from ``df`` take ``defaults`` (a value or Column per name) or NULL.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    defaults = defaults or {}
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            value = defaults.get(f.name)
            expr = value if hasattr(value, "cast") and not isinstance(value, (str, int, float)) else F.lit(value)
            cols.append(expr.cast(f.dataType).alias(f.name))
    df.select(*cols).write.insertInto(table)


def materialize_snapshot(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
                         sort_by: tuple[str, ...] = (), root: str | None = None) -> str:
    """Store ``df`` as table ``name`` by full rewrite (a refresh is simply another call)."""
    return publish_tables(spark, {name: TableWrite(df, partition_by, sort_by)}, root)[name]


def write_text_table(spark: SparkSession, lines: DataFrame, name: str, order_by: str, text_col: str,
                     root: str | None = None) -> str:
    """Store one text line per row, in ``order_by`` order, as the text table ``name``."""
    ordered = lines.orderBy(order_by).select(F.col(text_col).alias("value"))
    return publish_tables(spark, {name: TableWrite(ordered, fmt="text")}, root)[name]
