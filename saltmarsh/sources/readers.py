"""Readers for the flat exports and for folders of Parquet tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import dense_ids, pin
from ..session import table_path
from . import schemas

# CSV files up to this length are read by one task each.
WHOLE_FILE_BYTES = 128 * 1024 * 1024


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over the cluster when it arrives in fewer partitions than there are cores.

    A small file of a few Parquet row groups is read by a few tasks; the per-row text and join work
    that follows would then use only those cores. One round-robin shuffle fixes that. A large input
    already has more splits than cores, so it is returned as it is and nothing is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sensor readings from a folder of Parquet tables, typed by the fixed 13-column schema."""
    df = spread(read_table(spark, folder, "water_readings"))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RAW_READINGS.fields])


def _quotes(column: str) -> Column:
    """The number of quotes in a text column."""
    return (F.octet_length(column) - F.octet_length(F.replace(F.col(column), F.lit('"'), F.lit("")))).cast("long")


def _csv_records(lines: DataFrame) -> DataFrame:
    """Put the lines of CSV files together to records, one a row, without the headers.

    A line with an odd number of quotes begins or ends a text that spans lines. A line lies inside such a text if
    the number of these lines before it in its file is odd. Tasks count them over their own part of a file, and
    the parts' sums then give the number before each part. Only lines of records that span lines are shuffled.
    """

    def running_total(batches):
        total = 0
        for batch in batches:
            totals = np.cumsum(batch["odd"].to_numpy()) + total
            total = totals[-1] if len(totals) else total
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64())],
                                             names=[*batch.schema.names, "total"])

    lines = lines.select(
        "value", "odd", F.col("value").endswith("\r").alias("cr"), F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    schema = "value string, odd bigint, cr boolean, place bigint, file string, start bigint, total bigint"
    lines = pin(lines.mapInArrow(running_total, schema))  # stored, so that every use sees the files cut alike

    in_file = Window.partitionBy("file").orderBy("start")
    before = F.col("total") - F.col("odd")
    parts = lines.groupBy("file", "start").agg(
        F.min(before).alias("base"), (F.max("total") - F.min(before)).alias("n"), F.min("place").alias("first"),
        F.min_by("cr", "place").alias("cr"))
    parts = parts.select("file", "start", (F.sum("n").over(in_file) - F.col("n") - F.col("base")).alias("shift"),
                         F.when(F.row_number().over(in_file) == 1, F.col("first")).alias("header"),
                         F.first("cr").over(in_file).alias("crlf"))
    lines = lines.drop("cr").join(F.broadcast(parts), ["file", "start"]).select(
        "file", "start", "place", "value", "odd", "crlf", (F.col("total") + F.col("shift")).alias("total"),
        F.col("place").eqNullSafe(F.col("header")).alias("header"))

    alone = (F.col("odd") == 0) & (F.col("total") % 2 == 0)
    pieces = F.array_sort(F.collect_list(F.struct("start", "place", "value")))
    joined = lines.where(~alone).groupBy("file", F.floor((F.col("total") + 1) / 2).alias("record")).agg(
        F.array_join(pieces["value"], "\n").alias("value"), F.first("crlf").alias("crlf"), F.max("header").alias("header"))
    text = F.when(F.col("crlf"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value")).alias("value")
    # With each quoted stretch cut to one quote, a quote next to anything but a comma or a quote isn't at a field's edge.
    edges = F.regexp_replace("value", '"[^"]*+"', '"')
    stray = (_quotes("value") % 2 == 1) | edges.rlike('[^,"]"|"[^,"]')
    whole = lines.where(alone & ~F.col("header")).select(text)
    malformed = F.raise_error(F.lit("Malformed CSV: a quote inside an unquoted field, or a text that isn't closed"))
    joined = joined.where(~F.col("header")).select(text).select(
        F.when(stray, malformed).otherwise(F.col("value")).alias("value"))
    return whole.unionAll(joined).where(F.col("value") != "")


def _csv(spark: SparkSession, path: str, schema, whole_file_bytes: int = WHOLE_FILE_BYTES, **options) -> DataFrame:
    """Comma-separated files with a header line, their columns taken by position.

    Quoted text may hold commas, doubled quotes and line breaks, which stay as they are. A task reads whole files, as
    a line break may lie inside a text. With a file longer than ``whole_file_bytes``, tasks read parts of files
    instead: directly if no text spans lines, else after putting the lines of each record together. Lines then have
    to end in LF or CR LF. Without a schema a task reads whole files of any length.
    """
    options = {"multiLine": True, "escape": '"', "mode": "FAILFAST", "encoding": "UTF-8", **options}
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", True)
    reader = reader.options(header=True, **options)
    longest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    if schema is None or (longest or 0) <= whole_file_bytes:
        return reader.csv(path)
    lines = spark.read.text(path, lineSep="\n").withColumn("odd", _quotes("value") % 2)
    if not lines.agg(F.bool_or((F.col("odd") == 1) | F.col("value").contains("\r"))).first()[0]:
        return reader.options(multiLine=False, lineSep="\n").csv(path)
    options = {k: str(v) for k, v in options.items()} | {"lineSep": "\n"}
    return _csv_records(lines).select(F.from_csv("value", schema.simpleString(), options).alias("row")).select("row.*")


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the flat sensor export: 13 typed columns by position.

    An empty field is NULL and ``""`` is empty text: ``nullValue`` is a string that can't occur, as the
    default would make both NULL. A value that doesn't fit its column's type, or a line with too few or
    too many fields, fails the load.
    """
    return _csv(spark, path, schemas.RAW_READINGS, nullValue="\x00")


def read_posts_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Load a comment or post export; empty text becomes NULL.

    Pass ``schema`` in production; without it the types are inferred, which costs an extra pass, and the
    dots of header names such as ``subreddit.name`` become underscores.
    """
    df = _csv(spark, path, schema)
    return df.toDF(*[c.replace(".", "_") for c in df.columns])


def read_roster_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file of roster lines as ``(line_no, line)`` in file order, numbered from 1.

    Only a line feed ends a line, so a carriage return stays part of it.

    Each line keeps its place by (file, split start, position inside the split); splits of one file
    are read by different tasks, so the order is restored by a distributed sort, not by a single
    reader.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered, _ = dense_ids(raw, "line_no", ["_file", "_block", "_seq"])
    return numbered.select("line_no", "line")
