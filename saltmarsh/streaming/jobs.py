"""Structured Streaming jobs over incoming exports.

Each job reads a folder of Parquet files as a stream, so files that land later are picked up by the
next micro-batch. Progress (which files were read) and operator state live in a checkpoint folder, and
results go to file sinks whose commit log makes every batch exactly-once: after a stop, a restart with
the same checkpoint resumes where it left off without losing or repeating rows.

``run_*`` functions drain whatever input is available (``trigger(availableNow=True)``) and return the
result table as a batch DataFrame; a long-running deployment starts the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..operators.episodes import alert_level
from ..operators.posts import keyword_condition
from ..sources import schemas
from ..session import join_path, storage_root

OXYGEN = "Dissolved Oxygen"


def stream_location(spark: SparkSession, name: str, source: str, root: str | None = None) -> str:
    """Folder for one stream's checkpoint and output, unique per (job, input) pair."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return join_path(storage_root(spark, root), "streams", f"{name}-{digest}")


def read_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``table`` in ``folder`` (``<table>.parquet`` files or folders)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(join_path(folder, f"{table}[.]parquet"))


def _drain(writer: DataStreamWriter) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def oxygen_alert_rows(readings: DataFrame) -> DataFrame:
    """Algae-bloom alerts straight from raw readings (stateless, so late rows alert like any other)."""
    v = F.round(F.col("value"), 2).cast("decimal(8,2)")
    return readings.where(alert_level("variable", "units", v)).select(
        "waterbody", "station", "latitude", "longitude", "timestamp", "units", v.alias("value"),
        F.lit("algae bloom").alias("alert"),
    )


def run_oxygen_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append alerts for every new reading to a Parquet table; return the table."""
    base = stream_location(spark, "oxygen_alerts", folder, root)
    out = join_path(base, "output")
    stream = oxygen_alert_rows(read_stream(spark, folder, "water_readings", schemas.RAW_READINGS))
    _drain(stream.writeStream.format("parquet").option("checkpointLocation", join_path(base, "checkpoint"))
           .option("path", out).outputMode("append"))
    return spark.read.parquet(out)


def run_keyword_comments(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append comments mentioning microplastics and a body of water to a Parquet table."""
    base = stream_location(spark, "keyword_comments", folder, root)
    out = join_path(base, "output")
    stream = read_stream(spark, folder, "reddit_comments", schemas.COMMENTS)
    matches = stream.where(keyword_condition("body")).select("id", "subreddit_name", "body")
    _drain(matches.writeStream.format("parquet").option("checkpointLocation", join_path(base, "checkpoint"))
           .option("path", out).outputMode("append"))
    return spark.read.parquet(out)


def daily_oxygen_state(readings: DataFrame) -> DataFrame:
    """Streaming aggregate: per waterbody, station and day the count, minimum and maximum saturation.

    No watermark: every reading counts however late it arrives, so a day's state stays open. The
    state holds one row per (waterbody, station, day), which grows with time, not with readings.
    """
    rows = readings.where(
        (F.col("variable") == OXYGEN)
        & (F.col("units") == "percent saturation")
        & F.col("value").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    return rows.groupBy("waterbody", "station", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def run_daily_oxygen_minimum(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep per station and day the count and extremes of oxygen saturation, late rows revising days.

    Each micro-batch emits the groups it changed (update mode); ``foreachBatch`` appends them, tagged
    with the batch id, to a change table, each attempt in a folder of its own. A batch replayed after a
    restart recomputes the same values for the same groups, so a second (or partial) copy of a batch
    changes nothing: the current result is the latest batch's value per group.
    """
    base = stream_location(spark, "daily_oxygen", folder, root)
    changes = join_path(base, "changes")

    def store(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(
            join_path(changes, f"b{batch_id:012d}-{attempt}")
        )

    state = daily_oxygen_state(read_stream(spark, folder, "water_readings", schemas.RAW_READINGS))
    _drain(state.writeStream.foreachBatch(store).option("checkpointLocation", join_path(base, "checkpoint"))
           .outputMode("update"))
    return latest_versions(spark, changes)


def latest_versions(spark: SparkSession, changes: str) -> DataFrame:
    """The newest row per (waterbody, station, day) in a change table; partial aggregation keeps it cheap."""
    stored = spark.read.schema(
        "waterbody string, station string, day date, n_readings bigint, min_value decimal(8,3), "
        "max_value decimal(8,3), batch_id bigint"
    ).parquet(join_path(changes, "b*"))
    latest = stored.groupBy("waterbody", "station", "day").agg(
        F.max_by(F.struct("n_readings", "min_value", "max_value"), "batch_id").alias("_v")
    )
    return latest.select("waterbody", "station", "day", "_v.n_readings", "_v.min_value", "_v.max_value")


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the final result of each stream over the whole input table.

STREAM_OXYGEN_ALERTS_SQL = """
SELECT waterbody, station, latitude, longitude, "timestamp", units, CAST(round(value, 2) AS DECIMAL(8,2)) AS value,
       'algae bloom' AS alert
FROM water_readings
WHERE variable = 'Dissolved Oxygen'
  AND ((units = 'percent saturation' AND round(value, 2) <= 27) OR (units = 'mg/L' AND round(value, 2) <= 3))
"""
STREAM_DAILY_OXYGEN_MINIMUM_SQL = """
SELECT waterbody, station, CAST("timestamp" AS DATE) AS day, count(*) AS n_readings, min(value) AS min_value,
       max(value) AS max_value
FROM water_readings
WHERE variable = 'Dissolved Oxygen' AND units = 'percent saturation' AND value IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY waterbody, station, CAST("timestamp" AS DATE)
"""
STREAM_KEYWORD_COMMENTS_SQL = """
SELECT id, subreddit_name, body FROM reddit_comments
WHERE (contains(body, 'micro-plastic') OR contains(body, 'microplastic') OR contains(body, 'Microplastic')
       OR contains(body, 'Micro-plastic'))
  AND (contains(body, 'ocean') OR contains(body, 'lake') OR contains(body, 'water') OR contains(body, 'Ocean')
       OR contains(body, 'Lake') OR contains(body, 'Water'))
"""
