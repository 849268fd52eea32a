"""Readers, table publishing, snapshot pruning and streaming restarts, on small written folders."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from saltmarsh.operators import reports
from saltmarsh.operators import warehouse as wh_ops
from saltmarsh.sources import readers, schemas, writers
from saltmarsh.streaming import jobs as streams

from table_checks import folder


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_readings_csv_round_trip(spark):
    raw = readers.read_readings(spark, folder("sf0.001"))
    path = os.path.join(_tmp(), "export")
    (raw.write.option("header", True).option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = readers.read_readings_csv(spark, path)
    assert back.schema == schemas.RAW_READINGS
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_posts_csv_renames_dotted_header(spark):
    path = os.path.join(_tmp(), "posts.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up comment rows for the test; the second body spans two lines inside quotes.
        f.write('id,subreddit.name,body\n1,sci,"plain"\n2,sci,"two\nlines, ""quoted"""\n')
    df = readers.read_posts_csv(spark, path)
    assert df.columns == ["id", "subreddit_name", "body"]
    assert sorted(r["body"] for r in df.collect()) == ["plain", 'two\nlines, "quoted"']


def test_roster_text_keeps_file_order(spark):
    path = os.path.join(_tmp(), "roster.txt")
    lines = [f"P{i:04d} - Q; p{i}@x.example" for i in range(2500)] + ["", "  "]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    df = readers.read_roster_lines(spark, path)
    got = [r["line"] for r in df.orderBy("line_no").collect()]
    assert got == lines
    assert [r["line_no"] for r in df.orderBy("line_no").collect()] == list(range(1, len(lines) + 1))


def test_publish_replaces_instead_of_appending(spark):
    root = _tmp()
    writers.ensure_layers(spark, {"scratch_layer": "test tables"})
    df = spark.range(5).withColumn("k", F.col("id") % 2)
    writers.publish_tables(spark, {"scratch_layer.t": writers.TableWrite(df)}, root)
    writers.publish_tables(spark, {"scratch_layer.t": writers.TableWrite(df)}, root)
    assert spark.table("scratch_layer.t").count() == 5
    writers.append_rows(spark.range(2).select(F.col("id").alias("id")), "scratch_layer.t", {"k": 9})
    assert spark.table("scratch_layer.t").where("k = 9").count() == 2


def test_partitioned_snapshot_prunes_and_equals_view(spark):
    raw = readers.read_readings(spark, folder("sf0.001"))
    wh = wh_ops.build_warehouse(raw)
    view = reports.all_readings(wh)
    root = _tmp()
    writers.ensure_layers(spark)
    writers.materialize_snapshot(spark, view, "destination_layer.test_snapshot", ("wb_name",),
                                 ("var_name", "mes_timestamp"), root)
    snap = spark.table("destination_layer.test_snapshot").select(*view.columns)
    assert snap.exceptAll(view).count() == 0 and view.exceptAll(snap).count() == 0
    lookup = snap.where(F.col("wb_name") == "Shad Bay")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(wb_name" in plan
    a = sorted(tuple(r) for r in reports.compare_by_depth(view).collect())
    b = sorted(tuple(r) for r in reports.compare_by_depth(snap).collect())
    assert a == b


def test_fact_lookups_are_broadcast(spark):
    wh = wh_ops.build_warehouse(readers.read_readings(spark, folder("sf0.001")))
    plan = reports.all_readings(wh)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_stream_restart_neither_loses_nor_repeats(spark):
    src = _tmp()
    table = os.path.join(src, "water_readings.parquet")
    raw = readers.read_readings(spark, folder("sf0.001"))
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(table)
    root = _tmp()
    streams.run_oxygen_alerts(spark, src, root)
    second.write.mode("append").parquet(table)
    out = streams.run_oxygen_alerts(spark, src, root)
    again = streams.run_oxygen_alerts(spark, src, root)
    expected = streams.oxygen_alert_rows(raw)
    assert out.count() == again.count() == expected.count()
    assert out.exceptAll(expected).count() == 0

    daily = streams.run_daily_oxygen_minimum(spark, src, root)
    batch = streams.daily_oxygen_state(raw)
    assert daily.exceptAll(batch).count() == 0 and batch.exceptAll(daily).count() == 0


@pytest.fixture
def short_parts(spark):
    """Tasks read at most 500 bytes of a file that can be cut."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


LONG_CSV = StructType([StructField("a", StringType()), StructField("n", LongType()), StructField("b", StringType())])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("texts", [["x", "b,c", 'say "x"'], ["x", 'a\nb', '"\r\n",\n\n"', "\n" * 1200, ' ",\n," ', "é\r\n"]],
                         ids=["lines", "texts over lines"])
def test_many_tasks_read_one_long_csv_file(spark, tmp_path, short_parts, texts, end):
    rows = [(texts[n % len(texts)], n, texts[n // 7 % len(texts)]) for n in range(60)]
    for name, part in (("one", rows[:55]), ("two", rows[55:])):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=end).writerows([("a", "n", texts[-1]), *part])
    read = readers._csv(spark, str(tmp_path), LONG_CSV, whole_file_bytes=100)
    assert sorted(map(tuple, read.collect()), key=lambda r: r[1]) == rows
    assert read.rdd.getNumPartitions() > 2


@pytest.mark.parametrize("bad", ['5" pipe,1,x', '"open,1,x', "x,1", "x,1,x,x", "x,one,x", '"a\nb",1', '"a\nb",one,x'])
def test_broken_lines_of_a_long_csv_file_fail_the_read(spark, tmp_path, short_parts, bad):
    # Made-up lines, broken on purpose.
    good = '"two\nlines",1,x\n' * 50
    (tmp_path / "bad.csv").write_text(f"a,n,b\n{good}{bad}\n{good}")
    with pytest.raises(Exception, match="(?i)malformed"):
        readers._csv(spark, str(tmp_path), LONG_CSV, whole_file_bytes=100).collect()
