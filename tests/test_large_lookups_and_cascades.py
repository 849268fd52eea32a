"""Lookups of any size, the failure of unreadable exports, and keys that follow their parents."""

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import sentiment, warehouse
from saltmarsh.sources.readers import read_readings_csv
from saltmarsh.sources.schemas import RAW_READINGS

HEADER = ",".join(RAW_READINGS.fieldNames())


def test_scores_do_not_depend_on_the_size_of_the_lexicon(spark):
    small = spark.createDataFrame(
        [("good", 1.9, "valence"), ("very", None, "booster"), ("not", None, "negator"), ("bad", -2.5, "valence")],
        "word string, valence double, kind string")
    filler = spark.range(60_000).select(
        F.concat(F.lit("filler"), "id").alias("word"), F.lit(1.0).alias("valence"), F.lit("valence").alias("kind"))
    texts = spark.createDataFrame(
        [(1, "Not very good, but bad!"), (2, None), (3, ""), (4, "x ... y"), (5, "(good) " * 3000), (1, "Not very good, but bad!")],
        "id int, text string")

    def scores(lexicon):
        return sorted(map(tuple, sentiment.score_sentiment(texts, "text", lexicon, keep=["id"]).collect()))

    found = scores(small)
    assert found == scores(small.unionByName(filler)) == scores(small.unionByName(small))
    assert [row[0] for row in found] == [1, 1, 2, 3, 4, 5]
    assert found[2][1:] == found[3][1:] == found[4][1:] == (0.0, 0.0, 0.0, 0.0)
    # "very" stands one token before "good" and three before "bad"; "!" adds 0.292.
    total = -((1.9 + 0.293) * 0.74 * 0.5 + (2.5 + 0.293 * 0.9) * 1.5 + 0.292)
    assert found[0][4] == pytest.approx(total / (total * total + 15) ** 0.5, abs=5e-5)


def test_csv_keeps_empty_text_apart_from_missing_text(spark, tmp_path):
    path = tmp_path / "export.csv"
    row = ',44.5,-63.5,2018-01-01 to 2018-02-01,2018-01-02 00:00,Probe-1,5,Temperature,7.5,degrees Celsius,fixed'
    path.write_text(f'{HEADER}\n"",A 1,NA{row}\n,A 1,NA{row}\n')
    assert [r["waterbody"] for r in read_readings_csv(spark, str(path)).collect()] == ["", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column, value", [("sensor", "Probe-x"), ("lease", "12b"), ("deployment_period", "2018")])
def test_unreadable_values_stop_the_cleansing(spark, ansi, column, value):
    raw = spark.createDataFrame([{column: value}], RAW_READINGS)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not an"):
            warehouse.cleanse_readings(raw).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
