"""Fixed schemas of the inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Flat sensor export: 13 columns in file order. Coordinates and depth are join keys, so decimals.
RAW_READINGS = T.StructType(
    [
        T.StructField("waterbody", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("lease", T.StringType()),
        T.StructField("latitude", T.DecimalType(10, 5)),
        T.StructField("longitude", T.DecimalType(10, 5)),
        T.StructField("deployment_period", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("depth", T.DecimalType(18, 6)),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.DecimalType(8, 3)),
        T.StructField("units", T.StringType()),
        T.StructField("mooring", T.StringType()),
    ]
)

# Forum comment export.
COMMENTS = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("subreddit_name", T.StringType()),
        T.StructField("subreddit_nsfw", T.BooleanType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.LongType()),
    ]
)

# Short posts.
POSTS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("author_handle", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("like_count", T.IntegerType()),
    ]
)

ROSTER_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

# Readings after cleansing: period split into dates, sensor label into model name and serial.
CLEANSED_READINGS = T.StructType(
    [
        T.StructField("waterbody", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("lease", T.LongType()),
        T.StructField("latitude", T.DecimalType(10, 5)),
        T.StructField("longitude", T.DecimalType(10, 5)),
        T.StructField("deployment_start", T.DateType()),
        T.StructField("deployment_end", T.DateType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("sns_id", T.LongType()),
        T.StructField("sns_name", T.StringType()),
        T.StructField("depth", T.DecimalType(18, 6)),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.DecimalType(8, 3)),
        T.StructField("units", T.StringType()),
        T.StructField("mooring", T.StringType()),
    ]
)

# Columns of the all-readings view, in order.
ALL_READINGS_COLUMNS = [
    "wb_name",
    "st_name",
    "lc_latitude",
    "lc_longitude",
    "mo_type",
    "dpl_start_date",
    "dpl_end_date",
    "sns_id",
    "m_name",
    "dpt_value_mt",
    "var_name",
    "u_name",
    "mes_value",
    "mes_timestamp",
]

ALL_READINGS = T.StructType(
    [
        T.StructField("wb_name", T.StringType()),
        T.StructField("st_name", T.StringType()),
        T.StructField("lc_latitude", T.DecimalType(8, 5)),
        T.StructField("lc_longitude", T.DecimalType(8, 5)),
        T.StructField("mo_type", T.StringType()),
        T.StructField("dpl_start_date", T.DateType()),
        T.StructField("dpl_end_date", T.DateType()),
        T.StructField("sns_id", T.LongType()),
        T.StructField("m_name", T.StringType()),
        T.StructField("dpt_value_mt", T.DecimalType(8, 2)),
        T.StructField("var_name", T.StringType()),
        T.StructField("u_name", T.StringType()),
        T.StructField("mes_value", T.DecimalType(8, 2)),
        T.StructField("mes_timestamp", T.TimestampNTZType()),
    ]
)

INDICANT_COLUMNS = ["ind_id", "lc_id_fk", "u_id_fk", "ind_type", "ind_value_p", "ind_timestamp"]
