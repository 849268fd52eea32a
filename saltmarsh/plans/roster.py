"""Roster jobs over a folder of input tables, each ``(spark, folder) -> DataFrame``; they read the
``roster_lines`` table (``line_no``, ``line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import roster
from ..sources.readers import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster_lines").select("line_no", "line")


def clean_roster(spark: SparkSession, folder: str) -> DataFrame:
    return roster.clean_roster(_lines(spark, folder))


def parse_roster(spark: SparkSession, folder: str) -> DataFrame:
    return roster.parse_roster(roster.clean_roster(_lines(spark, folder)))


def derive_usernames(spark: SparkSession, folder: str) -> DataFrame:
    return roster.derive_usernames(parse_roster(spark, folder))


def roster_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return roster.duplicate_lines(roster.clean_roster(_lines(spark, folder)))


def roster_adjacent_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return roster.adjacent_duplicates(_lines(spark, folder))


def roster_count(spark: SparkSession, folder: str) -> DataFrame:
    return roster.roster_count(roster.clean_roster(_lines(spark, folder)))


def username_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return roster.username_collisions(derive_usernames(spark, folder))


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the input table ``roster_lines``.

_BLANKS_SQL = "' ' || chr(9)"
_CLEANED_SQL = f"""cleaned AS (
  SELECT line_no, trim(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_BLANKS_SQL}) AS line
  FROM roster_lines),
kept AS (SELECT * FROM cleaned WHERE line IS NOT NULL AND line <> '')"""
_PARSED_SQL = f"""parsed AS (
  SELECT line_no,
    rtrim(substring(line, 1, 2), {_BLANKS_SQL}) AS first,
    rtrim(replace(substring(trim(regexp_extract(line, '^[^-]*-([^;]*)', 1), {_BLANKS_SQL}), 1, 5), '-', ''), {_BLANKS_SQL}) AS last,
    regexp_replace(regexp_extract(line, '(?s)^[^;]*;(.*)$', 1), '[^!-:<-~]', '', 'g') AS email
  FROM kept),
users AS (SELECT line_no, first || last || substring(sha256(first || last || email), 1, 2) AS username, email FROM parsed)"""

CLEAN_ROSTER_SQL = f"WITH {_CLEANED_SQL} SELECT * FROM kept"
PARSE_ROSTER_SQL = f"WITH {_CLEANED_SQL}, {_PARSED_SQL} SELECT * FROM parsed"
DERIVE_USERNAMES_SQL = f"WITH {_CLEANED_SQL}, {_PARSED_SQL} SELECT * FROM users"
ROSTER_ACCOUNT_JOB_SQL = DERIVE_USERNAMES_SQL
ACCOUNT_MANIFEST_SQL = (f"WITH {_CLEANED_SQL}, {_PARSED_SQL} "
                        "SELECT line_no, 'username: ' || username || ' email: ' || email AS manifest_line FROM users")
ROSTER_COUNT_SQL = f"WITH {_CLEANED_SQL} SELECT count(*) AS n FROM kept"
ROSTER_DUPLICATE_LINES_SQL = (f"WITH {_CLEANED_SQL} SELECT line, count(*) AS n, min(line_no) AS first_line_no FROM kept "
                              "GROUP BY line HAVING count(*) > 1")
USERNAME_COLLISIONS_SQL = (f"WITH {_CLEANED_SQL}, {_PARSED_SQL} SELECT username, count(*) AS n, "
                           "list(line_no ORDER BY line_no) AS line_nos FROM users GROUP BY username HAVING count(*) > 1")
ROSTER_ADJACENT_DUPLICATES_SQL = """
WITH ordered AS (
  SELECT line_no, line, row_number() OVER (ORDER BY line_no) AS pos,
         row_number() OVER (PARTITION BY line ORDER BY line_no) AS k
  FROM roster_lines)
SELECT line, count(*) AS n, min(line_no) AS first_line_no
FROM ordered GROUP BY line, pos - k HAVING count(*) > 1
"""
