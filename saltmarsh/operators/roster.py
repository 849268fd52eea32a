"""Roster preparation: clean a staff list, check it for duplicates and derive account names.

Each roster line is meant as ``First - Last; email``. Cleaning lower-cases ASCII letters and trims
spaces and tabs; parsing takes a two-character first-name stem, a five-character last-name stem and
the e-mail; the username is both stems plus two hex digits of a SHA-256 hash, which separates most
people whose stems are equal (collisions are reported, not resolved).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ascii_lowercase
from .keys import dense_ids

EDGE_BLANKS = " \t"


def clean_roster(lines: DataFrame) -> DataFrame:
    """Lower-case ASCII letters, trim spaces and tabs from both ends, drop lines left empty."""
    cleaned = lines.select("line_no", F.btrim(ascii_lowercase("line"), F.lit(EDGE_BLANKS)).alias("line"))
    return cleaned.where(F.col("line").isNotNull() & (F.col("line") != ""))


def parse_roster(cleaned: DataFrame) -> DataFrame:
    """First-name stem, last-name stem and e-mail of each cleaned line.

    ``first``: the first two characters, trailing blanks removed. ``last``: the text after the first
    ``-`` up to the next ``;``, trimmed, cut to five characters, hyphens deleted, trailing blanks removed
    (``''`` without a hyphen). ``email``: the text after the first ``;`` keeping only the printable
    ASCII characters other than ``;`` (``''`` without a semicolon).
    """
    line = F.col("line")
    first = F.rtrim(F.substring(line, 1, 2), F.lit(EDGE_BLANKS))
    after_hyphen = F.regexp_extract(line, r"^[^-]*-([^;]*)", 1)
    last_stem = F.substring(F.btrim(after_hyphen, F.lit(EDGE_BLANKS)), 1, 5)
    last = F.rtrim(F.translate(last_stem, "-", ""), F.lit(EDGE_BLANKS))
    after_semicolon = F.regexp_extract(line, r"(?s)^[^;]*;(.*)$", 1)
    email = F.regexp_replace(after_semicolon, r"[^!-:<-~]", "")
    return cleaned.select("line_no", first.alias("first"), last.alias("last"), email.alias("email"))


def parse_roster_literal(cleaned: DataFrame) -> DataFrame:
    """Variant that reads the five characters right after the first hyphen, spaces and ``;`` included.

    This reproduces how a character-position parser sees ``jo - doe; ...`` (last stem ``' doe;'``).
    """
    line = F.col("line")
    first = F.substring(line, 1, 2)
    last = F.regexp_extract(line, r"^[^-]*-((?s).{0,5})", 1)
    email = F.regexp_replace(F.regexp_extract(line, r"(?s)^[^;]*;(.*)$", 1), r"[^!-:<-~]", "")
    return cleaned.select("line_no", first.alias("first"), last.alias("last"), email.alias("email"))


def derive_usernames(parsed: DataFrame) -> DataFrame:
    """``username`` = first || last || first two hex digits of SHA-256(first || last || email)."""
    digest = F.sha2(F.concat(F.col("first"), F.col("last"), F.col("email")), 256)
    return parsed.select(
        "line_no", F.concat(F.col("first"), F.col("last"), F.substring(digest, 1, 2)).alias("username"), "email"
    )


def duplicate_lines(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines occurring more than once anywhere: ``line``, ``n``, ``first_line_no``."""
    return (
        cleaned.groupBy("line")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n") > 1)
    )


def adjacent_duplicates(lines: DataFrame) -> DataFrame:
    """Runs of two or more identical consecutive raw lines (in line_no order): line, n, first_line_no.

    Consecutive means adjacent in line_no order whatever the gaps, so every line first gets its dense
    position. A line starts a run of two or more when it differs from its predecessor and equals its
    successor; it ends one in the mirrored case. Starts and ends alternate in position order, so the
    k-th start pairs with the k-th end. All steps are joins on unique positions, so no single task
    ever holds all lines or one hot line's repeats.
    """
    ordered, _ = dense_ids(lines.select("line_no", "line"), "_pos", ["line_no", "line"])
    prev = ordered.select((F.col("_pos") + 1).alias("_pos"), F.col("line").alias("_prev"))
    nxt = ordered.select((F.col("_pos") - 1).alias("_pos"), F.col("line").alias("_next"))
    flagged = ordered.join(prev, "_pos", "left").join(nxt, "_pos", "left")
    same_prev = F.col("_prev").isNotNull() & (F.col("_prev") == F.col("line"))
    same_next = F.col("_next").isNotNull() & (F.col("_next") == F.col("line"))
    edges = flagged.where(same_prev != same_next).select(
        "_pos", "line_no", "line", F.when(same_next, F.lit(1)).otherwise(F.lit(0)).alias("_is_start")
    )
    numbered, _ = dense_ids(edges, "_k", ["_pos"])
    starts = numbered.where(F.col("_is_start") == 1).select(
        ((F.col("_k") + 1) / 2).cast("bigint").alias("_run"), "line", F.col("_pos").alias("_s"), F.col("line_no").alias("first_line_no")
    )
    ends = numbered.where(F.col("_is_start") == 0).select((F.col("_k") / 2).cast("bigint").alias("_run"), F.col("_pos").alias("_e"))
    runs = starts.join(ends, "_run")
    return runs.select("line", (F.col("_e") - F.col("_s") + 1).cast("bigint").alias("n"), "first_line_no")


def username_collisions(usernames: DataFrame) -> DataFrame:
    """Usernames held by two or more lines, with the ascending list of their line numbers."""
    return (
        usernames.groupBy("username")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.array_sort(F.collect_list("line_no")).alias("line_nos"))
        .where(F.col("n") > 1)
    )


def manifest_lines(usernames: DataFrame) -> DataFrame:
    """One labelled line per account: ``username: <name> email: <email>``; no password."""
    return usernames.select(
        "line_no", F.concat(F.lit("username: "), F.col("username"), F.lit(" email: "), F.col("email")).alias("manifest_line")
    )


def roster_count(cleaned: DataFrame) -> DataFrame:
    """Number of accounts the roster creates: its cleaned, non-empty lines."""
    return cleaned.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
