"""Roster cleaning, parsing, usernames and duplicate checks on small hand-made rosters."""

from __future__ import annotations

import hashlib

from saltmarsh.operators import roster

# Names and addresses below are made up for the test.
SAMPLE = [
    (1, "Jo - Doe; jd@corp.example"),
    (2, "  RI - ROE;\tshared@corp.example  "),
    (3, "Ja - Reed-Smith; shared@corp.example extra"),
    (4, ""),
    (5, " \t "),
    (6, "no hyphen here"),
    (7, "Élan - Noël; é@x.example"),
]


def _hash2(s: str) -> str:
    return hashlib.sha256(s.encode("utf-8")).hexdigest()[:2]


def test_clean_roster(spark):
    lines = spark.createDataFrame(SAMPLE, "line_no bigint, line string")
    got = {r["line_no"]: r["line"] for r in roster.clean_roster(lines).collect()}
    assert got == {
        1: "jo - doe; jd@corp.example",
        2: "ri - roe;\tshared@corp.example",
        3: "ja - reed-smith; shared@corp.example extra",
        6: "no hyphen here",
        7: "Élan - noël; é@x.example",
    }


def test_parse_and_usernames(spark):
    lines = spark.createDataFrame(SAMPLE, "line_no bigint, line string")
    parsed = {r["line_no"]: (r["first"], r["last"], r["email"]) for r in roster.parse_roster(roster.clean_roster(lines)).collect()}
    assert parsed[1] == ("jo", "doe", "jd@corp.example")
    assert parsed[2] == ("ri", "roe", "shared@corp.example")
    assert parsed[3] == ("ja", "reed", "shared@corp.exampleextra")
    assert parsed[6] == ("no", "", "")
    assert parsed[7] == ("Él", "noël", "@x.example")
    users = {r["line_no"]: r["username"] for r in roster.derive_usernames(roster.parse_roster(roster.clean_roster(lines))).collect()}
    assert users[1] == "jodoe" + _hash2("jodoejd@corp.example")
    assert users[3] == "jareed" + _hash2("jareedshared@corp.exampleextra")


def test_duplicates_anywhere_and_adjacent(spark):
    rows = [(10, "A - B; x@y"), (11, "a - b; x@y "), (13, "c - d; z@y"), (20, "c - d; z@y"), (21, "c - d; z@y"),
            (22, ""), (23, ""), (30, "a - b; x@y")]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    dup = {r["line"]: (r["n"], r["first_line_no"]) for r in roster.duplicate_lines(roster.clean_roster(lines)).collect()}
    assert dup == {"a - b; x@y": (3, 10), "c - d; z@y": (3, 13)}
    runs = sorted((r["first_line_no"], r["line"], r["n"]) for r in roster.adjacent_duplicates(lines).collect())
    assert runs == [(13, "c - d; z@y", 3), (22, "", 2)]


def test_adjacent_duplicates_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    no = 0
    for _ in range(300):
        no += rng.choice([1, 1, 2, 5])
        rows.append((no, rng.choice(["x", "y", "", " x"])))
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    got = sorted((r["first_line_no"], r["line"], r["n"]) for r in roster.adjacent_duplicates(lines).collect())
    want = []
    i = 0
    while i < len(rows):
        j = i
        while j + 1 < len(rows) and rows[j + 1][1] == rows[i][1]:
            j += 1
        if j > i:
            want.append((rows[i][0], rows[i][1], j - i + 1))
        i = j + 1
    assert got == want


def test_collisions_and_manifest(spark):
    rows = [(1, "jo - doe; a@x"), (2, "jo - doe; a@x"), (3, "jo - doe; b@x")]
    users = roster.derive_usernames(roster.parse_roster(roster.clean_roster(spark.createDataFrame(rows, "line_no bigint, line string"))))
    coll = [(r["username"], r["n"], r["line_nos"]) for r in roster.username_collisions(users).collect()]
    assert coll == [("jodoe" + _hash2("jodoea@x"), 2, [1, 2])]
    lines = [r["manifest_line"] for r in roster.manifest_lines(users).orderBy("line_no").collect()]
    assert lines[0] == f"username: jodoe{_hash2('jodoea@x')} email: a@x"
