"""End-to-end jobs: each reads its inputs from a folder of tables, writes its outputs as catalog
tables under the storage root (the session's warehouse folder unless given) and returns a DataFrame.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import increments, integrity, posts, reports, roster, sentiment
from ..operators import warehouse as wh_ops
from ..operators.keys import pin
from ..session import table_path
from ..sources.loads import counted_loads, loaded_table, publish_load
from ..sources.readers import read_readings, read_table
from ..sources.schemas import ALL_READINGS_COLUMNS, RAW_READINGS
from ..sources.writers import TableWrite, ensure_layers, materialize_snapshot, publish_tables, write_text_table
from . import social, water

log = logging.getLogger(__name__)

POSTS_LAYER = {"posts_layer": "Scored comments and weighted term lists"}
ROSTER_LAYER = {"roster_layer": "Account manifests derived from staff rosters"}
SNAPSHOT_TABLE = "destination_layer.all_readings_snapshot"
SNAPSHOT_PARTITIONS = "destination_layer.all_readings_by_waterbody"


class ValidationError(RuntimeError):
    """Raised when raw readings would not survive cleansing."""


def _check_readings(report: DataFrame) -> None:
    report = report.where(F.col("n") > 0).collect()
    if report:
        detail = ", ".join(f"{r['rule']}: {r['n']} rows (e.g. {r['first_example']!r})" for r in report)
        raise ValidationError(f"raw readings fail cleansing: {detail}")


def _count_tables(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """``(table_name, row_count)`` for published tables, counted from what was stored."""
    parts = [spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias("table_name"), F.col("row_count").cast("bigint")) for label, qualified in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_cleansed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleansed layer of the folder's readings as a table and return its rows."""
    ensure_layers(spark)
    name = "transformed_layer.readings_cleansed"
    publish_tables(spark, {name: TableWrite(water.cleanse_readings(spark, folder))})
    return spark.table(name)


@dataclass
class WarehouseLoad:
    counts: DataFrame
    primary_key_violations: DataFrame
    foreign_key_violations: DataFrame


RAW_TABLE = "source_layer.readings_raw"
CLEANSED_TABLE = "transformed_layer.readings_cleansed"
COMBINATIONS_TABLE = "transformed_layer.reading_combinations"


def _qualified(name: str) -> str:
    return f"destination_layer.{name}"


def store_warehouse(spark: SparkSession, raw: DataFrame, root: str | None = None, note: str | None = None) -> None:
    """Cleanse and normalize raw readings and publish the raw, cleansed and warehouse layers at once.

    Validation runs first, so unparsable readings stop the job before anything is written. ``note`` names
    the export that the tables were made from. Columns that an export doesn't have are left out.
    """
    raw = raw.select(*RAW_READINGS.fieldNames())
    sources = wh_ops.DimensionSources(raw)
    _check_readings(sources.validation_report())
    ensure_layers(spark)
    wh = wh_ops.build_warehouse(raw, sources)
    tables = {RAW_TABLE: raw, CLEANSED_TABLE: wh.cleansed, COMBINATIONS_TABLE: sources.combinations}
    publish_load(spark, tables | {_qualified(n): wh.table(n) for n in wh_ops.WAREHOUSE_TABLES}, note=note, root=root, fresh=True)


def load_warehouse(spark: SparkSession, raw: DataFrame, root: str | None = None, note: str | None = None) -> WarehouseLoad:
    """Store the warehouse of raw readings (see :func:`store_warehouse`), with its row counts and key reports."""
    store_warehouse(spark, raw, root, note)
    stored = stored_warehouse(spark)
    indicant, _ = reports.low_oxygen_indicators(stored)
    labels = {"readings_raw": RAW_TABLE, "readings_cleansed": CLEANSED_TABLE} | {n: _qualified(n) for n in wh_ops.WAREHOUSE_TABLES}
    return WarehouseLoad(
        counts=_count_tables(spark, labels),
        primary_key_violations=integrity.primary_key_violations(stored),
        foreign_key_violations=integrity.foreign_key_violations(stored, indicant),
    )


def stored_warehouse(spark: SparkSession) -> wh_ops.Warehouse:
    """The published warehouse tables as a :class:`Warehouse`."""
    loads = counted_loads(spark).tables
    tables = {n: loaded_table(spark, _qualified(n), loads[_qualified(n)]) for n in wh_ops.WAREHOUSE_TABLES}
    return wh_ops.warehouse_from_tables(tables | {"cleansed": loaded_table(spark, CLEANSED_TABLE, loads[CLEANSED_TABLE])})


def warehouse_of(spark: SparkSession, folder: str) -> wh_ops.Warehouse:
    """The stored warehouse, loaded anew unless it holds just what a full load of the folder's readings stores."""
    note = f"export {input_version(spark, folder)}"
    if list(counted_loads(spark).notes.values()) != [note]:
        store_warehouse(spark, read_readings(spark, folder), note=note)
    return stored_warehouse(spark)


def _content(raw: DataFrame) -> str:
    """A digest of the rows, the same in any order."""
    # The sum of the hashes, taken in halves, which long integers hold for up to two billion rows.
    halves = raw.select(F.xxhash64(*RAW_READINGS.fieldNames()).alias("h")).select(
        F.shiftright("h", 32).alias("high"), F.col("h").bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"))
    rows, high, low = halves.agg(F.count("*"), F.sum("high"), F.sum("low")).first()
    return f"{rows}:{(high << 32) + low if rows else None}"


def append_readings(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Add a batch of raw readings to the stored warehouse; returns the rows that the all-readings view gains.

    Afterwards every table equals one loaded from all readings together, apart from generated keys. Stored
    rows and their keys stay as they are; only new rows are written. A batch is known by its rows, in any order:
    one that was added before adds nothing, and neither does an empty one. A batch that fails cleansing, or a job
    that stops half way, leaves the warehouse as it was, so the batch can simply be added again.
    """
    loads, before = counted_loads(spark), stored_warehouse(spark)
    note = f"batch {_content(batch)}"
    if batch.isEmpty() or loads.made_from(note):
        return reports.all_readings(before).limit(0)
    sources = wh_ops.DimensionSources(batch)
    _check_readings(sources.validation_report())
    stored = {name: loaded_table(spark, name, loads.tables[name]) for name in (RAW_TABLE, COMBINATIONS_TABLE)}
    gained = increments.increment(before, stored[RAW_TABLE], stored[COMBINATIONS_TABLE], batch, sources)
    added = {RAW_TABLE: batch, CLEANSED_TABLE: wh_ops.cleanse_readings(batch), COMBINATIONS_TABLE: gained.combinations}
    load = publish_load(spark, {}, added | {_qualified(n): df for n, df in gained.rows.items()}, note=note)

    after = stored_warehouse(spark)
    facts = loaded_table(spark, _qualified("measurement"), [load])
    view = reports.all_readings(increments.with_rows(after, measurement_rows=facts))
    models = increments.repeated_sensors(before, loaded_table(spark, _qualified("sensor"), [load]))
    if models.isEmpty():
        return view
    return view.unionByName(reports.all_readings(
        increments.with_rows(after, measurement_rows=before.measurement_rows, sensor=models)))


def apply_revised_export(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Bring the stored warehouse, its alerts and the snapshot in line with a reissued export.

    Dimension members that remain keep their keys. The warehouse and its alerts change at once; the snapshot
    follows. Returns how the all-readings view changed (see :func:`integrity.multiset_changes`); an export with the
    same rows as the stored readings changes nothing, and one that fails cleansing leaves all tables as they were.
    The export is read several times, so it is kept as it came: whatever prepares its rows runs once.
    """
    raw = pin(raw)
    loads, before = counted_loads(spark), stored_warehouse(spark)
    view = reports.all_readings(before)
    if _content(raw) == _content(loaded_table(spark, RAW_TABLE, loads.tables[RAW_TABLE])):
        return integrity.multiset_changes(view.limit(0), view.limit(0))
    sources = wh_ops.DimensionSources(raw)
    _check_readings(sources.validation_report())
    wh = increments.revision(before, raw, sources)
    indicant, n_ind = reports.low_oxygen_indicators(wh)
    alert, _ = reports.hypoxia_alerts(wh, after_id=n_ind)
    tables = {RAW_TABLE: raw, CLEANSED_TABLE: wh.cleansed, COMBINATIONS_TABLE: sources.combinations}
    tables |= {_qualified("indicant"): indicant, _qualified("alert"): alert}
    publish_load(spark, tables | {_qualified(n): wh.table(n) for n in wh_ops.WAREHOUSE_TABLES}, note="revised export", fresh=True, root=loads.root)
    after = stored_warehouse(spark)
    refresh_snapshot(spark, after, source="revised export", root=loads.root)
    return integrity.multiset_changes(view, reports.all_readings(after))


def warehouse_append_readings(spark: SparkSession, folder: str, since: str = "2023-01-01 00:00:00") -> DataFrame:
    """Load the folder's readings from before ``since``, then add the others as one batch.

    Returns the rows that the batch adds to the all-readings view. Readings without a time belong to the batch.
    """
    raw = read_readings(spark, folder)
    earlier = F.coalesce(F.col("timestamp") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    store_warehouse(spark, raw.where(earlier))
    return append_readings(spark, raw.where(~earlier))


def sensor_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Whole load of the folder's readings; returns the row count of every written table.

    Both key reports are stored in full beside the warehouse; only their totals are logged.
    """
    result = load_warehouse(spark, read_readings(spark, folder), note=f"export {input_version(spark, folder)}")
    publish_tables(spark, {
        "destination_layer.primary_key_violations": TableWrite(result.primary_key_violations),
        "destination_layer.foreign_key_violations": TableWrite(result.foreign_key_violations),
    })
    repeated = spark.table("destination_layer.primary_key_violations").count()
    orphans = spark.table("destination_layer.foreign_key_violations").agg(F.sum("orphans")).first()[0]
    if repeated or orphans:
        log.warning("%s keys repeat or are missing and %s rows lack a parent; see the violation tables of "
                    "destination_layer", repeated, orphans)
    return result.counts


def register_views(wh: wh_ops.Warehouse, alert: DataFrame | None = None) -> list[str]:
    """Publish the warehouse views by name for SQL and BI tools; returns the names published.

    ``all_readings`` and ``all_deployments`` always, ``bloom_locations`` when an alert table is given.
    They are session temporary views over lazy plans, so a query against them reads the stored tables
    with the same pushdown and pruning as the DataFrame functions.
    """
    views = {"all_readings": reports.all_readings(wh), "all_deployments": reports.all_deployments(wh)}
    if alert is not None:
        views["bloom_locations"] = reports.bloom_locations(wh, alert)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


REPORT_VIEWS_LAYER = "destination_layer"
ALL_READINGS_VIEW_SQL = """
SELECT w.wb_name, st.st_name, l.lc_latitude, l.lc_longitude, mo.mo_type, d.dpl_start_date, d.dpl_end_date,
       f.sns_id_fk AS sns_id, m.m_name, dp.dpt_value_mt, v.var_name, u.u_name, f.mes_value, f.mes_timestamp
FROM destination_layer.measurement f
JOIN destination_layer.depth dp ON f.dpt_id_fk = dp.dpt_id
JOIN destination_layer.unit u ON f.u_id_fk = u.u_id
JOIN destination_layer.variable v ON f.var_id_fk = v.var_id
JOIN destination_layer.sensor s ON f.sns_id_fk = s.sns_id
JOIN destination_layer.model m ON s.m_id_fk = m.m_id
JOIN destination_layer.deployment d ON f.dpl_id_fk = d.dpl_id
JOIN destination_layer.mooring mo ON d.mo_id_fk = mo.mo_id
JOIN destination_layer.location l ON d.lc_id_fk = l.lc_id
JOIN destination_layer.station st ON l.st_id_fk = st.st_id
JOIN destination_layer.waterbody w ON st.wb_id_fk = w.wb_id
"""
ALL_DEPLOYMENTS_VIEW_SQL = """
SELECT w.wb_name, st.st_name, l.lc_latitude, l.lc_longitude, d.dpl_id
FROM destination_layer.deployment d
JOIN destination_layer.location l ON d.lc_id_fk = l.lc_id
JOIN destination_layer.station st ON l.st_id_fk = st.st_id
JOIN destination_layer.waterbody w ON st.wb_id_fk = w.wb_id
"""
BLOOM_LOCATIONS_VIEW_SQL = """
SELECT w.wb_name, st.st_name, l.lc_latitude, l.lc_longitude, a.al_type AS alert, a.ind_type AS indicant,
       a.ind_value_p AS value, a.ind_timestamp AS alert_time
FROM destination_layer.alert a
JOIN destination_layer.unit u ON a.u_id_fk = u.u_id
JOIN destination_layer.location l ON a.lc_id_fk = l.lc_id
JOIN destination_layer.station st ON l.st_id_fk = st.st_id
JOIN destination_layer.waterbody w ON st.wb_id_fk = w.wb_id
"""
REPORT_VIEWS = {"all_readings": ALL_READINGS_VIEW_SQL, "all_deployments": ALL_DEPLOYMENTS_VIEW_SQL,
                "bloom_locations": BLOOM_LOCATIONS_VIEW_SQL}


def publish_views(spark: SparkSession) -> dict[str, str]:
    """Publish the reporting views over the stored warehouse in the catalog; returns name -> qualified name.

    They belong to no session: with a lasting catalog, later sessions and dashboards read them by name.
    They show what the tables hold at the time; a session that read them before another one stored new
    tables has to refresh those first, as with any table.
    """
    names = {view: f"{REPORT_VIEWS_LAYER}.{view}" for view in REPORT_VIEWS}
    for view, sql in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {names[view]} AS {sql}")
    return names


def publish_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse with its alerts, publish the reporting views, and list their columns and sizes."""
    oxygen_alert_job(spark, folder)
    names = {view: f"{REPORT_VIEWS_LAYER}.{view}" for view in REPORT_VIEWS}
    columns = F.create_map(*[x for view, name in names.items() for x in (
        F.lit(view), F.array(*map(F.lit, spark.table(name).columns)))])
    return _count_tables(spark, names).select(F.col("table_name").alias("view_name"),
                                              columns[F.col("table_name")].alias("column_names"), "row_count")


def oxygen_alerts(spark: SparkSession) -> DataFrame:
    """Derive and store the indicators and alerts of the stored warehouse, publish the reporting views, return both.

    Both tables are replaced at once, and a rerun replaces them again.
    """
    wh = stored_warehouse(spark)
    indicant, n_ind = reports.low_oxygen_indicators(wh)
    alert, _ = reports.hypoxia_alerts(wh, after_id=n_ind)
    load = publish_load(spark, {_qualified("indicant"): indicant, _qualified("alert"): alert})
    publish_views(spark)
    stored = loaded_table(spark, _qualified("indicant"), [load]).withColumn("al_type", F.lit(None).cast("string"))
    return stored.unionByName(loaded_table(spark, _qualified("alert"), [load]))


def oxygen_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators (al_type NULL) and algae-bloom alerts of the folder's readings, stored and returned."""
    warehouse_of(spark, folder)
    return oxygen_alerts(spark)


def refresh_snapshot(spark: SparkSession, wh: wh_ops.Warehouse, source: str = "", root: str | None = None) -> DataFrame:
    """Materialize the all-readings view, partitioned by waterbody name and sorted by variable and time.

    Partition folders can't tell an empty name from a missing one, so a second partition column marks empty names.
    The snapshot is a view that puts the two together again; a filter on its ``wb_name`` still reads only the
    partitions of that name.
    """
    ensure_layers(spark)
    name = F.col("wb_name")
    rows = reports.all_readings(wh).withColumn("wb_name_empty", F.coalesce((name == "").cast("int"), F.lit(0)))
    materialize_snapshot(spark, rows, SNAPSHOT_PARTITIONS, ("wb_name", "wb_name_empty"), ("var_name", "mes_timestamp"), root)
    spark.sql(f"ALTER TABLE {SNAPSHOT_PARTITIONS} SET TBLPROPERTIES ('source' = '{source}')")
    others = ", ".join(c for c in ALL_READINGS_COLUMNS if c != "wb_name")
    spark.sql(f"CREATE OR REPLACE VIEW {SNAPSHOT_TABLE} AS SELECT CASE WHEN wb_name_empty = 1 THEN '' ELSE wb_name END "
              f"AS wb_name, {others} FROM {SNAPSHOT_PARTITIONS}")
    return snapshot_table(spark)


def snapshot_table(spark: SparkSession) -> DataFrame:
    """The stored snapshot in the all-readings column order."""
    return spark.table(SNAPSHOT_TABLE).select(*ALL_READINGS_COLUMNS)


def input_version(spark: SparkSession, folder: str) -> str:
    """A digest of the readings' files, their sizes and times: another one whenever the input changed."""
    files = spark.read.parquet(table_path(folder, "water_readings")).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def readings_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the all-readings snapshot from the folder's readings and return its rows."""
    return refresh_snapshot(spark, wh_ops.build_warehouse(read_readings(spark, folder)), source=input_version(spark, folder))


def snapshot_vs_view_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the snapshot from the folder's readings and prove it equals the live all-readings view
    as a multiset: per waterbody, rows on both sides, rows without a twin, and whether they agree."""
    wh = wh_ops.build_warehouse(read_readings(spark, folder))
    wh = increments.with_rows(wh, measurement_rows=pin(wh.measurement_rows))  # both sides read the facts
    snapshot = refresh_snapshot(spark, wh, source=input_version(spark, folder))
    return integrity.multiset_comparison(reports.all_readings(wh), snapshot, "wb_name", ("n_view", "n_snapshot"))


def snapshot_for(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot of ``folder``'s readings, refreshed if it was built from other files or other contents."""
    if spark.catalog.tableExists(SNAPSHOT_PARTITIONS):
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {SNAPSHOT_PARTITIONS}").collect()}
        if props.get("source") == input_version(spark, folder):
            return snapshot_table(spark)
    return readings_snapshot_refresh(spark, folder)


def snapshot_waterbody_lookup(spark: SparkSession, folder: str, waterbody: str = "St. Margarets Bay") -> DataFrame:
    """All readings of one waterbody, read from its partition of the snapshot only."""
    return snapshot_for(spark, folder).where(F.col("wb_name") == waterbody)


@dataclass
class SentimentRun:
    rows: DataFrame
    mean: DataFrame
    distribution: DataFrame


def sentiment_run(spark: SparkSession, folder: str, root: str | None = None) -> SentimentRun:
    """Filter, clean, score and label comments; store the scored rows; report mean and distribution."""
    rows = social.sentiment_report_rows(spark, folder)
    ensure_layers(spark, POSTS_LAYER)
    publish_tables(spark, {"posts_layer.scored_comments": TableWrite(rows)}, root)
    stored = spark.table("posts_layer.scored_comments")
    return SentimentRun(stored, sentiment.mean_sentiment(stored), posts.label_distribution(stored))


def reddit_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    run = sentiment_run(spark, folder)
    log.info("mean compound %s", run.mean.first())
    for r in run.distribution.collect():
        log.info("%s: %s (%.3f)", r["type"], r["n"], r["share"])
    return run.rows


def attach_stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Store one score per comment id, and attach the stored scores to every keyword-matching comment.

    An id that occurs with several bodies has the scores of its latest one.
    """
    ensure_layers(spark, POSTS_LAYER)
    scores = social.latest_scores(spark, folder)
    publish_tables(spark, {"posts_layer.comment_scores": TableWrite(scores)})
    return posts.attach_scores(social.matched_cleaned_comments(spark, folder), spark.table("posts_layer.comment_scores"))


def _stored_top_terms(spark: SparkSession, folder: str, corpus: str, root: str | None = None) -> DataFrame:
    ranked = social.top_terms(spark, folder, corpus)
    ensure_layers(spark, POSTS_LAYER)
    name = f"posts_layer.{corpus}_top_terms"
    publish_tables(spark, {name: TableWrite(ranked)}, root)
    return spark.table(name)


def reddit_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 weighted terms of the keyword-matched comments, stored as a table."""
    return _stored_top_terms(spark, folder, "reddit")


def tweet_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 weighted terms of all posts with text, stored as a table."""
    return _stored_top_terms(spark, folder, "tweets")


@dataclass
class RosterRun:
    usernames: DataFrame
    duplicates: DataFrame
    account_count: int | None
    manifest_table: str | None


def roster_run(spark: SparkSession, lines: DataFrame, root: str | None = None) -> RosterRun:
    """Duplicate gate, cleaning, count, parsing, usernames and manifest for a roster.

    When a cleaned line repeats, the duplicates are stored as a table and no manifest is written.
    """
    cleaned = roster.clean_roster(lines)
    usernames = roster.derive_usernames(roster.parse_roster(cleaned))
    duplicates = roster.duplicate_lines(cleaned)
    ensure_layers(spark, ROSTER_LAYER)
    publish_tables(spark, {"roster_layer.duplicate_lines": TableWrite(duplicates)}, root)
    duplicates = spark.table("roster_layer.duplicate_lines")
    repeated = duplicates.count()
    if repeated:  # the lines hold names and addresses, so they are stored and not logged
        log.warning("%s roster lines occur more than once; see roster_layer.duplicate_lines", repeated)
        return RosterRun(usernames, duplicates, None, None)
    count = roster.roster_count(cleaned).first()["n"]
    name = "roster_layer.account_manifest"
    write_text_table(spark, roster.manifest_lines(usernames), name, "line_no", "manifest_line", root)
    return RosterRun(usernames, duplicates, count, name)


def roster_account_job(spark: SparkSession, folder: str) -> DataFrame:
    return roster_run(spark, read_table(spark, folder, "roster_lines")).usernames


def account_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest lines of the roster, also written as a text table in line order."""
    lines = read_table(spark, folder, "roster_lines")
    manifest = roster.manifest_lines(roster.derive_usernames(roster.parse_roster(roster.clean_roster(lines))))
    ensure_layers(spark, ROSTER_LAYER)
    write_text_table(spark, manifest, "roster_layer.account_manifest_all", "line_no", "manifest_line")
    return manifest


def cascade_delete_station(spark: SparkSession, folder: str, station: str = "Beacon Shoal",
                           root: str | None = None) -> DataFrame:
    """Delete stations named ``station`` and their dependants; store the reduced warehouse.

    Returns the number of removed rows per affected table. The reduced tables are published under
    ``pruned_layer`` so the original warehouse stays intact.
    """
    wh = wh_ops.build_warehouse(read_readings(spark, folder))
    indicant, _ = reports.low_oxygen_indicators(wh)
    reduced, reduced_ind, removed = integrity.cascade_delete(wh, indicant, "station", F.col("st_name") == station)
    ensure_layers(spark, {"pruned_layer": "Warehouse after a cascading delete"})
    tables = {f"pruned_layer.{n}": TableWrite(reduced.table(n)) for n in wh_ops.WAREHOUSE_TABLES}
    tables["pruned_layer.indicant"] = TableWrite(reduced_ind)
    publish_tables(spark, tables, root)
    parts = []
    for name in ("station", "lease", "location", "deployment", "measurement", "indicant"):
        # The cascade reaches all six tables, so each has a (possibly empty) set of removed rows.
        count = removed[name].agg(F.count(F.lit(1)).alias("removed_rows"))
        parts.append(count.select(F.lit(name).alias("table_name"), F.col("removed_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def update_keys(spark: SparkSession, table: str, key_map: DataFrame) -> DataFrame:
    """Give members of a stored dimension new keys (``old``, ``new``) and rewrite every reference to them.

    The dimension and all tables that refer to it change at once; other tables aren't touched. A map that would
    give two members one key is refused before anything is written. Returns, per rewritten column, how many
    rows carry a new key and how many lack their parent, counted in the stored tables.
    """
    loads, wh = counted_loads(spark), stored_warehouse(spark)
    name = _qualified("indicant")
    indicant = loaded_table(spark, name, loads.tables[name]) if name in loads.tables else None
    columns = integrity.key_columns(table, indicant is not None)
    integrity.check_key_map(wh.table(table), columns[0][1], key_map)
    moved, moved_indicant = integrity.cascade_update(wh, indicant, table, key_map)
    publish_load(spark, {_qualified(t): moved_indicant if t == "indicant" else moved.table(t) for t, _ in columns}, note=f"keys of {table}")
    tables = counted_loads(spark).tables
    return integrity.rewritten_keys({t: loaded_table(spark, _qualified(t), tables[_qualified(t)]) for t, _ in columns}, columns, key_map)


def cascade_update_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Move the stored stations of the folder's readings into a new key range, and all references with them."""
    station = warehouse_of(spark, folder).station
    shift = F.lit(station.agg(F.max("st_id")).first()[0] or 0)
    return update_keys(spark, "station", station.select(F.col("st_id").alias("old"), (F.col("st_id") + shift).alias("new")))


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the jobs whose returned rows have a fixed definition.

READINGS_SNAPSHOT_REFRESH_SQL = water.ALL_READINGS_SQL
SNAPSHOT_WATERBODY_LOOKUP_SQL = water.ALL_READINGS_SQL + " WHERE wb_name = 'St. Margarets Bay'"
SNAPSHOT_VS_VIEW_EQUALITY_SQL = (
    "SELECT wb_name, count(*) AS n_view, count(*) AS n_snapshot, 0 AS n_unmatched, true AS equal "
    f"FROM ({water.ALL_READINGS_SQL}) GROUP BY wb_name"
)
OXYGEN_ALERT_JOB_SQL = water.OXYGEN_ALERT_JOB_SQL
PUBLISH_REPORT_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, {columns} AS column_names, (SELECT count(*) FROM ({sql})) AS row_count"
    for view, columns, sql in [
        ("all_readings", ALL_READINGS_COLUMNS, water.ALL_READINGS_SQL),
        ("all_deployments", ["wb_name", "st_name", "lc_latitude", "lc_longitude", "dpl_id"], water.ALL_DEPLOYMENTS_SQL),
        ("bloom_locations", ["wb_name", "st_name", "lc_latitude", "lc_longitude", "alert", "indicant", "value", "alert_time"],
         water.BLOOM_LOCATIONS_SQL)]
)
WAREHOUSE_APPEND_READINGS_SQL = f"""
SELECT * FROM ({water.ALL_READINGS_SQL}) EXCEPT ALL SELECT * FROM (
  WITH water_readings AS (SELECT * FROM water_readings WHERE "timestamp" < TIMESTAMP '2023-01-01')
  SELECT * FROM ({water.ALL_READINGS_SQL}))
"""
SENSOR_WAREHOUSE_LOAD_SQL = water._with(
    " UNION ALL ".join(
        f"SELECT '{label}' AS table_name, count(*) AS row_count FROM {source}"
        for label, source in [("readings_raw", "water_readings"), ("readings_cleansed", "cleansed"),
                              ("waterbody", "waterbody"), ("station", "station"), ("lease", "lease"),
                              ("location", "location"), ("mooring", "mooring"), ("deployment", "deployment"),
                              ("model", "model"), ("sensor", "sensor"), ("variable", "variable"), ("unit", "unit"),
                              ("depth", "depth"), ("measurement", "fact_rows")]
    )
)
