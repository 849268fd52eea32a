"""Cleansing and normalization of the flat sensor export into a keyed warehouse.

The warehouse is a snowflake: eleven dimension tables and one measurement fact::

    waterbody <- station <- location <- deployment <- measurement -> sensor -> model
                    ^                        |             |-> variable, unit, depth
                  lease                   mooring

Dimensions are the distinct values of a few raw columns, so they are small next to the readings.
Each one is deduplicated *before* it is joined to its parent, numbered densely in key order
(see :mod:`.keys`), and later shipped to the tasks that resolve the fact's foreign keys, after its
row count has been checked. The fact itself is never shuffled for a join.

Lookups deliberately use partial keys, as the warehouse was designed: a station is found by name
alone, a location by coordinates alone, and a deployment without its mooring. Shared names or
coordinates therefore multiply rows; :func:`..integrity.load_reconciliation` measures the effect.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from .keys import dense_ids, lookup_join, pin

PERIOD_SEPARATOR = " to "


def _iso_date(text):
    """Strict ISO date: NULL stays NULL, ``YYYY-MM-DD`` becomes a date, anything else fails the job."""
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.cast("date"))
        .otherwise(F.raise_error(F.concat(F.lit("not an ISO date: '"), text, F.lit("'"))).cast("date"))
    )


def _integer(text):
    """The text as an integer; one that isn't stops the job, whether or not ANSI mode is on."""
    number = text.try_cast("bigint")
    return F.when(text.isNull() | number.isNotNull(), number).otherwise(
        F.raise_error(F.concat(F.lit("not an integer: '"), text, F.lit("'"))).cast("bigint"))


def cleanse_readings(raw: DataFrame) -> DataFrame:
    """Turn raw readings into the cleansed layer.

    * ``deployment_period`` ``'<start> to <end>'`` becomes two ISO dates,
    * ``sensor`` ``'<model>-<serial>'`` becomes ``sns_name`` and the integer ``sns_id``,
    * ``lease`` ``'NA'`` or NULL becomes NULL, other text an integer (leading zeros vanish).

    Every row is kept, repeats included. An unparsable period, serial or lease
    makes the job fail instead of silently turning into NULL; check
    :func:`readings_validation_report` first to see such rows.
    """
    period = F.col("deployment_period")
    sensor = F.col("sensor")
    lease = F.col("lease")
    return raw.select(
        "waterbody",
        "station",
        _integer(F.when(lease != "NA", lease)).alias("lease"),
        "latitude",
        "longitude",
        _iso_date(F.split_part(period, F.lit(PERIOD_SEPARATOR), F.lit(1))).alias("deployment_start"),
        _iso_date(F.split_part(period, F.lit(PERIOD_SEPARATOR), F.lit(2))).alias("deployment_end"),
        "timestamp",
        _integer(F.split_part(sensor, F.lit("-"), F.lit(2))).alias("sns_id"),
        F.split_part(sensor, F.lit("-"), F.lit(1)).alias("sns_name"),
        "depth",
        "variable",
        "value",
        "units",
        "mooring",
    )


_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _not_iso_date(s):
    return ~s.rlike(_ISO_DATE) | F.try_to_date(s, "yyyy-MM-dd").isNull()


def _bad_period(period):
    start = F.split_part(period, F.lit(PERIOD_SEPARATOR), F.lit(1))
    end = F.split_part(period, F.lit(PERIOD_SEPARATOR), F.lit(2))
    return period.isNotNull() & (~period.contains(PERIOD_SEPARATOR) | _not_iso_date(start) | _not_iso_date(end))


def _bad_serial(sensor):
    serial = F.split_part(sensor, F.lit("-"), F.lit(2))
    return sensor.isNotNull() & (serial.try_cast("bigint").isNull())


def _bad_lease(lease):
    return lease.isNotNull() & (lease != "NA") & lease.try_cast("bigint").isNull()


def readings_validation_report(raw: DataFrame) -> DataFrame:
    """Count raw rows that would make :func:`cleanse_readings` fail, per rule, in one pass.

    Rules: ``period`` (no ``' to '`` or a side that is not an ISO date), ``serial`` (text between the
    first and second hyphen is not an integer), ``lease`` (not ``'NA'`` and not an integer). For each
    rule, ``first_example`` is the smallest offending raw value.
    """
    period = F.col("deployment_period")
    lease = F.col("lease")
    bad_period = _bad_period(period)
    bad_serial = _bad_serial(F.col("sensor"))
    bad_lease = _bad_lease(lease)
    agg = raw.agg(
        F.count(F.when(bad_period, 1)).alias("period_n"),
        F.min(F.when(bad_period, period)).alias("period_ex"),
        F.count(F.when(bad_serial, 1)).alias("serial_n"),
        F.min(F.when(bad_serial, F.col("sensor"))).alias("serial_ex"),
        F.count(F.when(bad_lease, 1)).alias("lease_n"),
        F.min(F.when(bad_lease, lease)).alias("lease_ex"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("period").alias("rule"), F.col("period_n").alias("n"), F.col("period_ex").alias("first_example")),
                F.struct(F.lit("serial").alias("rule"), F.col("serial_n").alias("n"), F.col("serial_ex").alias("first_example")),
                F.struct(F.lit("lease").alias("rule"), F.col("lease_n").alias("n"), F.col("lease_ex").alias("first_example")),
            )
        ).alias("r")
    ).select(F.col("r.rule").alias("rule"), F.col("r.n").cast("bigint").alias("n"), F.col("r.first_example").alias("first_example"))


# ---------------------------------------------------------------------------------------------
# Dimension sources: every dimension is built from the distinct values of a few raw columns. The readings are
# first reduced to their distinct combinations of these columns, a table that grows with deployments and
# sensors rather than with readings. One GROUPING SETS aggregate of that table then feeds every dimension.

DIMENSION_SOURCES = {
    "waterbody": ["waterbody"],
    "mooring": ["mooring"],
    "model": ["model"],
    "variable": ["variable"],
    "unit": ["units"],
    "depth": ["depth"],
    "station": ["waterbody", "station"],
    "lease": ["lease", "station"],
    "location": ["station", "latitude", "longitude"],
    "deployment": ["latitude", "longitude", "mooring", "deployment_period"],
    "sensor": ["sensor"],
}

# Which sources each dimension needs, itself and its parents included.
_NEEDS = {
    "waterbody": ["waterbody"],
    "mooring": ["mooring"],
    "model": ["model"],
    "variable": ["variable"],
    "unit": ["unit"],
    "depth": ["depth"],
    "station": ["waterbody", "station"],
    "lease": ["waterbody", "station", "lease"],
    "location": ["waterbody", "station", "location"],
    "deployment": ["waterbody", "station", "location", "mooring", "deployment"],
    "sensor": ["model", "sensor"],
}

COMBINATION_COLUMNS = ["waterbody", "station", "lease", "latitude", "longitude", "deployment_period", "sensor",
                       "depth", "variable", "units", "mooring"]


def reading_combinations(raw: DataFrame, columns: list[str] = COMBINATION_COLUMNS) -> DataFrame:
    """Distinct combinations of the raw columns behind the dimensions, with their number of readings."""
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))


class DimensionSources:
    """Distinct values of the raw columns behind each dimension, gathered in one pass and stored.

    Give ``combinations``, as :func:`reading_combinations` returns them, where they are known already.
    """

    def __init__(self, raw: DataFrame | None, names: list[str] | None = None, combinations: DataFrame | None = None):
        wanted = sorted({n for name in (names or list(_NEEDS)) for n in _NEEDS[name]})
        self.sets = {n: DIMENSION_SOURCES[n] for n in wanted}
        used = [c for c in [*COMBINATION_COLUMNS, "model"] if any(c in cols for cols in self.sets.values())]
        columns = [c for c in COMBINATION_COLUMNS if c in used or c == "sensor" and "model" in used]
        self.combinations = pin(reading_combinations(raw, columns)) if combinations is None else combinations
        self._used = used
        source = self.combinations
        if "model" in used:
            source = source.withColumn("model", F.split_part(F.col("sensor"), F.lit("-"), F.lit(1)))
        harvested = source.groupingSets([cols for cols in self.sets.values()], *used).agg(
            F.grouping_id().alias("_gid"), F.sum("_rows").alias("_rows")
        )
        self.table = pin(harvested)
        counts = {r["_gid"]: r["count"] for r in self.table.groupBy("_gid").count().collect()}
        self.gid = {n: self._gid(cols) for n, cols in self.sets.items()}
        self.counts = {n: int(counts.get(g, 0)) for n, g in self.gid.items()}

    def _gid(self, cols: list[str]) -> int:
        k = len(self._used)
        return sum(1 << (k - 1 - i) for i, c in enumerate(self._used) if c not in cols)

    def values(self, name: str) -> DataFrame:
        """Distinct value combinations behind dimension ``name`` (NULLs included)."""
        return self.table.where(F.col("_gid") == self.gid[name]).select(*self.sets[name])

    def value_counts(self, name: str) -> DataFrame:
        """Distinct value combinations behind ``name`` with their number of raw rows."""
        return self.table.where(F.col("_gid") == self.gid[name]).select(*self.sets[name], "_rows")

    def validation_report(self) -> DataFrame:
        """:func:`readings_validation_report` computed from the gathered distinct values and their row
        counts, so checking the readings before a load needs no extra scan."""
        period = self.value_counts("deployment").groupBy("deployment_period").agg(F.sum("_rows").alias("_rows"))
        sensor = self.value_counts("sensor")
        lease = self.value_counts("lease").groupBy("lease").agg(F.sum("_rows").alias("_rows"))
        rules = [
            ("period", period, "deployment_period", _bad_period(F.col("deployment_period"))),
            ("serial", sensor, "sensor", _bad_serial(F.col("sensor"))),
            ("lease", lease, "lease", _bad_lease(F.col("lease"))),
        ]
        out = None
        for rule, counts, col, bad in rules:
            part = counts.where(bad).agg(F.sum("_rows").alias("n"), F.min(col).alias("first_example")).select(
                F.lit(rule).alias("rule"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "first_example"
            )
            out = part if out is None else out.unionByName(part)
        return out


def _staged(df: DataFrame) -> tuple[DataFrame, int]:
    staged = pin(df)
    return staged, staged.count()


def _single_column_dim(src: DimensionSources, name: str, column: str, id_col: str, name_col: str,
                       id_type: str) -> tuple[DataFrame, int]:
    values = src.values(name).select(F.col(column).alias(name_col))
    return dense_ids(values, id_col, [name_col], id_type=id_type, known_rows=src.counts[name])


def waterbody_dim(src: DimensionSources) -> tuple[DataFrame, int]:
    """One row per exact raw waterbody name (case and spaces count), the missing name included."""
    return _single_column_dim(src, "waterbody", "waterbody", "wb_id", "wb_name", "bigint")


def mooring_dim(src: DimensionSources) -> tuple[DataFrame, int]:
    """One row per exact raw mooring type, the missing type included."""
    return _single_column_dim(src, "mooring", "mooring", "mo_id", "mo_type", "int")


def model_dim(src: DimensionSources) -> tuple[DataFrame, int]:
    """One row per sensor model name: the sensor label's text before its first hyphen."""
    return _single_column_dim(src, "model", "model", "m_id", "m_name", "int")


def variable_dim(src: DimensionSources) -> tuple[DataFrame, int]:
    """One row per measured variable name."""
    return _single_column_dim(src, "variable", "variable", "var_id", "var_name", "int")


def unit_dim(src: DimensionSources) -> tuple[DataFrame, int]:
    """One row per unit of measure (exact text)."""
    return _single_column_dim(src, "unit", "units", "u_id", "u_name", "int")


def depth_dim(src: DimensionSources) -> tuple[DataFrame, int]:
    """One row per distinct raw depth, stored rounded to centimetres.

    Depths are deduplicated at full precision and only then rounded, so 1.004 and 1.000 give two rows
    that both store 1.00; numbering follows the raw depth.
    """
    return number_depths(src.values("depth"), src.counts["depth"])


def number_depths(depths: DataFrame, rows: int, start: int = 1) -> tuple[DataFrame, int]:
    """Dimension rows of distinct raw depths, numbered from ``start``."""
    numbered, n = dense_ids(depths, "dpt_id", ["depth"], start=start, id_type="int", known_rows=rows)
    return numbered.select("dpt_id", round_half_up("depth", 2, "decimal(8,2)").alias("dpt_value_mt")), n


def station_dim(src: DimensionSources, waterbody: DataFrame, waterbody_rows: int) -> tuple[DataFrame, int]:
    """Distinct (waterbody key, station name) pairs, linked by exact waterbody name."""
    pairs = src.values("station").where(F.col("waterbody").isNotNull())
    keyed = lookup_join(pairs, waterbody, pairs["waterbody"] == waterbody["wb_name"], "inner", waterbody_rows)
    keyed = keyed.select(F.col("wb_id").alias("wb_id_fk"), F.col("station").alias("st_name")).distinct()
    staged, n = _staged(keyed)
    return dense_ids(staged, "st_id", ["wb_id_fk", "st_name"], known_rows=n)


def lease_dim(src: DimensionSources, station: DataFrame, station_rows: int) -> DataFrame:
    """Distinct (lease number, station key) pairs, the station found by name alone.

    A lease number is meant to be unique, but a lease seen at two stations keeps both pairs;
    :func:`..integrity.primary_key_violations` reports it.
    """
    lease = F.col("lease")
    pairs = src.values("lease").where(lease.isNotNull() & (lease != "NA")).select(
        lease.cast("bigint").alias("ls_id"), "station"
    )
    keyed = lookup_join(pairs, station, pairs["station"] == station["st_name"], "inner", station_rows)
    return keyed.select("ls_id", F.col("st_id").alias("st_id_fk")).distinct()


def location_dim(src: DimensionSources, station: DataFrame, station_rows: int) -> tuple[DataFrame, int]:
    """Distinct (station key, latitude, longitude), the station found by name alone."""
    triples = src.values("location").where(F.col("station").isNotNull())
    keyed = lookup_join(triples, station, triples["station"] == station["st_name"], "inner", station_rows)
    keyed = keyed.select(
        F.col("st_id").alias("st_id_fk"),
        F.col("latitude").cast("decimal(8,5)").alias("lc_latitude"),
        F.col("longitude").cast("decimal(8,5)").alias("lc_longitude"),
    ).distinct()
    staged, n = _staged(keyed)
    return dense_ids(staged, "lc_id", ["st_id_fk", "lc_latitude", "lc_longitude"], known_rows=n)


def deployment_dim(
    src: DimensionSources, location: DataFrame, location_rows: int, mooring: DataFrame, mooring_rows: int
) -> tuple[DataFrame, int]:
    """Distinct (location key, mooring key, start, end), matched on coordinates and mooring type."""
    period = F.col("deployment_period")
    combos = src.values("deployment").select(
        "latitude",
        "longitude",
        "mooring",
        _iso_date(F.split_part(period, F.lit(PERIOD_SEPARATOR), F.lit(1))).alias("deployment_start"),
        _iso_date(F.split_part(period, F.lit(PERIOD_SEPARATOR), F.lit(2))).alias("deployment_end"),
    )
    loc = location.select("lc_id", "lc_latitude", "lc_longitude")
    keyed = lookup_join(
        combos,
        loc,
        (combos["latitude"] == loc["lc_latitude"]) & (combos["longitude"] == loc["lc_longitude"]),
        "inner",
        location_rows,
    )
    keyed = lookup_join(keyed, mooring, keyed["mooring"] == mooring["mo_type"], "inner", mooring_rows)
    keyed = keyed.select(
        F.col("lc_id").alias("lc_id_fk"),
        F.col("mo_id").alias("mo_id_fk"),
        F.col("deployment_start").alias("dpl_start_date"),
        F.col("deployment_end").alias("dpl_end_date"),
    ).distinct()
    staged, n = _staged(keyed)
    return dense_ids(staged, "dpl_id", ["lc_id_fk", "mo_id_fk", "dpl_start_date", "dpl_end_date"], known_rows=n)


def sensor_dim(src: DimensionSources, model: DataFrame, model_rows: int) -> DataFrame:
    """Each serial with the key of its model name. A serial under two names keeps both rows."""
    sensor = F.col("sensor")
    pairs = src.values("sensor").select(
        F.split_part(sensor, F.lit("-"), F.lit(2)).cast("bigint").alias("sns_id"),
        F.split_part(sensor, F.lit("-"), F.lit(1)).alias("sns_name"),
    ).distinct()
    keyed = lookup_join(pairs, model, pairs["sns_name"] == model["m_name"], "inner", model_rows)
    return keyed.select("sns_id", F.col("m_id").cast("bigint").alias("m_id_fk")).distinct()


FACT_ORDER = ["mes_timestamp", "dpl_id_fk", "sns_id_fk", "var_id_fk", "u_id_fk", "dpt_id_fk", "mes_value"]


def fact_rows(
    raw: DataFrame,
    periods: DataFrame,
    deployment: DataFrame,
    deployment_rows: int,
    location: DataFrame,
    location_rows: int,
    variable: DataFrame,
    variable_rows: int,
    unit: DataFrame,
    unit_rows: int,
    depth: DataFrame,
    depth_rows: int,
) -> DataFrame:
    """Resolve every reading to its foreign keys, without numbering and without dedup.

    The deployment is found by coordinates and both dates (mooring not compared), depth by the stored
    centimetre value compared numerically with the raw depth. NULL keys match nothing. The value is
    narrowed to two decimals. ``periods`` maps each distinct raw period text to its two dates, so the
    readings are matched on their period text and no date is parsed per reading. Every lookup is a
    dimension, so the readings stream through broadcast hash joins in one stage and are never
    shuffled.
    """
    dpl = lookup_join(deployment, location, deployment["lc_id_fk"] == location["lc_id"], "inner", location_rows)
    dpl = lookup_join(
        dpl,
        periods,
        (dpl["dpl_start_date"] == periods["_start"]) & (dpl["dpl_end_date"] == periods["_end"]),
        "inner",
        periods.count(),
    ).select("dpl_id", "lc_latitude", "lc_longitude", F.col("deployment_period").alias("_period"))
    # One row per (deployment, period text): bounded by deployments times the texts of one period.
    dpl_rows = dpl.count()
    rows = lookup_join(
        raw,
        dpl,
        (raw["latitude"] == dpl["lc_latitude"])
        & (raw["longitude"] == dpl["lc_longitude"])
        & (raw["deployment_period"] == dpl["_period"]),
        "inner",
        dpl_rows,
    )
    rows = lookup_join(rows, variable, rows["variable"] == variable["var_name"], "inner", variable_rows)
    rows = lookup_join(rows, unit, rows["units"] == unit["u_name"], "inner", unit_rows)
    rows = lookup_join(rows, depth, rows["depth"] == depth["dpt_value_mt"], "inner", depth_rows)
    return rows.select(
        F.col("dpl_id").alias("dpl_id_fk"),
        F.split_part(F.col("sensor"), F.lit("-"), F.lit(2)).cast("bigint").alias("sns_id_fk"),
        F.col("var_id").alias("var_id_fk"),
        F.col("u_id").alias("u_id_fk"),
        F.col("dpt_id").cast("bigint").alias("dpt_id_fk"),
        round_half_up("value", 2, "decimal(8,2)").alias("mes_value"),
        F.col("timestamp").alias("mes_timestamp"),
    )


def period_dates(src: "DimensionSources") -> DataFrame:
    """Each distinct non-NULL raw period text with its start and end dates, pinned (small)."""
    period = F.col("deployment_period")
    texts = src.values("deployment").select("deployment_period").where(period.isNotNull()).distinct()
    return pin(texts.select(
        "deployment_period",
        _iso_date(F.split_part(period, F.lit(PERIOD_SEPARATOR), F.lit(1))).alias("_start"),
        _iso_date(F.split_part(period, F.lit(PERIOD_SEPARATOR), F.lit(2))).alias("_end"),
    ))


def measurement_fact(rows: DataFrame) -> tuple[DataFrame, int]:
    """Number fact rows densely in (timestamp, keys, value) order; equal rows are interchangeable."""
    return dense_ids(rows, "mes_id", FACT_ORDER)


@dataclass
class Warehouse:
    """The dimension tables, the fact and their row counts.

    ``measurement_rows`` is the fact before numbering; views that do not show ``mes_id`` read it, so
    their filters still reach the raw scan. ``measurement`` numbers it on first use.
    """

    cleansed: DataFrame
    waterbody: DataFrame
    station: DataFrame
    lease: DataFrame
    location: DataFrame
    mooring: DataFrame
    deployment: DataFrame
    model: DataFrame
    sensor: DataFrame
    variable: DataFrame
    unit: DataFrame
    depth: DataFrame
    measurement_rows: DataFrame
    rows: dict = field(default_factory=dict)
    _numbered: DataFrame | None = None
    derived: dict = field(default_factory=dict)
    readings: DataFrame | None = None  # what the facts are made from, and how, unless they are stored
    facts: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def measurement(self) -> DataFrame:
        if self._numbered is not None:
            return self._numbered
        numbered, n = measurement_fact(self.measurement_rows)
        self.rows["measurement"] = n
        return numbered

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def row_count(self, name: str) -> int:
        """Known row count of a table, counting it only when not yet known."""
        if name not in self.rows:
            self.rows[name] = self.table(name).count()
        return self.rows[name]


def build_warehouse(raw: DataFrame, sources: DimensionSources | None = None) -> Warehouse:
    """Cleanse raw readings and build every dimension and the (unnumbered) fact, in dependency order.

    The readings are scanned twice in all: once to gather every dimension's distinct values (pass
    ``sources`` if they were gathered already, for example to validate first), once to resolve the
    fact's keys.
    """
    cleansed = cleanse_readings(raw)
    src = sources or DimensionSources(raw)
    waterbody, n_wb = waterbody_dim(src)
    mooring, n_mo = mooring_dim(src)
    model, n_m = model_dim(src)
    variable, n_var = variable_dim(src)
    unit, n_u = unit_dim(src)
    depth, n_dpt = depth_dim(src)
    station, n_st = station_dim(src, waterbody, n_wb)
    lease = lease_dim(src, station, n_st)
    location, n_lc = location_dim(src, station, n_st)
    deployment, n_dpl = deployment_dim(src, location, n_lc, mooring, n_mo)
    sensor = sensor_dim(src, model, n_m)
    periods = period_dates(src)

    def facts(readings: DataFrame) -> DataFrame:
        return fact_rows(readings, periods, deployment, n_dpl, location, n_lc, variable, n_var, unit, n_u, depth, n_dpt)

    counts = {
        "waterbody": n_wb,
        "mooring": n_mo,
        "model": n_m,
        "variable": n_var,
        "unit": n_u,
        "depth": n_dpt,
        "station": n_st,
        "location": n_lc,
        "deployment": n_dpl,
        "sensor_sources": src.counts["sensor"],
    }
    return Warehouse(
        cleansed=cleansed,
        waterbody=waterbody,
        station=station,
        lease=lease,
        location=location,
        mooring=mooring,
        deployment=deployment,
        model=model,
        sensor=sensor,
        variable=variable,
        unit=unit,
        depth=depth,
        measurement_rows=facts(raw),
        rows=counts,
        readings=raw,
        facts=facts,
    )


def narrowed(wh: Warehouse, waterbodies: list[str], variable: str) -> Warehouse:
    """The warehouse with only those facts that can belong to some waterbodies and one variable.

    The names are turned into conditions that the scan of the facts' source can check by itself. A reading finds its
    place by coordinates, not by its own waterbody, so on raw readings the waterbodies become the rectangle around
    their locations; on stored facts they become the range of their deployments' keys. Facts of other waterbodies may
    remain, so the result still has to be filtered by name.
    """
    places = (wh.waterbody.where(F.col("wb_name").isin(waterbodies)).join(wh.station, F.col("wb_id") == F.col("wb_id_fk"))
              .join(wh.location, F.col("st_id") == F.col("st_id_fk")))
    if wh.facts is None:
        deployments = places.join(wh.deployment, F.col("lc_id") == F.col("lc_id_fk")).agg(F.min("dpl_id"), F.max("dpl_id")).first()
        kinds = [r[0] for r in wh.variable.where(F.col("var_name") == variable).select("var_id").collect()]  # names are unique
        rows = wh.measurement_rows.where(F.col("dpl_id_fk").between(*map(F.lit, deployments)) & F.col("var_id_fk").isin(kinds))
    else:
        south, north, west, east = map(F.lit, places.agg(F.min("lc_latitude"), F.max("lc_latitude"), F.min("lc_longitude"),
                                                        F.max("lc_longitude")).first())
        rows = wh.facts(wh.readings.where((F.col("variable") == variable) & F.col("latitude").between(south, north)
                                          & F.col("longitude").between(west, east)))
    return replace(wh, measurement_rows=rows, _numbered=None)


WAREHOUSE_TABLES = [
    "waterbody",
    "station",
    "lease",
    "location",
    "mooring",
    "deployment",
    "model",
    "sensor",
    "variable",
    "unit",
    "depth",
    "measurement",
]


def warehouse_from_tables(tables: dict[str, DataFrame]) -> Warehouse:
    """Wrap stored warehouse tables (for example read back from the catalog) as a :class:`Warehouse`."""
    measurement = tables["measurement"]
    wh = Warehouse(
        cleansed=tables.get("cleansed"),
        waterbody=tables["waterbody"],
        station=tables["station"],
        lease=tables["lease"],
        location=tables["location"],
        mooring=tables["mooring"],
        deployment=tables["deployment"],
        model=tables["model"],
        sensor=tables["sensor"],
        variable=tables["variable"],
        unit=tables["unit"],
        depth=tables["depth"],
        measurement_rows=measurement.drop("mes_id"),
        rows={},
        _numbered=measurement,
    )
    return wh
