"""Adding a batch of readings to a warehouse without rebuilding it, and following a reissued export.

An added batch: the stored tables only gain rows, and stored rows keep their keys; new members are numbered after the last
ones. Most new facts are the batch's own readings. But a batch can also complete older readings: lookups use
partial keys, so a second mooring at a known place and period gives the readings there a second deployment, and a
depth that rounds to a known one gives them a second depth row. Whether that happens is seen in the distinct
combinations of the older readings; only then are these readings scanned again.

A reissued export, in which readings were corrected or withdrawn: its tables are built anew, but members that
remain keep their keys, so that references from outside the warehouse stay right.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import warehouse as wh_ops
from .keys import dense_ids, pin

# Key column of each dimension that numbers its members, and the columns that make a member. Depths are
# members by their unrounded value, which the table doesn't keep, so they are told apart by the raw readings.
MEMBERS = {
    "waterbody": ("wb_id", ["wb_name"]),
    "mooring": ("mo_id", ["mo_type"]),
    "model": ("m_id", ["m_name"]),
    "variable": ("var_id", ["var_name"]),
    "unit": ("u_id", ["u_name"]),
    "station": ("st_id", ["wb_id_fk", "st_name"]),
    "location": ("lc_id", ["st_id_fk", "lc_latitude", "lc_longitude"]),
    "deployment": ("dpl_id", ["lc_id_fk", "mo_id_fk", "dpl_start_date", "dpl_end_date"]),
    "lease": (None, ["ls_id", "st_id_fk"]),
    "sensor": (None, ["sns_id", "m_id_fk"]),
}


@dataclass
class Increment:
    """New rows of every warehouse table, and the batch's own combinations of dimension values."""

    rows: dict[str, DataFrame]
    combinations: DataFrame


def unseen(candidates: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
    """Candidates whose values in ``columns`` no known row has; NULL equals NULL."""
    known = known.select(*[F.col(c).alias(f"_known_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in columns])
    return candidates.join(known, same, "left_anti")


def seen(known: DataFrame, candidates: DataFrame, columns: list[str]) -> DataFrame:
    """Known rows whose values in ``columns`` a candidate has; NULL equals NULL."""
    candidates = candidates.select(*[F.col(c).alias(f"_wanted_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_wanted_{c}")) for c in columns])
    return known.join(candidates, same, "left_semi")


class _Growth:
    """Dimension tables with the new members that they gain; with ``drops``, without those no longer needed."""

    def __init__(self, stored: wh_ops.Warehouse, drops: bool = False):
        self.stored, self.drops, self.fresh, self.rows, self.last = stored, drops, {}, {}, {}

    def next_id(self, name: str, key: str) -> int:
        self.last[name] = self.stored.table(name).agg(F.max(key)).first()[0] or 0
        return self.last[name] + 1

    def add(self, name: str, fresh: DataFrame, count: int) -> tuple[DataFrame, int]:
        """Take up new members; returns the whole table and its number of rows."""
        self.fresh[name], self.rows[name] = fresh, self.stored.row_count(name) + count
        return self.stored.table(name).unionByName(fresh), self.rows[name]

    def grow(self, name: str, candidates: DataFrame) -> tuple[DataFrame, int]:
        """Number those of the ``candidates`` that aren't members yet after the last one."""
        key, columns = MEMBERS[name]
        stored, candidates = self.stored.table(name), pin(candidates.select(*columns))
        fresh = pin(unseen(candidates, stored, columns))
        count = fresh.count()
        if key:
            kind = stored.schema[key].dataType.simpleString()
            fresh = pin(dense_ids(fresh, key, columns, start=self.next_id(name, key), id_type=kind, known_rows=count)[0])
        if not self.drops:
            return self.add(name, fresh, count)
        return self.keep(name, seen(stored, candidates, columns), fresh)

    def keep(self, name: str, remaining: DataFrame, fresh: DataFrame) -> tuple[DataFrame, int]:
        """The members that remain and the new ones are the whole table."""
        self.fresh[name] = pin(remaining.unionByName(fresh))
        self.rows[name] = self.fresh[name].count()
        return self.fresh[name], self.rows[name]

    def depths(self, wanted: DataFrame) -> tuple[DataFrame, int]:
        """Depth rows for the ``wanted`` raw depths. Rows with one stored value are alike, so the first ones remain."""
        place = F.row_number().over(Window.partitionBy("dpt_value_mt").orderBy("dpt_id")).alias("place")
        columns = ["dpt_value_mt", "place"]
        stored = self.stored.depth.select("*", place)
        new = pin(wh_ops.number_depths(wanted, wanted.count(), self.next_id("depth", "dpt_id"))[0].select("*", place))
        return self.keep("depth", seen(stored, new, columns).drop("place"), unseen(new, stored, columns).drop("place"))


def increment(stored: wh_ops.Warehouse, earlier: DataFrame, combinations: DataFrame, batch: DataFrame,
              sources: wh_ops.DimensionSources) -> Increment:
    """The rows that every table gains from ``batch``, so that it then equals one built from all readings.

    ``earlier`` holds the raw readings behind the ``stored`` warehouse, ``combinations`` their distinct
    combinations, and ``sources`` the values gathered from the batch.
    """
    columns = wh_ops.COMBINATION_COLUMNS
    together = combinations.unionByName(sources.combinations).groupBy(*columns).agg(F.sum("_rows").alias("_rows"))
    both = wh_ops.DimensionSources(None, combinations=pin(together))
    grown = _Growth(stored)
    depths = pin(unseen(sources.values("depth"), combinations.select("depth").distinct(), ["depth"]))
    fresh, n_new = wh_ops.number_depths(depths, depths.count(), grown.next_id("depth", "dpt_id"))
    facts = _members(grown, both, *grown.add("depth", pin(fresh), n_new))

    completed = (F.col("dpl_id_fk") > grown.last["deployment"]) | (F.col("dpt_id_fk") > grown.last["depth"])
    added = facts(batch)
    without_values = combinations.select(*columns, *[F.lit(None).cast(earlier.schema[c].dataType).alias(c) for c in ("value", "timestamp")])
    if not facts(without_values).where(completed).isEmpty():
        added = added.unionByName(facts(earlier).where(completed))
    first = (stored.measurement.agg(F.max("mes_id")).first()[0] or 0) + 1
    rows = {**grown.fresh, "measurement": dense_ids(added, "mes_id", wh_ops.FACT_ORDER, start=first)[0]}
    return Increment(rows, sources.combinations)


def _members(grown: _Growth, src: wh_ops.DimensionSources, depth: DataFrame, n_dpt: int) -> Callable[[DataFrame], DataFrame]:
    """Bring every dimension in line with ``src``, parents first; returns what resolves readings to their keys."""
    waterbody, n_wb = grown.grow("waterbody", wh_ops.waterbody_dim(src)[0])
    mooring, n_mo = grown.grow("mooring", wh_ops.mooring_dim(src)[0])
    model, n_m = grown.grow("model", wh_ops.model_dim(src)[0])
    variable, n_var = grown.grow("variable", wh_ops.variable_dim(src)[0])
    unit, n_u = grown.grow("unit", wh_ops.unit_dim(src)[0])
    station, n_st = grown.grow("station", wh_ops.station_dim(src, waterbody, n_wb)[0])
    grown.grow("lease", wh_ops.lease_dim(src, station, n_st))
    location, n_lc = grown.grow("location", wh_ops.location_dim(src, station, n_st)[0])
    deployment, n_dpl = grown.grow("deployment", wh_ops.deployment_dim(src, location, n_lc, mooring, n_mo)[0])
    grown.grow("sensor", wh_ops.sensor_dim(src, model, n_m))
    periods = wh_ops.period_dates(src)
    return lambda readings: wh_ops.fact_rows(readings, periods, deployment, n_dpl, location, n_lc, variable, n_var, unit, n_u, depth, n_dpt)


def revision(stored: wh_ops.Warehouse, raw: DataFrame, sources: wh_ops.DimensionSources) -> wh_ops.Warehouse:
    """The warehouse of a reissued export, in which members that the ``stored`` one had keep their keys.

    Members that no reading supports any more are gone. Facts are numbered anew.
    """
    grown = _Growth(stored, drops=True)
    facts = _members(grown, sources, *grown.depths(sources.values("depth")))
    numbered, _ = wh_ops.measurement_fact(facts(raw))
    return wh_ops.warehouse_from_tables({**grown.fresh, "measurement": numbered, "cleansed": wh_ops.cleanse_readings(raw)})


def repeated_sensors(stored: wh_ops.Warehouse, fresh: DataFrame) -> DataFrame:
    """New sensor rows whose serial the warehouse already had, under another model.

    The all-readings view shows a reading once for each model of its serial, so these add rows to the view for
    readings that were stored before.
    """
    return fresh.join(stored.sensor.select("sns_id").distinct(), "sns_id", "left_semi")


def with_rows(wh: wh_ops.Warehouse, **tables: DataFrame) -> wh_ops.Warehouse:
    """The warehouse with some tables exchanged, and nothing remembered of what was derived from them."""
    return replace(wh, **tables, rows={}, derived={})
