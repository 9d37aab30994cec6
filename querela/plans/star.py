"""Star schema: four attribute dimensions, an observed-day calendar and the fact.

Dimension keys number the distinct natural-key tuples 1..N in the order of
their first appearance in the intake (smallest ``src_order``).  NULL is a
value of its own in every natural key, and the fact's lookups match NULL to
NULL.  Date keys are computed (yyyyMMdd, -1 without a date) rather than
looked up, so the calendar is never joined while building the fact.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querela.functions import date_key, date_key_or_missing, iso_date, parse_day
from querela.operators.numbering import (
    Numbered, estimated_bytes, number_aggregated, number_by_first_appearance, number_integers,
)
from querela.schema import COMPANY_KEY, FACT_MEASURES, LOCATION_KEY, PROBLEM_KEY, STATUS_KEY

# Largest dimension that lookups ship whole to every task: at most this many
# rows *and* at most BROADCAST_BYTES by Catalyst's size estimate.  Above it
# the lookup is a shuffled join, with adaptive skew splitting.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 256 * 1024 * 1024

FACT_COLUMNS = ["complaint_id", "company_id", "status_id", "location_id", "problem_id",
                "opened_key", "closed_key"] + FACT_MEASURES
STAR_TABLES = ["dim_company", "dim_status", "dim_location", "dim_problem", "dim_calendar", "fact_complaints"]


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    natural_key: list[str] = field(default_factory=list)


DIMENSIONS = {
    "dim_company": DimensionSpec("dim_company", "company_id", COMPANY_KEY),
    "dim_status": DimensionSpec("dim_status", "status_id", STATUS_KEY),
    "dim_location": DimensionSpec("dim_location", "location_id", LOCATION_KEY),
    "dim_problem": DimensionSpec("dim_problem", "problem_id", PROBLEM_KEY),
}


def observed_days(rows: DataFrame) -> DataFrame:
    """Distinct valid opening or closing days, one column ``day``."""
    days = F.explode(F.array(parse_day("opened_at"), parse_day("closed_at"))).alias("day")
    return rows.select(days).where(F.col("day").isNotNull()).distinct()


def calendar_from_days(days: DataFrame, day_col: str = "day") -> DataFrame:
    d = F.col(day_col)
    return days.select(
        date_key(d).alias("date_key"),
        iso_date(d).alias("full_date"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.month(d).cast("long").alias("month"),
        F.year(d).cast("long").alias("year"),
    )


def build_dim_calendar(rows: DataFrame) -> DataFrame:
    """Calendar of observed days only (no gap filling), keyed yyyyMMdd.

    Times of day are dropped before de-duplication, so one day is one row.
    """
    return calendar_from_days(observed_days(rows))


def build_dim_company(rows: DataFrame) -> Numbered:
    """One row per company value with the manager of its first complaint.

    The manager is taken even when it is NULL.  (company, manager) pairs are
    aggregated first, so the ordered pick runs over that small pair table
    and never sorts the complaint rows.
    """
    pairs = rows.groupBy("company", "manager").agg(F.min("src_order").alias("first_seen"))
    firsts = pairs.groupBy("company").agg(
        F.min("first_seen").alias("first_seen"),
        F.min_by("manager", "first_seen").alias("manager"),
    )
    numbered = number_aggregated(firsts, "first_seen", "company_id")
    numbered.frame = numbered.frame.select("company_id", "company", "manager")
    return numbered


def build_dimension(rows: DataFrame, spec: DimensionSpec) -> Numbered:
    if spec.name == "dim_company":
        return build_dim_company(rows)
    numbered = number_by_first_appearance(rows, spec.natural_key, spec.key)
    numbered.frame = numbered.frame.select(spec.key, *spec.natural_key)
    return numbered


def small_enough(dim: DataFrame, rows: int | None, broadcast_rows: int = BROADCAST_ROWS) -> bool:
    """Whether a dimension may be shipped whole to every task; not if either size is unknown."""
    size = estimated_bytes(dim)
    return rows is not None and size is not None and rows <= broadcast_rows and size <= BROADCAST_BYTES


def lookup_key(facts: DataFrame, dim: DataFrame, spec: DimensionSpec, dim_rows: int,
               broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left-join a dimension key onto fact rows by null-safe natural key."""
    renamed = dim.select(spec.key, *[F.col(k).alias(f"_dim_{k}") for k in spec.natural_key])
    if small_enough(renamed, dim_rows, broadcast_rows):
        renamed = F.broadcast(renamed)
    cond = None
    for k in spec.natural_key:
        c = facts[k].eqNullSafe(renamed[f"_dim_{k}"])
        cond = c if cond is None else cond & c
    joined = facts.join(renamed, cond, "left")
    return joined.drop(*[f"_dim_{k}" for k in spec.natural_key])


class StarBuilder:
    """Builds the star from silver complaint rows, lazily and once per part.

    Dimensions are small aggregates numbered eagerly (their row counts are
    known afterwards and decide whether lookups broadcast them).  The fact's
    dimension keys are plain lookups; the dense ``complaint_id`` is only
    computed when the full fact table is asked for.
    """

    def __init__(self, rows: DataFrame, broadcast_rows: int = BROADCAST_ROWS):
        self.rows = rows
        self.broadcast_rows = broadcast_rows
        self._numbered: dict[str, Numbered] = {}

    def dimension(self, name: str) -> DataFrame:
        if name == "dim_calendar":
            return self.dim_calendar
        if name not in self._numbered:
            self._numbered[name] = build_dimension(self.rows, DIMENSIONS[name])
        return self._numbered[name].frame

    def dimension_rows(self, name: str) -> int:
        if name == "dim_calendar":
            return self._calendar.rows
        self.dimension(name)
        return self._numbered[name].rows

    @cached_property
    def _calendar(self) -> Numbered:
        days = build_dim_calendar(self.rows).orderBy("date_key").persist()
        return Numbered(days, days.count(), days)

    @property
    def dim_calendar(self) -> DataFrame:
        return self._calendar.frame

    def fact_keys(self, dims: tuple[str, ...] = tuple(DIMENSIONS)) -> DataFrame:
        """Fact rows with the requested dimension keys, date keys and measures."""
        needed = {"src_order", "opened_at", "closed_at", *FACT_MEASURES}
        for name in dims:
            needed.update(DIMENSIONS[name].natural_key)
        facts = self.rows.select(*[c for c in self.rows.columns if c in needed])
        for name in dims:
            spec = DIMENSIONS[name]
            facts = lookup_key(facts, self.dimension(name), spec, self.dimension_rows(name), self.broadcast_rows)
        facts = facts.withColumns({
            "opened_key": date_key_or_missing(parse_day("opened_at")),
            "closed_key": date_key_or_missing(parse_day("closed_at")),
        })
        keys = [DIMENSIONS[n].key for n in dims]
        return facts.select("src_order", *keys, "opened_key", "closed_key", *FACT_MEASURES)

    @property
    def fact(self) -> DataFrame:
        """The fact table: one row per silver row, numbered 1..N by src_order.

        Texts are replaced by keys before rows are moved for numbering.
        """
        return number_integers(self.fact_keys(), "src_order", "complaint_id", count_from=self.rows).select(*FACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        out = {name: self.dimension(name) for name in DIMENSIONS}
        out["dim_calendar"] = self.dim_calendar
        out["fact_complaints"] = self.fact
        return out

    def release(self) -> None:
        for numbered in self._numbered.values():
            numbered.release()
        if "_calendar" in self.__dict__:
            self._calendar.release()


def wide_table(fact: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int] | None = None,
               broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Flatten the star: every fact row with its attributes and both calendar roles.

    Left joins keep facts whose date key is -1; their date fields are NULL.
    Dimensions at or under ``broadcast_rows`` (by their known row counts) are
    broadcast, so the fact is never shuffled for them.
    """
    dim_rows = dim_rows or {}

    def ship(name: str, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small_enough(df, dim_rows.get(name), broadcast_rows) else df

    out = fact
    for name in ["dim_company", "dim_status", "dim_location", "dim_problem"]:
        spec = DIMENSIONS[name]
        out = out.join(ship(name, dims[name]), spec.key, "left")
    cal = dims["dim_calendar"]
    for role in ("opened", "closed"):
        renamed = cal.select(
            F.col("date_key").alias(f"{role}_key"),
            F.col("full_date").alias(f"{role}_date"),
            F.col("day").alias(f"{role}_day"),
            F.col("month").alias(f"{role}_month"),
            F.col("year").alias(f"{role}_year"),
        )
        out = out.join(ship("dim_calendar", renamed), f"{role}_key", "left")
    attrs = ["company", "manager", *STATUS_KEY, *LOCATION_KEY,
             "area", "subject", "problem", "problem_group", "classifier_code"]
    dates = [f"{r}_{p}" for r in ("opened", "closed") for p in ("date", "day", "month", "year")]
    return out.select(*FACT_COLUMNS, *attrs, *dates)
