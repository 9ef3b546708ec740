"""Headline measures grouped and filtered by any role of the fact.

A measure with a condition of its own on a role ignores the report's filter and
grouping on that role, as reporting models define it: a count of open bugs grouped by
resolution repeats one total on every row. So measures that ignore the same of a
report's roles are evaluated together, once, over the filters and groups that are left
to them, and the results are joined to the report's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapstar.config import FACT_ROLES
from snapstar.functions.columns import count_where, distinct_where, key_to_calendar_date, match_key, safe_divide
from snapstar.plans.bug_changes import member_labels
from snapstar.plans.measures import assigned, current, days, is_always, is_fixed, is_resolved, labeled
from snapstar.plans.warehouse import Warehouse

#: Roles that are calendar days; their label is a date, 1900-01-01 if unknown.
DAY_ROLES = ("date_submitted", "date_updated", "valid_from", "valid_to")


@dataclass(frozen=True)
class RoleFilter:
    """Keeps fact rows whose member in ``role`` passes ``test``.

    The test gets the member's match key (lower case, no trailing spaces), or the date
    of a day role.
    """

    role: str
    test: Callable[[Column], Column]


def one_of(role: str, *names: str) -> RoleFilter:
    return RoleFilter(role, lambda label: label.isin([n.lower().rstrip(" ") for n in names]))


def none_of(role: str, *names: str) -> RoleFilter:
    return RoleFilter(role, lambda label: ~label.isin([n.lower().rstrip(" ") for n in names]))


def in_year(role: str, year: int) -> RoleFilter:
    return RoleFilter(role, lambda day: F.year(day) == year)


@dataclass(frozen=True)
class Measure:
    """An aggregate over labelled fact rows, and the role on which it has its own condition."""

    value: Callable[[], Column]
    own: str | None = None


MEASURES = {
    "bugs_current": Measure(lambda: count_where(current())),
    "bugs_assigned": Measure(lambda: count_where(current() & assigned())),
    "bugs_open": Measure(lambda: count_where(current() & ~is_resolved()), "resolution"),
    "bugs_resolved": Measure(lambda: count_where(current() & is_resolved()), "resolution"),
    "bugs_fixed": Measure(lambda: count_where(current() & is_fixed()), "resolution"),
    "history_rows": Measure(lambda: F.count("*")),
    "always_reproducible": Measure(lambda: distinct_where("bug_id", is_always()), "reproducibility"),
    "avg_resolution_days": Measure(lambda: F.avg(F.when(current() & is_fixed(), days()))),
}


def role_members(wh: Warehouse, role: str) -> DataFrame:
    """(``<role>_id``, ``<role>``): key and label of every member that a role can have."""
    family = FACT_ROLES[role][0] if role in FACT_ROLES else role
    return member_labels(wh).where(F.col("family") == family).select(F.col("member_id").alias(f"{role}_id"), F.col("label").alias(role))


def filtered(wh: Warehouse, filters: Sequence[RoleFilter]) -> DataFrame:
    """Fact rows that pass all filters. Names are tested on the members, not on the rows."""
    rows = wh.fact
    for f in filters:
        if f.role in DAY_ROLES:
            rows = rows.where(f.test(key_to_calendar_date(f"{f.role}_id")))
        else:
            rows = rows.join(role_members(wh, f.role).where(f.test(match_key(f.role))).select(f"{f.role}_id"), f"{f.role}_id", "left_semi")
    return rows


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[k]) for k in keys), F.lit(True))


def measures_by_roles(
    wh: Warehouse,
    groups: Sequence[str] = ("product_version", "reproducibility"),
    filters: Sequence[RoleFilter] = (in_year("date_submitted", 2025), none_of("resolution", "duplicate")),
) -> DataFrame:
    """The headline measures per combination of members of the ``groups`` roles.

    A row needs a current bug that passes all filters. Each history row counts under its
    own members, and the unknown member is one of them. Returns key and label of every
    role, then the measures; the two ratios may exceed 1 where their counts ignore
    different filters.
    """
    keys = [f"{role}_id" for role in groups]
    used = {*groups, *(f.role for f in filters)}
    if strange := used - {*FACT_ROLES, "os", *DAY_ROLES}:
        raise ValueError(f"no role of the fact: {', '.join(sorted(strange))}")
    together: dict[str | None, list[str]] = {None: []}
    for name, measure in MEASURES.items():
        together.setdefault(measure.own if measure.own in used else None, []).append(name)
    result = None
    for own, names in together.items():
        rows = labeled(wh, ["resolution", "reproducibility"], filtered(wh, [f for f in filters if f.role != own]))
        left = [k for k in keys if k != f"{own}_id"]
        part = rows.groupBy(*left).agg(*(MEASURES[n].value().alias(n) for n in names))
        if result is None:
            result = part.where("bugs_current > 0")
        else:
            result = result.join(part, _same(result, part, left), "left").select(result["*"], *(part[n] for n in names))
    for role in groups:
        if role in DAY_ROLES:
            result = result.withColumn(role, key_to_calendar_date(f"{role}_id"))
        else:
            result = result.join(role_members(wh, role), f"{role}_id")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return result.select(
        *(c for role in groups for c in (f"{role}_id", role)),
        *map(count, ("bugs_current", "bugs_assigned", "bugs_open", "bugs_resolved", "bugs_fixed", "history_rows")),
        safe_divide("bugs_resolved", "bugs_current").alias("correction_rate"),
        count("always_reproducible"),
        safe_divide("always_reproducible", "bugs_current").alias("always_ratio"),
        "avg_resolution_days",
    )
