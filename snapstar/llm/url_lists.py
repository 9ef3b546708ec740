"""URL lists as they stood when a page was fetched.

List entries are dated: a domain is added on one day and may be removed on a
later one. Entries become validity intervals, and each capture is judged by the
intervals that were open at its own fetch time, for its host and every parent
domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host of an absolute URL, without user, port and final dot; else empty."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+?)\.?(?:[/:?#\s]|$)", 1)), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host itself and every domain above it, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, list, from, until) from dated entries ``domain``, ``list``, ``at`` and ``listed``.

    An entry holds until the next one for the same domain and list; ``until`` is
    null for the last. Of entries with the same time, a listing one wins. Entries
    without a domain or a time are ignored.
    """
    known = entries.where("domain is not null and at is not null")
    states = known.groupBy(F.lower("domain").alias("domain"), F.coalesce("list", F.lit("")).alias("list"), "at").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    later = Window.partitionBy("domain", "list").orderBy("at")
    return states.withColumn("until", F.lead("at").over(later)).where("listed").select("domain", "list", F.col("at").alias("from"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """The lists that each capture was on when it was fetched.

    Returns one row for each capture with ``key``, ``host``, ``lists`` (sorted
    names) and ``blocked`` (whether there are any). A capture without a host or a
    fetch time is on no list.

    A domain's intervals travel as one array, as long as its own list history,
    so a frequent host costs no more pairs than captures.
    """
    history = validity_intervals(entries).groupBy("domain").agg(F.collect_list(F.struct("list", "from", "until")).alias("history"))
    rows = captures.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), F.col(fetched).alias("fetched"))
    asked = rows.where("host != '' and fetched is not null").select("host", "fetched").distinct()
    open_then = F.filter("history", lambda h: (h["from"] <= F.col("fetched")) & (h["until"].isNull() | (F.col("fetched") < h["until"])))
    hits = (
        asked.withColumn("domain", F.explode(parent_domains(F.col("host"))))
        .join(history, "domain")
        .select("host", "fetched", F.explode(open_then["list"]).alias("list"))
        .groupBy("host", "fetched")
        .agg(F.sort_array(F.collect_set("list")).alias("lists"))
    )
    judged = rows.join(hits, ["host", "fetched"], "left")
    return judged.select(F.col("key").alias(key), "host", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), F.col("lists").isNotNull().alias("blocked"))
