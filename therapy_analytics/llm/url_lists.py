"""Captures judged by the URL lists that were in force when they were fetched.

A list is a log of dated changes: an entry is added or removed. The changes of
an entry become validity intervals. Every capture is then looked up by its host,
its parent domains and its path prefixes, as of its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(changes: DataFrame) -> DataFrame:
    """Intervals from changes (entry, changed_at, active): entry, periods.

    periods are the (since, until) in which the entry is active, from since up
    to but not at until; an open end is null. Of several changes at one time,
    an active one wins. Rows with a null are left out.
    """
    changes = changes.where("entry is not null and changed_at is not null and active is not null")
    states = changes.groupBy(F.lower("entry").alias("entry"), "changed_at").agg(F.max("active").alias("active"))
    later = F.lead("changed_at").over(Window.partitionBy("entry").orderBy("changed_at"))
    spans = states.withColumn("until", later).where("active")
    return spans.groupBy("entry").agg(F.collect_list(F.struct(F.col("changed_at").alias("since"), "until")).alias("periods"))


def lookup_keys(url: Column) -> Column:
    """Entries that may cover a URL: its host, each parent domain, and the host with each path prefix."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*(/[^?#]*)", 1)
    labels, parts = F.split(host, r"\."), F.split(F.lower(path), "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(host, F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    whole = F.array(F.concat(host, F.lower(path)))
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes, whole))).otherwise(F.array().cast("array<string>"))


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Verdict for each row of captures (page_id, url, fetched_at).

    Returns page_id, fetched_at, blocked, and entries: the sorted list entries
    that were active at that time and cover the URL. An entry is a domain, which
    covers its subdomains, or a host with a path: one ending in '/' covers what
    lies below it.

    Distinct URLs and times are looked up once, so a host with many captures
    costs the join no more than its distinct pages. A null or malformed URL and
    a null time are covered by nothing. Repeated rows each get their verdict;
    other columns are ignored.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    asked = captures.where("fetched_at is not null").select("url", "fetched_at").distinct()
    asked = asked.select("url", "fetched_at", F.explode(lookup_keys(F.col("url"))).alias("entry"))
    active = F.exists("periods", lambda p: (p["since"] <= F.col("fetched_at")) & (p["until"].isNull() | (F.col("fetched_at") < p["until"])))
    hits = asked.join(validity(changes), "entry").where(active)
    hits = hits.groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("entry")).alias("entries"))
    out = captures.join(hits, ["url", "fetched_at"], "left")
    entries = F.coalesce("entries", F.array().cast("array<string>"))
    return out.select("page_id", "fetched_at", F.col("entries").isNotNull().alias("blocked"), entries.alias("entries"))
