"""URL filtering against lists as they stood when each page was fetched.

List entries are dated: from its date on, a pattern is listed or no longer
listed.  They become intervals of validity, and each capture is matched with the
intervals that contain its fetch time, so that a page is judged by what was
known then and replays give the same answer.

A pattern is a domain, which covers its subdomains, or a host with the first
part of a path (``host/part``).  When several match, the longest is reported.

Captures without a fetch time or a host match nothing.  Entries without a
pattern or date are ignored; of entries for one pattern at one time, listing
wins.  Equal captures give one row, which counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.joins import bounded_broadcast
from paystar.session import stored

_HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PART = r"(?i)^[a-z][a-z0-9+.-]*://[^/?#]*/([^/?#]+)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, valid_from, valid_until) from entries (pattern, listed, since); open ends are null."""
    changes = (entries.select(F.lower(F.trim("pattern")).alias("pattern"), "listed", "since")
               .where("pattern != '' and since is not null and listed is not null")
               .groupBy("pattern", "since").agg(F.max("listed").alias("listed")))
    by_date = Window.partitionBy("pattern").orderBy("since")
    return (changes.withColumn("valid_until", F.lead("since").over(by_date)).where("listed")
            .select("pattern", F.col("since").alias("valid_from"), "valid_until"))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, host, captures, blocked, pattern and valid_from of every distinct capture.

    ``captures`` holds page_id, url and fetched_at.
    """
    host = F.lower(F.regexp_extract("url", _HOST, 1))
    rows = (captures.select("page_id", "url", "fetched_at").groupBy("page_id", "url", "fetched_at")
            .agg(F.count("*").alias("captures")).withColumn("host", F.coalesce(F.rtrim(host, F.lit(".")), F.lit("")))
            .withColumn("labels", F.split("host", r"\.")))
    domains = F.transform(F.sequence(F.lit(1), F.size("labels")),
                          lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    paths = F.array(F.concat_ws("/", "host", F.lower(F.regexp_extract("url", _PART, 1))))
    keys = rows.withColumn("pattern", F.explode(F.array_distinct(F.concat(domains, paths)))).drop("labels")
    intervals = bounded_broadcast(stored(validity_intervals(entries), "intervals"))
    active = ((keys.pattern == intervals.pattern) & (keys.fetched_at >= intervals.valid_from)
              & (intervals.valid_until.isNull() | (keys.fetched_at < intervals.valid_until)))
    match = F.max(F.when(intervals.pattern.isNotNull(), F.struct(F.length(intervals.pattern), intervals.pattern,
                                                                 "valid_from"))).alias("match")
    return (keys.join(intervals, active, "left").groupBy("page_id", "url", "fetched_at", "host", "captures").agg(match)
            .select("page_id", "url", "fetched_at", "host", "captures", F.col("match").isNotNull().alias("blocked"),
                    "match.pattern", "match.valid_from"))
