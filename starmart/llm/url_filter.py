"""URL filtering by dated lists: every capture is judged by the entries active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.staging import staged

#: Days in a slice of time. A long interval is posted once for each slice it touches.
SLICE_DAYS = 64


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port or closing dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?::\d*)?(?:[/?#]|$)", 1)
    return F.nullif(host, F.lit(""))


def list_keys(url: Column) -> Column:
    """Everything a list entry may name for a URL: its host, each parent domain, and the
    host with each leading part of the path (``example.org``, ``www.example.org/news``)."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_replace(F.regexp_extract(F.trim(url), r"^[^:]+://[^/?#]*([^?#]*)", 1), r"^/+|/+$", "")
    steps = F.when(path == "", F.array().cast("array<string>")).otherwise(F.split(path, "/+"))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(host.isNotNull(), F.concat(domains, paths))


def intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into the times they hold: ``key, action, since, until``.

    ``entries`` has ``key`` (a domain, or a host and path), ``action`` (``block``,
    ``allow``, or ``drop`` to take the key off the list) and ``dated``. An entry holds until
    the next one for its key; the last has a null ``until``. Of entries for the same key and
    time the first action in the alphabet counts. Entries without key, action or date are ignored.
    Case counts in paths, not in hosts.
    """
    key = F.regexp_replace("key", "/+$", "")
    host = F.substring_index(key, "/", 1)
    once = entries.where("key is not null and action is not null and dated is not null").groupBy(
        F.concat(F.lower(host), F.substr(key, F.length(host) + 1)).alias("key"), F.col("dated").alias("since")).agg(
        F.min("action").alias("action"))
    return once.select("key", "action", "since", F.lead("since").over(
        Window.partitionBy("key").orderBy("since")).alias("until")).where("action <> 'drop'")


def judge(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
          time_col: str = "fetched_at") -> DataFrame:
    """``id, host, blocked, entry, action, since`` for every capture.

    The longest key active at fetch time decides, as it is the most specific: ``entry`` is that
    key, ``action`` and ``since`` its state; ``blocked`` tells whether it blocks. A capture
    that no active entry names is not blocked and has nulls there, as has one with a null
    or malformed URL or a null time. Rows that repeat an id are judged each by its own URL
    and time. Other columns are not read.

    Captures of one URL key and one slice of time meet only the entries active in that
    slice, so a key with a long history does not multiply them. Entries are posted only to slices that hold
    captures, so a capture with a date far off costs no more than any other.
    """
    seen = staged(captures.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(time_col).cast("timestamp").alias("at"),
        host_of(F.col(url_col)).alias("host")), "captures")
    asked = seen.where("host is not null and at is not null").select("url", "at").distinct()
    slice_of = lambda time: F.floor(F.unix_seconds(time) / (SLICE_DAYS * 86400))  # epoch slices
    slices = sorted(r.slice for r in asked.select(slice_of(F.col("at")).alias("slice")).distinct().collect())  # one in 64 days
    held = F.array(*map(F.lit, slices)).cast("array<bigint>")
    posted = intervals(entries.select("key", "action", F.col("dated").cast("timestamp").alias("dated"))).withColumn(
        "slice", F.explode(F.filter(held, lambda s: (s >= slice_of(F.col("since"))) & (
            F.col("until").isNull() | (s <= slice_of(F.col("until")))))))
    named = asked.select("url", "at", slice_of(F.col("at")).alias("slice"), F.explode(list_keys(F.col("url"))).alias("key"))
    hits = named.join(staged(posted, "intervals"), ["key", "slice"]).where(
        (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    best = hits.groupBy("url", "at").agg(F.max(F.struct(
        F.length("key").alias("size"), F.col("key").alias("entry"), "action", "since")).alias("best"))
    return seen.join(staged(best, "verdicts"), ["url", "at"], "left").select(
        "id", "host", F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"),
        "best.entry", "best.action", "best.since")
