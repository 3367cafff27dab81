"""URL filtering by lists that change over time.

List entries are dated: from a date on, a pattern is on a list or off it again. They become
validity intervals, and an as-of join judges every capture by the entries that were in force when
it was fetched. A pattern is a domain (``example.org``, which covers its subdomains) or a host
with the first part of the path (``example.org/blog``). The most specific pattern in force
decides; between equally specific ones, blocking wins, then the list's name.

The join runs on the distinct sites and fetch times, so a host that holds a third of all captures
is looked up once for each time. All steps are DataFrame operations.

Defined cases: captures without a URL, host or fetch time are not blocked. Hosts of more than 253
characters are not host names and match nothing. Of entries for the same list, pattern and time
the one that blocks counts; entries without a pattern, list or time are ignored. Repeated
captures are judged alike. Extra columns of the captures are kept. Without captures there are no rows,
without entries nothing is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[a-z][a-z0-9+.-]*://[^/?#]*/([^/?#]+)"


def url_host(url: Column) -> Column:
    """The host in lower case without closing dots; null if there is none."""
    host = F.rtrim(F.regexp_extract(F.lower(F.trim(url)), _HOST, 1), F.lit("."))
    return F.when((F.length(host) > 0) & (F.length(host) <= 253), host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals [valid_from, valid_to) in which a pattern is blocked or allowed by a list.

    ``entries`` has list_name, pattern, effective_at and action: 'block', 'allow', or anything
    else to take the pattern off the list. An open interval has a null ``valid_to``.
    """
    rank = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    known = entries.filter("list_name is not null and pattern is not null and effective_at is not null")
    dated = known.groupBy("list_name", F.lower(F.trim("pattern")).alias("pattern"), "effective_at").agg(F.max(rank).alias("rank"))
    following = Window.partitionBy("list_name", "pattern").orderBy("effective_at")
    return dated.withColumn("valid_to", F.lead("effective_at").over(following)).filter("rank > 0").select(
        "list_name", "pattern", F.col("effective_at").alias("valid_from"), "valid_to", (F.col("rank") == 2).alias("blocks")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``verdict``: host, blocked, and the deciding list_name, pattern and valid_from."""
    folder = F.nullif(F.regexp_extract(F.trim(F.col(url)), "(?i)" + _PATH, 1), F.lit(""))
    keys = ["host", "folder", "time"]
    # The captures' own columns stay apart, whatever their names.
    keyed = captures.select(F.struct("*").alias("capture"), url_host(F.col(url)).alias("host"), F.lower(folder).alias("folder"), F.col(fetched_at).alias("time"))
    sites = keyed.select(*keys).filter("host is not null and time is not null").distinct()
    intervals = validity_intervals(entries)
    # Top-level domains are shared by very many hosts, so they are looked up only if a list names one.
    shortest = 2 if intervals.filter("not contains(pattern, '.')").isEmpty() else 1
    labels = F.split("host", r"\.")
    starts = F.filter(F.sequence(F.lit(1), F.size(labels)), lambda i: i <= F.size(labels) - (shortest - 1))
    domains = F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    patterns = F.concat(domains, F.when(F.col("folder").isNotNull(), F.array(F.concat_ws("/", "host", "folder"))).otherwise(F.array()))
    in_force = (
        (F.col("site_pattern") == F.col("pattern"))
        & (F.col("valid_from") <= F.col("time"))
        & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    )
    choice = F.struct(F.length("pattern"), F.col("blocks"), F.col("list_name"))
    decided = (
        sites.withColumn("site_pattern", F.explode(patterns))
        .join(intervals, in_force)
        .groupBy(*keys)
        .agg(F.max_by(F.struct("blocks", "list_name", "pattern", "valid_from"), choice).alias("deciding"))
        .toDF("known_host", "known_folder", "known_time", "deciding")
    )
    same = (F.col("host") == F.col("known_host")) & F.col("folder").eqNullSafe(F.col("known_folder")) & (F.col("time") == F.col("known_time"))
    verdict = F.struct(
        "host", F.coalesce("deciding.blocks", F.lit(False)).alias("blocked"), *[F.col(f"deciding.{c}").alias(c) for c in ("list_name", "pattern", "valid_from")]
    )
    return keyed.join(decided, same, "left").select("capture.*", verdict.alias("verdict"))
