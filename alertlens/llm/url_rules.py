"""Allow and block rules for URLs, applied by a range join on reversed hosts.

A host's labels in reverse order, each followed by a dot (``net.example.``),
put a domain and all its subdomains next to each other, so a rule covers one
interval of the sorted hosts. Intervals are nested or apart. One sweep over
the sorted hosts, the rules' among them, keeps the stack of rules that are
open: it has one place for each number of labels, and a rule stays in its
place until the next of as many labels. Those that don't cover a host are
closed and drop out.

The sweep runs over distinct hosts, in ranges of similar size; each range
starts with the stack that the ranges before it leave. A page then looks up
the beginnings of its path, of the lengths that its host's open rules have.
All steps are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlens.llm.storage import stored

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _part(url: Column, n: int) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, n), F.lit(""))


def _key(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each of the distinct ``hosts``, ``open``: the rules' hosts that are
    equal to it or domains above it, with the ``lengths`` of their paths."""
    named = rules.groupBy("host").agg(F.sort_array(F.collect_set(F.length("path"))).alias("lengths"))
    starts = named.select(_key("host").alias("key"), F.size(F.split("host", r"\.", -1)).alias("labels"),
                          F.struct(_key("host").alias("key"), "host", "lengths").alias("rule"))
    events = starts.unionByName(hosts.select(_key("host").alias("key"), "host"), allowMissingColumns=True)
    events = stored(events.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "hosts")

    deepest = starts.agg(F.max("labels")).first()[0] or 0
    places = [f"place_{n}" for n in range(1, deepest + 1)]
    started = {p: F.when(F.col("labels") == n, F.col("rule")) for n, p in enumerate(places, 1)}
    before = Window.partitionBy().orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    left = events.groupBy("range").agg(F.lit(0), *(F.max(rule).alias(p) for p, rule in started.items())) \
        .select(F.col("range").alias("_range"), *(F.last(p, ignorenulls=True).over(before).alias(f"{p}_before") for p in places))
    sweep = Window.partitionBy("range").orderBy("key", F.col("host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    stack = [F.coalesce(F.last(rule, ignorenulls=True).over(sweep), F.col(f"{p}_before")) for p, rule in started.items()]
    swept = events.join(left, events["range"] == left["_range"]).withColumns(dict(zip(places, stack))).where("host is not null")
    covering = F.filter(F.array(*places), lambda r: r.isNotNull() & F.startswith(F.col("key"), r["key"])) if places \
        else F.expr("cast(array() as array<struct<key: string, host: string, lengths: array<int>>>)")
    return swept.select("host", covering.alias("open"))


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, the ``rule``
    that decides and its ``verdict``, or null and ``otherwise``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains, if the URL's path starts with the rule's (null: any path). The
    longest rule wins, then the one with the longer host; of equal rules, the
    verdict last in the alphabet. Rules without a host fit nothing. A null URL
    or one without ``://`` has an empty host and path. Repeated rows are judged
    each for itself.
    """
    rules = rules.where("host <> ''").groupBy(_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path")) \
        .agg(F.max("verdict").alias("verdict"))
    parted = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", _lower(_part(F.col("url"), 1)).alias("host"),
                          _part(F.col("url"), 2).alias("path"))
    hosts = open_rules(parted.select("host").distinct(), rules)
    starts = F.flatten(F.transform("open", lambda r: F.transform(
        F.filter(r["lengths"], lambda n: n <= F.length("path")),
        lambda n: F.struct(r["host"].alias("host"), F.left(F.col("path"), n).alias("path")))))
    asked = parted.join(hosts, "host").select("row", "page_id", "host", "path", F.explode_outer(starts).alias("start"))
    named = rules.select(F.struct("host", "path").alias("start"), F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("labels"),
        F.concat("host", "path").alias("rule"), "verdict").alias("found"))
    return asked.join(named, "start", "left").groupBy("row", "page_id", "host", "path").agg(F.max("found").alias("found")) \
        .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by rules that block two domains but for some languages."""
    rules = spark.sql("""
        select * from values ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                             ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') as rules(host, path, verdict)""")
    return judged(spark.read.parquet(f"{folder}/pages.parquet"), rules)
