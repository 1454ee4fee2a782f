"""URL filtering by longest matching rule and by a Bloom filter cascade of listed hosts.

The first filter of a cascade holds the listed keys; the second holds the keys of
the corpus that the first takes for listed ones; the third holds the listed keys
that the second takes for such mistakes, and so on until a filter makes none. The
first filter that lacks a key then settles it, exactly for every key of the corpus.
Only the filters reach the tasks, as constants of the query; no row is joined. A
long list is cut into slices by a hash of its keys, each with a cascade of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.session import scratch_path

BITS_PER_KEY = 8
HASHES = 4
#: Largest filter that is sent to tasks.
MAX_FILTER_BYTES = 64 << 20

#: Host, path and verdict of each rule.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Names of hosts known to carry advertising, gambling, adult and link-farm pages.
UNWANTED_NAMES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty for no URL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for no URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule (``rule``, ``verdict``) that fits a URL, or null. A rule fits its host and all hosts below it."""
    fits = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        below = (host == rule_host) | host.endswith("." + rule_host)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(below & path.startswith(rule_path), found).otherwise(fits)
    return fits


def _position(key: Column, level: int, number: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(number)), F.lit(bits))


def _filter(keys: DataFrame, count: int, level: int) -> tuple[DataFrame, int]:
    """One row with the words of a Bloom filter over the column ``key``, and the number of its bits."""
    bits = 64 * math.ceil(count * BITS_PER_KEY / 64)
    positions = F.array(*(_position(F.col("key"), level, i, bits) for i in range(HASHES)))
    words = (
        keys.select(F.explode(positions).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("set"))
    )
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("set"))
    ordered = words.union(empty).groupBy("word").agg(F.bit_or("set").alias("set"))
    packed = ordered.agg(F.array_sort(F.collect_list(F.struct("word", "set")))["set"].alias("words"))
    return packed.checkpoint(), bits


class Cascade:
    """Exact membership of the keys of ``universe`` in ``listed``; both have a column ``key``, repeats and nulls do not matter."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[tuple[DataFrame, int]] = []
        inside = listed.select("key").filter("key IS NOT NULL").distinct().checkpoint()
        outside = universe.select("key").filter("key IS NOT NULL").distinct().join(inside, "key", "left_anti").checkpoint()
        count = inside.count()
        while count:
            self.levels.append(_filter(inside, count, len(self.levels)))
            mistaken = outside.filter(self._passes(F.col("key"), len(self.levels) - 1)).checkpoint()
            inside, outside, count = mistaken, inside, mistaken.count()

    def _passes(self, key: Column, level: int) -> Column:
        packed, bits = self.levels[level]
        words, passes = packed.scalar(), F.lit(True)
        for i in range(HASHES):
            bit = _position(key, level, i, bits)
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            passes = passes & (F.call_function("getbit", word, bit.bitwiseAND(63).cast("int")) == 1)
        return passes

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        member = F.lit(False)
        for level in reversed(range(len(self.levels))):
            member = self._passes(key, level) & ~member
        return F.coalesce(member, F.lit(False))


def filter_urls(pages: DataFrame, listed: DataFrame, rules=RULES, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides; without one, pages of hosts in ``listed``
    (column ``key``) are blocked and others allowed. A null URL and one without
    ``://`` have an empty host and path, which no rule fits. Only ``page_id``
    and ``url`` are read, once for each slice of the list; filters stay below ``max_filter_bytes``.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts, output = split.select(F.col("host").alias("key")), scratch_path(pages.sparkSession, "judged-urls")
    # Half the limit leaves room for slices that get more keys than others.
    slices = math.ceil(max(1, listed.select("key").distinct().count()) * BITS_PER_KEY / (4 * max_filter_bytes))
    fit = matching_rule(F.col("host"), F.col("path"), rules)
    for number in range(slices):
        def own(key: str) -> Column:
            return F.pmod(F.xxhash64(F.lit("slice"), key), F.lit(slices)) == number

        cascade = Cascade(listed.filter(own("key")), hosts.filter(own("key")))
        judged = split.filter(own("host")).withColumn("fit", fit).select(
            "page_id", "host", "path", F.col("fit.rule").alias("rule"),
            F.coalesce("fit.verdict", F.when(cascade.holds(F.col("host")), "block").otherwise("allow")).alias("verdict"),
        )
        judged.write.mode("append").parquet(output)
    return pages.sparkSession.read.parquet(output)


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL; hosts that carry an unwanted name are the listed ones."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    hosts = pages.select(host_of(F.col("url")).alias("key"))
    names = F.array(*map(F.lit, UNWANTED_NAMES))
    return filter_urls(pages, hosts.filter(F.arrays_overlap(F.split("key", r"\."), names)))
