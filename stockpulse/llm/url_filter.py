"""URL allow and block rules, looked up in a cascade of Bloom filters instead of a join."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.text import lower_ascii
from stockpulse.session import materialize

# Size of the largest filter that is sent to the executors. More keys are judged in several passes.
FILTER_BYTES = 64 << 20
HASHES = 4
BITS_PER_KEY = 10
# Unlisted keys that a level lets through are about 1 in 85; filters leave room for more.
LET_THROUGH = 0.02
# Words of a filter that one task puts in order.
CHUNK_BITS = 12


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class BloomLevel:
    """One level: ``bits`` bits, as a one-row DataFrame holding an array of longs."""

    bits: int
    words: DataFrame

    def holds(self, key: Column) -> Column:
        packed = self.words.select("packed").scalar()
        hit = F.lit(True)
        for seed in range(HASHES):
            at = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(self.bits))
            word = F.get(packed, F.shiftright(at, 6).cast("int"))
            hit = hit & (F.getbit(word, (at % 64).cast("int")) == 1)
        return F.coalesce(hit, F.lit(False))


def bloom_level(keys: DataFrame, n_keys: int) -> BloomLevel:
    """A filter over the column ``key``; its size follows the number of keys."""
    bits = 64 * max(1, math.ceil(n_keys * BITS_PER_KEY / 64))
    at = F.explode(F.array(*[F.pmod(F.xxhash64(F.lit(s), F.col("key")), F.lit(bits)) for s in range(HASHES)]))
    filled = (keys.select(at.alias("at"))
              .groupBy(F.shiftright("at", 6).alias("w"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 AS int))")).alias("v")))
    every = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "w")
    chunks = (every.join(filled, "w", "left").groupBy(F.shiftright("w", CHUNK_BITS).alias("chunk"))
              .agg(F.array_sort(F.collect_list(F.struct("w", F.coalesce("v", F.lit(0)).alias("v")))).alias("all"))
              .select("chunk", F.col("all.v").alias("words")))
    words = (chunks.agg(F.array_sort(F.collect_list(F.struct("chunk", "words"))).alias("all"))
             .select(F.flatten("all.words").alias("packed")))
    return BloomLevel(bits, materialize(words, "bloom"))


def build_cascade(listed: DataFrame, universe: DataFrame, max_levels: int = 40) -> list[BloomLevel]:
    """Filters that together answer exactly whether a key of ``universe`` is listed.

    The first level holds the listed keys. The unlisted keys of the universe that it lets through go
    into the second; listed keys that the second lets through go into the third, and so on until a
    level lets none through. ``listed`` and ``universe`` have a column ``key`` without repeats.
    The keys stay distributed; the driver sees their number only.
    """
    inside = listed.join(universe, "key", "left_semi")
    outside = universe.join(listed, "key", "left_anti")
    levels: list[BloomLevel] = []
    turn, other = materialize(inside, "bloom-keys"), outside
    while (n := turn.count()) > 0:
        if len(levels) == max_levels:
            raise RuntimeError("the cascade does not end; are keys repeated across both sides?")
        levels.append(bloom_level(turn, n))
        turn, other = materialize(other.where(levels[-1].holds(F.col("key"))), "bloom-keys"), turn
    return levels


def in_cascade(levels: list[BloomLevel], key: Column) -> Column:
    """True if ``key``, from the universe the cascade was built over, is listed."""
    listed = F.lit(len(levels) % 2 == 1)
    for depth in reversed(range(len(levels))):
        # The first level that a key does not pass decides: an odd depth means listed.
        listed = F.when(levels[depth].holds(key), listed).otherwise(F.lit(depth % 2 == 1))
    return listed


def passes_needed(n_rules: int, n_universe: int, filter_bytes: int) -> int:
    """Into how many passes keys are dealt by hash so that every filter of a pass stays below ``filter_bytes``."""
    most = max(min(n_rules, n_universe), n_universe * LET_THROUGH)
    return max(1, math.ceil(most * BITS_PER_KEY / 8 / filter_bytes))


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The rule and verdict of each url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``rule`` (host, then path from its first slash) and ``verdict`` (allow or block).
    A rule fits its host and all subdomains if the url's path starts with the rule's path; the
    longest fitting rule decides, and ``default`` holds where none fits. A url that is null or has
    no ``://`` has an empty host and path. Rows are neither dropped nor merged.

    The key universe is every (host suffix, path start) that the urls offer in a shape, that is a
    number of host labels and a path length, which some rule has. One cascade per verdict answers
    exactly, so urls are never joined with the rules, however many there are. Keys that need filters
    beyond ``filter_bytes`` are dealt by hash into passes, each with cascades of its own, so memory
    stays bounded and the result is the same. Of rules the driver reads only their distinct shapes.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = rules.where(F.col("rule").isNotNull()).select(
        F.col("rule").alias("key"), F.col("verdict"),
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("path_length"))
    shapes = [tuple(r) for r in parts.select("labels", "path_length").distinct().orderBy("labels", "path_length").collect()]
    if not shapes:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                           F.lit(default).alias("verdict"))

    def offered(labels: int, length: int) -> Column:
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length)
        return F.when(fits, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))

    keys = F.array_distinct(F.array_compact(F.array(*[offered(*s) for s in shapes])))
    universe = materialize(urls.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    passes = passes_needed(parts.count(), universe.count(), filter_bytes)
    names = [f"k{i}" for i in range(len(shapes))]
    nothing = F.lit(None).cast("struct<n: int, key: string>")
    best = urls.select("*", nothing.alias("allow"), nothing.alias("block"))
    for turn in range(passes):
        def due(key: Column) -> Column:
            return F.pmod(F.xxhash64(F.lit(-1), key), F.lit(passes)) == turn if passes > 1 else F.lit(True)

        def longest(verdict: str) -> Column:
            """The longest key of a url listed under a verdict, of this pass and those before; null if there is none."""
            listed = parts.where((F.col("verdict") == verdict) & due(F.col("key"))).select("key").distinct()
            levels = build_cascade(listed, universe.where(due(F.col("key"))))
            found = [F.when(due(key) & in_cascade(levels, key), F.struct(F.length(key).alias("n"), key.alias("key")))
                     for key in (F.col(f"_keys.{i}") for i in names)] if levels else []
            return F.greatest(F.col(verdict), F.array_max(F.array(*found))) if found else F.col(verdict)

        best = best.withColumn("_keys", F.struct(*[offered(*s).alias(i) for s, i in zip(shapes, names)])).select(
            "page_id", "host", "path", longest("allow").alias("allow"), longest("block").alias("block"))
        if passes > 1:
            best = materialize(best, "url-verdicts")
    # Where one rule is listed under both verdicts, it blocks.
    blocked = F.coalesce(F.col("block.n"), F.lit(-1)) >= F.coalesce(F.col("allow.n"), F.lit(-1))
    rule = F.when(blocked, F.col("block.key")).otherwise(F.col("allow.key"))
    return best.select("page_id", "host", "path", rule.alias("rule"),
                       F.when(rule.isNull(), F.lit(default)).when(blocked, F.lit("block"))
                       .otherwise(F.lit("allow")).alias("verdict"))
