"""URL verdicts from host and path rules, then from an exact block list.

The block list is a cascade of Bloom filters over the corpus's own URLs. The
first level holds the listed keys; the second holds the corpus's other keys
that the first mistakes for listed ones, the third the listed keys that the
second mistakes, and so on until no mistake is left. For every key of the
corpus the first level without it therefore tells the truth, and no page has
to meet the list in a join.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statement_marts.llm.storage import stored

# (verdict, host, path): a rule fits its host and all subdomains.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

# Words in host names of advertising, gambling, adult and spam sites.
LISTED_HOSTS = "(^|[.-])(ads?|track(er|ing)?|casino|betting|adult|porn|xxx|spam)([.-]|$)"

HASHES = 4
BITS_PER_KEY = 8


def host_of(url: str) -> Column:
    """What follows the first '://' up to '/', '?' or '#', A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to '?' or '#'."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits the columns host and path, and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, action).otherwise(verdict)
    return name, verdict


def places(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    return [(second + np.uint64(2 * (level * HASHES + k) + 1) * first) % np.uint64(bits) for k in range(HASHES)]


def build_cascade(shard: pd.DataFrame) -> pd.DataFrame:
    """The levels of one shard of keys, given as two hashes each."""
    first, second = (shard[c].to_numpy("int64").view(np.uint64) for c in ("first", "second"))
    listed = shard["listed"].to_numpy(bool)
    encoded, others, levels = np.flatnonzero(listed), np.flatnonzero(~listed), []
    while len(encoded):
        level, bits = len(levels), BITS_PER_KEY * len(encoded) | 1
        if level > 200:
            raise ValueError("a listed and an unlisted key share both hashes")
        held = np.zeros(bits, dtype=bool)
        for at in places(first[encoded], second[encoded], level, bits):
            held[at] = True
        levels.append((int(shard["shard"].iloc[0]), level, bits, np.packbits(held).tobytes()))
        mistaken = reduce(np.logical_and, [held[at] for at in places(first[others], second[others], level, bits)])
        encoded, others = others[mistaken], encoded
    return pd.DataFrame(levels, columns=["shard", "level", "bits", "held"])


def in_cascade(levels: dict[int, list[tuple[int, np.ndarray]]], shard: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether keys are listed: an odd number of levels holds them in a row."""
    listed = np.zeros(len(shard), dtype=bool)
    for number in np.unique(shard):
        left = np.flatnonzero(shard == number)
        for level, (bits, held) in enumerate(levels.get(int(number), [])):
            inside = reduce(np.logical_and, [
                held[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1 > 0
                for at in places(first[left], second[left], level, bits)])
            left = left[inside]
            listed[left] = level % 2 == 0
    return listed


def with_listed(df: DataFrame, keys: DataFrame, shard_keys: int = 1_000_000, broadcast_mb: int = 200) -> DataFrame:
    """df with a boolean column listed, by its string column key.

    keys holds every distinct key of df once, with listed. The cascade is
    broadcast up to broadcast_mb; a larger one gives way to a join.
    """
    count = keys.count()
    shards = F.lit(max(1, -(-count // shard_keys)))
    hashes = [F.pmod(F.xxhash64(F.lit(2), "key"), shards).alias("shard"), F.xxhash64("key").alias("first"), F.xxhash64(F.lit(1), "key").alias("second")]
    levels = stored(keys.select(*hashes, "listed").groupBy("shard").applyInPandas(
        build_cascade, "shard long, level int, bits long, held binary"), "url-cascade")
    if (levels.agg(F.sum(F.length("held"))).first()[0] or 0) > broadcast_mb << 20:
        return df.join(keys, "key", "left")
    cascade: dict[int, list] = {}
    for row in sorted(levels.collect(), key=lambda r: (r.shard, r.level)):
        cascade.setdefault(row.shard, []).append((row.bits, np.frombuffer(row.held, np.uint8)))
    shipped = df.sparkSession.sparkContext.broadcast(cascade)

    @F.pandas_udf("boolean")
    def listed(shard: pd.Series, first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(in_cascade(shipped.value, shard.to_numpy(), *(s.to_numpy("int64").view(np.uint64) for s in (first, second))))

    return df.withColumn("listed", listed(*hashes))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, listed_hosts: str = LISTED_HOSTS) -> DataFrame:
    """page_id, host, path, rule, verdict and listed of every row of pages,
    which needs the columns page_id and url.

    The longest rule that fits decides; where none does, URLs on the block
    list are blocked and all others allowed. The list names each URL (host
    and path) on a host that listed_hosts matches.

    A null url or one without '://' has an empty host and path and is
    allowed. Repeated rows are judged alike; further columns are ignored.
    """
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")).withColumn("key", F.concat("host", "path"))
    keys = urls.groupBy("key").agg(F.max(F.col("host").rlike(listed_hosts)).alias("listed"))
    rule, verdict = longest_rule(rules)
    return with_listed(urls, keys).select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
