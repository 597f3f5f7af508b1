"""Near duplicates: texts whose SimHash fingerprints differ in few bits.

A vantage-point tree over the space of fingerprints deals them out: each
node holds one fingerprint and sends the others left or right by their
Hamming distance to it. By the triangle inequality, two fingerprints within
max_bits of each other have distances within max_bits too, so a band of
that width goes to both sides and every linked pair meets in a leaf. Leaves
are searched independently, each with a tree of its own, and what they link
is joined into components.

The tree is fitted on a bounded sample of the distinct fingerprints and
only decides where they are compared, never whether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statement_marts.llm.storage import stored
from statement_marts.llm.text import documents

SHINGLES_AT_ONCE = 65_536
# Fingerprints compared directly: below this many a tree does not pay.
BRUTE_FORCE = 2_048
# At most this many fingerprints are sampled for the tree.
TREE_SAMPLE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    A bit is set if more than half of the shingles' XXH64 hashes have it.
    Words stand between ASCII white space, A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans[at : at + SHINGLES_AT_ONCE]], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(set_bits * 2 > len(spans), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: str, shingle_words: int, seed: int = 42):
    """The column of fingerprints of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")

    return of(text)


def distances(points: np.ndarray, to: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def split(points: np.ndarray, max_bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance from which points go right, or None
    if no cut leaves both sides clearly smaller."""
    best, cut = 0.9 * len(points), None
    for vantage in rng.choice(points, 4):
        counts = np.bincount(distances(points, vantage), minlength=65)
        below = np.concatenate([[0], np.cumsum(counts)])
        for at in range(1, 65 - max_bits):
            larger = max(below[at + max_bits], len(points) - below[at])
            if larger < best:
                best, cut = larger, (vantage, at)
    return cut


class VantageTree:
    """A vantage-point tree whose leaves hold about leaf_size of the points
    that it was fitted on.

    Points too close together to be told apart by distance can leave a large
    leaf. It is cut into blocks by hash, and each pair of blocks becomes a
    cell of its own, so that no cell grows with such a group.
    """

    def __init__(self, sample: np.ndarray, leaf_size: int, max_bits: int):
        self.max_bits, self.cells = max_bits, 0
        self.root = self._grow(sample, leaf_size, np.random.default_rng(7))

    def _grow(self, points: np.ndarray, leaf_size: int, rng: np.random.Generator) -> tuple:
        cut = split(points, self.max_bits, rng) if len(points) > leaf_size else None
        if cut is None:
            blocks = max(1, -(-len(points) // (4 * leaf_size)))
            first, self.cells = self.cells, self.cells + blocks * blocks
            return first, blocks
        away = distances(points, cut[0])
        left = self._grow(points[away < cut[1] + self.max_bits], leaf_size, rng)
        return *cut, left, self._grow(points[away >= cut[1]], leaf_size, rng)

    def cells_of(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, int | np.ndarray]]:
        """Pairs of (places in points, cells they belong to)."""
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, places = waiting.pop()
            if len(places) and len(node) == 4:
                vantage, cut, left, right = node
                away = distances(points[places], vantage)
                waiting += [(left, places[away < cut + self.max_bits]), (right, places[away >= cut])]
            elif len(places):
                first, blocks = node
                own = (points[places] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % blocks
                for other in range(blocks):
                    yield places, first + np.minimum(own, other) * blocks + np.maximum(own, other)


def link(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct points, the place of the first point in its
    component under links of up to max_bits bits."""
    label = np.arange(len(points))
    rng = np.random.default_rng(7)
    waiting = [label.copy()]
    while waiting:
        places = waiting.pop()
        own = points[places]
        cut = split(own, max_bits, rng) if len(own) > BRUTE_FORCE else None
        if cut:
            away = distances(own, cut[0])
            waiting += [places[away < cut[1] + max_bits], places[away >= cut[1]]]
            continue
        step = max(1, (1 << 21) // max(1, len(own)))
        for at in range(0, len(own), step):
            a, b = np.nonzero(np.bitwise_count(own[at : at + step, None] ^ own[None, at:]) <= max_bits)
            a, b = places[at + a[a != b]], places[at + b[a != b]]
            while len(a):
                left, right = label[a], label[b]
                apart = left != right
                a, b, left, right = a[apart], b[apart], left[apart], right[apart]
                np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
                while (label[label] != label).any():
                    label = label[label]
    return label


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links that join what lies within max_bits of each other.

    distinct holds each fingerprint once. Returns (node, root) rows, at most
    one for each fingerprint and cell, which connect exactly the fingerprints
    that chains of close pairs connect.
    """
    spark = distinct.sparkSession
    count = distinct.count()
    one_in = max(16, -(-count // TREE_SAMPLE))
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(one_in)) == 0).toPandas()["fingerprint"]
    tree = spark.sparkContext.broadcast(VantageTree(sample.to_numpy("int64").view(np.uint64), 64, max_bits))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = frame["fingerprint"].to_numpy("int64")
            for places, cell in tree.value.cells_of(points.view(np.uint64)):
                yield pd.DataFrame({"cell": cell, "fingerprint": points[places]})

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        points = np.unique(cell["fingerprint"].to_numpy("int64"))
        root = link(points.view(np.uint64), max_bits)
        linked = root != np.arange(len(points))
        return pd.DataFrame({"node": points[linked], "root": points[root[linked]]})

    dealt = distinct.select("fingerprint").mapInPandas(deal, "cell long, fingerprint long")
    return dealt.groupBy("cell").applyInPandas(search, "node long, root long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of (node, root) links with root < node.

    Returns a (node, root) row for every node but the smallest one of each
    component, which is the root. Each round ties a node's larger neighbours
    to its smallest one, then its smaller neighbours likewise; the number of
    rounds grows with the logarithm of the longest chain. The links of a node
    are never gathered in one place, only their minimum is.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())

    links = stored(links.distinct(), "links")
    before = state(links)
    while before[0]:
        both = links.union(links.select("root", "node"))
        nearest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(nearest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = stored(smaller.union(lowest.select("node", "low")).distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every
    row of docs, which needs the columns doc_id and text.

    component_id is the smallest doc_id that links of up to max_bits bits
    reach from the document, itself included. Null and blank texts have the
    fingerprint zero, which links like any other. Repeated rows give repeated
    results. Rows without doc_id link but never name a component; one of
    such rows alone has a null component_id. Further columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprints("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    component = placed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """docs with one document of each group of near duplicates, the one with
    the smallest doc_id; rows without doc_id stay."""
    extra = (
        near_duplicates(docs, shingle_words, max_bits)
        .where("doc_id > component_id")
        .select(F.col("doc_id").alias("extra_id")).distinct()
    )
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(extra, F.col("row.doc_id") == F.col("extra_id"), "left_anti").select("row.*")


def run_simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(documents(spark, folder))
