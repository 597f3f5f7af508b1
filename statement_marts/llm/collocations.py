"""Collocations: phrases whose words stand together more often than apart.

Frequent phrases are found by partitioned mining. The corpus is dealt into a
few shards. A phrase that reaches the support in the whole corpus reaches its
share of it in at least one shard, so each shard is mined completely at that
lower support, and the phrases found in any shard are then counted exactly
over the whole corpus.

A shard is as large as its part of the corpus and is mined by many tasks,
length by length: of a longer phrase, only occurrences whose two shorter parts
are frequent somewhere are counted. Tasks know the frequent phrases from a bit
map of bounded size, which may let a rare phrase through but never stops a
frequent one. A larger corpus fills it more and so saves less work; results
don't depend on it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statement_marts.llm.storage import stored
from statement_marts.llm.text import documents, text_slices

KEYS_AT_ONCE = 2_500_000  # counted together in a task
STOP = "."  # marks the end of a piece; no word holds a full stop


def encoded(docs: DataFrame, shards: int) -> DataFrame:
    """The words of docs as numbers, a row for some texts of one language:
    shard, lang, vocabulary (its words, one a line), codes (places in the
    vocabulary as 32-bit numbers, -1 where a piece ends) and n_words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for batch in text_slices(batches):
            langs, texts = batch.column("lang"), pc.fill_null(batch.column("text"), "")
            for lang in pc.unique(langs):
                own = pc.ascii_lower(texts.filter(pc.equal(langs, lang)))
                apart = pc.replace_substring_regex(own, r"[.,;:!?\n-\r]+", f" {STOP} ")
                words = pc.ascii_split_whitespace(pc.binary_join_element_wise(apart, STOP, " ")).flatten().dictionary_encode()
                vocabulary, codes = words.dictionary, words.indices.to_numpy()
                blank, stop = (pc.index(vocabulary, v).as_py() for v in ("", STOP))
                codes = np.where(codes == stop, -1, codes)[codes != blank].astype("<i4")
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([lang.as_py()], pa.string()),
                    pa.array(["\n".join(vocabulary.to_pylist())], pa.string()), pa.array([codes.tobytes()], pa.binary()),
                    pa.array([int((codes >= 0).sum())], pa.int64()),
                ], names=["shard", "lang", "vocabulary", "codes", "n_words"])

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "shard int, lang string, vocabulary string, codes binary, n_words long")


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit numbers with their bits spread evenly."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


class PhraseFilter:
    """Bit maps of the phrases that are frequent in some shard, by length, each
    sent to the executors once."""

    def __init__(self, bits: int):
        self.bits, self.maps = bits, []

    def add(self, keys: DataFrame) -> None:
        """Add the map of the next length from a column of keys. It comes to
        the driver as at most 2 ** bits / 64 numbers."""
        word = F.shiftrightunsigned("key", 70 - self.bits)
        bit = F.shiftrightunsigned("key", 64 - self.bits).bitwiseAND(F.lit(63)).cast("int")
        rows = keys.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("set")).toArrow()
        bit_map = np.zeros(1 << (self.bits - 6), np.int64)
        bit_map[rows.column("word").to_numpy()] = rows.column("set").to_numpy()
        self.maps.append(keys.sparkSession.sparkContext.broadcast(bit_map))

    def holds(self, length: int, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - self.bits)
        words = self.maps[length - 1].value.view(np.uint64)[at >> np.uint64(6)]
        return (words >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrases(lang: str, vocabulary: np.ndarray, codes: np.ndarray, known: PhraseFilter, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 on, the places where a phrase of that length
    starts and its key there. A phrase is left out if a shorter part of it
    isn't known to be frequent."""
    seed = pd.util.hash_array(np.array([lang], dtype=object), categorize=False)
    word_keys = mixed(pd.util.hash_array(vocabulary, categorize=False) ^ seed)
    at = np.flatnonzero(codes >= 0)
    all_words = word_keys[codes]
    keys = all_words[at]
    for length in range(1, longest + 1):
        yield at, keys
        if length == longest:
            return
        kept = known.holds(length, keys)
        at, keys = at[kept], keys[kept]
        follows = np.flatnonzero(at[1:] == at[:-1] + 1) if len(at) else at
        at, keys = at[follows], keys[follows]
        keys = mixed(keys * np.uint64(0xD6E8FEB86659FD93) + all_words[at + length])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            shard, lang, vocabulary, codes = (batch.column(c)[i] for c in ("shard", "lang", "vocabulary", "codes"))
            yield shard.as_py(), lang.as_py(), np.array(vocabulary.as_py().split("\n"), dtype=object), np.frombuffer(codes.as_buffer(), "<i4")


def locally_frequent(texts: DataFrame, known: PhraseFilter, support: int, bucket_bits: int) -> DataFrame:
    """The keys of the phrases of the length after those known that occur at
    least support times in one shard, shortened to 32 + bucket_bits bits.

    A task sends its keys packed by their first bits, each as often as it
    occurred but no more than support times, which is all that the sum needs.
    A key shared by two phrases may only let a rare one through.
    """
    length, spare = len(known.maps) + 1, np.uint64(32 - bucket_bits)

    def packed(shard: int, keys: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(keys) >> spare, return_counts=True)
        sent = np.repeat(found, np.minimum(n, support))
        buckets, starts = np.unique(sent >> np.uint64(32), return_index=True)
        raw = sent.astype("<u4").tobytes()
        ends = [*starts[1:].tolist(), len(sent)]
        return pa.RecordBatch.from_arrays([
            pa.array([shard] * len(buckets), pa.int32()), pa.array(buckets.astype(np.int64)),
            pa.array([raw[4 * i : 4 * j] for i, j in zip(starts.tolist(), ends, strict=True)], pa.binary()),
        ], names=["shard", "bucket", "keys"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = defaultdict(list)
        for shard, lang, vocabulary, codes in unpacked(batches):
            *_, (_, keys) = phrases(lang, vocabulary, codes, known, length)
            waiting[shard].append(keys)
            if sum(map(len, waiting[shard])) > KEYS_AT_ONCE:
                yield packed(shard, waiting.pop(shard))
        for shard, keys in waiting.items():
            yield packed(shard, keys)

    def frequent(bucket: pa.Table) -> pa.Table:
        found, n = np.unique(np.frombuffer(b"".join(bucket.column("keys").to_pylist()), "<u4"), return_counts=True)
        first = np.uint64(bucket.column("bucket")[0].as_py()) << np.uint64(32)
        return pa.table({"key": ((found[n >= support].astype(np.uint64) | first) << spare).view(np.int64)})

    return texts.mapInArrow(count, "shard int, bucket long, keys binary").groupBy("shard", "bucket").applyInArrow(frequent, "key long")


def exact_counts(texts: DataFrame, known: PhraseFilter) -> DataFrame:
    """lang, phrase and n over the whole corpus, for all phrases that are
    frequent in some shard and perhaps a few others."""
    longest = len(known.maps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lang, vocabulary, codes in unpacked(batches):
            words = pa.array(vocabulary, pa.string())
            ids = codes.astype(np.int64)  # numbers the phrase that starts at each place
            for length, (at, keys) in enumerate(phrases(lang, vocabulary, codes, known, longest), start=1):
                at = at[known.holds(length, keys)]
                if length > 1:
                    ids[at] = ids[at] * len(vocabulary) + codes[at + length - 1]
                found, first, inverse, n = np.unique(ids[at], return_index=True, return_inverse=True, return_counts=True)
                ids[at] = inverse
                texts = [words.take(pa.array(codes[at[first] + i])) for i in range(length)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(found), pa.string()), pc.binary_join_element_wise(*texts, " "), pa.array(n),
                ], names=["lang", "phrase", "n"])

    counts = texts.mapInArrow(count, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, support: int, longest: int, shards: int, filter_bits: int) -> DataFrame:
    """lang, phrase and n of each phrase of up to longest words that occurs at
    least support times in its language."""
    n_words = texts.agg(F.sum("n_words")).first()[0] or 0
    size = n_words.bit_length()
    known = PhraseFilter(min(filter_bits, max(8, size)))
    for _ in range(longest):
        # About half a million words of the corpus fall to a bucket.
        known.add(locally_frequent(texts, known, support=-(-support // shards), bucket_bits=min(32, max(4, size - 19))))
    return exact_counts(texts, known).where(F.col("n") >= support)


def part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, absorbed_percent: int = 80,
                 shards: int = 3, filter_bits: int = 27) -> DataFrame:
    """Phrases of 2 to longest words with how firmly their words belong together.

    Texts are cut into pieces at . , ; : ! ? and line ends, and A to Z are
    lower-cased. A phrase occurs at least support times inside pieces of its
    language. Cut in two at its weakest place, it scores 2,000,000 times its
    count by the sum of its parts' counts, so 1,000,000 means that neither part
    occurs elsewhere. A phrase is left out if a longer one that contains it
    occurs at least absorbed_percent as often.

    Returns lang, phrase, a (its count), l and r (those of its parts), n (words
    of the language) and score. docs needs the columns lang and text; others
    are ignored. A null lang is taken as 'und' and a null text as empty.
    Repeated rows count each time. An empty table gives no rows.

    shards and filter_bits only change how much work it takes: the bit maps
    have a bit or two for each word of the corpus, and 2 ** filter_bits at most.
    """
    texts = stored(encoded(docs, shards), "encoded-texts")
    frequent = stored(frequent_phrases(texts, support, longest, shards, filter_bits), "frequent-phrases")
    words = F.split("phrase", " ")
    candidates = frequent.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    size = F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.col("words"), 1, F.col("cut")).alias("left"),
        part(F.col("words"), F.col("cut") + 1, size - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("CAST(2000000 AS DECIMAL(38, 0)) * a DIV (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: part(F.col("words"), start, n))))
    longer = candidates.where(size > 2).select("lang", "a", F.explode(spans).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    totals = texts.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_percent))
        .join(totals, "lang")
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of each language."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(documents(spark, folder)).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where("rank <= 2000").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
