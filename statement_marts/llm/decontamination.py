"""Passages of benchmark items inside training documents.

Every run of ten words of a benchmark item is a window. The windows form a
broadcast hash set, and the documents' words are scanned against it: it is
enough to look up one short gram in every few words, because a window is
long enough to hold one of them whole wherever it stands. Each gram that is
in the set is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statement_marts.llm.storage import stored
from statement_marts.functions.columns import let
from statement_marts.llm.text import documents, lower_ascii, rows_where

# ASCII characters that are neither digits nor lower-case letters.
BETWEEN_WORDS = "".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).islower()))
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def normal_words(text: str) -> Column:
    """The runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    trimmed = F.btrim(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(BETWEEN_WORDS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"))


def gram_of(window: int) -> tuple[int, int]:
    """Words in a gram, and the step at which documents look them up, so that
    each window of this many words holds exactly one looked-up gram."""
    gram = (window + 1) // 2
    return gram, window - gram + 1


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """item_id, n and window (words) for each window of each item; an item of
    fewer words is one window."""
    words = items.select("item_id", normal_words("text").alias("words")).where(F.size("words") > 0)
    return words.select("item_id", F.least(F.size("words"), F.lit(window)).alias("n"), "words").select(
        "item_id", "n", F.explode(F.expr("transform(sequence(0, size(words) - n), i -> slice(words, i + 1, n))")).alias("window")
    ).distinct()


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, broadcast_mb: int = 200) -> DataFrame:
    """Where windows of items stand in docs: doc_id, text_hash, start (words
    before it), n (its words) and item_id.

    The set is broadcast up to broadcast_mb and joined by a shuffle beyond.
    """
    windows = item_windows(items, window)
    lengths = [r.n for r in windows.select("n").distinct().collect()]  # at most as many as a window has words
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normal_words("text").alias("words"))
    listed, looked_up = [], []
    for n in lengths:
        gram, step = gram_of(n)
        listed.append(windows.where(F.col("n") == n).select("item_id", "n", "window", F.explode(F.expr(
            f"transform(sequence(0, {step - 1}), i -> struct(i AS skip, xxhash64({n}, slice(window, i + 1, {gram})) AS gram))"
        )).alias("g")).select("item_id", "n", "window", "g.*"))
        looked_up.append(F.expr(f"""
            CASE WHEN size(words) >= {n} THEN transform(sequence(0, size(words) - {gram}, {step}), at -> struct(
                at, xxhash64({n}, slice(words, at + 1, {gram})) AS gram,
                slice(words, greatest(at - {step - 1}, 0) + 1, least(at, {step - 1}) + {n}) AS around)) ELSE array() END"""))
    if not lengths:
        return docs.select("doc_id", F.lit(0).cast("long").alias("text_hash"), F.lit(0).alias("start"), F.lit(0).alias("n"), F.lit(None).alias("item_id")).limit(0)
    listed_grams = listed[0]
    for more in listed[1:]:
        listed_grams = listed_grams.union(more)
    listed_grams = stored(listed_grams, "benchmark-grams")
    size = listed_grams.agg(F.sum(F.length(F.array_join("window", " ")) + 16 * F.col("n") + 100)).first()[0]
    if size <= broadcast_mb << 20:
        listed_grams = F.broadcast(listed_grams)
    grams = words.select("doc_id", "text_hash", F.explode(F.concat(*looked_up)).alias("d")).select("doc_id", "text_hash", "d.*")
    start = F.col("at") - F.col("skip")
    before = F.greatest(F.col("at") - F.col("n") + F.floor((F.col("n") + 1) / 2).cast("int"), F.lit(0))
    return (
        grams.join(listed_grams, "gram")
        .where((start >= 0) & (F.slice("around", F.greatest(start - before, F.lit(0)) + 1, F.col("n")) == F.col("window")))
        .select("doc_id", "text_hash", start.alias("start"), "n", "item_id")
    )


def judge_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Judge every row of docs (doc_id, text) against items (item_id, text).

    Returns the input row as the struct 'row' with n_words, n_hit (words
    inside any occurrence of a window), items (ids of the items with
    occurring windows) and spans (start and n of each occurrence; null
    without any).

    Null and blank texts have no words and are never hit; items without
    words have no windows, and without items nothing is hit. An item without
    item_id hits, but cannot be listed. Repeated rows get the same result
    each. Further columns of docs, whatever their names, stay inside 'row'.
    """
    hits = benchmark_hits(docs.select("doc_id", "text"), items.select("item_id", "text"), window)
    found = hits.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("start", "n"))).alias("spans"), F.collect_set("item_id").alias("items")
    ).withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("row.text") == F.col("hit_hash")), "left")
    return joined.select(
        "row",
        F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"),
        F.coalesce(F.expr("""
            aggregate(spans, struct(0 AS reach, 0L AS hit), (sum, s) -> struct(
                greatest(sum.reach, s.start + s.n) AS reach,
                sum.hit + greatest(0, s.start + s.n - greatest(sum.reach, s.start)) AS hit), sum -> sum.hit)"""), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.expr("filter(items, i -> false)"), F.array().cast(found.schema["items"].dataType)).alias("items"),
        "spans",
    )


def without_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """docs with the words of every occurring window cut out of the text, in
    the same columns; documents with no other words are left out."""
    judged = judge_contamination(docs, items, window)
    pieces = F.regexp_extract_all("row.text", F.lit(f"{WORD}[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*"), F.lit(0))
    hit = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1)))
    text = let(pieces, lambda p: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p) - 1), hit), lambda at: p[at]), ""))
    cleaned = judged.select("row", "n_hit", "n_words", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(text).alias("clean_text"))
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType))
    return rows_where(cleaned, (F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")), row)


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def run_benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return judge_contamination(documents(spark, folder), benchmark(spark, folder)).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
