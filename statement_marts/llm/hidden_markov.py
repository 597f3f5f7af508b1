"""Likelihood of texts under a hidden Markov model of their words.

Latent states emit the corpus's frequent words, one symbol for all others
and an end mark. Baum-Welch trains them: each partition returns expected
counts, which are summed by symbol. The scaled forward recursion then gives
every text its exact likelihood. A word that isn't frequent is scored as its
symbol times its share among such words, so the whole vocabulary counts and
only a bounded table of frequent words is held in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statement_marts.llm.storage import stored
from statement_marts.llm.text import documents

HASH_SEED = 42
# Training reads texts in stretches of this many symbols, and works on so many
# symbols at a time.
STRETCH, SYMBOLS_AT_ONCE = 512, 600_000


class Model(NamedTuple):
    start: np.ndarray  # state
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # symbol, state


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, takes no part in training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 1


def split_texts(texts: pa.Array) -> tuple[pa.ListArray, pa.DictionaryArray, np.ndarray]:
    """The words of each text, all of them coded, and the hash of each code's
    word. Blank ends of a text give empty words."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    return words, coded, np.array([xxhash.xxh64_intdigest(w, HASH_SEED) for w in coded.dictionary.to_pylist()], np.uint64).view(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """word (its hash) and count of every distinct word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, coded, hashes = split_texts(batch.column("text"))
            n = np.bincount(coded.indices.to_numpy(zero_copy_only=False), minlength=len(hashes))
            filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[filled]), pa.array(n[filled])], names=["word", "count"])

    rows = docs.select(F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def encoded(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """uid, doc_id, held_out, symbols and rare (hashes of the words that
    aren't frequent) of every text. frequent holds sorted hashes; a word's
    symbol is its place there, len(frequent) if it has none, and one more
    stands for the end."""
    shipped = docs.sparkSession.sparkContext.broadcast(frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = shipped.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            words, coded, hashes = split_texts(batch.column("text"))
            at = np.searchsorted(known, hashes).clip(0, max(0, len(known) - 1))
            symbol = np.where(known[at] == hashes, at, len(known)) if len(known) else np.zeros(len(hashes), np.int64)
            index = coded.indices.to_numpy(zero_copy_only=False)
            blank = pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[index]
            text = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy(zero_copy_only=False))[~blank]
            index = index[~blank]
            ends = np.cumsum(np.bincount(text, minlength=len(words)))
            symbols = np.insert(symbol[index], ends, len(known) + 1)
            is_rare = symbol[index] == len(known)
            rare_ends = np.cumsum(np.bincount(text[is_rare], minlength=len(words)))

            def lists(stops: np.ndarray, values: pa.Array) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]).astype(np.int32)), values)

            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(words))), batch.column("doc_id"), batch.column("held_out"),
                lists(ends + np.arange(1, len(words) + 1), pa.array(symbols.astype(np.int32))), lists(rare_ends, pa.array(hashes[index[is_rare]])),
            ], names=["uid", "doc_id", "held_out", "symbols", "rare"])
            row += len(words)

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "uid long, doc_id string, held_out boolean, symbols array<int>, rare array<long>")


def sequences(batch: pa.RecordBatch, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All symbols of a batch, and the starts, lengths and rows of its
    sequences, the longest first; sequences are cut at longest symbols."""
    column = batch.column("symbols")
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    starts, rows = np.cumsum(lengths) - lengths, np.arange(len(lengths))
    if longest:
        cuts = -(-lengths // longest)
        rows = np.repeat(rows, cuts)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        starts, lengths = starts[rows] + nth * longest, np.minimum(longest, lengths[rows] - nth * longest)
    order = np.argsort(-lengths, kind="stable")
    return column.flatten().to_numpy(zero_copy_only=False), starts[order], lengths[order], rows[order]


def forward(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """log10 likelihood of each sequence; with keep, also each step's emission
    odds, scaled state odds and scale."""
    total, steps, state = np.zeros(len(starts)), [], None
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for t, n in enumerate(active.tolist()):
        odds = model.emit[symbols[starts[:n] + t]]
        state = odds * (model.start if t == 0 else state[:n] @ model.move)
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
        if keep:
            steps.append((odds, state, scale))
    return total, steps


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, opens: np.ndarray, counts: Model) -> None:
    """Add what the sequences contribute to counts. opens tells which of them
    start a text."""
    _, steps = forward(model, symbols, starts, lengths, keep=True)
    later, seen, weights = np.ones((len(starts), len(model.start))), [], []
    for t in range(len(steps) - 1, -1, -1):
        odds, state, scale = steps[t]
        n = len(scale)
        weights.append(state * later[:n])
        seen.append(symbols[starts[:n] + t])
        if t:
            ahead = later[:n] * odds / scale[:, None]
            counts.move[...] += steps[t - 1][1][:n].T @ ahead * model.move
            later[:n] = ahead @ model.move.T
    counts.start[...] += weights[-1][opens].sum(axis=0)
    seen, weights = np.concatenate(seen), np.concatenate(weights)
    for k in range(len(model.start)):
        counts.emit[:, k] += np.bincount(seen, weights[:, k], len(counts.emit))


def trained(sequences_table: DataFrame, frequency: np.ndarray, states: int, rounds: int) -> Model:
    """Baum-Welch over all rows of the table, from the symbols' frequencies."""
    rng, n_symbols = np.random.default_rng(7), len(frequency)
    emit = (frequency[:, None] + 0.5) * rng.uniform(0.5, 1.5, (n_symbols, states))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))
    columns = [f"s{k}" for k in range(states)]
    schema = "item long, " + ", ".join(f"{c} double" for c in columns)
    prior = (frequency + 0.5) / (frequency + 0.5).sum()
    for _ in range(rounds):
        shipped = sequences_table.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            model = shipped.value
            counts = Model(*(np.zeros_like(p) for p in model))
            for batch in batches:
                symbols, starts, lengths, _ = sequences(batch, STRETCH)
                begins = np.cumsum(sizes := pc.list_value_length(batch.column("symbols")).to_numpy(zero_copy_only=False)) - sizes
                opens = np.isin(starts, begins)
                cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // SYMBOLS_AT_ONCE)) + 1
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(starts)], strict=True):
                    expected_counts(model, symbols, starts[a:b], lengths[a:b], opens[a:b], counts)
            table = np.vstack([counts.start[None], counts.move, counts.emit])
            used = np.flatnonzero(table.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, k]) for k in range(states))], names=["item", *columns])

        # One row for each state and symbol, whatever the size of the corpus.
        sums = sequences_table.select("symbols").mapInArrow(count, schema).groupBy("item").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        table = np.zeros((1 + states + n_symbols, states))
        table[sums["item"].to_numpy()] = sums[columns].to_numpy()
        start, move, emit = table[0] + 1, table[1 : states + 1] + 1, table[states + 1 :] + states * prior[:, None]
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def text_likelihood(docs: DataFrame, states: int = 8, rounds: int = 5, n_frequent: int = 50_000) -> DataFrame:
    """Score every row of docs, which needs the columns doc_id and text.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    that training texts have), train_tokens, base_score (log10 probability
    under smoothed word frequencies) and score (under the Markov model).

    A null text counts as empty and consists of its end. Repeated rows train
    and are scored each on their own; a row without doc_id has the id ''
    where the held-out share is drawn. An empty table has an empty result,
    and further columns are ignored.
    """
    training = docs.where(~held_out())
    counts = stored(word_counts(training), "word-counts")
    texts = training.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("count"), "word").limit(n_frequent).toPandas().sort_values("word")
    of_frequent = frequent["count"].to_numpy("int64")
    train_tokens, n_rare = n_words + texts, n_words - int(of_frequent.sum())
    per_token = math.log10(train_tokens + 0.5 * (distinct + (texts > 0) + 1))
    per_rare = math.log10(n_rare + 0.5 * (distinct - len(frequent) + 1))

    table = stored(encoded(docs, frequent["word"].to_numpy("int64")), "symbols")
    frequency = np.concatenate([of_frequent, [n_rare, texts]]).astype(float)
    model = trained(table.where("NOT held_out"), frequency, states, rounds)
    logs = np.log10(frequency + 0.5)
    logs[-2] = 0  # the words behind this symbol are looked up one by one
    shipped = docs.sparkSession.sparkContext.broadcast((model, logs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, logs = shipped.value
        for batch in batches:
            symbols, starts, lengths, rows = sequences(batch)
            likelihood = np.empty(len(rows))
            likelihood[rows] = forward(model, symbols, starts, lengths)[0]
            sizes = np.empty(len(rows), np.int64)
            sizes[rows] = lengths
            base = np.add.reduceat(logs[symbols], np.cumsum(sizes) - sizes) if len(rows) else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("uid", "doc_id", "held_out")), pa.array(sizes), pa.array(base), pa.array(likelihood)],
                names=["uid", "doc_id", "held_out", "n_tokens", "frequent_log", "symbol_log"])

    scored = table.select("uid", "doc_id", "held_out", "symbols").mapInArrow(
        score, "uid long, doc_id string, held_out boolean, n_tokens long, frequent_log double, symbol_log double")
    rare = table.select("uid", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("uid").agg(
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_log"), F.count("*").alias("n_rare"), F.count("count").alias("n_rare_known"))
    n_rare_here, rare_log = F.coalesce("n_rare", F.lit(0)), F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "uid", "left").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "held_out", "n_tokens",
        (F.col("n_tokens") - n_rare_here + F.coalesce("n_rare_known", F.lit(0)) - (0 if texts else 1)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + rare_log - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("symbol_log") + rare_log - n_rare_here * per_rare).alias("score"),
    )


def run_text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of all documents."""
    return text_likelihood(documents(spark, folder))
