"""Suggesting a standard indicator for sheet labels no rule lists yet.

A multinomial naive Bayes model over label words, learnt from the rules:
every winning rule label whose indicator is one of the ten standard names is
a training example of its statement type (Assets, Liabilities,
IncomeStatement). Training is a word count per (statement type, indicator,
word); scoring joins each candidate label's words with those counts. Both
are groupings and equi-joins, so the model grows with the vocabulary, not
with the number of reports, and nothing is collected to the driver.

score(indicator) = log P(indicator) + sum over the label's words of
log((count(word, indicator) + 1) / (words(indicator) + V)), V being the
vocabulary size of the statement type; probability is the softmax of the
scores over the type's indicators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statement_marts.functions.text import STANDARD_INDICATORS
from statement_marts.operators.tokens import statement_type


def training_examples(rules: DataFrame) -> DataFrame:
    """(stype, label_norm, indicator) from winning rule labels mapped to a
    standard indicator, one row per distinct example."""
    return (rules.where(F.col("winner") & (F.col("label_norm") != "")
                        & F.col("indicator").isin(*STANDARD_INDICATORS))
            .select(statement_type("sheet").alias("stype"), "label_norm", "indicator")
            .where(F.col("stype").isNotNull())
            .distinct())


def _words(df: DataFrame) -> DataFrame:
    return df.withColumn("word", F.explode(F.split("label_norm", " ")))


def train(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(word_counts, priors): counts per (stype, indicator, word), and per
    (stype, indicator) the log prior, the word total and the vocabulary."""
    words = _words(examples)
    word_counts = words.groupBy("stype", "indicator", "word").agg(F.count("*").alias("n"))
    vocab = words.groupBy("stype").agg(F.count_distinct("word").alias("vocab"))
    per_class = examples.groupBy("stype", "indicator").agg(F.count("*").alias("examples"))
    totals = words.groupBy("stype", "indicator").agg(F.count("*").alias("total"))
    class_sum = Window.partitionBy("stype")
    priors = (per_class.join(totals, ["stype", "indicator"]).join(vocab, "stype")
              .withColumn("log_prior", F.log(F.col("examples") / F.sum("examples").over(class_sum))))
    return word_counts, priors


def suggest(candidates: DataFrame, word_counts: DataFrame, priors: DataFrame) -> DataFrame:
    """Best indicator for each (stype, label_norm) candidate, with its
    probability under the model."""
    base = candidates.select("stype", "label_norm",
                             F.size(F.split("label_norm", " ")).alias("n_words")).distinct()
    # Every candidate is scored against each indicator of its type (at most
    # ten): a bounded fan-out, joined on the type.
    scored = base.join(priors, "stype").withColumn(
        "unseen", F.col("n_words") * F.log(F.lit(1.0) / (F.col("total") + F.col("vocab"))))
    seen = (_words(base.select("stype", "label_norm")).join(word_counts, ["stype", "word"])
            .groupBy("stype", "label_norm", "indicator").agg(F.sum(F.log(F.col("n") + 1.0)).alias("bonus")))
    scores = (scored.join(seen, ["stype", "label_norm", "indicator"], "left")
              .withColumn("score", F.col("log_prior") + F.col("unseen") + F.coalesce("bonus", F.lit(0.0))))
    by_label = Window.partitionBy("stype", "label_norm")
    scores = scores.withColumn("_p", F.exp(F.col("score") - F.max("score").over(by_label)))
    scores = scores.withColumn("probability", F.col("_p") / F.sum("_p").over(by_label))
    best = F.max_by(F.struct("indicator", "probability", "score"), F.col("score"))
    return (scores.groupBy("stype", "label_norm").agg(best.alias("b"))
            .select("stype", "label_norm", F.col("b.indicator").alias("suggested_indicator"),
                    F.col("b.probability").alias("probability")))


def label_suggestions(row_labels: DataFrame, rules: DataFrame, min_occurrences: int = 1) -> DataFrame:
    """Suggestions for sheet labels (stype, label_norm rows, one per body
    token) that no rule of their statement type lists, with how often each
    label occurs."""
    examples = training_examples(rules)
    counts = row_labels.groupBy("stype", "label_norm").agg(F.count("*").alias("occurrences"))
    known = rules.where(F.col("label_norm") != "").select(
        statement_type("sheet").alias("stype"), "label_norm").distinct()
    unknown = counts.where(F.col("occurrences") >= min_occurrences).join(known, ["stype", "label_norm"], "left_anti")
    word_counts, priors = train(examples)
    return suggest(unknown, word_counts, priors).join(unknown, ["stype", "label_norm"])
