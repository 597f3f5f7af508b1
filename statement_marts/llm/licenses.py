"""Licence notices in documents, by a trained paragraph classifier.

Logistic regression over the counts of the templates' words and word pairs
assigns each paragraph to a licence family or to none. It is trained on the
families' template notices, whole and in parts, against every paragraph of the
texts without licence wording. The probability from which a family is believed
is calibrated on all of these paragraphs, each judged by a model that was trained
without it, and a prediction counts only if the paragraph also shares most of its
wording with a template of that family.

Each line is a paragraph. As notices are often wrapped, stretches of several
lines that hold licence wording are classified like paragraphs, too.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statement_marts.functions.columns import let
from statement_marts.llm.text import documents, has_word

# Notices by which texts commonly declare their licence.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "CC": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0.",
    ],
}
FAMILIES = ["none", *TEMPLATES]
WORDING = re.compile("|".join(["licen[sc]e", "copyright", "redistribut", "permission"]), re.IGNORECASE).pattern


def terms(paragraph: Column) -> Column:
    """Words and word pairs, lower-cased, without punctuation."""
    words = F.filter(F.split(F.lower(paragraph), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.concat(w, F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))))[0]


def parts(notice: str) -> list[str]:
    """The notice, its halves, and itself as people put it into a sentence."""
    words = notice.split()
    half = len(words) // 2
    return [notice, f"{notice} All rights reserved.", f"Copyright 2020. {notice}", *([" ".join(words[:half]), " ".join(words[half:])] if half > 7 else [])]


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (its place) and content of the lines of docs."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "content"))


def stretches(docs: DataFrame, max_lines: int) -> DataFrame:
    """row (a number for each row of docs), doc_id, first and last (places)
    and content of all lines, and of up to max_lines consecutive lines, none
    of them blank, that hold licence wording together."""
    def joined(lines: Column, first: Column) -> Column:
        several = F.transform(F.sequence(F.lit(2), F.lit(max_lines)), lambda n: F.struct(
            first.alias("first"), (first + n - 1).alias("last"), F.array_join(F.slice(lines, first + 1, n), " ").alias("content")))
        blank = F.array_position(F.transform(F.slice(lines, first + 1, max_lines), has_word), False)
        free = F.when(blank > 0, blank - 1).otherwise(F.size(lines) - first)
        return F.filter(several, lambda s: (s["last"] - first < free) & F.lower(s["content"]).rlike(WORDING))

    lines = F.split("text", "\n")
    single = F.transform(lines, lambda content, at: F.struct(at.alias("first"), at.alias("last"), content.alias("content")))
    several = let(lines, lambda x: F.flatten(F.transform(F.sequence(F.lit(0), F.size(x) - 1), lambda first: joined(x, first))))
    found = F.when(F.lower("text").rlike(WORDING), F.concat(single, several)).otherwise(single)
    # Numbered in a step of its own: beside explode(), each stretch would get a number.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.select("row", "doc_id", F.explode(found).alias("at")).select("row", "doc_id", "at.*")


def apart(notices: Column) -> Column:
    """Of notices that share lines, the one that ends first: a single line
    rather than several, then the one closest to its template, then the
    shortest."""
    ordered = F.array_sort(F.transform(notices, lambda n: F.struct(
        n["last"].alias("last"), (n["last"] > n["first"]).alias("several"), (-n["overlap"]).alias("distance"), (-n["first"]).alias("back"), n.alias("notice"))))
    none = F.filter(notices, lambda n: F.lit(False))
    return F.aggregate(F.transform(ordered, lambda o: o["notice"]), none, lambda kept, n: F.when(
        F.coalesce(F.get(kept, F.size(kept) - 1)["last"] >= n["first"], F.lit(False)), kept).otherwise(F.concat(kept, F.array(n))))


def scored(model: LogisticRegressionModel, counted: DataFrame) -> DataFrame:
    """counted with best, the highest probability of a family, and at, its place in FAMILIES from 1."""
    odds = model.transform(counted).withColumn("odds", vector_to_array("probability"))
    best = F.array_max(F.slice("odds", 2, len(FAMILIES) - 1))
    return odds.withColumn("best", best).withColumn("at", F.array_position("odds", best).cast("int"))


def train(notices: DataFrame, plain: DataFrame, false_alarms: float) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability that at most a share of false_alarms
    of the plain paragraphs exceeds.

    notices has label and features, plain has features, n (how many paragraphs
    have them) and half (0 or 1). Notices weigh as much as plain paragraphs
    together, however many these are.
    """
    def fit(others: DataFrame) -> LogisticRegressionModel:
        total = others.agg(F.sum("n")).first()[0] or 1
        weighted = notices.withColumn("weight", F.lit(total / notices.count())).union(
            others.select(F.lit(0.0), "features", F.col("n").cast("double")))
        return LogisticRegression(maxIter=40, regParam=1e-4, weightCol="weight").fit(weighted)

    unseen = [scored(fit(plain.where(F.col("half") != half)), plain.where(F.col("half") == half)) for half in (0, 1)]
    # Rounded up, so that the percentile keeps few distinct values.
    judged = unseen[0].select("best", "n").union(unseen[1].select("best", "n")).select((F.ceil(F.col("best") * 10000) / 10000).alias("best"), "n")
    alarm = judged.agg(F.percentile("best", F.lit(1 - false_alarms), F.col("n"))).first()[0]
    return fit(plain), alarm or 0.0


def find_licenses(
    docs: DataFrame, min_overlap: float = 0.6, false_alarms: float = 0.001, max_lines: int = 8,
) -> DataFrame:
    """Licence notices in docs, which needs the columns doc_id and text: one
    row a notice with doc_id, paragraph (the place of its first line), family,
    probability and overlap (the share of the closest template's terms that it
    holds). A notice may be wrapped over max_lines lines.

    The classifier is trained and calibrated when this is called. false_alarms
    is the share of paragraphs without licence wording that may pass the
    calibrated probability.

    Null and blank texts have no notices, nor has an empty table. Repeated
    rows give repeated results, and further columns are ignored.
    """
    spark = docs.sparkSession
    notices = [(part, float(FAMILIES.index(family))) for family, texts in TEMPLATES.items() for text in texts for part in parts(text)]
    known = spark.createDataFrame(notices, "content string, label double").select("label", terms(F.col("content")).alias("terms"))
    vocabulary = sorted({t for row in known.collect() for t in row.terms})
    counted = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    # Texts with licence wording are left out whole, as lines of a wrapped notice may lack it.
    others = paragraphs(docs.where(~F.lower("text").rlike(WORDING))).where(F.length("content") > 0).select(terms(F.col("content")).alias("terms"))
    plain = (
        counted.transform(others).groupBy("features").agg(F.count("*").alias("n"))
        .withColumn("half", F.pmod(F.xxhash64(F.col("features").cast("string")), F.lit(2))).persist(StorageLevel.MEMORY_AND_DISK)
    )
    model, alarm = train(counted.transform(known).select("label", "features"), plain, false_alarms)
    plain.unpersist()
    believed = max(0.5, alarm)

    def overlap(family: str) -> Column:
        templates = [F.array_distinct(terms(F.lit(t))) for t in TEMPLATES[family]]
        shares = [F.size(F.array_intersect("terms", t)) / F.size(t) for t in templates]
        return F.greatest(*shares) if len(shares) > 1 else shares[0]

    closest = F.coalesce(*[F.when(F.col("family") == f, overlap(f)) for f in TEMPLATES])
    notices = (
        scored(model, counted.transform(stretches(docs, max_lines).withColumn("terms", terms(F.col("content"))))).where(F.col("best") >= believed)
        .select("row", "doc_id", "first", "last", F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("at")).alias("family"), F.col("best").alias("probability"), "terms")
        .withColumn("overlap", closest).where(F.col("overlap") >= min_overlap)
    )
    return (
        notices.groupBy("row", "doc_id", "family").agg(F.collect_list(F.struct("first", "last", "probability", "overlap")).alias("notices"))
        .select("doc_id", "family", F.explode(apart(F.col("notices"))).alias("notice"))
        .select("doc_id", F.col("notice.first").alias("paragraph"), "family", "notice.probability", "notice.overlap")
    )


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(documents(spark, folder))
