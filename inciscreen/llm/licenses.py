"""Licence notices in texts, by a trained paragraph classifier.

A sparse logistic regression over word pairs and words learns the notices below
against ordinary paragraphs of the corpus and against talk about licences that
grants none; the last two form the class `unknown`. The probability from which
a family counts is calibrated on held-out ordinary paragraphs, and a prediction
stands only if the paragraph also holds half of the terms of one of the family's
notices. Whatever half that is, it meets any other choice of more than half of the
terms, so one regular expression over each notice's rarest terms finds all texts worth
scoring. Notices may be wrapped, so neighbouring lines are judged together as well as
each on its own.
Everything runs as DataFrame functions and Spark ML models.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inciscreen.settings import materialize

UNKNOWN = "unknown"
#: Common wordings of licence notices by family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute this library under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License; CC BY-SA 4.0.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Available under CC BY-NC-SA 4.0 for noncommercial use.",
    ),
    "all-rights-reserved": (
        "All rights reserved.",
        "Copyright 2020 the authors. All rights reserved.",
        "All rights reserved. No part of this work may be reproduced without written permission of the publisher.",
    ),
    UNKNOWN: (
        "The driver must hold a valid license to operate this vehicle.",
        "You need a fishing license before the season starts.",
        "The city issued a business license to the new shop.",
        "Version 2.0 of the product was released to the public in general.",
        "The general spoke in public about rights and freedom.",
        "They studied at a school in Massachusetts and visited the Apache reservation.",
        "The software was installed free of charge.",
        "Please read the license terms with care before you sign.",
    ),
}
#: Ordinary paragraphs that the model is trained on; as many more calibrate it.
SAMPLE_PARAGRAPHS = 4000
#: Partitions of the training rows. They are few, and every step of the fit is a job over all of them.
TRAINING_PARTITIONS = 4
LEAST_SIMILARITY = 0.5
#: A window takes in another line while it has fewer characters than this: twice the longest notice.
WINDOW_CHARS = 2 * max(len(text) for texts in NOTICES.values() for text in texts)
#: Numbers of neighbouring lines that are judged together: 1, 2, 3, 4, 6, 8, 12, ... up to more than fit.
WINDOW_LINES = tuple(sorted({k << n for k in (2, 3) for n in range(WINDOW_CHARS.bit_length())} | {1}))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(row, doc_id, paragraph, lines, text) of every line that isn't blank, and of
    windows of neighbouring lines without a blank one among them. `row` numbers the
    rows of `docs`, `paragraph` is the first line's number from 0."""
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.split(F.coalesce(docs["text"], F.lit("")), r"\R").alias("all"))
    sizes = ", ".join(map(str, WINDOW_LINES))
    windows = F.expr(f"""
      flatten(transform(sequence(0, size(all) - 1), i ->
        transform(
          filter(array({sizes}), n -> i + n <= size(all)
            and (n = 1 or length(all[i]) < {WINDOW_CHARS} and aggregate(slice(all, i + 1, n - 1), 0, (s, x) -> s + length(x)) < {WINDOW_CHARS})
            and not exists(slice(all, i + 1, n), x -> trim(x) = '')),
          n -> named_struct('paragraph', i, 'lines', n, 'text', array_join(slice(all, i + 1, n), ' ')))))""")
    return split.select("row", "doc_id", F.explode(windows).alias("window")).select("row", "doc_id", "window.*")


def _terms(text: Column) -> Column:
    """Distinct words and pairs of neighbouring words, lower-cased."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.contains(" "))))


def ordinary_paragraphs(docs: DataFrame, count: int) -> DataFrame:
    """One paragraph, in the column text, from each of about `count` documents that
    are picked by hash from the whole table; none of them speaks of licences."""
    share = min(1.0, count / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    about_licenses = r"(?i)licen[sc]e|copyright|rights reserved|\bcc by\b|permission|redistribut"
    lines = F.filter(F.split("text", r"\R"), lambda line: (F.trim(line) != "") & ~line.rlike(about_licenses))
    picked = F.get("lines", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.size("lines")).cast("int"))
    return chosen.select("doc_id", lines.alias("lines")).where("size(lines) > 0").select(picked.alias("text"))


def train(docs: DataFrame, sample: int = SAMPLE_PARAGRAPHS):
    """Fit the classifier on the notices and about `sample` ordinary paragraphs.

    Returns the model, its families in label order, the calibrated probability and a
    pattern that every text with a notice matches."""
    spark = docs.sparkSession
    families = list(NOTICES)
    notices = spark.createDataFrame([(text, float(k)) for k, name in enumerate(families) for text in NOTICES[name]], "text string, label double")
    # every other word left out in turn, so that no single word is needed
    known = notices.withColumn("drop", F.explode(F.sequence(F.lit(0), F.lit(5))))
    words = F.filter(F.split("text", " "), lambda w, i: (F.col("drop") == 0) | (i % 6 + 1 != F.col("drop")))
    known = known.select(F.array_join(words, " ").alias("text"), "label", F.lit(20.0).alias("weight"))
    plain = ordinary_paragraphs(docs, 2 * sample).repartition(TRAINING_PARTITIONS)
    plain = materialize(plain).withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
    ordinary = plain.where("half = 0").select("text", F.lit(float(families.index(UNKNOWN))).alias("label"), F.lit(1.0).alias("weight"))
    rows = materialize(known.union(ordinary).withColumn("terms", _terms(F.col("text"))).coalesce(TRAINING_PARTITIONS))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=4, vocabSize=1 << 15)
    classifier = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=2e-3, maxIter=60, weightCol="weight")
    model = Pipeline(stages=[vocabulary, classifier]).fit(rows)
    held_out = plain.where("half = 1").select(_terms(F.col("text")).alias("terms"))
    false_alarm = _scored(model, held_out, families).where(F.col("family") != UNKNOWN).agg(F.max("probability")).first()[0] or 0.0
    return model, families, min(0.95, max(0.5, false_alarm)), _needed_terms(notices.where(F.col("label") != families.index(UNKNOWN)), plain)


def _needed_terms(notices: DataFrame, plain: DataFrame) -> str:
    """Pattern of the terms of which every paragraph that resembles a notice holds one:
    so many of each notice's terms, the rarest in ordinary paragraphs first, that the
    others are too few for the least similarity. It is meant for lower-cased text."""
    wanted = [r.terms for r in notices.select(_terms(F.col("text")).alias("terms")).collect()]
    listed = sorted({term for terms in wanted for term in terms})
    seen = plain.select(F.explode(F.array_intersect(_terms(F.col("text")), F.array(*map(F.lit, listed)))).alias("term")).groupBy("term").count()
    common = {r.term: r["count"] for r in seen.collect()}
    needed = set()
    for terms in wanted:
        rarest = sorted(terms, key=lambda t: (common.get(t, 0), -len(t), t))
        needed |= set(rarest[: len(terms) - math.ceil(LEAST_SIMILARITY * len(terms)) + 1])
    # pairs by their first word, so that most words of a text are compared once
    follows: dict[str, set[str]] = {}
    for term in needed:
        first, _, second = term.partition(" ")
        follows.setdefault(first, set()).add(second)
    gap, end = r"[^\p{L}\p{N}]+", r"(?![\p{L}\p{N}])"
    parts = [first + end if "" in seconds else f"{first}{gap}(?:{'|'.join(sorted(seconds))}){end}" for first, seconds in sorted(follows.items())]
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(parts)})"


def _scored(model, rows: DataFrame, families: list[str]) -> DataFrame:
    chances = vector_to_array("probability")
    best = F.array_max(chances)
    family = F.element_at(F.array(*map(F.lit, families)), F.array_position(chances, best).cast("int"))
    return model.transform(rows).withColumn("family", family).withColumn("probability", best).drop("features", "rawPrediction", "prediction")


def _similarity(families: list[str]) -> Column:
    """Largest share of a notice's terms that a paragraph holds, over its family's notices."""
    out = F.lit(0.0)
    for name in families:
        own = [F.size(F.array_intersect("terms", _terms(F.lit(text)))) / F.size(_terms(F.lit(text))) for text in NOTICES[name]]
        out = F.when(F.col("family") == name, F.greatest(F.lit(0.0), *own)).otherwise(out)
    return out


def _distinct_notices(found: DataFrame) -> DataFrame:
    """One row per notice of the windows in `found`. A line that is a notice by itself
    stands, unless it is a part of a wrapped one that only the whole window tells;
    of other windows that overlap, the most similar and then the shortest stands."""
    overlap = lambda a, b: f"{a}.paragraph < {b}.paragraph + {b}.lines and {b}.paragraph < {a}.paragraph + {a}.lines"
    hit = F.struct((-F.col("similarity")).alias("distance"), "lines", "paragraph", "family", "probability", "similarity")
    rows = found.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(hit)).alias("hits"))
    rows = rows.withColumn("single", F.expr("filter(hits, h -> h.lines = 1)")).withColumn("wrapped", F.expr("filter(hits, h -> h.lines > 1)"))
    whole = f"exists(wrapped, w -> {overlap('w', 'h')} and w.similarity > h.similarity and not exists(single, o -> {overlap('w', 'o')} and o.family = w.family))"
    rows = rows.withColumn("single", F.expr(f"filter(single, h -> not {whole})"))
    chosen = F.expr(f"aggregate(wrapped, single, (kept, w) -> if(exists(kept, k -> {overlap('k', 'w')}), kept, array_append(kept, w)))")
    return rows.select("doc_id", F.explode(chosen).alias("hit")).select("doc_id", "hit.paragraph", "hit.family", "hit.probability", "hit.similarity")


def find_licenses(docs: DataFrame, sample: int = SAMPLE_PARAGRAPHS) -> DataFrame:
    """Licence notices in every whole text of `docs` (columns doc_id and text).

    Returns one row per confirmed notice: doc_id, paragraph (the number of its first
    line, or of the window of lines that shows it best, from 0), family, probability and similarity. Null
    and empty texts have none; repeated rows are reported alike; other columns are
    ignored."""
    model, families, least, needed = train(docs, sample)
    resembles = F.lower("text").rlike(needed)
    worth = paragraphs(docs.where(resembles)).where(resembles)
    scored = _scored(model, worth.select("row", "doc_id", "paragraph", "lines", _terms(F.col("text")).alias("terms")), families)
    found = scored.where((F.col("family") != UNKNOWN) & (F.col("probability") >= least)).withColumn("similarity", _similarity(families))
    found = found.where(F.col("similarity") >= LEAST_SIMILARITY).select("row", "doc_id", "paragraph", "lines", "family", "probability", "similarity")
    return _distinct_notices(materialize(found))
