"""Find licence notices in texts and name their licence family.

A multinomial logistic regression over hashed word pairs and single words is trained on short
public notices of each family and on other sentences, which form the unknown class. Lines, and
runs of lines over which a notice may be wrapped, get a family only if its probability is above
what held-out unknown paragraphs reach, most of which hold words of notices too, and if their
words confirm one of the family's notices.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import Phases, let, text_or_empty
from tabprep.sources.tables import read_table

UNKNOWN = "unknown"
# Usual wordings of notices, by licence family.
NOTICES = {
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.",
            "This project is licensed under the terms of the MIT license.",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files",
            "The software is provided as is, without warranty of any kind, express or implied"],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "SPDX-License-Identifier: Apache-2.0",
               "Released under the Apache License 2.0",
               "You may not use this file except in compliance with the Apache License",
               "Unless required by applicable law or agreed to in writing, software distributed "
               "under the License is distributed on an as is basis"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "SPDX-License-Identifier: GPL-3.0-or-later", "Released under the GPL license v2",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License",
            "You should have received a copy of the GNU General Public License along with this "
            "program"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.",
             "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Released under the BSD license.",
            "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"],
    "mpl": ["This source code form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 License."],
    "public-domain": ["This work is released into the public domain.",
                      "Dedicated to the public domain under the CC0 license."],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020. All rights reserved.",
                            "Copyright (c) 2021 the authors, all rights reserved"],
}
# Sentences with the same words that are no notices.
OTHER = [
    "Her driving license expired in May.", "The bar lost its liquor license last year.",
    "You need a licence to fish in this lake.", "He asked for permission to leave early.",
    "The new license fee applies to all shops.", "A warranty of two years covers the engine.",
    "Copyright law differs between countries.", "The public debate about the park goes on.",
    "The general asked the public for patience.", "All rights of way stay open in winter.",
    "The license plate was found near the road.", "Artistic licence shaped the whole film.",
    "They studied the source of the river.", "The software on this machine is old.",
    "Which license should a small project choose?", "The committee issued a license to trade.",
]
SAMPLED_TEXTS = 1_000  # different texts whose lines serve as further unknown examples, at most
MOST_NEGATIVES = 5_000  # lines taken from them, at most
LEAST_WORDS_SHARED = 0.6  # of a notice's words, to confirm it
MOST_WORDS_UNLIKE = 0.5  # lines with this part of a notice's words are not taken as unknown
COMMON = set("0 a and any are by for in is it may of or that the this to under use with you".split())


def _words(paragraph: Column) -> Column:
    """Lower-case words; numbers become 0, so versions do not matter."""
    plain = F.regexp_replace(F.lower(paragraph), r"\p{N}+", "0")
    return F.array_remove(F.split(plain, r"[^\p{L}\p{N}]+"), "")


def _notice_words(notice: str) -> list[str]:
    return sorted(set(re.findall(r"[^\W_]+", re.sub(r"\d+", "0", notice.lower()))))


TEMPLATES = [(family, _notice_words(text)) for family, texts in NOTICES.items() for text in texts]
# A wrapped notice has at most as many other words as its own, so longer runs are never one.
MOST_RUN_WORDS = 2 * max(len(words) for _, words in TEMPLATES)


def _signs() -> str:
    """A pattern that any text confirming a notice matches once in lower case.

    Of each notice it has so many words, rare ones first, that a text without them shares too few.
    Words are grouped by their first letter, so most words of a text are ruled out by one.
    """
    signs = set()
    for notice in (text for texts in NOTICES.values() for text in texts):
        words = _notice_words(notice)
        least = math.ceil(LEAST_WORDS_SHARED * len(words) - 1e-9)
        signs |= set(sorted(words, key=lambda word: (word in COMMON, -len(word), word))[
            :len(words) - least + 1])
    groups = groupby(sorted(signs), key=lambda word: word[0])
    names = "|".join(f"{letter}(?:{'|'.join(word[1:] for word in words)})" for letter, words in groups)
    names = names.replace("0", r"\p{N}+")
    return rf"(?<![\p{{L}}\p{{N}}])(?:{names})(?![\p{{L}}\p{{N}}])"


SIGNS = _signs()


def _telling(text: Column) -> Column:
    return F.lower(text).rlike(SIGNS)


def _shares(words: Column) -> Column:
    """``family, size, share`` per notice: its number of words and which part of them is there."""
    strings = lambda values: F.array(*map(F.lit, values))
    vocabulary = strings(sorted({word for _, words in TEMPLATES for word in words}))
    return let(F.array_intersect(words, vocabulary), lambda known: F.array(*[F.struct(
        F.lit(family).alias("family"), F.lit(len(own)).alias("size"),
        (F.size(F.array_intersect(known, strings(own))) / len(own)).alias("share"))
        for family, own in TEMPLATES]))


@dataclass
class LicenceModel:
    fitted: PipelineModel
    families: list[str]
    threshold: float  # held-out unknown paragraphs stay below this family probability


def _score(fitted: PipelineModel, paragraphs: DataFrame, families: list[str]) -> DataFrame:
    """``paragraphs`` with the likeliest family other than unknown and its probability."""
    scored = fitted.transform(paragraphs).withColumn("p", vector_to_array("probability"))
    options = F.array(*[F.struct(F.get("p", F.lit(i)).alias("probability"),
                                 F.lit(name).alias("family"))
                        for i, name in enumerate(families) if name != UNKNOWN])
    return scored.select(*paragraphs.columns, F.array_max(options).alias("best"))


def _other_lines(docs: DataFrame, most: int) -> DataFrame:
    """``paragraph``: lines of a bounded sample of texts that are unlike every notice.

    Texts and lines are picked by their hash, so neither copies nor the order of rows matter.
    Lines that hold telling words of notices come first, as they are the hard cases.
    """
    own = F.xxhash64(text_or_empty())
    last = docs.select(own.alias("own")).distinct().orderBy("own").limit(SAMPLED_TEXTS).agg(
        F.max("own")).first()[0]
    texts = docs.where(own <= F.lit(last)).select(text_or_empty()).distinct()
    lines = texts.select(F.explode(F.split("text", "\n")).alias("paragraph")).distinct()
    unlike = ~F.exists(_shares(_words(F.col("paragraph"))), lambda t: t["share"] >= MOST_WORDS_UNLIKE)
    return lines.where(unlike).orderBy(
        ~_telling(F.col("paragraph")), F.xxhash64("paragraph")).limit(most)


def train(docs: DataFrame, most_negatives: int = MOST_NEGATIVES) -> LicenceModel:
    """Fit the classifier on the notices, the other sentences and a sample of lines."""
    spark = docs.sparkSession
    rows = [(text, family) for family, texts in NOTICES.items() for text in texts]
    known = spark.createDataFrame(rows + [(text, UNKNOWN) for text in OTHER],
                                  "paragraph string, family string")
    sample = _other_lines(docs, most_negatives).withColumn("family", F.lit(UNKNOWN))
    sample = Phases(spark, "licences").keep(sample, "other_lines")
    examples = known.unionAll(sample).withColumn("words", _words(F.col("paragraph")))
    held_out = (F.col("family") == UNKNOWN) & (F.pmod(F.xxhash64("paragraph"), F.lit(3)) == 0)
    weight = F.when(F.col("family") == UNKNOWN, 1.0).otherwise(5.0)
    stages = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=1 << 12, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=1 << 12, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
    ]
    labels = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc")
    training = examples.where(~held_out).withColumn("weight", weight)
    named = labels.fit(training)
    fitted = Pipeline(stages=[*stages, LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=25, weightCol="weight")]).fit(
            named.transform(training.coalesce(2)))
    highest = _score(fitted, examples.where(held_out), named.labels).agg(
        F.max("best.probability")).first()[0]
    return LicenceModel(fitted, named.labels, max(0.5, highest or 0.0))


def _run_ends(lines: Column, at: Column) -> Column:
    """Numbers of lines of the runs from line ``at`` on that may be one notice.

    A run ends at a line with a telling word and has no line without words in it. The line alone is
    a run however long it is; further lines join while the words stay within the bound.
    """
    def step(state: Column, line: Column) -> Column:
        words, n = state["words"] + line["n_words"], state["n"] + 1
        open_ = state["open"] & (line["n_words"] > 0) & ((n == 1) | (words <= MOST_RUN_WORDS))
        return F.struct(open_.alias("open"), words.alias("words"), n.alias("n"), F.when(
            open_ & line["sign"], F.array_append(state["ends"], n)).otherwise(
            state["ends"]).alias("ends"))
    start = F.struct(F.lit(True).alias("open"), F.lit(0).alias("words"), F.lit(0).alias("n"),
                     F.array().cast("array<int>").alias("ends"))
    return F.aggregate(F.slice(lines, at + 1, MOST_RUN_WORDS), start, step, lambda s: s["ends"])


def _line_runs(docs: DataFrame) -> DataFrame:
    """``row, doc_id, line, n_lines, notice``: lines with a telling word, and runs between such."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(
        line.alias("text"), _telling(line).alias("sign"),
        F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+")).alias("n_words")))
    runs = let(lines, lambda all_: F.flatten(F.transform(
        F.filter(F.transform(all_, lambda line, at: F.struct(line["sign"].alias("sign"), at.alias("at"))),
                 lambda line: line["sign"]),
        lambda first: F.transform(_run_ends(all_, first["at"]), lambda n: F.struct(
            first["at"].alias("line"), n.alias("n_lines"), F.array_join(F.transform(
                F.slice(all_, first["at"] + 1, n), lambda line: line["text"]), "\n").alias("notice"))))))
    return docs.select("doc_id", text_or_empty()).where(_telling(F.col("text"))).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", runs.alias("runs")).select(
        "row", "doc_id", F.inline("runs"))


def _best_apart(found: Column) -> Column:
    """Of runs that share a line only the best confirmed one, or else the shortest."""
    ranked = F.array_sort(F.transform(found, lambda f: F.struct(
        (-f["shared_words"]).alias("rank"), f["n_lines"], f["line"], f["family"], f["probability"],
        f["shared_words"], f["notice"])))
    apart = lambda f, kept: ~F.exists(kept, lambda k: (f["line"] < k["line"] + k["n_lines"])
                                      & (k["line"] < f["line"] + f["n_lines"]))
    return F.aggregate(ranked, F.filter(ranked, lambda f: F.lit(False)), lambda kept, f: F.when(
        apart(f, kept), F.concat(kept, F.array(f))).otherwise(kept))


def find_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id, line, family, probability, shared_words, notice`` for every notice found.

    ``line`` is the notice's first line, from 0. Null and empty texts, and texts without notices,
    give no rows; repeated documents give repeated rows.
    """
    words = _words(F.col("notice"))
    confirmed = let(words, lambda own: F.filter(_shares(own), lambda t: (
        t["share"] >= LEAST_WORDS_SHARED) & ((F.col("n_lines") == 1) | (F.size(own) <= 2 * t["size"]))))
    runs = _line_runs(docs).withColumn("confirmed", confirmed).where(
        F.size("confirmed") > 0).withColumn("words", words)
    found = _score(model.fitted, runs, model.families).where(
        F.col("best.probability") >= model.threshold).withColumn("shared_words", F.array_max(
            F.transform(F.filter("confirmed", lambda t: t["family"] == F.col("best.family")),
                        lambda t: t["share"]))).where("shared_words IS NOT NULL")
    return found.groupBy("row", "doc_id").agg(F.collect_list(F.struct(
        "line", "n_lines", "best.family", "best.probability", "shared_words", "notice")).alias(
        "found")).select("doc_id", F.inline(_best_apart(F.col("found")))).select(
        "doc_id", "line", "family", "probability", "shared_words", "notice")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = read_table(spark, folder, "documents")
    return find_notices(docs, train(docs))
