"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression over the words and word pairs of the notices tells licence
families from ordinary paragraphs. It learns the families from known notices with words left
out, and ordinary text from every paragraph of the corpus: paragraphs that hold the same terms
are one weighted example. What counts as licence-like is calibrated on all of them too. A
prediction is confirmed when the paragraph holds most word pairs of one of the family's notices;
otherwise the family is ``unknown``.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir

UNKNOWN = "unknown"
# Public licence notices, as their licences suggest to write them.
NOTICES = (
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "ISC License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("public-domain", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
    ("apache-2.0", "Identifier: Apache-2.0"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("isc", "SPDX-License-Identifier: ISC"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl-2.0", "Identifier: MPL-2.0"),
)
ORDINARY = 0
#: Notices of so few word pairs differ in one from another family's, so they count only whole.
WHOLE_UP_TO = 3
COPIES_PER_NOTICE = 40
#: How much ordinary text weighs in training, as a multiple of the notices, however large the corpus is.
ORDINARY_WEIGHT = 10
#: Ordinary paragraphs that may look more like a licence than the level from which one is reported.
ORDINARY_ABOVE_LEVEL = 0.001
LEVELS = 10_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\s\p{Punct}]+"), "")


def _pairs(words: Column) -> Column:
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    return F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``_id``, ``paragraph`` (from 0) and ``text`` of every paragraph that isn't blank."""
    return documents.select(F.col(id_column).alias("_id"), F.posexplode(F.split(text_column, "\n")).alias("paragraph", "text")).where(F.trim("text") != "")


def _terms(notices: tuple[tuple[str, str], ...]) -> list[str]:
    """Every word and word pair of the notices, as :func:`_words` cuts them."""
    cut = [[w for w in re.split(r"[\s!-/:-@\[-`{-~]+", text.lower()) if w] for _, text in notices]
    return sorted({w for words in cut for w in words} | {" ".join(p) for words in cut for p in pairwise(words)})


def _with_features(rows: DataFrame, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """Add ``features``: which terms of the notices the ``text`` holds."""
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(rows.withColumn("words", _words(F.col("text"))))
    terms = pairs.withColumn("terms", F.concat("words", "pairs")).drop("words", "pairs")
    return CountVectorizerModel.from_vocabulary(_terms(notices), "terms", "features", binary=True).transform(terms).drop("terms")


def _notices(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    families = sorted({f for f, _ in notices})
    return spark.createDataFrame([(f, t, families.index(f) + 1) for f, t in notices], "family string, text string, label int")


def _share_of_notice(text: Column, notices: tuple[tuple[str, str], ...], family: Column) -> Column:
    """The largest share of a notice's word pairs that ``text`` holds, over the family's notices."""
    pairs = _pairs(_words(text))

    def share(notice: str) -> Column:
        known = F.array_distinct(_pairs(_words(F.lit(notice))))
        held = F.size(F.array_intersect(pairs, known)) / F.size(known)
        return F.when((F.size(known) > WHOLE_UP_TO) | (held == 1), held).otherwise(0.0)

    return F.greatest(*[F.when(family == f, share(t)) for f, t in notices])


def ordinary_examples(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``features`` of all ordinary paragraphs, each once, and ``n``, how many paragraphs have them.

    Paragraphs that speak of licences or rights are left out, as they may be notices.
    """
    ordinary = paragraphs(documents).where(~F.lower("text").rlike("licen[sc]|rights reserved|copyright|public domain"))
    return _with_features(ordinary, notices).groupBy("features").agg(F.count(F.lit(1)).alias("n"))


def train(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> tuple[LogisticRegressionModel, float]:
    """The model, and the probability of any licence above which a paragraph is licence-like."""
    spark = documents.sparkSession
    ordinary = ordinary_examples(documents, notices).checkpoint()
    total = ordinary.agg(F.sum("n")).first()[0] or 0
    damaged = F.array_join(F.filter(F.split("text", " "), lambda w, i: (F.col("copy") == 0) | (F.pmod(F.xxhash64(F.col("copy"), i), F.lit(8)) > 0)), " ")
    known = _notices(spark, notices).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES_PER_NOTICE - 1))))
    weight = F.col("n") * (ORDINARY_WEIGHT * COPIES_PER_NOTICE * len(notices) / max(1, total))
    examples = _with_features(known.select(damaged.alias("text"), "label"), notices).select("features", "label", F.lit(1.0).alias("weight"))
    examples = examples.unionByName(ordinary.select("features", F.lit(ORDINARY).alias("label"), weight.alias("weight")))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=25, weightCol="weight").fit(examples)
    chance = 1 - vector_to_array("probability")[ORDINARY]
    # At most one row per level.
    levels = model.transform(ordinary).groupBy(F.ceil(chance * LEVELS).alias("level")).agg(F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    above = 0
    for r in levels:
        above += r["n"]
        if above > ORDINARY_ABOVE_LEVEL * total:
            return model, max(0.5, r["level"] / LEVELS)
    return model, 0.5


def licence_notices(
    documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, confirmed_from: float = 0.6,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Licence-like paragraphs: id, ``paragraph`` (from 0), ``family`` (or ``unknown``),
    ``probability`` (of any licence), ``notice_share`` (of the family's closest notice found
    in the paragraph) and ``text``.

    Null and blank texts have no paragraphs. Repeated rows are judged each. An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    plain = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    model, level = train(plain, notices)
    names = F.array(*[F.lit(f) for f in sorted({f for f, _ in notices})])
    known = F.array(*[F.lit(w) for w in sorted({w for _, t in notices for w in re.findall(r"[^\W_]+", t.lower())})])
    # Behind a generator the model runs once per row, however often its result is used.
    once = F.explode(F.array(vector_to_array("probability"))).alias("p")
    judged = (
        model.transform(_with_features(paragraphs(plain), notices)).select("_id", "paragraph", "text", once)
        .where(1 - F.col("p")[ORDINARY] > level)
        # Without a word of any notice, the model has no ground for its judgement.
        .where(F.arrays_overlap(_words(F.col("text")), known))
        .withColumn("best", F.slice("p", 2, 1_000))
        .withColumn("likely", F.element_at(names, F.array_position("best", F.array_max("best")).cast("int")))
        .withColumn("notice_share", _share_of_notice(F.col("text"), notices, F.col("likely")))
    )
    return judged.select(
        F.col("_id").alias(id_column), "paragraph", F.when(F.col("notice_share") >= confirmed_from, F.col("likely")).otherwise(UNKNOWN).alias("family"),
        (1 - F.col("p")[ORDINARY]).alias("probability"), "notice_share", "text",
    )
