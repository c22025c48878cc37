"""Licence notices in documents: a trained classifier, confirmed against templates.

Each line is a paragraph, scored alone and, as notices are often wrapped, also together
with the text that follows it up to a blank line.  Of its words and word pairs those that
notices use count, and a logistic regression assigns it to a licence family or to the
unknown class.  It is trained on known notices, alone and amid other text, and on
ordinary paragraphs of the corpus.  A probability counts
only above a limit, set so that of the ordinary paragraphs held out from the
training at most ``FALSE_ALARMS`` pass.  A prediction is then confirmed if the
paragraph holds nearly all word pairs of one notice of that family, and all of its
version numbers.  Text that lacks too many word pairs of every notice to be confirmed is not scored.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.llm.steps import save_step

SAMPLED_DOCS = 1000  # documents that ordinary paragraphs are taken from
ORDINARY = 4000  # ordinary paragraphs taken for training and calibration
SURROUNDINGS = 20  # ordinary paragraphs that each notice is joined with for training
KNOWN_WEIGHT = 4.0  # of an example with a notice; ordinary paragraphs weigh 1
FALSE_ALARMS = 0.001
OVERLAP = 0.8
UNKNOWN = "unknown"

# Usual notices by licence family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "lgpl-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "mpl-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "epl-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "cc0-1.0": ["Released under CC0 1.0.", "This work is dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication"],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "cc-by-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "all-rights-reserved": ["All rights reserved."],
}
# Paragraphs with these words are no examples of ordinary ones.
TELLING = r"(?i)licen[sc]e|permission (is|to)|redistribut|rights reserved|public domain"
# The longest notice in characters, with room for indents and comment signs, and in words.
LONGEST = 2 * max(len(text) for texts in NOTICES.values() for text in texts)
MOST_WORDS = max(len(text.split()) for texts in NOTICES.values() for text in texts)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(words: Column) -> Column:
    """Adjacent words joined by a space."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat_ws(" ", a, b))


def _with_grams(paragraphs: DataFrame) -> DataFrame:
    counted = paragraphs.withColumn("words", _words(F.col("text"))).withColumn("pairs", _pairs(F.col("words")))
    return counted.withColumn("grams", F.concat("words", "pairs"))


def notices(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family in NOTICES for text in NOTICES[family]]
    return _with_grams(spark.range(1).select(F.inline(F.array(rows))))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """One row per line of text: ``doc_id``, ``paragraph`` (from 0) and ``text``."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def _any_confirmable() -> str:
    """A pattern that every lower-cased text matches in which a notice could be confirmed.

    Of each notice it holds more word pairs than a confirmed text may lack, so such a text has one of them.
    """
    chosen = set()
    for notice in (text for texts in NOTICES.values() for text in texts):
        words = re.findall(r"[^\W_]+", notice.lower())
        pairs = sorted(set(zip(words, words[1:])), key=lambda pair: (-len("".join(pair)), pair))
        chosen.update(pairs[: int((1 - OVERLAP) * len(pairs) + 1e-9) + 1])
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(r"[^\p{L}\p{N}]+".join(pair) for pair in sorted(chosen)) + ")"


def _with_continuations(docs: DataFrame) -> DataFrame:
    """Every line with text, alone (``rest`` is null) and, where one follows, with the ``rest`` of a wrapped notice.

    ``text`` is what to score.  The rest ends at a blank line, or where no notice could reach.
    """
    heads = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(F.translate(line, "\t\r", "  ")) == "", "\n").otherwise(
        F.substring(line, 1, LONGEST)))
    lines = docs.select("doc_id", heads.alias("heads"), F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    following = F.array_join(F.slice("heads", F.col("paragraph") + 2, MOST_WORDS), " ")
    rest = F.trim(F.substring(F.substring_index(following, "\n", 1), 1, LONGEST))
    lines = lines.filter(F.trim("line") != "").select("doc_id", "paragraph", "line", rest.alias("follows"))
    alone = F.struct(F.col("line").alias("text"), F.lit(None).cast("string").alias("rest"))
    wrapped = F.struct(F.concat_ws(" ", "line", "follows").alias("text"), F.col("follows").alias("rest"))
    return lines.select("doc_id", "paragraph", "line", F.inline(F.when(F.col("follows") == "", F.array(alone)).otherwise(F.array(alone, wrapped))))


def _overlap(pairs: Column) -> Column:
    """The largest share of a notice's word pairs in ``pairs``, among ``templates`` whose numbers are all there."""
    def numbers(found: Column) -> Column:
        return F.size(F.filter(found, lambda pair: pair.rlike("[0-9]")))

    def share(notice: Column) -> Column:
        found = F.array_intersect(notice, pairs)
        return F.when(numbers(found) == numbers(F.array_distinct(notice)), F.size(found) / F.size(F.array_distinct(notice))).otherwise(0.0)

    return F.array_max(F.transform("templates", share))


class LicenceModel:
    """A fitted classifier, its classes in label order and the probability that counts."""

    def __init__(self, stages: PipelineModel, classes: list[str], limit: float):
        self.stages, self.classes, self.limit = stages, classes, limit

    def predict(self, grams: DataFrame) -> DataFrame:
        """``grams`` with ``family`` and ``probability``; ``unknown`` below the limit."""
        scored = self.stages.transform(grams).withColumn("chances", vector_to_array("probability")).drop("probability")
        probability = F.array_max("chances")
        family = F.get(F.array(*map(F.lit, self.classes)), F.array_position("chances", probability).cast("int") - 1)
        known = (family != UNKNOWN) & (probability > self.limit)
        return scored.withColumn("family", F.when(known, family).otherwise(UNKNOWN)).withColumn("probability", probability).drop(
            "features", "rawPrediction", "prediction", "chances", "sparse"
        )


def fit_model(docs: DataFrame) -> LicenceModel:
    """Train on the notices and on ordinary paragraphs of at most ``SAMPLED_DOCS`` documents."""
    spark = docs.sparkSession
    classes = [UNKNOWN, *NOTICES]
    sampled = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCS)
    plain = paragraphs_of(docs.join(F.broadcast(sampled), "doc_id")).filter((F.trim("text") != "") & ~F.col("text").rlike(TELLING)).select("text")
    plain = save_step(_with_grams(plain.orderBy(F.xxhash64("text"), "text").limit(ORDINARY)), "ordinary-paragraphs")
    held = F.pmod(F.xxhash64(F.reverse("text")), F.lit(4)) == 0
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    # Notices mostly stand amid other text, so they are learned alone and next to ordinary paragraphs.
    amid = save_step(plain.filter(~held).orderBy("text").limit(SURROUNDINGS).select(F.col("text").alias("around")), "surroundings")
    alone = notices(spark).select("family", "text", "words")
    cut = alone.filter(F.size("words") > 2 / (1 - OVERLAP)).withColumn("text", F.array_join(F.slice("words", 3, F.size("words")), " "))
    alone = alone.union(cut).select("family", "text")  # the start of a long notice may be missing
    mixed = alone.crossJoin(F.broadcast(amid)).select("family", F.concat_ws(" ", "text", "around").alias("text"))
    known = _with_grams(alone.union(mixed)).withColumn("label", label).withColumn("weight", F.lit(KNOWN_WEIGHT))
    ordinary = plain.filter(~held).withColumn("label", F.lit(0.0)).withColumn("weight", F.lit(1.0))
    columns = ["grams", "label", "weight"]
    # Only what occurs in notices tells them apart, so other text around a notice does not hide it.
    telling = [row.gram for row in notices(spark).select(F.explode("grams").alias("gram")).distinct().orderBy("gram").collect()]
    counting = CountVectorizerModel.from_vocabulary(telling, inputCol="grams", outputCol="sparse").setBinary(True)
    assembler = VectorAssembler(inputCols=["sparse"], outputCol="features")
    regression = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30, weightCol="weight")
    examples = known.select(columns).union(ordinary.select(columns)).coalesce(1)  # a few thousand rows at most
    features = assembler.transform(counting.transform(examples))
    model = LicenceModel(PipelineModel([counting, assembler, regression.fit(features)]), classes, 0.0)
    alarms = model.predict(plain.filter(held)).filter(F.col("family") != UNKNOWN).agg(F.count("*"), F.sort_array(
        F.collect_list("probability"), asc=False)).first()
    allowed = int(plain.filter(held).count() * FALSE_ALARMS)
    return LicenceModel(model.stages, classes, alarms[1][allowed] if alarms[0] > allowed else 0.5)


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Paragraphs of ``docs`` (``doc_id``, ``text``) that hold a confirmed licence notice.

    Returns ``doc_id``, ``paragraph`` (the number of the line, from 0, where the notice
    starts), ``family``, ``probability`` and ``overlap`` (the share of the notice's word
    pairs found).  Every line is scored in which a notice could be confirmed.  Null and empty texts have none; repeated rows
    give repeated findings; a null ``doc_id`` stays null; an empty table gives no rows.
    """
    confirmable = F.lower("text").rlike(_any_confirmable())
    passages = _with_continuations(docs.filter(confirmable)).filter(confirmable)
    predicted = model.predict(_with_grams(passages)).filter(F.col("family") != UNKNOWN)
    templates = notices(docs.sparkSession).groupBy("family").agg(F.collect_list("pairs").alias("templates"))
    # The templates are the constant notices above.
    confirmed = predicted.join(F.broadcast(templates), "family").withColumn("overlap", _overlap(F.col("pairs"))).filter(F.col("overlap") >= OVERLAP)
    # A notice that one of the two parts holds by itself is found there.
    spans_both = F.greatest(_overlap(_pairs(_words(F.col("line")))), _overlap(_pairs(_words(F.col("rest"))))) < OVERLAP
    return confirmed.filter(F.col("rest").isNull() | spans_both).select("doc_id", "paragraph", "family", "probability", "overlap")
