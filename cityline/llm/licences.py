"""Find licence notices in texts and name their licence family, with built-in functions only.

Consecutive lines that are not blank make a paragraph, without the marks of source comments before them, so
that notices may be wrapped anywhere. Its sentences, and those of its single lines, that hold a word licences are
written with go to a trained classifier: a sparse logistic regression over hashed words and word pairs, learned
from the notices below, with a class for sentences that only talk about licences. Its threshold is calibrated on
those. A prediction counts once the sentence also shares most words of one of the family's own notices. A family
counts once in a paragraph.

A null text counts as empty. Every input row gives one output row; texts without a notice have no families.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
STEMS = (
    r"(?i)licen[sc]e|copyright|public\W+domain|creative\W+commons|permission|permitted|redistribut|warrant|\bCC0\b|\bCC[ -]BY|GPL|"
    r"\b(released|distributed|available|provided)\W+under\b"
)
BLANK = r"\n[\s#*/;%!<>-]*\n"
COMMENT = r"^\s*(//+!?|/?\*+/?|#+|--+|;+|%+|<!--|dnl\b|REM\b)?\s*|\s*(\*+/|-->)?\s*$"
SENTENCE_END = r"(?<=[.!?])\s+(?=[\p{Lu}\"'(])"
LONGEST = 80  # words classified at once; longer sentences are read in overlapping windows

# Short notices by which works name their licence, by family; the last group names none.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "mit": [
        "Licensed under the MIT License.",
        "This software is released under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GNU General Public License, version 2 or later.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU Lesser General Public License.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ],
    UNKNOWN: [
        "She lost her driving licence in the spring.",
        "The licence fee for television rose again last year.",
        "The city may revoke the license of any bar that serves minors.",
        "Copyright law differs from country to country.",
        "All rights reserved.",
        "The film entered the public domain in many countries after seventy years.",
        "They asked for permission to build a second floor.",
        "The repair is covered by warranty for two years.",
        "Licensed electricians must renew their papers every five years.",
        "The plan would redistribute water among the farms.",
        "A search warrant was issued on Monday.",
        "He is a licensed pilot and teaches at the school.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.",
    ],
}

# Names and tags of the families, and the phrases that grant a licence or only talk about it.
NAMES = {
    "apache": (["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"], ["Apache-2.0"]),
    "mit": (["MIT License", "MIT licence"], ["MIT"]),
    "bsd": (["BSD License", "BSD 2-Clause License", "3-Clause BSD License"], ["BSD-2-Clause", "BSD-3-Clause"]),
    "gpl": (
        ["GNU General Public License", "GNU GPL", "GPLv2", "GPLv3"],
        ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    ),
    "lgpl": (
        ["GNU Lesser General Public License", "GNU LGPL", "LGPLv3"],
        ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    ),
    "mpl": (["Mozilla Public License", "Mozilla Public License 2.0"], ["MPL-2.0"]),
    "cc-by": (["Creative Commons Attribution License", "CC BY 4.0"], ["CC-BY-4.0", "CC-BY-3.0"]),
    "cc-by-sa": (["Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0"], ["CC-BY-SA-4.0", "CC-BY-SA-3.0"]),
    "cc-by-nc": (["Creative Commons Attribution-NonCommercial License", "CC BY-NC 4.0"], ["CC-BY-NC-4.0", "CC-BY-NC-3.0"]),
    "public-domain": (["CC0 1.0", "Unlicense"], ["CC0-1.0", "Unlicense"]),
}
GRANTS = ["Released under the {}.", "Distributed under the terms of the {}."]
TALK = ["Many firms avoid the {}.", "The article compares the {} with other licenses."]
for _family, (_names, _tags) in NAMES.items():
    NOTICES[_family] += [phrase.format(name) for name in _names for phrase in GRANTS] + [f"SPDX-License-Identifier: {tag}" for tag in _tags]
    NOTICES[UNKNOWN] += [phrase.format(_names[0]) for phrase in TALK]


def _words(paragraph: Column) -> Column:
    return F.filter(F.split(F.lower(paragraph), r"[^\p{L}\p{N}-]+"), lambda w: w != "")


def _with_features(rows: DataFrame) -> DataFrame:
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return rows.withColumn("grams", F.concat("words", pairs))


class LicenceModel:
    """The fitted classifier and the least probability at which its answer counts."""

    def __init__(self, spark: SparkSession):
        notices = [F.struct(F.lit(f).alias("family"), F.lit(n).alias("paragraph")) for f, own in NOTICES.items() for n in own]
        rows = spark.range(1).select(F.explode(F.array(*notices)).alias("n")).select("n.*").withColumn("words", _words(F.col("paragraph")))
        rows = _with_features(rows).coalesce(1)
        labels = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
        hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True)
        regression = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=40)
        rows = hashed.transform(labels.transform(rows)).persist()
        self.families = labels.labels
        self.model = PipelineModel([hashed, regression.fit(rows)])
        scored = self._scored(rows.drop("features", "label"))
        strayed = scored.where(F.col("family") == UNKNOWN).agg(F.max("score")).first()[0]
        self.least = max(0.3, 1.1 * strayed)
        rows.unpersist()

    def _scored(self, rows: DataFrame) -> DataFrame:
        """``predicted`` and ``score``: the likeliest family other than unknown."""
        names = F.array(*map(F.lit, self.families))
        chances = F.zip_with(vector_to_array("probability"), names, lambda p, n: F.struct(F.when(n == UNKNOWN, 0.0).otherwise(p).alias("p"), n.alias("n")))
        best = self.model.transform(rows).withColumn("best", F.array_max(chances))
        return best.withColumn("score", F.col("best.p")).withColumn("predicted", F.col("best.n")).drop("best")

    def predict(self, sentences: DataFrame) -> DataFrame:
        """``family``, null for unknown, and ``score`` for every row with ``words``."""
        sets = {family: [sorted(set(re.findall(r"[a-z0-9-]+", notice.lower()))) for notice in notices] for family, notices in NOTICES.items()}
        own = F.create_map(*(part for family, words in sets.items() for part in (F.lit(family), F.array(*(F.array(*map(F.lit, w)) for w in words)))))
        shares = F.transform(own[F.col("predicted")], lambda n: F.size(F.array_intersect("words", n)) / F.size(n))
        scored = self._scored(_with_features(sentences))
        return scored.withColumn("family", F.when((F.col("score") >= self.least) & (F.array_max(shares) >= 0.7), F.col("predicted")))


def _sentences(paragraph: Column) -> Column:
    """The sentences of a paragraph, across its line ends and within its lines, that may name a licence."""
    lines = F.transform(F.split(paragraph, "\n"), lambda line: F.regexp_replace(line, COMMENT, ""))
    within = F.flatten(F.transform(lines, lambda line: F.split(line, SENTENCE_END)))
    across = F.split(F.array_join(lines, " "), SENTENCE_END)
    return F.filter(F.array_distinct(F.concat(across, within)), lambda sentence: sentence.rlike(STEMS))


def _windows(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - LONGEST // 2, F.lit(1)), F.lit(LONGEST // 2))
    return F.transform(starts, lambda start: F.slice(words, start, LONGEST))


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_notices``, ``families`` (sorted, joined by commas) and ``score``, the surest notice's probability."""
    paragraphs = F.filter(F.split(F.coalesce("text", F.lit("")), BLANK), lambda paragraph: paragraph.rlike(STEMS))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), paragraphs.alias("paragraphs"))
    each = rows.where(F.size("paragraphs") > 0).select("doc_id", "row", F.posexplode("paragraphs").alias("place", "paragraph"))
    sentences = each.select("doc_id", "row", "place", F.explode_outer(_sentences(F.col("paragraph"))).alias("sentence"))
    windows = sentences.select("doc_id", "row", "place", F.explode(_windows(_words(F.coalesce("sentence", F.lit(""))))).alias("words"))
    found = LicenceModel(docs.sparkSession).predict(windows).select("doc_id", "row", "place", "family", "score")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("place", "int"), ("family", "string"), ("score", "double"))]
    merged = found.union(rows.where(F.size("paragraphs") == 0).select("doc_id", "row", *nothing)).groupBy("row", "doc_id")
    named = F.col("family").isNotNull()
    notices = merged.agg(F.collect_set(F.when(named, F.struct("place", "family"))).alias("notices"), F.max(F.when(named, F.col("score"))).alias("score"))
    families = F.array_join(F.array_sort(F.array_distinct("notices.family")), ",")
    return notices.select("doc_id", F.size("notices").alias("n_notices"), families.alias("families"), "score")
