"""Finds licence notices in documents and names their family.

Texts are cut into paragraphs and these into statements: sentences, which may be wrapped
over lines. A multinomial logistic regression over hashed words and word pairs judges each
whole statement that uses licensing terms: ordinary text, a known family, or a licence of
another kind ("unknown"). The least probabilities it needs are set on licences and sentences
that it has not learned from. A family is named only if the statement also has most words of
one of that family's known notices; otherwise the licence is unknown, if the statement names or grants one.

Everything runs as DataFrame and MLlib operations. Null and empty texts have no notices;
repeated rows are reported each. A statement of more than 100 words is judged in windows that
overlap by half, so a notice within an overlap is reported by both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short notices as projects use them, and paragraphs of the standard texts, by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
        "the specific language governing permissions and limitations under the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
        "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation.",
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more "
        "details.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: LGPL-3.0-only",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation.",
        "See the GNU Affero General Public License for more details.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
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
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright under CC0 1.0.",
    ],
}
#: Notices of licences outside those families, from which the class "unknown" is learned.
OTHER_LICENCES = [
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0.",
    "Licensed under the European Union Public Licence, version 1.2 only.",
    "This package is free software; you may use it under the terms of the Artistic License 2.0.",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
    "and redistribute it freely, subject to the following restrictions.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    "This source code is subject to terms and conditions of the Microsoft Public License.",
    "This software is released under the Python Software Foundation License.",
    "Everyone is permitted to copy and distribute verbatim or modified copies of this license document.",
    "This software is proprietary and may be used only under the terms of a written license agreement with the owner.",
    "Licensed under the Academic Free License version 3.0.",
    "This database is made available under the Open Database License.",
    "Use of this software is subject to the Business Source License 1.1 included in the LICENSE file.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: ISC",
]
#: Sentences with licensing terms that grant nothing.
ORDINARY = [
    "Copyright 2021 The Authors.",
    "All rights reserved under copyright law.",
    "See the LICENSE file for details.",
    "The full text is in the file called LICENSE.",
    "The driver lost his license after the accident.",
    "The city raised the fee for a fishing license this year, and many people complained.",
    "The restaurant has no license to sell wine.",
    "He renewed the license for his dog and paid for it at the office.",
    "The company licensed the technology to a partner abroad.",
    "The software comes with a manual and a license key for one computer.",
    "The band released the song after the license for the sample was paid.",
    "Free software is popular because people may read the code, whatever the license is.",
    "Many developers discuss which license is best for their work.",
    "The book came out under another license, and now readers share it with their friends for free.",
    "The game was sold under license in Japan, and people played it for years.",
    "The album is released next week under a deal with the label, which holds the copyright.",
    "The new version of the program is free, and a person with an old license may use it too.",
    "You need permission from your parents to go on the trip.",
    "The film was shown without the permission of its director.",
    "Please write to the editor for permission to print the photo.",
    "Smoking is not permitted in this building.",
    "The warranty of the washing machine ends after two years.",
    "The shop gives a warranty on every new phone that it sells.",
    "A gnu is a large antelope that lives in Africa.",
    "The new copyright law was debated in parliament for a year.",
    "The publisher holds the copyright of the book.",
    "Old songs are often in the public domain.",
    "The police had a warrant to search the house.",
]
CLASSES = ["ordinary", "unknown", *sorted(NOTICES)]
#: Words that name a licence. A statement must have all that its known notice has.
NAMES = [
    "apache", "mit", "bsd-style", "gnu", "lesser", "affero", "mozilla", "cc", "cc0", "attribution", "attribution-sharealike",
    "attribution-noncommercial", "unencumbered", "by-sa", "by-nc",
]
#: Every licence notice uses one of these terms.
TERMS = r"(?i)licen[sc]|copyright|copyleft|warrant|permission|permitted|redistribut|gnu|public domain"
#: What a statement of an unknown licence must have: a capitalised name before "license", or a grant.
GRANT = r"\p{L}\S* \p{Lu}\S* (?i:licen[sc]e)\b|(?i:SPDX-|granted|permitted to|redistribut|terms)"
#: A sentence ends before a capital letter, with quotes, brackets or comment marks between.
SENTENCE_END = r"[.!?][\"')\]]{0,3}\s{1,9}(?=[^\p{L}\p{N}]{0,9}\p{Lu})"
SLOTS = 1 << 13
VARIANTS = 40
LONGEST = 100
MIN_SHARED = 0.75


@dataclass(frozen=True)
class Scanner:
    """A fitted classifier with the least probabilities of a licence and of a named family."""

    model: LogisticRegressionModel
    licence: float
    family: float


def words(line: Column) -> Column:
    """Words of a line, hyphens and inner dots kept."""
    return F.regexp_extract_all(line, F.lit(r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*"), F.lit(0))


def with_terms(words: Column) -> Column:
    """Words followed by pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def vectors(lines: DataFrame) -> DataFrame:
    """Adds the hashed terms of the column ``words`` as the column ``features``."""
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=SLOTS, binary=True)
    return hashing.transform(lines.withColumn("terms", with_terms(F.col("words"))))


def computed_once(**columns: Column) -> Column:
    """Columns from a generator: a later filter on them then reuses their values.

    Spark would copy plain columns into the filter, and so read each line many times.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def statements(docs: DataFrame, *keys: str) -> DataFrame:
    """Sentences within runs of lines with words, as the ``keys``, paragraph, passage and its lower-case words."""
    gap = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
    parts = docs.select(*keys, F.posexplode(F.split("text", gap)).alias("paragraph", "part"))
    parts = parts.select(*keys, "paragraph", F.explode(F.split("part", SENTENCE_END)).alias("sentence"))
    parts = parts.select(*keys, "paragraph", computed_once(all=words(F.col("sentence")))).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - LONGEST // 2, F.lit(1)), F.lit(LONGEST // 2))
    parts = parts.select(*keys, "paragraph", F.explode(F.transform(starts, lambda at: F.slice("all", at, LONGEST))).alias("said"))
    return parts.select(*keys, "paragraph", F.array_join("said", " ").alias("passage"), F.transform("said", F.lower).alias("words"))


def known_notices(spark: SparkSession) -> DataFrame:
    """Statements of the notices and sentences above: label, number of the text, and words."""
    texts = [(CLASSES.index(family), text) for family, notices in NOTICES.items() for text in notices]
    texts += [(1, text) for text in OTHER_LICENCES] + [(0, text) for text in ORDINARY]
    rows = [(label, number, text) for number, (label, text) in enumerate(texts)]
    return statements(spark.createDataFrame(rows, "label int, number int, text string"), "label", "number").drop("paragraph", "passage")


def ordinary_statements(docs: DataFrame, sample: int) -> DataFrame:
    """At most ``sample`` statements without licensing terms, from at most ``sample`` / 10 documents."""
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    ids = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 10)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    plain = statements(texts, "doc_id").where(~F.col("passage").rlike(TERMS))
    return plain.orderBy(F.xxhash64("words"), "words").limit(sample).select(F.lit(0).alias("label"), F.lit(False).alias("held"), "words")


def variants(notices: DataFrame) -> DataFrame:
    """Each notice as it is, and with about a fifth of its words lost and words of other text around it."""
    around = F.array(*[F.lit(w) for w in sorted({w.strip(".,").lower() for text in ORDINARY[4:] for w in text.split()})])
    change = lambda w, part: F.pmod(F.xxhash64(w, "number", "n"), F.lit(part)) == 0
    named = lambda w: w.isin(*NAMES) | w.rlike(r"\d|licen[sc]e")
    kept = F.filter("words", lambda w: (F.col("n") == 0) | named(w) | ~change(w, 5))
    added = F.when(F.col("n") % 2 == 1, F.filter(around, lambda w: change(w, 20))).otherwise(F.array().cast("array<string>"))
    every = notices.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS))))
    return every.select("label", "held", F.when(F.col("n") % 4 == 1, F.concat(added, kept)).otherwise(F.concat(kept, added)).alias("words"))


def fit(docs: DataFrame, sample: int = 5_000) -> Scanner:
    """Learn from variants of the notices and at most ``sample`` ordinary statements of ``docs``.

    A first model leaves out every other text of ``OTHER_LICENCES`` and ``ORDINARY``. What it says of
    those sets the least probabilities; the final model learns from all.
    """
    held = (F.col("label") < 2) & (F.col("number") % 2 == 0)
    known = variants(known_notices(docs.sparkSession).withColumn("held", held))
    rows = vectors(known.unionByName(ordinary_statements(docs, sample)))
    rows = rows.select(F.col("label").cast("double"), "held", "features").coalesce(8).cache()
    learner = LogisticRegression(maxIter=20, regParam=1e-3, family="multinomial", standardization=False)
    try:
        judged = learner.fit(rows.where(~F.col("held"))).transform(rows.where("held"))
        chances = vector_to_array("probability")
        limits = judged.select("label", (1 - chances[0]).alias("licence"), F.array_max(F.slice(chances, 3, len(NOTICES))).alias("family"))
        licence, family = limits.agg(
            F.percentile(F.when(F.col("label") == 0, F.col("licence")), F.lit(0.95)),
            F.percentile(F.when(F.col("label") == 1, F.col("family")), F.lit(0.95)),
        ).first()
        return Scanner(learner.fit(rows), max(licence, 0.5), max(family, 0.5))
    finally:
        rows.unpersist()


def scan(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """One row per licence statement: doc_id, paragraph, family, probability, shared and passage.

    ``probability`` is that of the family, or for "unknown" that of any licence. ``shared`` is the
    largest share of a known notice of the likeliest family that the statement has.
    """
    notices = known_notices(docs.sparkSession).where("label > 1").groupBy("label").agg(F.collect_list("words").alias("notices"))
    found = statements(docs.where(F.col("text").rlike(TERMS)), "doc_id")
    judged = scanner.model.transform(vectors(found.where(F.col("passage").rlike(TERMS))))
    chances = F.col("chances")
    judged = judged.select("doc_id", "paragraph", "passage", "words", computed_once(chances=vector_to_array("probability")))
    families = F.slice(chances, 3, len(NOTICES))
    judged = judged.select(
        "*", (1 - chances[0]).alias("licence"), F.array_max(families).alias("best"),
        (F.array_position(families, F.array_max(families)) + 1).cast("int").alias("label"),
    ).where(F.col("licence") >= scanner.licence)

    def share(notice: Column) -> Column:
        named = F.size(F.array_except(F.array_intersect(notice, F.array(*map(F.lit, NAMES))), "words")) == 0
        return F.when(named, F.size(F.array_intersect(notice, "words")) / F.size(F.array_distinct(notice))).otherwise(0.0)

    compared = judged.join(F.broadcast(notices), "label").withColumn("shared", F.array_max(F.transform("notices", share)))
    confirmed = (F.col("best") >= scanner.family) & (F.col("shared") >= MIN_SHARED)
    return compared.where(confirmed | F.col("passage").rlike(GRANT)).select(
        "doc_id", "paragraph", F.when(confirmed, F.get(F.array(*map(F.lit, CLASSES)), F.col("label"))).otherwise("unknown").alias("family"),
        F.when(confirmed, F.col("best")).otherwise(F.col("licence")).alias("probability"), "shared", "passage",
    )


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return scan(docs, fit(docs))
