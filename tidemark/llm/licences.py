"""Licence statements in texts: which paragraph grants which licence.

A classifier over paragraphs (sparse word and word-pair features, multinomial logistic regression)
names the licence family.  It is trained on statements made from the families' usual names and
lead-ins and on the paragraphs of their licence texts, whole and in pieces, against a sample of
different ordinary paragraphs.  Its confidence threshold is set on all ordinary paragraphs that it was not
trained on, below which a paragraph is "unknown".  A family that it names counts only if the
paragraph also holds most words of one of that family's names or licence paragraphs, or is itself a
piece of such a paragraph, as in texts with short lines.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower, whole_text

# Usual names of each licence family, in lower case and without punctuation.
FAMILIES = {
    "apache": ["apache license version 2 0", "apache license 2 0", "apache 2 0"],
    "bsd": ["bsd license", "3 clause bsd license", "2 clause bsd license", "new bsd license"],
    "cc": ["cc by 4 0", "cc by sa 4 0", "creative commons attribution 4 0", "creative commons attribution sharealike 4 0"],
    "cc-nc": ["cc by nc 4 0", "cc by nc sa 4 0", "creative commons attribution noncommercial 4 0"],
    "gpl": ["gnu general public license version 3", "gnu general public license version 2", "gpl v3", "gnu public license version 3"],
    "lgpl": ["gnu lesser general public license version 3", "gnu lesser general public license version 2 1", "gnu library general public license version 2", "lgpl v3"],
    "agpl": ["gnu affero general public license version 3", "agpl v3"],
    "mit": ["mit license", "mit expat license"],
    "mpl": ["mozilla public license version 2 0", "mozilla public license 2 0"],
}
_GNU_GRANT = [
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.",
    "You should have received a copy of the GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."]
_CC_GRANT = ("Subject to the terms and conditions of this Public License, the Licensor hereby grants You a worldwide, royalty-free, non-sublicensable, non-exclusive, "
             "irrevocable license to exercise the Licensed Rights in the Licensed Material to reproduce and Share the Licensed Material, in whole or in part{0}; "
             "and produce, reproduce, and Share Adapted Material{1}.")
# The usual grant and condition paragraphs of each family.
TEXTS = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "See the License for the specific language governing permissions and limitations under the License.",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "cc": [_CC_GRANT.format("", "")],
    "cc-nc": [_CC_GRANT.format(", for NonCommercial purposes only", " for NonCommercial purposes only")],
    "gpl": [t.format("program", "General Public License") for t in _GNU_GRANT],
    "lgpl": [t.format("library", "Lesser General Public License") for t in _GNU_GRANT],
    "agpl": [t.format("program", "Affero General Public License") for t in _GNU_GRANT],
    "mit": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}
# Families whose statements hold all words of another family's, with the words or word pairs that tell them apart.
VARIANTS = {"lgpl": ("gpl", ["lgpl", "gnu lesser", "lesser general", "gnu library", "library general"]),
            "agpl": ("gpl", ["agpl", "gnu affero", "affero general"]),
            "cc-nc": ("cc", ["nc", "noncommercial"])}
LEAD_INS = ["licensed under {}", "licensed under the {}", "released under the {}", "this work is licensed under {}",
            "this work is licensed under the {}", "this file is distributed under the terms of the {}",
            "you may use this software under the {}", "spdx license identifier {}", "available under the {}", "{}"]
UNKNOWN = "unknown"


def paragraph_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return F.filter(F.split(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _plain_words(text: str) -> list[str]:
    """The words that :func:`paragraph_words` finds in an ASCII text."""
    return re.findall("[a-z0-9]+", text.lower())


def _pieces(words: list[str], length: int = 12) -> list[list[str]]:
    """The words as a whole, and cut into lines of about ``length`` words."""
    return [words] + [words[i:i + length] for i in range(0, len(words) - length // 2, length // 2) if len(words) > length]


def _pairs(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _template_share(family: Column, min_pairs: int = 5) -> Column:
    """The larger of two shares, for the family's best template: that of the template's words which the
    paragraph (``words, pairs``) holds, and that of the paragraph's word pairs which a licence text holds."""
    listed = lambda items: F.split(F.lit("|".join(items)), "[|]")
    by_family = lambda make: F.create_map(*(x for f in FAMILIES for x in (F.lit(f), F.array(*make(f)))))[family]
    texts = {f: [_plain_words(t) for t in all_texts] for f, all_texts in TEXTS.items()}
    names = by_family(lambda f: [listed(words) for words in [*map(str.split, FAMILIES[f]), *texts[f]]])
    bodies = by_family(lambda f: [listed(_pairs(words)) for words in texts[f]])
    held = F.array_max(F.transform(names, lambda t: F.size(F.array_intersect(t, F.col("words"))) / F.size(F.array_distinct(t))))
    pairs = F.array_distinct("pairs")
    inside = F.array_max(F.transform(bodies, lambda t: F.size(F.array_intersect(pairs, t)) / F.size(pairs)))
    return F.greatest(held, F.when(F.size(pairs) >= min_pairs, inside).otherwise(0.0))


def _variant(family: Column) -> Column:
    """The family, or the one of its group whose distinguishing words the paragraph holds."""
    holds = lambda marks: F.arrays_overlap(F.array(*map(F.lit, marks)), F.concat("words", "pairs"))
    bases = {base for base, _ in VARIANTS.values()}
    out = family
    for base in sorted(bases):
        own = {f: marks for f, (b, marks) in VARIANTS.items() if b == base}
        exact = F.lit(base)
        for name, marks in own.items():
            exact = F.when(holds(marks), name).otherwise(exact)
        out = F.when(family.isin(base, *own), exact).otherwise(out)
    return out


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text``: the lines of every text that hold anything, numbered from 0."""
    return docs.select("doc_id", F.posexplode(F.split(whole_text(F.col("text")), "\n")).alias("paragraph", "text")).filter(F.trim("text") != "")


def _features() -> list:
    return [NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(numFeatures=1 << 12, binary=True, inputCol="words", outputCol="word_features"),
            HashingTF(numFeatures=1 << 12, binary=True, inputCol="pairs", outputCol="pair_features"),
            VectorAssembler(inputCols=["word_features", "pair_features"], outputCol="features")]


def _is_ordinary(text: Column) -> Column:
    """Whether a paragraph has no word with "licen", which would make it a likely statement."""
    return ~F.lower(text).contains("licen")


def _is_learnt(text: Column, share: float) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int(share * (1 << 20))


def learning_sample(ordinary: DataFrame, max_ordinary: int = 1_000) -> tuple[DataFrame, float, int]:
    """About ``max_ordinary`` different paragraphs (``words, copies``), at most half of them all, with the
    share of hashes that chose them and the number of paragraphs that they leave."""
    total, different = ordinary.agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64("text"))).first()
    share = min(0.5, max_ordinary / max(different, 1))
    chosen = ordinary.filter(_is_learnt(F.col("text"), share)).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    chosen = chosen.select(paragraph_words(F.col("text")).alias("words"), "copies").checkpoint()
    return chosen, share, total - (chosen.agg(F.sum("copies")).first()[0] or 0)


def train(spark: SparkSession, ordinary: DataFrame, min_template: float = 0.8) -> PipelineModel:
    """The classifier, from the known statements and ``ordinary`` paragraphs (``words``) without licence texts."""
    names = [UNKNOWN, *sorted(FAMILIES)]
    statements = [(float(names.index(f)), lead.format(name).split()) for f, all_names in FAMILIES.items() for name in all_names for lead in LEAD_INS]
    statements += [(float(names.index(f)), piece) for f, texts in TEXTS.items() for text in texts for piece in _pieces(_plain_words(text))]
    plain = NGram(n=2, inputCol="words", outputCol="pairs").transform(ordinary.filter(F.size("words") > 0))
    plain = plain.filter(F.greatest(*(_template_share(F.lit(f)) for f in FAMILIES)) < min_template)
    rows = spark.createDataFrame(statements, "label double, words array<string>").union(plain.select(F.lit(0.0), "words")).checkpoint()
    return Pipeline(stages=[*_features(), LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial")]).fit(rows)


def confidence_threshold(likely: DataFrame, total: int) -> float:
    """The confidence that one in a hundred of ``total`` paragraphs passes, and 0.5 at least; ``likely``
    (``sure``) holds those of them that reach 0.5."""
    count, allowed = likely.count(), total / 100
    return 0.5 if count <= allowed else likely.agg(F.percentile("sure", F.lit(1 - allowed / count))).first()[0]


def find_licences(docs: DataFrame, min_template: float = 0.8) -> DataFrame:
    """``doc_id, paragraph, family, confidence, template_share, text`` of every licence statement.

    ``template_share`` says how much of a name or licence paragraph of the family the paragraph holds,
    or how much of the paragraph comes from one; below ``min_template`` the finding is dropped.
    Null and empty texts have no paragraphs.
    """
    spark = docs.sparkSession
    lines = paragraphs(docs)
    chosen, share, total = learning_sample(lines.filter(_is_ordinary(F.col("text"))).select("text"))
    model = train(spark, chosen.select("words"), min_template)
    names = [UNKNOWN, *sorted(FAMILIES)]
    found = model.transform(lines.withColumn("words", paragraph_words(F.col("text")))).withColumn("p", vector_to_array("probability"))
    likely = found.withColumn("sure", 1 - F.col("p")[0]).filter("sure >= 0.5").withColumn("confidence", F.array_max(F.slice("p", 2, len(names) - 1)))
    likely = likely.withColumn("family", _variant(F.element_at(F.array(*map(F.lit, names)), F.array_position("p", F.col("confidence")).cast("int"))))
    likely = likely.withColumn("template_share", _template_share(F.col("family"))).select(
        "doc_id", "paragraph", "family", "confidence", "template_share", "text", "sure").checkpoint()
    held = F.col("template_share") >= min_template
    threshold = confidence_threshold(likely.filter(~held & _is_ordinary(F.col("text")) & ~_is_learnt(F.col("text"), share)), total)
    return likely.filter(held & (F.col("sure") >= threshold)).drop("sure")
