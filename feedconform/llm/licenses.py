"""Tell under which licence each file of a corpus stands.

Notices are short statements, standard file headers and the passages of full
licence texts. Every run of words of a notice's length, across line breaks, is
compared with it by the cosine of their TF-IDF vectors. Files named as licence
files, and those that hold the full text of a licence, cover the files in their
directory and below that carry no notice of their own, the nearest directory first.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedconform.llm.staging import documents, staged

# Opening words of common licence notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under the Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
}
# Names that short statements and headers give to a licence.
NAMES = {
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": ("GPLv2", "GPL v2", "GNU General Public License v2.0", "GNU General Public License, version 2"),
    "GPL-3.0": ("GPLv3", "GPL v3", "GNU General Public License v3.0", "GNU General Public License, version 3"),
    "LGPL-3.0": ("LGPLv3", "LGPL v3", "GNU Lesser General Public License v3.0",
                 "GNU Lesser General Public License, version 3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
}
STATEMENTS = ("Released under the {}", "Licensed under the {}", "This work is licensed under the {}",
              "Distributed under the terms of the {}")
_GNU = ("it under the terms of the GNU {0}General Public License as published by the Free Software Foundation, either "
        "version {1} of the License, or (at your option) any later version")
_CC = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
       "this Creative Commons {} 4.0 International Public License")
HEADERS = (
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("CC-BY-4.0", _CC.format("Attribution")),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial")),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike")),
    ("GPL-2.0", _GNU.format("", 2)),
    ("GPL-3.0", _GNU.format("", 3)),
    # The usual first line, which names no version; later versions may be used then too.
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by"),
    ("LGPL-3.0", _GNU.format("Lesser ", 3)),
    ("LGPL-3.0", "it under the terms of the GNU Lesser General Public License as published by"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"),
)
LEAST_COSINE = 0.8
# A file of any name holds a full licence text when passages similar to one make up at
# least this share and this number of its words.
FULL_TEXT_SHARE = 0.5
FULL_TEXT_WORDS = 100
LICENCE_FILE_NAME = r"(?i)(^|/)(un)?(licen[cs]e|copying)([._-][^/]*)?$"
# Passages of full texts have this many words at least, and under twice as many.
PASSAGE = 24
# Texts are searched in blocks of this many words.
BLOCK = 64
# Possessive, so that a long dotted run needs no backtracking.
TERM = r"[a-z0-9]++(?:[.-][a-z0-9]++)*+"


def notice_terms() -> list[tuple[str, list[str]]]:
    """(licence, terms in order) of every notice. What several licences share tells none of them and is left out."""
    texts = [*NOTICES.items(), *HEADERS]
    for name, called in NAMES.items():
        texts += [(name, form.format(x)) for x in called for form in STATEMENTS]
        texts += [(name, f"SPDX-License-Identifier: {name}{end}") for end in ("", "-only", "-or-later")[:3 if "GPL" in name else 1]]
    found = [(name, re.findall(TERM, text.lower())) for name, text in texts]
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        terms = re.findall(TERM, file.read_text(encoding="utf-8").lower())
        cuts = [*range(0, len(terms) - PASSAGE + 1, PASSAGE)]
        found += [(file.stem, terms[a:b]) for a, b in zip(cuts, [*cuts[1:], len(terms)])]
    holders = {}
    for name, terms in found:
        holders.setdefault(tuple(terms), set()).add(name)
    return [(min(names), list(terms)) for terms, names in holders.items() if len(names) == 1]


def notice_vectors() -> tuple[list[tuple[str, int, list[str], dict[str, float]]], dict[str, float], float]:
    """(licence, size, key terms, tf * idf / norm by term) of every notice, the idf of each term and that of an unknown one.

    Any run of words that is similar enough to a notice holds one of its key terms:
    the heaviest ones, taken until the norm of the others is under the least cosine.
    """
    notices = notice_terms()
    held = Counter(t for _, terms in notices for t in set(terms))
    idf = {t: math.log((1 + len(notices)) / n) for t, n in held.items()}
    rows = []
    for name, terms in notices:
        values = {t: n * idf[t] for t, n in Counter(terms).items()}
        norm = math.sqrt(sum(v * v for v in values.values()))
        weights, rest, keys = {t: v / norm for t, v in values.items()}, 0.0, []
        for term, weight in sorted(weights.items(), key=lambda x: (x[1], x[0])):
            rest += weight * weight
            if math.sqrt(rest) >= LEAST_COSINE - 1e-9:
                keys.append(term)
        rows.append((name, len(terms), keys, weights))
    return rows, idf, math.log(1 + len(notices))


def terms_of(text: str) -> str:
    """SQL for the terms of a text expression, in order."""
    return f"regexp_extract_all(lower({text}), r'{TERM}', 0)"


def covered(spans: str) -> str:
    """SQL for the number of words in an array of spans (``begin``, ``end``) that may overlap."""
    return f"""aggregate(array_sort({spans}), named_struct('n', 0, 'last', 0), (s, x) -> named_struct(
        'n', s.n + greatest(0, x.end - greatest(x.begin, s.last)), 'last', greatest(s.last, x.end)), s -> s.n)"""


def most_unknown(size: int, weights: dict[str, float], idf: dict[str, float], unknown: float) -> int:
    """How many words that no notice holds a run of ``size`` words can have and still be similar to a notice.

    Let a run have k words with a weight, counted c(t) times, and K as the norm of their part of its vector. For any
    slope m, the run times the notice is at most K * h + m * k, where h is the norm of max(0, weight - m / idf) over the
    terms. It must reach the least cosine times the run's norm, to which every unknown word adds.
    """
    most, least = size, LEAST_COSINE ** 2 - 1e-9
    for slope in (step / 50 for step in range(1, 200)):
        rest = least - sum(max(0.0, w - slope / idf[t]) ** 2 for t, w in weights.items())
        while rest > 0 and most and most * unknown ** 2 * rest > (slope * (size - most)) ** 2 + 1e-6:
            most -= 1
    return most


def among(terms) -> str:
    """SQL for the test whether the lambda variable ``w`` is one of the terms."""
    return "w IN ({})".format(", ".join(f"'{t}'" for t in sorted(terms)))


def similar_runs(files: DataFrame) -> DataFrame:
    """Runs of words similar to a notice: ``doc_id``, ``all_words``, ``license``, ``begin``, ``end``, ``cosine``.

    A text shorter than a notice is compared with it as a whole. A similar run has few words that no notice holds, and
    one key term at least. So only stretches between such unknown words are compared, each within the task that reads
    the text. Nothing is shuffled.
    """
    spark = files.sparkSession
    vectors, known, unknown = notice_vectors()
    # Notices are of one kind if their runs can hold as many unknown words; passages of full texts are a kind of their own.
    bounds = [most_unknown(size, weights, known, unknown) for _, size, _, weights in vectors]
    kind_of = [PASSAGE if size >= PASSAGE else most for (_, size, _, _), most in zip(vectors, bounds)]
    notices, keys, stretches = [], [], []
    for i, (name, size, key_terms, weights) in enumerate(vectors):
        notices.append((i, name, size, key_terms, weights))
        keys += [(t, kind_of[i], i) for t in key_terms]
    for kind in sorted(set(kind_of)):
        own = [i for i, k in enumerate(kind_of) if k == kind]
        least, longest, most = min(vectors[i][1] for i in own), max(vectors[i][1] for i in own), max(bounds[i] for i in own)
        key = among({t for i in own for t in vectors[i][2]})
        # A stretch has the runs that begin after one unknown word and not after the next; it ends before the first
        # unknown word that is too many. Long ones are cut into blocks of BLOCK beginnings.
        end = f"gaps[least(j + {most + 1}, size(gaps) - 1)]"
        stretches.append(f"""filter(flatten(transform(
            filter(IF(exists(terms, w -> {key}), sequence(0, size(gaps) - 2), CAST(array() AS array<int>)),
                j -> {end} - gaps[j] > least({least}, size(terms))),
            j -> transform(sequence(gaps[j] + 1, least(gaps[j + 1], {end} - least({least}, size(terms))), {BLOCK}),
                at -> named_struct('kind', {kind}, 'first', at, 'starts', least({BLOCK}, gaps[j + 1] - at + 1),
                    'words', slice(terms, at + 1, least({end} - at, {BLOCK + longest - 1})))))),
            x -> exists(x.words, w -> {key}))""")
    values = {}
    for term, value in known.items():
        values.setdefault(value, []).append(term)
    idf = " ".join(f"WHEN {among(terms)} THEN {value!r}D" for value, terms in sorted(values.items(), key=lambda x: -len(x[1])))
    notices = spark.createDataFrame(notices, "notice int, license string, size int, keys array<string>, weights map<string,double>")
    keys = spark.createDataFrame(keys, "key string, kind int, notice int")
    # The outer form adds no filter that would search the text twice.
    held = files.select("doc_id", F.expr(terms_of("text")).alias("terms")) \
        .select("doc_id", "terms", F.expr(f"""concat(array(-1), filter(transform(terms, (w, i) -> IF({among(known)}, NULL, i)),
            i -> i IS NOT NULL), array(size(terms)))""").alias("gaps")) \
        .select("doc_id", F.size("terms").alias("all_words"), F.expr(f"concat({', '.join(stretches)})").alias("held")) \
        .select("doc_id", "all_words", F.inline_outer("held"))
    # Each notice is taken once, by the first of its key terms that the stretch holds. No run's cosine exceeds the norm
    # of the notice's weights over the terms of the stretch.
    near = held.select("*", F.explode(F.array_distinct("words")).alias("key")) \
        .join(F.broadcast(keys), ["key", "kind"]).join(F.broadcast(notices), "notice") \
        .where("array_intersect(keys, words)[0] = key") \
        .where(F.expr(f"""aggregate(array_intersect(map_keys(weights), words), 0D,
            (s, t) -> s + weights[t] * weights[t]) >= {LEAST_COSINE ** 2 - 1e-9}D"""))
    # The norm of a run is at least that of its words taken singly, which is quick to compute.
    runs = near.select("doc_id", "license", "all_words", F.expr(f"""flatten(transform(
            array(transform(transform(words, w -> named_struct('term', w, 'idf', CASE {idf} ELSE {unknown!r}D END)),
                w -> named_struct('term', w.term, 'idf', w.idf, 'part', w.idf * coalesce(weights[w.term], 0D)))),
            parts -> filter(transform(
                filter(sequence(0, starts - 1), i -> i + least(size, all_words) <= size(words)),
                i -> named_struct('begin', first + i, 'run', slice(parts, i + 1, size))),
                r -> aggregate(r.run, named_struct('dot', 0D, 'squares', 0D), (s, w) -> named_struct(
                    'dot', s.dot + w.part, 'squares', s.squares + w.idf * w.idf),
                    s -> s.dot * s.dot >= {LEAST_COSINE ** 2 - 1e-9}D * s.squares))))""").alias("runs")) \
        .select("doc_id", "license", "all_words", F.inline_outer("runs"))
    runs = runs.withColumn("cosine", F.expr("""
        aggregate(run, 0D, (s, w) -> s + w.part) / sqrt(aggregate(array_distinct(run), 0D,
            (s, d) -> s + pow(d.idf * size(filter(run, w -> w.term = d.term)), 2)))"""))
    return runs \
        .where(F.col("cosine") >= LEAST_COSINE) \
        .select("doc_id", "all_words", "license", "begin", (F.col("begin") + F.size("run")).alias("end"), "cosine")


def find_licenses(files: DataFrame) -> DataFrame:
    """The licence of each file: ``doc_id``, ``license``, ``cosine``, ``inherited_from``.

    ``files`` needs ``doc_id`` (unique, not NULL), ``path`` (parts joined by ``/``) and
    ``text``; other columns are ignored. ``license`` is that of the most similar notice
    in the file (ties: the licence whose notices cover more words, then the first by
    name), else that of the nearest directory with a licence file (one named so, such as
    LICENSE or COPYING.txt, or a full licence text under any name), which
    ``inherited_from`` then names, else NULL. If licence files of one directory
    disagree, the most similar one counts. NULL and empty texts hold no notice and can
    inherit; a NULL path inherits nothing. An empty table gives an empty result.
    """
    files = files.select("doc_id", "path", "text")
    close = similar_runs(files).groupBy("doc_id", "all_words", "license").agg(
        F.max("cosine").alias("cosine"), F.collect_set(F.struct("begin", "end")).alias("spans"))
    spans = covered("spans")
    own = staged(close.groupBy("doc_id", "all_words").agg(
        F.min(F.struct((-F.round("cosine", 9)).alias("far"), (-F.expr(spans)).alias("fewer"), "license", "cosine")).alias("best"),
        F.flatten(F.collect_list("spans")).alias("spans"))
        .select("doc_id", "best.license", "best.cosine",
                F.expr(f"{spans} >= greatest({FULL_TEXT_WORDS}, {FULL_TEXT_SHARE} * all_words)").alias("is_full_text")), "notices")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    placed = files.select("doc_id", folder.alias("folder"), F.col("path").rlike(LICENCE_FILE_NAME).alias("is_named"))
    holders = placed.join(own, "doc_id").where("is_named OR is_full_text").select(F.col("folder").alias("above"), "license", "cosine")
    covering = holders.groupBy("above").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best")) \
        .select("above", F.col("best.license").alias("covering"))
    # Each directory is looked up once, however many files it holds.
    ancestors = placed.select("folder").where("folder IS NOT NULL").distinct().select("folder", F.explode(F.expr(
        "transform(sequence(0, size(split(folder, '/'))), n -> array_join(slice(split(folder, '/'), 1, n), '/'))")).alias("above"))
    inherited = ancestors.distinct().join(covering, "above").groupBy("folder") \
        .agg(F.max_by(F.struct("above", "covering"), F.length("above")).alias("near")).select("folder", "near.*")
    return placed.join(own.drop("is_full_text"), "doc_id", "left").join(inherited, "folder", "left").select(
        "doc_id", F.coalesce("license", "covering").alias("license"), "cosine",
        F.when(F.col("license").isNull(), F.col("above")).alias("inherited_from"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of each row of ``documents``, with its source as its directory."""
    return find_licenses(documents(spark, folder).withColumn("path", F.concat_ws("/", "source", "doc_id")))
