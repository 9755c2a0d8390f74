"""Finding licence texts and notices in documents.

Documents are cut into overlapping windows of word shingles. A window and a
licence template are compared by MinHash bands first; templates that agree in
a band are then checked shingle by shingle.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.columns import let, order_masks

SHINGLE = 5
LEAST_CONTAINED = 0.8
# Chance, at most, that no band of a window agrees with a template that it holds.
MISSED = 1e-4

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution.")
BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission.")
BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""


def gnu_notice(work: str, kind: str, version: str) -> str:
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


def with_bullets(text: str) -> list[str]:
    """``text`` with its clauses numbered, and with bullets instead."""
    return [text, re.sub(r"\b[1-9]\. ", "* ", text)]


# Notices and the opening or whole texts of common licences, as their publishers word them.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", gnu_notice("program", "General", "2")],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", gnu_notice("program", "General", "3")],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", gnu_notice("program", "Affero General", "3")],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1", *(gnu_notice(work, "Lesser General", "2.1") for work in ("library", "program"))],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", *(gnu_notice(work, "Lesser General", "3") for work in ("library", "program"))],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC0-1.0": [
        "Released under CC0 1.0 Universal", "Licensed under CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    # The opening alone does not tell which of the BSD licences follows.
    "BSD": [BSD_OPENING],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", *with_bullets(f"{BSD_OPENING}: {BSD_CLAUSES} {BSD_END}")],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", *with_bullets(f"{BSD_OPENING}: {BSD_CLAUSES} {BSD_THIRD} {BSD_END}")],
    "ISC": [
        "Licensed under the ISC License", "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

# Words without case, marks between them left out.
SEPARATORS = r"[^\p{L}\p{N}]+"


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def window_levels(longest: int) -> list[tuple[int, int, int]]:
    """(longest template, window, step) in shingles: a template of a level lies whole in one of its windows."""
    levels, size = [], 3
    while not levels or levels[-1][0] < longest:
        levels.append((size, 2 * size, size + 1))
        size *= 4
    return levels


def bands_needed(level: int, levels: list[tuple[int, int, int]]) -> int:
    """One-row bands that keep the chance of a miss below MISSED for the level's shortest template."""
    shortest = levels[level - 1][0] + 1 if level else 1
    similarity = LEAST_CONTAINED * shortest / levels[level][1]
    return math.ceil(math.log(MISSED) / math.log(1 - similarity))


def marker_words(template: str) -> set[str]:
    """Words of which a text must hold at least one to hold enough of the template's shingles."""
    words = words_of(template)
    left = [set(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))]
    most, found = LEAST_CONTAINED * len(left), set()
    while len(left) >= most:
        best = max(sorted({w for x in left for w in x}), key=lambda w: (len(w) > 6, sum(w in x for x in left), len(w)))
        found.add(best)
        left = [x for x in left if best not in x]
    return found


def shingles(words: Column) -> Column:
    """Hash of each run of SHINGLE words; none for fewer words."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))
    return F.when(F.size(words) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>"))


def signature(hashes: Column, bands: int) -> Column:
    """The first hash in each of ``bands`` orders, which are one order with different bits flipped."""
    return let(F.transform(hashes, lambda h: F.xxhash64(h)), lambda x: F.transform(
        F.array(*map(F.lit, order_masks(bands))), lambda m: F.array_min(F.transform(x, lambda h: h.bitwiseXOR(m)))))


def word_array(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """doc_id, license, contained, first_word: the licences that a document states, each once.

    ``contained`` is the largest share of a template's 5-word shingles found in
    one window, at least 0.8; ``first_word`` is where the first such window
    begins. Licences share much of their wording: a template whose found shingles
    all belong to another one, of which more is found, is not reported. ``templates`` gives texts of at least five words by licence; they are
    the query set held against all of ``docs`` (doc_id, text; other columns are
    ignored). Null and short texts and empty tables give no rows; repeated rows
    count once, and documents without an id are reported under null.
    """
    texts = [(name, text) for name, of in (templates or TEMPLATES).items() for text in of]
    levels = window_levels(max(len(words_of(t)) for _, t in texts))
    of_level = lambda n: next(i for i, (longest, _, _) in enumerate(levels) if n <= longest)
    rows = [(name, text, of_level(max(1, len(set(zip(*[words_of(text)[k:] for k in range(SHINGLE)], strict=False)))))) for name, text in texts]
    known = docs.sparkSession.createDataFrame(rows, "license string, template string, level int").select(
        "license", "template", "level", F.array_distinct(shingles(word_array(F.col("template")))).alias("wanted"))
    markers = sorted({w for _, t in texts for w in marker_words(t)})
    split = docs.where(F.lower("text").rlike("|".join(markers))).select("doc_id", F.xxhash64("text").alias("text_hash"), word_array(F.col("text")).alias("words"))
    found = []
    for level, (_, window, step) in enumerate(levels):
        if not any(r[2] == level for r in rows):
            continue
        bands = bands_needed(level, levels)
        # Only windows with a marker word can hold a template.
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0)), F.lit(step))
        windows = split.where(F.size("words") >= SHINGLE).select("doc_id", "text_hash", F.explode(F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.slice("words", i + 1, window + SHINGLE - 1).alias("words")))).alias("w"))
        marked = windows.where(F.arrays_overlap("w.words", F.array(*map(F.lit, markers)))).select("doc_id", "text_hash", "w.start", shingles(F.col("w.words")).alias("held"))
        windows = marked.withColumn("bands", signature(F.col("held"), bands))
        wanted = known.where(F.col("level") == level).withColumn("wanted_bands", signature(F.col("wanted"), bands))
        agree = F.exists(F.zip_with("bands", "wanted_bands", lambda a, b: a == b), lambda same: same)
        found.append(windows.join(F.broadcast(wanted), agree).select(
            "doc_id", "text_hash", "license", "template", "start", F.size("wanted").alias("n"), F.array_intersect("held", "wanted").alias("shared")))
    checked = reduce(DataFrame.unionByName, found).where(F.size("shared") >= LEAST_CONTAINED * F.col("n"))
    each = checked.groupBy("doc_id", "text_hash", "license", "template").agg(
        F.max(F.size("shared") / F.col("n")).alias("contained"), F.min("start").alias("start"), F.max_by("shared", F.size("shared")).alias("shared"))
    stated = each.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("license", "contained", "start", "shared")).alias("all"))
    part_of = lambda x, y: (F.size(y["shared"]) > F.size(x["shared"])) & (F.size(F.array_except(x["shared"], y["shared"])) == 0)
    best = stated.select("doc_id", F.explode(F.filter("all", lambda x: ~F.exists("all", lambda y: part_of(x, y)))).alias("of"))
    return best.groupBy("doc_id", "of.license").agg(F.max("of.contained").alias("contained"), F.min("of.start").alias("first_word"))
