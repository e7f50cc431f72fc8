"""Licences of the files in a source tree.

Every file is compared with short licence statements, standard headers and full
licence texts by the cosine of their TF-IDF vectors. Only the words count, so
line breaks and comment signs within a notice make no difference. A file without
a notice of its own inherits the licence of the nearest directory above it that
has a licence file. All work is done by Spark's own functions.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finrec.sources.storage import ensure_checkpoint_dir

#: Names by SPDX identifier, as they stand in statements such as "Licensed under the MIT License".
NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("GPL-1.0", "the GNU General Public License, version 1"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.0", "the GNU Library General Public License, version 2"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-1.1", "the Mozilla Public License, version 1.1"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    *[(f"CC-{k}-{v}", f"CC {k} {v}") for k in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for v in ("3.0", "4.0")],
]
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License"
    " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_ONLY = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License"
    " version {} as published by the Free Software Foundation."
)
#: Headers of source files by SPDX identifier.
HEADERS = [
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with"
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this"
        " file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    (
        "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at"
        " http://www.boost.org/LICENSE_1_0.txt)",
    ),
    *[
        (licence, header.format(kind, version))
        for licence, kind, version in [
            ("GPL-1.0", "General", "1"),
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.0", "Library General", "2"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        ]
        for header in (_GNU, _GNU_ONLY)
    ],
]
TEXTS = [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
NOTICES = [(licence, f"{verb} under {name}.") for licence, name in NAMES for verb in ("Licensed", "Released")] + HEADERS + TEXTS
NOTICE_SCHEMA = "licence string, notice string"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: Notices of fewer words are statements, found by runs of two words, others by runs of five.
STATEMENT, HEADER = 20, 100


def _words(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, n: int) -> Column:
    """The place and hash of the ``n`` words from each word on."""
    return F.transform(
        words, lambda w, i: F.struct(i.alias("at"), F.xxhash64(F.lit(n), w, *[F.get(words, i + k) for k in range(1, n)]).alias("run"))
    )


def _needed(notice: str, n_words: int) -> list[str]:
    """Words that tell a short notice from that of another licence or version: numbers and, in statements, capitals."""
    if n_words >= HEADER:
        return []
    return sorted({w.lower() for w in re.findall(r"[^\W_]+", notice) if w.isdigit() or (n_words < STATEMENT and len(w) > 1 and w.isupper())})


def own_licences(files: DataFrame, notices: DataFrame, least: float = 0.75) -> DataFrame:
    """The closest notice of each file that has one: (``path``, ``licence``, ``score``).

    Runs of words that a file shares with a notice show where in the file the
    notice would start; as many words from there on as the notice has are
    compared with it. At least a tenth of the notice's runs must be there.
    Words are weighted by how few files have them. A word that no notice has
    weighs as much as one found in every tenth file.
    """
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    known = notices.select("licence", "notice", F.explode(F.array(_words("notice"))).alias("words"))
    known = [r for r in known.select("*", _runs(F.col("words"), 2).alias("two"), _runs(F.col("words"), 5).alias("five")).collect() if r.words]
    vocabulary = sorted({w for r in known for w in r.words})
    # Exploding an array of one keeps the words from being split anew for every use of them.
    texts = files.select("path", F.explode(F.array(_words("text"))).alias("words"))
    in_files = texts.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))).alias("word"))
    n_files, rarity = files.count(), {r["word"]: r["count"] for r in in_files.groupBy("word").count().collect()}
    weight = {w: log((n_files + 1) / (rarity.get(w, 0) + 1)) + 0.1 for w in vocabulary}

    seeds, about, vectors = [], [], []
    for k, r in enumerate(known):
        n, size = (2 if len(r.words) < STATEMENT else 5), len(r.words)
        runs = (r.two if n == 2 else r.five)[: max(1, size - n + 1)][:: max(1, size // 100)]
        seeds += [(k, s.run, s.at, size // 16 + 1, len(runs)) for s in runs]
        about.append((k, r.licence, size, _needed(r.notice, size)))
        there = {w: n * weight[w] for w, n in Counter(r.words).items()}
        length = sqrt(sum(x * x for x in there.values()))
        vectors += [(k, w, x / length) for w, x in there.items()]
    seeds_table = spark.createDataFrame(seeds, "notice int, run long, place int, slack int, n_runs int")
    about_table = spark.createDataFrame(about, "notice int, licence string, size int, needed array<string>")
    vector_table = spark.createDataFrame(vectors, "notice int, word string, there double")
    weight_table = spark.createDataFrame(list(weight.items()), "word string, weight double")

    wanted = sorted({s[1] for s in seeds})
    shared = F.concat(*[F.filter(_runs(F.col("words"), n), lambda x: x["run"].isin(wanted)) for n in (2, 5)])
    seen = texts.withColumn("shared", shared).where(F.size("shared") > 0)
    seen = seen.withColumn("file", F.monotonically_increasing_id()).checkpoint()
    start = F.col("at") - F.col("place")
    starts = (
        seen.select("file", F.inline("shared"))
        .join(F.broadcast(seeds_table), "run")
        .groupBy("file", "notice", F.floor(start / F.col("slack")).alias("near"))
        .agg(F.count_distinct("place").alias("n"), F.min(start).alias("start"), F.first("n_runs").alias("n_runs"))
        .where("n * 10 >= n_runs")
        .groupBy("file", "notice")
        .agg(F.max(F.struct("n", (-F.col("start")).alias("back"))).alias("best"))
        .select("file", "notice", F.greatest(-F.col("best.back"), F.lit(0)).alias("start"))
    )
    passages = (
        starts.join(F.broadcast(about_table), "notice")
        .join(seen.select("file", "path", "words"), "file")
        .select("path", "file", "notice", "licence", "needed", F.slice("words", F.col("start") + 1, F.col("size")).alias("words"))
        .where(F.size(F.array_except("needed", "words")) == 0)
    )
    here = F.count("*") * F.coalesce(F.first("weight"), F.log(F.lit(10.0)))
    scores = (
        passages.select("path", "file", "notice", "licence", F.explode("words").alias("word"))
        .join(F.broadcast(weight_table), "word", "left")
        .groupBy("path", "file", "notice", "licence", "word")
        .agg(here.alias("here"))
        .join(F.broadcast(vector_table), ["notice", "word"], "left")
        .groupBy("path", "file", "notice", "licence")
        .agg((F.sum(F.col("here") * F.coalesce("there", F.lit(0.0))) / F.sqrt(F.sum(F.col("here") ** 2))).alias("score"))
        .withColumn("score", F.round("score", 9))
        .where(F.col("score") >= least)
    )
    return scores.groupBy("path").agg(F.max(F.struct("score", "licence")).alias("best")).select("path", "best.licence", "best.score")


def _directory(path):
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, notices: DataFrame, least: float = 0.75) -> DataFrame:
    """The licence of every file, its own or inherited.

    ``files`` has ``path`` (parts joined by ``/``) and ``text``; whole texts are
    read. ``notices`` is a short table of (``licence``, ``notice``). Returns a
    row per path: ``path``, ``licence``, ``score`` (the cosine, null if
    inherited) and ``licence_dir``, the directory that an inherited licence comes
    from. Files without any licence have nulls. Of equally close licences the
    last by name counts. Null and empty texts have no notice; rows without a
    path are left out, repeated paths count as one file; other columns are ignored.
    """
    files = files.select("path", "text").where("path is not null")
    own = own_licences(files, notices, least).withColumn("directory", _directory("path"))
    granted = (
        own.where(F.col("path").rlike(LICENCE_FILE))
        .groupBy("directory")
        .agg(F.max(F.struct("score", "licence")).alias("best"))
        .select(F.col("directory").alias("licence_dir"), F.col("best.licence").alias("inherited"))
    )
    paths = files.select("path", _directory("path").alias("directory")).distinct()
    parts = F.filter(F.split("directory", "/"), lambda p: p != "")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(parts, 1, i), "/").alias("licence_dir")))
    nearest = (
        paths.select("directory").distinct()
        .select("directory", F.inline(above))
        .join(granted, "licence_dir")
        .groupBy("directory")
        .agg(F.max(F.struct("depth", "licence_dir", "inherited")).alias("found"))
    )
    return (
        paths.join(own.drop("directory"), "path", "left")
        .join(nearest, "directory", "left")
        .select(
            "path",
            F.coalesce("licence", "found.inherited").alias("licence"),
            "score",
            F.when(F.col("licence").isNull(), F.col("found.licence_dir")).alias("licence_dir"),
        )
    )
