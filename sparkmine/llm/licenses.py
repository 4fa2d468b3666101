"""License scans: which licence a file states, or takes over from a directory above it.

Every file is compared with licence notices, usual file headers and full licence
texts by the cosine of their TF-IDF vectors: as a whole, line by line, and in runs
of words as long as the notice, which may begin within a line and go over several.
A part can only be similar enough if it holds one of a few telling words of the
notice, so all other text is passed over. SPDX tags name their licence themselves.
A file that is nothing but a licence holds for its directory, and a file without
a notice of its own takes the licence of the nearest directory above it.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import save, spread_if_small

#: What the GNU licences ask to put at the start of each file.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, "
    "either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. "
    "You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
)

#: Usual notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work, CC0 1.0"),
]

#: Usual headers of source files, by SPDX identifier.
HEADERS = [
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
]

#: Code mostly follows a header, so a file is nothing but a header only from this cosine on.
ALONE = 0.95

#: Full licence texts, one file each, named by SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")

#: Notices of more words are compared with whole files and lines only.
RUN = 400

#: From so many words on, a notice is a header or a full text and tells more than a sentence that several licences may share.
LONG = 40

_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?\)*"

#: A tag that names the licence of its file, alone or as an expression.
TAG = rf"SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)"

#: Least cosine at which a line counts as a notice.
SIMILAR = 0.75


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def known_notices() -> list[tuple[str, str]]:
    """The notices, the headers and the full licence texts."""
    return NOTICES + HEADERS + [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """The notices as a table of license, notice (its number) and word with tf and at (its first place)."""
    names, texts = F.array(*(F.lit(n) for n, _ in notices)), F.array(*(F.lit(t) for _, t in notices))
    listed = spark.range(1).select(F.posexplode(F.arrays_zip(names.alias("license"), texts.alias("text"))).alias("notice", "n"))
    return listed.select("notice", "n.license", F.posexplode(words_of(F.col("n.text"))).alias("at", "word")).groupBy("notice", "license", "word").agg(F.count("*").alias("tf"), F.min("at").alias("at"))


def tagged(files: DataFrame) -> DataFrame:
    """path, license and whole (there is nothing else) of the files with an SPDX tag."""
    named = files.where(F.col("text").contains("SPDX-License-Identifier:")).withColumn("license", F.regexp_extract("text", TAG, 1)).where("license != ''")
    return named.select("path", "license", (F.size(words_of(F.regexp_replace("text", TAG, ""))) == 0).alias("whole"))


def find_notices(files: DataFrame, notices: list[tuple[str, str]] | None = None, similar: float = SIMILAR) -> DataFrame:
    """The best licence notice of each file that has one.

    Returns path, license, similarity and whole (the file is nothing but the
    notice). A word's weight is its count times log((1 + files) / (1 + files
    with it)) + 1, over all files; words that no notice has weigh as if no file
    had them. An SPDX tag comes before headers and full texts, these before
    single sentences. Among equally similar notices the first by name wins. Null
    texts have no notice.
    """
    spark = files.sparkSession
    notices = known_notices() if notices is None else notices
    listed = notice_table(spark, notices).collect()
    vocabulary = sorted({r.word for r in listed})
    words = words_of(F.col("text"))
    values = lambda rows, schema: spark.range(1).select(F.explode(F.split(F.lit("\n".join(rows)), "\n")).alias("row")).select(F.from_csv("row", schema).alias("r")).select("r.*")
    read = files.select("path", "text").where("text IS NOT NULL")
    seen = read.select(F.explode(F.array_distinct(words)).alias("word"))
    known = values(vocabulary, "word string")
    counts = {r.word: r["n"] for r in seen.join(F.broadcast(known), "word").groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = read.count()
    weight = {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1 for w in vocabulary}
    unknown = math.log(1 + total) + 1

    found: dict[tuple[int, str], list] = {}
    for r in listed:
        found.setdefault((r.notice, r.license), []).append(r)
    needed, entries, anchors = set(), [], set()
    for (notice, name), rows in found.items():
        size = sum(r.tf for r in rows)
        alone = ALONE if notices[notice] in HEADERS else similar
        norm = math.sqrt(sum((r.tf * weight[r.word]) ** 2 for r in rows))
        share = {r.word: r.tf * weight[r.word] / norm for r in rows}
        left = 1.0  # squared share of the words not yet passed; without the words so far, no more than its root can be reached
        for r in sorted(rows, key=lambda r: (counts.get(r.word, 0) / share[r.word] ** 2, -share[r.word], r.word)):
            if left >= similar**2 * (1 - 1e-9):
                needed.add(r.word)
                if size <= RUN:
                    anchors.add((r.word, r.at, size))
            left -= share[r.word] ** 2
            entries.append(f"{notice},{name},{int(size >= LONG)},{alone},{r.word},{share[r.word]!r}")
    table = values(entries, "notice int, license string, long int, alone double, word string, share double")
    weights = values([f"{w},{v!r}" for w, v in weight.items()], "word string, idf double")

    heavy = F.split(F.lit(" ".join(sorted(needed))), " ")
    able = save(read.where(F.arrays_overlap(words, heavy)).withColumn("file", F.monotonically_increasing_id()), "licensed")
    # A run begins where the notice would if the telling word stood at its place.
    places = values([f"{w},{at},{size}" for w, at, size in sorted(anchors)], "word string, before int, size int")
    hits = able.select("file", F.posexplode(words).alias("at", "word")).join(F.broadcast(places), "word")
    runs = hits.groupBy("file").agg(F.collect_set(F.struct(F.greatest(F.col("at") - F.col("before"), F.lit(0)).alias("start"), "size")).alias("runs"))
    parts = F.concat(F.array(words), F.transform(F.split("text", "\n"), words_of), F.transform(F.coalesce("runs", F.array()), lambda r: F.slice(words, r["start"] + 1, r["size"])))
    units = able.join(runs, "file", "left").select("path", "file", F.posexplode(parts).alias("part", "words")).where(F.arrays_overlap("words", heavy))
    terms = units.select("path", "file", "part", F.explode("words").alias("word")).groupBy("path", "file", "part", "word").agg(F.count("*").alias("tf"))
    weighed = terms.join(F.broadcast(weights), "word", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(unknown)))
    matched = F.broadcast(table.groupBy("word").agg(F.collect_list(F.struct("notice", "license", "long", "alone", "share")).alias("notices")))
    norms = weighed.groupBy("file", "part").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dots = (
        weighed.join(matched, "word").select("path", "file", "part", "w", F.inline("notices"))
        .groupBy("path", "file", "part", "notice", "license", "long", "alone").agg(F.sum(F.col("w") * F.col("share")).alias("dot"))
    )
    scored = dots.join(norms, ["file", "part"]).withColumn("similarity", F.col("dot") / F.col("norm")).where(F.col("similarity") >= similar)
    scored = scored.select("path", "license", "similarity", F.col("long").alias("rank"), ((F.col("part") == 0) & (F.col("similarity") >= F.col("alone"))).alias("whole"))
    scored = scored.unionByName(tagged(read).select("path", "license", F.lit(1.0).alias("similarity"), F.lit(2).alias("rank"), "whole"))
    best = F.min_by(F.struct("license", "similarity"), F.struct(-F.col("rank"), -F.round("similarity", 9), F.col("license")))
    return scored.groupBy("path").agg(best.alias("best"), F.max("whole").alias("whole")).select("path", "best.license", "best.similarity", "whole")


def scan_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None, similar: float = SIMILAR) -> DataFrame:
    """Licence of every file: its own notice's, or that of the nearest directory above with a licence file.

    ``files`` has path, with ``/`` between directories, and text. Returns path,
    license, similarity (null if taken over), origin (``notice``, ``directory`` or
    ``none``) and directory (where the licence was taken from). Of several licence
    files in a directory, the most similar one holds, then the first by path.
    Rows with equal paths share their result; a null path takes over nothing.
    """
    own = save(find_notices(files, notices, similar), "notices")
    above = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    best = F.min_by("license", F.struct(-F.col("similarity"), F.col("path")))
    holders = own.where("whole").groupBy(above(F.col("path")).alias("holder")).agg(best.alias("taken"))
    folders = files.select(above(F.col("path")).alias("folder")).where("folder IS NOT NULL").distinct()
    parts = F.split("folder", "/")
    chain = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        folders.select("folder", F.explode(chain).alias("holder")).join(holders, "holder")
        .groupBy("folder").agg(F.max_by(F.struct("holder", "taken"), F.length("holder")).alias("from"))
    )
    nearest = spread_if_small(save(nearest, "directory-licenses"))
    all_files = files.select("path", above(F.col("path")).alias("folder"))
    told = all_files.join(own, "path", "left").join(nearest, "folder", "left")
    origin = F.when(F.col("license").isNotNull(), "notice").when(F.col("from").isNotNull(), "directory").otherwise("none")
    return told.select(
        "path", F.coalesce("license", "from.taken").alias("license"), "similarity", origin.alias("origin"), F.when(F.col("license").isNull(), F.col("from.holder")).alias("directory")
    )
