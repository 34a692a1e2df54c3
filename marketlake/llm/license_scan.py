"""Licences of files, from their notices and from the directories above them.

A file's notice is every line of it that speaks of a licence, with and without
the lines next to them.  Each of these lines is also a notice by itself, and so
is the whole text of a licence file that has one.  Notices and the known licence texts become sparse TF-IDF
vectors, and a notice has the licence whose text has the highest cosine, if that
reaches ``min_cosine``.  The file takes the licence of its widest notice that has
one: whole text, lines with their neighbours, lines alone, single line.  A file without a licence of its own
inherits the one of the nearest directory above it that holds a licence file.

Document frequencies are those among the known texts, and statements of who
holds the copyright are left out.  So a file's licence depends on its own text
alone, not on the names in it or on the files scanned with it.  The known texts
are few however many files there are, so their weights are broadcast.
Directories are matched as distinct paths, not per file.

Everything is built-in functions and joins.

Defined results: a null text has no notice; a null path inherits nothing; of
equal cosines the licence first in the alphabet wins; of several licence files
in one directory, the one with the highest cosine counts, then the first path.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import attach, materialise

MIN_COSINE = 0.6
NOTICE_LINE = r"(?i)licen[cs]e|copyright|spdx|warrant(y|ies)|redistribut|permission is hereby|public domain|CC BY"
#: Who holds the copyright since when, up to the end of the line or of the statement.
COPYRIGHT = (
    r"(?i)(?:\bcopyright\b|©|\(c\))[ \t:,]*(?:\(c\)|©|copyright|\d{4}|by\b|<year>|\[yyyy\]|the [^\n]*?authors)[^\n]*?"
    r"(?=\n|$|\b(?:licen[cs]ed|released|distributed|dedicated|permission|redistribution|spdx|use of|this)\b)"
)
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"

#: Short notices as they stand in files, by SPDX identifier.
KNOWN_NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.'),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)

#: The header of source files under a GNU licence, and the names and versions to put in.
GNU_HEADER = "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of the {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)


def license_texts() -> list[tuple[str, str]]:
    """The full licence texts beside this module, by SPDX identifier.

    The GNU Affero licence differs from the GPL mostly by its name.  The GPL's text
    with that name stands in for it, so its licence files don't pass for the GPL."""
    files = sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda file: file.name)
    texts = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in files}
    affero = re.sub(r"(?i)\bGNU General Public License", "GNU Affero General Public License", texts["GPL-3.0"])
    return [*texts.items(), ("AGPL-3.0", affero)]


def known_notices(spark: SparkSession) -> DataFrame:
    """Short notices, headers of source files, identifier tags and full texts of
    the known licences, as (license, text)."""
    texts = [*KNOWN_NOTICES, *((name, GNU_HEADER.format(*terms)) for name, *terms in GNU_LICENSES), *license_texts()]
    texts += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in texts})]
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def words(text: Column) -> Column:
    """The words of a text without its copyright statements."""
    return F.filter(F.split(F.lower(F.regexp_replace(text, COPYRIGHT, " ")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def notices_of(path: Column, text: Column) -> Column:
    """An array of a file's notices (breadth, notice), the widest with breadth 0:
    for a licence file its whole text, then all lines that speak of a licence,
    with and without the lines next to them, then each of them; null when no
    line does."""
    every = F.split(text, "\n")
    lines = F.filter(every, lambda line: line.rlike(NOTICE_LINE))
    # A wrapped sentence can have its version on a line that names no licence.
    beside = F.zip_with(F.concat(F.array(F.lit("")), every), F.slice(every, 2, F.size(every)), lambda above, below: F.concat_ws("\n", above, below))
    passage = F.zip_with(every, beside, lambda line, near: F.when(F.concat_ws("\n", line, near).rlike(NOTICE_LINE), line))
    notice = lambda breadth, words: F.struct(F.lit(breadth).alias("breadth"), words.alias("notice"))
    whole = F.when(path.rlike(LICENSE_FILE), F.array(notice(0, text))).otherwise(F.array())
    joined = F.array(notice(1, F.array_join(passage, "\n")), notice(2, F.array_join(lines, "\n")))
    single = F.transform(F.array_distinct(lines), lambda line: notice(3, line))
    return F.when(text.rlike(NOTICE_LINE), F.concat(whole, joined, single))


def _weighted(terms: DataFrame, weights: DataFrame, rarest: Column, *keys: str) -> DataFrame:
    """(keys, word, weight) of the words of each text; a word that no known text
    has weighs as the rarest."""
    counted = terms.groupBy(*keys, "word").count().join(F.broadcast(weights), "word", "left")
    return counted.select(*keys, "word", ((1 + F.log("count")) * F.coalesce("idf", rarest)).alias("weight"))


def match_notices(files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, license, cosine) of the files with a notice that matches a known text.

    ``files`` has path and text; ``templates`` has license and text, and must be
    small enough for every executor."""
    found = files.where("path is not null").select("path", F.inline(notices_of(F.col("path"), F.col("text"))))
    notices = materialise(found.select("path", "breadth", F.sha2("notice", 256).alias("notice"), words(F.col("notice")).alias("words")))
    known_words = materialise(
        templates.withColumn("template", F.monotonically_increasing_id()).select("license", "template", F.explode(words(F.col("text"))).alias("word"))
    )
    total = templates.count()
    weights = materialise(
        known_words.groupBy("word")
        .agg(F.countDistinct("template").alias("texts"))
        .select("word", (F.log((1 + total) / (1 + F.col("texts"))) + 1).alias("idf"))
    )
    rarest = F.log(F.lit(1.0 + total)) + 1
    vectors = _weighted(known_words, weights, rarest, "license", "template")
    lengths = vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    known = materialise(
        vectors.join(lengths, "template")
        .groupBy("word")
        .agg(F.collect_list(F.struct("license", "template", (F.col("weight") / F.col("length")).alias("share"))).alias("uses"))
    )
    # Equal notices are compared once.
    terms = _weighted(notices.dropDuplicates(["notice"]).select("notice", F.explode("words").alias("word")), weights, rarest, "notice")
    sizes = terms.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = (
        terms.join(F.broadcast(known), "word")
        .select("notice", "weight", F.inline("uses"))
        .groupBy("notice", "license", "template")
        .agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    )
    best = (
        products.join(sizes, "notice")
        .select("notice", "license", F.round(F.col("product") / F.col("length"), 6).alias("cosine"))
        .groupBy("notice")
        .agg(F.min(F.struct((-F.col("cosine")).alias("less"), "license")).alias("best"))
        .where(-F.col("best.less") >= min_cosine)
    )
    # One notice can stand in a large part of all files.
    placed = notices.select("path", "breadth", "notice")
    return (
        attach(placed, "notice", materialise(placed.groupBy("notice").count()), best)
        .where("best is not null")
        .groupBy("path")
        .agg(F.min(F.struct("breadth", "best")).alias("first"))
        .select("path", "first.best.license", (-F.col("first.best.less")).alias("cosine"))
    )


def directory(path: Column) -> Column:
    """The directory of a path, with a slash at its end; empty at the top."""
    return F.regexp_replace(path, r"[^/]*$", "")


def _nearest_license(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """(directory, license, license_path) from the nearest directory at or above
    each of ``directories`` that ``licensed`` (directory, license, license_path)
    names."""
    parts = F.split("directory", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda depth: F.struct(
            depth.alias("depth"),
            F.when(depth == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, depth), "/"), F.lit("/"))).alias("above"),
        ),
    )
    # The top directory is above all others.
    every = directories.select("directory", F.inline(above))
    return (
        attach(every, "above", materialise(every.groupBy("above").count()), licensed.withColumnRenamed("directory", "above"))
        .where("license is not null")
        .groupBy("directory")
        .agg(F.max(F.struct("depth", "license", "license_path")).alias("nearest"))
        .select("directory", "nearest.license", "nearest.license_path")
    )


def scan_licenses(
    files: DataFrame, path_column: str = "path", text_column: str = "text", templates: DataFrame | None = None,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """One row per file: path, license (null when none applies), license_path
    (the file that states it) and cosine (null when inherited)."""
    files = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    templates = known_notices(files.sparkSession) if templates is None else templates
    own = materialise(match_notices(files, templates, min_cosine))
    licensed = (
        own.where(F.col("path").rlike(LICENSE_FILE))
        .groupBy(directory(F.col("path")).alias("directory"))
        .agg(F.min(F.struct((-F.col("cosine")).alias("less"), "path", "license")).alias("first"))
        .select("directory", "first.license", F.col("first.path").alias("license_path"))
    )
    paths = files.select("path", directory(F.col("path")).alias("directory"))
    directories = materialise(paths.where("directory is not null").groupBy("directory").count())
    inherited = _nearest_license(directories, licensed)
    found = paths.join(own.select("path", F.col("license").alias("own"), "cosine"), "path", "left")
    return (
        attach(found, "directory", directories, inherited)
        .select(
            "path", F.coalesce("own", "license").alias("license"),
            F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("license_path")).alias("license_path"), "cosine",
        )
    )
