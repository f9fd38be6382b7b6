"""License notices in texts, found by MinHash over text windows and confirmed on their shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.session import Stage

_GNU = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any "
        "later version.")
_GNU_SHORT = "This work is licensed under the GNU {}General Public License, version {}."
_CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:")
_BSD_CLAUSES = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"

#: Published wordings of common licences and rights statements.
NOTICES = {
    "AGPL-3.0": [_GNU_SHORT.format("Affero ", "3"), _GNU.format("program", ":", "Affero ", ",", "3")],
    "all-rights-reserved": ["All rights reserved."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [_BSD + _BSD_CLAUSES + _BSD_END],
    "BSD-3-Clause": [
        "Released under the BSD License.",
        _BSD,
        _BSD + _BSD_CLAUSES + "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission. " + _BSD_END,
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", _CC.format("")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", _CC.format("-NonCommercial")],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", _CC.format("-NonCommercial-NoDerivatives")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", _CC.format("-NonCommercial-ShareAlike")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", _CC.format("-NoDerivatives")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", _CC.format("-ShareAlike")],
    "GPL-2.0": [_GNU_SHORT.format("", "2"), _GNU.format("program", ";", "", ";", "2")],
    "GPL-3.0": [_GNU_SHORT.format("", "3"), _GNU.format("program", ":", "", ",", "3")],
    "LGPL-2.1": [_GNU_SHORT.format("Lesser ", "2.1"), _GNU.format("library", ";", "Lesser ", ";", "2.1")],
    "LGPL-3.0": [_GNU_SHORT.format("Lesser ", "3"), _GNU.format("program", ":", "Lesser ", ",", "3")],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: Words to a shingle, MinHash bands of one value each, and the most template shingles to broadcast.
SHINGLE, BANDS, MOST_BROADCAST = 3, 32, 1_000_000


def notice_table(spark: SparkSession, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """The templates to look for, one row each: ``(license, template)``."""
    return spark.createDataFrame([(k, t) for k, texts in notices.items() for t in texts],
                                 "license string, template string")


def word_shingles(text: Column) -> Column:
    """Runs of three words of the lower-cased text; marks and white space only part words."""
    words = F.split(F.regexp_replace(F.lower(text), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""), r"[^\p{L}\p{N}]+")
    return F.arrays_zip(*[F.slice(words, i + 1, F.greatest(F.size(words) - SHINGLE + 1, F.lit(0))).alias(f"w{i}")
                          for i in range(SHINGLE)])


def _shingles(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """One row per shingle: ``keys``, the place of its first word, and its hash."""
    return df.select(*keys, F.posexplode(word_shingles(F.col(text)))).select(
        *keys, F.col("pos").alias("place"), F.xxhash64(*[F.col(f"col.w{i}") for i in range(SHINGLE)]).alias("shingle"))


def _signatures(rows: DataFrame, *keys: str) -> DataFrame:
    """MinHash values of each combination of ``keys``, one row per band."""
    least = rows.groupBy(*keys).agg(*[F.min(F.xxhash64("shingle", F.lit(i))).alias(f"m{i}") for i in range(BANDS)])
    return least.select(*keys, F.posexplode(F.array(*[f"m{i}" for i in range(BANDS)])).alias("band", "least"))


def _siblings(templates: DataFrame, percent: int) -> DataFrame:
    """Templates that the wording of another licence would pass for: ``(notice, tells, wider)``.

    ``tells`` has, for each such wording, the shingles of the template that it lacks. A wording that
    lacks none holds the whole template and is listed in ``wider``.
    """
    own = templates.select("license", "notice", "size", "shingle").distinct()
    other = own.select(F.col("license").alias("other"), F.col("notice").alias("rival"), "shingle")
    pairs = (own.join(other, "shingle").where("license <> other").groupBy("notice", "rival", "size").count()
             .where(F.col("count") * 100 >= F.col("size") * percent).select("notice", "rival"))
    lacking = (pairs.join(own.select("notice", "shingle"), "notice")
               .join(other.select("rival", "shingle", F.lit(True).alias("held")), ["rival", "shingle"], "left")
               .groupBy("notice", "rival").agg(F.collect_list(F.when(F.col("held").isNull(), F.col("shingle"))).alias("tell")))
    return lacking.groupBy("notice").agg(F.collect_list(F.when(F.size("tell") > 0, F.col("tell"))).alias("tells"),
                                         F.collect_list(F.when(F.size("tell") == 0, F.col("rival"))).alias("wider"))


def _without_parts(found: DataFrame, templates: DataFrame) -> DataFrame:
    """Drop findings that are part of a found notice of another licence, which holds their whole template."""
    widths = templates.select(F.col("notice").alias("rival"), F.col("width").alias("block")).distinct()
    parts = found.select("notice", F.explode("wider").alias("rival")).distinct().join(widths, "rival")
    whole = (parts.select("rival", "block").distinct().join(
        found.select("doc_id", F.col("notice").alias("rival"), F.col("first_word").alias("a"), F.col("last_word").alias("b")), "rival")
        .withColumn("at", F.explode(F.expr("sequence(a div block, b div block)"))))
    hidden = (found.join(parts, "notice").withColumn("middle", F.expr("(first_word + last_word) div 2"))
              .withColumn("at", F.expr("middle div block")).join(whole, ["doc_id", "rival", "block", "at"])
              .where("middle between a and b")
              .select("doc_id", "notice", "window").distinct())
    return found.join(hidden, ["doc_id", "notice", "window"], "left_anti")


def scan_licenses(docs: DataFrame, notices: DataFrame, percent: int = 80) -> DataFrame:
    """Licences whose template is contained in a text: ``percent`` of its distinct shingles or more.

    Returns ``(doc_id, license, containment, first_word, last_word)``, the best place of each
    licence in each document, with word places from 0. Documents without a notice, null and empty
    texts give no row; copies of a row give one finding. Templates of fewer than three words have
    no shingle and are never found.

    Only shingles that occur in some template can count, so all others are dropped in the scan.
    Texts are covered by windows that overlap by half and are at least twice as long as the
    templates they are for, so that every notice lies wholly in one. A notice that makes up a
    quarter of a window's template shingles shares one of 32 MinHash values with its template with
    a chance above 0.9999; candidates are then confirmed on their exact shingles.

    Licences of one family differ in few words. Where the wording of another licence would pass for
    a template, at least half of the shingles that tell the two apart must be there as well. Where
    it holds the whole template, only the longer notice is reported.
    """
    spark = docs.sparkSession
    stage = Stage(spark, "licenses")
    listed = notices.select("license", "template", F.xxhash64("license", "template").alias("notice"))
    templates = _shingles(listed, "template", "license", "notice")
    sizes = templates.groupBy("license", "notice").agg(
        F.countDistinct("shingle").alias("size"), (F.max("place") + SHINGLE).alias("words"))
    # windows of 16, 32, 64 ... words
    sizes = sizes.withColumn("width", F.pow(F.lit(2), F.greatest(F.lit(4), F.ceil(F.log2("words")) + 1)).cast("int"))
    templates = stage.put(templates.join(sizes, ["license", "notice"]), "templates")
    siblings = stage.put(_siblings(templates, percent), "siblings")
    known = templates.select("shingle").distinct()
    widths = [r["width"] for r in templates.select("width").distinct().orderBy("width").collect()]
    if known.count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    hits = stage.put(_shingles(docs, "text", "doc_id").join(known, "shingle"), "hits")

    half = F.col("width") / 2
    in_windows = (hits.withColumn("width", F.explode(F.array(*map(F.lit, widths)) if widths else F.array().cast("array<int>")))
                  .withColumn("window", F.explode(F.array(F.floor(F.col("place") / half), F.floor(F.col("place") / half) - 1))))
    near = (_signatures(in_windows, "doc_id", "width", "window")
            .join(_signatures(templates, "license", "notice", "width", "size"), ["width", "band", "least"])
            .select("doc_id", "width", "window", "license", "notice", "size").distinct())
    found = (near.join(in_windows, ["doc_id", "width", "window"])
             .join(templates.select("notice", "shingle").distinct(), ["notice", "shingle"])
             .groupBy("doc_id", "license", "notice", "window", "size")
             .agg(F.collect_set("shingle").alias("common"), F.min("place").alias("first_word"),
                  (F.max("place") + SHINGLE - 1).alias("last_word"))
             .where(F.size("common") * 100 >= F.col("size") * percent)
             .join(siblings, "notice", "left")
             .where(F.coalesce(F.forall("tells", lambda t: F.size(F.array_intersect(t, "common")) * 2 >= F.size(t)), F.lit(True)))
             .withColumn("containment", F.size("common") / F.col("size")).drop("common", "tells"))
    found = _without_parts(stage.put(found, "found"), templates)
    best = F.struct("containment", -F.col("first_word"), "last_word")
    return (found.groupBy("doc_id", "license").agg(F.max(best).alias("best"))
            .select("doc_id", "license", "best.containment", (-F.col("best.col2")).alias("first_word"), "best.last_word"))
