"""Licence scan of source trees: TF-IDF similarity to templates, then inheritance by folder.

Runs on DataFrame functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual notices of common licences.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License"),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License",),
    # Both BSD licences begin with the first of these.
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted", "Released under the BSD 3-Clause License"),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"),
    "CC-BY-NC-4.0": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0"),
    "CC-BY-SA-4.0": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    "ISC": ("Licensed under the ISC License", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1"),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3"),
    "MIT": ("Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "proprietary": ("All rights reserved",),
}
# Further licences known by identifier only, so that none is taken for its neighbour.
IDENTIFIERS = ("CC0-1.0", "Unlicense")
# It says nothing about a licence that the same file names.
_RESERVED = "proprietary"
# Every notice of a licence has one of these words.
_NOTICE = r"licens|copyright|permi(t|ssion)|redistribution|reserved"
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"


def license_templates(spark: SparkSession) -> DataFrame:
    """``license, notice`` of the built-in templates."""
    named = [(name, f"SPDX-License-Identifier: {name}") for name in (*TEMPLATES, *IDENTIFIERS) if name != _RESERVED]
    return spark.createDataFrame([(name, notice) for name, notices in TEMPLATES.items() for notice in notices] + named, "license string, notice string")


def _plain(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), "licenc", "licens")


def _terms(text: Column) -> Column:
    """Words and version numbers; hyphens, line breaks and comment signs part them."""
    return F.regexp_extract_all(_plain(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _places(terms: Column) -> Column:
    """Where notice words stand, from 0."""
    return F.filter(F.transform(terms, lambda x, k: F.when(x.rlike(_NOTICE), k)), lambda k: k.isNotNull())


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _times(terms: Column, term: Column) -> Column:
    return F.size(terms) - F.size(F.array_remove(terms, term))


def _anchored(templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The weight of each term, in one row, and the templates once for each notice word in them.

    Terms weigh by how few templates have them.
    """
    notices = templates.select("license", "notice").distinct().withColumn("terms", _terms(F.col("notice"))).where(F.size("terms") > 0)
    holders = notices.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    weigh = lambda holders: F.log((F.col("total") + 1) / (holders + 1)) + 1
    weights = (
        holders.crossJoin(notices.agg(F.count(F.lit(1)).alias("total")))
        .agg(F.map_from_entries(F.collect_list(F.struct("term", weigh(F.col("holders"))))).alias("idf"), F.max(weigh(F.lit(1))).alias("rarest"))
    )
    norm = F.sqrt(_sum(F.transform("terms", lambda x: _times(F.col("terms"), x) * F.col("idf")[x] * F.col("idf")[x])))
    share = lambda x: _times(F.col("terms"), x) * F.col("idf")[x] / F.col("norm")
    places = _places(F.col("terms"))
    anchored = (
        notices.crossJoin(F.broadcast(weights)).withColumn("norm", norm)
        .select("license", F.size("terms").alias("length"), F.map_from_entries(F.transform(F.array_distinct("terms"), lambda x: F.struct(x, share(x)))).alias("shares"),
                F.explode(F.when(F.size(places) > 0, places).otherwise(F.sequence(F.lit(0), F.size("terms") - 1))).alias("anchor"))
    )
    return weights, anchored


def notice_licenses(files: DataFrame, templates: DataFrame, least: float = 0.6) -> DataFrame:
    """``path, license, similarity``: the template nearest to any licence notice in each file.

    Wherever a word of licence notices stands, each template is laid over the text so
    that one of its own such words meets it, and compared with as many terms as it has;
    line breaks don't matter.  Terms of no template weigh as the rarest.  Files without
    a notice of cosine ``least`` or more are left out.  A licence that is named counts
    before reserved rights; of equally near templates the first by name counts.
    """
    weights, anchored = _anchored(templates)
    longest = anchored.agg(F.max("length").alias("longest"))
    terms = files.where(_plain(F.col("text")).rlike(_NOTICE)).select("path", _terms(F.col("text")).alias("terms"))
    around = (
        terms.select("path", "terms", F.explode(_places(F.col("terms"))).alias("place")).crossJoin(F.broadcast(longest))
        .withColumn("first", F.greatest(F.lit(0), F.col("place") - F.col("longest")))
        .select("path", (F.col("place") - F.col("first")).alias("place"), F.slice("terms", F.col("first") + 1, 2 * F.col("longest")).alias("terms"))
        .crossJoin(F.broadcast(weights))
        .select("path", "place", "terms", F.transform("terms", lambda x: F.coalesce(F.col("idf")[x], F.col("rarest"))).alias("weights"))
    )
    start = F.col("place") - F.col("anchor")
    cut = lambda c: F.slice(c, F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0)))
    windows = around.crossJoin(F.broadcast(anchored)).select("path", "license", "shares", cut("terms").alias("terms"), cut("weights").alias("weights"))
    dot = _sum(F.zip_with("terms", "weights", lambda x, w: w * F.coalesce(F.col("shares")[x], F.lit(0.0))))
    size = F.sqrt(_sum(F.zip_with("terms", "weights", lambda x, w: w * w * _times(F.col("terms"), x))))
    near = windows.select("path", "license", F.round(dot / size, 6).alias("similarity")).where(F.col("similarity") >= least)
    best = F.min(F.struct((F.col("license") == _RESERVED).alias("r"), (-F.col("similarity")).alias("d"), "license"))
    return near.groupBy("path").agg(best.alias("b")).select("path", F.col("b.license").alias("license"), (-F.col("b.d")).alias("similarity"))


def scan_licenses(files: DataFrame, templates: DataFrame, least: float = 0.6) -> DataFrame:
    """``files`` with ``license`` and ``license_from``: ``notice``, ``folder`` or null.

    A file has the licence of its own notice, else that of the nearest folder above it
    whose licence file (LICENSE, COPYING or NOTICE with any ending) has one.  If a
    folder has several, the first by name counts.

    ``files`` needs ``path`` (parts separated by ``/``) and ``text``; further columns are
    passed on, but for those that the two new ones replace.  Files without a path, a notice or a licensed folder get null.  Repeated
    rows are returned each.
    """
    found = notice_licenses(files.where("path is not null"), templates, least)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    granted = found.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.min("license").alias("granted"))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(k.alias("depth"), F.array_join(F.slice(parts, F.lit(1), k), "/").alias("above")))).alias("a"))
    inherited = above.select("folder", "a.*").join(granted, "above").groupBy("folder").agg(F.max(F.struct("depth", "granted")).alias("g")).select("folder", "g.granted")
    own = found.select(F.col("path").alias("_path"), F.col("license").alias("_own"))
    return (
        files.withColumn("_folder", folder)
        .join(own, F.col("path") == F.col("_path"), "left")
        .join(inherited.select(F.col("folder").alias("_above"), F.col("granted").alias("_granted")), F.col("_folder") == F.col("_above"), "left")
        .select(*[files[c] for c in files.columns if c not in ("license", "license_from")], F.coalesce("_own", "_granted").alias("license"), F.when(F.col("_own").isNotNull(), "notice").when(F.col("_granted").isNotNull(), "folder").alias("license_from"))
    )
