"""License notices in documents: short statements, file headers and full license texts.

Notices stand anywhere in a text, so texts are scanned in overlapping windows.
Notices of similar length share windows at least twice as long as themselves:
every notice lies whole in one of them. Of a window, only the five-word shingles
that these notices have matter. Their MinHash values, one band each, retrieve the
notices that share a value. The number of bands follows from the least share of a
window's shingles that a notice can have there, however many others stand beside
it, and leaves a chance of at most ``MISSED`` to overlook it. Then the exact share
of the notice's shingles that the window holds decides.

Defined results for odd rows: null or empty texts hold no notice; templates of
fewer than five words match nothing; repeated rows are reported once per
doc_id; rows without doc_id are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.tables import documents

SHINGLE = 5
MISSED = 1e-9
MOST_TEMPLATE_SHINGLES = 100_000

# Usual wordings by which texts state their license, by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
}

# Headers by which files state a GNU license; where they end differs, so only the common part counts.
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version. {rest}"""
GNU_HEADER_ONE_VERSION = """This {work} is free software; you can redistribute it and/or modify it under the terms of the
GNU {name} version {version} as published by the Free Software Foundation. {rest}"""
GNU_REST = """This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should
have received a copy of the GNU {name} along with this {work}"""
# The licenses beside those of NOTICES are here because their headers differ from these in a few words only.
GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""
# The usual statement of a Creative Commons license, and the paragraph with which its legal code begins.
CC_STATEMENT = "licensed under a Creative Commons {name} 4.0 International License"
CC_OPENING = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
conditions of this Creative Commons {name} 4.0 International Public License ("Public License"). To the extent this Public
License may be interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these
terms and conditions, and the Licensor grants You such rights in consideration of benefits the Licensor receives from
making the Licensed Material available under these terms and conditions."""
CC = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}


def license_templates() -> list[tuple[str, str]]:
    """(license, text): the short notices, the standard headers and the full texts."""
    found = [*NOTICES.items(), ("Apache-2.0", APACHE_HEADER)]
    for license_, (name, version) in GNU.items():
        for work in ("program", "library"):
            rest = GNU_REST.format(work=work, name=name)
            for header in (GNU_HEADER, GNU_HEADER_ONE_VERSION):
                found.append((license_, header.format(work=work, name=name, version=version, rest=rest)))
    for license_, name in CC.items():
        found += [(license_, CC_STATEMENT.format(name=name)), (license_, CC_OPENING.format(name=name))]
    texts = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return found + [(path.stem, path.read_text(encoding="utf-8")) for path in texts]


def shingles(text: Column, keep: list[int] | None = None) -> Column:
    """(at, shingle) for each run of five words; with ``keep``, only for these shingles."""
    inner = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    words = F.split(inner, r"[^\p{L}\p{N}]+")

    def found(all_words: Column) -> Column:
        def shingle(_: Column, at: Column) -> Column:
            value = F.xxhash64(*(F.get(all_words, at + k) for k in range(SHINGLE)))
            wanted = at <= F.size(all_words) - SHINGLE
            return F.struct(at.alias("at"), F.when(wanted, value).alias("shingle"))

        placed = F.transform(all_words, shingle)
        return F.filter(placed, lambda p: p["shingle"].isNotNull() if keep is None else p["shingle"].isin(keep))

    # The one-element array holds the words, so that they are split once a row.
    return F.get(F.transform(F.array(words), found), F.lit(0))


def least_matches(n: int, containment: float) -> int:
    """How many of a notice's ``n`` shingles make up the share ``containment``."""
    return max(1, math.ceil(n * containment - 1e-6))


def bands_needed(notices: list[set[int]], window: int, containment: float) -> int:
    """Hash functions that retrieve each notice from a window full of the others' shingles."""
    every, most = len(set().union(*notices)), 1
    for own in notices:
        shared = least_matches(len(own), containment)
        share = shared / min(every, window + len(own) - shared)
        if share < 1:
            most = max(most, math.ceil(math.log(MISSED) / math.log1p(-share)))
    return most


def bands(values: Column, n: int) -> Column:
    """(band, value): the least hash of the shingles under each of ``n`` hash functions."""
    least = lambda k: F.array_min(F.transform(values, lambda v: F.xxhash64(v, k)))
    return F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: F.struct(k.alias("band"), least(k).alias("value")))


def license_notices(docs: DataFrame, templates: DataFrame | None = None, containment: float = 0.8) -> DataFrame:
    """(doc_id, license, containment, first_word) of the notices found in each document.

    ``docs`` has doc_id and text, ``templates`` license and text (by default
    ``license_templates()``). first_word is the place of the best match, counted in words.
    """
    spark = docs.sparkSession
    if templates is None:
        templates = spark.createDataFrame(license_templates(), "license string, text string")
    known = templates.select("license", F.transform(shingles(F.col("text")), lambda p: p["shingle"]).alias("own"))
    listed = known.where("size(own) > 0").limit(MOST_TEMPLATE_SHINGLES + 1).collect()
    keep = sorted({v for r in listed for v in r["own"]})
    if len(keep) > MOST_TEMPLATE_SHINGLES:
        raise ValueError(f"the templates have more than {MOST_TEMPLATE_SHINGLES} different shingles")
    # Notices of 2**(length-1) to 2**length-1 shingles; their windows begin every 2**length words.
    alike = defaultdict(list)
    for r in listed:
        alike[len(r["own"]).bit_length()].append(set(r["own"]))
    n_bands = max((bands_needed(own, 2 << length, containment) for length, own in alike.items()), default=1)
    least = {length: min(least_matches(len(x), containment) for x in own) for length, own in alike.items()}
    known = spark.createDataFrame(
        [(k, r["license"], len(r["own"]).bit_length(), len(r["own"]), sorted(set(r["own"]))) for k, r in enumerate(listed)],
        "notice int, license string, length int, span int, own array<bigint>",
    )
    lengths = spark.createDataFrame(
        [(v, length, least[length]) for length, own in alike.items() for v in set().union(*own)],
        "shingle bigint, length int, least int",
    )

    hits = docs.where("doc_id is not null").select("doc_id", F.explode(shingles(F.col("text"), keep or [0])).alias("hit"))
    window = F.floor(F.col("at") / F.pow(F.lit(2), F.col("length")))
    windows = (
        hits.select("doc_id", "hit.*")
        .join(F.broadcast(lengths), "shingle")
        .select("doc_id", "at", "shingle", "length", "least", F.explode(F.array(window, window - 1)).alias("window"))
        .groupBy("doc_id", "length", "least", "window")
        .agg(F.sort_array(F.collect_set(F.struct("at", "shingle"))).alias("hits"))
        .withColumn("values", F.col("hits.shingle"))
        .where(F.size(F.array_distinct("values")) >= F.col("least"))
    )
    own_bands = known.select("notice", "length", F.explode(bands(F.col("own"), n_bands)).alias("b"))
    retrieved = (
        windows.select("doc_id", "length", "window", "hits", "values", F.explode(bands(F.col("values"), n_bands)).alias("b"))
        .select("doc_id", "length", "window", "hits", "values", "b.*")
        .join(F.broadcast(own_bands.select("notice", "length", "b.*")), ["length", "band", "value"])
        .dropDuplicates(["doc_id", "length", "window", "notice"])
    )
    found = (
        retrieved.join(F.broadcast(known.drop("length")), "notice")
        .withColumn("containment", F.size(F.array_intersect("values", "own")) / F.size("own"))
        .where(F.col("containment") >= containment)
    )
    # A window may also hold parts of the notice in others. What stands at one place is the
    # most that a stretch of about the notice's length holds.
    step = F.greatest(F.lit(1), F.floor(F.col("span") / 8))
    near = lambda start: F.filter("hits", lambda h: (h["at"] >= start) & (h["at"] < start + F.col("span") + 2 * step))
    held = lambda start: F.size(F.array_intersect(near(start)["shingle"], F.col("own")))
    starts = F.sequence(F.get("hits", F.lit(0))["at"].cast("long"), F.element_at("hits", -1)["at"].cast("long"), step)
    found = (
        found.withColumn("densest", F.array_max(F.transform(starts, lambda s: F.struct(held(s).alias("n"), (-s).alias("place")))))
        .withColumn("near", near(-F.col("densest.place")))
        .withColumn("matched", F.array_intersect("near.shingle", "own"))
        .withColumn("first", F.array_position("near.shingle", F.get("matched", F.lit(0))).cast("int") - 1)
        .withColumn("place", -F.get("near", F.col("first"))["at"])
        .groupBy("doc_id", "license", "notice")
        .agg(F.max(F.struct("containment", F.size("matched").alias("n"), "place", "matched")).alias("best"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("license", "best.*")).alias("all"))
    )
    # Notices that differ in little (a version number) match the same words. One for which
    # nothing speaks that does not speak for another, longer match does not count.
    covered = lambda x, y: (
        (y["license"] != x["license"])
        & (y["n"] > x["n"])
        & (F.size(F.array_except(x["matched"], y["matched"])) == 0)
    )
    stated = F.filter("all", lambda x: ~F.exists("all", lambda y: covered(x, y)))
    return (
        found.select("doc_id", F.explode(stated).alias("x"))
        .groupBy("doc_id", "x.license")
        .agg(F.max(F.struct("x.containment", "x.place")).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.place")).cast("long").alias("first_word"))
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that states a license, with the license."""
    return license_notices(documents(spark, folder))
