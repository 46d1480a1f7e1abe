"""Licence notices and texts in documents, found by MinHash bands over overlapping windows.

Texts and notices are sets of word pairs. A notice of any length is retrieved by its pieces, each short
enough to lie whole in one window. Each window of `WINDOW` words has one minimum for each of `BANDS`
random orders of all pairs; a piece inside a window shares at least one minimum with it with a
probability of 1 - (1 - s) ** BANDS, where s is their similarity. The shortest notices here (5 words,
4 of a window's 13 pairs) are met with over 99.7 %. A retrieved notice counts as found if a span of the
text, as long as the whole notice needs, contains at least `CONTAINED` of all its pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 14
STEP = 5
BANDS = 16
CONTAINED = 0.9

# A piece of this many words lies whole in some window, wherever it begins.
PIECE = WINDOW - STEP + 1
# Pieces begin this far apart, and the last ends with the notice. They hold a third of its words at
# least, so those that a notice may lack cannot spoil them all.
PIECE_STEP = 3 * PIECE

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
CC_NOTICE = "licensed under a Creative Commons {} International License"

# Wording of common licence notices and headers.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person"),
    ("BSD", "Redistribution and use in source and binary forms"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "under the terms of the GNU General Public License version 3"),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", CC_NOTICE.format("Attribution 4.0")),
    ("CC-BY-SA-4.0", CC_NOTICE.format("Attribution-ShareAlike 4.0")),
    ("CC-BY-NC-4.0", CC_NOTICE.format("Attribution-NonCommercial 4.0")),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
]


def _licence_texts() -> list[tuple[str, str]]:
    """The texts in the folder `licenses`, named by their files.

    GPL-3.0 ends with its preamble, as the terms after it are nearly those of the AGPL.
    """
    files = sorted(resources.files("relgate.llm").joinpath("licenses").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt")]


NOTICES = HEADERS + _licence_texts()


def _words(text: Column) -> Column:
    """Words in lower case; everything but letters and digits separates them."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once for each row however often body uses it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), F.lit(0))


def _pairs(text: Column) -> Column:
    """A hash of every word with the next one."""
    return _let(
        _words(text),
        lambda words: F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(words, i + 1)),
        ),
    )


def _ordered(pairs: Column, band: int) -> Column:
    """New hashes of all pairs, which put them in another random order for each band."""
    return F.transform(pairs, lambda pair: F.xxhash64(pair, F.lit(band)))


def _may_contain(text: Column, notices: list, contained: float) -> Column:
    """Whether a text has one of the words that every notice found in it must have.

    A notice may lack some of its pairs. Once more pairs than those have one of the chosen words, at
    least one of these must be in the text. Long words that many notices need are chosen first.
    """
    open_ = []
    for row in notices:
        pairs = set(zip(row["words"], row["words"][1:]))
        open_.append((pairs, int((1 - contained) * len(pairs) + 1e-9) + 1))
    lower, found = F.lower(text), F.lit(False)
    while open_:
        gain = Counter()
        for pairs, needed in open_:
            held = Counter(word for pair in pairs for word in set(pair))
            for word, n in held.items():
                gain[word] += min(1.0, n / needed) * len(word) ** 2
        best = max(gain, key=lambda word: (gain[word], word))
        found = found | lower.contains(best)
        left = [({p for p in pairs if best not in p[0] and best not in p[1]}, pairs, needed) for pairs, needed in open_]
        open_ = [(rest, needed - len(pairs) + len(rest)) for rest, pairs, needed in left if needed > len(pairs) - len(rest)]
    return found


def notice_table(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """notice, license, words and the distinct word pairs of each notice, of any length from two words on."""
    table = spark.createDataFrame([(k, *n) for k, n in enumerate(notices)], "notice int, license string, wording string")
    wording = F.regexp_replace("wording", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    table = table.select("notice", "license", _words(wording).alias("words"), _pairs(wording).alias("_pairs"))
    return table.filter(F.size("_pairs") > 0).select("notice", "license", "words", F.array_distinct("_pairs").alias("notice_pairs"))


def _piece_minima(words: Column, bands: int) -> Column:
    """For each band the minima of all pieces of a notice."""
    last = F.greatest(F.size(words) - PIECE, F.lit(0))
    begins = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(PIECE_STEP)), F.array(last)))
    return _let(
        _pairs(F.array_join(words, " ")),
        lambda pairs: F.array(
            *[
                _let(_ordered(pairs, band), lambda ordered: F.transform(begins, lambda at: F.array_min(F.slice(ordered, at + 1, PIECE - 1))))
                for band in range(bands)
            ]
        ),
    )


def _marks(notices: list, contained: float) -> list[list[list[int]]]:
    """For each notice the pairs that tell it from each similar notice of another licence.

    Notices are similar if one would count as found in the other.
    """
    sets = [(row["license"], set(row["notice_pairs"])) for row in notices]
    return [
        [sorted(own - other) for name, other in sets if name != license and own - other and len(own & other) >= contained * len(own)]
        for license, own in sets
    ]


def scan_licenses(docs: DataFrame, notices: DataFrame, bands: int = BANDS, contained: float = CONTAINED) -> DataFrame:
    """doc_id, license, word (where the first span with it begins) and containment.

    One row for each document and licence found in it. `notices` is a list that fits in memory (see
    notice_table); its minima are part of the plan. Of the pairs that tell a notice from a similar one
    of another licence, the same share must be there as of all its pairs. A null or empty text has no
    licence; rows with one doc_id count as one document; columns beside doc_id and text are ignored.
    """
    listed = notices.withColumn("minima", _piece_minima(F.col("words"), bands)).collect()
    own = sorted({minimum for row in listed for band in row["minima"] for minimum in band})
    # One constant array, as a literal for each number takes seconds to build.
    wanted = F.split(F.lit(",".join(map(str, own))), ",").cast("array<bigint>") if own else F.array().cast("array<bigint>")
    known = []
    for row, marks in zip(listed, _marks(listed, contained)):
        # Spans of a short notice are the windows; those of a longer one leave room for words put into it.
        size = len(row["words"])
        step = STEP if size <= PIECE else max(STEP, size // 4)
        span = WINDOW if size <= PIECE else size + 2 * step
        known.append((row["license"], row["notice_pairs"], marks, sorted({m for band in row["minima"] for m in band}), step, span))
    index = docs.sparkSession.createDataFrame(
        known,
        "license string, notice_pairs array<bigint>, marks array<array<bigint>>, minima array<bigint>, step int, span int",
    )

    def minima(pairs: Column, band: int) -> Column:
        """The minimum of every window in a band."""
        begins = F.sequence(F.lit(0), F.greatest(F.size(pairs) - (WINDOW - STEP), F.lit(0)), F.lit(STEP))
        return _let(
            _ordered(pairs, band),
            lambda ordered: F.transform(begins, lambda at: F.array_min(F.slice(ordered, at + 1, WINDOW - 1))),
        )

    def with_hits(pairs: Column) -> Column:
        """The pairs of a text and its minima that some piece has too, or nothing if there are none."""
        hits = F.array_intersect(F.concat(*[minima(pairs, band) for band in range(bands)]), wanted)
        return F.filter(F.array(F.struct(pairs.alias("pairs"), hits.alias("hits"))), lambda text: F.size(text["hits"]) > 0)

    def share(pairs: Column, part: Column) -> Column:
        return F.size(F.array_intersect(pairs, part)) / F.size(pairs)

    def spans() -> Column:
        """Begin and containment of every span that contains the notice."""
        begins = F.sequence(F.lit(0), F.greatest(F.size("pairs") - (F.col("span") - F.col("step")), F.lit(0)), F.col("step"))

        def measure(at: Column) -> Column:
            return _let(
                F.slice("pairs", at + 1, F.col("span") - 1),
                lambda part: F.struct(
                    at.alias("word"),
                    share(F.col("notice_pairs"), part).alias("containment"),
                    F.forall("marks", lambda mark: share(mark, part) >= contained).alias("marked"),
                ),
            )

        return F.filter(F.transform(begins, measure), lambda span: span["marked"] & (span["containment"] >= contained))

    candidates = docs.filter(_may_contain(F.col("text"), listed, contained)).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.explode(_let(_pairs(F.trim("text")), with_hits)).alias("found")
    )
    retrieved = candidates.select("doc_id", "found.*").join(F.broadcast(index), F.arrays_overlap("hits", "minima"))
    return (
        retrieved.select("doc_id", "license", F.explode(spans()).alias("at"))
        .groupBy("doc_id", "license")
        .agg(F.min("at.word").alias("word"), F.max("at.containment").alias("containment"))
    )


def license_scan(spark: SparkSession, path: str) -> DataFrame:
    """Licence notices in all documents in `path`."""
    return scan_licenses(spark.read.parquet(f"{path.rstrip('/')}/documents.parquet"), notice_table(spark))
