"""Finding licence notices in documents with a trained paragraph classifier.

A sparse softmax regression over word pairs and single words is fitted on variations of known
notices and on ordinary paragraphs. Its few weights are a small table that Spark joins with the
n-grams of candidate lines; a comparison with the notices themselves confirms each prediction.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[a-z0-9]+(?:[.\-][a-z0-9]+)*"
#: Family of notices that name no licence of the families listed.
UNKNOWN = "unknown"
#: Class of text that is no notice.
ORDINARY = "ordinary"
#: Share of a notice's distinct words that a paragraph must have.
MIN_OVERLAP = 0.7
#: Documents whose paragraphs serve as ordinary text in training: those of smallest hashed id.
MAX_TRAINING = 300
VARIATIONS, PENALTY = 30, 1e-3

#: The names and short tags of each licence family, and sentences of its own that projects print.
FAMILIES: dict[str, tuple[tuple[str, ...], tuple[str, ...], tuple[str, ...]]] = {
    "agpl": (("GNU Affero General Public License",), ("AGPLv3", "AGPL-3.0", "AGPL-3.0-or-later", "AGPL-3.0-only"), ()),
    "all-rights-reserved": ((), (), ("All rights reserved.",)),
    "apache": (("Apache License Version 2.0", "Apache License"), ("Apache-2.0",), (
        "you may not use this file except in compliance with the License",)),
    "boost": (("Boost Software License",), ("BSL-1.0",), ()),
    "bsd": (("BSD 3-Clause License", "BSD 2-Clause License", "BSD License"), ("BSD-3-Clause", "BSD-2-Clause"), (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",)),
    "creative-commons": (("Creative Commons Attribution 4.0 International License", "Creative Commons"), (
        "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC0-1.0"), ()),
    "epl": (("Eclipse Public License",), ("EPL-2.0", "EPL-1.0"), ()),
    "gfdl": (("GNU Free Documentation License",), ("GFDL-1.3", "GFDL-1.2"), ()),
    "gpl": (("GNU General Public License",), (
        "GPLv3", "GPLv2", "GPL-3.0", "GPL-2.0", "GPL-3.0-or-later", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-2.0-only"), (
        "under the terms of the GNU General Public License as published by the Free Software Foundation",)),
    "isc": (("ISC License",), ("ISC",), ()),
    "lgpl": (("GNU Lesser General Public License",), (
        "LGPLv3", "LGPLv2.1", "LGPL-3.0", "LGPL-2.1", "LGPL-3.0-or-later", "LGPL-2.1-or-later"), ()),
    "mit": (("MIT License",), ("MIT",), (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",)),
    "mpl": (("Mozilla Public License",), ("MPL-2.0",), (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",)),
    "public-domain": ((), ("Unlicense",), (
        "This is free and unencumbered software released into the public domain.",)),
    "zlib": (("zlib License",), ("Zlib",), ()),
}
#: How notices use a licence's name, and its tag.
NAMED = ("{}", "Licensed under the {}.", "Released under the {}.")
TAGGED = ("SPDX-License-Identifier: {}", "License: {}", "Licensed under {}.")

NOTICES: dict[str, tuple[str, ...]] = {
    family: (*(form.format(name) for name in names for form in NAMED),
             *(form.format(tag) for tag in tags for form in TAGGED), *sentences)
    for family, (names, tags, sentences) in FAMILIES.items()
} | {
    UNKNOWN: (
        "SPDX-License-Identifier:",
        "Licensed under",
        "Released under license",
        "Released under licence",
        "Distributed under license",
        "made available under the terms of the license",
        "Permission to use, copy, modify, and distribute this software",
        "This software is provided as is, without any express or implied warranty",
    ),
}
#: Ordinary sentences that use the words of notices, made up for training.
LOOKALIKES = (
    "The driver showed her license to the officer.",
    "He asked for permission to use the source of the river free of charge.",
    "The new version of the software was released to the public in May.",
    "The work of the foundation is subject to general terms and conditions.",
    "A public license to sell food is required under the city rules.",
)


#: Words of the longest notice. A line of a notice has a word at least, so none has more lines.
MAX_WORDS = max(len(re.findall(WORD, notice.lower())) for group in NOTICES.values() for notice in group)
#: Numbers of lines that are tried together.
RUN_LINES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32)


class LicenseModel(NamedTuple):
    """Classes (``ordinary`` last), their intercepts, n-gram weights and least probability.

    Each n-gram of the model has one of the ``telling`` words, which are rare in ordinary text.
    """

    families: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: dict[str, tuple[float, ...]]
    telling: tuple[str, ...]
    least: float


def _grams(words: Sequence[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:]))}


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def train(ordinary: list[str], seed: int = 3) -> LicenseModel:
    """Fit the classifier; ``ordinary`` paragraphs that match a notice are left out.

    Notices are varied by cutting ends and by adding words around them. Half of the ordinary
    paragraphs set the least probability of being a notice: none of them may reach it.
    """
    rng = np.random.default_rng(seed)
    families = (*NOTICES, ORDINARY)
    notices = [set(_words(n)) for group in NOTICES.values() for n in group]
    plain = [w for w in map(_words, ordinary)
             if w and all(len(n.intersection(w)) < MIN_OVERLAP * len(n) for n in notices)]
    filler = [w for words in plain[:200] for w in words] or ["text"]
    rows = [(_words(s), len(families) - 1) for s in LOOKALIKES for _ in range(VARIATIONS // 4)]
    rows += [(words, len(families) - 1) for words in plain[::2]]
    usual = {g for words, _ in rows for g in _grams(words)}
    told_by = lambda gram: max(gram.split(), key=lambda w: (w not in usual, len(w)))
    tells = lambda gram: told_by(gram) not in usual or len(told_by(gram)) > 4
    vocabulary = sorted({g for group in NOTICES.values() for n in group for g in _grams(_words(n))
                         if g not in usual and tells(g)})
    for c, group in enumerate(NOTICES.values()):
        for notice in group:
            words = _words(notice)
            for _ in range(VARIATIONS):
                cut = rng.integers(0, len(words) // 5 + 1, 2)
                around = rng.choice(filler, rng.integers(0, 12, 2).sum()).tolist()
                at = rng.integers(len(around) + 1)
                rows.append(([*around[:at], *words[cut[0]:len(words) - cut[1]], *around[at:]], c))
    index = {g: i for i, g in enumerate(vocabulary)}

    def features(lists: list[list[str]]) -> np.ndarray:
        x = np.zeros((len(lists), len(vocabulary)))
        for row, words in enumerate(lists):
            x[row, [index[g] for g in _grams(words) if g in index]] = 1
        return x

    x = features([words for words, _ in rows])
    y = np.eye(len(families))[[c for _, c in rows]]
    w, b = np.zeros((x.shape[1], y.shape[1])), np.zeros(y.shape[1])
    balance = 1 / (y.sum(axis=0) * y.shape[1])
    scale = (y @ balance)[:, None]
    rate = 1 / (0.5 * np.linalg.norm(x * np.sqrt(scale), 2) ** 2 + 0.5)

    def probabilities(x: np.ndarray) -> np.ndarray:
        e = x @ w + b
        e = np.exp(e - e.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    for _ in range(800):  # proximal gradient steps
        error = scale * (probabilities(x) - y)
        step = w - rate * (x.T @ error)
        w = np.sign(step) * np.maximum(np.abs(step) - rate * PENALTY, 0)
        b -= rate * error.sum(axis=0)
    held_out = 1 - probabilities(features(plain[1::2]))[:, -1] if len(plain) > 1 else np.zeros(1)
    used = np.flatnonzero(np.abs(w).max(axis=1) > 1e-6)
    return LicenseModel(families, tuple(map(float, b)),
                        {vocabulary[i]: tuple(map(float, w[i])) for i in used},
                        tuple(sorted({told_by(vocabulary[i]) for i in used})),
                        float(np.clip(held_out.max() + 0.01, 0.4, 0.9)))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence notices in ``docs(doc_id, text)``, one row per line that has or begins one.

    Lines are read alone and joined with those after them, as many as the longest notice can fill
    but not across blank lines, so a notice is found however it is wrapped; the fewest lines that
    hold it are reported.
    Returns ``doc_id, line, family, probability, overlap, notice``: the first line's number from 0,
    the likeliest family, the probability that it is a notice, the share of the closest notice's
    words found, and the lines. If no notice of that family confirms them but the usual wording
    of licences does, the family is ``unknown``; if neither does, they are left out. Null and
    empty texts have no notices.
    """
    # A text or line without a telling word has no n-gram of the model and is ordinary.
    telling = f"(?i)(?<![a-z0-9])(?:{'|'.join(map(re.escape, model.telling))})(?![a-z0-9])"
    size = lambda line: F.regexp_count(F.lower(line), F.lit(WORD))
    marked = F.transform(F.split("text", r"\r?\n"), lambda line: F.struct(
        line.alias("text"), line.rlike(telling).alias("told"), (~line.rlike(r"[\p{L}\p{N}]")).alias("blank"),
        size(line).alias("size")))

    def run_from(i: Column) -> Column:
        """The lines from ``i`` on that a notice of ``MAX_WORDS`` words needs, if it begins there:
        the first may have its first word only."""
        ahead = F.slice("lines", i + 1, F.lit(RUN_LINES[-1]))
        taken = F.aggregate(
            ahead, F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words")),
            lambda seen, line: F.when(seen["words"] >= MAX_WORDS, seen).otherwise(F.struct(
                (seen["lines"] + 1).alias("lines"),
                F.when(seen["lines"] == 0, F.lit(1)).otherwise(seen["words"] + line["size"]).alias("words"))),
            lambda seen: seen["lines"])
        return F.slice(ahead, F.lit(1), taken)

    runs = F.filter(F.transform("lines", lambda _, i: F.struct(i.alias("line"), run_from(i).alias("run"))),
                    lambda r: F.exists(r["run"], lambda line: line["told"]))
    lengths = F.array_append(F.filter(F.array(*map(F.lit, RUN_LINES)), lambda n: n < F.size("run")), F.size("run"))
    lines = (docs.where(F.col("text").rlike(telling))
             .select("doc_id", F.monotonically_increasing_id().alias("doc"), marked.alias("lines"))
             .select("doc_id", "doc", F.explode(runs).alias("r")).select("doc_id", "doc", "r.line", "r.run")
             .withColumn("n", F.explode(lengths))
             .withColumn("run", F.slice("run", F.lit(1), F.col("n")))
             .where(F.exists("run", lambda line: line["told"]) & ~F.exists("run", lambda line: line["blank"]))
             .select("doc_id", "doc", "line", (F.col("line") + F.size("run") - 1).alias("last"),
                     F.array_join("run.text", "\n").alias("notice"))
             .withColumn("words", F.regexp_extract_all(F.lower("notice"), F.lit(WORD), F.lit(0))))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    weights = docs.sparkSession.createDataFrame(
        [(gram, list(values)) for gram, values in model.weights.items()], "gram string, weights array<double>")
    sums = [(F.sum(F.col("weights")[i]) + F.lit(start)).alias(f"score_{i}")
            for i, start in enumerate(model.intercepts)]
    place = ["doc_id", "doc", "line", "last", "notice"]
    scored = (lines.select(*place, F.explode(F.array_distinct(F.concat("words", pairs))).alias("gram"))
              .join(F.broadcast(weights), "gram").groupBy(*place).agg(*sums))
    scores = [F.col(f"score_{i}") for i in range(len(sums))]
    best = F.greatest(*(F.struct(score.alias("score"), F.lit(family).alias("family"))
                        for score, family in zip(scores[:-1], model.families)))
    predicted = (scored.select(*place, best["family"].alias("family"),
                               (reduce(add, map(F.exp, scores[:-1])) / reduce(add, map(F.exp, scores)))
                               .alias("probability"))
                 .where(F.col("probability") >= model.least))

    # A notice also needs a word or pair that no other family uses, such as the licence's name.
    used = {family: set().union(*(_grams(_words(n)) for n in group)) for family, group in NOTICES.items()}
    shared = {family: set().union(*(grams for other, grams in used.items() if other != family))
              if family != UNKNOWN else set() for family in used}
    notices = docs.sparkSession.createDataFrame(
        [(family, sorted(_grams(_words(n))), sorted(_grams(_words(n)) - shared[family]))
         for family, group in NOTICES.items() for n in group if _grams(_words(n)) - shared[family]],
        "of string, own array<string>, telling array<string>")
    shares = F.when(F.arrays_overlap("grams", "telling"), F.size(F.array_intersect("grams", "own"))).otherwise(0)
    # A notice of the predicted family comes before the wording of licences in general.
    match = F.struct((F.col("of") == F.col("family")).alias("own_family"), (shares / F.size("own")).alias("overlap"), "of")
    words = F.regexp_extract_all(F.lower("notice"), F.lit(WORD), F.lit(0))
    predicted = predicted.withColumn("words", words).withColumn("grams", F.concat("words", pairs))
    found = (predicted.join(F.broadcast(notices), F.col("of").isin(F.col("family"), F.lit(UNKNOWN)))
             .withColumn("match", match).where(F.col("match.overlap") >= MIN_OVERLAP)
             .groupBy(*place, "probability").agg(F.max("match").alias("match"))
             .select(*place, F.col("match.of").alias("family"), "probability", "match.overlap"))
    return _fewest_lines(found).select("doc_id", "line", "family", "probability", "overlap", "notice")


def _fewest_lines(found: DataFrame) -> DataFrame:
    """Of runs of lines that hold the same notice, the shortest, and of those the best match.

    General wording whose sentence goes on to a named licence in the next lines belongs to it."""
    near = Window.partitionBy("doc_id", "doc").orderBy("line").rangeBetween(1 - RUN_LINES[-1], RUN_LINES[-1] - 1)
    others = F.collect_list(F.struct("line", "last", "family", "overlap")).over(near)
    line, last, family, overlap = map(F.col, ("line", "last", "family", "overlap"))
    inside = lambda o: ((o["line"] >= line) & (o["last"] <= last) & (o["last"] - o["line"] < last - line)
                        & ((o["family"] == family) | (family == UNKNOWN)))
    goes_on = lambda o: ((family == UNKNOWN) & (o["family"] != UNKNOWN) & ~F.col("notice").rlike(r"[.!?]\s*$")
                         & (o["line"] > last) & (o["line"] <= last + 3))
    stronger = lambda o: (o["family"] == family) & ((o["overlap"] > overlap)
                                                    | ((o["overlap"] == overlap) & (o["line"] < line)))
    better = lambda o: goes_on(o) | ((o["line"] <= last) & (o["last"] >= line) & (
        ((family == UNKNOWN) & (o["family"] != UNKNOWN)) | stronger(o)))
    for beaten in (inside, better):
        found = found.withColumn("others", others).where(~F.exists("others", beaten)).drop("others")
    return found


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ids = [r.doc_id for r in docs.select("doc_id").where("doc_id is not null")
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING).collect()]
    sample = docs.where(F.col("doc_id").isin(ids)).limit(MAX_TRAINING).collect()
    ordinary = sorted({line for r in sample for line in (r.text or "").splitlines()})
    return scan_licenses(docs, train(ordinary))
