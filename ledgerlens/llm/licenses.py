"""License scans by diagonal voting, computed by Spark's own functions.

Every run of three words in a document is joined to the places where the
templates hold the same words.  Matches of one passage lie on one diagonal,
the difference of both places; words added or left out move it a little.
Votes are counted for each diagonal, neighbouring diagonals are merged, and a
span is accepted if enough of its template is there.
"""

from __future__ import annotations

import re
from itertools import product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table

GRAM_WORDS = 3
NEIGHBOUR_WORDS = 4
LEAST_COVERAGE = 0.6
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license by themselves, found wherever their words follow each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening passages of common licenses and notices.  What follows a bar must match completely; of passages that are equal
# up to the bar, only the one with the longest match is meant.
PASSAGES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file": "mpl-2",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "All rights reserved": "all-rights-reserved",
}

# The GNU licenses share one notice and differ in their names.
PASSAGES |= {
    "This program is free software: you can redistribute it and/or modify it under the terms of | "
    f"the GNU {name} License": label
    for name, label in (("General Public", "gpl"), ("Lesser General Public", "lgpl"), ("Library General Public", "lgpl"),
                        ("Affero General Public", "agpl"))
}

# The conditions of the Creative Commons licenses, as they are spelled in notices.
CONDITIONS = {
    "nc": ("NonCommercial", "Non Commercial"),
    "sa": ("ShareAlike", "Share Alike"),
    "nd": ("NoDerivatives", "No Derivatives", "NoDerivs", "No Derivs", "No Derivative Works"),
}
PASSAGES |= {
    " ".join(("This work is licensed under a | Creative Commons Attribution", *spelled)): "-".join(("cc-by", *conditions))
    for conditions in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd"))
    for spelled in product(*(CONDITIONS[c] for c in conditions))
}


def words(text: Column) -> Column:
    """The words of a text: letters, digits and everything outside ASCII, with ASCII letters in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def template_grams(spark: SparkSession, phrases: dict[str, str], passages: dict[str, str]) -> DataFrame:
    """One row for each run of words of each template, with its place and the template's length.

    ``n_fixed`` is the number of runs behind the template's bar, and ``variant``
    the text that it shares with other templates.
    """
    rows = []
    for exact, templates in ((True, phrases), (False, passages)):
        for text, label in templates.items():
            own = [w for w in re.split(SEPARATORS, text.lower()) if w]
            if len(own) < GRAM_WORDS:
                raise ValueError(f"a template needs {GRAM_WORDS} words or more: {text!r}")
            n = len(own) - GRAM_WORDS + 1
            variant, bar, fixed = text.partition("|")
            n_fixed = max(0, len([w for w in re.split(SEPARATORS, fixed) if w]) - GRAM_WORDS + 1) if bar else 0
            rows += [(text, label, exact, n, n_fixed, variant, place, *own[place:place + GRAM_WORDS]) for place in range(n)]
    return spark.createDataFrame(rows, "template string, label string, exact boolean, n_grams int, n_fixed int, variant string, place int, w0 string, w1 string, w2 string")


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, passages: dict[str, str] | None = None) -> DataFrame:
    """License spans: one row for each accepted match of a template in a document.

    Returns ``doc_id``, ``text_key`` (a hash of the text, since ids may
    repeat), ``label``, ``exact``, ``first_word`` (from 0) and ``coverage``, the
    share of the template that was found.  Phrases must match completely, and
    so must the part of a passage behind its bar.
    Null texts and texts of fewer than three words match nothing.
    """
    templates = template_grams(docs.sparkSession, PHRASES if phrases is None else phrases, PASSAGES if passages is None else passages)
    held = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    held = held.where(F.size("w") >= GRAM_WORDS)
    shifted = [F.slice("w", F.lit(k + 1), F.size("w") - GRAM_WORDS + 1).alias(f"w{k}") for k in range(GRAM_WORDS)]
    grams = (held.select("doc_id", "text_key", *shifted)
             .select("doc_id", "text_key", F.posexplode(F.arrays_zip("w0", "w1", "w2")).alias("at", "gram"))
             .select("doc_id", "text_key", "at", "gram.*").withColumn("hash", F.xxhash64("w0", "w1", "w2")))
    places = templates.withColumn("hash", F.xxhash64("w0", "w1", "w2"))
    # The templates come from this process, a few hundred rows, so documents stay where they are read.
    hits = (grams.join(F.broadcast(places), ["hash", "w0", "w1", "w2"])
            .select("doc_id", "text_key", "template", "label", "exact", "n_grams", "n_fixed", "variant", "place", (F.col("at") - F.col("place")).alias("diagonal")).distinct())
    document = ["doc_id", "text_key", "template", "label", "exact", "n_grams", "n_fixed", "variant"]
    votes = hits.groupBy(*document, "diagonal").agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOUR_WORDS, F.lit(True))
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
              .groupBy(*document, "span").agg(F.min("diagonal").alias("diagonal"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))
    coverage = F.size("places") / F.col("n_grams")
    found = (merged.withColumn("coverage", coverage).where(F.when(F.col("exact"), F.col("coverage") == 1).otherwise(F.col("coverage") >= LEAST_COVERAGE))
             .where("size(filter(places, p -> p >= n_grams - n_fixed)) = n_fixed"))
    here = Window.partitionBy("doc_id", "text_key", "exact", "variant").orderBy("diagonal").rangeBetween(-NEIGHBOUR_WORDS, NEIGHBOUR_WORDS)
    return (found.withColumn("most_fixed", F.max("n_fixed").over(here)).where("n_fixed = most_fixed")
            .select("doc_id", "text_key", "label", "exact", F.greatest("diagonal", F.lit(0)).cast("long").alias("first_word"), "coverage"))


def label_documents(docs: DataFrame) -> DataFrame:
    """Every document with its license phrases and labels; no label is an empty string.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from the
    exact phrases; ``labels`` also has what the passages found, and ``score``
    is the best coverage of any template.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    exact = lambda value: F.when(F.col("exact"), value)
    found = scan(docs).groupBy("doc_id", "text_key").agg(
        F.count(exact(F.lit(1))).alias("n_base"), F.min(exact(F.col("first_word"))).alias("first_word"),
        F.max(exact(F.col("first_word"))).alias("last_word"), joined(exact(F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    empty = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (sized.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
            .fillna(empty).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document in the ``documents`` table."""
    return label_documents(read_table(spark, base_dir, "documents"))
