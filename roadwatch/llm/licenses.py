"""License phrases and notices in documents, found by votes of word pairs.

Every pair of neighbouring words of every text is joined with the pairs of the
known phrases and notices.  Matches of one template that lie on one diagonal
(position in the text less position in the template) belong to one occurrence.
Words added to or missing from a notice shift the rest to a neighbouring
diagonal, so these are merged.  A phrase has to be complete; of a notice, a
large enough share.  A Creative Commons license is named in few words, of which
each counts, so its name has to be complete too, and stand soon after "under".
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Label and wording of phrases that name a license.
PHRASES = [("apache", "apache license"), ("gpl", "general public license"), ("mit", "mit license")]

#: Label and wording of notices that put a text under a license.
NOTICES = [
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: Label and wording of full names, too short to miss a word.
NAMES = [
    ("agpl", "gnu affero general public license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("cc0", "cc0 1 0"),
    ("lgpl", "gnu lesser general public license"),
]
#: Licenses that a file may name after "SPDX-License-Identifier:".
IDENTIFIERS = ["agpl", "apache", "bsd", "cc0", "epl", "gpl", "isc", "lgpl", "mit", "mpl", "unlicense"]
#: Spellings of what a Creative Commons license may add to attribution, and the words before its name that may hold "under".
CONDITIONS = {
    "nc": ["noncommercial", "non commercial"],
    "sa": ["sharealike", "share alike"],
    "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"],
}
LEAD = 8
#: Share of a notice's word pairs that a text must hold, and the words by which merged diagonals may differ.
NOTICE_SHARE, SHIFT = 0.85, 3

_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _creative_commons() -> list[tuple[str, str]]:
    """Label and wording of the names of all Creative Commons licenses, up to the version."""
    names = []
    for added in ([], ["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
        spelled = [" ".join(["creative commons attribution", *words]) for words in product(*(CONDITIONS[c] for c in added))]
        names += [("-".join(["cc-by", *added]), name) for name in [" ".join(["cc by", *added]), *spelled]]
    return names


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: its words, places of license phrases, labels, and how complete the best match is.

    Words are runs of ASCII letters and digits and all non-ASCII characters,
    with A-Z in lower case.  first_word and last_word are the smallest and largest
    start of a phrase, counted from 0, null without one.  base_labels names the
    phrases found, labels also the notices.  A null text counts as empty.  Equal
    rows get equal results.
    """
    spark = docs.sparkSession
    notices = [*NOTICES, *NAMES, *((label, f"spdx license identifier {label}") for label in IDENTIFIERS)]
    known = [(kind, *x) for kind, all_of_it in (("phrase", PHRASES), ("notice", notices), ("name", _creative_commons())) for x in all_of_it]
    pairs = [
        (number, label, kind == "phrase", kind == "name", len(words) - 1, at, words[at], words[at + 1])
        for number, (kind, label, wording) in enumerate(known) for words in [wording.split()] for at in range(len(words) - 1)
    ]
    templates = spark.createDataFrame(pairs, "template int, label string, phrase boolean, name boolean, pairs int, at int, w1 string, w2 string")
    templates = templates.withColumn("pair", F.xxhash64("w1", "w2"))

    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), _LETTERS.upper(), _LETTERS)
    words = F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("version"), words.alias("words"))
    hashed = rows.withColumn("hashes", F.get(F.transform(F.array("words"), lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))), F.lit(0)))
    matches = hashed.select("doc_id", "version", "words", F.posexplode("hashes").alias("word", "pair")).join(F.broadcast(templates), "pair")
    matches = matches.where((F.get("words", F.col("word")) == F.col("w1")) & (F.get("words", F.col("word") + 1) == F.col("w2")))

    lead = F.slice("words", F.greatest(F.col("word") - LEAD, F.lit(0)) + 1, F.least(F.col("word"), F.lit(LEAD)))
    matches = matches.withColumn("under", F.when(F.col("name") & (F.col("at") == 0), F.array_contains(lead, "under")))

    occurrence = ["doc_id", "version", "template", "label", "phrase", "name", "pairs"]
    diagonals = matches.groupBy(*occurrence, (F.col("word") - F.col("at")).alias("start")).agg(
        F.collect_set("at").alias("votes"), F.bool_or("under").alias("under")
    )
    # A short notice would fall below the share with its first missing word.
    whole = F.col("phrase") | F.col("name") | (F.col("pairs") - 1 < NOTICE_SHARE * F.col("pairs"))
    diagonals = diagonals.where(~whole | (F.size("votes") == F.col("pairs")) & (~F.col("name") | F.col("under")))
    along = Window.partitionBy("doc_id", "version", "template").orderBy("start")
    apart = whole | (F.col("start") - F.lag("start", 1, -1 << 30).over(along) > SHIFT)
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(along))
    votes = F.size(F.array_distinct(F.flatten(F.collect_list("votes"))))
    merged = merged.groupBy(*occurrence, "place").agg(F.min("start").alias("start"), (votes / F.col("pairs")).alias("share"))
    merged = merged.where(whole | (F.col("share") >= NOTICE_SHARE))
    # The name of one license may begin with that of another.
    longest = F.max("pairs").over(Window.partitionBy("doc_id", "version", "name", "start"))
    merged = merged.withColumn("longest", longest).where(~F.col("name") | (F.col("pairs") == F.col("longest")))
    found = merged.groupBy("doc_id", "version").agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = rows.select("doc_id", "version", F.size("words").cast("long").alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & F.col("d.version").eqNullSafe(F.col("f.version"))
    return counted.join(found.alias("f"), same, "left").select(
        "d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
