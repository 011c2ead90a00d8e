"""License notices in text, found by voting on diagonals.

Every text is cut into rolling word k-grams, and their hashes are joined to the places of
the same k-grams in a table of templates.  A match at word ``p`` of a text and word ``t`` of
a template votes for the diagonal ``p - t``, where the template would begin.  Short phrases
need all their words on one diagonal.  Long notices may have words added or left out: their
neighbouring diagonals are merged, and the notice counts if enough of its words are found.
The words themselves are compared as well, so equal hashes alone never make a match.

Only DataFrame functions are used.  The templates are a constant, so they can be broadcast;
matches are grouped by document, and no group holds more rows than a document has words.

A-Z are read as lower case; other letters stay as they are.  NULL and empty texts have no
words and no notices, and so has an empty table.  Repeated rows get equal results.  Columns
called ``n_words`` or ``licenses`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license, and the license.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "creative-commons",
    "creative commons zero": "cc0",
    "public domain": "public-domain",
}

#: Standard notices that often stand in a text without the name of their license.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer""",
    "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the
        License at""",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
}

#: Characters that part words: ASCII other than letters and digits.
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words of a gram in long notices; phrases, which may have two words, are cut into pairs.
NOTICE_GRAM = 4
#: Diagonals of a notice this near to each other are one place.
MAX_SHIFT = 5
#: The share of its words that a long notice needs.
LEAST_COVER = 0.7

_LICENSES = "array<struct<label: string, first: int, last: int, cover: double>>"


def _words(text: Column) -> Column:
    """The words of a text: cutting at the gaps is several times faster than matching words."""
    return F.array_remove(F.split(text, f"[{_GAP}]+"), "")


def _pair(first: Column, second: Column) -> Column:
    """The hash of a gram's first two words, by which it is looked up."""
    return F.xxhash64(F.lower(first), F.lower(second))


def template_grams(spark: SparkSession) -> DataFrame:
    """The k-grams of all templates, with their places."""
    known = [(label, phrase, 2, 0) for phrase, label in PHRASES.items()]
    known += [(label, notice, NOTICE_GRAM, MAX_SHIFT) for label, notice in NOTICES.items()]
    templates = spark.createDataFrame(known, "label string, template string, k int, shift int")
    words = templates.withColumn("_words", _words(F.translate("template", _UPPER, _LOWER)))
    places = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("_words") - F.col("k"))))
    word = lambda n: F.get("_words", F.col("at") + n)
    gram = F.array_join(F.slice("_words", F.col("at") + 1, F.col("k")), " ")
    return places.select("label", "template", "k", "shift", "at", F.size("_words").alias("size"),
                         gram.alias("gram"), _pair(word(0), word(1)).alias("_pair"))


def _votes(texts: DataFrame) -> DataFrame:
    """A row for each place where a gram of a text is a gram of a template."""
    after = lambda n: F.slice("_words", n + 1, F.greatest(F.size("_words") - n, F.lit(0))).alias(f"w{n}")
    grams = texts.select("_id", "_hash", _words(F.col("_text")).alias("_words")).select(
        "_id", "_hash", F.posexplode(F.arrays_zip(*[after(n) for n in range(NOTICE_GRAM)])).alias("_place", "_gram"))
    # the pair alone decides which rows meet; the whole gram is compared for those only
    found = grams.withColumn("_pair", _pair(F.col("_gram.w0"), F.col("_gram.w1"))).join(
        F.broadcast(template_grams(texts.sparkSession)), "_pair")
    gram = F.translate(F.concat_ws(" ", *[F.col(f"_gram.w{n}") for n in range(NOTICE_GRAM)]), _UPPER, _LOWER)
    same = F.startswith(F.concat(gram, F.lit(" ")), F.concat("gram", F.lit(" ")))
    return found.where(same)


def _places(votes: DataFrame) -> DataFrame:
    """The templates' places in the texts, with the share of words that each has there."""
    key = ["_id", "_hash", "label", "template"]
    diagonals = votes.withColumn("_diagonal", F.col("_place") - F.col("at")).groupBy(
        *key, "k", "shift", "size", "_diagonal").agg(F.collect_set("at").alias("_at"), F.min("_place").alias("_first"), F.max("_place").alias("_last"))
    order = Window.partitionBy(*key).orderBy("_diagonal")
    apart = F.coalesce(F.col("_diagonal") - F.lag("_diagonal").over(order) > F.col("shift"), F.lit(True))
    merged = diagonals.withColumn("_new", apart.cast("int")).withColumn("_no", F.sum("_new").over(order)).groupBy(
        *key, "k", "shift", "size", "_no").agg(
            F.flatten(F.collect_list("_at")).alias("_at"), F.min("_first").alias("first"), (F.max("_last") + F.first("k") - 1).alias("last"))
    covered = F.array_distinct(F.flatten(F.transform("_at", lambda t: F.sequence(t, t + F.col("k") - 1))))
    least = F.when(F.col("shift") == 0, 1.0).otherwise(LEAST_COVER)
    return merged.withColumn("cover", F.size(covered) / F.col("size")).where(F.col("cover") >= least)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words`` and ``licenses``: an array of places with
    the label, the first and last word (counted from 0) and the share of the template found."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    others = [c for c in docs.columns if c not in (text_col, "n_words", "licenses")]
    place = F.struct("first", "last", "label", "cover")
    found = _places(_votes(docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_hash"), text.alias("_text")))).groupBy("_id", "_hash").agg(
        F.transform(F.array_sort(F.collect_list(place)), lambda p: F.struct(p["label"], p["first"], p["last"], p["cover"])).cast(_LICENSES).alias("licenses"))
    every = docs.select(*others, F.size(_words(text)).cast("long").alias("n_words"),
                        F.col(id_col).alias("_doc"), F.xxhash64(text).alias("_doc_hash"))
    joined = every.join(found.hint("merge"), F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_doc_hash") == F.col("_hash")), "left")
    return joined.select(*others, "n_words", F.coalesce("licenses", F.array().cast(_LICENSES)).alias("licenses"))
