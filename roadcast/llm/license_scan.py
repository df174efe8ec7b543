"""License notices in whole texts, found by diagonal voting.

Every run of three words of a text is joined, by hash, to the places where a template has
the same three words.  A match votes for the diagonal "place in the text minus place in
the template".  A copied notice puts its votes on one diagonal, or on neighbouring ones
where words were added or dropped, so neighbouring diagonals are merged and the span is
accepted when enough of the template is there, with the words that tell its license from
others.  Phrases and short notices must stand in full.  Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM_WORDS = 3

#: Short phrases that name a license; every place where one stands in full counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Sentences of published license notices, lower case, words only.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu gpl": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu public license": "gpl",
    "licensed under the gnu general public license": "gpl",
    "released under the gnu general public license": "gpl",
    "distributed under the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu library general public license": "lgpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "licensed under the gnu affero general public license": "agpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
}

#: Creative Commons licenses differ in what follows this notice, which is written in several ways.
CREATIVE_COMMONS = "this work is licensed under a creative commons attribution"
NONCOMMERCIAL = {"": "", " noncommercial": "-nc", " non commercial": "-nc"}
ADAPTATIONS = {"": "", " sharealike": "-sa", " share alike": "-sa", " noderivatives": "-nd", " noderivs": "-nd", " no derivative": "-nd", " no derivatives": "-nd", " no derivs": "-nd"}
COMMONS_NOTICES = {f"{CREATIVE_COMMONS}{use}{change}": f"cc-by{nc}{end}" for use, nc in NONCOMMERCIAL.items() for change, end in ADAPTATIONS.items()}
NOTICES |= COMMONS_NOTICES | {"licensed under a creative commons attribution": "cc-by"}

#: Word runs that tell a license from others with a similar notice.  A copy of a notice
#: must hold all of these that the notice has.
DECIDING = {
    "of this software",
    "under the apache",
    "and binary forms",
    "the gnu general",
    "the gnu gpl",
    "the gnu public",
    "the gnu lesser",
    "the gnu library",
    "the gnu affero",
    "the mozilla public",
    "any purpose with",
    *(" ".join(notice.split(" ")[-GRAM_WORDS:]) for notice in COMMONS_NOTICES),
}

#: Diagonals at most this many words apart belong to one copy of a notice.
NEIGHBOUR_WORDS = 3
#: Share of a notice's word runs that a span must hold.
LEAST_SHARE = 0.6
#: A notice with at most so many word runs says too little in part; it must stand in full.
SHORT_RUNS = 6


def text_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z; null has none."""
    text = F.coalesce(text, F.lit(""))
    # Two letters outside ASCII have ASCII letters as their lower case; only A-Z may become a-z.
    lowered = F.when(text.rlike("[İK]"), F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.array_remove(F.split(lowered.otherwise(F.lower(text)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_runs(words: Column) -> Column:
    """All runs of three words, as structs w0, w1, w2 in order."""
    shifted = [F.slice(words, k + 1, F.greatest(F.size(words) - GRAM_WORDS + 1, F.lit(0))).alias(f"w{k}") for k in range(GRAM_WORDS)]
    return F.arrays_zip(*shifted)


def next_words(notice: str, notices: dict[str, str]) -> list[str]:
    """Words with which notices of other licenses go on after the last word run of this one."""
    end = " ".join(notice.split(" ")[-GRAM_WORDS:]) + " "
    return sorted({other.split(end, 1)[1].split(" ")[0] for other, label in notices.items() if label != notices[notice] and end in other})


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word run of a template: a table as small as the templates.

    ``decides`` marks the runs that a copy must hold, ``n_deciding`` in all.  Runs that lead
    from the end of a notice into another license come after its own, ``at`` ``n_runs``.
    """
    rows = [(t, label, True, "") for t, label in phrases.items()] + [(t, label, False, " ".join(next_words(t, notices))) for t, label in notices.items()]
    names = ["template", "label", "base", "next_words"]
    templates = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row, strict=True)]) for row in rows])
    runs = spark.range(1).select(F.inline(templates)).withColumn("words", F.split("template", " "))
    runs = runs.withColumn("n_runs", F.size("words") - GRAM_WORDS + 1).withColumn("own", word_runs(F.col("words")))

    def decides(run: Column) -> Column:
        return ~F.col("base") & F.concat_ws(" ", run["w0"], run["w1"], run["w2"]).isin(*sorted(DECIDING))

    last = [F.element_at("words", -2).alias("w0"), F.element_at("words", -1).alias("w1")]
    others = F.transform(F.array_remove(F.split("next_words", " "), ""), lambda word: F.struct(*last, word.alias("w2")))
    runs = runs.withColumn("n_deciding", F.size(F.filter("own", decides)))
    runs = runs.select("template", "label", "base", "n_runs", "n_deciding", F.posexplode(F.concat("own", others)).alias("at", "run"))
    return runs.select(
        "template", "label", "base", "n_runs", "n_deciding", F.least("at", "n_runs").alias("at"), ((F.col("at") < F.col("n_runs")) & decides(F.col("run"))).alias("decides"),
        F.xxhash64("run.w0", "run.w1", "run.w2").alias("hash"), F.col("run").alias("template_run"),
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """License labels of each row's whole ``text``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of those, from 0, else null), ``base_labels``
    (of the phrases) and ``labels`` (of phrases and notices), both sorted and joined by
    commas, and ``score``, the largest share of a template found.  A null or empty text has
    no words and empty labels.  Rows that repeat an id are judged by their own text;
    other columns are ignored.  Templates have at least three words.
    """
    phrases, notices = phrases or PHRASES, NOTICES if notices is None else notices
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), text_words(F.col("text")).alias("words"))
    key = ["doc_id", "text_hash"]

    runs = texts.select(*key, F.posexplode(word_runs(F.col("words"))).alias("place", "run"))
    runs = runs.withColumn("hash", F.xxhash64("run.w0", "run.w1", "run.w2"))
    templates = F.broadcast(template_runs(docs.sparkSession, phrases, notices))
    in_full = F.col("base") | (F.col("n_runs") <= SHORT_RUNS)
    votes = runs.join(templates, "hash").where("run.w0 = template_run.w0 AND run.w1 = template_run.w1 AND run.w2 = template_run.w2")
    template = ["template", "label", "base", "n_runs", "n_deciding"]
    own = F.col("at") < F.col("n_runs")
    diagonals = votes.groupBy(*key, *template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set(F.when(own, F.col("at"))).alias("ats"),
        ((F.size(F.collect_set(F.when(F.col("decides"), F.col("at")))) == F.col("n_deciding")) & F.every(own)).alias("decided"),
    )

    order = Window.partitionBy(*key, "template").orderBy("diagonal")
    apart = in_full | (F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOUR_WORDS)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy(*key, *template, "span")
        .agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("found"), F.max("decided").alias("decided"))
        .withColumn("share", F.col("found") / F.col("n_runs"))
        .where("decided")
        .where(F.when(in_full, F.col("share") == 1).otherwise(F.col("share") >= LEAST_SHARE))
    )
    base_start = F.when(F.col("base"), F.col("start")).cast("long")
    found = spans.groupBy(*key).agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    counts = texts.select(*key, F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return counts.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
