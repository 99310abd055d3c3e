"""Licence scan by diagonal voting.

Every pair of neighbouring words of a document is joined to the places where licence templates have it. A hit votes for
the diagonal ``word place - template place``: all words of a notice that stands in a text vote for the same one.
Inserted or missing words move the rest of a notice to a neighbouring diagonal, so neighbours are merged, and the span
found is checked against the template's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratavault.llm.tables import saved, text_key

#: Short ASCII phrases that count wherever their words stand in a row, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Opening words of common notices, and their labels. They may have words inserted, changed or left out.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "dedicated to the public domain": "public-domain",
}
#: Word pairs without which a notice is that of a sister licence: most of their words are the same.
TELLING = {"gpl": "gnu general", "lgpl": "gnu lesser"}
#: What parts words: all ASCII characters but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters beyond ASCII whose lower case has an ASCII letter. They aren't that letter here.
LOOKALIKES = "\u0130\u212a"


def _split(text: Column) -> Column:
    """Words in lower case; the first and the last one are empty where the text begins or ends between words."""
    for c in LOOKALIKES:
        text = F.replace(text, F.lit(c), F.lit("\u00e6"))
    return F.split(F.lower(text), BETWEEN)


def _edge(words: str, at: int) -> Column:
    return (F.element_at(words, at) == "").cast("int")


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per place of a template: its number, label, whether all words must agree, length, place, whether the pair there
    tells the licence from its sisters (always, where it has none), and two words."""
    rows = []
    for number, (text, label, exact) in enumerate([(t, v, True) for t, v in phrases.items()]
                                                  + [(t, v, False) for t, v in notices.items()]):
        words = text.split()
        rows += [(number, label, exact, len(words), i, TELLING.get(label, " ".join(pair)) == " ".join(pair), *pair) for i, pair in enumerate(zip(words, words[1:], strict=False))]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, length int, place int, told boolean, one string, two string")


def license_hits(texts: DataFrame, phrases: dict[str, str], notices: dict[str, str], coverage: float, drift: int) -> DataFrame:
    """Verified spans in ``texts`` (``content``, ``text``): content, label, exact, start and coverage."""
    words = texts.select("content", _split(F.col("text")).alias("words"))
    grams = words.select("content", "words", F.posexplode_outer("words").alias("at", "one")).select(
        "content", (F.col("at") - _edge("words", 1)).alias("at"), "one", F.get("words", F.col("at") + 1).alias("two"))
    # The table of templates is a constant of a few hundred rows.
    hits = grams.join(F.broadcast(_templates(texts.sparkSession, phrases, notices)), ["one", "two"])
    # Repeated rows share their content key, and each place votes once.
    hits = hits.select("content", "template", "label", "exact", "length", "place", "told", "at").distinct()
    diagonals = saved(hits.withColumn("diagonal", F.col("at") - F.col("place"))
                      .groupBy("content", "template", "label", "exact", "length", "diagonal")
                      .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"),
                           F.bool_or("told").alias("told")), "diagonals")
    whole = diagonals.where("exact and votes = length - 1").select(
        "content", "label", "exact", F.col("diagonal").alias("start"), F.lit(1.0).alias("coverage"))

    order = Window.partitionBy("content", "template").orderBy("diagonal", "first")
    far = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > drift)
                     | (F.abs(F.col("first") - F.lag("last").over(order)) > F.col("length")), F.lit(True))
    merged = (diagonals.where("not exact").withColumn("opens", far.cast("int")).withColumn("span", F.sum("opens").over(order))
              .groupBy("content", "template", "label", "exact", "length", "span")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("start"), F.max("last").alias("end"), F.bool_or("told").alias("told"))
              .withColumn("coverage", F.least(F.lit(1.0), F.col("votes") / (F.col("length") - 1)))
              .where("told").where((F.col("coverage") >= coverage) & (F.col("end") - F.col("start") + 2 <= F.col("length") * (2 - coverage))))
    return whole.union(merged.select("content", "label", "exact", "start", "coverage"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  coverage: float = 0.75, drift: int = 3) -> DataFrame:
    """Find licence phrases and notices in whole texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Per input row: ``doc_id``, ``n_words``, ``n_base``
    (places of exact phrases), ``first_word`` and ``last_word`` (their smallest and largest start, from 0; NULL without
    any), ``base_labels`` (of phrases) and ``labels`` (of phrases and notices; both distinct, sorted, joined by commas)
    and ``score``, the largest covered share of a template (0 without a hit). A notice is reported when ``coverage`` of
    its word pairs vote within ``drift`` diagonals of one another. NULL and empty texts have no words and no labels;
    repeated rows get equal answers.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(doc_id.alias("doc_id"), text.alias("text"), text_key(doc_id, text).alias("content"))
    hits = license_hits(texts, PHRASES if phrases is None else phrases,
                        NOTICES if notices is None else notices, coverage, drift).distinct()
    exact = F.col("exact")
    found = hits.groupBy("content").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("coverage").alias("score"))
    sizes = texts.select("doc_id", "content", _split(F.col("text")).alias("words")).select(
        "doc_id", "content", F.when(F.size("words") == 1, 1 - _edge("words", 1)).otherwise(
            F.size("words") - _edge("words", 1) - _edge("words", -1)).cast("long").alias("n_words"))
    return sizes.join(found, "content", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"))
