"""Licence notices in texts: exact phrases, and an exact set-similarity join with the usual notices.

A notice is found where a run of words, at most half as long again as the notice, holds at least
``CONTAINMENT`` of its words in any order; line breaks, comment marks and abbreviations don't matter.
The join is exact: words are ordered by how many documents hold them, rarest first, and a run that holds
enough of a notice holds one of its first few words. Only there is the text looked at: if enough of the
notice's words stand near that place, every run around it is compared in full. All of it is built-in
Spark functions.
"""

from __future__ import annotations

import functools
import math
import operator
import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import let, read_table, stored

# Phrases whose words must stand one after another.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# The usual notices of each licence, as words.
TEMPLATES = {
    "mit": ("released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    "apache-2": ("licensed under the apache license version 2 0",),
    "cc-by-nc": ("licensed under cc by nc 4 0", "creative commons attribution noncommercial 4 0"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "creative commons attribution sharealike 4 0"),
    "gpl-3": ("licensed under the gnu general public license version 3",
              "redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
              "foundation either version 3 of the license"),
    "lgpl-3": ("licensed under the gnu lesser general public license version 3",
               "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free "
               "software foundation either version 3 of the license"),
    "mpl-2": ("subject to the terms of the mozilla public license v 2 0",),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
}
# Words that make a notice that of another licence, and words that it can't do without.
OTHERS = {"gpl-3": ("lesser", "affero", "library"), "cc-by-sa": ("nc", "noncommercial"), "cc-by-nc": ("sa", "sharealike")}
NEEDED = {"mit": ("mit", "hereby"), "lgpl-3": ("lesser",), "cc-by-sa": ("sa", "sharealike"), "cc-by-nc": ("nc", "noncommercial"),
          "gpl-3": ("3",), "apache-2": ("apache",), "mpl-2": ("mozilla",)}
CONTAINMENT = 0.9
_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lower(text: Column) -> Column:
    """Lower-case A-Z and leave all other letters alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _phrase_places(text: Column, phrases: dict[str, str]) -> Column:
    """Word number and label of every place of every phrase (looked for only where one occurs)."""
    def of_phrase(words: Column, phrase: str, label: str) -> Column:
        first, *others = phrase.split()
        here = lambda w, i: functools.reduce(
            operator.and_, [w == first, *(F.get(words, i + k) == part for k, part in enumerate(others, 1))])
        place = lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label"))
        return F.filter(F.transform(words, lambda w, i: F.when(here(w, i), place(i))), lambda x: x.isNotNull())

    def places(words: Column) -> Column:
        return F.concat(*[of_phrase(words, phrase, label) for phrase, label in phrases.items()])

    gate = "|".join(_NOT_WORD.join(map(re.escape, phrase.split())) for phrase in phrases)
    return F.when(text.rlike(f"(?i){gate}"), let(F.filter(F.split(_lower(text), _NOT_WORD), lambda w: w != ""), places))


def _least(words: set[str], containment: float) -> int:
    return math.ceil(containment * len(words) - 1e-9)


def _template_matches(rows: DataFrame, templates: dict[str, tuple[str, ...]], ranks: dict[str, int], containment: float) -> DataFrame:
    """``row``, ``label`` and ``score`` of every run of words that holds enough of a notice.

    ``known`` of ``rows`` has the place (``at``) and ``word`` of each word that any notice has.
    """
    entries = []
    for label, notices in templates.items():
        for notice in notices:
            own = set(notice.split())
            for word in _first_words(notice, ranks, containment):
                of = {"word": F.lit(word), "label": F.lit(label), "least": F.lit(_least(own, containment)),
                      "reach": F.lit(len(notice.split()) * 3 // 2), "template": F.array(*map(F.lit, own)),
                      "others": F.array(*map(F.lit, OTHERS.get(label, ("",)))), "needed": F.array(*map(F.lit, NEEDED.get(label, own)))}
                entries.append(F.struct(*[value.alias(name) for name, value in of.items()]))
    index = rows.sparkSession.range(1).select(F.inline(F.array(*entries)))  # one row for each first word
    first = {word for notices in templates.values() for notice in notices for word in _first_words(notice, ranks, containment)}
    widest = max(len(notice.split()) for notices in templates.values() for notice in notices) * 3 // 2
    around = lambda k: F.slice("known", F.greatest(k - widest + 2, F.lit(1)), F.lit(2 * widest))  # so much is within reach at most
    place = lambda x, k: F.when(x["word"].isin(*first), F.struct(x["at"].alias("at"), x["word"].alias("word"), around(k).alias("around")))
    places = rows.select("row", F.inline(F.filter(F.transform("known", place), lambda x: x.isNotNull())))

    def run(words: Column, start: Column) -> Column:
        """The different words of the run from ``start`` on."""
        inside = F.filter(words, lambda x: (x["at"] >= start) & (x["at"] < start + F.col("reach")))
        return F.array_distinct(F.transform(inside, lambda x: x["word"]))

    def common(words: Column) -> Column:
        fits = F.arrays_overlap(words, "needed") & ~F.arrays_overlap(words, "others")
        return F.when(fits, F.size(F.array_intersect(words, "template"))).otherwise(0)

    near = F.filter("around", lambda x: F.abs(x["at"] - F.col("at")) < F.col("reach"))
    likely = (places.join(index, "word").withColumn("near", near)
              .where(F.size(F.array_intersect(F.transform("near", lambda x: x["word"]), "template")) >= F.col("least")))
    best = F.array_max(F.transform("near", lambda x: let(run(F.col("near"), x["at"]), common)))
    return (likely.select("row", "label", "least", best.alias("best"), F.size("template").alias("size"))
            .where("best >= least").select("row", "label", (F.col("best") / F.col("size")).alias("score")))


def _first_words(notice: str, ranks: dict[str, int], containment: float) -> list[str]:
    """The rarest words of a notice, of which any run that holds enough of it has at least one."""
    own = sorted(set(notice.split()), key=ranks.__getitem__)
    return own[:len(own) - _least(set(own), containment) + 1]


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, ...]] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licence labels of every row.

    Returns the id column, ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and
    ``last_word`` (smallest and largest word number at which one starts, from 0; else null),
    ``base_labels`` and ``labels`` (of phrases, and of notices as well; distinct, sorted, joined by
    commas, empty if none) and ``score`` (largest share of a notice found; 1 with a phrase). Words are
    runs of letters, digits and characters beyond ASCII; null texts count as empty; ids may be null or repeat.
    """
    sets = [set(notice.split()) for notices in templates.values() for notice in notices]
    vocabulary = sorted(set().union(*sets, *OTHERS.values()))
    least = min(_least(words, containment) for words in sets)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias(id_column), text.alias("_text"))
    text = F.col("_text")

    def summary(words: Column) -> Column:
        place = lambda w, i: F.when(w.isin(*vocabulary), F.struct(i.alias("at"), w.alias("word")))
        known = F.filter(F.transform(words, place), lambda x: x.isNotNull())
        enough = F.size(F.array_distinct(F.filter(words, lambda w: w.isin(*vocabulary)))) >= least
        return F.struct(F.size(words).cast("long").alias("n_words"), F.when(enough, known).alias("known"))

    words = F.filter(F.split(_lower(text), _NOT_WORD), lambda w: w != "")
    rows = stored(rows.select("row", id_column, _phrase_places(text, phrases).alias("places"), let(words, summary).alias("s"))
                  .select("row", id_column, "places", "s.n_words", "s.known"))

    held = F.explode(F.array_distinct(F.transform("known", lambda x: x["word"])))
    counts = {r["word"]: r["count"] for r in rows.select(held.alias("word")).groupBy("word").count().collect()}  # the notices' words at most
    ranks = {word: k for k, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    found = _template_matches(rows.select("row", "known"), templates, ranks, containment)
    found = found.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("score").alias("share"))

    none, places = F.array().cast("array<string>"), F.col("places")
    base = F.coalesce(F.array_distinct(places["label"]), none)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (rows.join(found, "row", "left").select(
        id_column, "n_words", F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(places["at"]).alias("first_word"), F.array_max(places["at"]).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.array_union(base, F.coalesce("more", none))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return find_licenses(read_table(spark, location, "documents"))
