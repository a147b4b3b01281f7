"""Licence notices in texts, by a positional index of rare words, with DataFrame operations only.

A template is a short licence text with key phrases that a notice can't lack. Each template is
indexed under the rarest word of its key phrases, as measured over all documents. A document looks
up only those of its words that the index holds; each one says where in the document the template
would have to begin. A notice is found there if the words of all key phrases stand at their places
relative to that beginning. They are compared from the rarest on, so that most tries end at once.
What else the template says may differ; the share of its words in place is the notice's score.

No row leaves its task: the index is part of the expression, as small as the list of templates.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.storage import read

#: Everything but digits, a-z and non-ASCII characters separates words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence text in lower-case words, and the phrases of it that must be there: the whole
    text if none are named."""

    label: str
    text: str
    required: tuple[str, ...] = ()

    def required_places(self) -> list[int]:
        words, places = self.text.split(), set()
        for phrase in self.required or (self.text,):
            size = len(phrase.split())
            starts = [k for k in range(len(words)) if words[k : k + size] == phrase.split()]
            if not starts:
                raise ValueError(f"the text of {self.label} lacks its phrase {phrase!r}")
            places.update(range(starts[0], starts[0] + size))
        return sorted(places)


#: Families of licences and reserved rights, which a text may also name in passing.
FAMILIES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
#: Single licences, by their usual notices or first sentences.
LICENSES = (
    Template("agpl", "gnu affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use in source and binary forms",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("gpl-2.0", "licensed under the gnu general public license version 2",
             ("general public license version 2",)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3",
             ("general public license version 3",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
                    "fee is hereby granted", ("permission to use copy modify", "fee is hereby granted")),
    Template("lgpl", "gnu lesser general public license"),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             ("permission is hereby granted free of charge", "obtaining a copy")),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    Template("public-domain", "this is free and unencumbered software released into the public domain",
             ("released into the public domain",)),
)


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case; a NULL text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def document_counts(docs: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """In how many documents each of ``words`` occurs. Counts combine within each task, and no
    more rows than ``words`` come back."""
    known = F.array(*map(F.lit, words))
    rows = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), known)).alias("word"))
    return dict.fromkeys(words, 0) | {r.word: r["count"] for r in rows.groupBy("word").count().collect()}


def _index(templates: Sequence[Template], counts: dict[str, int]) -> tuple[Column, list[str]]:
    """Templates with the places of their required words, the rarest first, and the words under
    which they are found."""
    rows, keys = [], set()
    for template in templates:
        words = template.text.split()
        order = sorted(template.required_places(), key=lambda k: (counts[words[k]], words[k], k))
        keys.add(words[order[0]])
        rows.append(F.struct(
            F.lit(template.label).alias("label"), F.lit(words[order[0]]).alias("key"),
            F.array(*map(F.lit, order)).alias("order"), F.array(*map(F.lit, words)).alias("words")))
    return F.array(*rows), sorted(keys)


def find_licenses(docs: DataFrame, templates: Sequence[Template] = FAMILIES + LICENSES) -> DataFrame:
    """One row per document: doc_id, n_words, and notices, an array of (start, label, words,
    score) in the order of their starts. Words are numbered from 0, ``words`` is the template's
    length and ``score`` the share of its words in place, 1 for the exact text. A start below 0
    means that the document begins after the template's first words.

    ``docs`` needs doc_id and text; other columns are ignored, repeated rows and rows without an
    id stay. NULL and empty texts have no words and no notices. An empty table gives no rows.
    """
    index, keys = _index(templates, document_counts(docs, sorted({w for t in templates for w in t.text.split()})))
    looked_up = docs.select("doc_id", words_of(F.col("text")).alias("words")).withColumn("hits", F.filter(
        F.transform("words", lambda w, k: F.when(w.isin(keys), k)), lambda k: k.isNotNull()))

    def tried(place: Column) -> Column:
        here = F.filter(index, lambda t: t["key"] == F.get("words", place))
        return F.transform(here, lambda t: F.struct((place - t["order"][0]).alias("start"), t.alias("template")))

    def stands(attempt: Column, k: Column) -> Column:
        place = attempt["start"] + k
        return (place >= 0) & F.coalesce(F.get("words", F.greatest(place, F.lit(0))) == F.get(
            attempt["template"]["words"], k), F.lit(False))

    found = F.filter(F.flatten(F.transform("hits", tried)),
                     lambda a: F.forall(a["template"]["order"], lambda k: stands(a, k)))

    def notice(a: Column) -> Column:
        size = F.size(a["template"]["words"])
        place = F.filter(F.sequence(F.lit(0), size - 1), lambda k: stands(a, k))
        return F.struct(a["start"].alias("start"), a["template"]["label"].alias("label"), size.alias("words"),
                        (F.size(place) / size).alias("score"))

    return looked_up.select("doc_id", F.size("words").cast("long").alias("n_words"),
                            F.array_sort(F.transform(found, notice)).alias("notices"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, and where it names a family of licences or reserves
    all rights."""
    found = find_licenses(read(spark, data_dir, "documents"))
    names = [t.label for t in FAMILIES]
    base = found.withColumn("base", F.filter("notices", lambda n: n["label"].isin(names)))

    def joined(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform("base", lambda n: n["start"])
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined("base").alias("base_labels"), joined("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"))
