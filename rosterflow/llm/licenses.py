"""License notices in texts, found through a positional index of rare words.

Every notice is a template: a few lines of words, of which some phrases are
mandatory.  The index keeps where each word stands in each template.  Words are
ranked by how few documents have them.  Of the words that a file shares with a
template, the rarest are looked up; where their places in the file, less those
in the template, agree, the template may begin.  There its mandatory phrases
must stand word for word, while other words may differ.

Licenses that are only named are found as fixed phrases.  Everything is column
expressions over one row, so no text is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, and their labels.
NAMED = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """A license notice; ``[`` and ``]`` enclose its mandatory phrases."""

    label: str
    text: str


#: Usual notices of public licenses, as they stand in file headers and page footers.
NOTICES = (
    Notice("gpl-3.0", "This work is licensed under the [GNU General Public License, version 3]"),
    Notice("gpl-2.0", "This work is licensed under the [GNU General Public License, version 2]"),
    Notice(
        "gpl-header",
        "This program is [free software]: you can redistribute it and/or modify it under the terms of the "
        "[GNU General Public License] as published by the Free Software Foundation",
    ),
    Notice(
        "lgpl-header",
        "This library is [free software]; you can redistribute it and/or modify it under the terms of the "
        "[GNU Lesser General Public License] as published by the Free Software Foundation",
    ),
    Notice(
        "agpl-header",
        "This program is [free software]: you can redistribute it and/or modify it under the terms of the "
        "[GNU Affero General Public License] as published by the Free Software Foundation",
    ),
    Notice("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Notice(
        "apache-header",
        'Licensed under the [Apache License, Version 2.0] (the "License"); [you may not use this file except in compliance] with the License',
    ),
    Notice("mit-release", "Released under the [MIT License]"),
    Notice(
        "mit-permission",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), [to deal in the Software without restriction]',
    ),
    Notice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "are permitted provided that the [following conditions are met]",
    ),
    Notice(
        "isc",
        "Permission to [use, copy, modify, and/or distribute this software] for any purpose with or without fee is hereby granted",
    ),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    Notice("unlicense", "This is free and unencumbered software [released into the public domain]"),
    Notice("cc-by-4.0", "Licensed under [CC BY 4.0]"),
    Notice("cc-by-sa-4.0", "Licensed under [CC BY-SA 4.0]"),
    Notice("cc-by-nc-4.0", "Licensed under [CC BY-NC 4.0]"),
    Notice("cc-by", "This work is licensed under a [Creative Commons Attribution] 4.0 International License"),
    Notice("cc0", "To the extent possible under law, the author has [waived all copyright] and related or neighboring rights to this work"),
)


def _words(text: Column) -> Column:
    """Words of a text with A-Z as a-z; null texts have none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), F.lit(WORD), F.lit(0))


def template_index(notices: tuple[Notice, ...] = NOTICES) -> Column:
    """The notices as one constant: label, words, and the places of the mandatory ones."""

    def entry(notice: Notice) -> Column:
        parts = notice.text.replace("]", "[").split("[")  # every second part is mandatory
        words = [(word, k % 2 == 1) for k, part in enumerate(parts) for word in re.findall(WORD, part.lower())]
        needed = [F.lit(k) for k, (_, must) in enumerate(words) if must]
        return F.struct(F.lit(notice.label).alias("label"), _strings([word for word, _ in words]).alias("words"), F.array(*needed).alias("needed"))

    return F.array(*[entry(notice) for notice in notices])


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def words_by_rarity(docs: DataFrame, index: Column) -> list[str]:
    """The words of all templates, those that the fewest documents have first, counted over all texts."""
    known = F.array_distinct(F.flatten(F.transform(index, lambda notice: notice["words"])))
    held = docs.select(F.explode(F.array_intersect(known, _words(F.col("text")))).alias("word")).groupBy("word").count()
    every = docs.sparkSession.range(1).select(F.explode(known).alias("word"))
    # As many rows as the templates have words.
    return [r.word for r in every.join(held, "word", "left").orderBy(F.coalesce("count", F.lit(0)), "word").collect()]


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, rarest: int = 3) -> DataFrame:
    """License names and notices in every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    One row per input row: ``n_words``; ``places``, the word offsets at which a
    license is named; ``named``, the labels of those names; ``notices``, the
    labels of the notices found; and ``score``, 0 without either, one half for a
    name, and from there up to 1 by the share of a notice's words that stand in
    place.  Null and empty texts have nothing, and repeated rows are judged each.
    """
    index = template_index(notices)
    ranked = words_by_rarity(docs, index)
    phrases = [(phrase.split(), label) for phrase, label in NAMED.items()]
    openers = sorted({words[0] for words, _ in phrases})

    def named_at(at: Column) -> Column:
        """The label of the license named at a place, null if none is."""
        whole = [reduce(and_, [F.get("words", at + k) == word for k, word in enumerate(words)]) for words, _ in phrases]
        return F.coalesce(*[F.when(stands, label) for stands, (_, label) in zip(whole, phrases)])

    def begins(notice: Column, word: Column) -> Column:
        """Where a template may begin, judged by the places of one of its words."""
        own = F.filter(F.sequence(F.lit(0), F.size(notice["words"]) - 1), lambda k: F.get(notice["words"], k) == word)
        return F.flatten(F.transform(F.filter("hits", lambda hit: hit["word"] == word), lambda hit: F.transform(own, lambda k: hit["at"] - k)))

    def share(notice: Column, start: Column) -> Column:
        """The share of a template's words in place if it begins at ``start``; null if a mandatory one is not."""
        whole = F.forall(notice["needed"], lambda k: F.get("words", start + k).eqNullSafe(F.get(notice["words"], k)))
        same = F.filter(F.transform(notice["words"], lambda word, k: F.get("words", start + k).eqNullSafe(word)), lambda x: x)
        return F.when(whole, F.size(same) / F.size(notice["words"]))

    def judged(notice: Column) -> Column:
        anchors = F.slice(F.array_intersect("held", notice["words"]), 1, rarest)
        starts = F.aggregate(
            F.slice(anchors, 2, rarest), begins(notice, F.get(anchors, 0)), lambda seen, word: F.array_intersect(seen, begins(notice, word))
        )
        return F.struct(notice["label"].alias("label"), F.array_max(F.transform(starts, lambda at: share(notice, at))).alias("share"))

    def possible(notice: Column) -> Column:
        return F.forall(notice["needed"], lambda k: F.array_contains("held", F.get(notice["words"], k)))

    no_hits = F.array().cast("array<struct<at:int,word:string>>")
    known = F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    hits = F.filter(known, lambda hit: hit["word"].isin(sorted({*ranked, *openers})))
    best = F.coalesce(F.array_max("notices.share"), F.lit(0.0))
    return (
        docs.select("doc_id", _words(F.col("text")).alias("words"))
        .select("*", F.array_intersect(_strings(ranked), "words").alias("held"))
        .select("*", F.filter(index, possible).alias("notices"))
        .select("*", F.when((F.size("notices") > 0) | F.arrays_overlap("words", _strings(openers)), hits).otherwise(no_hits).alias("hits"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.transform(F.filter("hits", lambda hit: hit["word"].isin(openers)), lambda hit: F.struct(hit["at"].alias("at"), named_at(hit["at"]).alias("label"))).alias("named"),
            F.transform("notices", judged).alias("notices"),
        )
        .withColumns({"named": F.filter("named", lambda x: x["label"].isNotNull()), "notices": F.filter("notices", lambda x: x["share"].isNotNull())})
        .select(
            "doc_id",
            "n_words",
            F.transform("named.at", lambda at: at.cast("long")).alias("places"),
            F.array_sort(F.array_distinct("named.label")).alias("named"),
            F.array_sort(F.array_distinct("notices.label")).alias("notices"),
            F.when((F.size("named") > 0) | (F.size("notices") > 0), 0.5 + best / 2).otherwise(0.0).alias("score"),
        )
    )
