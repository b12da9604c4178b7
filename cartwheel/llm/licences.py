"""Finds licence texts in files by a positional index of each licence's rarest words."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Phrase(NamedTuple):
    words: str
    label: str


class Licence(NamedTuple):
    """A passage of a licence, and the phrase that must stand in a text for it to count."""

    label: str
    sentence: str
    key_phrase: str


PHRASES = (Phrase("mit license", "mit"), Phrase("apache license", "apache"), Phrase("general public license", "gpl"))

#: Passages by which licences are known: those that files quote, and others from their texts.
LICENCES = (
    Licence("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Licence("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "substantial portions of the software"),
    Licence("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability", "warranty of any kind express or implied"),
    Licence("mit", "released under the mit license", "mit license"),
    Licence("apache", "licensed under the apache license version 2 0", "apache license"),
    Licence("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    Licence("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license", "contributor hereby grants to you"),
    Licence("apache", "distributed on an as is basis without warranties or conditions of any kind either express or implied", "without warranties or conditions of any kind"),
    Licence("gpl", "licensed under the gnu general public license version 3", "general public license"),
    Licence("gpl", "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty", "in the hope that it will be useful"),
    Licence("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    Licence("gpl", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed", "verbatim copies of this license document"),
    Licence("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Licence("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    Licence("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Licence("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", "redistributions of source code must retain"),
    Licence("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", "may be used to endorse or promote products"),
    Licence("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Licence("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    Licence("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Licence("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Licence("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary", "compile sell or distribute this software"),
    Licence("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "altered source versions"),
    Licence("boost", "boost software license version 1 0", "boost software license"),
    Licence("artistic", "under the terms of the artistic license 2 0", "artistic license"),
    Licence("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights", "waived all copyright and related or neighboring rights"),
    Licence("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Licence("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Licence("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
)


def document_frequencies(worded: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """How many rows' `words` hold each word of the vocabulary."""
    shared = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counts = worded.select(F.explode(shared).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}


def places_of(phrases: Sequence[Phrase]) -> Column:
    """Where each phrase begins in `words`: an array of (start, label)."""

    def at(word: Column, i: Column) -> Column:
        out = F.lit(None)
        for words, label in phrases:
            *before, last = words.split()
            same = word == last
            for k, w in enumerate(reversed(before), 1):
                same &= (i >= k) & (F.get("words", i - k) == w)
            out = F.when(same, F.struct((i - len(before)).cast("long").alias("start"), F.lit(label).alias("label"))).otherwise(out)
        return out

    return F.filter(F.transform("words", at), lambda x: x.isNotNull())


def find_licences(
    docs: DataFrame,
    *,
    carry: Sequence[str] = ("doc_id",),
    text: str = "text",
    phrases: Sequence[Phrase] = PHRASES,
    licences: Sequence[Licence] = LICENCES,
    rare_words: int = 4,
    min_share: float = 0.6,
) -> DataFrame:
    """Licences named or quoted in every text, from whole texts.

    Adds n_words; n_base, first_word and last_word, the number of places where a
    phrase stands and the first and last of them (null if none); base_labels and
    labels, sorted and comma-joined; and score, how well the best licence fits.

    The rare_words of each licence's sentence that the fewest documents hold make
    up its postings. A text's words vote for a licence and a starting place; votes
    are weighted by rarity, and a place with min_share of the weight counts if the
    licence's key phrase stands in the text too. A named phrase scores 1. Null and
    empty texts have no words and no licence. Rows are judged one by one.
    """
    if not licences or not phrases:
        raise ValueError("at least one phrase and one licence are needed")
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    worded = docs.select(*carry, F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)).alias("words"))

    vocabulary = sorted({w for x in licences for w in x.sentence.split()})
    found = document_frequencies(worded, vocabulary)
    rarity = {w: 1 / math.log2(2 + found.get(w, 0)) for w in vocabulary}
    postings: dict[str, list[tuple[int, int, float]]] = {}
    for k, licence in enumerate(licences):
        words = licence.sentence.split()
        rare = sorted(set(words), key=lambda w: (-rarity[w], w))[:rare_words]
        places = [(w, i) for i, w in enumerate(words) if w in rare]
        weight = sum(rarity[w] for w, _ in places)
        for w, i in places:
            postings.setdefault(w, []).append((k, i, rarity[w] / weight))

    entry = "array<struct<licence:int,place:int,weight:double>>"
    index = F.create_map(*(F.lit(x) if i % 2 == 0 else x for w, entries in postings.items() for i, x in enumerate((w, F.array(*(F.struct(*map(F.lit, e)) for e in entries)).cast(entry)))))

    def votes(word: Column, i: Column) -> Column:
        cast = F.transform(index[word], lambda e: F.struct(e.licence.alias("licence"), (i - e.place).alias("start"), e.weight.alias("weight")))
        return F.when(word.isin(*postings), cast)  # a set tells most words apart before the index is looked up

    def count(state: Column, vote: Column) -> Column:
        same = (state.licence == vote.licence) & (state.start == vote.start)
        share = F.when(same, state.share).otherwise(F.lit(0.0)) + vote.weight
        last = F.try_element_at(state.fits, F.lit(-1))
        known = F.coalesce(last.licence == vote.licence, F.lit(False))
        fit = F.struct(vote.licence.alias("licence"), share.alias("share"))
        kept = F.when(known, F.slice(state.fits, 1, F.size(state.fits) - 1)).otherwise(state.fits)
        better = (share >= min_share - 1e-9) & (~known | (share > last.share))
        return F.struct(
            vote.licence.alias("licence"),
            vote.start.alias("start"),
            share.alias("share"),
            F.when(better, F.concat(kept, F.array(fit))).otherwise(state.fits).alias("fits"),
        )

    start = F.struct(
        F.lit(-1).alias("licence"), F.lit(0).alias("start"), F.lit(0.0).alias("share"), F.expr("cast(array() as array<struct<licence:int,share:double>>)").alias("fits")
    )
    sorted_votes = F.array_sort(F.flatten(F.filter(F.transform("words", votes), lambda x: x.isNotNull())))
    phrase_at = [F.contains("joined", F.lit(f" {x.key_phrase} ")) for x in licences]
    verified = F.filter("fits", lambda x: F.get(F.array(*phrase_at), x.licence))
    labels = F.array(*(F.lit(x.label) for x in licences))

    rare = F.arrays_overlap("words", F.array(*map(F.lit, sorted({*postings, *(p.words.split()[-1] for p in phrases)}))))
    marked = worded.withColumn("rare", rare)
    marked = marked.withColumns(
        {
            "places": F.when(F.col("rare"), places_of(phrases)),
            "fits": F.when(F.col("rare"), F.aggregate(sorted_votes, start, count).fits),
            "joined": F.when(F.col("rare"), F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))),
        }
    ).withColumn("fits", verified)
    base = F.coalesce(F.array_sort(F.array_distinct(F.transform("places", lambda x: x.label))), F.array().cast("array<string>"))
    more = F.coalesce(F.transform("fits", lambda x: F.get(labels, x.licence)), F.array().cast("array<string>"))
    own = {"n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"}
    return marked.select(
        *(c for c in carry if c.lower() not in own),
        F.size("words").cast("long").alias("n_words"),
        F.when(F.col("rare"), F.size("places")).otherwise(0).cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda x: x.start)).alias("first_word"),
        F.array_max(F.transform("places", lambda x: x.start)).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("fits", lambda x: x.share)), F.lit(0.0)))).alias("score"),
    )
