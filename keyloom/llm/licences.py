"""Finds licence notices through a positional index of their rarest words.

Every notice has a mandatory key phrase and the words that usually stand around it. The index
maps one word of each key phrase, the one that fewest documents hold, to the phrase and to the
word's place in it. A text's hits on these rare words give the places where a phrase can start;
only there are the phrase's other words compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.storage import stored

#: Licence label, notice, and the key phrase inside it. Words are lower-case, as in the index.
NOTICES = [
    ("mit", "released under the mit license", "under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    ("gpl", "this work is licensed under the gnu general public license version", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "use in source and binary forms"),
    ("epl", "made available under the eclipse public license", "eclipse public license"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
#: Phrases whose every place is counted; the other notices only add labels.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

KELVIN_SIGN = "\u212a"  # the only other character that lower() turns into one ASCII letter


def words(text: str = "text") -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, in lower case.

    Only ASCII words are looked up, so lower() serves as long as it makes no ASCII letter from
    another character; the Kelvin sign is therefore replaced by a character it leaves alone.
    """
    lowered = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(KELVIN_SIGN), F.lit("\u00b0")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def rarest_words(texts: DataFrame) -> dict[str, str]:
    """For each key phrase its word with the highest inverse document frequency in `texts`."""
    phrases = {key: key.split() for _, _, key in NOTICES}
    vocabulary = sorted({w for ws in phrases.values() for w in ws})
    held = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counts = texts.select(F.explode(held).alias("word")).groupBy("word").count()
    holders = {r["word"]: r["count"] for r in counts.collect()}  # a row per word of the phrases
    return {key: min(ws, key=lambda w: (holders.get(w, 0), ws.index(w))) for key, ws in phrases.items()}


def postings(rare: dict[str, str]) -> Column:
    """The index: a map from a rare word to its phrases, with the word's place in each."""
    index: dict[str, list[Column]] = {}
    for label, notice, key in NOTICES:
        around, phrase = notice.split(), key.split()
        before = next(i for i in range(len(around)) if around[i : i + len(phrase)] == phrase)
        index.setdefault(rare[key], []).append(
            F.struct(
                F.lit(label).alias("label"),
                F.lit(phrase.index(rare[key])).alias("at"),
                F.lit(before).alias("before"),
                F.array(*map(F.lit, phrase)).alias("phrase"),
                F.array(*map(F.lit, around)).alias("notice"),
                F.lit(key in BASE_PHRASES).alias("base"),
            )
        )
    pairs = [x for word, places in index.items() for x in (F.lit(word), F.array(*places))]
    return F.create_map(*pairs)


def matches(rare: dict[str, str]) -> Column:
    """Every place of a key phrase in the column `words`: its first word (from 0), label, whether
    it is a base phrase, and the share of the notice's words that stand where they should."""
    index = postings(rare)
    anchors = F.array(*map(F.lit, sorted(set(rare.values()))))
    placed = F.transform("words", lambda w, i: F.struct(i.alias("i"), w.alias("w")))
    hits = F.filter(placed, lambda x: F.array_contains(anchors, x["w"]))
    starts = F.flatten(
        F.transform(
            hits,
            lambda hit: F.transform(
                F.element_at(index, hit["w"]), lambda p: F.struct((hit["i"] - p["at"]).alias("start"), p.alias("p"))
            ),
        )
    )
    verified = F.filter(
        starts,
        lambda m: (m["start"] >= 0)
        & (F.slice("words", F.greatest(m["start"], F.lit(0)) + 1, F.size(m["p"]["phrase"])) == m["p"]["phrase"]),
    )

    def agreement(m: Column) -> Column:
        agreeing = F.filter(
            m["p"]["notice"], lambda w, i: F.get("words", m["start"] - m["p"]["before"] + i).eqNullSafe(w)
        )
        return F.size(agreeing) / F.size(m["p"]["notice"])

    return F.transform(
        verified,
        lambda m: F.struct(
            m["start"].cast("long").alias("start"),
            m["p"]["label"].alias("label"),
            m["p"]["base"].alias("base"),
            agreement(m).alias("agreement"),
        ),
    )


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with its word count and licence notices.

    n_base, first_word, last_word and base_labels tell of the base phrases only, labels of all
    notices; score is the best agreement with a notice around its key phrase. Without a notice
    the labels are empty, the places null and the score 0. Null texts count as empty. Repeated
    rows are scanned one by one; other columns are ignored.
    """
    texts = docs.select("doc_id", words().alias("words"))
    rare = rarest_words(texts)
    anchors = F.array(*map(F.lit, sorted(set(rare.values()))))
    no_match = F.array().cast("array<struct<start:bigint,label:string,base:boolean,agreement:double>>")
    found = texts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", anchors), matches(rare)).otherwise(no_match).alias("found"),
    )
    found = stored(found)
    base = F.filter("found", lambda m: m["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["start"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["agreement"])), F.lit(0.0)).alias("score"),
    )
