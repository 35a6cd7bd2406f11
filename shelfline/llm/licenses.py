"""License scans as an exact set-similarity join of text blocks with license templates, with
DataFrame functions only.

A text meets a template when some run of its words, twice as long as a step, contains at least the
template's share of its distinct words. Wherever such a run starts, it lies whole in the block that starts at
the last full step before it and is three steps long, so the join looks at blocks. The tokens of all templates are ordered by how often
the corpus has them, rarest first, and the join uses that order:

- prefix filter: a block that meets a template has one of the template's rarest words; the others
  are never looked at;
- length filter: the block must have enough words of the templates at all;
- positional filter: what can still follow the first shared word, in the template and in the
  block, must be enough.

Pairs that pass are counted out in full, for every run that starts in the block's first step. Phrases are templates that must be contained whole;
their places are then the starts where their words stand in a row.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import documents, stored
from shelfline.llm.exact_dedup import LOWER, UPPER

# Words in a step, unless a template is longer, which then sets it.
STEP = 32

# License names that are looked for word by word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences by which texts state their license, with the label of each.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution license": "cc",
}
CONTAINMENT = 0.8


@dataclass(frozen=True)
class Template:
    words: tuple[str, ...]
    label: str
    phrase: bool
    needed: int  # distinct words that a block must have


def templates(phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
              containment: float = CONTAINMENT) -> list[Template]:
    out = [Template(tuple(t.split()), label, True, len(set(t.split()))) for t, label in phrases.items()]
    out += [Template(tuple(t.split()), label, False, ceil(containment * len(set(t.split())))) for t, label in notices.items()]
    return out


def license_words(text: Column) -> Column:
    """The runs of digits, letters and non-ASCII characters, A-Z in lower case; none for null."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def token_order(docs: DataFrame, tokens: list[str]) -> dict[str, int]:
    """Rank of each template token by its frequency in all texts, rarest first. Only the templates'
    own tokens are counted, so the answer is as small as they are."""
    counts = (docs.select(F.explode(license_words(F.col("text"))).alias("token")).filter(F.col("token").isin(tokens))
              .groupBy("token").count().collect())
    frequency = dict.fromkeys(tokens, 0) | {r["token"]: r["count"] for r in counts}
    return {t: k for k, t in enumerate(sorted(frequency, key=lambda t: (frequency[t], t)))}


def license_findings(docs: DataFrame, wanted: list[Template] | None = None) -> DataFrame:
    """Every row's doc_id and n_words, and its findings: an array of (label, phrase, containment,
    block, starts), empty where no block meets a template. starts are the places of a phrase, in
    words from 0. Rows that repeat a doc_id are scanned each for itself."""
    wanted = templates() if wanted is None else wanted
    spark = docs.sparkSession
    tokens = sorted({w for t in wanted for w in t.words})
    rank = token_order(docs, tokens)
    ordered = [sorted(rank[w] for w in set(t.words)) for t in wanted]
    prefixes = [r[: len(r) - t.needed + 1] for r, t in zip(ordered, wanted)]
    step = max([STEP, *(len(t.words) for t in wanted)])
    rare = sorted(t for t in tokens if any(rank[t] in p for p in prefixes))

    # Candidate blocks: those with a prefix token.
    words = docs.select("doc_id", license_words(F.col("text")).alias("words"))
    hits = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), F.floor(i / step).cast("int"))))
    numbers = F.array_distinct(F.flatten(F.transform(F.array_distinct(hits), lambda b: F.array(*[F.greatest(b - k, F.lit(0)) for k in range(3)]))))
    blocks = F.transform(numbers, lambda b: F.struct(b.alias("block"), F.slice("words", b * step + 1, 3 * step).alias("words")))
    none = F.expr("CAST(array() AS array<struct<block: int, words: array<string>>>)")
    scanned = stored(words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))), blocks).otherwise(none).alias("blocks"),
    ).withColumn("row", F.monotonically_increasing_id()))

    # The join, on the ranks of prefix tokens.
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    known = F.array_sort(F.array_compact(F.transform(F.array_distinct("words"), lambda w: F.element_at(ranks, w))))
    parts = scanned.select("row", F.inline("blocks")).withColumn("known", known)
    side = spark.createDataFrame(
        [(k, r, at, t.label, t.phrase, list(t.words), t.needed, order)
         for k, (t, order, prefix) in enumerate(zip(wanted, ordered, prefixes)) for at, r in enumerate(prefix)],
        "template int, rank int, at int, label string, phrase boolean, template_words array<string>, needed int, template_ranks array<int>")
    pairs = parts.select("row", "block", "words", "known", F.posexplode("known").alias("place", "rank")).join(F.broadcast(side), "rank")
    possible = F.least(F.size("template_ranks") - F.col("at"), F.size("known") - F.col("place"))
    shared = F.array_intersect("known", "template_ranks")
    # A pair that shares several prefix tokens is counted out at the first one only.
    met = pairs.filter(F.size("known") >= F.col("needed")).filter((F.size(shared) >= F.col("needed")) & (possible >= F.col("needed"))
                                                                  & (F.element_at(shared, 1) == F.col("rank")))
    # The most words of the template in any run that starts in the block's first step.
    runs = F.sequence(F.lit(0), F.least(F.lit(step), F.size("words")) - 1)
    met = met.withColumn("most", F.array_max(F.transform(runs, lambda i: F.size(
        F.array_intersect(F.slice("words", i + 1, 2 * step), "template_words"))))).filter(F.col("most") >= F.col("needed"))
    length = F.size("template_words")
    starts = F.filter(F.sequence(F.lit(0), F.least(F.lit(step - 1), F.size("words") - length)),
                      lambda i: F.slice("words", i + 1, length) == F.col("template_words"))
    starts = F.when(F.col("phrase") & (F.size("words") >= length), F.transform(starts, lambda i: (F.col("block") * step + i).cast("long")))
    found = met.select("row", F.struct("label", "phrase", (F.col("most") / F.size("template_ranks")).alias("containment"), "block",
                                       F.coalesce(starts, F.expr("CAST(array() AS array<bigint>)")).alias("starts")).alias("finding"))
    found = found.filter(~F.col("finding.phrase") | (F.size("finding.starts") > 0))
    # A text has at most as many findings as blocks times templates.
    per_row = found.groupBy(F.col("row").alias("found_row")).agg(F.collect_list("finding").alias("findings"))
    empty = F.expr("CAST(array() AS array<struct<label: string, phrase: boolean, containment: double, block: int, starts: array<bigint>>>)")
    return scanned.select("row", "doc_id", "n_words").join(per_row, F.col("row") == F.col("found_row"), "left").select(
        "doc_id", "n_words", F.coalesce("findings", empty).alias("findings"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license names and notices of every document."""
    rows = license_findings(documents(spark, tables_dir))
    named = F.filter("findings", lambda f: f["phrase"])
    starts = F.flatten(F.transform(named, lambda f: f["starts"]))

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return rows.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda f: f["containment"])), F.lit(0.0)).alias("score"))
