"""Detect license notices with an exact set-similarity join, using only native Spark expressions.

Each text is split into *blocks*. A block matches a template if it contains at least a given
fraction of the template's distinct words. Words are ranked by block frequency across the corpus,
rarest first, and the length, prefix and positional filters of Xiao, Wang, Lin and Yu (2008) prune
nearly all candidate pairs with no false negatives. The remaining candidates are verified.

Texts are scanned once and never shuffled. Only words in the template vocabulary can contribute to
an overlap, so all other words are filtered out of the blocks during the scan.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ordermart.llm.arrays import bind, record
from ordermart.llm.documents import WORD_PATTERN, lower_ascii, null_to_empty
from ordermart.workspace import stage

# Phrase-to-label mapping. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs for the standard notices and best-known sentences of common licenses.
TEMPLATES = (
    ("agpl-3.0", "GNU Affero General Public License version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    (
        "cc-by-nc-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0"),
    (
        "cc-by-nd-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    (
        "cc-by-sa-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2.0", "GNU General Public License version 2"),
    ("gpl-3.0", "GNU General Public License version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl-2.1", "GNU Lesser General Public License version 2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License version 3"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Matches a line break after a sentence end or an empty line, so wrapped sentences are not split.
BLOCK_BREAK_PATTERN = r"\n(?<=[.!?\n]\r?\n)"

_TEMPLATE_TYPE = "struct<template: int, label: string, needed: int, wanted: array<int>>"


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the start offset (``word``) and ``label`` of each phrase occurrence, in text order."""

    def find_occurrences(phrase: list[str], label: str) -> Column:
        def matches_at(pos: Column) -> Column:
            return reduce(
                and_, (get(words, pos + offset) == w for offset, w in enumerate(phrase))
            )

        starts = F.filter(sequence(lit(0), size(words)), matches_at)
        matches = transform(
            starts, lambda pos: record(word=pos.cast("long"), label=lit(label))
        )
        return when(array_contains(words, phrase[0]), matches).otherwise(array())

    empty_array = array().cast("array<struct<word: long, label: string>>")
    occurrences = (
        find_occurrences(_tokenize(phrase), label) for phrase, label in phrases.items()
    )
    return sort_array(concat(empty_array, *occurrences))


def _find_verbatim_templates(words: Column, templates: Sequence[list[str]]) -> Column:
    """Return the indices of templates that occur verbatim outside any superset template.

    Only templates whose words are a proper subset of another template's are checked.
    """

    def join_padded(template: list[str]) -> str:
        return f" {' '.join(template)} "

    def find_matches(text: Column) -> Column:
        matches = []
        for index, template in enumerate(templates):
            supersets = [
                join_padded(other) for other in templates if set(template) < set(other)
            ]
            masked_text = text
            for other in supersets:
                if join_padded(template) in other:
                    masked_text = regexp_replace(
                        masked_text, f"{re.escape(other[:-1])}(?= )", " -"
                    )
            if supersets:
                matches.append(when(masked_text.contains(join_padded(template)), index))
        return array_compact(array(*matches).cast("array<int>"))

    return bind(concat(lit(" "), array_join(words, " "), lit(" ")), find_matches)


def _rank_words_by_rarity(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    """Rank the vocabulary by block frequency, rarest first. Collects one count per word."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    sorted_words = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    return {word: rank for rank, word in enumerate(sorted_words)}


def _containment_join(blocks: DataFrame, templates: list[dict]) -> DataFrame:
    """Return the (block, template) pairs that share at least the template's ``needed`` tokens.

    A block's ``tokens`` and a template's ``wanted`` are both sorted arrays of word ranks.
    """
    # The templates are a literal in the query plan, so this side does not grow with the corpus.
    template_array = from_json(lit(json.dumps(templates)), f"array<{_TEMPLATE_TYPE}>")
    template_prefixes = (
        blocks.sparkSession.range(1)
        .select(inline(template_array))
        .selectExpr(
            "*",
            "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (template_at, token)",
        )
    )
    min_overlap = min(template["needed"] for template in templates)
    block_prefixes = blocks.selectExpr(
        "*",
        f"posexplode(slice(tokens, 1, greatest(0, size(tokens) - {min_overlap} + 1)))"
        " AS (block_at, token)",
    )
    length_filter = "size(tokens) >= needed"
    prefix_filter = "block_at <= size(tokens) - needed"
    # Positional filter: after the last shared prefix token, the shorter suffix bounds further overlap.
    max_overlap = (
        "count(*) + min(least(size(tokens) - block_at, size(wanted) - template_at)) - 1"
    )
    return (
        block_prefixes.join(broadcast(template_prefixes), "token")
        .filter(f"{length_filter} AND {prefix_filter}")
        .groupBy("row", "block", "tokens", "template", "label", "needed", "wanted")
        .agg(expr(max_overlap).alias("reachable"))
        .filter("reachable >= needed")
        .withColumn("overlap", size(array_intersect("tokens", "wanted")))
        .filter("overlap >= needed")
        .withColumn("containment", expr("overlap / size(wanted)"))
        .select("row", "block", "template", "label", "wanted", "overlap", "containment")
    )


def _match_blocks(
    scanned_docs: DataFrame,
    word_sets: list[tuple[str, set[str]]],
    vocabulary: list[str],
    share: float,
) -> DataFrame:
    blocks = scanned_docs.select("row", posexplode("blocks").alias("block", "words"))
    ranks = _rank_words_by_rarity(blocks, vocabulary)
    templates = [
        {
            "template": index,
            "label": label,
            "needed": math.ceil(round(share * len(words), 9)),
            "wanted": sorted(ranks[word] for word in words),
        }
        for index, (label, words) in enumerate(word_sets)
    ]
    # Spark map lookups are linear scans, so put the most frequent words first.
    rank_map = from_json(
        lit(json.dumps(dict(reversed(ranks.items())))), "map<string, int>"
    )
    tokens = sort_array(transform("words", lambda word: rank_map[word]))
    return _containment_join(
        blocks.select("row", "block", tokens.alias("tokens")), templates
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
    block_break: str = BLOCK_BREAK_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``phrases`` and ``matches`` for each row of ``docs``.

    ``phrases`` lists the 0-based start offset (``word``) and ``label`` of every phrase occurrence.
    ``matches`` lists every pair of ``block`` (0-based) and ``template`` (index into ``templates``)
    that meets ``min_containment``, with ``label``, ``overlap`` and ``containment``. Related licenses
    contain each other's words, so ``is_best`` is false when a match with greater overlap in the same
    block covers all of a template's words, unless that template also occurs verbatim on its own in
    the block. A block with several notices therefore has several best matches.

    Null and empty texts yield zero words and two empty arrays. Null and duplicate ids are preserved,
    and other columns are ignored. ``block_break`` is a regex that must not match inside a word.
    """
    tokenized_templates = [_tokenize(text) for _, text in templates]
    word_sets = [(label, set(_tokenize(text))) for label, text in templates]
    if (
        not word_sets
        or not all(words for _, words in word_sets)
        or not all(map(_tokenize, phrases))
    ):
        raise ValueError(
            "There must be templates, and every template and phrase needs a word"
        )
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    vocabulary = sorted({word for _, words in word_sets for word in words})

    def filter_to_vocabulary(words: Column) -> Column:
        return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    def scan_blocks(blocks: Column) -> Column:
        return bind(
            flatten(blocks),
            lambda words: record(
                n_words=size(words).cast("long"),
                phrases=_find_phrase_positions(words, phrases),
                blocks=transform(blocks, filter_to_vocabulary),
                spelled_out=transform(
                    blocks,
                    lambda block: _find_verbatim_templates(block, tokenized_templates),
                ),
            ),
        )

    words_by_block = transform(
        split(lower_ascii(null_to_empty("text")), block_break),
        lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
    )
    scanned_docs = stage(
        docs.select("doc_id", bind(words_by_block, scan_blocks).alias("scan")).select(
            monotonically_increasing_id().alias("row"), "doc_id", "scan.*"
        )
    )
    match_struct = struct(
        "block", "template", "label", "overlap", "containment", "is_best"
    )
    block_matches = (
        "collect_list(struct(overlap, wanted)) OVER (PARTITION BY row, block)"
    )
    is_subsumed = (
        "rival.overlap > overlap AND size(array_except(wanted, rival.wanted)) = 0"
    )
    matches = (
        _match_blocks(scanned_docs, word_sets, vocabulary, min_containment)
        .withColumn("rivals", expr(block_matches))
        .withColumn("is_best", expr(f"NOT exists(rivals, rival -> {is_subsumed})"))
        .groupBy("row")
        .agg(sort_array(collect_list(match_struct)).alias("matches"))
    )

    def mark_best_if_verbatim(match: Column) -> Column:
        is_verbatim = array_contains(
            col("spelled_out")[match["block"]], match["template"]
        )
        return match.withField("is_best", match["is_best"] | is_verbatim)

    final_matches = coalesce(transform("matches", mark_best_if_verbatim), array())
    return scanned_docs.join(matches, "row", "left").select(
        "doc_id", "n_words", "phrases", final_matches.alias("matches")
    )
