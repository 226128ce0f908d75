"""Topic discovery for recurring requests in buyer messages.

Messages are short lists of requests, such as "leave it at the door, no invoice". They are tokenized
into phrases, and compound phrases made up entirely of more frequent ones are split further.
Spelling variants and phrases that almost always co-occur are clustered into a topic, which must
reach a minimum order count. There is no predefined topic list, so new topics are discovered
automatically, each named after its most frequent phrase.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, split

from ordermart.functions.quoting import literal, quote_literals
from ordermart.operators.fuzzy import join_within_distance
from ordermart.operators.graphs import connected_components
from ordermart.operators.joins import lookup, matching, anti_join
from ordermart.plans.current import read_lines
from ordermart.schemas import MISSING_TOKENS
from ordermart.workspace import stage, staged

# Phrases are delimited by punctuation, line breaks and spaces, except spaces between Latin words.
_PHRASE_BREAK_PATTERN = r"[,;!?，；。！？、\r\n\t]+|\.(?!\d)|(?<![a-z]) +| +(?![a-z ])"

# Merge two phrases into one topic if they are adjacent in at least this share of each one's orders.
_MIN_COOCCURRENCE_SHARE = 0.8

# A matching phrase is treated as a typo if a phrase one edit away is this many times as frequent.
_LATIN_WORDS_PATTERN = r"\A[a-z ']{8,}\z"
_TYPO_FREQUENCY_RATIO = 10

# Placeholder values that upstream tools write for an empty message.
_PLACEHOLDERS = sorted({"none", *(token.lower() for token in MISSING_TOKENS)})


def extract_message_phrases(messages: DataFrame) -> DataFrame:
    """Return each order's distinct phrases, with first ``position`` and next phrase ``follows``."""
    tokens = f"split(lower(buyer_message), {literal(_PHRASE_BREAK_PATTERN)})"
    normalized = f"transform({tokens}, piece -> regexp_replace(trim(piece), ' +', ' '))"
    phrases = rf"filter({normalized}, piece -> piece RLIKE r'\p{{L}}')"
    entry = "struct(phrase, position, get(phrases, position + 1) AS follows)"
    return (
        messages.selectExpr("order_id", f"{phrases} AS phrases")
        .selectExpr(
            "order_id", f"inline(transform(phrases, (phrase, position) -> {entry}))"
        )
        .filter(
            f"exists(split(phrase, ' '), word -> word NOT IN ({quote_literals(_PLACEHOLDERS)}))"
        )
        .groupBy("order_id", "phrase", "follows")
        .agg(expr("double(min(position)) AS position"))
    )


def _count_orders(phrases: DataFrame) -> DataFrame:
    return stage(
        phrases.groupBy("phrase").agg(expr("count(DISTINCT order_id) AS orders"))
    )


def split_compounds(phrases: DataFrame, min_orders: int) -> DataFrame:
    """Split each phrase that is fully covered by more frequent, recurring phrases into those parts.

    Latin-script requests may be separated by just a space, so punctuation alone cannot split them.
    """
    counts = _count_orders(phrases).withColumn("words", split("phrase", " "))
    recurring = counts.filter(f"orders >= {min_orders:d}")
    # Generate only the n-grams whose first word and length match those of a recurring phrase.
    ngram_keys = recurring.selectExpr(
        "words[0] AS word", "size(words) AS length"
    ).distinct()
    tokens = counts.filter("size(words) > 1").selectExpr(
        "*", "posexplode(words) AS (start, word)"
    )
    ngrams = (
        lookup(tokens, ngram_keys, ["word"])
        .filter("start + length <= size(words)")
        .selectExpr("*", "array_join(slice(words, start + 1, length), ' ') AS part")
    )
    matches = stage(
        lookup(
            ngrams,
            recurring.selectExpr("phrase AS part", "orders AS part_orders"),
            ["part"],
        )
        .filter("part_orders > orders")
        .selectExpr(
            "phrase", "size(words) AS words", "start", "start + length AS end", "part"
        )
    )
    covered_count = (
        "size(array_distinct(flatten(collect_list(sequence(start, end - 1)))))"
    )
    compounds = matches.groupBy("phrase", "words").agg(
        expr(f"{covered_count} AS covered")
    )
    compounds = compounds.filter("covered = words").select("phrase")

    is_nested = "other != it AND other.start <= it.start AND it.end <= other.end"
    parts = (
        anti_join(
            matching(matches, compounds, ["phrase"]), compounds.toDF("part"), ["part"]
        )
        .groupBy("phrase", "words")
        .agg(expr("collect_list(struct(start, end, part)) AS parts"))
        .withColumn(
            "parts",
            expr(f"filter(parts, it -> NOT exists(parts, other -> {is_nested}))"),
        )
        .selectExpr("phrase", "words", "inline(parts)")
    )
    return lookup(phrases, parts, ["phrase"]).selectExpr(
        "order_id",
        "coalesce(part, phrase) AS phrase",
        "IF(end < words, NULL, follows) AS follows",
        "position + coalesce(start / words, 0) AS position",
    )


def _find_spelling_variants(counts: DataFrame) -> DataFrame:
    """Pair phrases that differ only in spacing, punctuation, accents, width or a rare typo."""
    stripped = r"regexp_replace(phrase, r'[\s\p{P}]', '')"
    collated = counts.selectExpr(
        "phrase AS node", f"collate({stripped}, 'UNICODE_CI_AI') AS folded"
    )
    canonical = collated.groupBy("folded").agg(expr("min(node) AS other"))
    # Fuzzy-match Latin words only: a single Chinese character or digit can reverse the meaning.
    latin = counts.filter(f"phrase RLIKE {literal(_LATIN_WORDS_PATTERN)}")
    frequent = latin.filter(f"orders >= {_TYPO_FREQUENCY_RATIO}").toDF(
        "usual", "usual_orders"
    )
    pairs = join_within_distance(
        latin.drop("orders"), frequent.select("usual"), "phrase", "usual", 1
    )
    typos = lookup(lookup(pairs, latin, ["phrase"]), frequent, ["usual"]).filter(
        f"usual_orders >= {_TYPO_FREQUENCY_RATIO} * orders"
    )
    variants = lookup(collated, canonical, ["folded"]).select("node", "other")
    return variants.union(typos.select("phrase", "usual"))


def discover_topics(phrases: DataFrame, min_orders: int) -> DataFrame:
    """Map each ``phrase`` to a ``topic``. Merging by co-occurrence needs ``min_orders`` orders."""
    counts = _count_orders(phrases)
    bigrams = phrases.groupBy("phrase", "follows").agg(expr("count(*) AS together"))
    bigrams = lookup(bigrams.filter(f"together >= {min_orders:d}"), counts, ["phrase"])
    bigrams = lookup(bigrams, counts.toDF("follows", "orders_after"), ["follows"])
    collocations = bigrams.filter(
        f"together >= {_MIN_COOCCURRENCE_SHARE} * orders AND together >= {_MIN_COOCCURRENCE_SHARE} * orders_after"
    )
    edges = _find_spelling_variants(counts).union(
        collocations.select("phrase", "follows")
    )
    components = connected_components(edges)
    labelled = lookup(
        counts, components.toDF("phrase", "label"), ["phrase"]
    ).withColumn("label", coalesce("label", "phrase"))
    topic_names = labelled.groupBy("label").agg(
        expr("max_by(phrase, struct(orders, length(phrase), phrase)) AS topic")
    )
    return lookup(labelled, topic_names, ["label"]).select("phrase", "topic")


@staged
def tag_orders(lines: DataFrame, min_orders: int, min_share: float = 0.0) -> DataFrame:
    """Return one row per order and topic, for orders that have a buyer message.

    ``is_main`` flags the first topic in the message, and ``topic_orders`` is the topic's order
    count. A topic needs at least ``min_orders`` orders regardless of total message volume; set
    ``min_share`` to also require a minimum share of all messages. An order with a phrase that has
    no topic, or with a message that yields no phrases, gets one row with a null topic, flagging it
    for manual review by the packing desk. That row is the main one only if the order has no other.
    """
    messages = stage(
        lines.filter("buyer_message IS NOT NULL")
        .select("order_id", "buyer_message")
        .distinct()
    )
    min_support = max(min_orders, math.ceil(min_share * messages.count()))
    phrases = stage(
        split_compounds(stage(extract_message_phrases(messages)), min_orders)
    )
    tags = stage(
        lookup(phrases, discover_topics(phrases, min_orders), ["phrase"])
        .groupBy("order_id", "topic")
        .agg(expr("min(position) AS position"))
    )
    topic_counts = tags.groupBy("topic").agg(expr("count(*) AS topic_orders"))
    tags_with_counts = stage(lookup(tags, topic_counts, ["topic"]))
    tags = tags_with_counts.filter(f"topic_orders >= {min_support:d}")
    main_topics = tags.groupBy("order_id").agg(
        expr("min_by(topic, struct(position, topic)) AS main")
    )
    untagged = tags_with_counts.filter(f"topic_orders < {min_support:d}").select(
        "order_id"
    )
    no_phrases = anti_join(messages.select("order_id"), tags_with_counts, ["order_id"])
    all_tags = tags.unionByName(
        untagged.union(no_phrases).distinct(), allowMissingColumns=True
    )
    return all_tags.join(main_topics, "order_id", "left").selectExpr(
        "order_id", "topic", "topic <=> main AS is_main", "topic_orders"
    )


def buyer_message_topics(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Tag each order with the recurring requests in its buyer message, for the packing desk."""
    return tag_orders(read_lines(spark, data_dir), min_orders)
