"""Test decontamination against brute-force n-gram matching. Small corpora are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.expected import expected_sql
from ordermart.llm import decontamination
from ordermart.llm.decontamination import drop_contaminated, find_contamination, winnow
from ordermart.llm.queries import contamination_report
from tests.llm.support import documents, generate_text, tokenize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_duckdb,
    make_df,
    rows_of,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def find_overlaps_brute_force(
    text: str | None, items: list[tuple], span_length: int
) -> tuple:
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        width = min(span_length, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + width])
            for i in range(len(item_tokens) - width + 1)
        }
        for i in range(len(tokens) - width + 1) if item_tokens else ():
            if tuple(tokens[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(tokens), sorted(matched_positions), sorted(matched_ids - {None})


def test_contamination_report_matches_reference_sql(spark, small_data):
    report_df = contamination_report(spark, small_data)
    assert_matches_sql(
        report_df, create_duckdb(small_data), expected_sql("contamination_report")
    )
    assert not report_df.filter("contaminated").isEmpty()


WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=30)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=10, max_size=10),
    WORD_IDS_STRATEGY,
    WORD_IDS_STRATEGY,
)
def test_shared_span_yields_same_fingerprint_at_same_offset(
    shared_span, prefix, suffix
):
    (position,), (fingerprint,) = winnow(np.array(shared_span, np.uint64), 10, 4)
    padded_result = winnow(np.array(prefix + shared_span + suffix, np.uint64), 10, 4)
    assert (len(prefix) + position, fingerprint) in zip(*padded_result)


@pytest.mark.parametrize(
    ("gram", "cells"), [(7, 2**22), (3, 1)], ids=["filtered", "filter full"]
)
def test_matches_brute_force_on_repetitive_texts_and_short_items(
    many_partitions, gram, cells, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_CELLS", cells)
    monkeypatch.setattr(decontamination, "_STRETCH_WORDS", 16)
    rng = Random(8)
    items = [
        (n, generate_text(rng, length, 3))
        for n, length in enumerate([6, 8, 9, 10, 11, 40, 90])
    ]
    items += [
        (7, "Éa"),
        (7, "x, Y"),
        (None, "only hits"),
        (8, None),
        (9, "!"),
        items[5],
    ]
    texts = [generate_text(rng, rng.randrange(600), 3) for _ in range(30)]
    texts += [item_text for _, item_text in items] + [
        "éa ÉA",
        "X-y only\thits",
        items[6][1][9:60],
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x y")]

    contamination_df = find_contamination(
        documents(many_partitions, rows),
        make_df(many_partitions, ITEMS_SCHEMA, items),
        gram=gram,
    )
    assert_rows_equal(
        (
            (
                row.doc_id,
                row.n_words,
                [pos for s in row.spans for pos in range(*s)],
                row.item_ids,
            )
            for row in contamination_df.collect()
        ),
        [
            (doc_id, *find_overlaps_brute_force(text, items, 10))
            for doc_id, text in rows
        ],
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    item_text = generate_text(Random(9), 10)
    nine_word_prefix = item_text.rpartition(" ")[0]
    clean_rows = [
        (1, nine_word_prefix),
        (1, nine_word_prefix),
        (None, "clean"),
        (2, None),
    ]
    contaminated_rows = [
        (1, item_text),
        (None, item_text.upper()),
        (3, "filler " * 300_000 + item_text),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    clean_df = drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [(0, item_text)]))
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_common_phrase_does_not_cause_join_explosion(spark):
    # Joining documents to items on this phrase would produce over a billion rows.
    # Only every third document matches all ten words.
    prefix = "which one of the following statements is correct about"
    items = spark.range(30_000).selectExpr(
        "id AS item_id", f"'{prefix} this q' || id AS text"
    )
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        f"'{prefix} ' || IF(id % 3 = 0, 'this', 'that') || ' d' || id AS text",
    )
    counts_df = (
        drop_contaminated(docs, items)
        .selectExpr("doc_id % 3 AS kind")
        .groupBy("kind")
        .count()
    )
    assert_rows_equal(counts_df, [(1, 20_000), (2, 20_000)])


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    items = make_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert rows_of(find_contamination(docs, items.limit(0)).drop("key")) == [
        (1, 2, [], [])
    ]
    assert rows_of(find_contamination(docs.limit(0), items)) == []
