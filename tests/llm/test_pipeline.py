"""Test the corpus pipeline on hand-crafted cases. The texts and the secret token are synthetic."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from ordermart.sources.catalog import read_table
from ordermart.workspace import stage
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, rows_of

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_affects_only_its_target_rows(spark, small_data):
    rng = Random(14)
    long_text = generate_text(rng, 30_000)
    item_text = read_table(spark, small_data, "benchmark").first().text
    texts = {
        1: long_text,
        2: f"{long_text} end",
        3: "you stupid idiot, you worthless moron, you pathetic loser",
        4: f"{generate_text(rng, 50)} {item_text}",
        5: 'set token = "q7Zp0Xk3Vb9Lm2Rt" first',
        6: None,
        7: "",
        None: generate_text(rng, 40),
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    docs = input_df = with_conflicting_columns(make_df(spark, SCHEMA, [*rows, rows[0]]))

    remaining_ids = set(texts)
    for (_, stage_fn), dropped_ids in zip(
        corpus_pipeline.STAGES, [{3}, {2, 7}, {4}, set()]
    ):
        docs = stage(stage_fn(spark, docs, small_data))
        remaining_ids -= dropped_ids
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    redacted = 'set token = "[SECRET]" first'
    assert_rows_equal(
        docs.select(input_df.columns[:5]),
        [rows[0], (5, redacted, None, None, len(redacted)), rows[5], rows[7]],
    )
    mix_df = corpus_pipeline.mix_to_targets(spark, docs, small_data)
    assert_rows_equal(mix_df.filter("copy_no = 1").drop("copy_no"), rows_of(docs))


@pytest.fixture(scope="module")
def mix(spark, tiny_data):
    return corpus_pipeline.run(spark, tiny_data).collect()


@pytest.mark.usefixtures("losing_shuffles")
def test_pipeline_is_deterministic_under_shuffle_output_loss(
    many_partitions, tiny_data, mix
):
    assert_rows_equal(corpus_pipeline.run(many_partitions, tiny_data), mix)


def test_pipeline_output_has_no_contamination_duplicates_or_secrets(
    spark, tiny_data, mix
):
    benchmark_items = [
        row.text for row in read_table(spark, tiny_data, "benchmark").collect()
    ]
    assert {row.copy_no for row in mix} == {1, 2}
    assert len({(row.text, row.copy_no) for row in mix}) == len(mix) > 150
    assert not any(item in row.text for row in mix for item in benchmark_items)
    assert all(
        row.text.count('token = "') == row.text.count('token = "[SECRET]')
        for row in mix
    )


def test_every_stage_handles_empty_input(spark, tiny_data):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert rows_of(stage_fn(spark, make_df(spark, SCHEMA, []), tiny_data)) == []
