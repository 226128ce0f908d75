"""Tests that job results are unchanged when Spark recomputes lost shuffle output."""

from __future__ import annotations

import pytest

from ordermart.analytics.items import item_abc_classes
from ordermart.expected import expected_sql
from ordermart.plans.refresh import full_refresh
from tests.support import assert_matches_sql, create_duckdb


@pytest.mark.usefixtures("losing_shuffles")
@pytest.mark.parametrize("query", [full_refresh, item_abc_classes])
def test_row_ids_numbers_and_ranks_are_stable_after_shuffle_loss(
    many_partitions, awkward_data, query
):
    result_df = query(many_partitions, awkward_data)
    assert_matches_sql(
        result_df, create_duckdb(awkward_data), expected_sql(query.__name__)
    )
