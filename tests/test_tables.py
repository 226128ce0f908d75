"""Tests for Parquet tables, database tables and the shared workspace."""

from __future__ import annotations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from ordermart.operators.graphs import connected_components
from ordermart.session import run_concurrently
from ordermart.sources.tables import KeyedTable, ParquetTable, compute_content_label
from ordermart.workspace import scratch, shared_root, stage
from tests.support import assert_rows_equal, make_df


def make_failing_df(spark):
    """Return a DataFrame whose last task fails while the others succeed."""
    return spark.range(0, 40, 1, 4).selectExpr(
        "IF(id = 39, raise_error('stop'), id) AS row_id"
    )


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.append(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    with pytest.raises(Exception, match="stop"):
        table.replace(make_failing_df(spark))
    assert_rows_equal(table.read(), [(10,), (11,)])


def test_table_initializes_from_existing_parquet_data(spark, tmp_path):
    path = str(tmp_path / "table")
    make_df(spark, "v int, day int", [(1, 1), (2, 2)]).write.parquet(
        path, partitionBy="day"
    )
    table = ParquetTable(spark, path)
    table.append(make_df(spark, "v int, day int", [(3, 3)]))
    assert_rows_equal(table.read(), [(1, 1), (2, 2), (3, 3)])


def test_compaction_and_empty_batches_preserve_rows_ids_and_labels(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.append(make_df(spark, "row_id bigint", [(-7,), (-9,)]), "first")
    table.append(make_df(spark, "row_id bigint", []))
    for threshold, expected_batch_count in ((3, 2), (2, 1)):
        table.compact(threshold)
        assert (len(table.live_batches()), table.last_row_id()) == (
            expected_batch_count,
            -7,
        )
    assert table.has("first")
    assert_rows_equal(table.read(), [(-7,), (-9,)])


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        ParquetTable(spark, str(tmp_path)).append(spark.range(1), "../x")


@pytest.mark.parametrize("compact_after", [2, 50])
def test_upsert_replaces_all_rows_for_key(spark, tmp_path, compact_after):
    schema = "k string, v int"
    table = KeyedTable(spark, str(tmp_path), ["k"], compact_after)
    table.upsert(
        make_df(spark, schema, [("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)]),
        "one",
    )
    delete_keys_df = make_df(spark, "k string", [("a",), ("b",)])
    table.upsert(
        make_df(spark, schema, [("a", 3), (None, 2)]), "two", also_clear=delete_keys_df
    )
    table.upsert(make_df(spark, schema, [(None, 3), (None, 3)]), "three")
    assert_rows_equal(
        table.upsert(make_df(spark, schema, [("a", 9)]), "two"), [("a", 3), (None, 2)]
    )
    assert_rows_equal(table.read(), [("a", 3), ("c", 1), (None, 3), (None, 3)])


def test_keyed_table_compacts_only_when_deltas_exceed_base_size(spark, tmp_path):
    def make_batch(row_count: int):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "id", "md5(string(id)) AS text"
        )

    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    live_batch_counts = []
    for row_count in (5000, 1, 1, 9000, 1):
        table.upsert(make_batch(row_count))
        live_batch_counts.append(len(ParquetTable(spark, str(tmp_path)).live_batches()))
    assert live_batch_counts == [1, 2, 3, 4, 2] and table.read().count() == 9000


def test_content_label_depends_on_rows_but_not_row_order(spark):
    rows = [("a", None), ("b", "c")]
    datasets = [rows, rows[::-1], [(None, "a"), rows[1]], rows * 2, []]
    labels = [
        compute_content_label(make_df(spark, "x string, y string", dataset))
        for dataset in datasets
    ]
    assert labels[0] == labels[1] and len(set(labels)) == 4


def test_scratch_cleans_up_only_data_staged_in_its_scope(spark):
    def list_staging_dirs() -> set[Path]:
        return set(Path(urlparse(shared_root(spark)).path).glob("stage-*"))

    edges_df = stage(spark.range(9).selectExpr("id AS node", "id + 1 AS other"))
    initial_dirs = list_staging_dirs()
    with scratch(spark):
        components_df, _ = run_concurrently(
            spark, lambda: connected_components(edges_df), lambda: stage(edges_df)
        )
        assert (
            len(list_staging_dirs() - initial_dirs) == 2 and components_df.count() == 10
        )
    assert list_staging_dirs() == initial_dirs and edges_df.count() == 9


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)
