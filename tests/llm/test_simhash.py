"""Test SimHash deduplication against brute-force pairwise comparison. Small corpora are synthetic."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from ordermart.llm import simhash
from ordermart.llm.queries import near_duplicate_report
from ordermart.sources.catalog import read_table
from tests.llm.support import documents, generate_text
from tests.support import assert_rows_equal, make_df, rows_of


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def generate_clustered_codes(rng: Random, count: int) -> list[int]:
    """Generate distinct 64-bit codes, most within a small Hamming distance of another code."""
    codes = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 20))}
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        codes.add(rng.choice([0, rng.choice(sorted(codes))]) ^ flip_mask)
    return sorted(codes)


def test_near_duplicate_report_matches_brute_force(spark, small_data, tmp_path):
    texts = dict(rows_of(read_table(spark, small_data, "documents"), "doc_id", "text"))
    texts |= {
        -doc_id: f"{texts[doc_id // 3]} edit {doc_id}" for doc_id in range(1, 300)
    }
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = compute_expected_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (doc_id, f"{code:016x}", component_ids[doc_id])
        for doc_id, code in fingerprints.items()
    ]
    assert_rows_equal(near_duplicate_report(spark, str(tmp_path)), expected)


def test_fingerprint_matches_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one  TWO",
        "É\xa0b c\x0bd\x1ce",
        generate_text(Random(1), 40_000),
    ]
    actual = (
        documents(spark, enumerate(texts)).select(simhash.fingerprint("text")).collect()
    )
    assert [row[0] % 2**64 for row in actual] == list(map(plain_fingerprint, texts))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(300), 2**63 + 5, 2**64 - 1], np.uint64)
    assert (simhash.gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("count", [1, 2, 17, 700])
def test_index_covers_each_bit_once_and_finds_all_near_pairs(count):
    codes = np.array(generate_clustered_codes(Random(count), count)[:count], np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    levels = simhash.build_levels(codes)
    path_masks = [
        level.masks[np.arange(count) // 4**height]
        for height, level in enumerate(reversed(levels))
    ]
    assert (np.bitwise_count(path_masks).sum(axis=0) == 64).all()

    batches = simhash.search_levels(levels, 3, np.uint64(0))
    actual_pairs = [pair for batch in batches for pair in zip(*batch)]
    within_distance = np.tril(np.bitwise_count(codes[:, None] ^ codes) <= 3, -1)
    assert sorted(actual_pairs) == list(zip(*np.nonzero(within_distance)))


@pytest.mark.parametrize(("distance", "bucket_rows"), [(3, 100), (5, 2048)])
def test_splitting_oversized_buckets_preserves_connected_components(
    many_partitions, distance, bucket_rows
):
    codes = generate_clustered_codes(Random(11), 1200)
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(many_partitions, "fingerprint bigint", zip(signed_codes))
    edges = simhash.link_fingerprints(fingerprints_df, distance, bucket_rows).collect()
    expected_edges = [
        (a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= distance
    ]
    actual = compute_expected_components(
        codes, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == compute_expected_components(codes, expected_edges)

    shards_df = simhash._shard_fingerprints(fingerprints_df, distance, bucket_rows)
    buckets_df = shards_df.selectExpr("bits", "fingerprint & bits")
    assert buckets_df.groupBy(1, 2).count().filter(f"count > {bucket_rows}").isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group(many_partitions):
    long_text = generate_text(Random(12), 3000)
    rows = [
        (5, long_text),
        (4, f"{long_text} end"),
        (None, long_text),
        (7, None),
        (6, " "),
        (None, "alone here"),
    ]
    rows += [(8, "the same row")] * 40 + [(8, "another text under that id")]
    docs_df = documents(many_partitions, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], rows[4], rows[5], *rows[-2:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(simhash.find_near_duplicates(documents(spark, []))) == []
