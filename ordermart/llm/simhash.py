"""Near-duplicate detection by SimHash, with a Gray-order hierarchical index (Tang et al., 2015).

When sorted by Gray rank, adjacent fingerprints share many bits. Each index node covers a few
adjacent children and stores their common masked bit pattern, so the children store only the
remaining bits. A search accumulates Hamming distance from the root down and prunes a subtree as
soon as the distance exceeds the threshold.

Each Spark task builds an index of bounded size. Given ``max_distance + 1`` disjoint bit masks, two
matching fingerprints must be identical under at least one, so they share the *bucket* for that mask
and value. Oversized buckets are split the same way on their remaining bits, without losing any
matches. Identical fingerprints share one entry, and each task returns a spanning forest of its
matches rather than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from ordermart.llm.documents import document_key, to_keyed_rows
from ordermart.llm.words import apply_text_udf
from ordermart.operators.graphs import connected_components
from ordermart.operators.joins import lookup, salted_lookup
from ordermart.operators.latest import first_per_key
from ordermart.workspace import stage

_SEED = 42
_FAN_OUT = 4
_SHARD_ROWS = 16_384
_SEARCH_BATCH_SIZE = 512
_SHINGLE_BATCH_SIZE = 2**15
_KEY_ORDER = ("key.doc_id NULLS LAST", "key.text_hash")


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time. A text
    shorter than ``shingle`` words forms one shingle, and null or blank text has fingerprint zero.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle, len(words))
        num_shingles = len(words) - width + 1 if words else 0
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
            batch = np.fromiter(
                hashes, "<u8", min(_SHINGLE_BATCH_SIZE, num_shingles - start)
            )
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
        )

    return apply_text_udf(text, compute_simhash, pa.int64())


class IndexLevel(NamedTuple):
    """One index level: each node's mask of bits not fixed by an ancestor, and their values."""

    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


def build_levels(codes: np.ndarray) -> list[IndexLevel]:
    """Build the index over sorted codes, root first. The masks on any path cover each bit once."""
    levels, masks, patterns = [], ~np.zeros_like(codes), codes
    while len(patterns) > 1:
        starts = np.arange(0, len(patterns), _FAN_OUT)
        set_in_any, set_in_all = (
            op.reduceat(patterns, starts) for op in (np.bitwise_or, np.bitwise_and)
        )
        shared_masks = np.bitwise_and.reduceat(masks, starts) & ~(
            set_in_any ^ set_in_all
        )
        levels.append(
            IndexLevel(masks & ~shared_masks.repeat(_FAN_OUT)[: len(masks)], patterns)
        )
        masks, patterns = shared_masks, patterns[starts]
    return [IndexLevel(masks, patterns), *reversed(levels)]


def search_levels(
    levels: list[IndexLevel], max_distance: int, exact_bits: np.uint64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs within ``max_distance`` that match on ``exact_bits``."""
    codes = levels[-1].patterns
    for start in range(0, len(codes), _SEARCH_BATCH_SIZE):
        queries = np.arange(start, min(start + _SEARCH_BATCH_SIZE, len(codes)))
        nodes = np.zeros_like(queries)
        distances = np.zeros(len(queries), np.uint8)
        for depth, (masks, patterns) in enumerate(levels[1:], start=1):
            queries = queries.repeat(_FAN_OUT)
            distances = distances.repeat(_FAN_OUT)
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            # Pairs are found from their higher index, so skip subtrees from the query onwards.
            precedes_query = nodes * _FAN_OUT ** (len(levels) - 1 - depth) < queries
            diff_bits = codes[queries] ^ patterns.take(nodes, mode="clip")
            diff_bits &= masks.take(nodes, mode="clip")
            distances += np.bitwise_count(diff_bits)
            is_candidate = (
                precedes_query
                & (distances <= max_distance)
                & (diff_bits & exact_bits == 0)
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
        is_distinct = queries != nodes
        yield queries[is_distinct], nodes[is_distinct]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _build_spanning_forest(shard: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of a shard's matches, emitting at most one edge per fingerprint."""
    bucket_mask = shard["bits"].to_numpy().view(np.uint64)[0]
    codes = shard["fingerprint"].to_numpy().view(np.uint64)
    codes = codes[np.lexsort((gray_rank(codes), gray_rank(codes & bucket_mask)))]
    roots = np.arange(len(codes))
    for left, right in search_levels(build_levels(codes), max_distance, bucket_mask):
        _union_sets(roots, left, right)
    has_parent = roots != np.arange(len(codes))
    signed_codes = codes.view(np.int64)
    return pa.table(
        {"node": signed_codes[has_parent], "other": signed_codes[roots[has_parent]]}
    )


def _refine_bit_masks(mask: int, num_bands: int) -> list[int]:
    """Split the bits outside ``mask`` into even bands; return each ORed with it, as signed longs."""
    free_bits = [1 << position for position in range(64) if not mask >> position & 1]
    band_masks = (sum(free_bits[band::num_bands]) for band in range(num_bands))
    return [((mask | band_mask) + 2**63) % 2**64 - 2**63 for band_mask in band_masks]


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Replicate each ``fingerprint`` per bucket, with the bucket's mask (``bits``) and ``shard``.

    Only one count per mask is collected; the masks depend on the distance, not on the data.
    """
    num_bands, sharded_dfs = max_distance + 1, []
    pending, counts_by_mask = fingerprints.selectExpr("fingerprint", "0L AS bits"), {
        0: fingerprints.count()
    }
    while counts_by_mask:
        mask_map_sql = ", ".join(
            f"{mask}L, array({', '.join(f'{refined}L' for refined in _refine_bit_masks(mask, num_bands))})"
            for mask in counts_by_mask
        )
        num_shards = math.ceil(max(counts_by_mask.values()) / _SHARD_ROWS) or 1
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({mask_map_sql})[bits]) AS bits"
        )
        bucketed = bucketed.selectExpr("*", "fingerprint & bits AS bucket")
        bucketed = bucketed.selectExpr(
            "*", f"pmod(xxhash64(bucket), {num_shards}) AS shard"
        )
        oversized_buckets = stage(
            bucketed.groupBy("bits", "bucket")
            .count()
            .filter(f"count > {max_bucket_rows:d} AND bit_count(~bits) > {num_bands}")
        )
        counts_by_mask = dict(oversized_buckets.groupBy("bits").sum("count").collect())
        if counts_by_mask:
            pending = stage(
                bucketed.join(oversized_buckets, ["bits", "bucket"], "left_semi")
            )
            bucketed = bucketed.join(oversized_buckets, ["bits", "bucket"], "left_anti")
        sharded_dfs.append(bucketed.select("bits", "shard", "fingerprint"))
    return reduce(DataFrame.unionByName, sharded_dfs)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = 2048
) -> DataFrame:
    """Return ``(node, other)`` edges connecting distinct fingerprints within ``max_distance``.

    Buckets larger than ``max_bucket_rows`` are split, which does not affect connectivity.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    return (
        _shard_fingerprints(fingerprints, max_distance, max_bucket_rows)
        .groupBy("bits", "shard")
        .applyInArrow(
            lambda shard: _build_spanning_forest(shard, max_distance),
            "node long, other long",
        )
    )


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``original`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are grouped into connected components.
    A component's id is its lowest ``doc_id``, and ``original`` is the key of that document.
    Null and blank texts have fingerprint zero and are matched like any other. Null ids sort last,
    and duplicate input rows each produce an output row. Other columns are ignored.
    """
    fingerprints = stage(
        docs.select(document_key(), fingerprint("text", shingle).alias("fingerprint"))
    )
    deduplicated = stage(
        first_per_key(fingerprints, ["fingerprint"], _KEY_ORDER).withColumnRenamed(
            "key", "original"
        )
    )
    components = connected_components(link_fingerprints(deduplicated, max_distance))
    matched = stage(
        deduplicated.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    canonical_keys = first_per_key(
        matched.selectExpr("label", "original AS key"), ["label"], _KEY_ORDER
    )
    remapped = salted_lookup(
        matched.drop("original"), canonical_keys, ["label"], "fingerprint"
    )
    originals = lookup(deduplicated, remapped, ["fingerprint"]).select(
        "fingerprint", coalesce("key", "original").alias("original")
    )
    return salted_lookup(fingerprints, originals, ["fingerprint"], "key").selectExpr(
        "key.doc_id", "fingerprint", "original.doc_id AS component_id", "original"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the lowest id in each ``find_near_duplicates`` component.

    Rows are unchanged. Ties on id are broken by the text hash, then by a hash of the whole row.
    """
    components = find_near_duplicates(docs, shingle, max_distance)
    originals = components.selectExpr("string(original) AS key").distinct()
    # Casting to string gives both join keys the same type, so the join reuses the window's shuffle.
    keyed_rows = to_keyed_rows(docs).selectExpr("string(key) AS key", "row")
    deduplicated = first_per_key(keyed_rows, ["key"], ["xxhash64(string(row))"])
    return deduplicated.join(originals, "key", "left_semi").select("row.*")
