"""Detect benchmark contamination using winnowing (Schleimer, Wilkerson and Aiken, 2003).

For both documents and benchmark items, every n-gram of ``gram`` words is hashed and the minimum
hash in each sliding window is kept as a *fingerprint*. Any shared sequence of ``span`` words covers
a full window, so both sides select the same fingerprint from it. After a join on fingerprint, each
hit is extended to the few windows that cover it. These are verified against the text of the
benchmark windows, so the result is exact, and a phrase that is common on both sides never causes a
many-to-many join between documents and items.

Documents are scanned once and their text is never shuffled. A bounded-size Bloom filter built from
the benchmark drops nearly all non-matching fingerprints before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    split,
    to_json,
    unhex,
)

from ordermart.llm.arrays import merge_spans
from ordermart.llm.documents import document_key, to_keyed_rows
from ordermart.llm.words import hash_words, apply_text_udf, split_words
from ordermart.operators.joins import salted_lookup
from ordermart.workspace import stage

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum Bloom filter size in 64-bit cells. Saturation only adds false positives to the join input.
_MAX_CELLS = 2**22
# Offsets of the 6-bit fields in a fingerprint that select which bits to set in its cell.
_BLOOM_BIT_SHIFTS = (22, 28, 34)
# Hits in long documents are pre-aggregated in chunks of this many words before the final merge.
_STRETCH_WORDS = 4096

# ``context`` holds the words of all windows covering a fingerprint, beginning at offset ``start``.
_SEEDS_TYPE = pa.list_(
    pa.struct(
        [
            ("fingerprint", pa.int64()),
            ("span", pa.int32()),
            ("start", pa.int64()),
            ("context", pa.binary()),
        ]
    )
)
_WINNOWED_TYPE = pa.struct([("n_words", pa.int64()), ("seeds", _SEEDS_TYPE)])


def winnow(hashes: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and values of the leftmost minimum n-gram hash per ``span``-word window."""
    if len(hashes) < span:
        return np.zeros(0, int), hashes[:0]
    num_ngrams = len(hashes) - gram + 1
    ngram_hashes = np.full(num_ngrams, span, np.uint64)
    for offset in range(gram):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    windows = np.lib.stride_tricks.sliding_window_view(ngram_hashes, span - gram + 1)
    selected = np.zeros(num_ngrams, bool)
    selected[windows.argmin(axis=1) + np.arange(len(windows))] = True
    return np.flatnonzero(selected), ngram_hashes[selected]


def _extract_seeds(
    words: list[bytes],
    span_lengths: Sequence[int],
    gram: int,
    bloom_filter: np.ndarray | None = None,
) -> list[tuple]:
    """Return the fingerprints that pass ``bloom_filter``, with the words of their covering windows."""
    hashes, seeds = hash_words(words), []
    for span in span_lengths:
        lookback = max(0, span - gram)
        positions, fingerprints = winnow(hashes, span, span - lookback)
        if bloom_filter is not None:
            mask = _may_contain(bloom_filter, fingerprints)
            positions = positions[mask]
            fingerprints = fingerprints[mask]
        for fingerprint, pos in zip(
            fingerprints.view(np.int64).tolist(), positions.tolist()
        ):
            start = max(0, pos - lookback)
            seeds.append(
                (fingerprint, span, start, b" ".join(words[start : pos + span]))
            )
    return seeds


def _build_bloom_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter sized for ``count`` fingerprints. Collects at most one row per cell."""
    num_cells = min(_MAX_CELLS, 8 << count.bit_length())
    mask_sql = " | ".join(
        f"(1L << int((fingerprint >> {shift}) & 63))" for shift in _BLOOM_BIT_SHIFTS
    )
    nonzero_cells = (
        fingerprints.groupBy(expr(f"fingerprint & {num_cells - 1}").alias("cell"))
        .agg(expr(f"bit_or({mask_sql})").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _may_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cells = bloom_filter[fingerprints & (len(bloom_filter) - 1)]
    all_bits_set = np.uint64(1)
    for shift in _BLOOM_BIT_SHIFTS:
        all_bits_set = all_bits_set & (cells >> ((fingerprints >> shift) & 63))
    return all_bits_set.astype(bool)


def _extend_seeds(seeds: DataFrame, id_col: str) -> DataFrame:
    """Explode seeds into their windows: ``id_col``, ``start``, ``end`` and the ``window`` text."""
    return (
        seeds.withColumn("words", split(col("context").cast("string"), " "))
        .withColumn("shift", expr("explode(sequence(0, size(words) - span))"))
        .selectExpr(
            id_col,
            "start + shift AS start",
            "start + shift + span AS end",
            "array_join(slice(words, shift + 1, span), ' ') AS window",
        )
    )


def _build_benchmark_windows(seeds: DataFrame) -> DataFrame:
    """Return each distinct benchmark ``window`` with its ``item_ids`` and their hash, ``owners``."""
    return (
        _extend_seeds(seeds, "item_id")
        .groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("owners", unhex(sha2(to_json("item_ids"), 256)))
    )


def _find_shared_spans(
    doc_seeds: DataFrame, item_seeds: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return merged ``spans`` and their ``owners`` for each document ``row`` matching ``windows``."""
    item_fingerprints = stage(
        item_seeds.selectExpr("fingerprint", "true AS hit").distinct()
    )
    hits = salted_lookup(doc_seeds, item_fingerprints, ["fingerprint"], "row").filter(
        "hit"
    )
    candidates = salted_lookup(
        _extend_seeds(hits, "row"), windows.drop("item_ids"), ["window"], "row"
    )
    merged_spans = merge_spans(col("spans.start"), col("spans.end"))
    return (
        candidates.filter("owners IS NOT NULL")
        .groupBy("row", expr(f"start DIV {_STRETCH_WORDS}"))
        .agg(
            expr("collect_set((start, end)) AS spans"),
            expr("collect_set(owners) AS owners"),
        )
        .withColumn("spans", merged_spans)
        .groupBy("row")
        .agg(*(flatten(collect_set(name)).alias(name) for name in ("spans", "owners")))
        .withColumn("spans", merged_spans)
    )


def _collect_item_ids_per_row(shared_spans: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the sorted ``item_ids`` per ``row``, with one lookup for windows sharing ``owners``."""
    item_id_lookup = stage(windows.select("owners", "item_ids").distinct())
    row_owners = shared_spans.select("row", explode("owners").alias("owners"))
    return (
        salted_lookup(row_owners, item_id_lookup, ["owners"], "row")
        .select("row", explode("item_ids").alias("item_id"))
        .groupBy("row")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 7
) -> DataFrame:
    """Return one row per row of ``docs``, with the word spans that match ``benchmark`` items.

    ``benchmark`` must have ``item_id`` and ``text``. A match is ``span`` consecutive words of an
    item, or all words of a shorter item. Returns ``key``, ``doc_id``, ``n_words``, the merged
    ``spans`` (0-based ``start`` and exclusive ``end`` word offsets) and the sorted ``item_ids``.

    Null and empty texts have no words and never match. Duplicate documents and null ids are
    preserved. Item ids are deduplicated; an item with a null id can match but is not listed. Other
    columns are ignored. ``gram`` only affects performance: it trades the number of fingerprints
    against the number of false positives to verify.
    """

    def winnow_item(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        return len(words), _extract_seeds(
            words, [min(span, len(words))] if words else [], gram
        )

    item_seeds = stage(
        benchmark.select(
            "item_id",
            apply_text_udf("text", winnow_item, _WINNOWED_TYPE).alias("found"),
        ).select("item_id", inline("found.seeds"))
    )
    # Items shorter than ``span`` use their own length, so winnow documents at those lengths too.
    seed_counts = dict(item_seeds.groupBy("span").count().collect())
    span_lengths = sorted(seed_counts)
    bloom_filter = _build_bloom_filter(item_seeds, sum(seed_counts.values()))

    def winnow_document(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        return len(words), _extract_seeds(words, span_lengths, gram, bloom_filter)

    scanned_docs = stage(
        docs.select(
            document_key(),
            apply_text_udf("text", winnow_document, _WINNOWED_TYPE).alias("found"),
        ).select(monotonically_increasing_id().alias("row"), "key", "found.*")
    )
    windows = stage(_build_benchmark_windows(item_seeds))
    shared_spans = stage(
        _find_shared_spans(
            scanned_docs.select("row", inline("seeds")), item_seeds, windows
        )
    )
    matches = shared_spans.join(
        _collect_item_ids_per_row(shared_spans, windows), "row", "left"
    )
    return scanned_docs.join(matches, "row", "left").select(
        "key",
        "key.doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the rest unchanged."""
    # Null out the item ids to avoid building a list of matching items for each document.
    contamination = find_contamination(
        docs, benchmark.selectExpr("int(NULL) AS item_id", "text"), span
    )
    # Stage the keys so Spark knows their size and can broadcast a small set to avoid shuffling text.
    contaminated_keys = stage(
        contamination.filter(size("spans") > 0).select("key").distinct()
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )
