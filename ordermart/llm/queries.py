"""Queries that run each operator with production settings on the full tables of a data directory.

The directory holds ``documents (doc_id, text, source, ...)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)``, ``embeddings (vec_id, embedding)`` and ``pages (page_id, url,
html)``. The results are flat reports; use the operators directly for spans, texts and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    transform,
)

from ordermart.llm import mixing, neighbours, warc
from ordermart.llm.arrays import total
from ordermart.llm.decontamination import find_contamination
from ordermart.llm.documents import document_key, word_count
from ordermart.llm.licenses import scan_licenses
from ordermart.llm.quality import fit_compression_classifier
from ordermart.llm.secret_scan import RULES, find_secrets
from ordermart.llm.simhash import find_near_duplicates
from ordermart.llm.toxicity import ClassifierChain, fit_chain
from ordermart.sources.catalog import read_table
from ordermart.workspace import new_folder, stage

TOXICITY_LIMIT = 0.5
QUALITY_LIMIT = 0.3
SOURCE_WEIGHT_CYCLE = (3, 1, 2)


def _listed(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per rule, a digest of those spans, and all spans found."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    rule_kinds = [rule.kind for rule in RULES]
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_secrets("text").alias("findings")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the two labels: first ``junk`` (such as spam), then ``toxic``."""
    labels = read_table(spark, data_dir, "labels")
    categories = labels.selectExpr("doc_id", "1 - quality AS junk", "toxic")
    return fit_chain(
        read_table(spark, data_dir, "documents"), categories, ["junk", "toxic"]
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's ``toxic`` flag and its ``toxic`` and ``junk`` probabilities."""
    chain = toxicity_chain(spark, data_dir)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", chain.probabilities("text").alias("chain")).selectExpr(
        "doc_id",
        f"chain.toxic > {TOXICITY_LIMIT} AS toxic",
        "chain.toxic AS score",
        "chain.junk AS junk_probability",
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each id divisible by ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_stride == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence phrases, labels and highest template containment score."""
    best_matches = F.filter("matches", lambda match: match["is_best"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        _listed(col("phrases.label")).alias("base_labels"),
        _listed(concat("phrases.label", best_matches["label"])).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark, as word and item counts."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total(transform("spans", lambda span: span["end"] - span["start"])).alias(
            "n_hit"
        ),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("item_ids").cast("array<string>")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def training_mix(docs: DataFrame, size: Column, doc_key: Column) -> DataFrame:
    """Build the production mix: a budget of 150% of all words, at most two copies per document."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    preference = mixing.short_document_preference(size)
    return mixing.mix_sources(
        docs, weights, size, doc_key, preference, budget=1.5, max_copies=2
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's source size, source target and contribution to the mix, in words."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stage(
        docs.select(document_key(), "source", word_count("text").alias("size"))
    )
    return training_mix(doc_sizes, col("size"), col("key")).selectExpr(
        "row.key.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being good, holding out 20% of ids from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_compression_classifier(docs, labels.filter(~is_held_out))
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), classifier.score("text").alias("score")
    ).withColumn("predicted", (col("score") >= QUALITY_LIMIT).cast("int"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the minimum id in its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to a new directory, then read back and list the records."""
    output_dir = output_dir or new_folder(spark, "archives")
    warc.write_archives(
        warc.build_page_chunks(read_table(spark, data_dir, "pages")), output_dir
    )
    return warc.list_records(warc.read_archives(spark, output_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
