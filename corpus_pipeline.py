"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and benchmark tables. All but the last preserve their input columns, including any extra
ones. Null text is treated as empty, null and duplicate ids are allowed, and empty input produces
empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ordermart.llm.decontamination import drop_contaminated
from ordermart.llm.documents import document_key, word_count
from ordermart.llm.mixing import repeat_rows
from ordermart.llm.queries import TOXICITY_LIMIT, toxicity_chain, training_mix
from ordermart.llm.secret_scan import find_secrets, redact
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.llm.toxicity import drop_toxic
from ordermart.session import build_session
from ordermart.sources.catalog import read_table
from ordermart.workspace import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, toxicity_chain(spark, sf_dir), "toxic", TOXICITY_LIMIT)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id per cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 10-word span of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), span=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``. No rows are dropped."""
    text = col("text")
    redacted = docs.select(
        struct("*").alias("row"), redact(text, find_secrets(text)).alias("text")
    )
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = when(text != col("row.text"), F.length(text)).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return redacted.select(row.alias("row")).select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy in the training mix, with a 1-based ``copy_no``."""
    return repeat_rows(training_mix(docs, word_count("text"), document_key()))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = staged(partial(stage_fn, spark))(docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
