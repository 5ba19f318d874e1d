"""Clean and tokenize raw documents for training: ``python corpus_pipeline.py CORPUS OUTPUT``.

``CORPUS`` is a directory containing ``documents.parquet`` and ``benchmark.parquet``. Each stage is
materialized as Parquet and read back by the next, so losing an executor recomputes at most part
of one stage.

Every stage except the last returns exactly the ``documents`` columns and drops rows with a null
id. Rows that share an id are treated as one document and are kept only if all of them pass.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tillroll.cluster.scratch import stage
from tillroll.functions.nulls import all_not_null
from tillroll.llm import byte_bpe
from tillroll.llm.corpus import SCHEMAS, load_byte_vocabulary, read_table
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.near_dedup import find_near_duplicates
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.runtime import workspace
from tillroll.operators.ranking import top_k_per_group
from tillroll.session import start_session

_COLUMNS = list(SCHEMAS["documents"])


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents. Null text counts as too short."""
    return _exclude_rejected(docs, apply_quality_rules(docs).filter("NOT kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result."""
    deduped_df = remove_repeated_lines(_filter_non_null_ids(docs))
    return (
        deduped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (five-word shingles, similarity threshold 0.8)."""
    deduped_df = _exclude_rejected(docs, find_near_duplicates(docs).filter("NOT kept"))
    return top_k_per_group(deduped_df, ["doc_id"], 1, _COLUMNS[1:])


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark passage."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _exclude_rejected(
        docs, stage(find_contamination(docs, benchmark_df).filter("contaminated"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, token count and SHA-256 of the decoded ids."""
    vocabulary = load_byte_vocabulary()
    return byte_bpe.encode(docs, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the retained documents' token ids."""
    *cleaning_stages, (_, final_transform) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as materialize:
        for _, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))


def _filter_non_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(all_not_null("doc_id")).select(_COLUMNS)


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return _filter_non_null_ids(docs).join(
        rejected_df.select("doc_id"), "doc_id", "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus).write.parquet(arguments.output)
