"""Queries that run the operators over the full tables in a ``corpus`` directory."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from tillroll.cluster.scratch import new_scratch_path, stage
from tillroll.llm import byte_bpe, warc
from tillroll.llm.chosen_paths import ChosenPaths
from tillroll.llm.corpus import load_byte_vocabulary, read_table, load_word_tokenizer
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.digests import ids_crc32, ids_sha256
from tillroll.llm.language_id import identify_languages, train_language_model
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.near_dedup import find_near_duplicates
from tillroll.llm.quality_classifier import score_quality
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.token_files import read_token_files, write_token_files


def near_duplicate_groups(
    spark: SparkSession, corpus: str, threshold: Fraction = Fraction(85, 100)
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    return find_near_duplicates(
        read_table(spark, corpus, "documents"), ChosenPaths(threshold)
    )


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )


def benchmark_overlaps(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the matching items."""
    benchmark = read_table(spark, corpus, "benchmark")
    return find_contamination(read_table(spark, corpus, "documents"), benchmark)


def token_file_round_trip(
    spark: SparkSession,
    corpus: str,
    output: str | None = None,
    tokenizers: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, corpus, "documents")
    write_token_files(docs, output, load_word_tokenizer(tokenizers), end_id)
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", ids_crc32("ids"))
        .drop("ids")
    )


def quality_outliers(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and outlier check."""
    return apply_quality_rules(read_table(spark, corpus, "documents"))


def byte_bpe_round_trip(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and checksums of ids and bytes."""
    vocabulary = load_byte_vocabulary(tokenizers)
    return byte_bpe.encode(read_table(spark, corpus, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_table(spark, corpus, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the probability that each document is high quality, given its text and site.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs, labels = (read_table(spark, corpus, name) for name in ("documents", "labels"))
    return score_quality(docs, labels, host=col("source"), path=col("lang"))


def warc_round_trip(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC, then read back each page's payload size, digest and record type."""
    output = output or new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, corpus, "pages"), output)
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": warc.payload_digest("payload"),
    }
    captures = warc.read_warc(spark, output).withColumns(payload_cols)
    record_cols = ["record_id", "original_record_id", "record_type", "page_id"]
    resolved = warc.resolve_revisits(
        stage(captures.select(*record_cols, *payload_cols)), *payload_cols
    )
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")
