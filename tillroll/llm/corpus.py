"""Readers for corpus tables and tokenizer files."""

import os
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.llm.byte_bpe import Vocabulary

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, selecting and casting the columns in ``SCHEMAS``."""
    columns = [
        col(column).cast(data_type) for column, data_type in SCHEMAS[name].items()
    ]
    return spark.read.parquet(f"{directory}/{name}.parquet").select(columns)


def load_word_tokenizer(directory: str | None = None) -> str:
    """Load the word-level BPE tokenizer JSON from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return _resolve_tokenizer_path(directory, "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )


def load_byte_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.from_file(
        _resolve_tokenizer_path(directory, "byte_bpe_50k.tiktoken")
    )


def _resolve_tokenizer_path(directory: str | None, filename: str) -> pathlib.Path:
    return pathlib.Path(directory or os.environ["TOKENIZER_DIR"], filename)
