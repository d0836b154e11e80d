"""Locate the input tables and vocabularies for the named queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyrun.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) or ``benchmark``
    (item_id, text), including any additional columns.
    """
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str) -> str:
    """Return the path to a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
