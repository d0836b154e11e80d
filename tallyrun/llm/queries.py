"""Queries that run each operator on its input table and return comparable counts and digests.

Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.llm import packing, warc
from tallyrun.llm.decontamination import find_contamination
from tallyrun.llm.extraction import extract_pages
from tallyrun.llm.inputs import (
    LANGUAGE_VOCABULARY,
    TOKENIZER,
    read_input,
    get_tokenizer_path,
)
from tallyrun.llm.language import fit_language_model, identify_languages
from tallyrun.llm.lattice import Vocabulary
from tallyrun.llm.quality import score_quality
from tallyrun.llm.repeats import MIN_WORDS, find_repeats
from tallyrun.llm.sharding import assign_shards, stored_size
from tallyrun.llm.simhash import find_near_duplicates
from tallyrun.llm.texts import encode_utf8
from tallyrun.llm.token_counts import count_section_tokens, split_lines
from tallyrun.operators.layout import ensure_parallelism
from tallyrun.sources.workspace import new_working_folder

N_SHARDS = 8
N_FOLDS = 5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    benchmark = read_input(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = ensure_parallelism(read_input(spark, data_dir, "pages"))
    return extract_pages(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    docs = _read_documents(spark, data_dir)
    pieces = packing.tokenize_and_split(docs, get_tokenizer_path(TOKENIZER))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, packing.estimate_stream_count(docs))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC archives and read back each page's record metadata."""
    archives = warc.write_archives(
        read_input(spark, data_dir, "pages"), new_working_folder(spark, "warc")
    )
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, using contiguous id ranges balanced by byte size."""
    doc_sizes = read_input(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded_df = assign_shards(doc_sizes, F.col("size"), N_SHARDS)
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens per line when each document is tokenized as a whole."""
    sections = split_lines(F.col("text"))
    return count_section_tokens(
        _read_documents(spark, data_dir), sections, get_tokenizer_path(TOKENIZER)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    train_df = read_input(spark, data_dir, "documents").filter(fold != 0)
    vocabulary = Vocabulary.from_rank_file(get_tokenizer_path(LANGUAGE_VOCABULARY))
    model = fit_language_model(train_df, vocabulary)
    return identify_languages(_read_documents(spark, data_dir), model).select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated passages of at least 400 bytes.

    ``n_repeated_bytes`` also counts shorter repeated passages if they have more than 50 words.
    """
    passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return find_repeats(_read_documents(spark, data_dir), min_words=MIN_WORDS).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_repeated_bytes"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, filter flags and quality score."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = score_quality(_read_documents(spark, data_dir))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "documents"))
