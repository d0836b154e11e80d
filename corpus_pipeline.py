"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is checkpointed to Parquet before the next one
starts, so losing an executor recomputes at most part of one stage. Cheap filters run first.
Document-level deduplication precedes passage-level deduplication, so one document from each
duplicate group stays intact.

All stages except the last preserve their input columns, regardless of name. See ``tallyrun.llm``
for how nulls, duplicate rows, very long texts and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrun.llm.decontamination import drop_contaminated
from tallyrun.llm.inputs import TOKENIZER, read_input, get_tokenizer_path
from tallyrun.llm.packing import pack_documents
from tallyrun.llm.quality import drop_low_quality
from tallyrun.llm.repeats import remove_long_passages
from tallyrun.llm.simhash import drop_near_duplicates
from tallyrun.operators.layout import ensure_parallelism
from tallyrun.session import build_session
from tallyrun.sources.formats import write_once
from tallyrun.sources.workspace import new_working_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(ensure_parallelism(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(ensure_parallelism(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that end up blank.

    A passage must be over 50 words or at least 400 bytes long. ``n_chars`` is recomputed if the
    column is present.
    """
    deduped_df = remove_long_passages(ensure_parallelism(docs)).filter(
        F.col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Null text never matches."""
    return drop_contaminated(
        ensure_parallelism(docs), read_input(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its tokens, checksum and position in a sequence."""
    packed_df = pack_documents(ensure_parallelism(docs), get_tokenizer_path(TOKENIZER))
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str = "") -> DataFrame:
    """Run all stages on the documents in a data directory and return the final output.

    Each stage writes to ``folder/NAME`` and then cleans up its scratch directories. ``folder``
    defaults to a new scratch directory. Stages already completed in ``folder`` are skipped.
    """
    folder = folder or new_working_folder(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            path = write_once(
                spark, f"{folder}/{name}", lambda: stage(spark, docs, sf_dir).write
            )
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "folder", help="where each stage writes; a stopped run goes on from there"
    )
    arguments = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        packed_df = run(spark, arguments.data_dir, arguments.folder)
        sequence_count = F.count_if(F.col("offset") == 0).alias("sequences")
        packed_df.agg(sequence_count, F.sum("length").alias("tokens")).show()


if __name__ == "__main__":
    main()
