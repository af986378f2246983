"""Pipeline that converts raw documents to token ids for training.

Each stage takes a session, the previous stage's output, and the source directory. All stages except the last
preserve the document schema. See the operators' docstrings for how nulls, empty texts and duplicate rows are
handled; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import bpe, decontamination, quality, simhash, substrings
from tallymill.llm.jobs import WORD_BPE
from tallymill.llm.rows import store
from tallymill.sources.reading import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's frequent lines, and drop documents that are too short, repetitive or lose too much text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (4-word shingles, Hamming distance of at most 4)."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that match an earlier document, exactly or at a similarity of 0.8."""
    return substrings.remove_duplicate_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(table_path(sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return bpe.encode_and_decode(docs, WORD_BPE)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
