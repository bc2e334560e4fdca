"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

`sf_dir` is a directory containing the Parquet tables `documents`, `labels` and `benchmark`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import decontamination, jaccard_join, line_dedup, pieces, toxicity
from martwright.llm.queries import read_table
from martwright.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty."""
    deduplicated = line_dedup.drop_repeated_lines(docs)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, or a fragment left by line deduplication."""
    benchmark_items = decontamination.with_fragments(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_leaks(docs, benchmark_items)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with merge dropout, adding `token_ids` and `n_tokens`."""
    encoded = pieces.encode(docs, pieces.Vocabulary.load())
    return encoded.withColumn("n_tokens", F.array_size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each output to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
