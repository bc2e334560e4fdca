"""Queries that run each corpus operator on a folder of Parquet tables, given (spark, folder)."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (
    decontamination,
    jaccard_join,
    language_model,
    line_dedup,
    maxscore,
    pieces,
    pii,
    pii_candidates,
    secret_scan,
    toxicity,
    warc,
)
from martwright.llm.pii_examples import generate_synthetic_examples
from martwright.llm.tables import stored
from martwright.workspace import new_folder_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC, storing large duplicates as revisit records, and read them back."""
    pages = read_table(spark, folder, "pages")
    archives = warc.write_archives(
        pages, new_folder_path(spark, "archives"), datetime.now(UTC)
    )
    records = warc.resolve_revisits(warc.read_archives(archives, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def dropout_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise every document with merge dropout and report whether decoding is lossless."""
    vocabulary = pieces.Vocabulary.load()
    docs = read_table(spark, folder, "documents").withColumn(
        "text_hash", F.xxhash64("text")
    )
    encoded = pieces.encode(docs, vocabulary, keep=["doc_id", "text_hash"])
    return pieces.decode(encoded, vocabulary).select(
        "doc_id",
        "token_ids",
        F.array_size("token_ids").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("text_hash")).alias("lossless"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every document's log10 probability, holding out a fifth of them from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=5)
    model = language_model.fit(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain a benchmark item, along with the item and its position."""
    docs = read_table(spark, folder, "documents")
    return decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = stored(
        maxscore.quantise(read_table(spark, folder, "embeddings"), scale=64)
    )
    return maxscore.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove document lines that differ from an earlier line by at most one character."""
    return line_dedup.dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secret spans in each document."""
    docs = read_table(spark, folder, "documents")
    spans_df = secret_scan.find_secrets(
        docs, secret_scan.corpus_identifiers(docs), keep=["doc_id"]
    )
    return _span_report(
        spans_df, secret_scan.BASE_KINDS, secret_scan.KINDS, ["start", "kind"]
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document."""
    docs = read_table(spark, folder, "documents")
    spans_df = pii.find_pii(docs, pii.fit(generate_synthetic_examples(docs)))
    return _span_report(
        spans_df, pii_candidates.BASE_KINDS, pii_candidates.KINDS, ["kind", "start"]
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard_join.cluster_near_duplicates(read_table(spark, folder, "documents"))


def _span_report(
    spans_df: DataFrame,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
    sort_by: Sequence[str],
) -> DataFrame:
    """Report per-kind counts and a SHA-256 of base spans, plus all spans as "kind:start:end"."""

    def with_sort_key(span: Column) -> Column:
        keys = {
            "start": span.start,
            "kind": F.array_position(F.lit(list(kinds)), span.kind),
        }
        label = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            *[keys[name] for name in sort_by], span.end, label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, with_sort_key))["label"], ","
        )

    def count_base_spans(kind: str) -> Column:
        return F.array_size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span.base)
    return spans_df.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `crc32(doc_id) % of` equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
