"""Tests for the corpus queries and pipeline on sample and empty tables."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martwright.llm import pieces, queries, queries_sql
from martwright.llm.tables import stored
from tests.comparison import assert_matches_sql
from tests.helpers import collect_tuples

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.warc_round_trip: "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint",
    queries.dropout_tokens: "doc_id:bigint,token_ids:array<int>,n_tokens:int,lossless:boolean",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.benchmark_leaks: "doc_id:bigint,item_id:bigint,similarity:double,distance:int,"
    "first_word:bigint",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.deduplicated_lines: "doc_id:bigint,text:string,lines_removed:int",
    queries.secret_spans: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
    queries.personal_data_spans: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,"
    "n_phone:bigint,base_sha256:string,spans:string",
    queries.near_duplicate_classes: "doc_id:bigint,class_id:bigint,n_links:bigint",
    corpus_pipeline.run: "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,"
    "token_ids:array<int>,n_tokens:int",
}


def read_column_by_id(folder, table_name, column_name):
    """Return a mapping from each row's ID (the first column) to its value in the given column."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, sample_folder, tmp_path, query
):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    result = query(spark, str(tmp_path))
    assert (
        result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        and not result.collect()
    )


def test_warc_round_trip_matches_reference_sql(spark, sample_folder):
    result = queries.warc_round_trip(spark, sample_folder)
    assert_matches_sql(result, queries_sql.PAGE_RECORDS, sample_folder)


def test_nearest_vectors_match_reference_sql(spark, sample_folder):
    result = queries.nearest_vectors(spark, sample_folder)
    assert_matches_sql(result, queries_sql.NEAREST_VECTORS, sample_folder)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = read_column_by_id(folder, "labels", "toxic")
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.9 * sum(labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in eval_rows)


def test_neural_model_outperforms_baseline_on_held_out_documents(spark, sample_folder):
    rows = queries.language_model_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) >= 0.9 * len(beats_baseline)


def test_span_queries_return_counts_digests_and_spans(spark, tmp_path):
    # The key, address and numbers are synthetic.
    text = f"é 10.0.0.1 a@b.org born 1984-03-12, token={'ab' * 8} auth: q8Zr2LmX0vBn7TkWp4Ys"
    docs = pa.table({"doc_id": [1, 2], "text": [text, None]})
    pq.write_table(docs, tmp_path / "documents.parquet")

    def hash_spans(spans):
        return hashlib.sha256(spans.encode()).hexdigest()

    secret_spans = "assign:36:58,hex:42:58"
    pii_spans = "email:11:18,ip:2:10"
    assert collect_tuples(queries.secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, hash_spans(secret_spans), f"{secret_spans},novel:65:85"),
        (2, 0, 0, 0, hash_spans(""), ""),
    ]
    assert collect_tuples(queries.personal_data_spans(spark, str(tmp_path))) == [
        (1, 1, 1, 0, 0, hash_spans(pii_spans), f"{pii_spans},birth_date:24:34"),
        (2, 0, 0, 0, 0, hash_spans(""), ""),
    ]


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, sample_folder):
    docs = input_docs = queries.read_table(spark, sample_folder, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = stored(stage(spark, docs, sample_folder))
    decoded = pieces.decode(
        docs, pieces.Vocabulary.load(), keep=["doc_id", "text"]
    ).collect()
    assert all(row.text == row.decoded for row in decoded)

    output_texts = {row.doc_id: row.text for row in decoded}
    lines = [
        line
        for text in output_texts.values()
        for line in text.split("\n")
        if line.strip()
    ]
    benchmark_items = read_column_by_id(sample_folder, "benchmark", "text").values()
    labels = read_column_by_id(sample_folder, "labels", "toxic")
    assert len(lines) == len(set(lines))
    assert not any(
        item in text for text in output_texts.values() for item in benchmark_items
    )
    assert not any(labels.get(doc_id) for doc_id in output_texts)
    assert len(output_texts) >= 0.75 * input_docs.count()
