import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from martwright.llm import pieces
from tests.helpers import create_df, collect_tuples, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

TEXTS_STRATEGY = st.lists(
    st.text() | st.text("the ing=-\n1é", max_size=200), max_size=4
)
SENTENCE = "Unremarkable international understanding, notwithstanding everything. "


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load()


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def encode(vocabulary, texts, dropout):
    return vocabulary.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)), dropout
    )


@settings(deadline=None, max_examples=60)
@given(TEXTS_STRATEGY)
def test_token_ids_match_sentencepiece_without_dropout(vocabulary, processor, texts):
    texts = [
        text.replace("▁", "") for text in [*texts, SENTENCE, " " * 99, "then" * 40]
    ]
    assert encode(vocabulary, texts, 0).to_pylist() == processor.encode(
        texts, num_threads=1
    )


@settings(deadline=None, max_examples=60)
@given(TEXTS_STRATEGY, st.sampled_from([0, 0.1, 0.5, 1]))
def test_encode_decode_round_trips_at_any_dropout(vocabulary, texts, dropout):
    decoded = vocabulary.decode(encode(vocabulary, texts, dropout))
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_dropout_increases_token_count_and_diversity(vocabulary, processor):
    samples = [
        encode(vocabulary, [SENTENCE] * 50, rate).to_pylist()
        for rate in (0, 0.1, 0.5, 1)
    ]
    lengths = [sum(map(len, sample)) for sample in samples]
    assert lengths == sorted(set(lengths)) and lengths[-1] == 50 * (len(SENTENCE) + 1)
    assert len(set(map(tuple, samples[1]))) > 40
    assert processor.decode(samples[1]) == [SENTENCE] * 50


def test_merge_skip_rate_matches_dropout(vocabulary):
    skipped = [
        len(ids) == 2 for ids in encode(vocabulary, ["a"] * 20_000, 0.3).to_pylist()
    ]
    assert np.mean(skipped) == pytest.approx(0.3, abs=0.015)


def test_encoding_is_independent_of_run_widths(vocabulary, monkeypatch):
    texts = [SENTENCE * 5, random_text(random.Random(1), 300)]
    expected = encode(vocabulary, texts, 0.2)
    monkeypatch.setattr(pieces, "_RUN_WIDTHS", (1,))
    assert encode(vocabulary, texts, 0.2).equals(expected)


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "token_ids", "decoded"
    )
    decoded = pieces.decode(pieces.encode(docs, vocabulary), vocabulary)
    assert "Exchange" not in get_physical_plan(decoded)
    assert collect_tuples(decoded.select("doc_id", "decoded")) == EDGE_CASE_DOCS
    assert collect_tuples(decoded.select("token_ids"))[:2] == [(None,), ([],)]
    assert_conflicting_columns_preserved(decoded)


def test_tokens_depend_on_seed_but_not_partitioning(spark, vocabulary):
    docs = documents(spark, [(doc_id, SENTENCE * 3) for doc_id in range(12)])

    def tokenize(df, seed):
        return dict(
            collect_tuples(pieces.encode(df, vocabulary, seed=seed, keep=["doc_id"]))
        )

    assert (
        tokenize(docs.coalesce(1), 5)
        == tokenize(docs.repartition(3), 5)
        != tokenize(docs, 6)
    )


def test_invalid_token_ids_decode_to_replacement_characters(
    spark, vocabulary, processor
):
    word_id = processor.piece_to_id("▁the")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    ids = [
        processor.bos_id(),
        word_id,
        None,
        -4,
        10**6,
        lead_byte_id,
        processor.eos_id(),
    ]
    decoded = pieces.decode(
        create_df(spark, "token_ids array<int>", [(ids,)]), vocabulary, keep=[]
    )
    assert collect_tuples(decoded) == [("the" + "�" * 4,)]
