import random

import pyarrow as pa
import pytest

from martwright.llm import toxicity
from tests.helpers import create_df, collect_tuples, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    random_words,
)

# Made-up insults.
INSULTS = ["blorthhead", "grimwazzock", "snivelfetch", "dunderplug"]
LABELS_SCHEMA = "doc_id long, toxic int"


def text(rng, insults):
    words = random_words(rng, rng.randint(30, 300)) + insults
    rng.shuffle(words)
    return " ".join(words)


def make_labelled_texts(seed, count):
    rng = random.Random(seed)
    labels = [int(i % 6 == 0) for i in range(count)]
    return [text(rng, rng.choices(INSULTS, k=4 * label)) for label in labels], labels


@pytest.fixture(scope="module")
def training_rows():
    texts, labels = make_labelled_texts(1, 400)
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9003, 7),
        (9004, 0),
        (9004, 0),
        (0, 0),
    ]
    return [*enumerate(texts), *EDGE_CASE_DOCS], [*enumerate(labels), *edge_case_labels]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    docs, labels = training_rows
    return toxicity.fit(
        with_conflicting_columns(documents(spark, docs), "toxic"),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_classifies_held_out_texts_accurately(model):
    texts, labels = make_labelled_texts(2, 300)
    assert (
        (model.probabilities(pa.array(texts)) >= toxicity.THRESHOLD) == labels
    ).mean() >= 0.99


def test_detects_unseen_misspellings(model):
    misspellings = ["blorthheadd", "GRIMWAZZ0CK!", "snivelfetchy", "dunnderplug"] * 2
    rng = random.Random(3)
    scores = model.probabilities(pa.array([text(rng, misspellings) for _ in range(30)]))
    assert scores.min() >= toxicity.THRESHOLD


def test_learns_shared_stem_from_few_examples_with_unique_spellings(spark):
    rng = random.Random(5)

    def make_examples(count):
        labels = [int(i % 8 == 0) for i in range(count)]
        spellings = [
            [f"zworq{suffix}" for suffix in random_words(rng, 3 * label)]
            for label in labels
        ]
        return [text(rng, insults) for insults in spellings], labels

    texts, labels = make_examples(80)
    stem_model = toxicity.fit(
        documents(spark, list(enumerate(texts))),
        create_df(spark, LABELS_SCHEMA, list(enumerate(labels))),
    )
    texts, labels = make_examples(400)
    assert (
        (stem_model.probabilities(pa.array(texts)) >= toxicity.THRESHOLD) == labels
    ).mean() >= 0.99


def test_model_is_independent_of_row_order(spark, training_rows, model):
    docs, labels = training_rows
    refitted_model = toxicity.fit(
        documents(spark, docs[::-1]).repartition(3),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    assert (refitted_model.buckets == model.buckets).all()
    assert refitted_model.embeddings == pytest.approx(model.embeddings)


def test_model_stays_accurate_with_capped_training_sample(spark, training_rows):
    docs, labels = training_rows
    config = toxicity.TrainingConfig(texts_per_label=60, chars_per_label=50_000)
    sampled_model = toxicity.fit(
        documents(spark, docs), create_df(spark, LABELS_SCHEMA, labels), config
    )
    texts, expected_labels = make_labelled_texts(2, 300)
    assert (
        (sampled_model.probabilities(pa.array(texts)) >= toxicity.THRESHOLD)
        == expected_labels
    ).mean() >= 0.95


def test_scores_all_edge_case_rows_without_shuffle(spark, model):
    scored = toxicity.score(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "Score"), model
    )
    assert "Exchange" not in get_physical_plan(scored) and "Score" not in scored.columns
    assert_conflicting_columns_preserved(scored)
    scores = collect_tuples(scored.select("doc_id", "score"))
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in EDGE_CASE_DOCS]
    assert all(0 < score < toxicity.THRESHOLD for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = " ".join(random_words(random.Random(4), 20_000))
    rows = [(1, clean_text), (2, f"{clean_text} {' '.join(INSULTS * 100)}")]
    filtered = toxicity.drop_toxic(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    assert collect_tuples(filtered.select("doc_id", "score")) == [(1, "score")]


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, toxic):
    docs = documents(spark, [(1, "some words"), (2, None)])
    scored = toxicity.score(
        docs, toxicity.fit(docs, create_df(spark, LABELS_SCHEMA, labels))
    )
    (score,) = {row.score for row in scored.collect()}
    assert (score >= toxicity.THRESHOLD) == toxic


def test_fits_model_when_all_texts_are_empty_or_null(spark):
    docs = documents(spark, [(1, ""), (2, None)])
    empty_text_model = toxicity.fit(
        docs, create_df(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])
    )
    assert empty_text_model.probabilities(pa.array(["words"])) == pytest.approx(
        [0.5], abs=0.05
    )
