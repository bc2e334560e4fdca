"""PII detection and redaction tests. All addresses and numbers are synthetic."""

import operator
import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import pii
from martwright.llm.boosting import fit_trees
from martwright.llm.pii_examples import generate_synthetic_examples
from martwright.llm.spans import exclusive_scan
from tests.helpers import evaluate_column_function, collect_tuples, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [(n, random_text(random.Random(n), 40)) for n in range(50)] + EDGE_CASE_DOCS,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return pii.fit(generate_synthetic_examples(corpus))


def test_exclusive_scan_matches_itertools_accumulate(spark):
    arrays = [
        [(7 * n) % 11 for n in range(length)]
        for length in (0, 1, 2, 3, 4, 6, 9, 12, 500)
    ]
    totals = evaluate_column_function(
        spark, lambda values: exclusive_scan(values, operator.add), arrays, "array<int>"
    )
    assert totals == [list(accumulate(values, initial=0))[:-1] for values in arrays]


def test_calibrated_trees_learn_feature_interaction_and_match_sql(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 10, (6_000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 2) & (features[:, 1] <= 6), 0.8, 0.1
    )
    labels = rng.random(6_000) < true_probabilities
    trees = fit_trees(features[:4_000], labels[:4_000], count=3, depth=2, rate=0.3)
    trees = trees.calibrated(features[4_000:], labels[4_000:])
    assert trees.probabilities(features) == pytest.approx(true_probabilities, abs=0.06)
    sql_probabilities = evaluate_column_function(
        spark, lambda _: F.expr(trees.sql("value")), features[:50], "array<int>"
    )
    assert sql_probabilities == pytest.approx(trees.probabilities(features[:50]))


def test_base_spans_match_reference_rules(spark, model):
    rng = random.Random(2)
    parts = [
        "4111 1111-1111 1111",
        "10.0.255.7",
        "0",
        "256",
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
    ]
    parts += ["+1 (555) 010-9999", "+", "\n", "é\U0001f600", " and ", "٣"]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(200)]
    results = pii.find_pii(documents(spark, rows), model).collect()
    for row in results:
        assert sorted(span[:3] for span in row.spans if span.base) == sorted(
            (*match.span(), kind)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, row.text)
            if is_valid(match[0])
        )
    assert {span.kind for row in results for span in row.spans if span.base} == set(
        REFERENCE_RULES
    )


def test_recall_and_precision_on_held_out_examples(corpus, model):
    examples = generate_synthetic_examples(corpus, 1_500, seed=2).withColumnRenamed(
        "spans", "truth"
    )
    rows = pii.find_pii(examples, model).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.truth}
    detected_spans = {
        (n, *span[:3]): span.base for n, row in enumerate(rows) for span in row.spans
    }
    model_spans = {span for span, is_base in detected_spans.items() if not is_base}
    assert len(true_spans & detected_spans.keys()) >= 0.97 * len(true_spans)
    assert len(model_spans & true_spans) >= 0.97 * len(model_spans) > 300


def test_redacts_ambiguous_values_based_on_context(spark, model):
    cases = {
        "Please call 020 7946 0958 today": "Please call [PHONE] today",
        "Your order 020 7946 0958 has left": "Your order 020 7946 0958 has left",
        "She was born 1984-03-12.": "She was born [BIRTH_DATE].",
        "The law of 1984-03-12 holds": "The law of 1984-03-12 holds",
        "é\U0001f600 jo [at] example [dot] org, 10.0.0.1": "é\U0001f600 [EMAIL], [IP]",
        "at 12:30:45 to GB82 WEST 1234 5698 7654 32": "at 12:30:45 to [IBAN]",
        "see 1234567812345678 there": "see 1234567812345678 there",
        "x +1 (555) 010-9999": "x [PHONE]",
    }
    redacted = pii.redact(documents(spark, enumerate(cases)), model)
    assert [row.text for row in redacted.collect()] == list(cases.values())


def test_redacts_edge_cases_without_python_udfs_or_shuffle(spark, model):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "7" * 100_000),
        (2, "a@" + "b." * 50_000 + "c"),
        (3, "a@b.c " * 20_000),
    ]
    redacted = pii.redact(
        with_conflicting_columns(documents(spark, rows), "spans", "c"), model
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(redacted))
    expected = [*rows[:-2], (2, "[EMAIL]"), (3, "[EMAIL] " * 20_000)]
    assert collect_tuples(redacted.select("doc_id", "text")) == expected
    assert_conflicting_columns_preserved(redacted.filter("doc_id > 9000"))


def test_untrained_model_detects_only_base_spans(spark, corpus):
    untrained_model = pii.fit(generate_synthetic_examples(corpus, 10).filter("false"))
    redacted = pii.redact(
        documents(spark, [(1, "a@b.c born 1984-03-12")]), untrained_model
    )
    assert redacted.first().text == "[EMAIL] born 1984-03-12"
