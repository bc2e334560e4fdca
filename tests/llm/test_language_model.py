import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from martwright.llm import gru, language_model
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    random_text,
    with_conflicting_columns,
)

TINY_SHAPE = gru.ModelShape(width=3, classes=3, class_size=4)


def random_weights():
    size = len(gru.Weights(TINY_SHAPE).flat)
    return gru.Weights(TINY_SHAPE, np.random.default_rng(1).normal(0, 0.7, size))


def random_sequences(*lengths):
    rng = np.random.default_rng(2)
    return [
        [*rng.integers(1, TINY_SHAPE.units, length), gru.END_TOKEN_ID]
        for length in lengths
    ]


def reference_log_likelihood(weights, sequence):
    """Compute the log likelihood one token at a time using the standard GRU equations."""
    state = np.zeros(TINY_SHAPE.width)
    previous_id = gru.END_TOKEN_ID
    total = 0.0
    for token_id in sequence:
        input_proj = weights.from_input @ weights.embedding[previous_id].astype(float)
        input_proj = np.split(input_proj + weights.gate_bias[:, 0], 3)
        hidden_proj = np.split(weights.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_index = divmod(token_id, TINY_SHAPE.class_size)
        class_logits = weights.to_class @ state + weights.class_bias[:, 0]
        member_logits = (
            weights.to_unit[class_id] @ state + weights.unit_bias[class_id, :, 0]
        )
        total += class_logits[class_id] - np.logaddexp.reduce(class_logits)
        total += member_logits[member_index] - np.logaddexp.reduce(member_logits)
        previous_id = token_id
    return total


def tokens(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^ \t-\r]+", lowered), None]


def test_state_is_carried_across_windows_but_not_across_sequences():
    weights = random_weights()
    sequences = random_sequences(0, 5000, 3, 1500, 0)
    actual = gru.log_likelihoods(weights, np.concatenate(sequences))
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, seq) for seq in sequences], rel=1e-5
    )


def test_backpropagation_matches_finite_differences():
    class Recorder:
        def step(self, gradient, rate):
            self.gradient = gradient

    weights = random_weights()
    sequences = random_sequences(6, 2, 9)
    recorder = Recorder()
    gru.train(weights, recorder, np.concatenate(sequences), rate=0, lanes=2, steps=10)

    def loss(delta):
        perturbed = gru.Weights(TINY_SHAPE, weights.flat + delta)
        return -sum(reference_log_likelihood(perturbed, seq) for seq in sequences) / 20

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-3 for step in 1e-3 * np.eye(len(weights.flat))
    ]
    assert recorder.gradient == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("lookup_bytes", [3_000, 32 << 20])
def test_base_scores_use_all_token_counts(spark, lookup_bytes):
    rng = random.Random(3)
    rows = [
        (n, random_text(rng, 80).title() + " É\x0bé\x85a") for n in range(30)
    ] + EDGE_CASE_DOCS
    train_rows = rows[::2]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    config = language_model.TrainingConfig(phases=1, lookup_bytes=lookup_bytes)
    model = language_model.fit(
        with_conflicting_columns(documents(spark, train_rows), "token", "count"), config
    )
    assert model.lexicon.tokens == counts.total()
    assert model.lexicon.frequent.nbytes <= lookup_bytes

    scored = language_model.score(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            pytest.approx(
                sum(log10((counts[token] + 0.5) / total) for token in tokens(text))
            ),
        )
        for doc_id, text in rows
    ]
    assert len(scored) == len(rows) and all(row[:4] in expected for row in scored)
    assert all(-np.inf < row.score < 0 for row in scored)


def test_network_learns_word_order(spark):
    rng = random.Random(4)

    def make_cyclic_sequence():
        start = rng.randrange(40)
        return [f"w{(start + step) % 40}" for step in range(200)]

    docs = documents(
        spark, [(n, " ".join(make_cyclic_sequence())) for n in range(600)]
    ).coalesce(2)
    model = language_model.fit(docs, language_model.TrainingConfig(lanes=32))
    words = make_cyclic_sequence()
    held_out = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = (
        language_model.score(documents(spark, held_out), model).sort("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )


def test_network_learns_rare_token_order(spark):
    rng = random.Random(5)
    phrases = [f"common{n}" for n in range(1_022)] * 201
    phrases += [f"first{n} second{n}" for n in range(40)] * 200
    rng.shuffle(phrases)
    docs = documents(
        spark, [(n, " ".join(phrases[n::400])) for n in range(400)]
    ).coalesce(1)
    model = language_model.fit(docs, language_model.TrainingConfig(phases=1, lanes=32))
    texts = [
        " ".join(f"first{n} second{(n + offset) % 40}" for n in range(40))
        for offset in (0, 17)
    ]
    scored = language_model.score(documents(spark, enumerate(texts)), model)
    paired, mismatched = scored.sort("doc_id").collect()
    assert paired.base_score == pytest.approx(mismatched.base_score)
    assert paired.score > mismatched.score + 10


def test_untrained_network_matches_base_score_including_rare_tokens(spark):
    docs = documents(spark, [(n, random_text(random.Random(n), 50)) for n in range(20)])
    model = language_model.fit(
        docs.filter("doc_id > 3"), language_model.TrainingConfig(TINY_SHAPE, 1, rate=0)
    )
    for row in language_model.score(docs, model).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    model = language_model.fit(documents(spark, []))
    (row,) = language_model.score(documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -1 < row.score < 0
