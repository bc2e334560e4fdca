"""Toxicity scoring with a fastText-style bag-of-subwords classifier.

Each word is represented by itself and its character n-grams. These subwords are hashed to
embeddings, averaged over the words of a text, and classified by a linear softmax layer (Joulin et
al., "Bag of Tricks for Efficient Text Classification", 2016). An unseen misspelling shares most of
its n-grams with the original word, so the two get similar vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.adam import Adam
from martwright.llm.arrays import (
    code_points,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    string_bytes,
)
from martwright.llm.batches import slice_text_batches, with_computed_column
from martwright.llm.tables import stored, unique_column_name
from martwright.llm.words import tokenize_alphanumeric, rolling_hashes, word_hashes
from martwright.operators.relational import skew_join, stack

THRESHOLD = 0.3

_BUCKETS = 1 << 21
_GRAM_LENGTHS = (3, 4, 5, 6)
# Number of zero vectors added to every average, so a single word cannot dominate a short text.
_PADDING_WORDS = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Whole texts are sampled by hash, up to `texts_per_label` texts and `chars_per_label` total
    characters per label. These two limits bound memory usage during training. Only the `vectors`
    subwords most predictive of toxicity get an embedding; all others stay at zero. `sparsity` is
    the strength of the L1 penalty on the embeddings.
    """

    texts_per_label: int = 3_000
    chars_per_label: int = 8_000_000
    vectors: int = 1_024
    dimensions: int = 8
    epochs: int = 100
    rate: float = 0.02
    sparsity: float = 0.1
    seed: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    """The `embeddings` of the subword `buckets`, and a softmax layer over (clean, toxic)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic.

        Averaging commutes with the linear layer, so the embeddings are projected before they are
        summed, and each distinct word is summed only once.
        """
        bucket_scores = np.zeros(_BUCKETS, np.float32)
        bucket_scores[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        words = tokenize_alphanumeric(texts)
        encoded = words.strings.dictionary_encode()
        buckets, offsets = _subword_buckets(encoded.dictionary)
        word_scores = row_sums(bucket_scores[buckets].astype(np.float64), offsets)
        text_scores = row_sums(word_scores[encoded.indices.to_numpy()], words.offsets)
        log_odds = text_scores / (words.counts + _PADDING_WORDS) + (
            self.bias[1] - self.bias[0]
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other labels and null ids are ignored, conflicting labels resolve to toxic, and duplicate rows
    count once. Unless both classes are present, the model returns a constant score: near 1 if
    there are only toxic examples, and near 0 otherwise.
    """
    sample, class_counts = _sample_training_data(docs, labels, config)
    toxic = sample["toxic"].to_numpy()
    if len(set(toxic)) < 2:
        bias = np.array([0, 5 if toxic.any() else -5])
        return ToxicityModel(np.zeros(0, int), np.zeros((0, 1)), np.zeros((1, 2)), bias)
    batches = list(slice_text_batches(sample.to_batches(), 1 << 18))
    buckets = _select_predictive_buckets(batches, toxic.mean(), config.vectors)
    features = np.concatenate(
        [_feature_matrix(batch["text"], buckets) for batch in batches]
    )
    return ToxicityModel(
        buckets, *_fit_parameters(features, toxic, class_counts, config)
    )


def score(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a `score` column with the probability that each row's full text is toxic.

    Null or empty texts are scored from the bias alone, and duplicate rows are preserved. An
    existing `score` column is replaced, and `keep` selects which other columns to retain.
    Requires no shuffle.
    """
    return with_computed_column(
        docs, ["text"], model.probabilities, "score double", keep
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all input columns."""
    score_col = unique_column_name(docs, "score")
    scored = with_computed_column(
        docs, ["text"], model.probabilities, f"{score_col} double"
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def _subword_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and the n-grams of "<word>", with per-word offsets."""
    delimited = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    chars = code_points(string_bytes(delimited)[0]).astype(np.uint64)
    lengths = pc.utf8_length(delimited).to_numpy()
    offsets = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(chars))
    hashes = np.zeros((len(chars), len(_GRAM_LENGTHS)), np.uint32)
    for column, length in enumerate(_GRAM_LENGTHS):
        ngram_hashes = rolling_hashes(chars, length)
        hashes[: len(ngram_hashes), column] = ngram_hashes
    is_valid = remaining_chars[:, None] >= _GRAM_LENGTHS
    # No n-gram starts at the closing ">", so reuse that slot for the whole-word hash.
    hashes[offsets[1:] - 1, 0] = word_hashes(words)
    is_valid[offsets[1:] - 1, 0] = True
    counts = 1 + sum(np.maximum(lengths - length + 1, 0) for length in _GRAM_LENGTHS)
    return hashes[is_valid] % _BUCKETS, lengths_to_offsets(counts)


def _bucket_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bucket's weight in each text's average as (text index, bucket, weight) arrays."""
    words = tokenize_alphanumeric(texts)
    encoded = words.strings.dictionary_encode()
    buckets, offsets = _subword_buckets(encoded.dictionary)
    word_idx = encoded.indices.to_numpy()
    subword_counts = np.diff(offsets)[word_idx]
    keys = np.repeat(row_indices(words.counts) * _BUCKETS, subword_counts)
    keys, counts = np.unique(
        keys + buckets[concat_ranges(offsets[word_idx], subword_counts)],
        return_counts=True,
    )
    text_idx, bucket_idx = np.divmod(keys, _BUCKETS)
    return text_idx, bucket_idx, counts / (words.counts[text_idx] + _PADDING_WORDS)


def _feature_matrix(texts: pa.Array, buckets: np.ndarray) -> np.ndarray:
    """Return `_bucket_weights` as a dense text-by-bucket matrix. `buckets` must be sorted."""
    text_idx, bucket_idx, weights = _bucket_weights(texts)
    is_selected = np.isin(bucket_idx, buckets, kind="table")
    features = np.zeros((len(texts), len(buckets)), np.float32)
    features[
        text_idx[is_selected], np.searchsorted(buckets, bucket_idx[is_selected])
    ] = weights[is_selected]
    return features


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[pa.Table, np.ndarray]:
    """Return a training sample with `text` and `toxic`, and the total document count per class.

    Sampling uses only ids and lengths, so only the selected texts are shuffled.
    """
    doc_labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot")
    lengths = docs.select(
        "doc_id", sample_hash, F.coalesce(F.length("text"), F.lit(0)).alias("chars")
    )
    labelled = stored(skew_join(lengths, doc_labels, "doc_id", "inner").distinct())
    candidates = stack(
        labelled.filter(
            (F.col("toxic") == label) & (F.col("chars") <= config.chars_per_label)
        )
        .orderBy("lot")
        .limit(config.texts_per_label)
        for label in (0, 1)
    )
    cumulative_chars = F.sum("chars").over(Window.partitionBy("toxic").orderBy("lot"))
    selected = candidates.withColumn(
        "fits", cumulative_chars <= config.chars_per_label
    ).filter("fits")
    sample = docs.select("doc_id", sample_hash, "text").join(
        F.broadcast(selected), ["doc_id", "lot"]
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    return (
        sample.select("lot", text, "toxic").distinct().toArrow().sort_by("lot"),
        np.array([class_counts.get(label, 0) for label in (0, 1)]),
    )


def _select_predictive_buckets(
    batches: list[pa.RecordBatch], toxic_rate: float, num_buckets: int
) -> np.ndarray:
    """Return the `num_buckets` buckets with the most significant positive correlation to toxicity."""
    covariance = np.zeros(_BUCKETS, np.float32)
    variance = np.full(_BUCKETS, 1e-20, np.float32)
    for batch in batches:
        text_idx, bucket_idx, weights = _bucket_weights(batch["text"])
        residual = batch["toxic"].to_numpy()[text_idx] - toxic_rate
        variance_term = residual**2 + toxic_rate * (1 - toxic_rate)
        np.add.at(covariance, bucket_idx, (weights * residual).astype(np.float32))
        np.add.at(variance, bucket_idx, (weights**2 * variance_term).astype(np.float32))
    candidates = np.flatnonzero(covariance)
    significance = covariance[candidates] / np.sqrt(variance[candidates])
    return np.sort(candidates[np.argsort(-significance, kind="stable")[:num_buckets]])


def _fit_parameters(
    features: np.ndarray,
    labels: np.ndarray,
    class_counts: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, weights and bias by minimising L1-regularised cross-entropy.

    Each class is weighted by the square root of its frequency, so a rare class is not ignored.
    Features are normalised during training, so rare subwords are learned as fast as common ones.
    The penalty applies to the unscaled embeddings. This favours one n-gram shared by many spellings
    over a vector per spelling, so the model generalises to unseen spellings from few examples.
    """
    scales = np.sqrt(np.mean(features**2, axis=0))
    features = features / scales
    targets = np.eye(2, dtype=np.float32)[labels]
    class_weights = np.sqrt(class_counts) / np.sqrt(class_counts).sum()
    sample_weights = (class_weights / np.bincount(labels)).astype(np.float32)[
        labels, None
    ]
    median_scale = np.median(scales) if len(scales) else 1
    penalty = config.sparsity / len(labels) ** 0.5 * median_scale / scales[:, None]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((features.shape[1], config.dimensions), np.float32)
    weights = rng.normal(0, 0.3, (config.dimensions, 2)).astype(np.float32)
    bias = np.log(class_counts, dtype=np.float32)
    embeddings_opt = Adam(embeddings)
    weights_opt = Adam(weights)
    bias_opt = Adam(bias)
    for epoch in range(config.epochs):
        learning_rate = config.rate * min(1, 2 * (1 - epoch / config.epochs))
        text_vectors = features @ embeddings
        logits = text_vectors @ weights + bias
        probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        logit_grads = (probs - targets) * sample_weights
        embeddings_opt.step(
            features.T @ (logit_grads @ weights.T), learning_rate, penalty
        )
        # Use a lower rate: fast-growing weights would let the embeddings shrink to evade the penalty.
        weights_opt.step(text_vectors.T @ logit_grads, learning_rate / 10)
        bias_opt.step(logit_grads.sum(axis=0), learning_rate)
    return embeddings / scales[:, None], weights, bias
