"""Score documents with a recurrent language model and a unigram baseline.

Text is split on ASCII whitespace, A-Z are lowercased, and an end token is appended. The network has
output units for the end token, each of the most frequent tokens, and frequency buckets of rarer
tokens, plus one unit for the rarest and unseen tokens. A unit's probability is split among its
tokens by smoothed count, so both models are distributions over the same events and their scores are
comparable. On the input side, tokens that share an output unit use hashed embeddings.

Token counts cover the whole training corpus and are kept in a DataFrame. Only the counts of
frequent tokens are serialized with the tasks; the rest are looked up with a join.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import gru
from martwright.llm.adam import Adam
from martwright.llm.arrays import to_list_array, row_sums
from martwright.llm.batches import Batches, map_batches, slice_text_batches
from martwright.llm.tables import stored
from martwright.llm.words import Words, split, word_hashes
from martwright.operators.relational import skew_join

_RARE, _FIRST_TOKEN = 1, 2
# Approximate number of tokens a task processes at a time.
_GROUP_TOKENS = 2_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    Training runs for one epoch. Documents are hash-split into `phases`, each as large as all
    previous phases combined. In each phase, every task trains a model replica on its partition and
    the weights are averaged. `lookup_bytes` caps the frequent-token lookup table sent to each task.
    """

    shape: gru.ModelShape = gru.ModelShape()
    phases: int = 3
    lanes: int = 256
    steps: int = 16
    rate: float = 0.02
    lookup_bytes: int = 32 << 20
    seed: int = 1


@dataclass(frozen=True)
class Vocabulary:
    """The `frequent` tokens with their `counts`, most frequent first, and the corpus totals."""

    frequent: pa.Array
    counts: np.ndarray
    documents: int
    tokens: int
    distinct: int

    @property
    def smoothed_total(self) -> float:
        """Total token count, with 0.5 added for each distinct token and for one unseen token."""
        return self.tokens + 0.5 * (self.distinct + 1)

    def ranks(self, words: Words) -> np.ndarray:
        """Return each word's index in `frequent`, or `len(frequent)` if it is missing."""
        indices = pc.index_in(words.strings, value_set=self.frequent)
        return indices.fill_null(len(self.frequent)).to_numpy()

    def unit_by_rank(self, shape: gru.ModelShape) -> np.ndarray:
        """Map each rank to its output unit. The last fifth of the units are frequency buckets."""
        num_buckets = shape.units // 5
        head_size = min(len(self.frequent), shape.units - num_buckets - _FIRST_TOKEN)
        tail_counts = self.counts[head_size:][self.counts[head_size:] > 1]
        buckets = (
            (np.cumsum(tail_counts) - tail_counts)
            * num_buckets
            // max(tail_counts.sum(), 1)
        )
        units = np.full(len(self.frequent) + 1, _RARE, np.min_scalar_type(shape.units))
        units[: head_size + len(buckets)] = _FIRST_TOKEN + np.append(
            np.arange(head_size), head_size + buckets
        )
        return units

    def encode(
        self, words: Words, ranks: np.ndarray, shape: gru.ModelShape
    ) -> np.ndarray:
        """Encode tokenized texts as two rows: target output units and input embedding ids."""
        rank_to_unit = self.unit_by_rank(shape)
        is_shared = np.bincount(rank_to_unit) > 1
        is_shared[_RARE] = True
        targets = rank_to_unit[ranks].astype(
            np.min_scalar_type(shape.units + shape.extra_inputs)
        )
        inputs = targets.copy()
        shared_idx = np.flatnonzero(is_shared[targets])
        inputs[shared_idx] = (
            shape.units
            + word_hashes(words.strings.take(shared_idx)) % shape.extra_inputs
        )
        return np.stack(
            [
                np.insert(row, words.offsets[1:], gru.END_TOKEN_ID)
                for row in (targets, inputs)
            ]
        )

    def unit_frequencies(self, shape: gru.ModelShape) -> np.ndarray:
        """Return the smoothed token count of each output unit."""
        unit_counts = np.bincount(
            self.unit_by_rank(shape), np.append(self.counts + 0.5, 0)
        )
        unit_counts[gru.END_TOKEN_ID] = self.documents + 0.5
        unit_counts[_RARE] += max(self.smoothed_total - unit_counts.sum(), 0.5)
        return np.maximum(unit_counts, 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the (`token`, `count`) table, frequent-token vocabulary and GRU weights."""

    counts: DataFrame
    lexicon: Vocabulary
    weights: gru.Weights


def fit(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train on the full `text` of every row, including duplicates. Null is treated as empty."""
    texts_df = docs.select("text")
    counts_df = stored(
        map_batches(texts_df, _count_tokens, "token string, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(counts_df, texts_df.count(), config.lookup_bytes)
    shape = config.shape
    weights = gru.initial_weights(
        shape, vocabulary.unit_frequencies(shape), config.seed
    )
    phase_bounds = [0, *(2**phase for phase in range(config.phases))]
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(config.seed), "text"), F.lit(phase_bounds[-1])
    )
    for low, high in pairwise(phase_bounds):
        phase_df = texts_df.filter(hash_bucket.between(low, high - 1))
        weights = _train_phase(
            phase_df, vocabulary, weights, config.rate / high**0.5, config
        )
    return LanguageModel(counts_df, vocabulary, weights)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id` and the log10 probability of its text, including the end token.

    `score` comes from the network and `base_score` from unigram counts with add-0.5 smoothing.
    `n_known` is how many of the `n_tokens` were seen in training. Null text is treated as empty,
    duplicate rows and ids are scored independently, and other columns are dropped.
    """
    vocabulary, weights = model.lexicon, model.weights

    def score_texts(batches: Batches) -> Batches:
        for group in _token_groups(batches):
            yield from _score_group(group, vocabulary, weights)

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    partial_scores_df = map_batches(
        texts_df, score_texts, f"{schema}, infrequent array<string>"
    )
    partial_scores_df = stored(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id())
    )

    # Infrequent tokens were scored as unseen, so a count of c adds log((c + 0.5) / 0.5).
    infrequent_df = partial_scores_df.select(
        "row", F.explode("infrequent").alias("token")
    )
    corrections_df = (
        skew_join(infrequent_df, model.counts, "token", "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(F.log10(2 * F.col("count") + 1)).alias("gain"),
        )
    )
    return partial_scores_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("found")).alias("n_known"),
        (F.col("base_score") + F.zeroifnull("gain")).alias("base_score"),
        (F.col("score") + F.zeroifnull("gain")).alias("score"),
    )


def _token_groups(batches: Batches) -> Iterator[list[tuple[pa.RecordBatch, Words]]]:
    """Tokenize batches into (non-text columns, words) pairs, in groups of about `_GROUP_TOKENS`."""
    group, num_tokens = [], 0
    for batch in slice_text_batches(batches, 2 << 20):
        words = split(
            pc.ascii_lower(batch["text"]), lambda char: char not in " \t\n\v\f\r"
        )
        rows = batch.drop_columns(["text"])
        # take() copies the rows, so the buffer they share with the text can be freed.
        group.append((rows.take(np.arange(len(rows))), words))
        num_tokens += len(words.strings) + len(batch)
        if num_tokens >= _GROUP_TOKENS:
            yield group
            group, num_tokens = [], 0
    if group:
        yield group


def _count_tokens(batches: Batches) -> Batches:
    for group in _token_groups(batches):
        counts = pa.chunked_array([words.strings for _, words in group]).value_counts()
        columns = {
            "token": counts.field("values").cast(pa.string()),
            "count": counts.field("counts"),
        }
        yield from pa.table(columns).to_batches(1 << 16)


def _build_vocabulary(
    counts_df: DataFrame, num_docs: int, lookup_bytes: int
) -> Vocabulary:
    """Collect the tokens whose relative frequency exceeds the fraction of `lookup_bytes` they use.

    Relative frequencies sum to at most 1, so the result fits that budget for any corpus size.
    """
    num_words, num_distinct = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    entry_bytes = F.octet_length("token") + 16
    frequent = counts_df.filter(
        F.col("count") > entry_bytes * (num_words / lookup_bytes)
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    return Vocabulary(
        frequent["token"].combine_chunks().cast(pa.large_string()),
        frequent["count"].to_numpy(),
        num_docs,
        num_words + num_docs,
        num_distinct + (num_docs > 0),
    )


def _train_phase(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    initial_weights: gru.Weights,
    lr: float,
    config: TrainingConfig,
) -> gru.Weights:
    """Train one replica per task from `initial_weights` and average them, weighted by token count."""
    shape = config.shape

    def train_replica(batches: Batches) -> Batches:
        weights = gru.Weights(shape, initial_weights.flat)
        num_tokens = 0
        optimizer = Adam(weights.flat)
        for group in _token_groups(batches):
            targets, inputs = np.hstack(
                [
                    vocabulary.encode(words, vocabulary.ranks(words), shape)
                    for _, words in group
                ]
            )
            gru.train(
                weights, optimizer, targets, lr, config.lanes, config.steps, inputs
            )
            num_tokens += len(targets)
        if num_tokens:
            indices = np.arange(len(weights.flat))
            columns = {
                "place": indices,
                "value": weights.flat,
                "seen": np.full_like(indices, num_tokens),
            }
            yield pa.record_batch(columns)

    weighted_mean = F.sum(F.col("value").cast("double") * F.col("seen")) / F.sum("seen")
    replicas_df = map_batches(
        texts_df, train_replica, "place long, value float, seen long"
    )
    averaged = (
        replicas_df.groupBy("place")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return (
        gru.Weights(shape, averaged["value"].to_numpy())
        if len(averaged)
        else initial_weights
    )


def _score_group(
    group: Sequence[tuple[pa.RecordBatch, Words]],
    vocabulary: Vocabulary,
    weights: gru.Weights,
) -> Iterable[pa.RecordBatch]:
    """Score a group, treating infrequent tokens as unseen and listing them for later correction."""
    shape = weights.shape
    ranked_batches = [(rows, words, vocabulary.ranks(words)) for rows, words in group]
    targets, inputs = np.hstack(
        [vocabulary.encode(words, ranks, shape) for _, words, ranks in ranked_batches]
    )
    gru_scores = gru.log_likelihoods(weights, targets, inputs) / log(10)
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 0.5)
    unigram_log_probs = log_counts - log10(vocabulary.smoothed_total)
    end_log_prob = log10((vocabulary.documents + 0.5) / vocabulary.smoothed_total)
    in_unit_log_probs = (
        log_counts
        - np.log10(vocabulary.unit_frequencies(shape))[vocabulary.unit_by_rank(shape)]
    )
    for rows, words, ranks in ranked_batches:
        infrequent_idx = np.flatnonzero(ranks == len(vocabulary.frequent))
        offsets = np.searchsorted(infrequent_idx, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": words.counts - np.diff(offsets) + (vocabulary.documents > 0),
                "base_score": row_sums(unigram_log_probs[ranks], words.offsets)
                + end_log_prob,
                "score": row_sums(in_unit_log_probs[ranks], words.offsets)
                + gru_scores[: len(rows)],
                "infrequent": to_list_array(
                    words.strings.take(infrequent_idx).cast(pa.string()), offsets
                ),
            }
        )
        gru_scores = gru_scores[len(rows) :]
