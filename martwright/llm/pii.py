"""PII detection and redaction.

High-recall regexes generate candidate spans, which may overlap. Boosted trees score each candidate
on its format and context, and a calibrated per-kind threshold selects the spans to redact. The
trees are compiled to SQL, so the scan uses only built-in DataFrame functions and needs no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import constant_map
from martwright.llm.boosting import BoostedTrees, fit_trees
from martwright.llm.pii_candidates import KINDS, generate_candidates
from martwright.llm.spans import max_preceding_end, replace_spans
from martwright.llm.tables import let


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on a hash-based sample of up to `max_candidates` candidates.

    Two thirds of the texts are used for training and the rest for calibration. Each kind's
    threshold minimises the error cost on the calibration set, where a false negative costs
    `miss_cost` times as much as a false positive.
    """

    max_candidates: int = 30_000
    trees: int = 40
    depth: int = 4
    rate: float = 0.4
    miss_cost: float = 2.0


@dataclass(frozen=True)
class PiiModel:
    """Calibrated boosted trees and the per-kind probability thresholds for redaction."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit(examples: DataFrame, config: TrainingConfig = TrainingConfig()) -> PiiModel:
    """Train a model on `text` and its ground-truth `spans` (`start`, `end`, `kind`).

    For an unlabelled corpus, use `pii_examples.generate_synthetic_examples` to create the rows. A
    candidate is positive only if it exactly matches a ground-truth span. Null `spans` are treated
    as empty. With too few candidates to train and calibrate, the model detects only base spans.
    """
    candidates = examples.select(
        F.xxhash64("text").alias("lot"),
        "spans",
        F.inline_outer(generate_candidates(F.col("text"))),
    )
    candidate = F.struct("start", "end", "kind")
    is_match = F.exists(
        "spans", lambda span: F.struct(span.start, span.end, span.kind) == candidate
    )
    rows = (
        candidates.dropna(subset="kind")
        .select("lot", "kind", "features", is_match.eqNullSafe(True).alias("label"))
        .orderBy("lot", "features", "label")
        .limit(config.max_candidates)
        .collect()
    )
    held_out = np.array([row.lot % 3 == 0 for row in rows], bool)
    if held_out.all() or not held_out.any():
        return PiiModel(BoostedTrees((0.0,)), dict.fromkeys(KINDS, 1.0))
    _, kinds, features, labels = map(np.array, zip(*rows))
    trees = fit_trees(
        features[~held_out], labels[~held_out], config.trees, config.depth, config.rate
    ).calibrated(features[held_out], labels[held_out])
    probabilities = trees.probabilities(features)
    calibration_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _min_cost_threshold(probabilities[mask], labels[mask], config.miss_cost)
        for kind, mask in calibration_masks.items()
    }
    return PiiModel(trees, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `spans` column with the PII spans in each row's full text, sorted by start.

    Each span has `start`, `end`, `kind`, `base` and `probability`. Base spans are always kept:
    email addresses, IPv4 addresses, card numbers that pass the Luhn check, and phone numbers with a
    country code. Other spans are kept if they meet their kind's threshold and are not contained in
    another span. Null or empty text has no spans, and duplicate rows are scanned independently. An
    existing `spans` column is overwritten.
    """
    probability_sql = f"{model.trees.sql('c.features')} AS probability"
    scored_sql = f"transform(spans, c -> struct(c.start, c.end, c.kind, c.base, {probability_sql}))"
    return (
        docs.withColumn("spans", generate_candidates(F.col("text")))
        .withColumn("spans", F.expr(scored_sql))
        .withColumn("spans", _select_spans(F.col("spans"), model.thresholds))
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Run `find_pii` and replace each span in `text` with a placeholder such as "[EMAIL]"."""
    spans_df = find_pii(docs, model)
    return spans_df.withColumn("text", replace_spans(F.col("text"), F.col("spans")))


def _select_spans(spans: Column, thresholds: Mapping[str, float]) -> Column:
    """Select the spans to redact, sorted by start and then by descending length."""

    def is_accepted(span: Column) -> Column:
        return span.base | (span.probability >= constant_map(thresholds)[span.kind])

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span.start, -span.end, ~span.base, -span.probability, span.alias("span")
        )

    def drop_contained(sorted_spans: Column) -> Column:
        def keep_span(span: Column, max_end: Column) -> Column:
            return F.when(span.base | (span.end > max_end), span)

        return F.array_compact(
            F.zip_with(sorted_spans, max_preceding_end(sorted_spans), keep_span)
        )

    accepted = F.transform(F.filter(spans, is_accepted), with_sort_key)
    return let(F.sort_array(accepted)["span"], drop_contained)


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest error cost.

    Ties go to the threshold closest to the optimum for a perfectly calibrated model.
    """

    def cost(threshold: float) -> tuple[float, float]:
        predicted = probabilities >= threshold
        error_cost = miss_cost * np.sum(labels & ~predicted) + np.sum(
            ~labels & predicted
        )
        return error_cost, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(1, 20)), key=cost)
