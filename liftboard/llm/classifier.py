"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

Each shard of the labelled data is trained with AdaGrad, and Spark averages the weights (Zinkevich et al., 2010).
Margins are converted to probabilities by Platt scaling, fitted on a held-out calibration set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.llm.arrays import sizes_to_offsets, buffers, find_runs
from liftboard.llm.words import Words, ngram_hashes, valid_ngram_mask
from liftboard.llm.workers import map_text, ship_package, slice_batches

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 4)
EPOCHS = 8
LEARNING_RATE = 0.2
SHARD_BYTES = 4 * 2**20
# The labelled data is split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4
SLICE_BYTES = 2**17


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _extract_features(
    texts: pa.Array, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted (row index, feature index, value) arrays for each n-gram type.

    Each value is the square root of the feature's relative frequency in its text, so vectors have unit L2 norm
    regardless of text length.
    """
    code_points = np.frombuffer(
        str(buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    code_point_rows = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    ngram_specs = (words.hashes(), words.owners, WORD_NGRAMS), (
        code_points,
        code_point_rows,
        CHARACTER_NGRAMS,
    )
    key_dtype = np.min_scalar_type(len(texts) * NUM_FEATURES)
    for tokens, token_rows, orders in ngram_specs:
        for n in orders:
            features = (ngram_hashes(tokens, n) >> np.uint64(64 - FEATURE_BITS)).view(
                np.int64
            )
            keys = (token_rows[: len(features)] << FEATURE_BITS | features).astype(
                key_dtype
            )
            keys = np.sort(keys[valid_ngram_mask(token_rows, n)])
            starts, counts = find_runs(keys)
            keys = keys[starts].astype(np.int64)
            rows = keys >> FEATURE_BITS
            yield rows, keys & (NUM_FEATURES - 1), np.sqrt(
                counts / np.bincount(rows, counts)[rows]
            )


@dataclass(frozen=True)
class Classifier:
    """Linear model: feature weights with the bias last, plus the slope and intercept that map margins to log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array, words: Words) -> np.ndarray:
        margins = np.full(len(texts), self.weights[NUM_FEATURES])
        for rows, features, values in _extract_features(texts, words):
            margins += np.bincount(rows, self.weights[features] * values, len(texts))
        return margins

    def probabilities(self, texts: pa.Array, words: Words) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(texts, words) + self.intercept)


def _sparse_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct feature indices and their values for each text, with the bias term last."""
    bias = np.arange(len(texts)), np.full(len(texts), NUM_FEATURES), np.ones(len(texts))
    rows, features, values = map(
        np.concatenate, zip(*_extract_features(texts, Words.of(texts)), bias)
    )
    keys, inverse = np.unique(rows * (NUM_FEATURES + 1) + features, return_inverse=True)
    rows, features = np.divmod(keys, NUM_FEATURES + 1)
    offsets = sizes_to_offsets(np.bincount(rows))[1:-1]
    return zip(
        np.split(features.astype(np.int32), offsets),
        np.split(np.bincount(inverse, values).astype(np.float32), offsets),
    )


def _fit_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    labels = shard["label"].to_numpy()
    batches = slice_batches(shard.to_batches(), "text", SLICE_BYTES)
    vectors = [vector for batch in batches for vector in _sparse_vectors(batch["text"])]
    # A positive initial AdaGrad accumulator prevents a feature seen only once from taking a full step.
    weights = np.zeros(NUM_FEATURES + 1)
    grad_sq_sum = np.full(NUM_FEATURES + 1, 0.01)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(labels)):
            features, values = vectors[i]
            gradient = (
                _sigmoid(np.sum(weights[features] * values)) - labels[i]
            ) * values
            grad_sq_sum[features] += gradient**2
            weights[features] -= (
                LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[features])
            )
    nonzero_features = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": nonzero_features,
            "weighted": weights[nonzero_features] * len(labels),
        }
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the log-odds slope and intercept. Regularisation keeps them near the identity (1, 0) on small samples."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if not num_positive or not num_negative:
        return 1.0, 0.0
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian (Böhning and Lindsay, 1988) so that steps cannot overshoot.
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = prior.copy()
    for _ in range(5000):
        step = inv_hessian_bound @ (
            design.T @ (_sigmoid(design @ params) - targets) + params - prior
        )
        params -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(params[0]), float(params[1])


def fit(examples: DataFrame) -> Classifier:
    """Train a classifier on a materialized, bounded DataFrame of non-null ``text`` and ``label`` (0 or 1).

    If the training split does not contain both classes, the model predicts 0.5 for every text.
    """
    spark = examples.sparkSession
    ship_package(spark)
    # Split on the text hash so that duplicates cannot leak from the training set into the calibration set.
    examples = examples.withColumn("draw", F.xxhash64("text"))
    is_held_out = F.pmod("draw", F.lit(CALIBRATION_FOLDS)) == 0
    train_df = examples.filter(~is_held_out)
    num_rows, num_bytes, labels = train_df.agg(
        F.count("*"), F.sum(F.octet_length("text")), F.collect_set("label")
    ).first()
    if len(labels) < 2:
        return Classifier(np.zeros(NUM_FEATURES + 1))

    sharded_df = train_df.withColumn(
        "shard",
        F.pmod(F.xxhash64("draw"), F.lit(max(math.ceil(num_bytes / SHARD_BYTES), 1))),
    )
    shard_weights = sharded_df.groupBy("shard").applyInArrow(
        _fit_shard, "feature long, weighted double"
    )
    weight_sums = shard_weights.groupBy("feature").sum("weighted").toArrow()
    model = Classifier(
        np.bincount(
            weight_sums[0].to_numpy(),
            weight_sums[1].to_numpy() / num_rows,
            NUM_FEATURES + 1,
        )
    )

    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_margins(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.margins(texts, Words.of(texts)))

    scored = (
        examples.filter(is_held_out)
        .select(map_text("text", predict_margins, "double", SLICE_BYTES), "label")
        .toArrow()
    )
    slope, intercept = platt_scaling(scored[0].to_numpy(), scored[1].to_numpy())
    return replace(model, slope=slope, intercept=intercept)
