"""Shared classifier utilities: holdout folds, stratified sampling, and probability calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    crc32,
    create_map,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.window import Window

_SAMPLING_HASH_RANGE = 2**52


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(doc_id.cast("string").cast("binary")) % folds).eqNullSafe(fold)


def sample_per_label(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct values of ``key`` per non-null ``label``, taking the smallest hashes.

    ``weight`` is the number of distinct values each sampled row represents. Rows are prefiltered so that
    the shuffle size does not grow with the input. The sample is independent of row order.
    """
    df = df.select("label", key).filter("label IS NOT NULL")
    key_hash = pmod(xxhash64(key), lit(_SAMPLING_HASH_RANGE))
    counts = df.groupBy("label").agg(approx_count_distinct(key_hash, 0.02)).collect()
    if not counts:
        return df.withColumn("weight", lit(1.0))
    weights = create_map(
        *(
            lit(item)
            for label, count in counts
            for item in (label, max(1.0, count / limit))
        )
    )
    weight = weights[col("label")]
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(key_hash, key))
    ranked = (
        df.filter(key_hash * weight < 1.1 * _SAMPLING_HASH_RANGE)
        .distinct()
        .withColumn("place", row_number)
    )
    return ranked.filter(col("place") <= limit).select(
        "label", key, weight.alias("weight")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_sigmoid(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map ``scores`` to the log-odds of the positive class (Platt scaling).

    Targets are smoothed as in Platt, "Probabilistic outputs for support vector machines" (1999), so the
    coefficients stay finite for perfectly separable classes. The slope is never negative.
    """
    pos_weight = weights[is_positive].sum()
    neg_weight = weights[~is_positive].sum()
    targets = np.where(
        is_positive, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = intercept_only = np.array(
        [0.0, np.log((pos_weight + 1) / (neg_weight + 1))]
    )
    for _ in range(100):
        probabilities = sigmoid(design @ coefs)
        hessian = design.T * (
            weights * probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (targets - probabilities))
        )
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        coefs = coefs + step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(map(float, coefs if coefs[0] > 0 else intercept_only))
