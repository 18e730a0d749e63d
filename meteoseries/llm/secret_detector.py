"""Train a secret classifier with calibrated probabilities and a recall-constrained decision threshold.

A labelled finding consists of a `value`, its `before` and `after` context, and an `is_secret` label.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meteoseries.llm.char_network import AFTER, BEFORE, CharNetwork, Example, sigmoid
from meteoseries.llm.documents import text_column
from meteoseries.llm.probability import binomial_cdf
from meteoseries.session import materialize_with_aggregates

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"

# Together with the example count, this bounds the size of the training sample. It does not apply to scanning.
MAX_TRAINING_CHARS = 1000


@dataclass(frozen=True)
class SecretDetector:
    """A character-level network with its Platt scaling coefficients and probability threshold."""

    network: CharNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        return sigmoid(self.slope * self.network.scores(examples) + self.intercept)


def train_detector(
    *findings: DataFrame,
    recall: float = 0.98,
    confidence: float = 0.95,
    max_per_label: int = 4000,
    seed: int = 0,
) -> SecretDetector:
    """Train a detector on a hash-based sample of up to `max_per_label` values per label from each DataFrame.

    Values are split 60/20/20 into training, calibration and holdout sets. The holdout set determines a
    threshold that achieves at least `recall` on similar secrets at the given `confidence` level. Values
    are deduplicated within each DataFrame, and conflicting labels resolve to secret. Findings without a
    value or label are ignored. Raises ValueError if there are too few findings to guarantee the recall.
    """
    rows = [row for df in findings for row in _sample_findings(df, max_per_label, seed)]
    examples = [(row.context[0], row.value, row.context[1]) for row in rows]
    labels = np.array([row.is_secret for row in rows], bool)
    folds = np.array([crc32(row.value.encode()) % 5 for row in rows])
    train_idx, calibration_idx, holdout_idx = (
        np.flatnonzero(mask) for mask in (folds < 3, folds == 3, (folds == 4) & labels)
    )
    # The most false negatives in the holdout set that still support the target recall (one-sided binomial test).
    max_misses = (
        int(
            np.searchsorted(
                binomial_cdf(len(holdout_idx), 1 - recall), 1 - confidence, side="right"
            )
        )
        - 1
    )
    if max_misses < 0 or labels[calibration_idx].all():
        raise ValueError(f"Too few labelled findings to promise a recall of {recall}")

    network = CharNetwork(seed)
    network.fit([examples[i] for i in train_idx], labels[train_idx])
    slope, intercept = _calibrate(
        network.scores([examples[i] for i in calibration_idx]), labels[calibration_idx]
    )
    holdout_probs = np.sort(
        sigmoid(slope * network.scores([examples[i] for i in holdout_idx]) + intercept)
    )
    # Cap the threshold at 0.5 so that likely secrets are always reported. This can only increase recall.
    return SecretDetector(
        network, slope, intercept, min(0.5, float(holdout_probs[max_misses]))
    )


def _sample_findings(findings: DataFrame, max_per_label: int, seed: int) -> list[Row]:
    context = F.struct(
        F.right(text_column("before"), F.lit(BEFORE)),
        F.left(text_column("after"), F.lit(AFTER)),
    )
    valid_df = findings.filter(
        F.length("value").between(1, MAX_TRAINING_CHARS)
        & F.col("is_secret").isNotNull()
    )
    finding = F.max(F.struct("is_secret", context.alias("context"))).alias("finding")
    deduped_df = (
        valid_df.groupBy(text_column("value")).agg(finding).select("value", "finding.*")
    )
    is_secret = F.col("is_secret")
    deduped_df, n_secret, n_benign = materialize_with_aggregates(
        deduped_df, F.count_if(is_secret), F.count_if(~is_secret)
    )

    sample_key = F.xxhash64(F.lit(seed), "value") / 2.0**64 + 0.5
    rows = []
    for label, count in ((True, n_secret), (False, n_benign)):
        # Downsample first so that each partition doesn't send a full sample to the final sort.
        sampled_df = deduped_df.filter(
            (is_secret == label)
            & (sample_key <= (2 * max_per_label + 100) / max(count or 0, 1))
        )
        rows += sampled_df.orderBy(sample_key, "value").limit(max_per_label).collect()
    return rows


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Label smoothing keeps the coefficients finite for separable classes."""
    n_secret, n_benign = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_secret + 1) / (n_secret + 2), 1 / (n_benign + 2))
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(60):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets)
        )
    return float(coefficients[0]), float(coefficients[1])
