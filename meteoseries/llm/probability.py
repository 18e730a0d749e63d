"""Tail probabilities used for the pruning bounds and the recall guarantee."""

import numpy as np


def binomial_cdf(trials: int, probability: float) -> np.ndarray:
    """Return P(X <= k) for k = 0, 1, ..., `trials`, where X ~ Binomial(`trials`, `probability`)."""
    probability = min(max(probability, 1e-15), 1 - 1e-15)
    successes = np.arange(trials + 1)
    log_coefficients = np.concatenate(
        [[0], np.cumsum(np.log(successes[:0:-1] / successes[1:]))]
    )
    return np.cumsum(
        np.exp(
            log_coefficients
            + successes * np.log(probability)
            + (trials - successes) * np.log1p(-probability)
        )
    )
