"""A small character-level CNN that classifies a candidate string using its surrounding context.

Each character's features are its embedding, its character class and a mask marking the candidate. A single
convolution is max-pooled over the window and mean-pooled over the candidate, then fed to a hidden layer.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

# (left context, candidate string, right context)
Example = tuple[str, str, str]

BEFORE, AFTER = 24, 8
_WINDOW_VALUE_CHARS = 40
_WINDOW_LENGTH = BEFORE + _WINDOW_VALUE_CHARS + AFTER
_EMBEDDING = 8
_WIDTH = 4
_FILTERS = 24
_HIDDEN = 16

# All non-ASCII characters map to this id. Id 0 is padding.
_UNKNOWN_CHAR_ID = 127
_CHAR_CLASS_FEATURES = np.array(
    [
        [c.islower(), c.isupper(), c.isdigit()]
        for c in map(chr, range(_UNKNOWN_CHAR_ID + 1))
    ],
    np.float32,
)
_CHANNELS = _EMBEDDING + _CHAR_CLASS_FEATURES.shape[1] + 1


class CharNetwork:
    """Character-level CNN with training and inference. Long candidates are split across multiple windows."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)

        def init_weights(n_rows: int, n_columns: int, scale: float) -> np.ndarray:
            return self._random.normal(0, scale, (n_rows, n_columns)).astype(np.float32)

        self.weights = {
            "embedding": init_weights(_UNKNOWN_CHAR_ID + 1, _EMBEDDING, 0.3)
        }
        layers = {
            "filter": (_WIDTH * _CHANNELS, _FILTERS),
            "hidden": (2 * _FILTERS, _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        for name, (fan_in, fan_out) in layers.items():
            self.weights[name] = init_weights(fan_in, fan_out, (2 / fan_in) ** 0.5)
            self.weights[f"{name}_bias"] = np.zeros(fan_out, np.float32)

    def scores(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the maximum logit across each example's windows."""
        scores = np.full(len(examples), -np.inf)
        windows = _iter_windows(examples)
        while batch := list(islice(windows, 512)):
            example_ids, char_ids, mask = encode(batch)
            np.maximum.at(scores, example_ids, self._forward(char_ids, mask)["logits"])
        return scores

    def fit(
        self,
        examples: Sequence[Example],
        labels: np.ndarray,
        steps: int = 500,
        batch_size: int = 48,
    ) -> None:
        """Minimise the log loss with Adam, decaying the learning rate linearly to zero."""
        example_ids, char_ids, mask = encode(list(_iter_windows(examples)))
        # Sample examples uniformly, regardless of how many windows each has.
        sample_probs = 1 / np.bincount(example_ids)[example_ids] / len(examples)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step, rows in enumerate(
            self._random.choice(len(example_ids), (steps, batch_size), p=sample_probs),
            start=1,
        ):
            learning_rate = (
                0.02
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                char_ids[rows], mask[rows], labels[example_ids[rows]]
            )[1].items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    learning_rate * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )

    def gradients(
        self, char_ids: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict]:
        """Return the mean log loss over the windows and its gradient with respect to each weight array."""
        weights = self.weights
        activations = self._forward(char_ids, mask)
        logits = activations["logits"]
        feature_maps = activations["maps"]
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)[
            :, None
        ]
        grad_hidden = (grad_logits @ weights["output"].T) * (activations["hidden"] > 0)
        grad_max, grad_mean = np.split(grad_hidden @ weights["hidden"].T, 2, axis=1)
        grad_maps = activations["shares"][:, :, None] * grad_mean[:, None, :]
        grad_maps[
            np.arange(len(feature_maps))[:, None],
            feature_maps.argmax(axis=1),
            np.arange(_FILTERS),
        ] += grad_max
        grad_maps *= feature_maps > 0

        grad_patches = (grad_maps @ weights["filter"].T).reshape(
            *feature_maps.shape[:2], _WIDTH, _CHANNELS
        )
        grad_embedded = np.zeros((*char_ids.shape, _EMBEDDING), logits.dtype)
        for shift in range(_WIDTH):
            grad_embedded[:, shift : shift + feature_maps.shape[1]] += grad_patches[
                :, :, shift, :_EMBEDDING
            ]
        grad_by_char = [
            np.bincount(char_ids.ravel(), grad, _UNKNOWN_CHAR_ID + 1)
            for grad in grad_embedded.reshape(-1, _EMBEDDING).T
        ]

        grads = {"embedding": np.transpose(grad_by_char)}
        for name, inputs, grad_output in (
            (
                "filter",
                activations["patches"].reshape(-1, _WIDTH * _CHANNELS),
                grad_maps.reshape(-1, _FILTERS),
            ),
            ("hidden", activations["pooled"], grad_hidden),
            ("output", activations["hidden"], grad_logits),
        ):
            grads[name], grads[f"{name}_bias"] = (
                inputs.T @ grad_output,
                grad_output.sum(axis=0),
            )
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), grads

    def _forward(self, char_ids: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
        weights = self.weights
        n_positions = _WINDOW_LENGTH - _WIDTH + 1
        channels = np.concatenate(
            [
                np.hstack([weights["embedding"], _CHAR_CLASS_FEATURES])[char_ids],
                mask[:, :, None],
            ],
            axis=2,
        )
        patches = np.concatenate(
            [channels[:, shift : shift + n_positions] for shift in range(_WIDTH)],
            axis=2,
        )
        feature_maps = np.maximum(
            patches @ weights["filter"] + weights["filter_bias"], 0
        )
        pool_weights = mask[:, :n_positions] / np.maximum(
            mask.sum(axis=1, keepdims=True), 1
        )
        pooled = np.hstack(
            [feature_maps.max(axis=1), (pool_weights[:, None, :] @ feature_maps)[:, 0]]
        )
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        logits = (hidden @ weights["output"] + weights["output_bias"])[:, 0]
        return dict(
            patches=patches,
            maps=feature_maps,
            shares=pool_weights,
            pooled=pooled,
            hidden=hidden,
            logits=logits,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def encode(
    windows: Sequence[tuple[int, Example]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode (example id, window) pairs as example ids, character ids and a mask that is 1 within the candidate."""
    padded = (
        (before.rjust(BEFORE, "\0") + value + after).ljust(_WINDOW_LENGTH, "\0")
        for _, (before, value, after) in windows
    )
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).reshape(
        -1, _WINDOW_LENGTH
    )
    lengths = np.array([len(value) for _, (_, value, _) in windows])
    offsets = np.arange(_WINDOW_LENGTH) - BEFORE
    mask = (offsets >= 0) & (offsets < lengths[:, None])
    return (
        np.array([example_id for example_id, _ in windows]),
        np.minimum(code_points, _UNKNOWN_CHAR_ID).astype(int),
        mask.astype(np.float32),
    )


def _iter_windows(examples: Sequence[Example]) -> Iterator[tuple[int, Example]]:
    """Yield windows covering each candidate. The last window may overlap the previous one to stay full length."""
    for example_id, (before, value, after) in enumerate(examples):
        text = before + value + after
        last_offset = max(0, len(value) - _WINDOW_VALUE_CHARS)
        for offset in (*range(0, last_offset, _WINDOW_VALUE_CHARS), last_offset):
            start = len(before) + offset
            end = start + min(_WINDOW_VALUE_CHARS, len(value))
            yield example_id, (
                text[max(0, start - BEFORE) : start],
                text[start:end],
                text[end : end + AFTER],
            )
