"""Row-by-row reference implementations in plain Python, used to verify the Spark results."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np

from meteoseries.schemas import HOURLY_MEASURES, STAGED

INVALID = object()


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def _transport_error(row):
    status = row["http_status"]
    return "no_response" if status is None else "http_error" if status >= 400 else None


def payload_error(payload):
    document = parse_strict_json(payload["body"])
    has_hourly = isinstance(document, dict) and isinstance(document.get("hourly"), dict)
    return _transport_error(payload) or (
        "bad_json" if document is INVALID else None if has_hourly else "no_hourly"
    )


def _parse_utc(text):
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:[\d.]+)?(Z|[+-][\d:]+)?", text
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def payload_rows(payloads):
    for payload in {payload["payload_id"]: payload for payload in payloads}.values():
        if payload_error(payload):
            continue
        arrays = {
            k: v
            for k, v in json.loads(payload["body"])["hourly"].items()
            if isinstance(v, list)
        }
        measures = {
            name: {
                i: float(v)
                for i, v in enumerate(arrays.get(name, []))
                if type(v) in (int, float)
            }
            for name in HOURLY_MEASURES
        }
        for position, time in enumerate(arrays.get("time", [])):
            yield (
                {
                    "row_id": f"{payload['payload_id']}:{position}",
                    "ts_utc": _parse_utc(time),
                }
                | {
                    name: payload[name]
                    for name in ("load_id", "location_id", "latitude", "longitude")
                }
                | {name: measures[name].get(position) for name in HOURLY_MEASURES}
            )


def reply_content(reply):
    document = parse_strict_json(reply["body"])
    if (
        _transport_error(reply)
        or not isinstance(document, dict)
        or document.get("error")
    ):
        return None
    try:
        content = document["choices"][0]["message"]["content"]
    except (LookupError, TypeError):
        return None
    return content if isinstance(content, str) else None


def reply_verdict(reply):
    """Return a reply's verdict and parsed items. Assumes its content, if present, is a string."""
    content = reply_content(reply)
    if content is None:
        return "no_content", None
    first_line, newline, rest = content.strip().partition("\n")
    match = re.search(
        r"\[.*\]",
        rest if first_line.startswith("```") and newline else content,
        re.DOTALL,
    )
    items = parse_strict_json(match[0]) if match else INVALID
    if items is INVALID:
        return "bad_array" if match else "no_array", None
    return "ok" if len(items) == reply["n_rows"] else "wrong_count", items


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def raw_gate_passes(rows):
    temperatures = [row["temperature_2m"] for row in rows]
    if None in temperatures or any(row["ts_utc"] is None for row in rows):
        return False
    return 100 * sum(not -50 <= value <= 60 for value in temperatures) <= len(
        temperatures
    )


def stage_incrementally(raw_rows, quality_gate=lambda rows: True):
    """Return the staged rows after one incremental run per location and load.

    Each run reads all of the location's rows up to and including that load.
    """
    result = []
    for rows in group_rows(raw_rows, "location_id").values():
        rows = sorted(
            rows, key=lambda row: (float(row["load_id"]), row["row_id"].encode())
        )
        staged = {}
        for load_id in sorted({float(row["load_id"]) for row in rows}):
            loaded_rows = [row for row in rows if float(row["load_id"]) <= load_id]
            cutoff = max(staged) - timedelta(days=3) if staged else datetime(1970, 1, 1)
            if quality_gate(loaded_rows):
                staged |= {
                    row["ts_utc"]: row
                    for row in loaded_rows
                    if row["ts_utc"] and row["ts_utc"] >= cutoff
                }
        result += [tuple(row[name] for name in STAGED.names) for row in staged.values()]
    return result


def series(daily):
    """Return each location's days and mean temperatures, sorted by day and excluding null means."""
    valid_rows = sorted(
        (row for row in daily if row["avg_temp_2m"] is not None),
        key=lambda row: row["day_utc"],
    )
    return {
        location: (
            [row["day_utc"] for row in rows],
            np.array([row["avg_temp_2m"] for row in rows]),
        )
        for location, rows in group_rows(valid_rows, "location_id").items()
    }


def get_training_size(count):
    return count - math.ceil(count / 5)


def fit_ridge(features, targets):
    """Fit ridge regression by least squares with one penalty row per coefficient; return the predict function."""
    features = np.asarray(features, dtype=float)
    n_features = features.shape[1]
    design = np.block(
        [
            [features, np.ones((len(features), 1))],
            [np.eye(n_features), np.zeros((n_features, 1))],
        ]
    )
    weights = np.linalg.lstsq(design, np.concatenate([targets, np.zeros(n_features)]))[
        0
    ]
    return lambda rows: np.asarray(rows, dtype=float) @ weights[:-1] + weights[-1]


def huber_loss(y, coef, intercept):
    errors = np.abs(y - coef * np.arange(len(y)) - intercept)
    return np.where(errors <= 3, errors**2, 6 * errors - 9).sum() + coef**2


def _minimize_convex(objective, low, high):
    """Return the minimum value of a convex function using golden-section search."""
    inv_phi = (math.sqrt(5) - 1) / 2
    best_x = low + inv_phi * (high - low)
    best_value = objective(best_x)
    for _ in range(50):
        candidate_x = high + inv_phi * (low - high)
        if (value := objective(candidate_x)) < best_value:
            high = best_x
            best_x = candidate_x
            best_value = value
        else:
            low, high = high, candidate_x
    return best_value


def min_huber_loss(y):
    def minimize_over_intercept(coef):
        detrended = y - coef * np.arange(len(y))
        return _minimize_convex(
            lambda intercept: huber_loss(y, coef, intercept),
            detrended.min(),
            detrended.max(),
        )

    max_slope = math.sqrt(minimize_over_intercept(0))
    return _minimize_convex(minimize_over_intercept, -max_slope, max_slope)


def assert_good_clusters(rows):
    """Assert that at least 98% of locations are assigned to their nearest centroid.

    The within-cluster sum of squares must also be at most half of the total sum of squares.
    """
    if not rows:
        return
    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row.cluster_id for row in rows]
    )
    assert set(labels) <= set(range(8))
    std = points.std(axis=0)
    points = points[:, std > 1e-12] / std[std > 1e-12]
    centroids = {
        cluster: points[labels == cluster].mean(axis=0) for cluster in set(labels)
    }
    assigned_sq_dist = (
        (points - np.array([centroids[cluster] for cluster in labels])) ** 2
    ).sum(axis=1)
    nearest_sq_dist = np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.98
    assert (
        assigned_sq_dist.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2 + 1e-9
    )
