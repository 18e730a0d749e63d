"""Small datasets of edge-case rows. All data, including the malformed text, is synthetic.

Timestamps span the 2025-03-09 daylight saving transition in the test session's time zone.
"""

import json
from datetime import datetime, timedelta
from random import Random

from meteoseries.schemas import DAILY_MEASURES
from tests.building import chat_body, day, hour, payload, raw_row, reply, weather_body

LOCATIONS = range(-1, 11)
LABELS = ("clear", "cloudy", "rainy", "windy")


def _make_raw_rows(rng):
    load_ids = [
        "9",
        "10",
        "1e3",
        "1741500000.5",
        "1742774399.9",
        "1742774400",
        "1743100000.25",
        "1743100001",
    ]
    rows = []
    for location in LOCATIONS:
        inject_anomalies = location % 3 == 0
        for load_id in rng.sample(load_ids, rng.randint(1, 5)):
            start_hour = rng.choice([190, 400, 520, 600, 668, 672, 740])
            for offset in rng.sample(range(12), 8):
                row = raw_row(
                    hour(start_hour + offset),
                    rng.choice([0.1, 0.1, -50.0, 60.0, 12.5]),
                    load_id,
                    location,
                )
                row["row_id"] = rng.choice("aZ9é") + row["row_id"]
                if inject_anomalies and rng.random() < 0.3:
                    anomalies = [
                        ("ts_utc", None),
                        ("temperature_2m", None),
                        ("temperature_2m", -999.0),
                    ]
                    anomalies += [
                        ("precipitation", None),
                        ("ts_utc", hour(start_hour) + timedelta(minutes=30)),
                    ]
                    row.update(
                        [rng.choice(anomalies + [("ts_utc", datetime(1969, 12, 20))])]
                    )
                if location == 4 and offset == 3:
                    row["relative_humidity_2m"] = 103.0
                rows += [row] * rng.choice([1, 1, 1, 2])
                if rng.random() < 0.1:
                    rows.append(
                        row
                        | {"row_id": row["row_id"].swapcase(), "wind_speed_10m": 7.0}
                    )
    # Add a stored row whose ID has the same format as a payload-derived row ID.
    return rows + [raw_row(hour(700), row_id="1:0")]


def _make_payload_rows(rng):
    malformed_bodies = [
        None,
        "",
        "<html>[x]</html>",
        '{"hourly": []}',
        '{"hourly": {}}',
        '{"hourly": {}} x',
        "[1]",
    ]
    rows = []
    for payload_id in range(1, 61):
        start_hour = rng.choice([195, 640, 700, 730, 745, 800])
        timestamps = [
            hour(start_hour + 5 * step) for step in range(rng.choice([3, 24, 60]))
        ]
        temperatures = [rng.choice([0.1, 11.5, 12.0]) for _ in timestamps]
        if rng.random() < 0.15:
            temperatures[0] = rng.choice([99.9, 99.9, -60.0, None])
        body = (
            weather_body(timestamps, temperatures)
            if payload_id % 6
            else malformed_bodies[payload_id // 6 % len(malformed_bodies)]
        )
        row = payload(
            payload_id,
            body,
            rng.choice([200] * 8 + [304, 400, None]),
            rng.choice([1, 1, *LOCATIONS, 12]),
            load_id=str(1743200000 + 1800 * (payload_id // 2)),
            fetched_at=datetime(2025, 3, 30, 12)
            + timedelta(hours=rng.randint(-20, 20)),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _make_run_payload_rows(rng):
    run_times = [
        datetime(2025, 3, 29, 22) + timedelta(hours=offset) for offset in range(4)
    ]
    return [
        row | {"run_at": run_times[row["payload_id"] % 4]}
        for row in _make_payload_rows(rng)
    ]


def _make_daily_rows(rng):
    rows = []
    for location, n_days in zip(LOCATIONS, (1, 2, 3, 4, 5, 6, 11, 29, 31, 45, 420, 8)):
        for days_ago in rng.sample(range(n_days + n_days // 5), n_days):
            avg_temp = rng.choice(
                [None, 26.0, 8.0, 12.35, -0.04, *(15 + rng.random() for _ in range(25))]
            )
            measures = (
                avg_temp,
                rng.choice([None, 5.0, 30.0]),
                27.0,
                rng.choice([None, 9.5]),
                days_ago % 3 * 1.0,
            )
            row = {
                "location_id": location,
                "day_utc": day(location - days_ago),
                **dict(zip(DAILY_MEASURES, measures)),
            }
            rows.append(row | ({"avg_temp_2m": None} if location == 10 else {}))
    return rows


def _make_reply_rows(rng, daily_rows):
    templates = [
        "{}",
        "```json\n{}\n```",
        "\n```{}```\n",
        "Voici :\n{}\nFin.",
        '{{"days": {}}}',
        "{0} et {0}",
        "non",
    ]
    rows = []
    for reply_id in range(1, 50):
        location = rng.choice(LOCATIONS)
        days = sorted(
            (row["day_utc"] for row in daily_rows if row["location_id"] == location),
            reverse=True,
        )[:30]
        items = [
            {
                "day_utc": str(rng.choice([d, d, d, days[0]]).date()),
                "label": rng.choice([*LABELS, "mild", 3]),
            }
            | {"summary": rng.choice([None, 'Ciel "clair" [sic] ☀️'])}
            for d in days
        ]
        items[-1] = rng.choice([items[-1], items[-1], None, "idem"])
        text = rng.choice(templates).format(json.dumps(items))
        content = rng.choice(
            [text, text, [{"text": text[:5]}, {"type": "image"}, text[5:]], None]
        )
        usage = {
            "prompt_tokens": rng.choice([120, "120", 1.5]),
            "completion_tokens": 30,
        }
        body = chat_body(
            content, usage=usage, error=rng.choice([None, None, "", "busy"])
        )
        n_rows = len(days) + rng.choice([0] * 6 + [1])
        status = rng.choice([200] * 8 + [503, None])
        row = reply(
            reply_id,
            body,
            n_rows,
            status,
            location,
            requested_at=day(rng.randint(-3, -1)),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _make_enriched_rows(rng, daily_rows):
    rows = []
    for row in daily_rows:
        if row["day_utc"] > day(-35) and row["location_id"] != 2:
            for _ in range(rng.choice([0, 1, 1, 2])):
                enriched_row = row | {
                    "day_utc": rng.choice([str(row["day_utc"].date())] * 9 + [None]),
                    "label": rng.choice(
                        [*LABELS, *LABELS, None, "Clear", ""]
                        if row["location_id"] % 2
                        else LABELS
                    ),
                    "summary": rng.choice(
                        [None, " \t", "un\u00a0deux trois", "mot " * 20, "mot\n" * 21]
                    ),
                }
                rows.append(enriched_row | rng.choice([{}, {}, {"max_temp_2m": None}]))
    return rows


def _make_run_log_rows(rng):
    rows = []
    for i in range(40):
        run = {
            "run_id": rng.choice("aZ") + str(i),
            "location_id": rng.choice(LOCATIONS),
        }
        run["started_at"] = day(rng.randint(-3, 0)) + timedelta(hours=2, minutes=15)
        entries = [
            {
                "entry_name": "trained",
                "param_value": rng.choice(["True", "True", "true", None]),
            },
            {
                "entry_name": rng.choice(["mae", "mae", "MAE"]),
                "metric_value": rng.choice([1.0, 3.0, 3.01, None]),
            },
        ]
        rows += [
            run | entry for entry in entries for _ in range(rng.choice([0, 1, 1, 2]))
        ]
    return rows


def generate_datasets(seed=1):
    """Return a mapping of dataset names to generated rows."""
    rng = Random(seed)
    daily_rows = _make_daily_rows(rng)
    return {
        "locations": [
            {
                "location_id": location,
                "latitude": None if location == 2 else 95.0,
                "longitude": 1.0,
            }
            for location in (*range(1, 9), 99)
        ],
        "payloads": _make_payload_rows(rng),
        "raw_hourly": _make_raw_rows(rng),
        "daily_history": daily_rows,
        "model_replies": _make_reply_rows(rng, daily_rows),
        "enriched_days": _make_enriched_rows(rng, daily_rows),
        "stored_forecast": [
            {
                "location_id": location,
                "forecast_day_utc": day(offset - 2),
                "pred_avg_temp_2m": 11.0,
            }
            for location in (*range(3, 11), 77)
            for offset in range(7)
        ],
        "run_log": _make_run_log_rows(rng),
        "raw_archive": [
            raw_row(day(-days_ago), load="5", location=location)
            for location in (1, 2, 11)
            for days_ago in (0, 200, 200, 400)
        ],
        "run_payloads": _make_run_payload_rows(rng),
    }
