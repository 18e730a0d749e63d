"""DuckDB SQL fragments shared by multiple queries."""

ALLOWED_LABELS = "('clear', 'cloudy', 'rainy', 'windy')"
HOURLY_VALUES = "temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m"
STAGED_COLUMNS = f"location_id, ts_utc, latitude, longitude, {HOURLY_VALUES}"
DAILY_VALUES = (
    "avg_temp_2m, min_temp_2m, max_temp_2m, avg_wind_10m, total_precipitation"
)
OLD_LOADS = "(FROM raw_hourly WHERE load_id::DOUBLE < 1742774400)"
RAW_WITH_WATERMARK = """(
    SELECT *, max(ts_utc) OVER (
        PARTITION BY location_id ORDER BY load_id::DOUBLE RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS frontier_ts
    FROM raw_hourly)"""

RULE_LABEL = """CASE WHEN total_precipitation > 1 THEN 'rainy' WHEN avg_temp_2m >= 26 THEN 'clear'
    WHEN avg_temp_2m <= 8 THEN 'cloudy' ELSE 'mild' END"""
RULE_SUMMARY = (
    "concat('Temp moyenne: ', round(avg_temp_2m::VARCHAR::DECIMAL(38, 24), 1), '°C')"
)


def all_locations(table: str) -> str:
    return f"(SELECT location_id FROM locations UNION SELECT location_id FROM {table})"


def lookback_cutoff(watermark: str) -> str:
    return f"coalesce({watermark} - INTERVAL 3 DAY, TIMESTAMP '1970-01-01')"


def deduplicated_hours(raw: str = "raw_hourly") -> str:
    return f"""(FROM {raw} WHERE ts_utc IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY location_id, ts_utc ORDER BY load_id::DOUBLE DESC, row_id DESC) = 1)"""


def upserted(staged: str, raw: str) -> str:
    """Return SQL for `staged` after an upsert from `raw`. `rewritten` flags rows upserted in the lookback window."""
    return f"""(
        WITH newest AS (SELECT location_id, max(ts_utc) AS newest_ts FROM {staged} GROUP BY ALL),
        increment AS (
            SELECT {STAGED_COLUMNS} FROM {deduplicated_hours(raw)} LEFT JOIN newest USING (location_id)
            WHERE ts_utc >= {lookback_cutoff("newest_ts")})
        SELECT *, true AS rewritten FROM increment
        UNION ALL
        SELECT {STAGED_COLUMNS}, false FROM {staged} ANTI JOIN increment USING (location_id, ts_utc))"""


def rollup(staged: str) -> str:
    return f"""(
        SELECT location_id, ts_utc::DATE::TIMESTAMP AS day_utc, avg(temperature_2m) AS avg_temp_2m,
            min(temperature_2m) AS min_temp_2m, max(temperature_2m) AS max_temp_2m,
            avg(wind_speed_10m) AS avg_wind_10m, round(sum(precipitation), 12) AS total_precipitation
        FROM {staged} GROUP BY ALL)"""


def latest_daily_rows(n_days: int, daily: str = "daily_history") -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY day_utc DESC)::INT AS seq
        FROM {daily} QUALIFY seq <= {n_days})"""


def strict_json(text: str) -> str:
    """Return SQL parsing `text` as JSON, or null if invalid. DuckDB alone accepts trailing commas, NaN and infinity."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')
        THEN TRY_CAST({text} AS JSON) END"""


def json_text(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def validated_payloads(payloads: str) -> str:
    return f"""(
    SELECT *, document -> '$.hourly' AS hourly,
        CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly' END AS error
    FROM (SELECT DISTINCT *, {strict_json("body")} AS document FROM {payloads}))"""


VALIDATED_PAYLOADS = validated_payloads("payloads")


def payload_rows(condition: str = "true", payloads: str = "payloads") -> str:
    measures = HOURLY_VALUES.split(", ")
    unnest_exprs = ", ".join(
        f"unnest(json_extract(hourly, '$.{name}[*]')) AS {name}" for name in measures
    )
    cast_exprs = ", ".join(
        f"CASE WHEN json_type({name}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {name}::DOUBLE END AS {name}"
        for name in measures
    )
    return f"""(
        SELECT payload_id || ':' || pos AS row_id, load_id, location_id,
            TRY_CAST(time_text AS TIMESTAMP) - to_minutes(coalesce(
                TRY_CAST(regexp_extract(time_text, 'T.*([+-]..):(..)$', 1) AS INT) * 60, 0)) AS ts_utc,
            latitude, longitude, {cast_exprs}
        FROM (
            SELECT payload_id, load_id, location_id, latitude, longitude, {unnest_exprs},
                unnest(range(json_array_length(hourly, '$.time')::BIGINT)) AS pos,
                unnest(json_extract_string(hourly, '$.time[*]')) AS time_text
            FROM {validated_payloads(payloads)} WHERE error IS NULL AND {condition})
        WHERE pos IS NOT NULL)"""


_CONTENT_PATH = "$.choices[0].message.content"

UNWRAPPED_REPLIES = f"""(
    SELECT * EXCLUDE (answer), CASE WHEN error IS NULL THEN answer END AS content
    FROM (
        SELECT *,
            CASE json_type(document, '{_CONTENT_PATH}') WHEN 'VARCHAR' THEN document ->> '{_CONTENT_PATH}'
                WHEN 'ARRAY' THEN coalesce(array_to_string([
                    CASE json_type(part) WHEN 'OBJECT' THEN {json_text("part", "$.text")}
                        WHEN 'VARCHAR' THEN part ->> '$' ELSE part::VARCHAR END
                    FOR part IN json_extract(document, '{_CONTENT_PATH}[*]')], ''), '') END AS answer,
            CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
                WHEN document IS NULL THEN 'bad_json'
                WHEN (document -> '$.error')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')
                    THEN 'model_error'
                WHEN answer IS NULL THEN 'bad_format' END AS error
        FROM (SELECT DISTINCT *, {strict_json("body")} AS document FROM model_replies)))"""

CHECKED_REPLIES = rf"""(
    WITH stripped AS (
        SELECT *, regexp_replace(content, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text FROM {UNWRAPPED_REPLIES}),
    spans AS (
        SELECT *, regexp_extract(regexp_replace(text, '^```[^\n]*\n', ''), '(?s)\[.*\]') AS span FROM stripped)
    SELECT *, {strict_json("span")} AS items, json_array_length(items)::INT AS n_items,
        CASE WHEN content IS NULL THEN 'no_content' WHEN span = '' THEN 'no_array'
            WHEN items IS NULL THEN 'bad_array' WHEN n_items = n_rows THEN 'ok' ELSE 'wrong_count' END AS verdict
    FROM spans)"""

REPLY_ITEMS = f"""(
    SELECT reply_id, pos::INT AS pos, location_id, requested_at, {json_text("item", "$.day_utc")} AS day_utc,
        {json_text("item", "$.label")} AS label, {json_text("item", "$.summary")} AS summary
    FROM (
        SELECT *, unnest(json_extract(items, '$[*]')) AS item, unnest(range(n_items)) AS pos
        FROM {CHECKED_REPLIES} WHERE verdict = 'ok'))"""


def latest_reply(condition: str = "true") -> str:
    return f"""(FROM {CHECKED_REPLIES} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY requested_at DESC, reply_id DESC) = 1)"""


def series(daily: str = "daily_history") -> str:
    return f"""(
        SELECT location_id, day_utc, avg_temp_2m AS y, count(*) OVER (PARTITION BY location_id) AS n,
            row_number() OVER (PARTITION BY location_id ORDER BY day_utc) - 1 AS i
        FROM {daily} WHERE avg_temp_2m IS NOT NULL)"""


def training_pairs(daily: str = "daily_history") -> str:
    return f"(SELECT *, i - 1 AS x, x < n - 1 - ceil((n - 1) / 5) AS trains FROM {series(daily)} WHERE i > 0)"


def ridge_coefficients(alpha: str = "1") -> str:
    return f"""covar_pop(x, y) * count(*) / (var_pop(x) * count(*) + {alpha}) AS coef,
        avg(y) - coef * avg(x) AS intercept"""


def models(daily: str = "daily_history") -> str:
    """Return SQL for one model record per location that has a non-null average temperature."""
    return f"""(
        WITH lines AS (SELECT location_id, {ridge_coefficients()} FROM {training_pairs(daily)} WHERE trains AND n >= 5 GROUP BY 1),
        scored AS (
            SELECT location_id, coef, intercept, avg(abs(y - coef * x - intercept)) FILTER (NOT trains) AS mae,
                count(*) FILTER (trains) AS trained_points, count(*) FILTER (NOT trains) AS test_points
            FROM {training_pairs(daily)} JOIN lines USING (location_id) GROUP BY ALL),
        extents AS (
            SELECT location_id, n, min(day_utc) AS first_day, max(day_utc) AS last_day,
                avg(y) FILTER (i >= n - if(n < 3, 1, 3)) AS baseline
            FROM {series(daily)} GROUP BY ALL)
        SELECT * REPLACE (coalesce(coef, 0) AS coef, coalesce(intercept, baseline) AS intercept),
            n >= 5 AS trained, if(n >= 5, 'ridge_linear', 'naive_recent_average') AS strategy
        FROM extents LEFT JOIN scored USING (location_id))"""


def forecasts(daily: str = "daily_history") -> str:
    return f"""(
        SELECT *, last_day + to_days(k::INT) AS forecast_day_utc, coef * (n + k - 1) + intercept AS pred_avg_temp_2m
        FROM (SELECT *, unnest(range(1, 8)) AS k FROM {models(daily)}))"""


def _test_results(
    table: str, locations: str, time_column: str, failure_exprs: dict[str, str]
) -> str:
    agg_exprs = ", ".join(
        f"({expr})::BIGINT AS {name}" for name, expr in failure_exprs.items()
    )
    return f"""(
        UNPIVOT (
            SELECT location_id, (count(copies) = 0)::BIGINT AS row_count,
                count(DISTINCT {time_column}) FILTER (copies > 1) AS {time_column}_unique,
                count(copies) - count({time_column}) AS {time_column}_not_null, {agg_exprs}
            FROM {locations} LEFT JOIN (
                SELECT *, count(*) OVER (PARTITION BY location_id, {time_column}) AS copies FROM {table}
            ) USING (location_id) GROUP BY location_id
        ) ON COLUMNS(* EXCLUDE (location_id)) INTO NAME check_name VALUE failures)"""


def _column_tests(**ranges: str) -> dict[str, str]:
    not_null_tests = {
        f"{column}_not_null": f"count(copies) - count({column})" for column in ranges
    }
    return not_null_tests | {
        f"{column}_range": f"count(*) FILTER ({column} NOT BETWEEN {bounds})"
        for column, bounds in ranges.items()
    }


def hourly_test_results(hourly: str, locations: str) -> str:
    failure_exprs = _column_tests(
        latitude="-90 AND 90",
        longitude="-180 AND 180",
        temperature_2m="-80 AND 60",
        relative_humidity_2m="0 AND 100",
        precipitation="0 AND 1000",
        wind_speed_10m="0 AND 200",
    )
    return _test_results(hourly, locations, "ts_utc", failure_exprs)


def daily_test_results(
    daily: str, locations: str, as_of: str, tolerance: str = "0"
) -> str:
    yesterday = f"TIMESTAMP '{as_of}' - INTERVAL 1 DAY"
    failure_exprs = _column_tests(
        avg_temp_2m=f"-80 - {tolerance} AND 60 + {tolerance}",
        min_temp_2m="-80 AND 60",
        max_temp_2m="-80 AND 60",
        avg_wind_10m=f"-{tolerance} AND 150 + {tolerance}",
        total_precipitation=f"-{tolerance} AND 1000 + {tolerance}",
    ) | {
        "min_le_avg": f"count(*) FILTER (min_temp_2m > avg_temp_2m + {tolerance})",
        "max_ge_avg": f"count(*) FILTER (max_temp_2m < avg_temp_2m - {tolerance})",
        "recency": f"coalesce(max(day_utc) < {yesterday}, false)",
        "recent_data": f"count(*) FILTER (day_utc BETWEEN {yesterday} AND TIMESTAMP '{as_of}') = 0",
    }
    return _test_results(daily, locations, "day_utc", failure_exprs)


def raw_gate_passes(over: str = "") -> str:
    """Return the raw quality gate's pass condition as an aggregate, or as a window expression if `over` is given."""
    return f"""(count(*) FILTER (ts_utc IS NULL OR temperature_2m IS NULL) {over} = 0
        AND 100 * count(*) FILTER (temperature_2m NOT BETWEEN -50 AND 60) {over} <= count(temperature_2m) {over})"""
