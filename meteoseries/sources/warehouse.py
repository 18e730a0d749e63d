"""Warehouse table definitions, stored as one directory per namespace with one subdirectory per table."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from meteoseries import schemas
from meteoseries.schemas import (
    BIGINT,
    BOOLEAN,
    DAY_KEY,
    DOUBLE,
    HOUR_KEY,
    INT,
    LOAD_KEY,
    STRING,
    TIME,
    columns,
)
from meteoseries.sources import files
from meteoseries.sources.partitioning import (
    BUCKET_PREFIX,
    Partitioning,
    by_day,
    by_load_week,
    by_location,
    by_month,
    by_week,
    by_year,
)
from meteoseries.sources.summaries import SummaryTable
from meteoseries.sources.tables import Table

log = logging.getLogger(__name__)

PAYLOAD_KEY = ("payload_id", "location_id", "fetched_at")

# Rows that were imported rather than loaded from a payload have a null `payload_id`.
_STORED_RAW = columns(schemas.RAW, payload_id=BIGINT)
_RAW_KEY = (*LOAD_KEY, "payload_id", "row_id")


class _TableDescriptor:
    """Descriptor that declares a warehouse table and returns a `Table` on attribute access."""

    def __init__(
        self,
        relative_path: str,
        schema: StructType,
        key: Sequence[str] = (),
        layout: Partitioning | None = None,
    ):
        self.folder = relative_path
        self.schema = schema
        self.key = tuple(key)
        self.layout = layout

    def __set_name__(self, owner: type, name: str):
        self.name = name

    def __get__(self, warehouse: "Warehouse | None", owner: type):
        if warehouse is None:
            return self
        if self.name in warehouse.external:
            return Table(
                warehouse.spark,
                warehouse.external[self.name],
                self.schema,
                read_only=True,
            )
        path = f"{warehouse.root}/{self.folder}"
        return Table(
            warehouse.spark,
            path,
            self.schema,
            self.key,
            self.layout_at(warehouse, path),
        )

    def layout_at(self, warehouse: "Warehouse", path: str) -> Partitioning | None:
        return self.layout


class _BucketedTableDescriptor(_TableDescriptor):
    """Descriptor for a table bucketed by location. An existing table keeps its original bucket count."""

    def layout_at(self, warehouse: "Warehouse", path: str) -> Partitioning:
        for name in files.list_visible_entries(warehouse.spark, path):
            if name.startswith(BUCKET_PREFIX):
                return by_location(
                    int(name.removeprefix(BUCKET_PREFIX).partition("=")[0])
                )
        return by_location(warehouse.location_buckets)


class IncompleteRewriteError(ValueError):
    """The raw table may be missing rows because a purge or compaction is in progress or was interrupted."""


def _declare_run_table(relative_path: str, **column_types) -> _TableDescriptor:
    """Declare an append-only table of results per run and location; see `plans.runs.Run`."""
    schema = columns(job_id=STRING, as_of=TIME, location_id=BIGINT, **column_types)
    return _TableDescriptor(relative_path, schema, layout=by_day("as_of"))


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`. `external` maps a table name to a Parquet path to read instead.

    Updating one location rewrites its bucket in the label, model and forecast tables. New tables are created
    with `location_buckets` buckets; about one per 100,000 locations is recommended.
    """

    spark: SparkSession
    root: str
    external: Mapping[str, str] = field(default_factory=dict)
    location_buckets: int = 4

    raw = _TableDescriptor(
        "raw_weather/raw_hourly", _STORED_RAW, _RAW_KEY, by_week("ts_utc")
    )
    raw_rewrite = _TableDescriptor("raw_weather/raw_rewrite", _STORED_RAW)
    purging = _TableDescriptor(
        "raw_weather/purging", columns(location_id=BIGINT, load_id=STRING)
    )
    purged_rows = _TableDescriptor(
        "raw_weather/purged_rows", _STORED_RAW, _RAW_KEY, by_load_week()
    )
    clean_rows = _TableDescriptor("raw_weather/clean_rows", schemas.RAW)
    quarantined_rows = _TableDescriptor(
        "raw_weather/quarantined_rows", columns(schemas.RAW, reasons=STRING)
    )
    payload_ledger = _TableDescriptor(
        "raw_weather/payload_ledger",
        columns(
            payload_id=BIGINT,
            location_id=BIGINT,
            fetched_at=TIME,
            job_id=STRING,
            loaded=BOOLEAN,
        ),
        layout=by_month("fetched_at"),
    )
    loaded_deliveries = _TableDescriptor(
        "summaries/loaded_deliveries", columns(delivery=STRING)
    )
    rejected_payloads = _TableDescriptor(
        "raw_weather/rejected_payloads",
        columns(schemas.PAYLOADS, error=STRING),
        PAYLOAD_KEY,
        by_month("fetched_at"),
    )
    skipped_loads = _TableDescriptor(
        "raw_weather/skipped_loads",
        columns(
            location_id=BIGINT,
            load_id=STRING,
            row_count=BIGINT,
            oldest_ts=TIME,
            newest_ts=TIME,
            reason=STRING,
        ),
        LOAD_KEY,
        by_load_week(),
    )

    staged = _TableDescriptor(
        "analytics/stg_weather_hourly", schemas.STAGED, HOUR_KEY, by_day("ts_utc")
    )
    staging_marks = _TableDescriptor(
        "summaries/staging_marks",
        columns(location_id=BIGINT, stamp=STRING, cutoff_ts=TIME),
    )
    daily = _TableDescriptor(
        "analytics/mart_weather_daily", schemas.DAILY, DAY_KEY, by_month("day_utc")
    )
    daily_marks = _TableDescriptor(
        "summaries/daily_marks", columns(stamp=STRING, location_id=BIGINT, day_utc=TIME)
    )
    enriched = _BucketedTableDescriptor(
        "analytics/weather_daily_enriched", schemas.ENRICHED
    )
    forecast = _BucketedTableDescriptor(
        "analytics/weather_forecast_7d", schemas.FORECAST
    )
    run_reports = _declare_run_table(
        "analytics/run_reports",
        job=STRING,
        table_name=STRING,
        succeeded=BOOLEAN,
        model=STRING,
        input_rows=BIGINT,
        rows_written=BIGINT,
        labelled_rows=BIGINT,
        null_labels=BIGINT,
        trained=BOOLEAN,
        train_mae=DOUBLE,
    )

    # Replies that were imported rather than requested by this pipeline have a null `request_id` and `batch_no`.
    reply_journal = _TableDescriptor(
        "labelling/reply_journal",
        columns(schemas.REPLIES, request_id=STRING, batch_no=INT),
        layout=by_week("requested_at"),
    )
    rejected_replies = _TableDescriptor(
        "labelling/rejected_replies", columns(schemas.REPLIES, verdict=STRING)
    )
    current_labels = _BucketedTableDescriptor(
        "labelling/current_labels",
        columns(
            location_id=BIGINT,
            pos=INT,
            reply_id=BIGINT,
            requested_at=TIME,
            day_utc=STRING,
            label=STRING,
            summary=STRING,
        ),
    )
    labelling_outcomes = _declare_run_table(
        "labelling/labelling_outcomes",
        n_rows=INT,
        reply_id=BIGINT,
        n_items=INT,
        failure=STRING,
    )

    models = _BucketedTableDescriptor(
        "training/models", schemas.MODELS, ["location_id"]
    )
    model_registry = _TableDescriptor(
        "training/model_registry",
        columns(schemas.MODELS, run_id=STRING, started_at=TIME),
        layout=by_month("started_at"),
    )
    run_log = _TableDescriptor(
        "training/run_log", schemas.RUN_LOG, layout=by_month("started_at")
    )
    trained_days = _declare_run_table("training/trained_days", run_key=STRING)
    training_requests = _TableDescriptor(
        "training/training_requests",
        columns(location_id=BIGINT, run_date=STRING, run_key=STRING, payload_id=BIGINT),
        ["location_id", "run_date"],
        by_month("run_date"),
    )
    pooled_model = _TableDescriptor(
        "training/pooled_model", columns(slopes=ArrayType(DOUBLE), intercept=DOUBLE)
    )

    check_results = _declare_run_table(
        "quality/check_results",
        table_name=STRING,
        check_name=STRING,
        row_count=BIGINT,
        failures=BIGINT,
        passed=BOOLEAN,
    )
    raw_gate_results = _declare_run_table(
        "quality/raw_gate",
        suite=STRING,
        check_name=STRING,
        row_count=BIGINT,
        failures=BIGINT,
        passed=BOOLEAN,
        suite_passed=BOOLEAN,
        severity=STRING,
        error=STRING,
        table_path=STRING,
    )
    label_gate_results = _declare_run_table(
        "quality/label_gate",
        total_rows=BIGINT,
        labelled_rows=BIGINT,
        null_labels=BIGINT,
        invalid_labels=BIGINT,
        null_rate=DOUBLE,
        passed=BOOLEAN,
        severity=STRING,
    )
    model_gate_results = _declare_run_table(
        "quality/model_gate", mae=DOUBLE, status=STRING, passed=BOOLEAN, severity=STRING
    )
    load_verdicts = _TableDescriptor(
        "quality/load_verdicts",
        columns(
            location_id=BIGINT,
            load_id=STRING,
            row_count=BIGINT,
            null_times=BIGINT,
            null_temperatures=BIGINT,
            out_of_range=BIGINT,
            passed=BOOLEAN,
            flipped=BOOLEAN,
        ),
        LOAD_KEY,
        by_load_week(),
    )
    fetch_results = _TableDescriptor(
        "quality/fetch_results",
        columns(payload_id=BIGINT, hour_utc=TIME, error=STRING),
        ["payload_id", "hour_utc"],
        by_week("hour_utc"),
    )
    fetch_health = _TableDescriptor(
        "quality/fetch_health",
        columns(
            hour_utc=TIME,
            requests=BIGINT,
            timeouts=BIGINT,
            http_errors=BIGINT,
            bad_bodies=BIGINT,
            failure_rate=DOUBLE,
        ),
        ["hour_utc"],
        by_year("hour_utc"),
    )

    def label_classifier_path(self, run_id: str) -> str:
        return f"{self.root}/training/label_classifiers/{run_id}"

    def summary(
        self,
        table: Table,
        name: str,
        summarize: Callable[[DataFrame], DataFrame],
        period: str = "week",
    ) -> SummaryTable:
        """Return a summary table for a time-partitioned table. `name` must change whenever `summarize` does."""
        return SummaryTable(
            table, f"{self.root}/summaries/{table.name}_{name}", summarize, period
        )

    def whole_raw(self) -> Table:
        """Return the raw table, or raise if a rewrite is unfinished. Readers must not repair it: it may still be running."""
        if self._is_rewriting_raw():
            raise IncompleteRewriteError(
                f"A rewrite of {self.raw.path} is unfinished; load, purge or compact repairs it"
            )
        return self.raw

    def recover_raw(self) -> None:
        """Restore missing raw rows from an interrupted rewrite's copy. Only the table's single writer may call this."""
        if self._is_rewriting_raw():
            log.warning("Recovering %s from an unfinished rewrite", self.raw.path)
            self.raw.append_missing(self.raw_rewrite.read())
            self.raw_rewrite.truncate()

    def _is_rewriting_raw(self) -> bool:
        return self.raw_rewrite.exists() and not self.raw_rewrite.read().isEmpty()

    def create_views(self) -> None:
        """Register every table as a temporary view named after its directory."""
        self.whole_raw()
        for attr in vars(Warehouse).values():
            if isinstance(attr, _TableDescriptor):
                getattr(self, attr.name).read().createOrReplaceTempView(
                    attr.folder.rpartition("/")[2]
                )
