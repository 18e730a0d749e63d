"""Data quality jobs: run the raw quality gate, quarantine invalid rows and reject increments with schema drift."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteoseries import schemas
from meteoseries.operators import gates, suites
from meteoseries.operators.checks import failed_check_names
from meteoseries.operators.slicing import estimate_task_count
from meteoseries.plans.runs import Run
from meteoseries.session import materialize
from meteoseries.sources.columns import SchemaMismatchError, validate_schema
from meteoseries.sources.tables import Table, empty_dataframe
from meteoseries.sources.warehouse import IncompleteRewriteError, Warehouse

log = logging.getLogger(__name__)


def _read_validated_raw(warehouse: Warehouse) -> DataFrame:
    """Read the raw table after checking that it exists and has the expected schema.

    Reading with the declared schema alone would treat a missing table as empty and a missing column as nulls.
    """
    raw_table = warehouse.whole_raw()
    if not raw_table.exists():
        raise FileNotFoundError(f"There is no table at {raw_table.path}")
    stored_schema = StructType(
        [
            field
            for field in raw_table.stored_schema()
            if field.name in schemas.RAW.names
        ]
    )
    validate_schema("the raw table", schemas.RAW, stored_schema)
    return raw_table.read()


def _format_error(exc: Exception) -> str:
    """Return the error message on a single line, without the JVM stack trace."""
    message = str(getattr(exc, "java_exception", exc)).partition("\n\tat ")[0]
    return " ".join(message.split()) or repr(exc)


def run_raw_gate(warehouse: Warehouse, locations: DataFrame | None = None) -> DataFrame:
    """Run `gates.raw_gate` on the raw table. If it is unreadable, all checks fail with null counts and an `error`."""
    try:
        results_df = materialize(
            gates.raw_gate(_read_validated_raw(warehouse), locations)
        )
        return results_df.withColumn("error", F.lit(None).cast("string"))
    except (
        FileNotFoundError,
        SchemaMismatchError,
        IncompleteRewriteError,
        PySparkException,
        Py4JJavaError,
    ) as exc:
        cause = _format_error(exc)
    log.error("The raw table at %s can't be read: %s", warehouse.raw.path, cause)
    null_col = F.lit(None).cast("bigint")
    false_col = F.lit(False)
    return gates.raw_gate(
        empty_dataframe(warehouse.spark, schemas.RAW), locations
    ).withColumns(
        {
            "row_count": null_col,
            "failures": null_col,
            "passed": false_col,
            "suite_passed": false_col,
            "error": F.lit(cause),
        }
    )


def run_and_save_raw_gate(warehouse: Warehouse, run: Run) -> DataFrame:
    """Append the `run_raw_gate` results and the table path to `raw_gate_results`, and return the saved rows."""
    run.record(
        warehouse.raw_gate_results,
        run_raw_gate(warehouse).withColumn("table_path", F.lit(warehouse.raw.path)),
    )
    return run.recorded(warehouse.raw_gate_results)


def grade_freshness(warehouse: Warehouse, run: Run) -> DataFrame:
    """Run `gates.freshness` on the raw and staged tables for every location in raw. This check is non-blocking."""
    raw_freshness = materialize(
        gates.freshness(warehouse.whole_raw().read(), run.as_of, ["raw"])
    )
    return raw_freshness.unionByName(
        gates.freshness(
            warehouse.staged.read(), run.as_of, ["staged"], locations=raw_freshness
        )
    )


def quarantine_bad_rows(warehouse: Warehouse) -> None:
    """Split the deduplicated raw rows into `clean_rows` and `quarantined_rows`, which also lists the failed checks."""
    raw_df = warehouse.whole_raw().read().select(*schemas.RAW.names)
    checked_df = raw_df.withColumn("reasons", failed_check_names(suites.HOURLY_TESTS))
    is_clean = F.col("reasons") == ""
    num_partitions = estimate_task_count(raw_df)

    def deduplicate(df: DataFrame) -> DataFrame:
        # Repartition first: nearly all rows are unique, so partial aggregation would hold each scan task's whole input.
        return df.repartition(
            num_partitions, "row_id", "load_id", *schemas.HOUR_KEY
        ).distinct()

    warehouse.clean_rows.replace(
        deduplicate(checked_df.filter(is_clean).drop("reasons"))
    )
    warehouse.quarantined_rows.replace(deduplicate(checked_df.filter(~is_clean)))


def upsert_compatible_increments(
    table: Table, increments: Mapping[str, DataFrame]
) -> DataFrame:
    """Upsert the named increments in order, skipping any whose schema doesn't match the table's.

    Returns one row per attempt, with the mismatched columns and the table's resulting row count.
    """
    attempts = []
    for name, increment_df in increments.items():
        try:
            table.upsert(increment_df)
            mismatches = []
        except SchemaMismatchError as exc:
            log.warning("Increment %s refused: %s", name, exc)
            mismatches = sorted(exc.differences)
        mismatched_columns = (
            ",".join(column.name for column in mismatches if column.status == status)
            for status in ("extra", "missing", "wrong_type")
        )
        attempts.append(
            (name, not mismatches, *mismatched_columns, table.read().count())
        )
    return table.spark.createDataFrame(
        attempts,
        "attempt string, accepted boolean, new_columns string, lost_columns string, retyped_columns string,"
        " rows_after bigint",
    )
