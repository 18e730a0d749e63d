"""Job run context and its audit records."""

from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.functions.times import as_utc, timestamp_literal
from meteoseries.sources.tables import Table


@dataclass(frozen=True)
class Run:
    """A single job run. Jobs use `as_of` as the logical current time and never read the system clock."""

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    id: str = field(default_factory=lambda: uuid4().hex)

    def __post_init__(self):
        object.__setattr__(self, "as_of", as_utc(self.as_of))

    def record(self, table: Table, df: DataFrame) -> None:
        """Append `df` to `table`, tagged with this run's ID and `as_of` timestamp."""
        table.append(
            df.withColumns(
                {"job_id": F.lit(self.id), "as_of": timestamp_literal(self.as_of)}
            ),
            rebalance=False,
        )

    def report(
        self,
        report_table: Table,
        job_name: str,
        target_table: Table,
        metrics_df: DataFrame,
    ) -> None:
        """Record a job's per-location metrics for `target_table`. Metrics missing from `metrics_df` are null."""
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in report_table.schema
        }
        defaults = null_columns | {
            "job": F.lit(job_name),
            "table_name": F.lit(target_table.name),
        }
        self.record(
            report_table,
            metrics_df.withColumns(
                {name: defaults[name] for name in defaults.keys() - metrics_df.columns}
            ),
        )

    def recorded(self, table: Table) -> DataFrame:
        """Return all rows this run has recorded in `table`."""
        as_of_df = table.read_between(
            "as_of", self.as_of, self.as_of + timedelta(microseconds=1)
        )
        return as_of_df.filter(F.col("job_id") == self.id).drop("job_id", "as_of")
