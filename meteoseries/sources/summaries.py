"""Aggregates of large tables, persisted between runs so that a job reads only the periods that changed.

Each saved row has a `stamp` column, a fingerprint of its period's partition file listings. Any write changes
the fingerprint, so writers don't need to invalidate summaries. Missing summaries are recomputed.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteoseries.functions.times import to_epoch_day
from meteoseries.schemas import STRING, columns
from meteoseries.session import collect_aggregates
from meteoseries.sources import files
from meteoseries.sources.partitioning import Day, by_period, period_start
from meteoseries.sources.tables import Table


@dataclass(frozen=True)
class SummaryTable:
    """An incrementally refreshed summary of `table` per `period` (week or month), stored at `path`.

    `summarize` receives a DataFrame with a column named after the period, which it must group by and keep.
    """

    table: Table
    path: str
    summarize: Callable[[DataFrame], DataFrame]
    period: str

    def read(self, save: bool = True) -> DataFrame:
        """Return the up-to-date summary. If `save` is false, stale periods are recomputed lazily and not saved."""
        partitions_by_period = defaultdict(dict)
        for day, fingerprint in self.table.stamps().items():
            partitions_by_period[period_start(self.period, day)][day] = fingerprint
        fingerprints = {
            start: files.digest(sorted(partitions.values()))
            for start, partitions in partitions_by_period.items()
        }
        saved_fingerprints = self._saved_stamps()
        stale_periods = {
            start: fingerprint
            for start, fingerprint in fingerprints.items()
            if fingerprint not in saved_fingerprints
        }
        recomputed_df = self._computed(
            {day for start in stale_periods for day in partitions_by_period[start]},
            stale_periods,
        )
        store = self._store(recomputed_df.schema)
        if save and stale_periods:
            store.replace_near(recomputed_df, recomputed_df)
        current_df = store.read().filter(
            f"stamp IN ({', '.join(map(repr, fingerprints.values())) or 'NULL'})"
        )
        return current_df if save else current_df.unionByName(recomputed_df)

    def _store(self, schema: StructType = columns(stamp=STRING)) -> Table:
        return Table(
            self.table.spark,
            self.path,
            schema,
            partitioning=by_period(self.period, self.period),
        )

    def _saved_stamps(self) -> set[str]:
        store = self._store()
        return (
            set(collect_aggregates(store.read(), F.collect_set("stamp"))[0])
            if store.exists()
            else set()
        )

    def _computed(
        self, partitions: set[Day], fingerprints: dict[Day, str]
    ) -> DataFrame:
        source_df = self.table.read_periods(partitions, with_folder_as=self.period)
        summary_df = self.summarize(
            source_df.withColumn(self.period, F.trunc(self.period, self.period))
        )
        fingerprint_map = F.str_to_map(
            F.lit(
                ",".join(
                    f"{start}:{fingerprint}"
                    for start, fingerprint in fingerprints.items()
                )
            )
        )
        start = F.coalesce(to_epoch_day(self.period).cast("string"), F.lit(str(None)))
        return summary_df.withColumn("stamp", F.try_element_at(fingerprint_map, start))
