"""Change detection between source rows and a target table, so that only changes are written."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoseries.operators.skew import prevent_broadcast

ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"


def _non_key_struct(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in key_cols))


def get_changed_rows(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `source_df` that are missing or different in `target_df`, using null-safe equality.

    The join uses only the key columns, since the upstream step has usually shuffled `source_df` by them already.
    """
    values = _non_key_struct(source_df, key_cols)
    joined_df = source_df.join(
        prevent_broadcast(target_df.select(*key_cols, values.alias("stored"))),
        list(key_cols),
        "left",
    )
    return joined_df.filter(~values.eqNullSafe(F.col("stored"))).drop("stored")


def diff_by_key(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return every key from either side with its source values and the `change` to apply, or null if unchanged."""
    values = _non_key_struct(source_df, key_cols)
    combined_df = source_df.select(*key_cols, values.alias("new")).unionByName(
        target_df.select(*key_cols, values.alias("old")), True
    )
    paired_df = combined_df.groupBy(*key_cols).agg(
        F.first("new", True).alias("new"),
        F.first("old", True).alias("old"),
        F.count("old").alias("copies"),
    )
    new, old = F.col("new"), F.col("old")
    change_type = (
        F.when(new.isNull(), REMOVED)
        .when(old.isNull(), ADDED)
        .when((new != old) | (F.col("copies") > 1), CHANGED)
    )
    return paired_df.select(*key_cols, "new.*", change_type.alias("change"))


def differences(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return diff_by_key(source_df, target_df, key_cols).filter("change IS NOT NULL")


def get_upsert_rows(changes_df: DataFrame) -> DataFrame:
    """Return the rows to insert or update from the output of `differences`."""
    return changes_df.filter(F.col("change") != REMOVED).drop("change")
