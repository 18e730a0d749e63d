"""Document column expressions shared by all operators, and the anti join used by filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_column(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def id_column(column: str = "doc_id") -> Column:
    return F.col(column).cast("long").alias(column)


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(text_column()).alias("text_hash")


def without(docs: DataFrame, excluded: DataFrame, *keys: Column) -> DataFrame:
    """Anti-join `docs` against `excluded` on the named `keys`, using null-safe equality."""
    keyed = docs.select(F.struct("*").alias("document"), *keys)
    join_conditions = [
        F.col(f"doc.{name}").eqNullSafe(F.col(f"unwanted.{name}"))
        for name in keyed.columns[1:]
    ]
    return (
        keyed.alias("doc")
        .join(excluded.alias("unwanted"), join_conditions, "left_anti")
        .select("document.*")
    )
