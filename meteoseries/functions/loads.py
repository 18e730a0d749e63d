"""Sort keys for loads and for versions of an hourly record."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_number() -> Column:
    """Cast `load_id` to a number, which is larger for later loads. As strings, '9' would sort after '10'."""
    return F.col("load_id").cast("double")


def version_sort_key() -> Column:
    """Return a key that sorts raw rows from oldest to newest: by load, then by `row_id` in byte order."""
    return F.struct(load_number().alias("load_number"), "row_id")
