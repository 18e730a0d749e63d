"""Schema comparison and validation for table writes."""

from typing import NamedTuple

from pyspark.sql.types import StructType


class ColumnComparison(NamedTuple):
    """Comparison result for a column in either schema. `status` is `ok`, `missing`, `extra` or `wrong_type`."""

    name: str
    expected_type: str | None
    actual_type: str | None
    status: str


class SchemaMismatchError(ValueError):
    """Raised before any data is written when the input schema doesn't match the target's."""

    def __init__(self, target: str, differences: list[ColumnComparison]):
        details = "; ".join(
            f"{name} is {status} (expected {expected}, got {actual})"
            for name, expected, actual, status in differences
        )
        super().__init__(f"Rows don't fit {target}: {details}")
        self.differences = differences


def compare_schemas(expected: StructType, actual: StructType) -> list[ColumnComparison]:
    """Compare two schemas by column name, ignoring column order and nullability."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}

    def get_status(name: str) -> str:
        if name not in actual_types:
            return "missing"
        if name not in expected_types:
            return "extra"
        return "ok" if expected_types[name] == actual_types[name] else "wrong_type"

    return [
        ColumnComparison(
            name, expected_types.get(name), actual_types.get(name), get_status(name)
        )
        for name in expected_types | actual_types
    ]


def validate_schema(target: str, expected: StructType, actual: StructType) -> None:
    """Raise `SchemaMismatchError` unless column names and types match. Types are never coerced."""
    differences = [
        comparison
        for comparison in compare_schemas(expected, actual)
        if comparison.status != "ok"
    ]
    if differences:
        raise SchemaMismatchError(target, differences)
