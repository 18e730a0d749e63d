"""Helpers for array expressions that scale to very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_POWERS_OF_TWO = f"array({', '.join(str(1 << power) for power in range(31))})"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling. Appending one element at a time would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    return bind_once(
        values,
        lambda initial: F.aggregate(_power_of_two_strides(initial), initial, scan_step),
    )


def lower_bound(sorted_values: Column, is_below: Callable[[Column], Column]) -> Column:
    """Count the leading elements that satisfy `is_below`, using binary search."""

    def advance(offset: Column, stride: Column) -> Column:
        return F.when(
            is_below(F.get(sorted_values, offset + stride - 1)), offset + stride
        ).otherwise(offset)

    return F.aggregate(
        F.reverse(_power_of_two_strides(sorted_values)), F.lit(0), advance
    )


def _power_of_two_strides(values: Column) -> Column:
    return F.slice(F.expr(_POWERS_OF_TWO), 1, F.length(F.bin(F.size(values))))
