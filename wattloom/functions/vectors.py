"""Arithmetic on arrays of doubles."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    from_json,
    lit,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of ``values``."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of ``values``, or null for an empty array."""
    return try_divide(total(values), size(values))


def array_stats(values: Column) -> Column:
    """Return a struct of ``values``, their ``mean`` and their sample ``stddev`` (null for a single value)."""

    def build_stats(mean: Column) -> Column:
        sum_of_squares = aggregate(
            values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        stddev = sqrt(try_divide(sum_of_squares, size(values) - 1))
        return struct(
            values.alias("values"), mean.alias("mean"), stddev.alias("stddev")
        )

    return let(array_mean(values), build_stats)


def difference(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left`` element-wise."""
    return zip_with(left, right, lambda a, b: a - b)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors."""
    return total(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return total(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def mean_vector(vector: Column, length: int) -> Column:
    """Return an aggregate expression for the element-wise mean of a group's vectors."""
    return array(*[avg(vector[index]) for index in range(length)])


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists or dicts, such as fitted model parameters, to a single literal of ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)
