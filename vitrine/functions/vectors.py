"""Measurement vectors in dense (null indices) or sparse (omitted positions are zero) format."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_well_formed(indices: Column, values: Column, width: int) -> Column:
    """Check whether a vector has only finite values and a valid shape.

    A dense vector must have ``width`` values. A sparse vector must have one index per value,
    strictly ascending and within ``[0, width)``.
    """
    all_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    has_valid_indices = indices == F.array_intersect(_index_sequence(width), indices)
    is_valid_sparse = (F.size(indices) == F.size(values)) & has_valid_indices
    return all_finite & F.when(indices.isNull(), F.size(values) == width).otherwise(
        is_valid_sparse
    )


def to_dense(indices: Column, values: Column, width: int) -> Column:
    """Convert a well-formed vector to a dense array of length ``width``."""

    def get_value_at(position: Column) -> Column:
        value_index = F.array_position(indices, position).cast("int") - 1
        return F.coalesce(F.get(values, value_index), F.lit(0.0))

    return F.when(indices.isNull(), values).otherwise(
        F.transform(_index_sequence(width), get_value_at)
    )


def _index_sequence(width: int) -> Column:
    return F.sequence(F.lit(0), F.lit(width - 1))
