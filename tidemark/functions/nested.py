"""Nested types: merging two versions of a document's type, and fitting values to the result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def merge_types(first: T.DataType, second: T.DataType) -> T.DataType:
    """``first`` plus the fields, at any depth, that only ``second`` has."""
    if isinstance(first, T.StructType) and isinstance(second, T.StructType):
        other = {f.name: f.dataType for f in second.fields}
        fields = [T.StructField(f.name, merge_types(f.dataType, other.pop(f.name, f.dataType))) for f in first.fields]
        return T.StructType(fields + [T.StructField(name, kind) for name, kind in other.items()])
    if isinstance(first, T.ArrayType) and isinstance(second, T.ArrayType):
        return T.ArrayType(merge_types(first.elementType, second.elementType))
    return first


def fit(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """``value`` of type ``have`` as type ``want``, matching fields by name; fields it lacks are NULL."""
    if have.simpleString() == want.simpleString():
        return value
    if isinstance(have, T.StructType) and isinstance(want, T.StructType):
        kinds = {f.name: f.dataType for f in have.fields}
        fields = [(fit(value.getField(f.name), kinds[f.name], f.dataType) if f.name in kinds else F.lit(None).cast(f.dataType))
                  .alias(f.name) for f in want.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(have, T.ArrayType) and isinstance(want, T.ArrayType):
        return F.transform(value, lambda x: fit(x, have.elementType, want.elementType))
    return value.cast(want)
