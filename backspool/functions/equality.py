"""Row comparison and size estimation for columns of any data type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Normalize a value for use as a grouping or join key: maps to sorted entries, variants to JSON."""
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def comparable_row(df: DataFrame) -> Column:
    """Build a struct of all columns for null-safe row comparison."""
    return F.struct(
        *(
            to_comparable(df[i], field.dataType).alias(f"field_{i}")
            for i, field in enumerate(df.schema)
        )
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as 8 bytes per column plus the byte length of string, binary and nested values."""
    sizes = [F.lit(8 * len(df.columns)).cast("long")]
    for field in df.schema:
        if isinstance(
            field.dataType,
            (StringType, BinaryType, ArrayType, MapType, StructType, VariantType),
        ):
            sizes.append(
                F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
            )
    return sum(sizes[1:], sizes[0])
