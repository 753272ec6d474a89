"""Broadcast join helpers for tables that are usually, but not always, small."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tapeline.sources.storage import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
_FIELD_BYTES = 16


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's size, estimated by scanning it, is at most ``max_bytes``.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    size_bytes = df.agg(F.sum(_width(struct("*"), df.schema))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


def _width(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes."""
    base_size = lit(_FIELD_BYTES).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return base_size + coalesce(octet_length(value), lit(0))
        case StructType():
            return sum(_width(value[field.name], field.dataType) for field in data_type)
        case ArrayType():
            total = aggregate(
                value,
                base_size,
                lambda acc, item: acc + _width(item, data_type.elementType),
            )
            return coalesce(total, base_size)
        case MapType():
            typed_arrays = (map_keys(value), data_type.keyType), (
                map_values(value),
                data_type.valueType,
            )
            return sum(
                _width(items, ArrayType(item_type)) for items, item_type in typed_arrays
            )
    return base_size


def build_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a summary for joining back to its source rows, with a broadcast hint if it is small enough."""
    return broadcast_if_small(materialize(df))
