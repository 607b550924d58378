"""Flatten scan attributes and serialize them as strings that any storage backend supports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    initcap,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from skyframe.functions import times
from skyframe.functions.numbers import finite_or_null
from skyframe.operators.relational import get_latest_records
from skyframe.presets import EXCLUDED_ATTRIBUTES


def flatten_channel_attributes(products: DataFrame) -> DataFrame:
    """Return one row per product and ``{channel}_{name}`` attribute, plus ``end_time``.

    Duplicate keys keep the last value.
    """

    def make_entry(key: Column, value: Column) -> Column:
        return struct(key.alias("attr_key"), value.alias("attr_value"))

    included = F.filter(
        "channel_attrs", lambda attr: ~attr["name"].isin(*EXCLUDED_ATTRIBUTES)
    )
    prefixed = transform(
        included,
        lambda attr: make_entry(
            concat(attr["variable"], lit("_"), attr["name"]), attr["value"]
        ),
    )
    end_time = make_entry(
        lit("end_time"), times.scan_time("sensing_end").cast("string")
    )
    entries = (
        products.dropDuplicates(["product_id"])
        .select(
            "product_id",
            posexplode(concat(coalesce(prefixed, array()), array(end_time))),
        )
        .select("product_id", "pos", "col.*")
        .filter("attr_key IS NOT NULL")
    )
    return get_latest_records(entries, ["product_id", "attr_key"], ["pos"]).drop("pos")


def as_text(value: Column, data_type: DataType) -> Column:
    """Serialize to a string: booleans as ``True``/``False``, timestamps as ISO 8601, nested types as key-sorted JSON."""
    if isinstance(data_type, BooleanType):
        return initcap(value.cast("string"))
    if isinstance(data_type, TimestampNTZType):
        return times.format_iso(value)
    if isinstance(data_type, TimestampType):
        return times.format_iso(times.from_micros(unix_micros(value)))
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return to_json(_json_safe(value, data_type), {"ignoreNullFields": "false"})
    return value.cast("string")


def _json_safe(value: Column, data_type: DataType) -> Column:
    """Recursively sort keys and replace NaN and infinities with null, since JSON cannot represent them."""
    if isinstance(data_type, StructType):
        fields = (
            _json_safe(value[name], data_type[name].dataType).alias(name)
            for name in sorted(data_type.names)
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _json_safe(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        keys = sort_array(map_keys(value))
        return map_from_arrays(
            keys,
            transform(keys, lambda key: _json_safe(value[key], data_type.valueType)),
        )
    return (
        finite_or_null(value)
        if isinstance(data_type, (FloatType, DoubleType))
        else value
    )


def serialize_attributes(products: DataFrame) -> DataFrame:
    """Return one row per product, with each field of ``attrs`` as a string column."""
    fields = products.schema["attrs"].dataType.fields
    string_cols = (
        as_text(col("attrs")[field.name], field.dataType).alias(field.name)
        for field in fields
    )
    return (
        products.select("product_id", "attrs")
        .dropDuplicates(["product_id"])
        .select("product_id", *string_cols)
    )


def all_attributes(products: DataFrame) -> DataFrame:
    """Return both scan and channel attributes as rows of ``attr_key`` and ``attr_value``."""
    scan_attrs = serialize_attributes(products).unpivot(
        "product_id", None, "attr_key", "attr_value"
    )
    return scan_attrs.filter("attr_key != 'end_time'").unionByName(
        flatten_channel_attributes(products)
    )
