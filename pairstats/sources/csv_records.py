"""A validating reader for CSV lines.

Spark's own CSV reader repairs stray quotes and pads short records. An export that feeds an upsert
must not be repaired silently, so this reader accepts strict RFC 4180 records only and reports a
rejection reason for the others.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from pairstats.functions.evaluation import evaluate_once
from pairstats.functions.numbers import parse_integer

# Matches a fully quoted field with inner quotes doubled, or a field without commas or quotes.
# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def read_csv_records(lines: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Parse the ``line`` column into the string and integer fields of ``schema``, in schema order.

    Empty lines and headers are skipped. Nothing is trimmed, backslashes are literal, and an empty
    field is null even if quoted. All remaining rows keep their columns and gain a ``status``: the
    first that applies of ``bad_shape``, ``bad_number``, ``no_key`` and ``ok``. The typed columns
    are null unless the status is ``ok``.
    """
    line = col("line")
    is_well_formed = line.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN},){{{len(schema) - 1}}}{_CSV_FIELD_PATTERN}\z"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    fields = evaluate_once(when(is_well_formed, transform(raw_fields, _unquote)))
    split_df = lines.filter(~line.isin("", ",".join(schema.names))).select(
        "*", fields.alias("_fields")
    )

    raw_values = {
        name: expr(f"_fields[{index}]") for index, name in enumerate(schema.names)
    }
    parsed_values = {
        field.name: _cast_field(raw_values[field.name], field) for field in schema
    }
    parse_failures = [
        raw_values[field.name].isNotNull() & parsed_values[field.name].isNull()
        for field in schema
        if isinstance(field.dataType, IntegralType)
    ]
    status = (
        when(col("_fields").isNull(), "bad_shape")
        .when(reduce(or_, parse_failures, lit(False)), "bad_number")
        .when(raw_values[key].isNull(), "no_key")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    typed_columns = [
        when(is_valid, value).alias(name) for name, value in parsed_values.items()
    ]
    return split_df.withColumn("status", status).select(
        *lines.columns, "status", *typed_columns
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return parse_integer(raw_value, field.dataType)
    if isinstance(field.dataType, StringType):
        return raw_value
    raise TypeError(
        f"Field {field.name} is {field.dataType.simpleString()}, not text or integer"
    )
