"""Conforming loosely typed feed records to a fixed table schema.

Every record is parsed once against an all-text version of the target
schema: keys match column names exactly (case matters), unknown keys are
dropped and absent keys or JSON nulls give NULL.  Each column is then typed
strictly; a record whose non-NULL text fails its column's type is rejected,
with the names of the failing columns kept for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.functions.dates import feed_date
from crashcast.functions.numbers import strict_double, strict_long

RAW = "_raw"
FAILED = "failed_columns"


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """Strict conversion of feed text to ``data_type``; NULL when the text does not fit."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DateType):
        return feed_date(text)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return strict_long(text).cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return strict_double(text).cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    raise TypeError(f"unsupported target type {data_type.simpleString()}")


def conform_records(records: DataFrame, schema: T.StructType, record_col: str = "record") -> DataFrame:
    """Adds the typed target columns and ``failed_columns`` to each record row."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    # Behind a generator the parsed record is computed once; filters on typed columns cannot repeat it.
    parsed = records.withColumn(RAW, F.explode(F.array(F.from_json(F.col(record_col), text_schema))))
    keep = [c for c in records.columns if c not in schema.names]
    raw = {f.name: F.col(RAW).getField(f.name) for f in schema.fields}
    typed = [typed_value(raw[f.name], f.dataType).alias(f.name) for f in schema.fields]
    failing = F.array(
        *[
            F.when(raw[f.name].isNotNull() & typed_value(raw[f.name], f.dataType).isNull(), F.lit(f.name))
            for f in schema.fields
        ]
    )
    return parsed.select(*keep, *typed, F.array_compact(failing).alias(FAILED))


def accepted(conformed: DataFrame, schema: T.StructType) -> DataFrame:
    """Records the schema accepts, with exactly the target columns in order."""
    return conformed.where(F.size(FAILED) == 0).select(*schema.names)


def rejected(conformed: DataFrame) -> DataFrame:
    """Records the schema refuses, with their origin and failing column names."""
    return conformed.where(F.size(FAILED) > 0).select(
        "dataset", "request_day", "page", "fetched_at", "record_no", "record", FAILED
    )
