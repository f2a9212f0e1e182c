"""Flat table schemas written as ``name type, ...`` text.

Only the column types the warehouse uses are accepted; this keeps schema
declarations readable without needing a running session to build them.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(), "double": DoubleType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(\w+(?:\(\d+,\d+\))?)\s*(?:,|$)")


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[name]


def schema_of(ddl: str) -> StructType:
    fields = [StructField(n, _type(t), True) for n, t in _FIELD.findall(ddl)]
    return StructType(fields)
