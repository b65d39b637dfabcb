"""Text to typed values, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType,
                               StringType, StructType)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The empty string becomes NULL; everything else, spaces included, is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def text_to(c, dtype: DataType, strict: bool = True) -> Column:
    """Convert text to ``dtype``; an empty string is NULL.

    Integers are read through a decimal, so lossy scientific notation such as
    ``1.54110E+12`` becomes ``1541100000000``.  With ``strict`` a non-empty
    value that cannot be converted fails the job (independently of the
    session's ANSI setting); otherwise it becomes NULL.
    """
    text = blank_to_null(c)
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (LongType, IntegerType)):
        as_decimal = text.try_cast("decimal(38,18)")
        whole = F.when(as_decimal == F.floor(as_decimal), as_decimal)
        value = whole.try_cast(dtype)
    elif isinstance(dtype, DoubleType):
        value = text.try_cast(dtype)
    else:
        value = text.try_cast(dtype)
    if not strict:
        return value
    bad = text.isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot convert to {dtype.simpleString()}: "),
                                              text))).otherwise(value)


def cast_to_schema(df, schema: StructType, strict: bool = True):
    """Convert the text columns named in ``schema`` to its types, keeping other columns."""
    typed = {f.name: text_to(f.name, f.dataType, strict).alias(f.name) for f in schema.fields}
    return df.select(*[typed.get(c, F.col(c)) for c in df.columns])
