"""Row cleaning applied before results are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes NULL in every double or float column; other columns are untouched."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)
