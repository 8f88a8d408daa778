"""Conform database table exports to their declared schemas."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.errors import SchemaMismatch


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match the schema, dropping any extra columns.

    Header matching ignores case and separators, so `Sale Key` and `SaleKey` both match `sale_key`.
    A value that cannot be cast fails the job, because a null would be indistinguishable from
    missing data.
    """

    def normalize_name(name: str) -> str:
        return re.sub(r"[\W_]", "", name).lower()

    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    headers = [normalize_name(name) for name in df.columns]
    columns = []
    for field in schema:
        if (match_count := headers.count(normalize_name(field.name))) != 1:
            raise SchemaMismatch(
                f"the export has {match_count} columns for {field.name}"
            )
        raw_col = F.col(f"_{headers.index(normalize_name(field.name))}")
        cast_col = raw_col.try_cast(field.dataType)
        cast_error = F.raise_error(
            F.concat(F.lit(f"not a valid {field.name}: "), raw_col.cast("string"))
        )
        validated_col = F.when(
            raw_col.isNotNull() & cast_col.isNull(), cast_error
        ).otherwise(cast_col)
        columns.append(validated_col.alias(field.name))
    return positional_df.select(*columns)
