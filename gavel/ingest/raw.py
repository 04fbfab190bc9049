"""Ingestion of external snapshots, which use their own column names and unsigned money columns.

In these snapshots a negative amount wraps around to 2^63 or more. That overflows a signed 64-bit
column, so the row is flagged for quarantine instead of being read as a huge price.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from gavel.sources.tables import require_columns, require_types

# Spark reads unsigned 64-bit columns as this type.
UNSIGNED = DecimalType(20, 0)
MONEY_COLUMNS = ("bin_price", "no_jumper_limit", "price")


def cast_and_validate(
    raw_df: DataFrame,
    schema: StructType,
    column_mapping: Mapping[str, str],
    dataset_name: str,
) -> DataFrame:
    """Rename and cast columns to match `schema`, adding `bad_column` and `bad_value`.

    `column_mapping` maps schema names to raw names where they differ. Amounts that overflow become
    null; `bad_column` and `bad_value` record the first such column and its raw value. Raises a
    `ValueError` naming the column and `dataset_name` if a column is missing or has the wrong type.
    """
    raw_names = {name: column_mapping.get(name, name) for name in schema.names}
    money_cols = [name for name in schema.names if name in MONEY_COLUMNS]
    require_columns(raw_df.columns, raw_names.values(), dataset_name)
    widest_types = {
        raw_names[field.name]: UNSIGNED if field.name in money_cols else field.dataType
        for field in schema
    }
    require_types(raw_df.schema, widest_types, dataset_name)

    raw_cols = {name: raw_df[f"`{raw_name}`"] for name, raw_name in raw_names.items()}
    overflow_checks = (
        F.when(
            raw_cols[name] > 2**63 - 1,
            F.struct(
                F.lit(name).alias("column"),
                raw_cols[name].cast(UNSIGNED).alias("value"),
            ),
        )
        for name in money_cols
    )
    first_overflow = F.coalesce(*overflow_checks)
    return raw_df.select(
        *(
            raw_cols[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        ),
        first_overflow["column"].alias("bad_column"),
        first_overflow["value"].alias("bad_value"),
    )
