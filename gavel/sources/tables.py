"""Parquet and CSV table I/O. A table called `name` is stored at `<folder>/<name>.parquet`."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, StructType

from gavel.sources.files import is_file
from gavel.sources.schemas import TABLES, TIME

# Numeric widening chains: each type can be read losslessly as any later type in its chain.
_WIDENINGS = (
    ["tinyint", "smallint", "int", "bigint", "decimal(20,0)"],
    ["float", "double"],
)


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def require_columns(
    actual: Collection[str], expected: Iterable[str], source_name: str
) -> None:
    """Raise a `ValueError` listing any expected columns that are missing."""
    missing = [name for name in expected if name not in actual]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")


def require_types(
    actual: StructType, expected: Mapping[str, DataType], source_name: str
) -> None:
    """Raise a `ValueError` listing any columns that cannot be widened to their expected type."""
    mismatches = [
        f"{name} is {actual[name].dataType.simpleString()}, not {expected_type.simpleString()}"
        for name, expected_type in expected.items()
        if not _can_widen(actual[name].dataType, expected_type)
    ]
    if mismatches:
        raise ValueError(f"In {source_name}, {'; '.join(mismatches)}")


def _can_widen(source: DataType, target: DataType) -> bool:
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    from_type = source.simpleString()
    to_type = target.simpleString()
    widenable = (
        to_type in chain[chain.index(from_type) :]
        for chain in _WIDENINGS
        if from_type in chain
    )
    return from_type == to_type or any(widenable)


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a table with the schema inferred from its files, or return `None` if it has no files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Spark fills missing columns with nulls and only detects type mismatches inside a task, so one
    file's footer is validated first. Timezone-aware timestamps are read as UTC.
    """
    path = table_path(folder, name)
    inferred_df = read_with_inferred_schema(spark, path)
    if inferred_df is not None:
        require_columns(inferred_df.columns, TABLES[name].names, path)
        tz_cols = [
            column for column, dtype in inferred_df.dtypes if dtype == "timestamp"
        ]
        fields_to_check = (
            c for c in TABLES[name] if not (c.name in tz_cols and c.dataType == TIME)
        )
        require_types(
            inferred_df.schema,
            {field.name: field.dataType for field in fields_to_check},
            path,
        )
    return spark.read.schema(TABLES[name]).parquet(path)


def read_snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the auction and bid snapshots, with amounts in cents."""
    return read_table(spark, folder, "auctions"), read_table(spark, folder, "bids")


def read_sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the collector's auction and bid tables, with amounts in dollars."""
    return read_table(spark, folder, "source_auctions"), read_table(
        spark, folder, "source_bids"
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **rate_limits
) -> DataFrame:
    """Stream a Parquet file or directory. The `rate_limits` options cap the micro-batch size."""
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    # By default Spark silently skips files more than a week older than the newest one.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limits)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream."""
    path = table_path(folder, name)
    return stream_parquet(spark, path, TABLES[name], maxFilesPerTrigger=files_per_batch)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = (), **layout
) -> DataFrame:
    """Overwrite the table `name` in `folder` and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **layout
    )
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Run `write_table` concurrently so that small tables do not queue behind large ones."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(write_table),
                df,
                folder,
                name,
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def write_csv(
    rows: DataFrame, folder: str, name: str, order_by: Sequence[str]
) -> DataFrame:
    """Overwrite a small report as a single sorted CSV file with a header, and read it back."""
    path = f"{folder}/{name}.csv"
    csv_options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    sorted_df = rows.repartition(1).sortWithinPartitions(*order_by)
    sorted_df.write.mode("overwrite").options(**csv_options).csv(path)
    return rows.sparkSession.read.schema(rows.schema).options(**csv_options).csv(path)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from records and a DDL schema, without needing a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
