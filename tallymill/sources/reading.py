"""Readers for the raw tables. Table ``t`` is the Parquet file or folder ``<source_dir>/t.parquet``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
)

from tallymill.sources.footers import (
    SchemaMismatchError,
    list_data_files,
    require_columns_once,
    require_file_columns_once,
)
from tallymill.sources.location import Location
from tallymill.sources.schemas import declared_schema

_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())


def table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, after validating that every file has all the columns.

    Incompatible types only fail at scan time.
    """
    path = _validated_table_path(spark, source_dir, table)
    return spark.read.schema(declared_schema(table)).parquet(path)


def read_validated_source(
    spark: SparkSession, source_dir: str, table: str, any_type: Collection[str] = ()
) -> DataFrame:
    """Read a raw table after validating the columns and types in every Parquet footer.

    Narrower numeric types are upcast and undeclared columns are dropped. Columns in ``any_type``
    skip type validation and are cast to their declared type.
    """
    df = spark.read.option("mergeSchema", "true").parquet(
        _validated_table_path(spark, source_dir, table)
    )
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    expected_schema = DataType.fromDDL(declared_schema(table))
    mismatches = [
        f"column {field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if field.name not in any_type
        and not _can_upcast(actual_types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return df.select(
        [
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in expected_schema
        ]
    )


def source_signature(spark: SparkSession, source_dir: str, table: str) -> str:
    """Return a fingerprint that changes when a file of the raw table is added, removed or replaced."""
    files = list_data_files(spark, table_path(source_dir, table))
    return str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0])


def _validated_table_path(spark: SparkSession, source_dir: str, table: str) -> str:
    path = table_path(source_dir, table)
    if (location := Location(spark, path)).is_file():
        require_file_columns_once(spark, table, location)
    else:
        require_columns_once(spark, table, path)
    return path


def _can_upcast(source: DataType, target: DataType) -> bool:
    """Return whether the source type can be losslessly upcast to the target type."""
    if source in _INTEGERS_BY_WIDTH and target in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(source) <= _INTEGERS_BY_WIDTH.index(target)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    return source == target
