"""Validate that every file of a table has the declared columns. Spark silently reads missing columns as null."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallymill.sources.location import Location
from tallymill.sources.schemas import SOURCE_COLUMNS, declared_schema
from tallymill.sources.scratch import materialize

# Up to this many files, reading footers sequentially is faster than starting Python workers on the executors.
FEW_FILES = 4

# Maximum number of files per scan when validating files that only Spark can open.
FILES_PER_SCAN = 10_000

# Sentinel values by type. They are unlikely in real data, so a Parquet scan can skip files using statistics alone.
_RULED_OUT_MARKERS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "decimal(9,2)": "-9999999.99BD",
    "date": "DATE'9999-12-30'",
    "string": "'\U0010ffff'",
}

# Sentinel values for types that cannot be pruned by statistics, so their column data must be read.
_READ_MARKERS = {
    "timestamp_ntz": "TIMESTAMP_NTZ'9999-12-30 00:00:00'",
    "boolean": "true",
}

# Cache of validated single-file tables: (table, URI) -> (size, modification time).
_checked_files: dict[tuple[str, str], tuple[int, int]] = {}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the data files under a path without reading their contents."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return listing_df.select("path", "length", "modificationTime")


def require_columns_once(spark: SparkSession, table: str, folder: str) -> None:
    """Run ``require_columns`` on the files in a folder that this application has not yet validated.

    Above ``FEW_FILES`` files, validated paths, sizes and modification times are cached in a global temp view.
    """
    files = list_data_files(spark, folder)
    view_name = (
        "tallymill_checked_" + hashlib.sha256(f"{table}:{folder}".encode()).hexdigest()
    )
    qualified_view_name = (
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    if spark.catalog.tableExists(qualified_view_name):
        unchecked_files = files.join(
            spark.table(qualified_view_name), files.columns, "left_anti"
        )
        if unchecked_files.isEmpty():
            return
        require_columns(table, unchecked_files)
    else:
        require_columns(table, files)
    if len(files.take(FEW_FILES + 1)) > FEW_FILES:
        materialize(files.hint("rebalance")).createOrReplaceGlobalTempView(view_name)


def require_file_columns_once(spark: SparkSession, table: str, file: Location) -> None:
    """Run ``require_file_columns`` on a single-file table, unless it is unchanged since it last passed."""
    uri, version = file.uri(), file.version()
    if _checked_files.get((table, uri)) != version:
        require_file_columns(spark, table, uri)
        _checked_files[table, uri] = version


def require_columns(table: str, files: DataFrame) -> None:
    """Raise if a file from ``list_data_files`` lacks a column. Large listings are checked on the executors."""
    spark = files.sparkSession
    paths_df = files.select("path")
    sample = paths_df.take(FEW_FILES + 1)
    pending = (
        iter(sample)
        if len(sample) <= FEW_FILES
        else _find_unverified_files(table, paths_df).toLocalIterator()
    )
    while batch := [row.path for row in islice(pending, FILES_PER_SCAN)]:
        for file in (
            batch
            if len(batch) <= FEW_FILES
            else _find_files_with_default_markers(spark, table, batch)
        ):
            require_file_columns(spark, table, file)


def require_file_columns(spark: SparkSession, table: str, file: str) -> None:
    """Raise if a declared column is in neither the file schema nor a ``name=value`` partition directory."""
    file_columns = {
        column.lower() for column in spark.read.parquet(_escape_glob(file)).columns
    }
    missing = sorted(
        name
        for name in SOURCE_COLUMNS[table].keys() - file_columns
        if f"/{name}=" not in file.lower()
    )
    if missing:
        errors = "; ".join(f"column {name} is missing" for name in missing)
        raise SchemaMismatchError(f"{table}: {errors} in {file}")


def _find_unverified_files(table: str, paths_df: DataFrame) -> DataFrame:
    """Return files that lack a column or that Arrow cannot read, including all on storage only Spark can access."""
    required_columns = set(SOURCE_COLUMNS[table])

    def filter_unverified(batches: Iterable) -> Iterator:
        from urllib.parse import quote

        from pyarrow import ArrowException, fs, parquet

        def is_unverified(file: str) -> bool:
            try:
                filesystem, path = fs.FileSystem.from_uri(
                    quote(file, safe="/:@").replace("s3a://", "s3://", 1)
                )
                file_columns = {
                    name.lower()
                    for name in parquet.read_schema(path, filesystem=filesystem).names
                }
            except (ArrowException, OSError):
                return True
            return any(
                f"/{name}=" not in file.lower()
                for name in required_columns - file_columns
            )

        for batch in batches:
            yield batch.filter(
                [is_unverified(file) for file in batch["path"].to_pylist()]
            )

    # The shuffle lets all tasks run in parallel, even though the small result is fetched one partition at a time.
    return paths_df.mapInArrow(filter_unverified, paths_df.schema).hint("rebalance")


def _find_files_with_default_markers(
    spark: SparkSession, table: str, files: Sequence[str]
) -> Iterator[str]:
    """Yield files that may be missing a column, using Spark's Parquet reader on the executors.

    Each column gets a sentinel as its default value, which Spark fills in for files without the column. When
    statistics rule out the sentinels, only the footer is read. Empty files are never flagged.
    """
    dtypes = SOURCE_COLUMNS[table]
    sentinels = _RULED_OUT_MARKERS | _READ_MARKERS
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[dtypes[field.name]]},
        )
        for field in StructType.fromDDL(declared_schema(table))
        if any(f"/{field.name}=" not in file.lower() for file in files)
    ]
    reader = spark.read.schema(StructType(fields)).option("recursiveFileLookup", "true")
    df = reader.parquet(*map(_escape_glob, files)).withColumn(
        "_file", F.col("_metadata.file_path")
    )
    for group in (_RULED_OUT_MARKERS, _READ_MARKERS):
        predicates = [
            F.col(f.name).eqNullSafe(F.expr(group[dtypes[f.name]]))
            for f in fields
            if dtypes[f.name] in group
        ]
        if predicates:
            candidates_df = (
                df.filter(reduce(or_, predicates))
                if group is _RULED_OUT_MARKERS
                else df
            )
            per_file_df = candidates_df.groupBy("_file").agg(
                reduce(or_, map(F.bool_and, predicates)).alias("is_marked")
            )
            yield from (
                unquote(row["_file"])
                for row in per_file_df.filter("is_marked").collect()
            )


def _escape_glob(file: str) -> str:
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in file)
