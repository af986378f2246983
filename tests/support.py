"""Helpers for building small test inputs and comparing results."""

import time
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallymill.catalog import get_all_jobs
from tallymill.sources.schemas import SOURCE_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,2)": pa.decimal128(9, 2),
    "array<int>": pa.list_(pa.int32()),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(9,2)": Decimal,
}


def make_arrow_table(
    schema: Mapping[str, str], rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). Dates, timestamps and decimals may be strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [record.get(name) for record in records]
        parse = _TEXT_PARSERS.get(dtype, str)
        return pa.array(
            [parse(value) if isinstance(value, str) else value for value in values],
            _ARROW_TYPES[dtype],
        )

    return pa.table({name: build_column(name, dtype) for name, dtype in schema.items()})


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], **schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items()),
    )


def write_sources(source_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write each source table as a single Parquet file and return the source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(SOURCE_COLUMNS[table], rows),
            source_dir / f"{table}.parquet",
        )
    return str(source_dir)


def append_source_file(
    source_dir: Path, table: str, rows: Iterable[Sequence | Mapping]
) -> Path:
    """Append a part file to a source table stored as a directory and return the file's path."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(make_arrow_table(SOURCE_COLUMNS[table], rows), part_file)
    return part_file


def read_rows(source_dir: Path, table: str) -> list[dict]:
    return pq.read_table(source_dir / f"{table}.parquet").to_pylist()


def make_lookup(entry_id: int, kind: str, title: str, **columns) -> dict:
    return {
        "id": entry_id,
        "kind": kind,
        "title": title,
        "code": str(entry_id),
    } | columns


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with dates, timestamps and decimals as strings."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [
        tuple(
            str(value) if isinstance(value, (date, Decimal)) else value for value in row
        )
        for row in sorted_rows
    ]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's Spark stage metrics, populated on exit: rows ``read`` from files, ``shuffled`` and ``written``."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    status_store = context.statusStore()
    get_job_info = spark.sparkContext.statusTracker().getJobInfo
    deadline = time.monotonic() + 60
    # A stage that AQE no longer needs keeps running after its query returns; its metrics are not final until it ends.
    while any(
        job is None or job.status == "RUNNING" for job in map(get_job_info, job_ids)
    ):
        assert time.monotonic() < deadline, "a job did not end"
        time.sleep(0.02)
    context.listenerBus().waitUntilEmpty()
    jobs = map(get_job_info, job_ids)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Once a session has run many stages, Spark evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                written=stage.outputRecords(),
            )
            metrics.update(
                tasks=stage.numCompleteTasks(), shuffled_bytes=stage.shuffleWriteBytes()
            )
    assert metrics["tasks"] == sum(
        status_store.job(job_id).numCompletedTasks() for job_id in job_ids
    ), "work went uncounted"


def find_jobs_with_sql() -> dict[str, str]:
    """Map each job name to the query of the same name in its sibling ``sql`` module, if there is one."""
    queries = {}
    for name, job in get_all_jobs().items():
        module = job.__module__.removesuffix("jobs") + "sql"
        if find_spec(module) and hasattr(import_module(module), job.__name__.upper()):
            queries[name] = getattr(import_module(module), job.__name__.upper())
    return queries


def run_sql(source_dir: Path | str, query: str) -> pa.Table:
    # With multiple threads, DuckDB 2.0 intermittently fails an internal assertion on joins of tiny tables.
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, source_dir: Path | str, query: str) -> int:
    """Assert that column names, types and rows (including duplicates) match the SQL result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(source_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra_rows = list((actual_rows - expected_rows).items())
    missing_rows = list((expected_rows - actual_rows).items())
    assert (extra_rows[:5], missing_rows[:5]) == ([], [])
    return actual.num_rows


def _to_multiset(table: pa.Table) -> Counter:
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return Counter(
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in rows
    )
