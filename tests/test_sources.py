from types import SimpleNamespace
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.sources import footers, jobs, scratch
from tallymill.sources.location import Location
from tallymill.sources.reading import SchemaMismatchError, read_source
from tallymill.sources.schemas import SOURCE_COLUMNS
from tallymill.sources.store import TableStore
from tests.support import (
    append_source_file,
    make_df,
    measured,
    collect_sorted,
    write_sources,
)

TABLES = ["subscriptions", "registrations"]
REGISTRATIONS = [
    (1, None, None),
    (1, "", None),
    (1, "null", "2020-01-01"),
    (1, "null", "2020-01-01"),
]


@pytest.fixture
def source(tmp_path):
    return write_sources(
        tmp_path / "raw",
        registrations=REGISTRATIONS,
        subscriptions=[(7, 0, "2020-01-01")],
    )


def test_load_is_idempotent_and_preserves_values_and_duplicates(spark, source, output):
    first_result = collect_sorted(jobs.load_tables(spark, source, output, TABLES))
    assert (
        collect_sorted(jobs.load_tables(spark, source, output, TABLES)) == first_result
    )
    assert ("registrations", "cookie_id", 4, 1) in first_result
    assert collect_sorted(read_source(spark, output, "registrations")) == REGISTRATIONS


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (
            {"customer_id": [8], "plan_id": pa.array([1], pa.int32())},
            "start_date is missing",
        ),
        (
            {
                "customer_id": ["8"],
                "plan_id": [1],
                "start_date": pa.array([0], pa.date32()),
            },
            "is string, not bigint",
        ),
        (
            {
                "customer_id": [8],
                "plan_id": [2**40],
                "start_date": pa.array([0], pa.date32()),
            },
            "is bigint, not int",
        ),
    ],
)
def test_schema_mismatch_keeps_previous_version_and_loads_other_tables(
    spark, source, output, tmp_path, columns, message
):
    jobs.load_tables(spark, source, output, TABLES)
    write_sources(tmp_path / "raw", registrations=[])
    pq.write_table(pa.table(columns), f"{source}/subscriptions.parquet")
    with pytest.raises(SchemaMismatchError, match=message):
        jobs.load_tables(spark, source, output, TABLES)
    assert collect_sorted(read_source(spark, output, "subscriptions")) == [
        (7, 0, "2020-01-01")
    ]
    assert read_source(spark, output, "registrations").isEmpty()


def test_missing_column_raises_instead_of_reading_nulls(spark, source):
    pq.write_table(pa.table({"customer_id": [8]}), f"{source}/registrations.parquet")
    with pytest.raises(
        SchemaMismatchError, match="cookie_id is missing; column join_date is missing"
    ):
        read_source(spark, source, "registrations")


@pytest.mark.parametrize(
    ("good_files", "bad_name"),
    [(1, "+first [1]"), (1, "last"), (2 * footers.FEW_FILES, "0003 b%")],
)
def test_load_fails_if_any_file_is_missing_a_column(
    spark, tmp_path, output, good_files, bad_name
):
    for _ in range(good_files):
        valid_file = append_source_file(
            tmp_path / "raw", "subscriptions", [(7, 0, "2020-01-01")]
        )
    source = str(tmp_path / "raw")
    jobs.load_tables(spark, source, output, ["subscriptions"])
    pq.write_table(
        pq.read_table(valid_file).rename_columns({"plan_id": "plan"}),
        valid_file.with_stem(bad_name),
    )
    with pytest.raises(SchemaMismatchError, match="plan_id is missing"):
        jobs.load_tables(spark, source, output, ["subscriptions"])
    with pytest.raises(SchemaMismatchError, match="plan_id is missing"):
        read_source(spark, source, "subscriptions")
    assert (
        collect_sorted(read_source(spark, output, "subscriptions"))
        == [(7, 0, "2020-01-01")] * good_files
    )


def test_read_source_supports_partition_columns(spark, source, output):
    df = read_source(spark, source, "subscriptions")
    TableStore(spark, output).replace("subscriptions", df, partition_by=["plan_id"])
    assert collect_sorted(
        read_source(spark, output, "subscriptions"), *df.columns
    ) == collect_sorted(df)


def test_load_widens_narrow_types_and_drops_extra_columns(spark, source, output):
    int16s = pa.array([3], pa.int16())
    columns = {
        "note": ["x"],
        "start_date": pa.array([0], pa.date32()),
        "plan_id": int16s,
        "customer_id": int16s,
    }
    pq.write_table(pa.table(columns), f"{source}/subscriptions.parquet")
    jobs.load_tables(spark, source, output, ["subscriptions"])
    stored_df = TableStore(spark, output).read("subscriptions")
    assert stored_df.dtypes == [
        ("customer_id", "bigint"),
        ("plan_id", "int"),
        ("start_date", "date"),
    ]


def test_load_rejects_output_path_equal_to_source(spark, source):
    with pytest.raises(ValueError, match="own source folder"):
        jobs.load_tables(spark, source, f"file://{source}/../raw/", TABLES)
    assert collect_sorted(read_source(spark, source, "registrations")) == REGISTRATIONS


def test_store_does_not_overwrite_unmanaged_data(spark, source):
    with pytest.raises(FileExistsError):
        TableStore(spark, source).replace("registrations", spark.range(1))
    assert collect_sorted(read_source(spark, source, "registrations")) == REGISTRATIONS


def test_store_replace_append_and_replace_partitions(spark, output):
    def make_batch(*rows):
        return make_df(spark, rows, part="int", value="string")

    store = TableStore(spark, output)
    assert not store.is_complete("flat")
    store.replace("flat", make_batch((1, "old")))
    assert collect_sorted(store.replace("flat", make_batch((1, "a")))) == [(1, "a")]
    assert collect_sorted(store.append("flat", make_batch((1, "a")))) == [
        (1, "a"),
        (1, "a"),
    ]
    assert store.is_complete("flat")

    store.replace(
        "split",
        make_batch((1, "kept"), (2, "old"), (None, "kept")),
        partition_by=["part"],
    )
    merged_df = store.replace_partitions(
        "split", make_batch((2, "new"), (3, "new")), "part"
    )
    assert collect_sorted(merged_df) == [
        (None, "kept"),
        (1, "kept"),
        (2, "new"),
        (3, "new"),
    ]


def test_failed_write_preserves_data_and_successful_write_can_be_rolled_back(
    spark, output
):
    store = TableStore(spark, output)
    original_df = store.replace("t", spark.range(100))
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "if(id < 8, id, raise_error('stopped by the test')) AS id"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        store.replace("t", failing_df)
    assert (
        spark.read.parquet(f"{output}/t.parquet").count() == original_df.count() == 100
    )
    with pytest.raises(FileNotFoundError):
        store.roll_back("t")
    assert collect_sorted(store.replace("t", original_df.filter("id = 7"))) == [(7,)]
    store.roll_back("t")
    assert store.read("t").count() == 100


@pytest.mark.parametrize(("renames", "expected"), [(0, 1), (1, 2), (2, 2)])
def test_interrupted_swap_leaves_complete_table_version(
    spark, output, monkeypatch, renames, expected
):
    TableStore(spark, output).replace("t", spark.range(1))
    allowed_renames = [Location.rename] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Location, "rename", lambda *args: allowed_renames.pop()(*args))
        TableStore(spark, output).replace("t", spark.range(2))
    assert TableStore(spark, output).read("t").count() == expected
    assert TableStore(spark, output).replace("t", spark.range(3)).count() == 3


def test_large_source_validates_files_once_and_rejects_newly_invalid_file(
    spark, tmp_path, monkeypatch
):
    for _ in range(200):
        valid_file = append_source_file(
            tmp_path, "subscriptions", [(7, 0, "2020-01-01")]
        )
    file_counts = []
    validate = footers.require_columns
    monkeypatch.setattr(
        footers,
        "require_columns",
        lambda *args: file_counts.append(args[1].count()) or validate(*args),
    )
    read_source(spark, str(tmp_path), "subscriptions")
    read_source(spark.newSession(), str(tmp_path), "subscriptions")
    append_source_file(tmp_path, "subscriptions", [])
    read_source(spark, str(tmp_path), "subscriptions")
    pq.write_table(pq.read_table(valid_file).drop_columns("plan_id"), valid_file)
    for _ in range(2):
        with pytest.raises(SchemaMismatchError, match="plan_id is missing"):
            read_source(spark, str(tmp_path), "subscriptions")
    assert file_counts == [200, 1, 1, 1]


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a URI for the test directory on ViewFs, which Hadoop supports but Arrow does not."""
    mount_table = f"mount{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./raw", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/raw"


@pytest.fixture
def opened_by_the_driver(monkeypatch):
    calls, validate = [], footers.require_file_columns
    monkeypatch.setattr(
        footers,
        "require_file_columns",
        lambda *args: calls.append(args[2]) or validate(*args),
    )
    return calls


def test_single_file_is_revalidated_only_after_modification(
    spark, source, opened_by_the_driver
):
    read_source(spark, source, "subscriptions")
    with measured(spark) as metrics:
        read_source(spark, f"file://{source}/", "subscriptions")
    assert (len(opened_by_the_driver), metrics["tasks"]) == (1, 0)
    pq.write_table(pa.table({"customer_id": [8]}), f"{source}/subscriptions.parquet")
    for _ in range(2):
        with pytest.raises(SchemaMismatchError, match="plan_id is missing"):
            read_source(spark, source, "subscriptions")


def test_hadoop_only_files_are_validated_from_parquet_statistics(
    spark, tmp_path, mounted, opened_by_the_driver
):
    for rows in [[(7, 0, "2020-01-01")] * 1_000, [(None, None, None)] * 1_000, []] * 5:
        append_source_file(tmp_path, "subscriptions", rows)
    with measured(spark) as metrics:
        validated_df = read_source(spark, mounted, "subscriptions")
    assert (
        opened_by_the_driver == []
        and metrics["read"] < 1_000
        and validated_df.count() == 10_000
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("customer_nodes", "node_id"),
        ("customer_nodes", "end_date"),
        ("retail_sales", "qty"),
        ("retail_sales", "price"),
        ("retail_sales", "is_member"),
        ("web_events", "visit_id"),
        ("web_events", "event_time"),
    ],
)
def test_hadoop_only_files_are_opened_on_driver_only_if_invalid(
    spark, data_dir, tmp_path, mounted, opened_by_the_driver, table, column
):
    sample = pq.read_table(data_dir / "sf0.001" / f"{table}.parquet")[:300]
    for _ in range(2 * footers.FEW_FILES):
        valid_file = append_source_file(tmp_path, table, sample.to_pylist())
    pq.write_table(sample.drop_columns(column), valid_file.with_stem("0003 [b]+%"))
    with pytest.raises(SchemaMismatchError, match=f"{column} is missing"):
        read_source(spark, mounted, table)
    assert len(opened_by_the_driver) == 1


def test_hadoop_only_files_are_not_flagged_for_partition_columns(
    spark, tmp_path, mounted, opened_by_the_driver
):
    df = make_df(
        spark,
        [(7, plan, "2020-01-01") for plan in range(8)],
        **SOURCE_COLUMNS["subscriptions"],
    )
    df.write.partitionBy("plan_id").parquet(str(tmp_path / "subscriptions.parquet"))
    assert collect_sorted(
        read_source(spark, mounted, "subscriptions"), *df.columns
    ) == collect_sorted(df)
    assert opened_by_the_driver == []


def test_every_declared_type_has_a_marker():
    declared_types = {
        dtype for columns in SOURCE_COLUMNS.values() for dtype in columns.values()
    }
    assert (
        declared_types
        == footers._RULED_OUT_MARKERS.keys() | footers._READ_MARKERS.keys()
    )


def test_replace_removes_old_partitions_even_in_dynamic_overwrite_mode(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store = TableStore(session, output)
    store.replace(
        "split",
        make_df(session, [(1, "old")], part="int", value="string"),
        partition_by=["part"],
    )
    stored_df = store.replace(
        "split",
        make_df(session, [(2, "new")], part="int", value="string"),
        partition_by=["part"],
    )
    assert collect_sorted(stored_df) == [(2, "new")]


def test_only_large_partitions_are_written_by_multiple_tasks(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 10000 = 0, 2, 1) AS part"
    )
    files = (
        TableStore(session, output).replace_partitions("split", df, "part").inputFiles()
    )
    assert sum("part=1" in file for file in files) == 8
    assert sum("part=2" in file for file in files) == 1


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_tables_fall_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_shared_folder(spark) == spark.conf.get("spark.sql.warehouse.dir")


def test_cluster_does_not_fall_back_to_default_warehouse():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/app/spark-warehouse"},
        sparkContext=context,
    )
    with pytest.raises(ValueError, match="every executor can reach"):
        scratch.get_shared_folder(session)


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = scratch.IterationCheckpoint()
    df = spark.range(2)
    files = []
    for _ in range(3):
        df = checkpoint.advance(df.selectExpr("id + 1 AS id"))
        files.append(Location(spark, df.inputFiles()[0]))
    assert collect_sorted(df) == [(3,), (4,)]
    assert [file.exists() for file in files] == [False, False, True]
