"""Compare every job that has a SQL equivalent with that SQL, on sample and edge-case datasets."""

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.catalog import get_all_jobs
from tallymill.concurrency import run_concurrently
from tallymill.operators import broadcast
from tests import variants
from tests.support import assert_matches_sql, get_query_plan, find_jobs_with_sql

SQL_BY_JOB = find_jobs_with_sql()
PACKAGES = sorted({name.partition(".")[0] for name in SQL_BY_JOB})

# Physical plan nodes that indicate a query will not scale.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def hostile(data_dir, tmp_path_factory):
    sample_dir = data_dir / "sf0.001"
    return {
        "damaged": variants.damaged(sample_dir, tmp_path_factory.mktemp("damaged")),
        "skewed": variants.skewed(sample_dir, tmp_path_factory.mktemp("skewed")),
        "tied": variants.tied(sample_dir, tmp_path_factory.mktemp("tied")),
        "empty": variants.empty(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of the intermediate tables that a job writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_only_estimates_models_and_studies_lack_sql():
    assert get_all_jobs().keys() - set(SQL_BY_JOB) == {
        "plans.run_study",
        "ledger.storage_forecast",
        "retail.revenue_quantiles_approx",
        "web.monthly_reach_approx",
        "web.purchase_model",
    }


def assert_all_match(spark, source_dir: str, package: str, min_rows: int = 0) -> None:
    """Run a package's jobs concurrently and report every job that differs from its reference SQL."""

    def find_mismatch(name: str) -> str | None:
        result_df = get_all_jobs()[name](spark, source_dir)
        try:
            assert (
                assert_matches_sql(result_df, source_dir, SQL_BY_JOB[name]) >= min_rows
            )
            assert [
                node for node in UNSCALABLE_NODES if node in get_query_plan(result_df)
            ] == []
        except AssertionError as error:
            return f"{name}: {error}"
        return None

    job_names = [name for name in SQL_BY_JOB if name.startswith(f"{package}.")]
    assert list(filter(None, run_concurrently(spark, find_mismatch, job_names))) == []


@pytest.mark.parametrize("package", PACKAGES)
def test_jobs_match_sql_on_sample_data(spark, data_dir, written_plans, package):
    assert_all_match(spark, str(data_dir / "sf0.01"), package, min_rows=1)
    assert [
        plan for plan in written_plans if any(node in plan for node in UNSCALABLE_NODES)
    ] == []


@pytest.mark.parametrize("variant", ["damaged", "tied", "empty"])
@pytest.mark.parametrize("package", PACKAGES)
def test_jobs_match_sql_on_dirty_tied_and_empty_data(spark, hostile, package, variant):
    assert_all_match(spark, hostile[variant], package)


@pytest.mark.parametrize("package", PACKAGES)
def test_jobs_match_sql_on_skewed_data_without_broadcast(
    spark, hostile, shuffled_joins, monkeypatch, package
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    assert_all_match(spark, hostile["skewed"], package)
