import pytest
from pyspark.sql import functions as F

from tallymill.domains.delivery import orders, runners
from tallymill.domains.subscriptions import changes, journeys
from tallymill.operators.colocation import IS_HOT, BucketLayout
from tallymill.plans import study
from tallymill.plans.jobs import run_study
from tallymill.plans.studies import STUDIES
from tallymill.sources.store import TableStore
from tests import variants
from tests.support import (
    assert_matches_sql,
    measured,
    get_query_plan,
    collect_sorted,
    find_jobs_with_sql,
    write_sources,
)

TABLE_PREFIXES = {"subscriptions": "subs", "interests": "interest"}

# These jobs modify stored tables rather than run an analysis.
NOT_IN_STUDIES = {"delivery.extend_menu", "weekly.load_delivery"}


@pytest.mark.parametrize("domain", STUDIES)
def test_study_outputs_match_reference_sql_for_every_domain_job(
    spark, data_dir, tmp_path, output, domain
):
    source = variants.damaged(data_dir / "sf0.001", tmp_path / "raw", seed=2)
    row_counts = dict(
        collect_sorted(
            run_study(spark, source, output, domain), "table_name", "row_count"
        )
    )
    tables = {table.removesuffix("_2020"): table for table in row_counts}
    for job_name, query in find_jobs_with_sql().items():
        if job_name.startswith(f"{domain}.") and job_name not in NOT_IN_STUDIES:
            table = tables[
                job_name.replace(f"{domain}.", f"{TABLE_PREFIXES.get(domain, domain)}_")
            ]
            assert (
                assert_matches_sql(TableStore(spark, output).read(table), source, query)
                == row_counts[table]
            )


def test_order_join_avoids_shuffle_for_regular_keys_and_salts_hot_keys(
    spark, data_dir, tmp_path, output, shuffled_joins
):
    source = variants.skewed(data_dir / "sf0.001", tmp_path / "raw")
    stages = STUDIES["delivery"]().stages
    input_tables = {table for step in stages["arrange"] for table in step.inputs}
    bucketing_study = study.Study(
        clean=[step for step in stages["clean"] if step.table in input_tables],
        arrange=stages["arrange"],
    )
    study.run(bucketing_study, source, TableStore(spark.newSession(), output))
    store = TableStore(spark, output)
    rebuilt_df = study.run(bucketing_study, source, store).filter("status = 'built'")
    assert (
        collect_sorted(rebuilt_df, "stage") == [("arrange",)] * 2
    ), "the two sessions differ in their number of partitions"

    order_lines, runner_orders = (
        BucketLayout("order_id", 8).read(store, step.table)
        for step in stages["arrange"]
    )
    regular_key_dfs = [df.filter(~F.col(IS_HOT)) for df in (order_lines, runner_orders)]
    flagged_df = orders.with_delivered_flag(*regular_key_dfs)
    with measured(spark) as metrics:
        assert len(flagged_df.collect()) > 1_000
    assert metrics["shuffled"] == 0 and "Exchange" not in get_query_plan(flagged_df)
    assert "_salt" in get_query_plan(
        orders.with_delivered_flag(order_lines, runner_orders)
    )
    for analysis in (
        orders.customer_distance,
        runners.prep_by_size,
        runners.runner_scorecard,
    ):
        assert_matches_sql(
            analysis(order_lines, runner_orders),
            source,
            find_jobs_with_sql()[f"delivery.{analysis.__name__}"],
        )


def test_study_resumes_after_failure_and_rebuilds_only_stale_tables(
    spark, tmp_path, output
):
    source = write_sources(
        tmp_path / "raw", subscriptions=[(1, 0, "2020-01-01"), (1, 4, "2020-01-08")]
    )
    failures = [RuntimeError("stopped by the test")]

    def compute_mix_or_fail(plan_changes):
        if failures:
            raise failures.pop()
        return journeys.post_trial_mix(plan_changes)

    def build_tables(year=2020):
        pipeline = study.Study(
            clean=[study.Step("log", changes.plan_changes, "subscriptions")],
            answer=[
                study.Step("mix", compute_mix_or_fail, "log"),
                study.Step("starts", journeys.monthly_starts, "log", year=year),
            ],
        )
        statuses = collect_sorted(
            study.run(pipeline, source, TableStore(spark, output)),
            "table_name",
            "status",
        )
        return [table for table, status in statuses if status == "built"]

    with pytest.raises(RuntimeError, match="stopped by the test"):
        build_tables()
    assert build_tables() == ["mix"]
    assert build_tables() == []
    assert build_tables(year=2019) == ["starts"]
    write_sources(tmp_path / "raw", subscriptions=[(1, 0, "2020-01-01")])
    assert build_tables(year=2019) == ["log", "mix", "starts", "subscriptions"]


def test_study_rejects_dependency_within_same_stage():
    steps = [
        study.Step("log", changes.plan_changes, "subscriptions"),
        study.Step("steps", journeys.journey, "log"),
    ]
    with pytest.raises(ValueError, match="no earlier stage"):
        study.Study(answer=steps)


def test_unknown_domain_error_lists_valid_domains(spark, tmp_path):
    with pytest.raises(ValueError, match="loyalty, delivery"):
        run_study(spark, str(tmp_path), domain="weather")
