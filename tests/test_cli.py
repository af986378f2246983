import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallymill import cli
from tallymill.catalog import get_all_jobs
from tallymill.sources.store import TableStore
from tests.support import collect_sorted, write_sources


def test_list_command_describes_every_job(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert len(stdout.splitlines()) == 2 * len(get_all_jobs())
    assert "weekly.impact_report [baseline, widths]" in stdout


def test_documented_jobs_match_catalog():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### `(.+)`$", text, re.MULTILINE) == list(get_all_jobs())


def test_job_without_output_tables_is_saved_under_job_name(
    spark, tmp_path, output, capsys
):
    source = write_sources(
        tmp_path / "raw", subscriptions=[(1, 0, "2020-01-01"), (1, 4, "2020-01-08")]
    )
    cli.main(
        [
            "run",
            "subscriptions.plan_snapshot",
            "--source",
            source,
            "--output",
            output,
            "--set",
            "day=2020-01-07",
        ]
    )
    assert collect_sorted(
        TableStore(spark, output).read("subscriptions_plan_snapshot")
    ) == [(0, "trial", 1, "100.0")]
    assert "trial" in capsys.readouterr().out


def test_setting_types_are_inferred_from_defaults():
    jobs = get_all_jobs()
    settings = cli.parse_settings(
        jobs["weekly.impact_report"], {"baseline": "2019-03-04", "widths": "2,8"}
    )
    assert settings == {"baseline": date(2019, 3, 4), "widths": (2, 8)}

    prices = cli.parse_settings(
        jobs["subscriptions.journey"], {"prices": '{"1": 10.10}'}
    )["prices"]
    assert (prices[1], prices[2]) == (Decimal("10.10"), Decimal("19.90"))

    tariff = cli.parse_settings(
        jobs["delivery.profit_report"], {"tariff": '{"pay_per_km": 0.35}'}
    )["tariff"]
    assert (tariff.pay_per_km, tariff.pizza_price) == (Decimal("0.35"), 10)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["web.nothing"], "unknown job"),
        (["web.top_pages", "--set", "depth=2"], "this job takes: k"),
        (["web.top_pages", "--set", "k=many"], "cannot read 'many'"),
        (["web.top_pages", "--set", "k"], "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--source", "in", "--output", "out"])
    assert message in capsys.readouterr().err
