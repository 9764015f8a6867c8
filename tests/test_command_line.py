import re
from pathlib import Path

import pytest

from liftboard.__main__ import main
from liftboard.catalog import JOBS
from tests.support import assert_matches_sql, make_assignment, event, write_sources


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_writes_warehouse_tables_and_output(spark, awkward_source, tmp_path):
    target = tmp_path / "warehouse"
    output = str(tmp_path / "result")
    main(
        [
            "mart_realty_retention",
            "--source",
            awkward_source,
            "--target",
            str(target),
            "--output",
            output,
        ]
    )
    assert {path.name for path in target.iterdir()} == {
        "stg_realty_events",
        "mart_realty_retention",
    }
    assert_matches_sql(
        spark.read.parquet(output), "mart_realty_retention", awkward_source
    )


def test_forecast_accepts_as_of_date_and_prints_result(spark, awkward_source, capsys):
    main(["dau_forecast", "--source", awkward_source, "--as-of", "2026-04-01"])
    assert "2026-04-0" in capsys.readouterr().out


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job_name, source, *options):
        output = str(tmp_path_factory.mktemp("result") / job_name)
        main([job_name, "--source", source, "--output", output, *options])
        return spark.read.parquet(output).collect()

    return run_job


def test_dashboard_report_accepts_section_option(run, tmp_path):
    events = [
        event(section="autoparts"),
        event(section="autoparts", kind="listing_click"),
        event(),
        event(),
    ]
    (weekly_row,) = run(
        "conversion_rates",
        write_sources(tmp_path, raw_events=events),
        "--section",
        "autoparts",
    )
    assert (weekly_row.n_page_views, weekly_row.n_listing_clicks) == (1, 1)


def test_evaluation_accepts_window_and_alpha_options(run, tmp_path):
    events, assignments = [], []
    for arm, n_clickers in {"control": 30, "treatment": 45}.items():
        for n in range(100):
            event_type = "listing_click" if n < n_clickers else "page_view"
            events.append(
                event(
                    "2026-05-31 22:00",
                    event_type,
                    cookie=f"{arm}{n}",
                    section="autoparts",
                )
            )
            assignments.append(make_assignment(arm, cookie=f"{arm}{n}"))
    source = write_sources(
        tmp_path, raw_events=events, experiment_assignments=assignments
    )
    window_args = ("--starts-at", "2026-06-01T00:00+03:00", "--ends-at", "2026-06-29")
    (default_result,) = run("ab_test_evaluation", source, *window_args)
    (strict_result,) = run(
        "ab_test_evaluation", source, *window_args, "--alpha", "0.01"
    )
    assert (
        default_result.n_control,
        default_result.decision,
        strict_result.decision,
    ) == (100, "ship", "hold")
    assert strict_result.ci_low < 0 < default_result.ci_low


@pytest.mark.parametrize(
    "option, complaint",
    [
        ("--alpha=5", "alpha must lie between 0 and 1"),
        ("--baseline-days=0", "baseline_days must be at least 1"),
        ("--starts-at=2026-05-04", "lies before starts_at"),
    ],
)
def test_rejects_invalid_options(run, awkward_source, capsys, option, complaint):
    with pytest.raises(SystemExit):
        run("ab_test_design", awkward_source, option)
    assert complaint in capsys.readouterr().err


def test_ab_mart_rejects_section_staged_without_experiment_arms(run, awkward_source):
    with pytest.raises(ValueError, match="experiment_report"):
        run("mart_ab_test", awkward_source, "--section", "realty")


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(JOBS)
