"""Test the command-line interface."""

import inspect

import pytest

from shelfline import cli, schemas
from shelfline.sources.dataset import get_table_paths
from shelfline.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark):
    return lambda *args: cli.execute(spark, cli.build_parser().parse_args(args))


@pytest.mark.parametrize(
    "job", cli.BATCH_JOBS + cli.STREAMING_JOBS + cli.VIEWS, ids=lambda job: job.__name__
)
def test_job_parameters_are_exposed_as_cli_options(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    help_text = capsys.readouterr().out
    for name in inspect.signature(job).parameters.keys() - {
        "spark",
        "pace",
        "on_dispatch",
    }:
        assert f"--{name.replace('_', '-')} " in help_text


def test_runs_batch_job(spark, run, small_data, output):
    run(
        "batch-orders",
        "--orders",
        *get_table_paths(small_data, "delivery_log"),
        "--output",
        output,
        "--period-seconds=86400",
    )
    batches_df = read_table(spark, f"{output}/dispatches", schemas.DISPATCHES)
    assert collect_sorted_rows(
        batches_df.selectExpr("hour(period_start)").distinct()
    ) == [(0,)]


def test_rejects_table_with_missing_columns(run, small_data, output):
    for command in ("batch-orders", "start-clock-dispatch"):
        with pytest.raises(
            ValueError, match="lacks the columns id, product_id, quantity, shop_id"
        ):
            run(
                command,
                "--orders",
                *get_table_paths(small_data, "text_lines"),
                "--output",
                output,
            )


def test_rejects_unknown_topic(run, output):
    with pytest.raises(ValueError, match="choose from transactions"):
        run("encode-topic", "--records", output, "--output", output, "--topic", "sales")


def test_runs_streaming_job_and_prints_views(run, odd_data, output, capfd):
    run(
        "start-word-counts",
        "--lines",
        *get_table_paths(odd_data, "text_lines"),
        "--output",
        output,
        "--catch-up",
    )
    run("published-word-counts", "--output", output, "--rows", "1000")
    run("job-metrics", "--output", output)
    stdout = capfd.readouterr().out
    assert "|hello " in stdout and "|word_counts" in stdout


def test_query_prints_output_path_and_row_count(run, odd_data, output, capsys):
    run("query", "--name", "log_head", "--data-dir", odd_data, "--output", output)
    assert capsys.readouterr().out == f"{output}/log_head: 900 rows\n"
