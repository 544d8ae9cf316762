"""The CLI maps command-line options to job arguments."""

import inspect

import pytest
from pyspark.sql import DataFrame

from basketlake import cli
from basketlake.schemas import INPUT_SCHEMAS
from basketlake.streaming.quotes import latest_quotes
from tests.builders import july_date, raw_row, refined_row, table
from tests.support import assert_same_rows


def run(spark, command_line: str) -> None:
    cli.run(spark, cli.build_parser().parse_args(command_line.split()))


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_each_command_has_help_and_input_schemas(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert "usage" in capsys.readouterr().out
    parameters = inspect.signature(job).parameters.values()
    assert {param.name for param in parameters if param.annotation is DataFrame} <= set(
        INPUT_SCHEMAS
    )


def test_publish_day_writes_queryable_table(spark, lake, capsys):
    raw_table = lake.store_raw(table(spark, "raw_snapshot", [raw_row("A", 10)]))
    table_name = f"{lake.refined.database}.daily"
    run(
        spark,
        f"publish-day --day-folder {raw_table.location}/ano=2025/mes=07/dia=10 --refined {table_name}"
        f" --refined-location {lake.output} --trade-date 2025-07-11",
    )
    assert_same_rows(
        spark.table(table_name), [refined_row("A", 10, stamp=july_date(11))]
    )
    run(
        spark,
        f"query-date-range --refined {table_name} --first-day 2025-07-01 --last-day 2025-07-31",
    )
    assert "2025-07-11" in capsys.readouterr().out


def test_streaming_command_processes_all_available_input(spark, lake, odd_dir):
    options = f"--output {lake.output} --work-dir {lake.work_dir}"
    run(
        spark,
        f"serve-latest-quotes --quote-pages {odd_dir}/quote_pages.parquet {options}",
    )
    assert latest_quotes(spark, lake.output).count() == 4


def test_plans_run_by_name(spark, lake, odd_dir):
    run(
        spark,
        f"run-plan --name top_stocks --data-dir {odd_dir} --reports {lake.reports}",
    )
    assert spark.read.parquet(f"{lake.reports}/top_stocks").count() == 20
    with pytest.raises(ValueError, match="top_stocks"):
        run(
            spark,
            f"run-plan --name nothing --data-dir {odd_dir} --reports {lake.reports}",
        )
