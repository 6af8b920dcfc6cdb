"""The command-line runner lists and runs jobs."""

import inspect

from shoplens import cli


def test_every_listed_job_takes_spark_and_a_table_folder():
    jobs = cli.available_jobs()
    assert {"revenue_per_minute", "coupon_backfill", "sales_mart_stream", "shop_dashboard_summary"} <= set(jobs)
    for fn in jobs.values():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "tables_dir"]


def test_runs_a_job_and_writes_its_result(spark, data_root, tmp_path, capsys):
    out = tmp_path / "result"
    cli.main(["oversold_units", f"{data_root}/sf0.001", "--output", str(out)])
    assert spark.read.parquet(str(out)).columns == ["total_excess_sales"]
    cli.main(["--list"])
    assert "price_monitor" in capsys.readouterr().out.split()
