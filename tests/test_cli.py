import json

import pytest
from pyspark.sql import functions as F

from spendmill.cli import main
from tests.support import HEADER, make_csv_export, fact, make_facts_df


def test_load_then_report_and_export(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(make_csv_export(1200, 34.5))
    table_path = f"{tmp_path}/facts"
    main(["load", str(tmp_path), table_path])
    assert "INSERTED" in capsys.readouterr().out

    main(["metrics", table_path, "--today", "2025-08-30"])
    captured = capsys.readouterr()
    assert "1,234.50" in captured.out and "617.2500" in captured.out
    assert json.loads(captured.err.splitlines()[-1])["anchor_date"] == "2025-06-01"

    main(
        [
            "metrics",
            table_path,
            "--mode",
            "single",
            "--group-by",
            "platform",
            "--csv",
            f"{tmp_path}/out",
        ]
    )
    [output_file] = (tmp_path / "out" / "current").glob("*.csv")
    assert output_file.read_text().startswith(
        "platform,metric,value\nSearch,spend,1234.5\n"
    )

    with pytest.raises(SystemExit):
        main(["metrics", table_path, "--group-by", "region"])
    assert "Cannot group by" in capsys.readouterr().err


def test_run_builtin_job(spark, small_dir, tmp_path):
    main(["run", "kpi_compare", small_dir, "--out", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/current").count() == 5
    main(
        [
            "run",
            "kpi_single",
            small_dir,
            "--days",
            "1990-01-01",
            "1990-01-31",
            "--out",
            str(tmp_path),
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/current").filter("value IS NULL").count() == 5
    )
    with pytest.raises(SystemExit):
        main(["run", "kpi_daily", small_dir, "--today", "2025-01-01"])


def test_watch_folder_then_ask(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(
        make_csv_export(20)
        + make_csv_export(25).removeprefix(HEADER).replace("06-01", "05-01")
    )
    table_path = f"{tmp_path}/facts"
    main(["watch", f"{tmp_path}/landing", table_path, f"{tmp_path}/state"])
    assert "INSERTED" in capsys.readouterr().out

    # The questions are synthetic test data.
    main(["ask", table_path, "CAC last 30 vs prior 30"])
    assert "CAC fell 20.00% to 20.00" in capsys.readouterr().out
    main(["ask", table_path, "What is for lunch?"])
    assert capsys.readouterr().out.startswith("No KPI compare intent detected.")

    main(["metrics", table_path, "--payload"])
    assert '"anchor_date": "2025-06-01"' in capsys.readouterr().out
    main(["tidy", table_path])
    assert capsys.readouterr().out == ""


def test_report_on_plain_parquet(spark, tmp_path, capsys):
    rows = [
        fact("2025-06-01", 1234.5, 2, platform="語 Ads 😀 long"),
        fact("2025-06-01", 5.0, None, platform=None),
    ]
    make_facts_df(spark, rows).withColumn("date", F.to_timestamp("date")).write.parquet(
        source := f"{tmp_path}/plain"
    )
    main(["metrics", source, "--mode", "single", "--group-by", "platform"])
    captured = capsys.readouterr()
    lines = captured.out.splitlines()
    assert lines[:3] + lines[-1:] == [
        "platform     | metric      | value   ",
        "-------------+-------------+---------",
        "語 Ads 😀 long | spend       | 1,234.50",
        "             | ROAS        |         ",
    ]
    expected_meta = {
        "mode": "single",
        "start": "2025-05-03",
        "end": "2025-06-01",
        "group_by": ["platform"],
        "source": source,
    }
    assert (
        len(lines) == 12 and json.loads(captured.err.splitlines()[-1]) == expected_meta
    )

    main(["metrics", source, "--format", "json", "--out", f"{tmp_path}/out"])
    assert spark.read.json(f"{tmp_path}/out/current").count() == 5
    for invalid_args in (
        ["--format", "xml"],
        ["--format", "csv"],
        ["--mode", "single", "--start", "2025-06-02"],
    ):
        with pytest.raises(SystemExit):
            main(["metrics", source, *invalid_args])


def test_sync_adopts_existing_parquet_data(spark, tmp_path, capsys):
    make_facts_df(spark, [fact("2025-06-01")]).write.parquet(
        source := f"{tmp_path}/plain"
    )
    (tmp_path / "old.csv").write_text(make_csv_export(7))
    main(
        [
            "sync",
            str(tmp_path),
            f"{tmp_path}/facts",
            f"{tmp_path}/daily",
            "--adopt",
            source,
        ]
    )
    assert "REPLACED" in capsys.readouterr().out
