"""Test that streaming jobs match the batch result regardless of arrival order or point of failure."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendmill import LandingFolder, StoredTable, fact_table
from spendmill.plans import streams, streams_sql
from spendmill.plans.answering_sql import QUESTION_INTENT
from spendmill.plans.cleaning_sql import CLEAN_STAGED_ROWS
from spendmill.plans.loading_sql import LOAD_LANDING_FILES
from spendmill.streaming.loading import load_incoming_files
from tests.support import (
    assert_same_rows,
    make_csv_export,
    fact,
    make_facts_df,
    settings,
    fetch_sql_rows,
    crash_before_commit,
    collect_tuples,
    utc,
)

STREAMED_TABLES = {
    streams.stream_load_landing: "landing_files",
    streams.stream_clean_distinct_rows: "staged_rows",
    streams.stream_daily_kpis: "ads_spend",
    streams.stream_kpi_compare: "ads_spend",
    streams.stream_restated_kpis: "ads_spend",
    streams.stream_route_questions: "ask_requests",
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_after_crashes_and_replay(
    spark, odd_dir, tmp_path, job
):
    source_name = f"{STREAMED_TABLES[job]}.parquet"
    data_dir = tmp_path / "data"
    work_dir = str(tmp_path / "work")
    shutil.copytree(odd_dir, data_dir, ignore=shutil.ignore_patterns(source_name))
    (data_dir / source_name).mkdir()
    source_table = pq.read_table(f"{odd_dir}/{source_name}")
    batches = np.array_split(np.random.default_rng(0).permutation(len(source_table)), 3)

    # The first run crashes before committing any data. The second retries that batch and crashes after one write: in the
    # same batch if it has two writes, otherwise in the next. The third succeeds, but its last checkpoint commit is
    # deleted to force a replay.
    for batch_number, row_indices in enumerate(batches, 1):
        pq.write_table(
            source_table.take(row_indices),
            data_dir / source_name / f"{batch_number}.parquet",
        )
        if batch_number < 3:
            with crash_before_commit(batch_number), pytest.raises(
                StreamingQueryException
            ):
                job(spark, str(data_dir), work_dir)
    job(spark, str(data_dir), work_dir)
    delete_last_checkpoint_commit(tmp_path / "work")

    result = job(spark, str(data_dir), work_dir)
    assert_same_rows(
        collect_tuples(result),
        fetch_sql_rows(odd_dir, getattr(streams_sql, job.__name__.upper())),
    )
    if job in SIDE_OUTPUTS:
        read_side_output, expected_sql = SIDE_OUTPUTS[job]
        assert_same_rows(
            collect_tuples(read_side_output(spark, work_dir)),
            fetch_sql_rows(odd_dir, expected_sql),
        )


def delete_last_checkpoint_commit(work_dir) -> None:
    for commits_dir in work_dir.glob("*/*checkpoint/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


SIDE_OUTPUTS = {
    streams.stream_load_landing: (
        lambda spark, work_dir: StoredTable(spark, f"{work_dir}/ads_spend")
        .read()
        .drop("load_date"),
        f"SELECT * EXCLUDE (load_date) FROM ads_spend UNION ALL ({LOAD_LANDING_FILES})",
    ),
    streams.stream_clean_distinct_rows: (
        lambda spark, work_dir: StoredTable(
            spark, f"{work_dir}/distinct_stream/undated"
        )
        .read()
        .select("row_id"),
        f"SELECT row_id FROM ({CLEAN_STAGED_ROWS}) WHERE date IS NULL",
    ),
    streams.stream_route_questions: (
        lambda spark, work_dir: spark.read.parquet(
            f"{work_dir}/question_stream/routed"
        ).select("request_id", "status"),
        f"SELECT request_id, status FROM ({QUESTION_INTENT})",
    ),
}


def test_restating_one_day_preserves_other_days_in_monthly_kpis(spark, tmp_path):
    batches = [
        [fact("2025-06-01"), fact("2025-06-02")],
        [fact("2025-06-02", 5.0, load_date=utc("2025-07-02"))],
    ]
    with settings(spark, {"spark.spendmill.splitUnit": "day"}):
        for rows in batches:
            make_facts_df(spark, rows).write.parquet(
                f"{tmp_path}/ads_spend.parquet", mode="append"
            )
            result = streams.stream_restated_kpis(
                spark, str(tmp_path), f"{tmp_path}/work"
            )
    assert collect_tuples(result.select("key_count", "spend")) == [(2, 15)]


def test_landing_folder_stream_loads_each_file_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "held").mkdir(parents=True)
    (landing_dir / "held" / "nested.csv").write_text(make_csv_export(9))
    batches = [
        {"q1+q2 100% a.csv": make_csv_export(1, 2), "notes.txt": make_csv_export(9)},
        {"b.CSV": make_csv_export(3), "bad.csv": "junk"},
        {},
    ]
    for files in batches:
        for name, content in files.items():
            (landing_dir / name).write_text(content)
        table = fact_table(spark, f"{tmp_path}/facts")
        outcomes_df = load_incoming_files(
            LandingFolder(spark, landing_dir), table, f"{tmp_path}/state"
        )
    assert sorted(
        collect_tuples(outcomes_df.select("source_file_name", "status", "spend"))
    ) == [
        ("b.CSV", "INSERTED", 3),
        ("bad.csv", "ERROR", None),
        ("q1+q2 100% a.csv", "INSERTED", 3),
    ]
    assert table.read().count() == 3
