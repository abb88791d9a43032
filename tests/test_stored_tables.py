"""Test stored tables, upserts and report exports."""

import csv
import json
from datetime import date
from types import SimpleNamespace

import pytest

from spendmill import StoredTable, export_report, fact_table, single_report
from spendmill.operators import upkeep
from spendmill.operators.loaded_files import WRITES_PER_INDEX_UPDATE, loaded_files
from spendmill.operators.merging import KeyedTable
from spendmill.operators.warehouses import open_facts
from spendmill.plans import cleaning
from spendmill.plans.upkeep import refresh_daily_kpis, upsert_staged_rows
from spendmill.schema import FACT_KEY, FACT_SCHEMA
from spendmill.sources.scratch import get_shared_folder, resolve_work_folder
from spendmill.sources.stored_table import ConcurrentWriteError, period_of
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    fact,
    make_facts_df,
    settings,
    crash_before_commit,
    collect_tuples,
    utc,
)


def test_table_is_partitioned_by_month_and_earlier_reads_stay_valid(spark, tmp_path):
    table = fact_table(spark, f"{tmp_path}/a table")
    initial_df = table.write(
        make_facts_df(spark, [fact("2025-06-30"), fact("2025-07-01"), fact(None)])
    )
    assert list(map(period_of, table.parts)) == [
        "2025-06-01",
        "2025-07-01",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    july_df = make_facts_df(spark, [fact("2025-07-09")])
    table.write(july_df, replacing=table.parts_for(july_df), marks={"job": 7})
    reopened = StoredTable(spark, f"{tmp_path}/a table")
    assert {day for (day,) in collect_tuples(reopened.read().select("date"))} == {
        date(2025, 6, 30),
        date(2025, 7, 9),
        None,
    }
    assert (reopened.version, reopened.marks, initial_df.count()) == (2, {"job": 7}, 3)


def test_day_partitioned_table_rewrites_only_changed_partitions(spark, tmp_path):
    initial_rows = [fact("2025-06-01"), fact("2025-06-02")]
    with settings(spark, {"spark.spendmill.splitUnit": "day"}):
        first_part, second_part = upkeep.refresh_daily(
            make_facts_df(spark, initial_rows), str(tmp_path), []
        ).stored.parts
    late_row = fact("2025-06-02", 5.0, load_date=utc("2025-07-02"))
    table = upkeep.refresh_daily(
        make_facts_df(spark, [*initial_rows, late_row]), str(tmp_path), []
    ).stored
    assert first_part in table.parts and second_part not in table.parts
    assert list(map(period_of, table.parts)) == ["2025-06-01", "2025-06-02"]
    assert collect_tuples(single_report(table.scan(), "2025-06-02", "2025-06-30").rows)[
        0
    ] == ("spend", 15)


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = fact_table(spark, str(tmp_path))
    for days in (["2025-05-01", "2025-06-01"], ["2025-06-02"], ["2025-06-02"]):
        table.write(make_facts_df(spark, map(fact, days)))
    rows_before = collect_tuples(table.read())
    may_part = table.parts_at(1)[0]
    for _ in range(2):
        upkeep.compact_fragmented_partitions(table, max_parts=2)
    assert (table.version, len(table.parts), len(table.unused_folders())) == (
        4,
        2,
        3,
    ) and may_part in table.parts
    assert_same_rows(collect_tuples(table.read()), rows_before)


def test_loaded_files_does_not_rescan_indexed_parts(spark, tmp_path):
    def get_loaded_names() -> set[str]:
        return {name for name, _ in collect_tuples(loaded_files(table))}

    table = fact_table(spark, str(tmp_path))
    for i in range(WRITES_PER_INDEX_UPDATE):
        table.write(
            make_facts_df(
                spark,
                [
                    fact(day, source_file_name=f"{i}.csv")
                    for day in ("2025-06-01", None)
                ],
            )
        )
    initial_names = {f"{i}.csv" for i in range(WRITES_PER_INDEX_UPDATE)}
    assert get_loaded_names() == initial_names

    latest_df = table.write(
        make_facts_df(spark, [fact(None, source_file_name="new.csv")]),
        replacing=table.parts_at(1),
    )
    assert get_loaded_names() == initial_names - {"0.csv"} | {"new.csv"}
    assert set(loaded_files(table).inputFiles()) & set(
        table.read().inputFiles()
    ) == set(latest_df.inputFiles())
    assert {part for _, part in collect_tuples(loaded_files(table))} == set(table.parts)


def test_table_opens_at_latest_version(spark, tmp_path):
    table = StoredTable.open_or_create(spark, str(tmp_path), "id bigint")
    for version in range(10):
        assert StoredTable(spark, str(tmp_path)).version == version
        table.write(spark.range(1, numPartitions=1))


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = fact_table(spark, str(tmp_path))
    second_writer = fact_table(spark, str(tmp_path))
    first_writer.write(make_facts_df(spark, [fact("2025-06-01")]))
    with pytest.raises(ConcurrentWriteError):
        second_writer.write(make_facts_df(spark, [fact("2025-06-01")]))
    assert StoredTable(spark, str(tmp_path)).read().count() == 1


def test_open_raises_on_missing_table_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path))
    StoredTable.open_or_create(spark, str(tmp_path), "id bigint")
    with pytest.raises(ValueError, match="id:bigint"):
        fact_table(spark, str(tmp_path))


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_cluster(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert resolve_work_folder(spark).startswith(f"{tmp_path}/")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_interrupted_or_repeated_refresh_does_not_double_count(spark, tmp_path):
    initial_rows = [fact("2025-05-01", 0.1), fact("2025-06-01", 5.0)]
    facts_df = make_facts_df(
        spark,
        [
            *initial_rows,
            fact("2025-05-01", 0.2, load_date=utc("2025-07-01 00:00:00.000001")),
        ],
    )
    june_part = upkeep.refresh_daily(
        make_facts_df(spark, initial_rows), str(tmp_path), ["account"]
    ).stored.parts[1]
    with crash_before_commit(1), pytest.raises(SimulatedCrash):
        upkeep.refresh_daily(facts_df, str(tmp_path), ["account"])
    for _ in range(2):
        table = upkeep.refresh_daily(facts_df, str(tmp_path), ["account"])
        result = table.read_with_actions().selectExpr(
            "row_count", "double(spend)", "action"
        )
        assert sorted(collect_tuples(result)) == [(1, 5.0, "kept"), (2, 0.3, "updated")]
    assert june_part in table.stored.parts


def test_refresh_without_new_loads_keeps_all_rows(spark, tmp_path):
    make_facts_df(spark, [fact("2025-06-01")]).write.parquet(
        f"{tmp_path}/ads_spend.parquet"
    )
    assert collect_tuples(
        refresh_daily_kpis(spark, str(tmp_path)).select("action")
    ) == [("kept",)]


def test_upsert_is_idempotent(spark, small_dir, tmp_path):
    first_df, second_df = (
        upsert_staged_rows(spark, small_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(
        collect_tuples(second_df.drop("action")),
        collect_tuples(first_df.drop("action")),
    )
    assert second_df.filter("action = 'inserted'").isEmpty()
    undated_df = (
        cleaning.clean_staged_rows(spark, small_dir)
        .filter("date IS NULL")
        .select("row_id")
    )
    assert_same_rows(
        collect_tuples(
            StoredTable(spark, f"{tmp_path}/undated_records").read().select("row_id")
        ),
        collect_tuples(undated_df),
    )


def test_upsert_writes_only_changes_until_partition_needs_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spendmill.operators.merging.MAX_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), FACT_SCHEMA, FACT_KEY)
    table.upsert(
        make_facts_df(
            spark, [fact("2025-06-01", 0.0, campaign=str(i)) for i in range(1000)]
        )
    )
    for spend, rows_written in ((1.0, 2), (2.0, 2), (3.0, 1002), (4.0, 2)):
        table.upsert(make_facts_df(spark, [fact("2025-06-01", spend, campaign="7")]))
        assert (
            table.stored.changes_since(table.stored.version - 1)[0].count()
            == rows_written
        )
        assert collect_tuples(table.read().selectExpr("count(*)", "sum(spend)")) == [
            (1000, spend)
        ]
    assert len(table.stored.parts) == 2


def test_open_facts_by_path_prunes_old_partitions(spark, tmp_path):
    table = fact_table(spark, str(tmp_path))
    table.write(
        make_facts_df(
            spark, [fact(None), *(fact(date(2024, month, 9)) for month in range(1, 13))]
        )
    )
    assert len(open_facts(spark, str(tmp_path)).inputFiles()) == 3
    assert (
        len(open_facts(spark, str(tmp_path), start=date(2024, 12, 2)).inputFiles()) == 1
    )


def test_quarantine_stores_each_malformed_record_once_unmodified(
    spark, small_dir, tmp_path
):
    report_df = cleaning.coercion_loss_report(spark, small_dir, str(tmp_path))
    lost_count = sum(count for (count,) in collect_tuples(report_df.select("lost")))
    quarantined = collect_tuples(StoredTable(spark, f"{tmp_path}/quarantine").read())
    records = {row[:-1] for row in quarantined}
    assert len(records) == len(quarantined)
    assert records < set(
        collect_tuples(spark.read.parquet(f"{small_dir}/staged_rows.parquet"))
    )
    assert sum(len(row[-1]) for row in quarantined) == lost_count > 0


def read_json_lines(file) -> list[tuple]:
    records = [json.loads(line) for line in file]
    assert all(list(record) == ["campaign", "metric", "value"] for record in records)
    return [tuple(record.values()) for record in records]


def read_csv_rows(file) -> list[tuple]:
    header, *records = csv.reader(file)
    assert header == ["campaign", "metric", "value"]
    return [
        (name, metric, float(value) if value else None)
        for name, metric, value in records
    ]


@pytest.mark.parametrize(
    ("file_format", "read"), [("json", read_json_lines), ("csv", read_csv_rows)]
)
def test_export_preserves_names_and_overwrites_previous_export(
    spark, tmp_path, file_format, read
):
    facts_df = make_facts_df(
        spark, [fact("2025-06-01", 8.0, 0, campaign=name) for name in EDGE_CASE_NAMES]
    )
    (tmp_path / "not ours.txt").write_text("stays")
    export_report(facts_df, str(tmp_path), file_format)
    report = export_report(
        facts_df,
        str(tmp_path),
        file_format,
        "single",
        "2025-06-01",
        "2025-06-30",
        "campaign",
    )

    expected = collect_tuples(
        single_report(facts_df, "2025-06-01", "2025-06-30", "campaign").rows
    )
    assert_same_rows(collect_tuples(report.rows), expected)
    exported_rows = []
    for path in (tmp_path / "current").glob(f"*.{file_format}"):
        with path.open(encoding="utf-8", newline="") as file:
            exported_rows += read(file)
    assert_same_rows(
        exported_rows,
        [
            (name if file_format == "json" else name or "", *rest)
            for name, *rest in expected
        ],
    )
    assert (tmp_path / "not ours.txt").exists()
