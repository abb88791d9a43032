"""Test loads from disk, including reruns and crashes. All file contents are synthetic; some are intentionally malformed."""

from datetime import UTC, date, datetime

import pytest
from pyspark import TaskContext

from spendmill import (
    CleaningRules,
    LandingFolder,
    StoredTable,
    fact_table,
    ingest,
    load_files,
    load_folder,
)
from spendmill.operators import loading, redeliveries, upkeep
from spendmill.schema import FACT_COLUMNS, TABLE_SCHEMAS
from spendmill.streaming.loading import load_incoming_files
from tests.support import (
    HEADER,
    SimulatedCrash,
    assert_same_rows,
    make_csv_export,
    fact,
    make_facts_df,
    make_landing_files_df,
    make_df,
    crash_before_commit,
    collect_tuples,
    utc,
)


def stored(spark, path) -> list[tuple]:
    return sorted(
        collect_tuples(
            StoredTable(spark.newSession(), path)
            .read()
            .select("source_file_name", "spend")
        )
    )


def test_load_folder_with_valid_and_invalid_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    path = f"{tmp_path}/facts"
    (landing_dir / "folder.csv").mkdir(parents=True)
    contents = {
        "q1+q2 100% [é]: a.CSV": make_csv_export(1, 1),
        "_hidden.csv": make_csv_export(2),
        "header.csv": HEADER,
        "empty.csv": "",
        "lacking.csv": "date,platform,account,campaign,country,device,clicks,impressions\n",
        "long.csv": make_csv_export(3, 4) + ",",
        "open.csv": make_csv_export(5) + '\n"',
        "infinite.csv": make_csv_export(6) + "\n2025-06-01,a,b,c,d,e,1,inf",
        "notes.txt": make_csv_export(7),
        "folder.csv/nested.csv": make_csv_export(8),
    }
    for name, content in contents.items():
        (landing_dir / name).write_text(content)
    (landing_dir / "latin1.csv").write_bytes(make_csv_export("é").encode("latin-1"))

    started_at = datetime.now(UTC)
    first_load = load_folder(spark, str(landing_dir), path)
    assert sorted(
        collect_tuples(loading.save_report(first_load, f"{tmp_path}/report"))
    ) == [
        ("_hidden.csv", "INSERTED", 1, None),
        ("empty.csv", "ERROR", 0, "the file has no header"),
        ("header.csv", "INSERTED", 0, None),
        ("infinite.csv", "ERROR", 0, "a count is too large to store"),
        ("lacking.csv", "ERROR", 0, "the header lacks spend, conversions"),
        ("latin1.csv", "ERROR", 0, "the file cannot be read"),
        ("long.csv", "ERROR", 0, "a record has more fields than the header"),
        ("open.csv", "ERROR", 0, "a quote never closes"),
        ("q1+q2 100% [é]: a.CSV", "INSERTED", 2, None),
    ]
    assert first_load.rows.columns == list(FACT_COLUMNS)
    assert (
        collect_tuples(first_load.rows.select("load_date"))
        == [(first_load.loaded_at,)] * 3
        and first_load.loaded_at >= started_at
    )

    def run_streaming_load() -> list[tuple]:
        table = fact_table(spark, f"{tmp_path}/watched")
        return sorted(
            row[:4]
            for row in collect_tuples(
                load_incoming_files(
                    LandingFolder(spark, landing_dir), table, str(tmp_path)
                )
            )
        )

    assert run_streaming_load() == sorted(collect_tuples(first_load.report))

    (landing_dir / "long.csv").write_text(make_csv_export(3, 4))
    assert set(run_streaming_load()) ^ set(collect_tuples(first_load.report)) == {
        ("long.csv", "ERROR", 0, "a record has more fields than the header"),
        ("long.csv", "INSERTED", 2, None),
    }
    second_load = load_folder(spark, landing_dir.as_uri(), path)
    loading.save_report(second_load, f"{tmp_path}/report")
    assert sorted(
        collect_tuples(second_load.rows.select("source_file_name", "spend"))
    ) == [("long.csv", 3), ("long.csv", 4)]
    runs = sorted(collect_tuples(StoredTable(spark, f"{tmp_path}/report/runs").read()))
    assert runs == [
        (first_load.loaded_at, 9, 0, 6, 3),
        (second_load.loaded_at, 9, 2, 5, 2),
    ]
    assert len(stored(spark, path)) == 5 and stored(
        spark, f"{tmp_path}/watched"
    ) == stored(spark, path)
    pending_df = loading.list_pending_files(
        LandingFolder(spark, landing_dir), StoredTable(spark, path).read()
    )
    assert collect_tuples(
        pending_df.filter("load_order = 1").select("file_name", "size_bytes")
    ) == [("empty.csv", 0)]


def test_custom_cleaning_rules(spark, tmp_path):
    rules = CleaningRules(missing_tokens=("?",), date_formats=("d.M.yyyy",))
    files_df = make_landing_files_df(
        spark, {"a.csv": f"{HEADER}\n2.6.2025,?,Shop,Brand,NA"}
    )
    loaded_df = load_files(files_df, fact_table(spark, str(tmp_path)), rules).rows
    assert collect_tuples(loaded_df.select("date", "platform", "country")) == [
        (date(2025, 6, 2), None, "NA")
    ]


def test_load_is_atomic_and_idempotent(spark, tmp_path):
    files_df = make_landing_files_df(spark, {"a.csv": make_csv_export(1, 2)})
    path = str(tmp_path)
    with crash_before_commit(1), pytest.raises(SimulatedCrash):
        load_files(files_df, fact_table(spark, path))
    assert (
        stored(spark, path) == []
        and len(StoredTable(spark, path).unused_folders()) == 1
    )
    for _ in range(2):
        load_files(files_df, fact_table(spark, path))
        assert stored(spark, path) == [("a.csv", 1), ("a.csv", 2)]


def test_ingest_is_idempotent(spark, tmp_path):
    content_with_bom = "\ufeff" + make_csv_export("€3").replace("\n", "\r\n")
    uploads = [
        (9, utc("2025-08-01 10:00:00.1"), "x", make_csv_export(1)),
        (2, utc("2025-08-01 10:00:00.7"), "x", make_csv_export(2)),
        (3, utc("2025-08-01 10:00:00.7"), "x", content_with_bom),
        (4, utc("2025-08-01 10:00:00.9"), "x", None),
        (5, utc("2025-08-01 10:00:01"), "x", ""),
    ]
    folder = LandingFolder(spark, tmp_path / "landing")
    path = f"{tmp_path}/facts"
    for status in ("INSERTED", "SKIPPED"):
        report_df = ingest(
            make_df(spark, TABLE_SCHEMAS["uploads"], uploads),
            folder,
            fact_table(spark, path),
        )
        assert sorted(collect_tuples(report_df.select("upload_id", "status"))) == [
            (3, status),
            (5, "ERROR"),
        ]
        landed_files = {
            file.name: file.read_bytes() for file in (tmp_path / "landing").iterdir()
        }
        assert landed_files == {
            "ads_spend_20250801_100000.csv": content_with_bom.encode(),
            "ads_spend_20250801_100001.csv": b"",
        }
        assert stored(spark, path) == [("ads_spend_20250801_100000.csv", 3)]


def test_task_retries_do_not_duplicate_files_or_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This stands for a lost executor")

    rows = [(f"{i}.csv", make_csv_export(i)) for i in range(20)]
    files_df = make_df(spark, "file_name string, content string", rows).repartition(3)
    folder = LandingFolder(spark, tmp_path / "landing")
    path = f"{tmp_path}/facts"
    assert (
        folder.write(
            files_df.mapInArrow(fail_on_first_attempt, files_df.schema)
        ).count()
        == 20
    )
    landed_df = folder.read(folder.listing())
    load_files(
        landed_df.mapInArrow(fail_on_first_attempt, landed_df.schema),
        fact_table(spark, path),
    )
    assert stored(spark, path) == sorted((f"{i}.csv", i) for i in range(20))


def test_content_is_deduplicated_across_runs(spark, tmp_path):
    def load(contents):
        table = fact_table(spark, f"{tmp_path}/facts")
        report_df = redeliveries.load_distinct_content(
            make_landing_files_df(spark, contents), table, f"{tmp_path}/ledger"
        )
        return sorted(collect_tuples(report_df))

    # Crash after the ledger commit but before the fact table commit. The file is absent from later runs.
    with crash_before_commit(2), pytest.raises(SimulatedCrash):
        load({"lost.csv": make_csv_export(1)})
    contents = {"m.csv": make_csv_export(1), "n.csv": make_csv_export(1)}
    assert load(contents) == [
        ("m.csv", "INSERTED", None, 1),
        ("n.csv", "DUPLICATE", "m.csv", 0),
    ]
    assert load(
        contents | {"a.csv": make_csv_export(1), "b.csv": make_csv_export(2)}
    ) == [
        ("a.csv", "DUPLICATE", "m.csv", 0),
        ("b.csv", "INSERTED", None, 1),
        ("m.csv", "SKIPPED", None, 0),
        ("n.csv", "DUPLICATE", "m.csv", 0),
    ]
    assert stored(spark, f"{tmp_path}/facts") == [("b.csv", 2), ("m.csv", 1)]


def test_reload_rewrites_only_affected_parts_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path)
    table = fact_table(spark, path)
    table.write(
        make_facts_df(
            spark, [fact("2025-06-01", 1.0, source_file_name="untouched.csv")]
        )
    )
    [unaffected_part] = table.parts
    file_names = ("fixed.csv", "broken.csv", "emptied.csv")
    rows = [
        fact(day, 2.0, source_file_name=name)
        for name in file_names
        for day in ("2025-06-01", None)
    ]
    table.write(make_facts_df(spark, rows))
    rows_before = stored(spark, path)
    contents = {
        "fixed.csv": make_csv_export(7),
        "broken.csv": "junk",
        "emptied.csv": HEADER,
        "new.csv": make_csv_export(9),
    }
    files_df = make_landing_files_df(spark, contents)

    with crash_before_commit(1), pytest.raises(SimulatedCrash):
        redeliveries.reload_files(files_df, table)
    assert stored(spark, path) == rows_before
    for _ in range(2):
        redeliveries.reload_files(files_df, table)
        assert stored(spark, path) == [
            ("broken.csv", 2),
            ("broken.csv", 2),
            ("fixed.csv", 7),
            ("untouched.csv", 1),
        ]
    assert unaffected_part in table.parts
    assert collect_tuples(
        table.read().filter("load_date > '2025-07-02'").select("source_file_name")
    ) == [("fixed.csv",)]


def test_status_and_digest_are_independent_of_source_and_chunk_size(spark, tmp_path):
    content = " \n" * 2**20 + make_csv_export(*range(200))
    table = fact_table(spark, f"{tmp_path}/facts")
    first_report_df = redeliveries.load_distinct_content(
        make_landing_files_df(spark, {"a.csv": content}), table, f"{tmp_path}/ledger"
    )
    assert collect_tuples(first_report_df) == [("a.csv", "INSERTED", None, 200)]
    (tmp_path / "b.csv").write_text(content)
    for chunk_bytes in (2**12, 2**22):
        folder = LandingFolder(spark, tmp_path, chunk_bytes)
        rerun_report_df = redeliveries.load_distinct_content(
            folder, table, f"{tmp_path}/ledger"
        )
        assert collect_tuples(rerun_report_df) == [("b.csv", "DUPLICATE", "a.csv", 0)]
        assert collect_tuples(loading.prepare_load(folder, table).report) == [
            ("b.csv", "INSERTED", 200, None)
        ]


def test_oversized_record_is_reported_as_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("spendmill.sources.landing._LONGEST_TEXT", 1000)
    (tmp_path / "a.csv").write_text(make_csv_export(1) + '\n"' + "x\n" * 1000)
    [(*_, error)] = collect_tuples(
        load_files(
            LandingFolder(spark, tmp_path, 200), fact_table(spark, f"{tmp_path}/t")
        ).report
    )
    assert error == "a quote never closes, or a record is too long to hold"


def make_table_from_existing_data(spark, tmp_path, rows) -> StoredTable:
    make_facts_df(spark, rows).write.parquet(f"{tmp_path}/old")
    return fact_table(spark, f"{tmp_path}/facts", adopt=f"{tmp_path}/old")


def test_reload_of_adopted_data_writes_only_corrected_rows(spark, tmp_path):
    table = make_table_from_existing_data(
        spark,
        tmp_path,
        [fact("2025-06-01", source_file_name=f"{i % 50}.csv") for i in range(500)],
    )
    for previous_row_count in (10, 1):
        report_df = redeliveries.reload_files(
            make_landing_files_df(spark, {"7.csv": make_csv_export(3)}), table
        )
        assert [row[:4] for row in collect_tuples(report_df)] == [
            ("7.csv", "REPLACED", previous_row_count, 1)
        ]
    assert spark.read.parquet(f"{table.path}/data").count() == 2
    assert len(stored(spark, table.path)) == 491

    redeliveries.reload_files(make_landing_files_df(spark, {"8.csv": HEADER}), table)
    assert collect_tuples(
        load_files(
            make_landing_files_df(spark, {"8.csv": make_csv_export(1)}), table
        ).report
    ) == [("8.csv", "INSERTED", 1, None)]


@pytest.mark.parametrize(
    "as_source",
    [lambda table: table, StoredTable.read],
    ids=["by version", "by load time"],
)
def test_daily_refresh_retracts_superseded_values(spark, tmp_path, as_source):
    def refresh_and_collect() -> list[tuple]:
        daily_table = upkeep.refresh_daily(
            as_source(table), f"{tmp_path}/daily", ["account"]
        )
        return collect_tuples(
            daily_table.read().selectExpr("row_count", "double(spend)")
        )

    table = fact_table(spark, f"{tmp_path}/facts")
    load_files(make_landing_files_df(spark, {"a.csv": make_csv_export(10)}), table)
    assert refresh_and_collect() == [(1, 10)]
    for content, expected in (
        (make_csv_export(7), [(1, 7)]),
        (make_csv_export("", ""), [(2, None)]),
        (HEADER, []),
    ):
        redeliveries.reload_files(
            make_landing_files_df(spark, {"a.csv": content}), table
        )
        assert refresh_and_collect() == expected


def test_sync_recovers_from_crash_between_table_commits(spark, tmp_path):
    rows = [
        fact("2025-06-01", source_file_name="fixed.csv"),
        fact("2025-06-02", source_file_name="fixed.csv"),
    ]
    table = make_table_from_existing_data(
        spark, tmp_path, [*rows, fact("2025-06-03", source_file_name="broken.csv")]
    )
    files_df = make_landing_files_df(
        spark,
        {
            "fixed.csv": make_csv_export(7),
            "new.csv": make_csv_export(1),
            "broken.csv": "junk",
            "bad.csv": "",
        },
    )
    daily_path = f"{tmp_path}/daily"
    upkeep.refresh_daily(table, daily_path, [])
    with crash_before_commit(2), pytest.raises(SimulatedCrash):
        redeliveries.sync(files_df, table, daily_path, [])
    for _ in range(2):
        report_df = redeliveries.sync(files_df, table, daily_path, [])
        daily_df = (
            upkeep.daily_table(spark, daily_path, [])
            .read()
            .selectExpr("day(date)", "double(spend)")
        )
        assert sorted(collect_tuples(daily_df)) == [(1, 8), (3, 10)]
    assert [row[1] for row in sorted(collect_tuples(report_df))] == [
        "ERROR",
        "KEPT",
        "REPLACED",
        "REPLACED",
    ]


def test_reconcile_compares_rows_as_multisets(spark):
    spends_by_file = {
        "same.csv": [0.0, 2.0],
        "swapped.csv": [1.0, 3.0],
        "emptied.csv": [None],
        "broken.csv": [1.0],
    }
    facts = [
        fact("2025-06-01", spend, source_file_name=name)
        for name, spends in spends_by_file.items()
        for spend in spends
    ]
    contents = {
        "same.csv": make_csv_export(2, "(0)"),
        "swapped.csv": make_csv_export(2, 2),
        "emptied.csv": HEADER,
        "broken.csv": "junk",
    }
    contents |= {"undated.csv": make_csv_export(0.1), "new.csv": make_csv_export(1)}
    facts = make_facts_df(
        spark, [*facts, fact(None, 0.3, source_file_name="undated.csv")]
    )
    assert_same_rows(
        [
            (row[0], *row[7:])
            for row in collect_tuples(
                redeliveries.reconcile(make_landing_files_df(spark, contents), facts)
            )
        ],
        [
            ("swapped.csv", "changed", 2, 2, 0.0, 0),
            ("emptied.csv", "warehouse_only", 0, 1, 0.0, -1),
            ("broken.csv", "invalid", None, None, None, None),
            ("undated.csv", "file_only", 1, 0, 0.1, 1),
            ("undated.csv", "warehouse_only", 0, 1, -0.3, -1),
        ],
    )
