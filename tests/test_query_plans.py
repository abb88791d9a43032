"""Test that physical plans include the optimizations that keep jobs efficient on large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spendmill import fact_table, single_report
from spendmill.operators import audits, restatements, upkeep
from spendmill.operators.skew import Lookup, aggregate_by_key_range
from spendmill.plans import answering, cleaning, loading, reporting, streams
from spendmill.sources.datasets import read_facts
from tests.support import fact, make_facts_df, settings, collect_tuples


def get_query_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "9999"}):
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("job", [reporting.kpi_compare, reporting.kpi_single])
def test_core_reports_scan_once_with_column_pruning_and_date_pushdown(
    spark, small_dir, job
):
    plan = get_query_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    assert "ReadSchema: struct<date:date,spend:double,conversions:bigint>" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,.*LessThanOrEqual\(date,", plan
    )


def test_date_range_prunes_month_partitions(spark, tmp_path):
    table = fact_table(spark, str(tmp_path))
    table.write(make_facts_df(spark, [fact("2025-05-01"), fact("2025-06-20")]))
    plan = get_query_plan(single_report(table.scan(), "2025-06-15", "2025-06-30").rows)
    assert re.search(
        r"PartitionFilters: .*date_month#\d+ >= 2025-06-01.*date_month#\d+ <= 2025-06-30",
        plan,
    )


def test_version_history_uses_one_shuffle_and_one_sort(spark, small_dir):
    plan = get_query_plan(
        restatements.build_version_history(read_facts(spark, small_dir))
    )
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1600, True), (1599, False)])
def test_lookup_broadcast_depends_only_on_measured_size(spark, limit, is_broadcast):
    with settings(spark, {"spark.spendmill.broadcastBytes": str(limit)}):
        joined_df = Lookup(spark.range(100), ["id"]).join(spark.range(10))
    assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast


def test_rank_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(reporting.top_campaigns_by_roas(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.check_file_headers,
        cleaning.clean_staged_rows,
        reporting.kpi_compare_backfill,
        reporting.kpi_as_known_at,
        answering.build_summary_prompts,
    ],
)
def test_jobs_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_dir, job
):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", get_query_plan(job(spark, small_dir))
    )


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_range_partition_count_scales_with_rows_excluding_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("spendmill.operators.skew._RANGE_ROWS", 100)
    skewed_df = spark.range(3000).selectExpr("if(id < 1000, id, NULL) AS key")
    with settings(spark, {"spark.spendmill.hotKeyRows": "20"}):
        counts_df = aggregate_by_key_range(skewed_df, ["key"], F.count("*"))
    assert re.search(
        r"rangepartitioning\(key#\w+ ASC NULLS FIRST, 10\)", get_query_plan(counts_df)
    )
    assert dict(collect_tuples(counts_df)) == dict.fromkeys(range(1000), 1) | {
        None: 2000
    }


def test_large_upsert_shuffles_once_and_avoids_merge_on_read(
    spark, tmp_path, write_plans
):
    facts_df = make_facts_df(
        spark,
        [
            fact("2025-05-01", 1.0),
            fact("2025-06-01", 2.0),
            fact("2025-06-02", 3.0, device=None),
        ],
    )
    table = restatements.open_current_table(spark, str(tmp_path), facts_df)
    with settings(spark, {"spark.spendmill.broadcastBytes": "0"}):
        table.upsert(
            make_facts_df(
                spark, [fact("2025-06-02", 4.0, device=None), fact("2025-06-03", 5.0)]
            )
        )
    assert max(plan.count("Exchange") for plan in write_plans) == 1
    assert table.stored.read().count() == 4
    action_by_spend = dict(
        collect_tuples(table.read_with_actions().select("spend", "action"))
    )
    assert action_by_spend == {
        1.0: "kept",
        2.0: "kept",
        4.0: "updated",
        5.0: "inserted",
    }


def test_compaction_uses_one_shuffle(spark, tmp_path, write_plans):
    facts_df = make_facts_df(
        spark, [fact("2025-06-01", 0.0), fact("2025-06-01", -0.0), fact(None, 1.0)]
    )
    assert sorted(
        collect_tuples(
            upkeep.compact(facts_df, str(tmp_path)).select("spend", "copies")
        )
    ) == [(0.0, 2), (1.0, 1)]
    assert [plan.count("Exchange") for plan in write_plans] == [1]


def test_stream_writes_current_rows_with_one_shuffle(spark, tmp_path, write_plans):
    facts_df = make_facts_df(
        spark,
        [fact("2025-06-01", 1.0), fact("2025-06-01", 2.0), fact("2025-06-02", 4.0)],
    )
    facts_df.write.save(f"{tmp_path}/ads_spend.parquet")
    monthly_df = streams.stream_restated_kpis(spark, str(tmp_path), f"{tmp_path}/work")
    assert collect_tuples(monthly_df.select("key_count", "spend")) == [(2, 6.0)]
    assert write_plans[0].count("Exchange") == 1


def test_double_count_audit_sorts_only_after_range_partitioning(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr("spendmill.operators.skew._RANGE_ROWS", 500)
    plan = get_query_plan(audits.audit_double_counting(read_facts(spark, small_dir)))
    assert plan.count("Sort ") == 1 and plan.index("Sort ") < plan.index(
        "Exchange rangepartitioning"
    )
