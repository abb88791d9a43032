"""Test intent detection, summaries and request rejection. All requests are synthetic; some are intentionally malformed."""

import json
import random
from spendmill.operators import summaries
from spendmill.plans import answering
from spendmill.plans.answering_sql import ANSWER_QUESTIONS, VALIDATE_METRIC_REQUESTS
from spendmill.schema import TABLE_SCHEMAS
from spendmill.sources.stored_table import StoredTable
from tests.support import (
    assert_same_rows,
    fact,
    make_facts_df,
    make_df,
    fetch_sql_rows,
    collect_tuples,
    utc,
)

ENGLISH_QUESTION = "Compare CAC and ROAS for last 30 days vs prior 30 days."
SPANISH_QUESTION = "Comparar CAC de los últimos 30 días con los anteriores 30"


def make_ask_requests_df(spark, questions, request_date: str = "2025-08-01"):
    rows = [
        (request_id, utc(request_date), json.dumps({"question": question}))
        for request_id, question in enumerate(questions)
    ]
    return make_df(spark, TABLE_SCHEMAS["ask_requests"], rows)


def test_summaries_reflect_metrics_and_question_language(spark):
    def summarize(rows, questions) -> list[str]:
        result_df = summaries.summarize(
            make_ask_requests_df(spark, questions), make_facts_df(spark, rows)
        )
        return [
            summary
            for _, summary in sorted(
                collect_tuples(result_df.select("request_id", "summary"))
            )
        ]

    lower_cac_rows = [fact("2025-06-30", 100.0, 5), fact("2025-05-31", 100.0, 4)]
    assert summarize(
        lower_cac_rows, [ENGLISH_QUESTION, SPANISH_QUESTION, "lunch?"]
    ) == [
        "In the 30 days to 2025-06-30, compared with the 30 days before, CAC fell 20.00% to 20.00 and "
        "ROAS rose 25.00% to 5.00. "
        "Efficiency improved, as conversions changed by +25.00% while spend changed by +0.00%.",
        "En los 30 días hasta el 2025-06-30, frente a los 30 anteriores, el CAC bajó un 20.00% hasta 20.00 y "
        "el ROAS subió un 25.00% hasta 5.00. "
        "La eficiencia mejoró, pues las conversiones variaron un +25.00% y el gasto un +0.00%.",
    ]
    [no_change_summary] = summarize(
        [fact("2025-06-30"), fact("2025-05-31")], [ENGLISH_QUESTION]
    )
    assert no_change_summary.endswith("CAC held at 10.00 and ROAS held at 10.00.")
    [no_baseline_summary] = summarize(lower_cac_rows[:1], [ENGLISH_QUESTION])
    assert no_baseline_summary.endswith(
        "CAC cannot be compared and ROAS cannot be compared."
    )


def test_summary_matches_answer_for_each_matched_question(spark, odd_dir):
    result_df = answering.summarize_kpi_changes(spark, odd_dir)
    expected = fetch_sql_rows(
        odd_dir,
        f"""SELECT request_id, anchor_date,
            max(pct_change) FILTER (metric = 'CAC'), max(pct_change) FILTER (metric = 'ROAS')
        FROM ({ANSWER_QUESTIONS}) WHERE status = 'matched' GROUP BY ALL""",
    )
    assert_same_rows(collect_tuples(result_df.drop("language", "summary")), expected)


def test_rejected_requests_are_stored_with_reason(spark, odd_dir, tmp_path):
    answering.answer_metric_requests(spark, odd_dir, str(tmp_path))
    rejected_rows = collect_tuples(
        StoredTable(spark, f"{tmp_path}/refused_requests").read()
    )
    expected = fetch_sql_rows(
        odd_dir,
        f"SELECT request_id, status FROM ({VALIDATE_METRIC_REQUESTS}) WHERE status <> 'ok'",
    )
    assert_same_rows([row[:2] for row in rejected_rows], expected)
    assert len({reason for *_, reason in rejected_rows if reason}) == 3
