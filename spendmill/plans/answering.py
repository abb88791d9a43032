"""Answer analysts' KPI requests and natural-language questions."""

from pyspark.sql import DataFrame, SparkSession

from spendmill.operators import (
    answer_documents,
    periods,
    questions,
    requests,
    summaries,
)
from spendmill.operators.skew import spread
from spendmill.sources.datasets import read_facts, read_table
from spendmill.sources.scratch import materialize, resolve_work_folder
from spendmill.sources.stored_table import save_table


def _read_ask_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ask_requests")


def validate_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each KPI request's arguments without running it.

    Returns one row per request with its mode and status (ok, bad_date, bad_range or bad_group_by). Valid requests also
    include their dates and dimensions, with defaults applied.
    """
    return requests.resolve_requests(
        read_table(spark, data_dir, "metric_requests"), read_facts(spark, data_dir)
    )


def answer_metric_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Answer a batch of KPI requests, each with its own mode, dates and dimensions.

    Returns five rows per request and group. Rejected requests are written to `<work_dir>/refused_requests` with the
    rejection reason.
    """
    facts = read_facts(spark, data_dir)
    date_range = periods.date_span(facts)
    resolved = materialize(
        requests.resolve_requests(
            read_table(spark, data_dir, "metric_requests"), facts, date_range
        )
    )
    save_table(
        requests.get_rejected_requests(resolved),
        f"{resolve_work_folder(spark, work_dir)}/refused_requests",
    )
    return requests.answer(resolved, facts, date_range)


def question_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect English or Spanish questions that ask to compare CAC or ROAS over the last and prior 30 days.

    Returns one row per request with its question, a flag for each of the four intent components, and a status of
    matched, unmatched or missing.
    """
    ask_requests = spread(_read_ask_requests(spark, data_dir), "request_id")
    return questions.with_intent(ask_requests).select(
        "request_id", "question", *questions.FLAGS, "status"
    )


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer submitted questions using keyword-based intent matching.

    A matched question yields five comparison rows as of the day it was asked. Any other yields one row with a hint.
    """
    return questions.answer(
        _read_ask_requests(spark, data_dir), read_facts(spark, data_dir)
    )


def build_summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an LLM prompt to summarize the comparison table for each matched question."""
    return questions.summary_prompts(
        _read_ask_requests(spark, data_dir), read_facts(spark, data_dir)
    )


def summarize_kpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize CAC and ROAS changes in one or two sentences per matched question, in the question's language."""
    return summaries.summarize(
        _read_ask_requests(spark, data_dir), read_facts(spark, data_dir)
    )


def build_answer_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a JSON answer per question: anchor date, KPI records, prompts and summary, or the reason it has no answer.

    Returns one row per request. The documents are also written to `<work_dir>/answer_documents/current`.
    """
    path = f"{resolve_work_folder(spark, work_dir)}/answer_documents"
    return answer_documents.write_answer_documents(
        _read_ask_requests(spark, data_dir), read_facts(spark, data_dir), path
    )


def unmatched_question_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 most frequent unmatched questions and their missing intent components, to guide keyword tuning."""
    return questions.most_frequent_unmatched(_read_ask_requests(spark, data_dir))
