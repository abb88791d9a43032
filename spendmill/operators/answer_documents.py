"""Build a complete JSON response for each submitted question, ready for a service to return."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.measures import METRICS, compute_kpis, relative_change
from spendmill.operators.questions import Anchored, message, prompt
from spendmill.operators.reports import with_markdown
from spendmill.operators.summaries import with_localized_summary, with_summaries
from spendmill.sources.exports import KEEP_NULLS
from spendmill.sources.folders import publish
from spendmill.sources.scratch import materialize

# System prompt and sampling temperature for the language model. Clients match on both values.
SYSTEM_PROMPT = (
    "You are a friendly but precise marketing analyst. Explain KPI changes factually using the table provided. "
    "Call out notable increases/decreases in CAC and ROAS, and mention any caveats."
)
TEMPERATURE = 0.5


def answer_documents(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return request_id, status, anchor_date, user_prompt and a JSON `document` for each request.

    A matched request's document has meta, data (the five KPI records), prompt_preview and answer, all built from one
    row of totals. An unmatched request gets meta and a message, and a request without a question gets only an error.
    """
    anchored = Anchored(requests, facts)
    current = compute_kpis()
    previous = compute_kpis("previous_")
    records = [
        _build_struct(
            metric=F.lit(metric),
            current_value=current[metric],
            previous_value=previous[metric],
            pct_change=relative_change(current[metric], previous[metric]),
        )
        for metric in METRICS
    ]
    daily_reports = with_markdown(
        with_summaries(anchored.sums.withColumn("data", F.array(*records)))
    )
    enriched_requests = with_localized_summary(anchored.join(daily_reports, "left"))

    status = F.col("status")
    is_matched = F.col("status") == "matched"
    meta = _build_struct(
        matched_intent=is_matched,
        mode=F.lit("compare"),
        anchor_date=F.col("anchor_date"),
        temperature=F.lit(TEMPERATURE),
    )
    preview = _build_struct(system=F.lit(SYSTEM_PROMPT), user=F.col("user_prompt"))
    document = (
        F.when(
            is_matched,
            _build_json(
                meta=meta,
                data=F.col("data"),
                prompt_preview=preview,
                answer=F.col("summary"),
            ),
        )
        .when(
            status == "unmatched",
            _build_json(
                meta=_build_struct(matched_intent=is_matched), message=message()
            ),
        )
        .otherwise(_build_json(error=message()))
    )
    with_prompts = enriched_requests.withColumn(
        "user_prompt", F.when(is_matched, prompt())
    )
    return with_prompts.select(
        "request_id", "status", "anchor_date", "user_prompt", document.alias("document")
    )


def write_answer_documents(
    requests: DataFrame, facts: DataFrame, path: str
) -> DataFrame:
    """Write the `answer_documents` to `<path>/current` as JSON Lines of request_id and document, and return them."""
    documents = materialize(answer_documents(requests, facts))
    lines = documents.select(
        F.format_string('{"request_id":%d,"document":%s}', "request_id", "document")
    )
    publish(requests.sparkSession, path, lines.write.text)
    return documents


def _build_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _build_json(**fields: Column) -> Column:
    return F.to_json(_build_struct(**fields), KEEP_NULLS)
