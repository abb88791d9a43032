"""Column groups and table schemas shared by all jobs."""

DIMENSIONS = ("platform", "account", "campaign", "country", "device")
COUNTS = ("clicks", "impressions", "conversions")
MEASURES = ("spend", *COUNTS)

# The ten fields that every export must have.
FIELDS = ("date", *DIMENSIONS, *MEASURES)

# The natural key of a fact row. A later delivery with the same key restates it.
FACT_KEY = ("date", *DIMENSIONS)

# Campaign names are not unique across accounts, so a campaign needs a composite key.
CAMPAIGN = ("platform", "account", "campaign")

# Each fact row also has lineage columns: its load time and source file.
FILE_NAME = "source_file_name"
FACT_COLUMNS = (*FIELDS, "load_date", FILE_NAME)

FIELDS_SCHEMA = (
    "date date, platform string, account string, campaign string, country string, device string, "
    "spend double, clicks bigint, impressions bigint, conversions bigint"
)
FACT_SCHEMA = f"{FIELDS_SCHEMA}, load_date timestamp, source_file_name string"

STAGED_SCHEMA = (
    "row_id bigint, source_file_name string, landed_at timestamp, "
    + ", ".join(f"{field} string" for field in FIELDS)
)

COMPARISON_SCHEMA = (
    "metric string, current_value double, previous_value double, pct_change double"
)

EMBEDDING_SIZE = 48

TABLE_SCHEMAS = {
    "ads_spend": FACT_SCHEMA,
    "staged_rows": STAGED_SCHEMA,
    "landing_files": "file_path string, landed_at timestamp, content string",
    "uploads": "upload_id bigint, fetched_at timestamp, remote_name string, content string",
    "metric_requests": (
        "request_id bigint, requested_at timestamp, mode string, start_date string, end_date string, group_by string"
    ),
    "ask_requests": "request_id bigint, asked_at timestamp, body string",
    "questions": "question_id bigint, asked_at timestamp, question string, embedding array<float>",
    "question_labels": "question_id bigint, template_id bigint",
    "query_templates": (
        "template_id bigint, mode string, window_days int, group_by string, wording string, embedding array<float>"
    ),
}
