"""Edge-case variants of the input tables. All rows and texts added here are synthetic test data."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendmill.schema import TABLE_SCHEMAS
from tests.support import HEADER, make_csv_export, fact, utc

_NULLABLE_COLUMNS = {
    "ads_spend": HEADER.split(","),
    "staged_rows": HEADER.split(","),
    "landing_files": ["content"],
    "uploads": ["remote_name", "content"],
    "metric_requests": ["mode", "start_date", "end_date", "group_by"],
    "ask_requests": ["body"],
    "questions": ["question", "embedding"],
    "question_labels": ["template_id"],
    "query_templates": ["group_by"],
}

_MULTILINE_VALUES = ["two\nlines", "crlf\r\nend", "cr\rend"]
EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'say "hi"',
    "a,b",
    *_MULTILINE_VALUES,
    "back\\slash",
    "🚀",
    "～",
    "#1",
]

EDGE_CASE_FILES = {
    "carriage_returns.csv": make_csv_export(1, 2).replace("\n", "\r"),
    "blank_lines.csv": "\n \t\n"
    + make_csv_export(3, 4).replace("\n", "\n\n  \r\n")
    + "\n\t",
    "_underscore.csv": make_csv_export(5),
    "copy_a.csv": make_csv_export(6),
    "copy_b.CSV": make_csv_export(6),
    "copy_with_mark.csv": "\ufeff" + make_csv_export(6),
    "header_only.csv": HEADER,
    "header_only_again.csv": HEADER,
    "only_mark.csv": "\ufeff",
    "open_header.csv": '"' + HEADER,
    "open_quote.csv": make_csv_export(7) + '\n2025-06-02,"never closed\nmore',
    "open_quote_again.csv": make_csv_export(7) + '\n2025-06-02,"never closed\nmore',
    "trailing_comma.csv": make_csv_export(8) + ",",
    "stray_quotes.csv": f'{HEADER}\n2025-06-01,5" disc,"a""b"tail"x,"",US\n""\n,,,\n',
    "junk_first_date.csv": f"{HEADER}\nN/A\nsoon\n6/3/2025\n20250604",
    "first_date_decides.csv": f"{HEADER}\nNULL\n6/3/2025\n2025-06-04",
    "infinite.csv": f"{HEADER}\n2025-06-01,a,b,c,d,e,1,-INF",
    "nested/deep.csv": make_csv_export(9),
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the source tables, injecting nulls, duplicates, edge cases and skew (a third of the rows on one key)."""
    rng = random.Random(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            row
            | {
                column: None
                for column in _NULLABLE_COLUMNS[name]
                if rng.random() < 0.03
            }
            for row in table.to_pylist()
        ]
        extra_rows = (
            _EDGE_CASE_GENERATORS[name](rows, rng)
            if name in _EDGE_CASE_GENERATORS
            else []
        )
        if (id_column := table.schema.names[0]).endswith("_id"):
            extra_rows = [
                row | {id_column: 10**12 + index}
                for index, row in enumerate(extra_rows)
            ]
        rows += extra_rows
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _make_fact_rows(rows, rng):
    hot_key_rows = [
        fact(
            "2025-07-20",
            rng.choice([1.5, 1.5, 1.5, 2.25, None]),
            rng.choice([3, 3, 3, None]),
            load_date=utc("2025-07-21") + timedelta(hours=rng.randrange(0, 800, 7)),
            source_file_name=f"hot_{min(rng.randrange(60), 20)}.csv",
        )
        for _ in range(len(rows) // 2)
    ]
    dimension_cases = [
        fact(
            day,
            600.0,
            4,
            platform=name,
            account=name,
            campaign=name,
            country=name,
            device=name,
        )
        for name in EDGE_CASE_NAMES
        for day in ("2025-06-15", "2025-07-25", "2025-08-05")
    ]
    measure_cases = [
        fact(day, spend, conversions, account=f"figures {spend} {conversions}")
        for spend in (None, -7.25, -0.0, 0.0, 0.0625, 2.675, 2_000_000.0)
        for conversions in (None, -2, 0, 1)
        for day in ("2025-07-10", "2025-08-10")
    ]
    date_outliers = [fact(date(2052, 1, 1)), fact(date(1999, 12, 31))]
    null_rows = [fact(None, None, None, source_file_name="header_only.csv")]
    return (
        hot_key_rows
        + dimension_cases
        + measure_cases
        + date_outliers
        + null_rows
        + rng.sample(rows, 50)
    )


def _make_staged_rows(rows, rng):
    hot_key_rows = [
        rng.choice(rows) | {"source_file_name": "hot.csv"}
        for _ in range(len(rows) // 2)
    ]
    return hot_key_rows + [rows[0] | {"spend": text} for text in ("0", "(0)", "-0.00")]


def _files(rows, rng):
    contents = EDGE_CASE_FILES | {"long.csv": make_csv_export(*range(4500))}
    return [
        {"file_path": name, "landed_at": utc("2025-08-24"), "content": text}
        for name, text in contents.items()
    ]


def _make_uploads(rows, rng):
    timestamps = [
        utc("2025-03-09 02:30:00") + timedelta(milliseconds=700 * index)
        for index in range(len(EDGE_CASE_FILES))
    ]
    return [
        {
            "fetched_at": timestamp,
            "remote_name": rng.choice(EDGE_CASE_NAMES + ["a\\\\nb.CSV ", "é\\t.CsV"]),
            "content": content,
        }
        for timestamp, content in zip(
            timestamps + timestamps[:3],
            [*EDGE_CASE_FILES.values(), None, "", make_csv_export(1)],
        )
    ]


def _make_metric_requests(rows, rng):
    dates = [
        None,
        "",
        "2025-6-1",
        "2025-07-31",
        "2025-02-30",
        "1990-01-01",
        "2060-12-31",
    ]
    dates += [" 2025-06-01", "2025-06-01\n"]
    groupings = [None, "", " , ", "device,\u00a0platform,device", "account", "Account"]
    single_mode_requests = [
        rng.choice(rows)
        | {
            "mode": "SINGLE",
            "start_date": rng.choice(dates),
            "end_date": rng.choice(dates),
            "group_by": group_by,
        }
        for group_by in groupings * 8
    ]
    request_predating_data = rows[0] | {"mode": None, "requested_at": utc("1980-01-01")}
    return (
        single_mode_requests
        + [request_predating_data]
        + [rows[0] | {"mode": "compare"}] * 40
    )


def _make_ask_requests(rows, rng):
    question = "Compare CAC, last 30 vs prior 30, 100%s"
    bodies = [f'{{"question": " ", "q": "{question}"}}', f'{{"q": "{question}"}} x']
    bodies += [f'{{"question": true, "q": "{question}"}}', ""]
    hot_key_request = {"body": f'{{"q": "{question}"}}'}
    duplicates = [rows[0] | hot_key_request] * (len(rows) // 2)
    return (
        [rows[0] | {"body": body} for body in bodies]
        + duplicates
        + [hot_key_request | {"asked_at": utc("1980-01-01")}]
    )


def _make_questions(rows, rng):
    valid_row = next(
        row
        for row in rows
        if row["question"] and row["embedding"] and any(row["embedding"])
    )
    invalid_embeddings = [
        [],
        [1.0] * 47,
        [0.0] * 48,
        *([value] + [1.0] * 47 for value in (None, float("nan"), float("inf"))),
    ]
    return [
        valid_row | {"embedding": embedding} for embedding in invalid_embeddings
    ] + [valid_row] * (len(rows) // 2)


def _make_templates(rows, rng):
    return [rows[0], rows[1] | {"embedding": [0.0] * 48, "wording": "?!"}]


_EDGE_CASE_GENERATORS = {
    "ads_spend": _make_fact_rows,
    "staged_rows": _make_staged_rows,
    "landing_files": _files,
    "uploads": _make_uploads,
    "metric_requests": _make_metric_requests,
    "ask_requests": _make_ask_requests,
    "questions": _make_questions,
    "query_templates": _make_templates,
}
