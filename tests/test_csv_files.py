"""Test CSV parsing against Python's csv module. All file contents are synthetic; some are intentionally malformed."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from spendmill.functions import csv_text
from spendmill.operators import csv_files
from spendmill.sources.landing import LandingFolder
from tests.odd_tables import EDGE_CASE_FILES
from tests.support import (
    HEADER,
    evaluate,
    make_csv_export,
    make_landing_files_df,
    collect_tuples,
)


def python_records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def python_finds_open_quote(text: str) -> bool:
    return python_records(text + "\nend")[-1] != ["end"]


def test_parsing_matches_python_csv_on_random_text(spark):
    rng = random.Random(0)
    characters = ['"', '"', ",", ",", "\n", "\r", "a", "\\", "🚀"]
    texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 16))) for _ in range(8000)
    ]
    assert evaluate(spark, csv_text.ends_inside_quotes, texts) == list(
        map(python_finds_open_quote, texts)
    )
    valid_texts = [text for text in texts if not python_finds_open_quote(text)]
    parsed = evaluate(
        spark,
        lambda text: F.transform(csv_text.records(text), csv_text.fields),
        valid_texts,
    )
    assert parsed == list(map(python_records, valid_texts))


def test_chunking_random_text_preserves_records(spark):
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\ufeff",
        "🚀",
        "a" * 30,
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 40))) for _ in range(4000)]
    chunked_texts = evaluate(spark, lambda text: csv_text.pieces(text, 8), texts)
    assert list(map("".join, chunked_texts)) == texts and sum(
        map(len, chunked_texts)
    ) > 2 * len(texts)
    actual = evaluate(
        spark,
        lambda chunks: F.flatten(F.transform(chunks, csv_text.records)),
        chunked_texts,
        "array<string>",
    )
    assert actual == evaluate(spark, csv_text.records, texts)


def test_large_field_is_not_truncated(spark):
    name = 'line "one",\n' * 200_000
    content = f'{HEADER}\n2025-06-01,"{name.replace('"', '""')}"'
    assert collect_tuples(
        csv_files.parse_valid_records(
            make_landing_files_df(spark, {"a.csv": content})
        ).select("platform")
    ) == [(name,)]


def test_header_is_detected_after_leading_blank_lines(spark):
    files_df = make_landing_files_df(
        spark, {"a.csv": " \n" * csv_files.CHUNK_SIZE + make_csv_export(7)}
    )
    assert collect_tuples(
        csv_files.parse_valid_records(files_df).select("record_no", "spend")
    ) == [(1, "7")]


def test_fields_are_matched_by_name(spark):
    content = (
        '\ufeff"spend", date ,note,'
        + HEADER
        + '\r\n5,2025-06-01,"a, b",ignored,Search\r\n'
    )
    [record] = collect_tuples(
        csv_files.parse_valid_records(make_landing_files_df(spark, {"a.csv": content}))
    )
    assert record == (
        "a.csv",
        1,
        "2025-06-01",
        "Search",
        None,
        None,
        None,
        None,
        "5",
        None,
        None,
        None,
    )


def test_header_report(spark):
    contents = {
        "plain.csv": HEADER,
        "drift.csv": f'spend,"x,y",{HEADER}',
        "few.csv": "Date,spend",
        "null.csv": None,
    }
    header_without_spend = HEADER.replace("spend,", "")
    assert sorted(
        collect_tuples(csv_files.header_report(make_landing_files_df(spark, contents)))
    ) == [
        ("drift.csv", 12, "", 2, True, True),
        ("few.csv", 2, header_without_spend, 1, False, False),
        ("null.csv", 0, HEADER, 0, False, False),
        ("plain.csv", 10, "", 0, True, False),
    ]


@pytest.mark.parametrize("piece_bytes", [128, 1000])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)

    def make_random_export() -> str:
        buffer = io.StringIO()
        lengths = [0, 3, 3, 20, 20, 700]
        rows = [
            [
                "".join(rng.choices('ab"é,\n\r ', k=rng.choice(lengths)))
                for _ in range(4)
            ]
            for _ in range(40)
        ]
        csv.writer(buffer).writerows(rows)
        return f'\ufeff"note,",{HEADER}\n' + buffer.getvalue() + 'a 5" disc,x\n' * 30

    contents = EDGE_CASE_FILES | {
        f"random_{i}.csv": make_random_export() for i in range(6)
    }
    contents |= {
        "late_open_quote.csv": make_csv_export(*range(90)) + '\n"' + "x\n" * 900,
        "empty.csv": "",
    }
    contents = {name: content for name, content in contents.items() if "/" not in name}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())

    def collect_ordered_records(files_df):
        return collect_tuples(
            csv_files.parse_valid_records(files_df)
            .orderBy("file_name", "record_no")
            .drop("record_no")
        )

    folder = LandingFolder(spark, tmp_path, piece_bytes)
    chunks_df = folder.read(folder.listing())
    assert chunks_df.count() > 5 * len(contents)
    expected = collect_ordered_records(make_landing_files_df(spark, contents))
    assert len(expected) > 400 and collect_ordered_records(chunks_df) == expected
