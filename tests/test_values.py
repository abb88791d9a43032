"""Test the field parsers and formatters on known cases, and on random input against a pure Python reference."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spendmill.functions import dates, file_names, formatting, measures, values
from tests.support import evaluate, make_df, settings, collect_tuples, utc


def check(spark, func, cases: dict, input_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, func, cases, input_type))) == cases


@pytest.fixture(params=["true", "false"], autouse=True)
def in_and_out_of_ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_money(spark):
    amounts = {
        "$1,234.50": 1234.5,
        " 1,234.50 USD": 1234.5,
        "12,50 €": 1250,
        "1e5": 15,
        ".5": 0.5,
        "7.": 7,
        "-$ 3": -3,
    }
    parenthesized = {
        "($1,234.50)": -1234.5,
        "\u00a0(5)\n": -5,
        "(5\n)": -5,
        "($-5)": -5,
        "$(5)": 5,
        "(5": 5,
        "(0)": 0,
    }
    invalid = dict.fromkeys(
        [
            "12-34",
            "1.2.3",
            "1,234-",
            "--5",
            "-",
            ".",
            "-.",
            "()",
            "",
            "N/A",
            "1.#IND",
            "１２",
            None,
        ]
    )
    check(spark, values.parse_money, amounts | parenthesized | invalid)


def test_parse_count(spark):
    basic = {"1": 1, " 12\t": 12, "1e3": 1000, "-7": -7, "+4": 4, "1.": 1, ".6": 1}
    basic |= {"0" * 50 + "9": 9, "0e999999999999": 0}
    rounding = {"2.5": 2, "3.5": 4, "-2.5": -2, "25E-1": 2}
    rounding |= {"2.5" + "0" * 30 + "1": 3, "3.4" + "9" * 30: 3, "1e-99999999999": 0}
    boundaries = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    boundaries |= {f"{-(2**63)}.5": -(2**63), f"{2**53 + 1}.0": 2**53 + 1}
    invalid = dict.fromkeys(
        [
            "1,234",
            "1_000",
            "0x10",
            "3d",
            "True",
            "N/A",
            "nan",
            "",
            ".",
            "e5",
            "\u00a012",
            "１２",
            None,
        ]
    )
    out_of_range = dict.fromkeys(
        ["inf", " -Infinity ", "1e19", "1e999999999999", str(2**63), f"{2**63 - 1}.5"]
    )
    cases = basic | rounding | boundaries | invalid | out_of_range
    check(spark, values.parse_count, cases)
    overflows = {text: text in out_of_range for text in cases}
    check(
        spark,
        lambda text: values.count_overflows(text, values.parse_count(text)),
        overflows,
    )


def test_parse_count_matches_python_on_random_text(spark):
    def parse_count_in_python(text: str) -> int | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        rounded = Decimal(text).to_integral_value(ROUND_HALF_EVEN)
        return int(rounded) if -(2**63) <= rounded < 2**63 else None

    rng = random.Random(0)
    texts = [
        "".join(rng.choices("00123555599..e+- ", k=rng.randint(1, 9)))
        for _ in range(5000)
    ]
    check(
        spark, values.parse_count, {text: parse_count_in_python(text) for text in texts}
    )


def test_clean_name(spark):
    cases = {
        "  Two  Words ": "Two  Words",
        "\t\u00a0x\u3000\n": "x",
        "\u200bx": "\u200bx",
    }
    cases |= {" NA ": "NA", "  ": "", "na": "na"}
    check(
        spark,
        values.clean_name,
        cases | dict.fromkeys([None, "", *values.MISSING_TOKENS]),
    )
    check(
        spark,
        lambda text: values.clean_name(text, tokens=["?"]),
        {"NA": "NA", "?": None},
    )


def test_parse_date(spark, far_from_utc):
    day = date(2025, 3, 9)
    date_strings = [
        "2025-03-09",
        "2025-3-9",
        "2025-03-09 02:30:00",
        "2025/3/09",
        "03/9/2025",
        "20250309",
    ]
    valid = dict.fromkeys(date_strings, day)
    boundaries = {
        "1678-01-01": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
        "2024-02-29": date(2024, 2, 29),
    }
    out_of_range = [
        "1677-12-31",
        "2262-01-01",
        "2025-02-29",
        "13/01/2025",
        "2025-03-09 24:00:00",
        "2025-00-10",
    ]
    malformed = [
        " 2025-03-09",
        "2025-03-09\n",
        "2025-03-09T02:30:00",
        "2025-03",
        "2025039",
        "junk",
        "",
        None,
    ]
    check(
        spark,
        dates.parse_date,
        valid | boundaries | dict.fromkeys(out_of_range + malformed),
    )
    check(
        spark,
        lambda text: dates.parse_date(text, ["dd.MM.yyyy"]),
        {"09.03.2025": day, "09x03x2025": None},
    )
    with pytest.raises(ValueError, match="needs one each"):
        dates.parse_date(F.lit(""), ["yy-M-d"])


def test_utc_functions_ignore_session_time_zone(spark, far_from_utc):
    timestamp = utc("2025-03-09 02:30:59.999")
    days = {
        timestamp: date(2025, 3, 9),
        utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check(spark, dates.utc_day, days, "timestamp")
    check(spark, dates.utc_hour, {timestamp: utc("2025-03-09 02:00")}, "timestamp")
    check(
        spark,
        file_names.landed_name,
        {timestamp: "ads_spend_20250309_023059.csv"},
        "timestamp",
    )


def test_file_name_sanitization_and_csv_detection(spark):
    sanitized_names = {
        "a\\nb\tc.CsV": "abc.csv",
        'x/ñ <1>:"|?*\\.csv': "x/ 1.csv",
        " a.CSV ": "a.CSV",
        "\\én": "n",
        "é": "",
    }
    check(spark, file_names.safe_name, sanitized_names | {None: None})
    csv_cases = {
        "a.CSV": True,
        ".csv": True,
        "a.csv\n": False,
        "sub/a.csv": False,
        "a_csv": False,
        "a.csv.part": False,
    }
    check(spark, file_names.is_top_level_csv, csv_cases)


def test_number_formatting_matches_python_rounding(spark):
    rng = random.Random(0)
    numbers = [
        2.675,
        -7.005,
        0.125,
        0.005,
        0.00005,
        -0.00005,
        -1e-9,
        0.0,
        999.99996,
        1000.0,
    ]
    for digits in list(range(1, 15)) * 300:
        numbers.append(
            rng.randrange(-(10**digits), 10**digits, 5) / 10 ** rng.randint(3, 6)
        )
    check(
        spark,
        formatting.display_number,
        {x: f"{x:,.{4 if abs(x) < 1000 else 2}f}" for x in numbers},
        "double",
    )
    check(
        spark,
        formatting.signed_percent,
        {x: f"{x:+.2%}" for x in numbers} | {None: None},
        "double",
    )
    check(spark, formatting.signed_percent, {-0.0: "+0.00%"}, "double")


def test_sums_stay_exact_beyond_64_bits(spark):
    rng = random.Random(0)
    amounts = [
        Decimal(rng.randint(-(10**9), 10**11)).scaleb(-rng.choice([2, 4, 6]))
        for _ in range(5000)
    ]
    counts = [
        rng.choice([2**63 - 1, -(2**63), rng.randint(-5, 2**62)]) for _ in amounts
    ]
    rows = [*zip(map(float, amounts), counts), (None, None)]
    df = make_df(spark, "spend double, conversions bigint", rows).repartition(7)
    for input_df in (
        df,
        df.groupBy(F.col("conversions") % 9).agg(*measures.partial_sums(df)),
    ):
        [sums] = collect_tuples(input_df.agg(*measures.exact_sums(input_df)))
        assert tuple(map(Fraction, sums)) == (sum(amounts), sum(counts))


def test_exact_sums_preserve_small_amounts(spark):
    df = make_df(spark, "spend double, conversions bigint", [(0.0000004, 0)] * 1000)
    assert collect_tuples(df.agg(*measures.exact_sums(df))) == [(Decimal("0.0004"), 0)]


@pytest.mark.parametrize("figures", [(1e30, 1), (1.0, 2**63 - 1)])
def test_sum_overflow_never_returns_null(spark, figures):
    df = make_df(spark, "spend double, conversions bigint", [figures] * 2)
    with pytest.raises(Exception, match="too large to report"):
        df.agg(*measures.exact_sums(df)).select(
            *map(measures.reported, measures.ADDITIVE_MEASURES)
        ).collect()
    sums_df = df.agg(*measures.partial_sums(df))
    totals_df = sums_df.select(
        *[measures.control_total(sums_df, name) for name in measures.ADDITIVE_MEASURES]
    )
    assert collect_tuples(totals_df) == [
        (2 * figures[0], min(2 * figures[1], 2**63 - 1))
    ]
