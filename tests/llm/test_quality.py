import re
from collections import Counter

from spendmill.llm import queries
from spendmill.llm.quality import QualityRules, apply_quality_rules, text_statistics
from tests.llm.corpus import (
    make_edge_case_texts,
    make_random_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate, make_df, collect_tuples

SCHEMA = "doc_id bigint, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_report_matches_reference_statistics(spark, medium_dir):
    report = sorted(collect_tuples(queries.quality_report(spark, medium_dir)))
    assert [row[:6] for row in report] == [
        (doc_id, *statistics(text))
        for doc_id, text in read_document_texts(medium_dir).items()
    ]
    for (
        _,
        n_words,
        _,
        _,
        _,
        n_repeat_words,
        base_failed,
        kept,
        _,
        _,
        depleted,
    ) in report:
        assert base_failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words)
        assert kept == (not base_failed and not depleted)
    assert sum(row[7] for row in report) > 0.98 * sum(not row[6] for row in report)


def test_text_statistics_handles_edge_case_texts(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\n \n \nx\r\n<#>",
        *make_edge_case_texts(1000, 60),
    ]
    actual = evaluate(spark, text_statistics, [None, *texts])
    assert [tuple(row.values()) for row in actual] == [
        (0, 0, 0, 0, 0),
        *map(statistics, texts),
    ]


def test_line_frequency_counts_distinct_documents_per_host(spark, as_if_large):
    def make_pages(host, count, line):
        return [
            (host, f"{make_random_text(f'{host}{line}{n}', 4)}\n{line.format(n)}")
            for n in range(count)
        ]

    rows = [
        *make_pages("big", 7, "Page {} of this  SITE"),
        *make_pages("big", 6, "at the limit"),
        *make_pages("big", 20, ""),
        *make_pages("big", 1, "page 1 of this site\npage 2 of this site"),
        *make_pages("big", 1, "copied") * 30,
        *make_pages("small", 3, "a large share"),
        *make_pages("small", 2, "page {} of this site"),
        *make_pages(None, 3, "no host"),
    ]
    rules = QualityRules(
        min_words=1,
        max_line_docs=6,
        max_line_share=0.3,
        min_line_docs=3,
        min_remaining_words=4,
    )
    result = apply_quality_rules(
        make_df(
            spark, SCHEMA, [(n, text, host) for n, (host, text) in enumerate(rows)]
        ),
        rules,
    )
    actual = collect_tuples(
        result.orderBy("doc_id").select("n_removed_lines", "kept", "text")
    )
    expected_removed = [1] * 7 + [0] * 26 + [2] + [0] * 30 + [1] * 3 + [0] * 2 + [1] * 3
    assert [row[0] for row in actual] == expected_removed
    assert [n for n, row in enumerate(actual) if not row[1]] == [*range(7), 33]
    assert [row[2] for row in actual] == [
        text.split("\n")[0] if n else text
        for (_, text), n in zip(rows, expected_removed)
    ]


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(0, 100_000)
    repetitive_text = "to and fro " * 30_000
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, long_text, "a"),
        (3, repetitive_text, "a"),
        (3, repetitive_text, "a"),
    ]
    result = apply_quality_rules(
        with_conflicting_columns(
            make_df(spark, SCHEMA, rows), "kept", "host", "numbers"
        )
    )
    actual = collect_tuples(
        result.select(
            "doc_id", "text", "source", "n_words", "n_repeat_words", "kept", "host"
        )
    )
    expected_stats = [
        (0, 0, False),
        (0, 0, False),
        (100_000, 0, True),
        *[(90_000, 90_000, False)] * 2,
    ]
    assert_same_rows(
        actual, [(*row, *stats, "extra") for row, stats in zip(rows, expected_stats)]
    )
    assert apply_quality_rules(make_df(spark, SCHEMA, [])).count() == 0
