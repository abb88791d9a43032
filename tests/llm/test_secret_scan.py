"""All credentials in this module are synthetic test data."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from spendmill.llm import queries
from spendmill.llm.secret_scan import (
    ENTROPY_RULES,
    SecretRules,
    find_secrets,
    meets_entropy_threshold,
    redact_secrets,
    secret_spans,
)
from tests.llm.corpus import (
    make_docs_df,
    make_docs_df_from_rows,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate, collect_tuples

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
KINDS = ("assign", "access", "hex")
RANDOM_KEY = "q7Zr2LmX9vKp4TnB8wYc3HdF"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (*match.span(), 0)
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        (*match.span(), 1)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        (*match.span(), 2)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return [
        (KINDS[kind], start, end)
        for start, end, kind in sorted(spans, key=lambda span: (span[0], span[2]))
    ]


def collect_spans(spark, texts, rules=SecretRules()) -> list[list[tuple]]:
    spans_per_text = evaluate(spark, lambda text: secret_spans(text, rules), texts)
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_text
    ]


def test_secret_report_matches_reference_regex_scan(spark, medium_dir):
    report = {
        doc_id: rest
        for doc_id, *rest in collect_tuples(queries.secret_report(spark, medium_dir))
    }
    assert any(spans for *_, spans in report.values())
    for doc_id, text in read_document_texts(medium_dir).items():
        spans = [f"{kind}:{start}:{end}" for kind, start, end in pattern_spans(text)]
        *counts, digest, all_spans = report.pop(doc_id)
        assert counts == [
            sum(span.startswith(kind) for span in spans) for kind in KINDS
        ]
        assert digest == sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in all_spans.split(",") if span.startswith(KINDS)
        ] == spans
    assert not report


def test_patterns_match_leftmost_with_code_point_offsets(spark):
    parts = [
        "token",
        "API_key",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "Q9" * 7,
        "c0ffee12",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1500)] + [
        "token=secret: abcdefghijklmnop"
    ]
    assert collect_spans(spark, texts, SecretRules(entropies=())) == list(
        map(pattern_spans, texts)
    )


@pytest.mark.parametrize("rule", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_incremental_entropy_matches_per_window_entropy(spark, rule):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(1)
    alphabets = [rule.alphabet[: rng.randint(1, 40)] for _ in range(800)]
    runs = [
        "".join(rng.choices(alphabet, k=rng.randint(10, 70))) for alphabet in alphabets
    ]
    windows_per_run = [
        [
            run[start : start + rule.window]
            for start in range(len(run) - rule.window + 1)
        ]
        for run in runs
    ]
    expected = [
        any(compute_entropy(window) >= rule.min_bits - 1e-12 for window in windows)
        for windows in windows_per_run
    ]
    assert 100 < sum(expected) < 700
    assert (
        evaluate(spark, lambda run: meets_entropy_threshold(run, rule), runs)
        == expected
    )


def test_detects_random_keys_even_with_low_entropy_padding(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(rule.alphabet, k=40))
        for rule in ENTROPY_RULES
        for _ in range(200)
    ]
    assert sum(map(bool, collect_spans(spark, keys))) >= 0.99 * len(keys)
    padded = "A" * 300 + RANDOM_KEY + "A" * 300
    assert collect_spans(spark, [f"é {padded}."]) == [
        [("entropy_base64", 2, 2 + len(padded))]
    ]


def test_detects_short_standalone_keys_in_each_alphabet(spark):
    # These keys are synthetic test data.
    rng = random.Random(3)
    letter_sets = [
        "ABCDEF",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters,
    ]
    key_formats = [
        (letters + string.digits, length)
        for letters in letter_sets
        for length in (16, 19, 20, 24)
    ] * 200
    keys = [
        "".join(rng.choices(alphabet, k=length)) for alphabet, length in key_formats
    ]
    words = ["internationalization2025", "UNCOPYRIGHTABLES", "quickBrownFoxJumps"]
    spans_per_text = collect_spans(spark, keys + words)
    false_negatives = Counter(
        key_format
        for key_format, spans in zip(key_formats, spans_per_text)
        if not spans
    )
    assert max(false_negatives.values(), default=0) <= 12 and not any(
        spans_per_text[len(keys) :]
    )


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "docs/quick-brown-fox_jumps/overLazyDog2025",
        "QuickBrownFoxJumpsOverLazyDog",
        f"sha512-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    assert not any(collect_spans(spark, non_secrets)) and all(
        collect_spans(spark, non_secrets, SecretRules(allow_list=()))
    )
    custom_rules = SecretRules(allow_list=(f"^{RANDOM_KEY}$",))
    assert collect_spans(spark, [RANDOM_KEY, f"token={RANDOM_KEY}"], custom_rules) == [
        [],
        [("assign", 0, 30)],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{"c0ffee12" * 4}" and {RANDOM_KEY}﻿.': '😀 token = "#" and #﻿.',
        f"AKIA{'Q9' * 8}": "#",
        f"secret:x{'ab' * 9}x{'ab' * 9}x end": "secret:# end",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    assert sorted(
        collect_tuples(redact_secrets(make_docs_df(spark, cases), mark="#"))
    ) == list(enumerate(cases.values()))


def test_handles_edge_case_rows(spark):
    long_text = f"é {'ab' * 8} " * 50_000
    rows = [(None, RANDOM_KEY), (1, None), (2, ""), (3, long_text), (3, long_text)]
    docs = with_conflicting_columns(
        make_docs_df_from_rows(spark, rows), "secrets", "start"
    )
    result = find_secrets(docs).selectExpr(
        "doc_id", "start", "size(secrets)", "array_max(secrets.end)"
    )
    expected = [
        (None, 1, 24),
        (1, 0, None),
        (2, 0, None),
        *[(3, 50_000, len(long_text) - 1)] * 2,
    ]
    assert_same_rows(
        collect_tuples(result), [(doc_id, "extra", *rest) for doc_id, *rest in expected]
    )
    assert (
        collect_tuples(redact_secrets(docs, mark="#").filter("doc_id = 3"))
        == [(3, "é # " * 50_000, "extra", "extra")] * 2
    )
    assert find_secrets(make_docs_df_from_rows(spark, [])).count() == 0
