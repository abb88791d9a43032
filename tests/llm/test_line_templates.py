import math
import re
from collections import Counter, defaultdict

import pytest

from spendmill.llm import queries
from spendmill.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    make_docs_df,
    make_random_text,
    make_docs_df_from_rows,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

RULES = TemplateRules(min_docs=4)


def dropped_lines(texts: set[str], rules: TemplateRules) -> dict[str, list[int]]:
    """Return the line numbers to drop from each text, using an in-memory reference implementation without pruning."""
    parsed = {}
    for text in texts:
        for line_number, line in enumerate(text.split("\n")):
            if tokens := re.findall(r"[^\x20\x09-\x0D]+", line):
                masked = [
                    "<*>" if re.search(rules.variable_pattern, token) else token
                    for token in tokens
                ]
                leaf_key = (len(tokens), *masked[: rules.leading_tokens])
                pattern = masked if any(map(str.isalpha, "".join(masked))) else tokens
                parsed[text, line_number] = [
                    (leaf_key, *field) for field in enumerate(pattern)
                ]
    support = Counter(field for fields in parsed.values() for field in fields)
    occurrences = defaultdict(list)
    for line_key, fields in parsed.items():
        min_matches = min(
            len(fields),
            max(
                math.ceil(len(fields) * rules.min_similarity), rules.leading_tokens + 1
            ),
        )
        if (
            base_support := sorted(map(support.get, fields))[-min_matches]
        ) >= rules.min_docs:
            occurrences[
                tuple(
                    f
                    for f in fields
                    if 2 * support[f] > base_support and support[f] >= rules.min_docs
                )
            ].append(line_key)
    dropped = {
        key
        for keys in occurrences.values()
        if len({text for text, _ in keys}) >= rules.min_docs
        for key in keys
    }
    return {
        text: [n for n in range(text.count("\n") + 1) if (text, n) in dropped]
        for text in texts
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_dropped_lines_match_reference_implementation(
    request, spark, medium_dir, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    texts = read_document_texts(medium_dir)
    dropped = dropped_lines(set(texts.values()), TemplateRules())
    expected = [
        (
            doc_id,
            dropped[text],
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if n not in dropped[text]
            ),
        )
        for doc_id, text in texts.items()
    ]
    assert any(dropped.values())
    assert (
        sorted(collect_tuples(queries.template_free_documents(spark, medium_dir)))
        == expected
    )


def test_variable_fields_become_wildcards(spark):
    texts = [
        f"Posted by {make_random_text(n % 5, 1)} in the section {make_random_text(n // 5 + 9, 1)}\n"
        f"The story {make_random_text(100 + n, 5)}\n\n"
        f" 2025-01-{n} INFO\tsent to user{n}@example.com \n"
        f"{n} | {n * n}"
        for n in range(25)
    ]
    docs = make_docs_df(spark, texts)
    templates = [
        ("<*> INFO sent to <*>", 25, 0),
        ("Posted by <*> in the section <*>", 25, 0),
    ]
    assert sorted(collect_tuples(find_recurring_templates(docs, RULES))) == templates
    expected = [
        (n, f"The story {make_random_text(100 + n, 5)}\n\n{n} | {n * n}", [0, 3])
        for n in range(25)
    ]
    assert sorted(collect_tuples(drop_template_lines(docs, RULES))) == expected


def test_template_must_recur_across_distinct_texts(spark):
    texts = [
        "\n".join(f"step {n} done" for n in range(50)),
        *["a copied text"] * 9,
        *[f"three times\n{make_random_text(n, 3)}" for n in range(3)],
        *[f"four times\n{make_random_text(n, 3)}" for n in range(4)],
    ]
    for keep_first, first_changed in ((False, 13), (True, 14)):
        cleaned = drop_template_lines(make_docs_df(spark, texts), RULES, keep_first)
        assert sorted(
            row.doc_id for row in cleaned.collect() if row.dropped_lines
        ) == list(range(first_changed, 17))


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(["Log in", "kept line"] * 30_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "Log in\na"),
        (3, "b\nLog in"),
        (3, "b\nLog in"),
        (3, "Log in"),
        (4, long_text),
    ]
    docs = with_conflicting_columns(
        make_docs_df_from_rows(spark, rows),
        "fingerprint",
        "row",
        "a.b",
        "dropped_lines",
    )
    cleaned = drop_template_lines(docs, RULES)
    assert cleaned.columns == docs.columns
    texts = [None, "", "a", "b", "b", "", "\n".join(["kept line"] * 30_000)]
    line_numbers = [[], [], [0], [1], [1], [0], list(range(0, 60_000, 2))]
    expected = [
        (row[0], text, *["extra"] * 3, dropped)
        for row, text, dropped in zip(rows, texts, line_numbers)
    ]
    assert_same_rows(collect_tuples(cleaned), expected)
    assert drop_template_lines(make_docs_df_from_rows(spark, [])).count() == 0
