import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spendmill.llm import queries
from spendmill.llm.linking import find_linked_components
from spendmill.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    make_docs_df,
    make_random_text,
    make_docs_df_from_rows,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(texts: dict[int, str], shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    def are_similar(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return 0 < 80 * max_size <= 100 * min_size and 100 * len(
            left & right
        ) >= 80 * len(left | right)

    cluster_ids = find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if are_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(doc_shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, doc_shingles in shingles.items()
    ]


def mutate_words(text: str, count: int, seed) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), count):
        words[index] = make_random_text(rng.random(), 1)
    return " ".join(words)


def test_clusters_match_brute_force(spark, medium_dir):
    expected = brute_force_deduplicate(read_document_texts(medium_dir), 2)
    assert (
        sorted(collect_tuples(queries.near_duplicate_clusters(spark, medium_dir)))
        == expected
    )


def test_clusters_match_brute_force_when_groups_exceed_block_size(spark, as_if_large):
    chain = make_random_text("chain", 200).split()
    texts = [
        *[mutate_words(make_random_text("tight", 120), 1, n) for n in range(60)],
        *[mutate_words(make_random_text("loose", 60), 2 + n % 5, n) for n in range(90)],
        *[" ".join(chain[start : start + 50]) for start in range(0, 150, 5)],
        *[
            f"{make_random_text('footer', 30)} {make_random_text(n, 5)}"
            for n in range(40)
        ],
        *[make_random_text("copy", 20)] * 80,
    ]
    random.Random(0).shuffle(texts)
    actual = find_near_duplicates(
        make_docs_df(spark, texts),
        MinHashSettings(shingle_words=2, block_postings=8, block_texts=4),
    )
    assert sorted(collect_tuples(actual)) == brute_force_deduplicate(
        dict(enumerate(texts)), 2
    )


def test_finds_all_edges_in_large_sparse_group(spark):
    def make_residue_matcher(members):
        nodes = members["node"].to_numpy()
        return lambda left, right: nodes[left] % 100 == nodes[right] % 100

    members = make_df(
        spark, "group bigint, node bigint", [(7, node) for node in range(200)]
    )
    components = dict(
        collect_tuples(
            find_linked_components(members, make_residue_matcher, block_rows=5)
        )
    )
    assert len(set(components.values())) == 100 and all(
        components[n] == components[n + 100] for n in range(100)
    )


def test_edges_found_late_merge_components_across_groups(spark):
    def make_residue_matcher(members):
        nodes = members["node"].to_numpy()
        return lambda left, right: nodes[left] % 40 == nodes[right] % 40

    large_group = [(-1, node) for node in range(80)]
    small_groups = [
        (node, member) for node in range(60) for member in (node, node + 400)
    ]
    members = make_df(spark, "group bigint, node bigint", large_group + small_groups)
    actual = (
        find_linked_components(members, make_residue_matcher, block_rows=4)
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    nodes = sorted({node for _, node in large_group + small_groups})
    assert sorted(sorted(component) for _, component in collect_tuples(actual)) == [
        [n for n in nodes if n % 40 == r] for r in range(40)
    ]


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    texts = [
        "a b c d e f g h",
        "A\tB c\x0bd e f g h i",
        "a b c d e f g h x y",
        "é b",
        "É b",
        "b é",
        "é\xa0b",
        "é  B",
    ]
    actual = sorted(collect_tuples(find_near_duplicates(make_docs_df(spark, texts))))
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), 5)
    assert [row[2] for row in actual] == [0, 0, 2, 3, 4, 5, 6, 3]


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(0, 200_000)
    short_text = make_random_text(1, 200)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, f"{long_text} more"),
        (None, long_text),
        (None, "alone"),
    ]
    rows += [
        (6, short_text),
        (6, short_text),
        (6, f"{short_text} more"),
        (6, "another text"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = with_conflicting_columns(
        make_docs_df_from_rows(spark, rows), "node", "kept", "row", "text_hash"
    )
    expected = [
        (1, 1, True),
        (2, 2, True),
        (3, 3, True),
        (4, 4, True),
        (5, 4, False),
        (None, 4, False),
    ]
    expected += [(None, None, True), *[(6, 6, True)] * 4, *[(7, 7, True)] * 2]
    assert_same_rows(
        collect_tuples(find_near_duplicates(docs).drop("n_shingles")), expected
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated.select("doc_id", "kept")),
        [(n, "extra") for n in (1, 2, 3, 4, None, 6, 6, 7)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(make_docs_df_from_rows(spark, [])).count()
        == drop_near_duplicates(make_docs_df_from_rows(spark, [])).count()
        == 0
    )


def test_rejects_signatures_too_short_for_target_recall():
    with pytest.raises(ValueError, match="coordinates"):
        MinHashSettings(min_percent=30, coordinates=16)
