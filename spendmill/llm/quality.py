"""Quality filtering based on text statistics and per-host boilerplate, using only column expressions.

Menus, footers and notices repeat across a host's documents. These boilerplate lines are removed, and documents that
are mostly boilerplate are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.llm.expressions import (
    nest_input_row,
    fingerprint,
    has_word,
    let,
    split_lines,
    null_to_empty,
    unnest_input_row,
    remove_lines,
    split_words,
)
from spendmill.operators.skew import Lookup
from spendmill.sources.scratch import stage

SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality and boilerplate detection.

    min_words, max_repeat_percent: minimum word count, and maximum percentage of words in repeated trigrams.
    max_line_docs: a line is boilerplate if it appears in more than this many of a host's documents.
    max_line_share, min_line_docs: a line is also boilerplate if it appears in more than this fraction of the host's
        documents, and in at least this many.
    min_remaining_share, min_remaining_words: minimum fraction and number of words left if any lines were removed.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 20
    max_line_share: float = 0.05
    min_line_docs: int = 5
    min_remaining_share: float = 0.5
    min_remaining_words: int = 25


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return every row with boilerplate removed from `text` and these columns added:

    - the `text_statistics` of the original text, and base_failed, which is true if they violate the rules;
    - n_removed_lines, n_remaining_words, and depleted, which is true if boilerplate removal left too few words;
    - kept, which is true if neither base_failed nor depleted is.

    Lines are compared after lowercasing, replacing each digit run with 0 and collapsing whitespace. Document counts use
    distinct texts, so duplicates count once, get identical results and all remain in the output. A null `host_col` is
    treated as one more host. A null text is treated as empty and stays null. Other columns pass through unless their
    name collides with a result column. Empty input gives empty output.
    """
    join_keys = [
        F.xxhash64(host_col).alias("host"),
        fingerprint("text").alias("fingerprint"),
    ]
    boilerplate = Lookup(
        _find_boilerplate_lines(docs.select(*join_keys, "text"), rules),
        ["host", "fingerprint"],
    )
    text = F.col("row.text")
    rows = boilerplate.join(nest_input_row(docs, *join_keys), "left").withColumn(
        "statistics", text_statistics(text)
    )

    statistics = {name: F.col("statistics")[name] for name in STATISTICS}
    n_words = statistics["n_words"]
    line_numbers = F.col("numbers")
    too_repetitive = (
        100 * statistics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | too_repetitive
    n_remaining = n_words - F.zeroifnull("removed_words")
    too_few_remaining = (n_remaining < rules.min_remaining_share * n_words) | (
        n_remaining < rules.min_remaining_words
    )
    depleted = line_numbers.isNotNull() & too_few_remaining
    result_columns = {
        "base_failed": base_failed,
        "n_removed_lines": F.zeroifnull(F.array_size(line_numbers)).cast("bigint"),
        "n_remaining_words": n_remaining,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return unnest_input_row(
        rows, {"text": remove_lines(text, line_numbers), **statistics, **result_columns}
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, with words split on ASCII whitespace.

    n_words counts words, word_chars their code points, and n_symbols the matches of SYMBOL_PATTERN. n_dup_lines counts
    non-blank lines that duplicate an earlier line. n_repeat_words counts the words covered by any trigram that occurs
    more than once, including its first occurrence.
    """
    text = null_to_empty(text)
    non_blank_lines = F.filter(split_lines(text), has_word)

    def compute_statistics(tokens: Column) -> Column:
        values = (
            F.size(tokens),
            F.length(F.concat_ws("", tokens)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            F.when(
                F.size(tokens) > _WINDOW_WORDS, _count_repeated_words(tokens)
            ).otherwise(0),
        )
        return F.struct(
            *[
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, values)
            ]
        )

    return let(split_words(text), compute_statistics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting the n-grams by 64-bit hash makes duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *[tokens[start + step] for step in range(_WINDOW_WORDS)]
        )
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["content"].isin(
                F.get(sorted_ngrams, i - 1)["content"],
                F.get(sorted_ngrams, i + 1)["content"],
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - _WINDOW_WORDS), hash_ngram
    )
    return let(let(F.sort_array(ngrams), find_repeat_starts), count_covered_words)


def _find_boilerplate_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line `numbers` and `removed_words` count for each affected (`host`, `fingerprint`)."""

    def summarize_line(tokens: Column) -> Column:
        normalized = F.regexp_replace(F.lower(F.concat_ws(" ", tokens)), "[0-9]+", "0")
        return F.struct(
            F.xxhash64(normalized).alias("line_hash"), F.size(tokens).alias("n_words")
        )

    lines = texts.select(
        "host",
        "fingerprint",
        F.posexplode(split_lines(F.col("text"))).alias("number", "line"),
    )
    hashed_lines = lines.filter(has_word(F.col("line"))).withColumn(
        "line", let(split_words(F.col("line")), summarize_line)
    )
    hashed_lines = stage(hashed_lines.select("host", "fingerprint", "number", "line.*"))

    doc_count = F.count_distinct("fingerprint")
    host_sizes = Lookup(
        hashed_lines.groupBy("host").agg(doc_count.alias("host_docs")), ["host"]
    )
    line_docs = F.col("line_docs")
    line_counts = hashed_lines.groupBy("host", "line_hash").agg(
        doc_count.alias("line_docs")
    )
    line_counts = host_sizes.join(
        line_counts.filter(
            line_docs >= min(rules.min_line_docs, rules.max_line_docs + 1)
        )
    )
    frequent_lines = line_counts.filter(
        line_docs
        > F.least(F.lit(rules.max_line_docs), rules.max_line_share * F.col("host_docs"))
    )

    boilerplate = Lookup(
        frequent_lines.select("host", "line_hash"), ["host", "line_hash"]
    ).join(hashed_lines, "semi")
    deduped = boilerplate.select("host", "fingerprint", "number", "n_words").distinct()
    aggregations = [
        F.collect_list("number").alias("numbers"),
        F.sum("n_words").alias("removed_words"),
    ]
    return deduped.groupBy("host", "fingerprint").agg(*aggregations)
