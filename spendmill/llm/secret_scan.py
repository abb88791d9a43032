"""Detect and redact credentials in text using only column expressions, without a shuffle.

Regex rules detect secrets with a known format. Entropy rules detect random-looking strings by sliding a window over
each run of characters from one character class. A run is reported if the Shannon entropy of any window reaches the
threshold for that class, unless the run matches the allow-list.
"""

import math
import operator
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.literals import array_literal
from spendmill.llm.expressions import (
    to_code_points,
    cut,
    let,
    null_to_empty,
    prefix_scan,
)

_SPANS_TYPE = (
    "array<struct<start:int, rule:int, end:int, kind:string, value_start:int>>"
)
# Entropy is summed in fixed-point arithmetic so that rounding error does not accumulate over long runs.
_UNITS_PER_BIT = 2**32


@dataclass(frozen=True)
class PatternRule:
    """Flags leftmost matches of `pattern` whose secret, the trailing `value_group`, meets `min_value_length`."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flags runs of `alphabet` characters in which any `window` characters in a row have entropy >= `min_bits`."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{14,}"),
    PatternRule("hex", "[0-9a-f]{16,}"),
)

# Random windows average 3.2, 3.6, 3.8, 3.6 and 3.6 bits respectively, and fewer than 10% fall below these thresholds.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 16, 2.7),
    EntropyRule("entropy_base32", string.ascii_uppercase + "234567", 16, 3.25),
    EntropyRule(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 16, 3.45
    ),
    EntropyRule(
        "entropy_base36_lower", string.ascii_lowercase + string.digits, 16, 3.2
    ),
    EntropyRule(
        "entropy_base36_upper", string.ascii_uppercase + string.digits, 16, 3.2
    ),
)

ALLOW_LIST = (
    # Words, alone or joined into an identifier, slug or path, with digits only at word boundaries.
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|(?<![^/_-])[A-Za-z](?![A-Za-z])"
    r"|[0-9]++(?![a-z]|[A-Z](?![a-z]))|[/_-])++$",
    # UUIDs.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Checksums of published files, as in lock files and integrity attributes.
    r"^sha(?:1|256|384|512)-",
    # Documentation placeholders and sequential letters or digits.
    r"(?i)example|placeholder|changeme|xxxxxxxx|abcdefghij|0123456789",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Entropy rules skip runs that contain a match for any Java regex in `allow_list`."""

    patterns: tuple[PatternRule, ...] = PATTERN_RULES
    entropies: tuple[EntropyRule, ...] = ENTROPY_RULES
    allow_list: tuple[str, ...] = ALLOW_LIST


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add a `secrets` column with the spans that `secret_spans` finds in each row's full `text`.

    Null or empty text yields an empty array. No other column is read, so any may be null, and duplicate rows are
    preserved. An existing `secrets` column is overwritten. Empty input produces an empty result.
    """
    return docs.withColumn("secrets", secret_spans(F.col("text"), rules))


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text` with `mark`, preserving all rows and columns. Null text stays null.

    Overlapping secrets are replaced by a single `mark`. For assignments, only the value is redacted.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        values = F.transform(
            spans,
            lambda span: F.struct(
                span["value_start"].alias("start"), span["end"].alias("end")
            ),
        )
        return F.when(F.size(spans) == 0, text).otherwise(
            let(F.sort_array(values), lambda v: _redact_spans(text, v, mark))
        )

    return docs.withColumn("text", let(secret_spans(text, rules), redact))


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return the secrets in `text` as (start, rule, end, kind, value_start) structs, sorted by start, then rule index.

    Positions are zero-based code point offsets, and `end` is exclusive. Spans from different rules may overlap.
    """
    text = null_to_empty(text)
    spans_by_rule = [
        _pattern_spans(text, rule, rule_index)
        for rule_index, rule in enumerate(rules.patterns)
    ]
    for rule_index, rule in enumerate(rules.entropies, len(spans_by_rule)):
        spans_by_rule.append(_entropy_spans(text, rule, rule_index, rules.allow_list))
    return F.sort_array(F.concat(F.array().cast(_SPANS_TYPE), *spans_by_rule))


def meets_entropy_threshold(run: Column, rule: EntropyRule) -> Column:
    """Return whether any window in a run of the rule's alphabet reaches its entropy threshold.

    A window of w characters has log2(w) - weight / w bits of entropy, where weight is the sum of c log2(c) over its
    character counts. Each slide changes two counts by one, so the weight is updated incrementally.
    """
    weights = [
        round(_UNITS_PER_BIT * count * math.log2(max(count, 1)))
        for count in range(rule.window + 2)
    ]
    increments = array_literal(
        [curr - prev for prev, curr in zip(weights, weights[1:])], "bigint"
    )
    # Allow one unit of rounding error per character so that a window exactly at the threshold qualifies.
    max_weight = (
        math.floor(
            _UNITS_PER_BIT * rule.window * (math.log2(rule.window) - rule.min_bits)
        )
        + rule.window
    )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            weight = state["weight"]
            is_full = i >= rule.window
            entering = symbols[i]
            leaving = F.when(is_full, symbols[i - rule.window]).otherwise(-1)
            delta = increments[counts[entering]] - F.when(
                is_full, increments[counts[leaving] - 1]
            ).otherwise(0)
            new_counts = F.transform(
                counts,
                lambda n, s: n
                + (s == entering).cast("int")
                - (s == leaving).cast("int"),
            )
            new_state = F.struct(
                new_counts.alias("counts"), (weight + delta).alias("weight")
            )
            # Once a window qualifies, its state is carried to the end.
            return F.when(
                (is_full & (weight <= max_weight)) | (entering == leaving), state
            ).otherwise(new_state)

        zero_counts = F.array_repeat(F.lit(0), len(rule.alphabet))
        initial = F.struct(
            zero_counts.alias("counts"), F.lit(0).cast("bigint").alias("weight")
        )
        return (
            F.aggregate(
                F.sequence(F.lit(0), F.size(symbols) - 1), initial, slide_window
            )["weight"]
            <= max_weight
        )

    symbols = F.transform(
        F.split(run, ""), lambda character: F.instr(F.lit(rule.alphabet), character) - 1
    )
    return F.when(F.length(run) >= rule.window, let(symbols, scan_windows)).otherwise(
        False
    )


def _pattern_spans(text: Column, rule: PatternRule, rule_index: int) -> Column:
    def to_span(match: Column) -> Column:
        value = (
            F.regexp_extract(match["text"], rule.pattern, rule.value_group)
            if rule.value_group
            else match["text"]
        )
        return _build_span(match, rule_index, rule.kind, F.length(value))

    spans = F.transform(_find_matches(text, rule.pattern), to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["value_start"] >= rule.min_value_length
    )


def _entropy_spans(
    text: Column, rule: EntropyRule, rule_index: int, allow_list: tuple[str, ...]
) -> Column:
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    runs = _find_matches(text, f"{_character_class(rule.alphabet)}{{{rule.window},}}")
    secrets = F.filter(
        runs,
        lambda run: ~run["text"].rlike(allow_regex)
        & meets_entropy_threshold(run["text"], rule),
    )
    return F.transform(
        secrets,
        lambda run: _build_span(run, rule_index, rule.kind, F.length(run["text"])),
    )


def _character_class(alphabet: str) -> str:
    return f"[{re.escape(alphabet)}]"


def _build_span(
    match: Column, rule_index: int, kind: str, value_length: Column
) -> Column:
    end = match["end"]
    return F.struct(
        (end - F.length(match["text"])).alias("start"),
        F.lit(rule_index).alias("rule"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
        (end - value_length).alias("value_start"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's `text` and `end`. Spark does not expose offsets, so gap and match lengths are summed."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        ).otherwise(matches)
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("text"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _redact_spans(text: Column, spans: Column, mark: str) -> Column:
    """Replace each span in `text` with `mark`, merging overlaps. `spans` must be sorted by start."""

    def build_redacted_text(context: Column) -> Column:
        points = context["points"]
        covered_to = context["covered_to"]

        def gap_before(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= covered_to[i],
                cut(points, covered_to[i], span["start"]),
            )

        # A span that starts inside an earlier one yields null, which array_join skips.
        return F.array_join(
            F.array_append(
                F.transform(spans, gap_before), cut(points, covered_to[F.size(spans)])
            ),
            mark,
        )

    running_max_end = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    return let(
        F.struct(
            to_code_points(text).alias("points"), running_max_end.alias("covered_to")
        ),
        build_redacted_text,
    )
