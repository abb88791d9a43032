"""Remove templated boilerplate lines that recur across documents, using only column expressions.

Lines are routed through a fixed-depth parse tree, as in the Drain log parser (He, Zhu, Zheng and Lyu, ICWS 2017): first
by token count, then by each leading token. Drain updates a leaf's templates one line at a time, so they depend on input
order. Here each leaf counts tokens by position instead, and a line's template keeps the tokens that are about as
frequent as most of its other tokens. This requires only counts, regardless of leaf size.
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
    unnest_input_row,
    remove_lines,
    split_words,
)
from spendmill.operators.skew import Lookup
from spendmill.sources.scratch import stage

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for inferring line templates and deciding which are recurring.

    min_docs: minimum number of distinct texts a template must occur in. Exact duplicates count once.
    leading_tokens: number of tree levels below the token count. Lines that differ in these tokens share no template.
    min_similarity: minimum fraction of a line's tokens that its template keeps. The template must also keep at least
        one token beyond the leading ones, if the line has any.
    variable_pattern: tokens containing a match are always treated as variables, including leading tokens.
    """

    min_docs: int = 10
    leading_tokens: int = 2
    min_similarity: float = 0.6
    variable_pattern: str = "[0-9@]|://"


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), keep_first: bool = False
) -> DataFrame:
    """Remove lines matching recurring templates from `text` and list their zero-based indices in `dropped_lines`.

    With `keep_first`, a template's lines are kept in the matching text with the smallest `doc_id`, so one copy of an
    article with many near-duplicates is retained. A text with only null ids is never considered first.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines, null texts and empty texts are unchanged.
    Identical texts get identical results, and all rows are preserved, including duplicates. Other columns pass through,
    except that an existing `dropped_lines` column is replaced. Empty input produces empty output.
    """
    occurrences = _find_template_occurrences(docs, rules)
    recurring = Lookup(
        _aggregate_recurring_templates(occurrences, rules).select(
            "template", "first_doc_id"
        ),
        ["template"],
    )
    dropped = recurring.join(occurrences)
    if keep_first:
        dropped = dropped.filter("doc_id IS NULL OR doc_id != first_doc_id")
    dropped_by_text = dropped.groupBy("fingerprint").agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )

    joined = Lookup(dropped_by_text, ["fingerprint"]).join(
        nest_input_row(docs, fingerprint("text").alias("fingerprint")), "left"
    )
    line_numbers = F.col("numbers")
    results = {
        "text": remove_lines(F.col("row.text"), line_numbers),
        "dropped_lines": F.coalesce(line_numbers, F.array()),
    }
    return unnest_input_row(joined, results)


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each `template` that `drop_template_lines` removes, with its `n_docs` and `first_doc_id`."""
    return _aggregate_recurring_templates(
        _find_template_occurrences(docs, rules), rules
    )


def _aggregate_recurring_templates(
    occurrences: DataFrame, rules: TemplateRules
) -> DataFrame:
    aggregations = [
        F.count_distinct("fingerprint").alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
    ]
    return (
        occurrences.groupBy("template")
        .agg(*aggregations)
        .filter(F.col("n_docs") >= rules.min_docs)
    )


def _find_template_occurrences(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each templated line's `template` and `number`, with its text's `fingerprint` and smallest `doc_id`."""
    line = F.col("line")
    texts = docs.select("doc_id", "text", fingerprint("text").alias("fingerprint"))
    all_lines = texts.select(
        "doc_id",
        "fingerprint",
        F.posexplode(split_lines(F.col("text"))).alias("number", "line"),
    )
    all_lines = all_lines.filter(has_word(line)).withColumn(
        "leaf", _compute_leaf_hash(line, rules)
    )

    # Filter early: most prose lines fall in leaves too small to contain a recurring template.
    leaf_sizes = all_lines.groupBy("leaf").count()
    frequent_leaves = Lookup(
        leaf_sizes.filter(F.col("count") >= rules.min_docs).select("leaf"), ["leaf"]
    )
    masked = frequent_leaves.join(all_lines, "semi").withColumn(
        "shape", _mask_line(line, rules)
    )
    candidates = stage(
        masked.groupBy("fingerprint", "number", "leaf", "shape").agg(
            F.min("doc_id").alias("doc_id")
        )
    )

    templates = Lookup(
        _infer_templates(candidates.groupBy("leaf", "shape").count(), rules),
        ["shape_hash"],
    )
    hashed = candidates.select(
        "fingerprint", "doc_id", "number", F.xxhash64("shape").alias("shape_hash")
    )
    return templates.join(hashed)


def _mask_variable_tokens(tokens: Column, rules: TemplateRules) -> Column:
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike(rules.variable_pattern), WILDCARD).otherwise(
            token
        ),
    )


def _compute_leaf_hash(line: Column, rules: TemplateRules) -> Column:
    """Hash the line's parse tree path: its token count and masked leading tokens."""

    def hash_path(tokens: Column) -> Column:
        return F.xxhash64(
            F.size(tokens),
            _mask_variable_tokens(F.slice(tokens, 1, rules.leading_tokens), rules),
        )

    return F.coalesce(let(split_words(line), hash_path), F.lit(0))


def _mask_line(line: Column, rules: TemplateRules) -> Column:
    """Mask the line's variable tokens, unless that would leave no letters (e.g. a row of numbers)."""
    masked, unmasked = (
        F.array_join(tokens, " ")
        for tokens in (
            _mask_variable_tokens(split_words(line), rules),
            split_words(line),
        )
    )
    return let(
        masked, lambda shape: F.when(shape.rlike(r"\p{L}"), shape).otherwise(unmasked)
    )


def _infer_templates(shape_counts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Infer a `template` per `shape_hash` for masked lines that share enough tokens with others in their leaf."""
    tokens = F.split("shape", " ")
    hashed = shape_counts.withColumns(
        {"shape_hash": F.xxhash64("shape"), "size": F.size(tokens)}
    )
    fields = hashed.select(
        "shape_hash",
        "size",
        "leaf",
        "count",
        F.posexplode(tokens).alias("position", "token"),
    )
    fields = fields.withColumn("field", F.xxhash64("leaf", "position", "token"))
    support_counts = fields.groupBy("field").agg(F.sum("count").alias("support"))
    frequent_fields = Lookup(
        support_counts.filter(F.col("support") >= rules.min_docs), ["field"]
    ).join(fields)
    ordered_fields = F.sort_array(
        F.collect_list(F.struct("position", "token", "support"))
    ).alias("fields")

    size, fields = F.col("size"), F.col("fields")
    min_constants = F.least(
        size,
        F.greatest(
            F.ceil(size * rules.min_similarity), F.lit(rules.leading_tokens + 1)
        ),
    )
    baseline_support = F.sort_array(fields["support"], asc=False)[
        min_constants.cast("int") - 1
    ]
    constants = let(
        baseline_support,
        lambda baseline: F.filter(
            fields, lambda field: 2 * field["support"] > baseline
        ),
    )
    eligible = (
        frequent_fields.groupBy("shape_hash", "size")
        .agg(ordered_fields)
        .filter(F.size(fields) >= min_constants)
    )
    return eligible.select(
        "shape_hash",
        let(constants, lambda bound: _render_template(bound, size)).alias("template"),
    )


def _render_template(constants: Column, token_count: Column) -> Column:
    """Build the template string, with constant tokens at their positions and wildcards elsewhere."""

    def prepend_wildcards(constant: Column, i: Column) -> Column:
        gap = constant["position"] - F.when(
            i > 0, constants[i - 1]["position"] + 1
        ).otherwise(0)
        return F.concat(F.repeat(F.lit(f"{WILDCARD} "), gap), constant["token"])

    trailing = F.repeat(
        F.lit(f" {WILDCARD}"), token_count - 1 - F.element_at(constants, -1)["position"]
    )
    return F.concat(
        F.array_join(F.transform(constants, prepend_wildcards), " "), trailing
    )
