"""Toxicity scoring based on the maximal-scoring segments of a text.

Each term has a log-odds ratio between toxic and clean documents, smoothed by a Dirichlet prior that is centred on its
overall frequency (Monroe, Colaresi and Quinn, 2008). A linear scan finds all maximal segments of a text's log-odds
(Ruzzo and Tompa, 1999), so a short toxic passage is not diluted by the clean text around it.

In clean text, segments scoring s or more occur at a rate of K exp(-lambda s) per term, so a document's maximum score
follows an extreme-value distribution (Karlin and Altschul, 1990). This determines which segments are significant for
the document's length. Their surprisals are summed, and logistic calibration converts the sum into a probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.llm.batches import (
    sizes_to_offsets,
    lists,
    offsets_to_parent_indices,
    slice_ranges,
    slice_text_batches,
)
from spendmill.llm.expressions import nest_input_row, unnest_input_row, sanitize_utf8
from spendmill.llm.words import WordSplitter, WordBatch, term_splitter
from spendmill.operators.skew import Lookup
from spendmill.sources.scratch import stage

# Log-odds are summed as fixed-point integers, so a text's sums do not depend on the other texts in its batch.
_UNITS_PER_NAT = 10_000
_STEM_SUFFIX = "*"
_PREDICTION_TYPE = (
    "struct<score:double, evidence:double, passages:array<struct<start:bigint, end:bigint, log_odds:double, "
    "p_value:double>>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    max_training_docs: maximum number of labelled documents to train on, sampled by a hash of their ids.
    prior_docs: prior strength, as a pseudo-count of documents in which each term is neutral.
    stem_lengths: lengths of the prefixes that also count as terms, so that unseen forms of a word are recognised.
    min_log_odds, min_g_statistic: term selection thresholds. All other terms share a slightly negative log-odds.
    max_p_value: significance threshold on the probability of an equally high segment in clean text of the same length.
    folds: number of cross-validation folds. Calibration scores each training text with out-of-fold log-odds.
    """

    max_training_docs: int = 100_000
    prior_docs: float = 5.0
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7)
    min_log_odds: float = 1.0
    min_g_statistic: float = 10.83
    max_p_value: float = 0.05
    folds: int = 5


def find_maximal_segments(
    positions: Sequence[int], sums_before: Sequence[int], sums_after: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Find all maximal-scoring segments of a sequence as (first position, last position, score), in linear time.

    Only the positive elements are needed: their positions, and the cumulative sum before and after each.
    """
    # Each candidate links to the nearest earlier one that starts lower, so a search never visits one twice.
    candidates = []
    for position, low, high in zip(positions, sums_before, sums_after):
        first, prev_idx = position, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx][2] >= low:
                prev_idx = candidates[prev_idx][4]
            if prev_idx < 0 or candidates[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            first, _, low, _, prev_idx = candidates[merge_idx]
            del candidates[merge_idx:]
        candidates.append((first, position, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in candidates]


@dataclass(frozen=True)
class Lexicon:
    """The `log_odds` of selected `terms`, with `background` as the default. A term that ends in * is a stem."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float
    stem_lengths: tuple[int, ...]

    def segments(self, words: WordBatch) -> tuple[np.ndarray, ...]:
        """Return the first word, last word and score of each maximal segment, plus per-text offsets into them."""
        vocabulary, codes = words.encoded()
        scaled_scores = np.rint(self._score(vocabulary) * _UNITS_PER_NAT).astype(
            np.int64
        )[codes]
        positions = np.flatnonzero(scaled_scores > 0)
        sums_after = scaled_scores.cumsum()[positions]
        scan_args = (
            positions.tolist(),
            (sums_after - scaled_scores[positions]).tolist(),
            sums_after.tolist(),
        )
        offsets = positions.searchsorted(words.bounds).tolist()
        segments_by_text = [
            find_maximal_segments(*(arg[start:end] for arg in scan_args))
            for start, end in zip(offsets, offsets[1:])
        ]
        first, last, score = (
            np.array(
                [
                    segment
                    for text_segments in segments_by_text
                    for segment in text_segments
                ],
                np.int64,
            )
            .reshape(-1, 3)
            .T
        )
        return (
            first,
            last,
            score / _UNITS_PER_NAT,
            sizes_to_offsets(list(map(len, segments_by_text))),
        )

    def _score(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word with the largest-magnitude log-odds among the word and its stems."""
        is_stem = pc.ends_with(self.terms, _STEM_SUFFIX)
        stems = pc.if_else(is_stem, pc.utf8_rtrim(self.terms, _STEM_SUFFIX), None)
        log_odds = np.append(self.log_odds, 0.0)
        word_lengths = pc.utf8_length(vocabulary).to_numpy()
        scores = log_odds[pc.index_in(vocabulary, self.terms).fill_null(-1).to_numpy()]
        for length in self.stem_lengths:
            stem_idx = (
                pc.index_in(pc.utf8_slice_codeunits(vocabulary, 0, length), stems)
                .fill_null(-1)
                .to_numpy()
            )
            scores = np.where(
                (word_lengths >= length)
                & (np.abs(log_odds[stem_idx]) > np.abs(scores)),
                log_odds[stem_idx],
                scores,
            )
        return np.where(scores == 0, self.background, scores)


@dataclass(frozen=True)
class ExtremeValues:
    """Null model in which clean text has exp(`log_rate` - `decay` s) segments per term that score s or more."""

    decay: float
    log_rate: float
    max_p_value: float

    @classmethod
    def fit(
        cls, clean_scores: np.ndarray, clean_term_count: int, settings: ToxicitySettings
    ) -> "ExtremeValues":
        """Fit an exponential tail to clean segment scores, with one pseudo-segment at the theoretical decay of 1."""
        count = len(clean_scores) + 1
        excess = (clean_scores - settings.min_log_odds).sum() + 1
        decay = count / excess
        return cls(
            decay,
            math.log(count / (clean_term_count + 1)) + decay * settings.min_log_odds,
            settings.max_p_value,
        )

    def weigh(
        self, scores: np.ndarray, offsets: np.ndarray, term_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the p-value of each segment and the evidence of each text.

        A segment's surprisal is the negative log of the number of segments expected to score as high by chance. A
        text's evidence is the sum of its significant surprisals, or the maximum if none is significant. A text with no
        segments is treated as having a segment score of 0.
        """
        baseline = -self.log_rate - np.log(np.maximum(term_counts, 1))
        text_idx = offsets_to_parent_indices(offsets)
        surprisal = self.decay * scores + baseline[text_idx]
        p_values = -np.expm1(-np.exp(-surprisal))
        max_surprisal = np.minimum(baseline, 0)
        np.maximum.at(max_surprisal, text_idx, surprisal)
        total_surprisal = np.bincount(
            text_idx, surprisal * (p_values <= self.max_p_value), len(term_counts)
        )
        return p_values, np.where(total_surprisal > 0, total_surprisal, max_surprisal)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, as returned by `train_toxicity`."""

    splitter: WordSplitter
    lexicon: Lexicon
    extremes: ExtremeValues
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `toxicity` struct column that depends only on each row's full `text`.

        `score` is the probability of being toxic, which increases with `evidence`. `passages` are the significant
        segments: start and end (exclusive) in code points, log_odds and p_value. Null or empty text is scored as having
        no segments. Duplicate rows are preserved, an existing `toxicity` column is replaced, and empty input returns an
        empty DataFrame.
        """

        @F.arrow_udf(_PREDICTION_TYPE)
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._verdicts(self.splitter.split(texts[start:end]))
                    for start, end in slice_ranges(texts)
                ]
            )

        return docs.withColumn("toxicity", predict_toxicity(sanitize_utf8("text")))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        return unnest_input_row(
            self.score(nest_input_row(docs, "text")).filter(
                F.col("toxicity.score") < threshold
            ),
            {},
        )

    def _verdicts(self, words: WordBatch) -> pa.StructArray:
        first, last, scores, offsets = self.lexicon.segments(words)
        p_values, evidence = self.extremes.weigh(scores, offsets, np.diff(words.bounds))
        significant_idx = np.flatnonzero(p_values <= self.extremes.max_p_value)
        start, end = words.spans(first, last)
        passages = pa.StructArray.from_arrays(
            [start, end, scores, p_values], ["start", "end", "log_odds", "p_value"]
        )
        passages = lists(
            passages.take(significant_idx), significant_idx.searchsorted(offsets)
        )
        probability = _sigmoid(self.slope * np.arcsinh(evidence) + self.intercept)
        return pa.StructArray.from_arrays(
            [probability, evidence, passages], ["score", "evidence", "passages"]
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a row in `labels` with `toxic` set to 0 or 1.

    Labels with another value, a null id or no matching document are ignored. Identical texts are deduplicated, and are
    toxic if any of their labels is. Null text is treated as empty. With no toxic examples, every text scores below 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = Lookup(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            settings.max_training_docs
        ),
        ["doc_id"],
    )
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    labelled_texts = (
        sampled_labels.join(texts).groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    examples = stage(
        labelled_texts.withColumn("fold", F.pmod(F.hash("text"), F.lit(settings.folds)))
    )

    *fold_lexicons, lexicon = _fit_lexicons(examples, settings)
    out_of_fold = _scan_out_of_fold(examples, fold_lexicons)
    is_toxic = out_of_fold["toxic"].to_numpy() == 1
    term_counts = out_of_fold["n_terms"].to_numpy()
    scores = pc.list_flatten(out_of_fold["scores"]).to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(out_of_fold["scores"]).to_numpy())
    extremes = ExtremeValues.fit(
        scores[~is_toxic[offsets_to_parent_indices(offsets)]],
        term_counts[~is_toxic].sum(),
        settings,
    )
    _, evidence = extremes.weigh(scores, offsets, term_counts)
    return ToxicityModel(
        term_splitter(),
        lexicon,
        extremes,
        *_fit_logistic_regression(np.arcsinh(evidence), is_toxic),
    )


def _count_terms_by_fold(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Compute each `term`'s document frequency by fold and label. Column n_{2 f + t} holds fold f and label t."""
    splitter = term_splitter()
    count_cols = [f"n_{i}" for i in range(2 * settings.folds)]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = splitter.split(batch["text"])
            vocabulary, codes = words.encoded()
            text_idx, term_idx, _ = words.counts(codes)
            col_idx = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()).astype(
                np.int64
            )
            counts = np.bincount(
                col_idx[text_idx] * len(vocabulary) + term_idx,
                minlength=len(count_cols) * len(vocabulary),
            )
            yield pa.record_batch(
                [vocabulary.cast(pa.string()), *counts.reshape(len(count_cols), -1)],
                ["term", *count_cols],
            )

    partial_counts = examples.mapInArrow(
        count_terms,
        ", ".join(["term string", *(f"{col} bigint" for col in count_cols)]),
    )
    return partial_counts.groupBy("term").agg(
        *[F.sum(col).alias(col) for col in count_cols]
    )


def _fit_lexicons(examples: DataFrame, settings: ToxicitySettings) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all folds."""
    counts = stage(_count_terms_by_fold(examples, settings))
    count_cols = counts.columns[1:]
    sum_exprs = [F.sum(col).alias(col) for col in count_cols]
    totals = np.array([total or 0 for total in counts.agg(*sum_exprs).first()]).reshape(
        -1, 2
    )

    stem_lengths = F.filter(
        F.lit(list(settings.stem_lengths)).cast("array<int>"),
        lambda n: n <= F.length("term"),
    )
    stem = F.explode(
        F.transform(
            stem_lengths, lambda n: F.concat(F.left("term", n), F.lit(_STEM_SUFFIX))
        )
    )
    terms = counts.unionByName(
        counts.select(stem.alias("term"), *count_cols).groupBy("term").agg(*sum_exprs)
    )

    train_splits = [
        [fold for fold in range(settings.folds) if fold != held_out]
        for held_out in range(settings.folds + 1)
    ]
    log_odds_cols = {}
    class_totals = [totals[folds].sum(axis=0) + 1 for folds in train_splits]
    for i, (folds, (clean_total, toxic_total)) in enumerate(
        zip(train_splits, class_totals)
    ):
        clean_count, toxic_count = (
            F.expr(" + ".join(count_cols[2 * fold + label] for fold in folds))
            for label in (0, 1)
        )
        log_odds_cols[f"log_odds_{i}"] = _log_odds(
            clean_count,
            toxic_count,
            float(toxic_total / (clean_total + toxic_total)),
            settings,
        )
    selected_terms = (
        terms.withColumns(log_odds_cols)
        .dropna("all", subset=list(log_odds_cols))
        .toArrow()
        .sort_by("term")
    )

    lexicons = []
    for name, folds, split_totals in zip(log_odds_cols, train_splits, class_totals):
        entries = selected_terms.filter(selected_terms[name].is_valid())
        whole_words = entries.filter(
            pc.invert(pc.ends_with(entries["term"], _STEM_SUFFIX))
        )
        selected_totals = (
            np.array([whole_words[col].to_numpy().sum() for col in count_cols])
            .reshape(-1, 2)[folds]
            .sum(axis=0)
        )
        clean_remainder, toxic_remainder = 1 - selected_totals / split_totals
        # Clean text must have a negative expected score, or the best segment would be the whole document.
        background = min(math.log(toxic_remainder / clean_remainder), -0.01)
        terms = entries["term"].combine_chunks().cast(pa.large_string())
        lexicons.append(
            Lexicon(terms, entries[name].to_numpy(), background, settings.stem_lengths)
        )
    return lexicons


def _log_odds(
    clean_count: Column,
    toxic_count: Column,
    toxic_fraction: float,
    settings: ToxicitySettings,
) -> Column:
    """Return a term's smoothed log-odds ratio, or null if its magnitude is too small or it fails the G-test."""
    prior_toxic = settings.prior_docs * toxic_fraction
    prior_clean = settings.prior_docs * (1 - toxic_fraction)
    log_odds = F.log(
        (toxic_count + prior_toxic) / (clean_count + prior_clean)
    ) - math.log(prior_toxic / prior_clean)
    toxic_llr, clean_llr = (
        F.when(
            observed > 0,
            observed * F.log(observed / (fraction * (clean_count + toxic_count))),
        ).otherwise(0)
        for observed, fraction in (
            (toxic_count, toxic_fraction),
            (clean_count, 1 - toxic_fraction),
        )
    )
    is_significant = 2 * (toxic_llr + clean_llr) >= settings.min_g_statistic
    return F.when((F.abs(log_odds) >= settings.min_log_odds) & is_significant, log_odds)


def _scan_out_of_fold(examples: DataFrame, lexicons: list[Lexicon]) -> pa.Table:
    """Collect toxic, n_terms and out-of-fold segment scores for each example. The number of examples is bounded."""
    splitter = term_splitter()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                words = splitter.split(fold_batch["text"])
                scores = lists(*lexicon.segments(words)[2:])
                yield pa.record_batch(
                    {
                        "toxic": fold_batch["toxic"],
                        "n_terms": np.diff(words.bounds),
                        "scores": scores,
                    }
                )

    return examples.mapInArrow(
        score_batches, "toxic int, n_terms bigint, scores array<double>"
    ).toArrow()


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic regression, using Newton's method with a small L2 penalty.

    If the values are not positively associated with the labels, fall back to a constant model at the toxic base rate.
    """
    baseline = np.array([0.0, math.log((labels.sum() + 0.5) / ((~labels).sum() + 1))])
    if labels.all() or not labels.any():
        return tuple(baseline)
    features = np.column_stack([values, np.ones(len(values))])
    l2_penalty = 0.01
    weights = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - predicted) - l2_penalty * (weights - baseline),
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights if weights[0] > 0 else baseline)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
