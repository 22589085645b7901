"""Toxicity model training on labelled documents: learn the insult lexicon, then fit the weights."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, posexplode_outer, when, xxhash64

from chalkbook.llm.abuse_grammar import WORD, ClauseMatcher
from chalkbook.llm.abuse_lexicon import INSULT, candidate_stems
from chalkbook.llm.per_row import (
    compute_columns,
    lower_preserving_offsets,
    sanitized_text,
)
from chalkbook.llm.toxicity import ToxicityModel, sigmoid
from chalkbook.scratch import materialize

# A text adds 1 to a term's count if it uses the term at least once per this many words, and less if rarer.
_NOTABLE_SPAN = 150
# To be learned as an insult, a term needs this precision and this log-likelihood ratio against the base rate.
_MIN_PRECISION = 0.55
_MIN_EVIDENCE = 8.0
# An existing insult is dropped if its count in clean texts reaches this and it does not skew towards toxic ones.
_MIN_CLEAN_USE = 5.0

# Odd multipliers, each defining a different MinHash permutation of a text's word trigram hashes.
_MINHASH_MULTIPLIERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# Standard deviation of the prior on each parameter. Factors and slopes are fitted in log space.
_PRIOR_STDDEV = 1.5
_FITTING_STEPS = 200


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 20_000,
    max_new_insults: int = 5_000,
) -> ToxicityModel:
    """Fit a model to the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels with a null in either column or no matching document are ignored, and a document with
    conflicting labels is treated as toxic. Near-duplicate examples count once. If either class is
    missing, ``initial_model`` is returned unchanged.

    Args:
        docs: Rows with ``doc_id`` and ``text``. They are read once, and only the examples are shuffled.
        labels: The training labels.
        initial_model: The lexicon to extend, and the prior weights, which dominate when labels are scarce.
        max_examples: The maximum number of labelled documents to use, sampled by a hash of the id.
        max_new_insults: The maximum number of words and stems to add to the lexicon.
    """
    examples = _sample_examples(docs, labels, max_examples)
    if examples.select("toxic").distinct().count() < 2:
        return initial_model
    extended_model = initial_model._replace(
        lexicon=_induce_lexicon(examples, initial_model.lexicon, max_new_insults)
    )
    return _fit_weights(_count_patterns(examples, extended_model), extended_model)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = materialize(
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    # Deduplicate, or rare words in a heavily copied text would be learned as insults. Near duplicates almost
    # always share a MinHash value, so keep an example only if it has the smallest id for each of its values.
    minhashes = compute_columns(
        col("text"), "least array<long>", lambda: _trigram_minhashes
    )["least"]
    deduplicated_ids = (
        examples.select("doc_id", "toxic", posexplode_outer(minhashes))
        .groupBy("toxic", "pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") == len(_MINHASH_MULTIPLIERS))
    )
    return examples.join(
        broadcast(materialize(deduplicated_ids)), "doc_id", "semi"
    ).select("toxic", "text")


def _trigram_minhashes(text: str) -> tuple[list[int]]:
    words = text.lower().split()
    trigrams = map(" ".join, zip(words, [*words[1:], ""], [*words[2:], ""]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, trigrams), np.uint64)
    return (
        [
            int((hashes * np.uint64(multiplier)).view(np.int64).min(initial=2**63 - 1))
            for multiplier in _MINHASH_MULTIPLIERS
        ],
    )


def _induce_lexicon(
    examples: DataFrame, seed_lexicon: Mapping[str, str], max_new_insults: int
) -> dict[str, str]:
    term_counts = materialize(
        examples.mapInArrow(_count_terms, "term string, toxic double, clean double")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    total_toxic, total_clean = term_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return dict(seed_lexicon)
    base_rate = total_toxic / (total_toxic + total_clean)

    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    clean_penalty = when(
        clean > 0, clean * log((1 - base_rate) * (toxic + clean) / clean)
    ).otherwise(0.0)
    log_likelihood_ratio = toxic * log(precision / base_rate) - clean_penalty
    predictive_terms = term_counts.filter(
        (precision >= max(_MIN_PRECISION, (1 + base_rate) / 2))
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    learned = dict(
        predictive_terms.orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", "toxic")
        .take(max_new_insults)
    )
    # Stems risk false positives, so drop any that covers no more than a longer term already does.
    redundant_stems = {
        stem
        for term, toxic_count in learned.items()
        for stem in candidate_stems(term.removesuffix("*"))
        if stem != term and learned.get(stem, 0) <= toxic_count + 1e-6
    }

    seed_insults = [entry for entry, role in seed_lexicon.items() if role == INSULT]
    false_positives = term_counts.filter(
        col("term").isin(seed_insults)
        & (clean >= _MIN_CLEAN_USE)
        & (precision <= 2 * base_rate)
    )
    dropped_terms = {row.term for row in false_positives.collect()}
    retained_entries = {
        entry: role
        for entry, role in seed_lexicon.items()
        if entry not in dropped_terms
    }
    return (
        dict.fromkeys(sorted(learned.keys() - redundant_stems), INSULT)
        | retained_entries
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the weighted document frequency of each word and stem in toxic and in clean texts."""
    for batch in batches:
        counts_by_label = {True: Counter(), False: Counter()}
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            words = WORD.findall(lower_preserving_offsets(text.as_py()))
            term_counts = counts_by_label[toxic]
            for term, count in Counter(
                words + [stem for word in words for stem in candidate_stems(word)]
            ).items():
                term_counts[term] += min(count * _NOTABLE_SPAN / len(words), 1.0)
        for toxic, term_counts in counts_by_label.items():
            frequencies = np.fromiter(term_counts.values(), float)
            terms = pa.array(list(term_counts), pa.string())
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": frequencies * toxic,
                    "clean": frequencies * (not toxic),
                }
            )


def _count_patterns(examples: DataFrame, model: ToxicityModel) -> list[Row]:
    """Collect the label, word count and per-pattern match counts of each example."""

    def make_pattern_counter():
        matcher = ClauseMatcher(model.lexicon, model.factors)

        def count_matches(text: str) -> tuple[int, list[tuple[str, int]]]:
            patterns = Counter(
                pattern
                for clause in matcher.clauses(text)
                for pattern in clause.patterns
            )
            return len(text.split()), list(patterns.items())

        return count_matches

    counts = compute_columns(
        col("text"), "words long, patterns map<string, long>", make_pattern_counter
    )
    return examples.withColumns(counts).drop("text").collect()


def _fit_weights(
    examples: Sequence[Row], initial_model: ToxicityModel
) -> ToxicityModel:
    """Fit MAP weights under a normal prior centred on ``initial_model``, using damped Gauss-Newton steps."""
    factor_names = list(initial_model.factors)
    patterns = sorted({pattern for row in examples for pattern in row.patterns})
    counts = np.array(
        [[row.patterns.get(pattern, 0) for pattern in patterns] for row in examples]
    )
    factor_mask = np.array(
        [[name in pattern.split("+") for name in factor_names] for pattern in patterns]
    ).reshape(-1, len(factor_names))
    word_counts = np.array([row.words for row in examples])
    labels = np.array([row.toxic for row in examples])

    def build_model(params: np.ndarray) -> ToxicityModel:
        amount_slope, density_slope, *factors = np.exp(params[1:]).tolist()
        return ToxicityModel(
            initial_model.lexicon,
            dict(zip(factor_names, factors)),
            float(params[0]),
            amount_slope,
            density_slope,
        )

    def log_odds(params: np.ndarray) -> np.ndarray:
        return build_model(params).log_odds(
            counts @ np.exp(factor_mask @ params[-len(factor_names) :]), word_counts
        )

    params = prior = np.append(
        initial_model.bias,
        np.log(
            [
                initial_model.amount_slope,
                initial_model.density_slope,
                *initial_model.factors.values(),
            ]
        ),
    )
    identity, epsilon = np.eye(len(prior)), 1e-5
    for _ in range(_FITTING_STEPS):
        logits = log_odds(params)
        jacobian = np.array(
            [
                (log_odds(params + epsilon * direction) - logits) / epsilon
                for direction in identity
            ]
        )
        predicted = sigmoid(logits)
        gradient = jacobian @ (predicted - labels) + (params - prior) / _PRIOR_STDDEV**2
        hessian = (
            jacobian * predicted * (1 - predicted)
        ) @ jacobian.T + identity / _PRIOR_STDDEV**2
        step = np.linalg.solve(hessian, gradient)
        params = params - step / (2 + np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    # Round so that the result does not depend on the order of the examples.
    return build_model(params.round(4))
