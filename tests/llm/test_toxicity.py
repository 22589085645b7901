"""Tests for clause-level toxicity scoring and for learning insult terms from a labeled corpus."""

import itertools
import random

import pytest
from pyspark.sql.functions import avg, col, when

from chalkbook.llm import queries, recipe
from chalkbook.llm.abuse_grammar import DEFAULT_FACTORS, ClauseMatcher
from chalkbook.llm.abuse_lexicon import INSULT, SEED_LEXICON
from chalkbook.llm.inputs import read_documents, read_labels
from chalkbook.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from chalkbook.llm.toxicity_training import fit_toxicity
from chalkbook.llm.transducers import Arc, Transducer
from tests.llm.samples import (
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

MATCHER = ClauseMatcher(SEED_LEXICON, DEFAULT_FACTORS)
LABELS_SCHEMA = "doc_id long, toxic int"


def test_composed_transducer_matches_sequential_application():
    parity = Transducer(
        [0, 1], 0, lambda state, bit: Arc(state ^ bit, state ^ bit, 0.5 * bit)
    )
    delay = Transducer(
        parity.outputs, 0, lambda state, bit: Arc(bit, state, 2.0 * state)
    )
    composed = parity.compose(delay)
    for bits in itertools.product([0, 1], repeat=6):
        parity_arcs = list(parity.path(bits))
        delay_arcs = list(delay.path(arc.output for arc in parity_arcs))
        expected = [
            (outer.output, inner.weight + outer.weight)
            for inner, outer in zip(parity_arcs, delay_arcs)
        ]
        assert [(arc.output, arc.weight) for arc in composed.path(bits)] == expected


# The abusive sentences in this file are synthetic test data.
@pytest.mark.parametrize(
    ("text", "patterns"),
    [
        ("What an idiot.", ["insult"]),
        ("YOU'RE AN IDIOT!", ["insult+targeted"]),
        ("No, you idiot.", ["insult+targeted"]),
        ("You aren’t stupid.", ["insult+targeted+negated"]),
        (
            "You are not stupid but they are idiots.",
            ["insult+targeted+negated", "insult"],
        ),
        ("She said that he was a moron. What a moron.", ["insult+reported", "insult"]),
        ('The word "loser" hurts, loser.', ["insult+reported", "insult"]),
        ("I will kill you.", ["threat"]),
        ("I would never hurt you.", ["threat+negated"]),
        ("He wrote I will hurt you", ["threat+reported"]),
        ("Ich werde dich töten.", ["threat"]),
        ("You can kill the process. The battery is dead.", []),
        ("Lift the dumbbell closer.", []),
    ],
)
def test_matches_expected_clause_patterns(text, patterns):
    assert [
        pattern for clause in MATCHER.clauses(text) for pattern in clause.patterns
    ] == patterns


def test_clause_reports_span_and_total_match_weight():
    text = "İt rained. You stupid clown; go home."
    [clause] = MATCHER.clauses(text)
    assert (text[clause.start : clause.end], clause.weight) == ("You stupid clown", 6.0)


def test_default_model_scores_depend_on_clause_context(spark):
    texts = [
        "You are an idiot.",
        "What an idiot.",
        "He said you are an idiot.",
        "You are not an idiot.",
        "Hello.",
    ]
    scores = collect_by_id(score_toxicity(documents(spark, texts)), "score")
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] > 0.5 > scores[1]


def test_handles_edge_case_documents(spark):
    long_text = (
        f"{random_text(1, 50_000)}. I will kill you, you worthless stupid moron."
    )
    docs = with_conflicting_columns(
        documents(spark, [None, "", long_text, "you idiot " * 5000])
    )
    scores = collect_by_id(score_toxicity(docs), "score")
    assert 0 < scores[0] == scores[1] < 0.01 and 0.5 < scores[2] < scores[3] <= 1
    assert sorted(drop_toxic(docs.union(docs)).collect()) == sorted(
        docs.filter("doc_id < 2").collect() * 2
    )
    assert score_toxicity(docs.limit(0)).collect() == []


def test_fit_learns_insults_and_ignores_near_duplicates_and_benign_words(spark):
    rng, texts = random.Random(0), []
    for i in range(300):
        words = random_text(i, 80).split()
        injected_words = (
            rng.choices(["zorgle", "zorgler", "zorgling"], k=3)
            if i % 6 == 0
            else ["clown"]
        )
        texts.append(
            " ".join(rng.sample(words + injected_words, len(words + injected_words)))
        )
    near_duplicates = [
        f"{texts[0]} xylophone zorgle {random_text(i, 1)}" for i in range(40)
    ]
    docs = documents(spark, texts + near_duplicates)
    labels = [(i, int(i % 6 == 0 or i >= 300)) for i in range(60, 340)]
    edge_case_labels = [(None, 1), (61, None), (9999, 1), labels[0]]

    model = fit_toxicity(
        docs, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )
    learned_insults = {
        entry
        for entry in model.lexicon.keys() - SEED_LEXICON.keys()
        if model.lexicon[entry] == INSULT
    }
    assert "zorgle" in learned_insults and all(
        entry.startswith("zorg") for entry in learned_insults
    )
    assert "clown" not in model.lexicon
    held_out_scores = collect_by_id(score_toxicity(docs, model), "score")[:60]
    assert [score >= 0.5 for score in held_out_scores] == [
        i % 6 == 0 for i in range(60)
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, labels):
    assert (
        fit_toxicity(
            documents(spark, ["a b", None]),
            spark.createDataFrame(labels, LABELS_SCHEMA),
        )
        == ToxicityModel()
    )


def test_fit_on_empty_texts_keeps_seed_lexicon(spark):
    model = fit_toxicity(
        documents(spark, ["", None]),
        spark.createDataFrame([(0, 0), (1, 1)], LABELS_SCHEMA),
    )
    assert model.lexicon == SEED_LEXICON


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_labels(spark, data_dir), "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.02


def test_held_out_labels_do_not_leak_into_model(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    read_documents(spark, data_dir).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = when(recipe.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_labels(spark, data_dir).withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        recipe.train_toxicity_model(spark, str(tmp_path))
        == recipe.train_toxicity_model(spark, data_dir)
        != ToxicityModel()
    )
