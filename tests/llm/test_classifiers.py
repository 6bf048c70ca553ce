"""Test the toxicity and quality classifiers on held-out rows. All test texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from brickledger.llm import training
from brickledger.llm.rule_ensemble import Condition, fit_rule_ensemble, parse_tree_paths
from brickledger.llm.toxicity import fit_toxicity
from brickledger.llm.toxicity_features import (
    FEATURE_NAMES,
    learn_lexicon,
    toxicity_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
    make_documents_df,
)
from tests.support import assert_same_rows, values

# One insult from the built-in lexicon, plus some that must be learned from the labels.
TOXIC_WORDS = ["idiot", "grox", "blurg", "snarfle"]
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text[:60] * 12,
]
TRAINED, HELD_OUT = 400, 200


def abusive(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_labelled_texts(
    corrupt_fn, corrupted_label: int
) -> tuple[list[str], list[int]]:
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(30, 300)) for _ in range(TRAINED + HELD_OUT)
    ]
    corruption_mask = [rng.random() < 0.25 for _ in texts]
    texts = [
        corrupt_fn(rng, text) if is_corrupted else text
        for text, is_corrupted in zip(texts, corruption_mask)
    ]
    return texts, [
        int(is_corrupted == corrupted_label) for is_corrupted in corruption_mask
    ]


CLASSIFIER_CASES = {
    "toxicity": (fit_toxicity, abusive, 1),
    "quality": (
        fit_rule_ensemble,
        lambda rng, text: rng.choice(TEXT_CORRUPTIONS)(text),
        0,
    ),
}


@pytest.fixture(scope="module", params=CLASSIFIER_CASES)
def fitted(request, spark):
    fit, corrupt_fn, corrupted_label = CLASSIFIER_CASES[request.param]
    texts, true_labels = make_labelled_texts(corrupt_fn, corrupted_label)
    docs = with_conflicting_columns(documents(spark, texts))
    return fit(docs, labels(spark, enumerate(true_labels[:TRAINED]))), docs, true_labels


def test_held_out_texts_get_accurate_probabilities(fitted):
    model, docs, true_labels = fitted
    errors = [
        abs(row.score - label)
        for row, label in zip(collect_sorted_by_id(model.score(docs)), true_labels)
    ]
    assert sum(error >= 0.5 for error in errors[TRAINED:]) <= 0.02 * HELD_OUT
    assert sum(error**2 for error in errors[TRAINED:]) <= 0.02 * HELD_OUT


def test_edge_case_rows_are_scored_by_text_only(spark, fitted):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 200_000)]
    rows = [*enumerate(texts), (0, None), (None, None)]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            fitted[0].score(with_conflicting_columns(make_documents_df(spark, rows)))
        )
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] == scores[-1]
    assert fitted[0].score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("fit", [fit_toxicity, fit_rule_ensemble])
@pytest.mark.parametrize("given, score", [([], 0), ([(0, 1), (1, None), (9, 0)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, fit, given, score):
    docs = documents(spark, ["one", None])
    assert values(fit(docs, labels(spark, given)).score(docs), "score") == [score] * 2


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, "a"), (3, None), (4, "c"), (None, "d")]
    )
    labels_df = labels(
        spark, [(1, 0), (2, 1), (3, 0), (3, 0), (4, 7), (5, 1), (None, 1)]
    )
    sample_df = training.sample_labelled_docs(docs, labels_df, max_rows=10)
    assert_same_rows(values(sample_df, "text", "label"), [("a", 1.0), ("", 0.0)])
    assert training.sample_labelled_docs(docs, labels_df, max_rows=1).count() == 1


def test_features_detect_obfuscated_and_targeted_insults(spark):
    empty_sample_df = training.sample_labelled_docs(
        documents(spark, []), labels(spark, []), 1
    )
    texts = [
        "YOU are an 1d10t!!",
        "s.t.u.p.i.d, a b c d e f you",
        "idiot",
        "mp3 in 2019",
    ]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    features_df = docs.select(
        "doc_id", toxicity_features(docs, learn_lexicon(empty_sample_df))
    )
    names = "insult_density addressed_insult_rate capitals_rate punctuation_rate obfuscation_rate"
    actual = [
        [row[1][FEATURE_NAMES.index(name)] for name in names.split()]
        for row in collect_sorted_by_id(features_df)
    ]
    assert actual == [[0.25] * 5, [0.125, 0, 0, 0, 0.125], [1, 0, 0, 0, 0], [0] * 5]


def test_rule_ensemble_is_sparse_and_evaluates_as_column_expression(spark):
    texts, true_labels = make_labelled_texts(*CLASSIFIER_CASES["quality"][1:])
    model = fit_rule_ensemble(
        documents(spark, texts), labels(spark, enumerate(true_labels)), n_trees=8
    )
    assert 0 < len(model.weights) < 30
    assert len(str(model).splitlines()) == len(model.weights) + 1
    used_statistics = {
        condition.statistic for rule in model.weights for condition in rule
    }
    statistics_df = spark.range(1).select(
        *[lit(0.0).alias(name) for name in used_statistics]
    )
    assert 0 < statistics_df.select(model.probability()).first()[0] < 1


def test_parse_tree_paths_yields_one_rule_per_path():
    debug_string = (
        "  Tree 0 (weight 1.0):\n    If (feature 0 <= 2.5)\n     If (feature 0 <= 1.0E-4)\n"
        "      Predict: 0.0\n     Else (feature 0 > 1.0E-4)\n      Predict: 1.0\n"
        "    Else (feature 0 > 2.5)\n     Predict: 0.0\n"
        "  Tree 1 (weight 1.0):\n    If (feature 1 <= 3.0)\n     Predict: 0.0\n"
    )
    assert list(parse_tree_paths(debug_string, ["a", "b"])) == [
        (Condition("a", "<=", 2.5),),
        (Condition("a", "<=", 0.0001),),
        (Condition("a", "<=", 2.5), Condition("a", ">", 0.0001)),
        (Condition("a", ">", 2.5),),
        (Condition("b", "<=", 3.0),),
    ]
