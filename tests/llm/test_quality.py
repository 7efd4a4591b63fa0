"""Tests for the rule ensemble and the quality classifier built on it."""

import math
import re
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import queries
from marketframe.llm.quality import (
    fit_quality_model,
    keep_good_documents,
    quality_score,
    compute_text_statistics,
)
from marketframe.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from marketframe.llm.stop_words import STOP_WORDS
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_plan_string,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_close, collect_column, make_df, collect_rows

# Synthetic documents: even IDs are prose, odd IDs are uppercase noise.
EXAMPLES = [
    (n, prose(n).upper().replace(" ", "!! ") if n % 2 else prose(n)) for n in range(60)
]


def make_labels_df(spark, rows):
    return make_df(spark, list(rows), "doc_id long, quality int")


def test_classifies_held_out_documents_accurately(spark, medium_data):
    result_df = queries.quality_scores(spark, medium_data)
    assert "Python" not in get_plan_string(
        result_df
    ) and "Exchange" not in get_plan_string(result_df)
    rows = collect_rows(result_df)
    labels = dict(read_table_rows(medium_data, "labels", "doc_id", "quality"))
    assert len(rows) == len(read_table_rows(medium_data, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    eval_pairs = np.array(
        [(labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels]
    )
    assert (eval_pairs[:, 0] == eval_pairs[:, 1]).mean() > max(
        0.9, eval_pairs[:, 0].mean()
    )


def test_model_is_independent_of_held_out_labels_and_row_order(
    spark, small_data, tmp_path
):
    docs_df, labels_df = (
        queries.read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    model = queries.train_quality_model(spark, docs_df, small_data)
    assert model.weights
    assert (
        queries.train_quality_model(spark, docs_df.repartition(5), str(tmp_path))
        == model
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(
        spark, [(1, "The cat, the CAT.\n42 $$\n\n42 $$"), (2, None)]
    )
    stats, null_stats = collect_column(
        docs_df.withColumn("s", compute_text_statistics(F.col("text"))), "s", "doc_id"
    )
    vocabulary = np.log(1 + 5) / np.log(1 + 8)
    assert_close(
        list(stats.values()),
        [8, 30 / 8, 8 / 3, vocabulary, 2 / 3, 2 / 8, 4 / 30, 4 / 30, 4 / 8, 1 / 8],
    )
    assert set(null_stats.values()) == {0}


def test_learns_noisy_conjunction_and_compiles_to_spark_expression(spark):
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 3000))))
    true_labels = (features["a"] > 0.5) & (features["b"] <= 0.4)
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(float)
    model = fit_rule_ensemble(
        {name: values[:2000] for name, values in features.items()}, noisy_labels[:2000]
    )
    assert 0 < len(model.weights) < 40
    assert {
        condition.feature for condition in max(model.weights, key=model.weights.get)
    } >= {"a", "b"}

    df = make_df(
        spark,
        list(zip(range(3000), *features.values())),
        "n int, a double, b double, c double, d double",
    )
    probabilities = np.array(
        collect_column(df.withColumn("p", model.probability(F.struct("*"))), "p", "n")
    )
    log_odds = model.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert ((probabilities > 0.5) == true_labels)[2000:].mean() > 0.98


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(2)
    design = (rng.random((800, 30)) < 0.4).astype(float)
    labels = (
        rng.random(800) < 1 / (1 + np.exp(2 * design[:, 0] - 3 * design[:, 1]))
    ).astype(float)
    weights = fit_lasso_logistic(design, labels, np.full(30, 10.0))
    gradient = design.T @ (1 / (1 + np.exp(-design @ weights)) - labels)
    assert 2 <= np.count_nonzero(weights) < 10
    assert gradient[weights != 0] == pytest.approx(
        -10 * np.sign(weights[weights != 0]), abs=0.1
    )
    assert np.abs(gradient).max() < 10.1


def test_handles_edge_case_rows(spark):
    labels = [(n, 1 - n % 2) for n in range(60)]
    model = fit_quality_model(
        make_documents_df(spark, EXAMPLES), make_labels_df(spark, labels)
    )
    edge_cases = [
        (100, None),
        (101, ""),
        (None, prose("null id")),
        (102, "\n".join(map(prose, range(5000)))),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EXAMPLES * 2 + edge_cases)
    )
    invalid_labels = [(None, 1), (100, None), (101, 7), (999, 0), (1, 1)]
    assert (
        fit_quality_model(docs_df, make_labels_df(spark, labels * 2 + invalid_labels))
        == model
    )

    scores = dict(
        collect_rows(docs_df.select("doc_id", quality_score(F.col("text"), model)))
    )
    assert scores[100] == scores[101] and all(
        0 < score < 1 for score in scores.values()
    )
    filtered_df = keep_good_documents(docs_df, model, 0.5)
    assert set(collect_column(filtered_df, "doc_id", "doc_id")) - {100, 101} == {
        None,
        102,
        *range(0, 60, 2),
    }
    assert_conflicting_columns_preserved(filtered_df)


@pytest.mark.parametrize(
    ("rows", "marks", "limit", "expected"),
    [
        ([], [], 9, 0.5),
        (EXAMPLES, [], 9, 0.5),
        (EXAMPLES, [(n, 1) for n in range(60)], 9, 0.95),
    ],
)
def test_score_is_smoothed_positive_rate_with_fewer_than_two_classes(
    spark, rows, marks, limit, expected
):
    model = fit_quality_model(
        make_documents_df(spark, rows), make_labels_df(spark, marks), max_examples=limit
    )
    assert spark.range(1).select(quality_score(F.lit("any"), model)).first()[
        0
    ] == pytest.approx(expected, abs=1e-3)


def reference_statistics(text):
    words = re.findall(r"\S+", text.lower(), re.ASCII)
    lines = [line for line in text.split("\n") if line]
    categories = [
        unicodedata.category(char)
        for char in re.sub(r"""[\s.,;:?'"()-]""", "", text, flags=re.ASCII)
    ]
    n_words, n_lines, n_characters = (
        max(1, len(items)) for items in (words, lines, text)
    )
    return {
        "words": len(words),
        "characters_per_word": len(text) / n_words,
        "words_per_line": len(words) / n_lines,
        "vocabulary": math.log1p(len(set(words))) / math.log1p(n_words),
        "distinct_line_share": len(set(lines)) / n_lines,
        "stop_word_share": sum(word in STOP_WORDS for word in words) / n_words,
        "upper_case_share": categories.count("Lu") / n_characters,
        "digit_share": sum(category[0] == "N" for category in categories)
        / n_characters,
        "symbols_per_word": sum(category[0] not in "LMN" for category in categories)
        / n_words,
        "periods_per_word": text.count(".") / n_words,
    }


def test_query_scores_match_rules_applied_to_reference_statistics(spark, medium_data):
    model = queries.train_quality_model(
        spark, queries.read_table(spark, medium_data, "documents"), medium_data
    )
    expected = []
    for _, text in sorted(read_table_rows(medium_data, "documents", "doc_id", "text")):
        features = reference_statistics(text)
        weights = (
            weight
            for rule, weight in model.weights.items()
            if all(cond.holds(features) for cond in rule)
        )
        expected.append(1 / (1 + math.exp(-sum(weights, model.intercept))))
    assert len(set(expected)) > 2
    assert_close(
        collect_column(queries.quality_scores(spark, medium_data), "score", "doc_id"),
        expected,
    )
