"""Tests for the classifier chain's held-out accuracy and training on out-of-fold predictions."""

from random import Random

import numpy as np

from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_rows,
    generate_words,
    table,
)
from tillstream.llm.batches import Ragged
from tillstream.llm.queries import read_table, toxicity_scores
from tillstream.llm.toxicity import (
    fit_chain,
    predict_out_of_fold,
    score_documents,
    train_chain,
)

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def test_held_out_recall_meets_per_class_thresholds(spark):
    docs_df, labels_df = (
        read_table(spark, get_test_data_dir(), name) for name in ("documents", "labels")
    )
    chain = train_chain(
        docs_df, labels_df.filter("doc_id % 4 > 0"), ["quality", "toxic"]
    )
    scores = dict(score_documents(docs_df, chain).collect())
    held_out = [row for row in read_test_rows("labels") if row["doc_id"] % 4 == 0]
    for label, min_recall in ((1, 0.8), (0, 0.98)):
        flags = [
            scores[row["doc_id"]]["toxic"] >= 0.5
            for row in held_out
            if row["toxic"] == label
        ]
        assert np.mean(np.equal(flags, label)) >= min_recall


def test_toxicity_scores_query_matches_labels(spark):
    flags = {
        row.doc_id: row.toxic
        for row in toxicity_scores(spark, get_test_data_dir()).collect()
    }
    assert len(flags) == len(read_test_rows("documents"))
    assert (
        np.mean(
            [flags[row["doc_id"]] == row["toxic"] for row in read_test_rows("labels")]
        )
        >= 0.99
    )


def test_distinguishes_categories_with_edge_case_rows(spark):
    # The toxic terms are synthetic placeholders.
    rng, rows, labels = Random(11), [], []
    for i in range(400):
        insult, threat = i % 5 == 0, i % 7 == 0
        words = (
            generate_words(rng, 20) + ["Grumbleface!"] * insult + ["zonkyou"] * threat
        )
        rows.append((i, " ".join(words)))
        threat_label = None if i % 9 == 0 else int(threat)
        labels.append((i, int(insult), threat_label, int(insult or threat)))
    edge_cases = make_edge_case_rows(rng)
    docs_df = make_documents_df(
        spark, [*rows, *edge_cases, (1000, f"{edge_cases[-3][1]} ZONKYOU.")]
    )
    labels += [labels[0], (None, 1, 1, 1), (5000, 1, 1, 1), (-1, 0, 0, 0)]
    categories = ["insult", "threat", "toxic"]
    chain = train_chain(
        docs_df, table(spark, LABELS_SCHEMA, labels), categories, max_docs=300
    )
    scored = score_documents(docs_df, chain).collect()
    flagged = {
        doc_id: {name for name in scores if scores[name] > 0.5}
        for doc_id, scores in scored
    }
    assert len(scored) == len(rows) + len(edge_cases) + 1
    assert flagged[1000] == flagged[7] == {"threat", "toxic"}
    assert (flagged[5], flagged[35]) == (
        {"insult", "toxic"},
        {"insult", "threat", "toxic"},
    )
    assert all(flagged[doc_id] == set() for doc_id, _ in [*edge_cases, rows[1]])


def test_downstream_classifier_generalises_from_upstream_predictions():
    # Features 0 to 9 indicate the first category. The second is labelled on only a few rows.
    feature_ids = np.arange(900) % 30
    y_first = (feature_ids < 10).astype(float)
    y_second = np.where((np.arange(900) < 120) & (feature_ids != 3), y_first, np.nan)
    features = Ragged(feature_ids, np.arange(901))
    chain = fit_chain(
        features, {"first": y_first, "second": y_second}, np.arange(900) // 30 % 3
    )
    assert chain.links["second"].dense_weights[0] > 2
    assert (
        chain.probabilities(features)[3, 1] > 0.5 > chain.probabilities(features)[13, 1]
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    fold_ids = np.arange(300) % 3
    labels = (np.arange(300) < 60).astype(float)
    leaky_features = Ragged(np.where(labels > 0, fold_ids, 9), np.arange(301))
    assert (
        predict_out_of_fold(leaky_features, np.zeros((300, 0)), labels, fold_ids).max()
        < 0.2
    )


def test_empty_training_set_produces_zero_scores(spark):
    chain = train_chain(
        make_documents_df(spark, []),
        table(spark, LABELS_SCHEMA, []),
        ["insult", "toxic"],
    )
    [row] = score_documents(
        make_documents_df(spark, [(1, "anything")]), chain
    ).collect()
    assert row.scores == {"insult": 0.0, "toxic": 0.0}
    assert score_documents(make_documents_df(spark, []), chain).collect() == []
