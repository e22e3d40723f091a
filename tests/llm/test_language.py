"""Tests for language identification: held-out accuracy, mixed-language shares and filtering."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillstream.llm.language import (
    estimate_shares,
    keep_known_languages,
    detect_language,
    train_language_model,
    select_languages,
)
from tillstream.llm.queries import document_languages

# A synthetic sentence in a script that does not appear in the training data.
UNKNOWN_LANGUAGE_TEXT = "Это предложение написано только для проверки"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(row["lang"], row["text"]) for row in read_test_rows("documents")[:400]]
    edge_cases = [(None, UNKNOWN_LANGUAGE_TEXT), ("en", None), ("fr", ""), rows[0]]
    return train_language_model(
        with_conflicting_columns(
            table(spark, "lang string, text string", rows + edge_cases)
        )
    )


def unseen_words(lang: str, count: int) -> list[str]:
    texts = (
        row["text"] for row in read_test_rows("documents")[400:] if row["lang"] == lang
    )
    return [word for word in " ".join(texts).split() if word.isalpha()][:count]


def test_identifies_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_test_rows("documents")}
    predictions = document_languages(spark, get_test_data_dir()).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_detects_languages_in_mixed_and_edge_case_texts(spark, model):
    texts = {
        "pure": unseen_words("es", 300),
        "two": unseen_words("de", 350) + unseen_words("fr", 150),
        "three": unseen_words("fr", 100)
        + unseen_words("es", 150)
        + unseen_words("en", 250),
        "late": unseen_words("de", 3000) + unseen_words("en", 27_000),
        "foreign": UNKNOWN_LANGUAGE_TEXT.split(),
        "no letter": ["12", "?!", "😀"],
        "empty": [],
    }
    rows = [*((name, " ".join(words)) for name, words in texts.items()), ("null", None)]
    docs_df = table(spark, "name string, text string", rows)
    predictions = dict(docs_df.select("name", detect_language(spark, model)).collect())
    shares = {
        name: dict(prediction.languages) for name, prediction in predictions.items()
    }
    assert shares["pure"] == {"es": 1.0}
    assert shares["two"] == pytest.approx({"de": 0.7, "fr": 0.3}, abs=0.06)
    assert shares["three"] == pytest.approx({"en": 0.5, "es": 0.3, "fr": 0.2}, abs=0.06)
    assert shares["late"] == pytest.approx({"en": 0.9, "de": 0.1}, abs=0.03)
    assert shares["foreign"] == {"und": 1.0}
    assert (
        predictions["foreign"].lang_pred in model.languages
        and predictions["foreign"].score < 0.1
    )
    assert all(
        tuple(predictions[name]) == ("und", 0.0, [])
        for name in ("no letter", "empty", "null")
    )


def test_filter_keeps_single_and_mixed_known_languages(spark, model):
    mixed_text = " ".join(
        word for lang in model.languages for word in unseen_words(lang, 50)
    )
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (None, "the"),
        (3, UNKNOWN_LANGUAGE_TEXT),
        (4, "42"),
        (5, None),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted(keep_known_languages(docs_df, model)) == collect_sorted(
        docs_df.filter("nvl(doc_id, 0) < 3")
    )
    untrained = train_language_model(table(spark, "lang string, text string", []))
    assert collect_sorted(keep_known_languages(docs_df, untrained)) == collect_sorted(
        docs_df.filter("nvl(doc_id, 0) < 4")
    )
    assert keep_known_languages(make_documents_df(spark, []), model).count() == 0


def test_shares_maximise_the_likelihood():
    likelihoods = np.random.default_rng(0).random((2, 400)).astype("f4") ** [[4], [5]]
    grid = np.linspace(0, 1, 201)
    max_log_likelihood = (
        np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(axis=1).max()
    )
    assert estimate_shares(likelihoods)[1] == pytest.approx(
        max_log_likelihood, abs=0.05
    )


@pytest.mark.parametrize(("strays", "admitted"), [(2, [0]), (50, [0, 1])])
def test_penalty_excludes_languages_with_too_few_words(strays, admitted):
    likelihoods = np.array([[1, 1e-4, 1e-4]] * 500 + [[1e-4, 1, 1e-4]] * strays, "f4").T
    assert list(select_languages(likelihoods)[1]) == admitted
