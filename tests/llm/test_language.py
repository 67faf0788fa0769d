"""Test language identification on held-out texts in synthetic, syllable-based languages."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelrank.llm import language
from reelrank.llm.language import fit_language_model, fit_svm
from tests.llm.corpus import EDGE_CASE_TEXTS, create_text_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Languages in the same family share most of their syllables; "xx" belongs to no known family.
SYLLABLES = {
    "da": "sk ge en er de øj æl",
    "no": "sk ge en er de øy kj",
    "sv": "sk ge en er de ör äl",
    "es": "ci la os ra do ñe ón",
    "pt": "ci la os ra do ão nh",
    "xx": "да не по ст ов",
}


def generate_text(lang: str, seed: int, num_words: int = 40) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


TRAIN_ROWS = [
    (n, generate_text(lang, n), lang)
    for lang in SYLLABLES
    for n in range(60 if lang == "da" else 20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "zz"),
        (2, "123 ...", "zz"),
        (3, generate_text("es", 99), None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_df(spark, LABELLED_SCHEMA, TRAIN_ROWS + invalid_rows)
        ),
        30,
    )


def test_distinguishes_related_languages_on_held_out_texts(spark, model):
    assert model.families == [["da", "no", "sv"], ["es", "pt"], ["xx"]]
    assert [len(classifiers) for classifiers in (model.between, *model.within)] == [
        3,
        3,
        1,
        0,
    ]
    rows = [
        (n, generate_text(lang, n).upper(), lang)
        for lang in SYLLABLES
        for n in range(100, 130)
    ]
    predictions = model.predict(create_df(spark, LABELLED_SCHEMA, rows)).collect()
    assert all(
        row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in predictions
    )


def test_fits_200_languages_unless_all_in_one_family(spark):
    def make_text(lang: int, seed: int) -> str:
        lang_rng = random.Random(lang)
        text_rng = random.Random(f"{lang} {seed}")
        syllables = [
            "".join(lang_rng.choices("abcdefghijklmnopqrstuvwxyz", k=2))
            for _ in range(8)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(30))

    rows = [
        (seed, make_text(lang, seed), f"l{lang}")
        for lang in range(200)
        for seed in range(6)
    ]
    documents = create_df(spark, LABELLED_SCHEMA, rows)
    model = fit_language_model(documents.filter("doc_id > 0"), 5)
    predictions = model.predict(documents.filter("doc_id = 0"))
    assert len(model.between) == predictions.filter("lang_pred = lang").count() == 200
    with pytest.raises(ValueError, match="19900 machines"):
        fit_language_model(documents, families={"all": [lang for *_, lang in rows]})


def test_predictions_match_reference_ngram_counts_and_one_vs_one_voting(model):
    for lang_a, lang_b in combinations(SYLLABLES, 2):
        text = f"{generate_text(lang_a, 7, 9)} {generate_text(lang_b, 7, 4)}"
        padded, counts = f" {text}    ".encode(), Counter()
        for ngram in (
            padded[i : i + size] for i in range(len(padded) - 3) for size in range(1, 5)
        ):
            counts[
                int.from_bytes(ngram, "little") * language.HASH_MULTIPLIER % 2**32 >> 18
            ] += 1
        vector = [
            math.sqrt(counts[i] / counts.total()) for i in range(language.FEATURES)
        ]
        family = (model.between @ vector).argmax()
        votes = Counter(model.families[family])
        for pair, margin in zip(
            combinations(list(votes), 2), model.within[family] @ vector
        ):
            votes[pair[int(margin < 0)]] += 1
        assert votes[model.identify(text)[0]] == max(votes.values())


def test_prediction_uses_full_text(model):
    assert (
        model.identify(
            generate_text("es", 0, 2000) + " " + generate_text("sv", 0, 60_000)
        )[0]
        == "sv"
    )


def test_model_is_independent_of_duplicates_ids_and_row_order(spark, model):
    rows = [
        (None, text, lang) for _, text, lang in TRAIN_ROWS[::-1] + TRAIN_ROWS[:1] * 200
    ]
    refitted = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, rows).repartition(5), 30
    )
    np.testing.assert_array_equal(refitted.between, model.between)
    np.testing.assert_array_equal(np.vstack(refitted.within), np.vstack(model.within))


def test_predict_handles_edge_cases(spark, model):
    documents = with_conflicting_columns(
        create_text_df(spark, [*EDGE_CASE_TEXTS, (1, "12 € 🎬 ½")])
    )
    predictions = collect_sorted_rows(
        model.predict(documents), "text", "lang_pred", "score", "found"
    )
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 1
    for text, lang, score, passthrough in predictions:
        has_letters = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letters
            else (lang, score) == ("und", 0)
        )
        assert passthrough == "mine"
    assert model.predict(create_text_df(spark, [])).collect() == []


def test_fits_with_zero_or_one_language(spark):
    assert fit_language_model(create_df(spark, LABELLED_SCHEMA, [])).identify(
        "word"
    ) == ("und", 0)
    assert fit_language_model(
        create_df(spark, LABELLED_SCHEMA, TRAIN_ROWS[:3])
    ).identify("word") == ("da", 1)


def test_svm_solver_converges_to_minimum_loss():
    vectors = np.random.default_rng(0).normal(0.3, 1, (60, 5)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    weights = fit_svm([(np.arange(5), vector) for vector in vectors], passes=300)[:5]
    neg_loss_gradient = (
        2 * language.SVM_COST * np.maximum(1 - vectors @ weights, 0) @ vectors
    )
    np.testing.assert_allclose(weights, neg_loss_gradient, atol=1e-3)
