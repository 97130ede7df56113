from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from shoptrail.llm import queries
from shoptrail.llm.language import (
    MAX_NGRAM_LENGTH,
    UNSEEN_DISCOUNT,
    LanguageModel,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents_df,
    get_test_data_dir,
    generate_text,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren"),
    "bb": ("shé", "vor", "mi", "ßu"),
    "cc": ("ka", "tu", "do", "ex"),
}
TRAINING_TEXTS = {
    lang: generate_text(1, 100 * size, syllables)
    for size, (lang, syllables) in enumerate(SYLLABLES.items(), start=1)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((text, lang) for lang, text in TRAINING_TEXTS.items()),
        ("unlabelled words", None),
        (None, "dd"),
    ]
    return LanguageModel.train(spark.createDataFrame(rows, "text string, lang string"))


def features(word, n):
    """Return the character n-grams of the space-padded word, or the word itself if ``n`` is 0."""
    return (
        [
            ngram
            for i in range(len(word) + 3 - n)
            if (ngram := f" {word} "[i : i + n]) != " "
        ]
        if n
        else [word]
    )


def word_gains(word):
    for n in (0, *range(MAX_NGRAM_LENGTH, 0, -1)):
        counts_per_lang = [
            Counter(f for token in text.split() for f in features(token, n))
            for text in TRAINING_TEXTS.values()
        ]
        if known_features := [
            f
            for f in features(word, n)
            if any(f in counts for counts in counts_per_lang)
        ]:
            floor = (
                1 / UNSEEN_DISCOUNT / max(counts.total() for counts in counts_per_lang)
            )
            return [
                sum(
                    math.log((c[f] / c.total() or floor) / floor)
                    for f in known_features
                )
                / len(known_features)
                for c in counts_per_lang
            ]
    return [0.0] * len(TRAINING_TEXTS)


@pytest.mark.parametrize("frequent_terms", [1 << 18, 3])
def test_scores_equal_brute_force_at_every_level_of_backoff(
    spark, model, frequent_terms
):
    texts = [
        generate_text(seed, 4, syllables)
        for seed in range(2, 6)
        for syllables in SYLLABLES.values()
    ]
    texts += [
        "mi",
        "vorvorvorshéshé",
        "qvorq",
        "qvoq",
        "qvq",
        "qqq",
        "ka qqq exdoexdoexdo",
    ]
    actual = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts), model, frequent_terms)
    )
    for text, row in zip(texts, actual, strict=True):
        gains = [
            sum(lang_gains)
            for lang_gains in zip(*map(word_gains, text.split()), strict=True)
        ]
        softmax_denominator = sum(
            math.exp((gain - max(gains)) / math.sqrt(len(text.split())))
            for gain in gains
        )
        assert (row.lang_pred, row.score) == (
            list(TRAINING_TEXTS)[gains.index(max(gains))],
            pytest.approx(1 / softmax_denominator, 1e-5),
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " 12 ... 🙂 \u0301", "日本語", "SHÉVOR, ßu!", "doex" * 50_000]
    actual = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "aa", "bb", "cc"]
    assert [row.score for row in actual[:4]] == [0, 0, 0, pytest.approx(1 / 3)]


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    texts = [None, "123", "日本語", *TRAINING_TEXTS.values()]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            filter_by_language(make_documents_df(spark, texts), model, ["aa", "cc"])
        )
    ] == [3, 5]


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, tmp_path):
    model.save(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert loaded.languages == model.languages
    assert sorted(loaded.words.collect()) == sorted(model.words.collect())
    assert sorted(loaded.ngrams.collect()) == sorted(model.ngrams.collect())


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {
        row.doc_id: row.lang
        for row in queries.read_table(
            spark, get_test_data_dir("sf0.01"), "documents"
        ).collect()
    }
    predictions = queries.language_id(spark, get_test_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        id_: zlib.crc32(b"%d" % id_) % 5 == 0 for id_ in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
