"""Language profiles and distances match a reference that counts n-grams word by word."""

import re
from collections import Counter

import pytest

from farecraft.llm import language
from farecraft.llm.language import identify_language, learn_profiles
from farecraft.runtime import create_small_dataframe
from tests.llm.made_up import documents, collect_sorted

PROFILE_SIZE = 60
SAMPLES = [
    ("en", "The weather is fine and they think that the others will come with them."),
    ("en", "Nothing is there, then."),
    ("de", "Ich möchte nicht, daß sich die Schüler über schlechte Bücher ärgern."),
    ("ru", "Сегодня хорошая погода, и они ОЧЕНЬ долго гуляют по городу."),
    (None, "zzz zzz zzz"),
    ("digits", "12 34"),
    ("de", None),
]


def build_ngram_profile(*texts):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


@pytest.fixture(scope="module")
def samples(spark):
    return create_small_dataframe(
        spark, SAMPLES, "lang string, text string"
    ).repartition(2)


@pytest.fixture(scope="module")
def profiles(samples):
    return learn_profiles(samples, profile_size=PROFILE_SIZE)


def test_profiles_count_all_labelled_texts(profiles):
    assert profiles == {
        lang: build_ngram_profile(
            *(text for label, text in SAMPLES if label == lang and text)
        )
        for lang in ("de", "en", "ru")
    }


def test_predicts_language_of_nearest_profile(spark, profiles):
    texts = [
        "they think, then",
        "schlechte Schüler",
        "очень хорошо",
        "ich " * 9 + "then " * 90_000,
    ]
    predictions = collect_sorted(
        identify_language(documents(spark, texts), profiles), "lang_pred", "score"
    )
    assert [lang for lang, _ in predictions] == ["en", "de", "ru", "en"]
    for text, (lang, score) in zip(texts, predictions):
        doc_profile, lang_profile = build_ngram_profile(text), profiles[lang]
        rank_distances = [
            abs(i - lang_profile.index(g)) if g in lang_profile else PROFILE_SIZE
            for i, g in enumerate(doc_profile)
        ]
        assert score == pytest.approx(
            1 - sum(rank_distances) / PROFILE_SIZE / len(doc_profile)
        )


def test_handles_texts_without_letters_and_tied_scores(spark, profiles):
    docs = documents(spark, [None, "", "12 _ ½ 😀", "́", "你好"])
    predictions = collect_sorted(
        identify_language(docs, profiles), "lang_pred", "score"
    )
    assert predictions == [("und", 0)] * 4 + [("de", 0)]
    assert set(collect_sorted(identify_language(docs, {}), "lang_pred")) == {"und"}


def test_too_many_languages_raises(samples, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(samples)
