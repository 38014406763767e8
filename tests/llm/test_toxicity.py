"""Tests for toxicity features, trees, calibration and the full model, using synthetic insults."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farecraft.llm import queries
from farecraft.llm.boosting import fit_isotonic, fit_trees
from farecraft.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from farecraft.llm.toxicity_features import (
    FEATURES,
    MILD,
    STRONG,
    Lexicon,
    dense_features,
)
from farecraft.runtime import create_small_dataframe
from tests.llm.made_up import (
    write_corpus,
    documents,
    collect_sorted,
    make_toxic_text,
    prose,
    deterministic_settings,
)


def make_corpus(seeds):
    return [prose(seed) if seed % 6 else make_toxic_text(seed) for seed in seeds]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels(spark, [(n, int(n % 6 == 0)) for n in range(900)])
    return fit_toxicity_model(
        documents(spark, make_corpus(range(900))), labels_df, max_training_rows=600
    )


def test_drops_unseen_toxic_texts_and_keeps_clean_texts(spark, model):
    seeds = range(3000, 3300)
    docs_df = documents(spark, [*make_corpus(seeds), None, ""])
    clean_ids = [i for i, seed in enumerate(seeds) if seed % 6]
    assert collect_sorted(drop_toxic(docs_df, model), "doc_id") == [
        *clean_ids,
        300,
        301,
    ]


@pytest.mark.parametrize(
    "spelling", ["Z0RBL@T!", "z.o.r.b.l.a.t", "zooooorblat", "grotmonger"]
)
def test_detects_obfuscated_spellings_and_unseen_stem_variants(model, spelling):
    assert model.scores(pa.array([make_toxic_text(1, [spelling])]))[0] > 0.9


def test_dense_features_match_expected_values():
    lexicon = Lexicon(
        pa.array(["zorblat", "grot*"]), np.array([[STRONG, 0], [MILD, 0]])
    )
    texts = pa.array(["YOU are a z0rblat!!", "grotling there", "you zorblat", ""])
    features = dense_features(lexicon, texts, np.array([0, 0, 1, 0]))
    actual = [
        {name: value for name, value in zip(FEATURES, row) if value} for row in features
    ]
    rate_names = "strong_density strong_word_density second_person_rate capitals_rate obfuscation_rate"
    assert actual[0] == {
        **dict.fromkeys(
            [*rate_names.split(), "hit_density", "obfuscated_hit_rate"], 0.25
        ),
        **dict.fromkeys(["strong_hits", "distinct_hits", "hits_near_second_person"], 1),
        **dict.fromkeys(["exclamation_rate", "punctuation_rate"], 0.5),
        "second_person_closeness": 1 / 3,
    }
    assert actual[1] == {"mild_density": 0.5, "hit_density": 0.5, "distinct_hits": 1}
    assert actual[2:] == [{"second_person_rate": 0.5}, {}]


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(9).random((4000, 4))
    targets = (features[:, 1] > 0.6) ^ (features[:, 3] > 0.3)
    trees = fit_trees(features[:3000], targets[:3000].astype(float))
    assert ((trees.margins(features[3000:]) > 0) == targets[3000:]).mean() > 0.95


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 8), st.integers(0, 1)), min_size=1))
def test_isotonic_regression_matches_max_min_formula(points):
    x, y = np.array(points, float).T
    unique_x = np.unique(x)
    expected = [
        max(
            min(y[(lo <= x) & (x <= hi)].mean() for hi in unique_x[i:])
            for lo in unique_x[: i + 1]
        )
        for i in range(len(unique_x))
    ]
    assert fit_isotonic(x, y)(unique_x) == pytest.approx(expected)


@pytest.mark.parametrize(("label", "score"), [(0, 0), (1, 1), (None, 0)])
def test_single_class_or_null_labels_give_constant_score(spark, label, score):
    docs_df = documents(spark, [None, *make_corpus(range(12))])
    model = fit_toxicity_model(docs_df, labels(spark, [(n, label) for n in range(13)]))
    assert set(collect_sorted(score_toxicity(docs_df, model), "score")) == {score}


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def score_corpus(flipped_ids):
        label_rows = [(n, int((n % 6 == 0) != (n in flipped_ids))) for n in range(120)]
        texts = list(enumerate(make_corpus(range(120))))
        data_dir = write_corpus(tmp_path_factory.mktemp("labelled"), texts, label_rows)
        return queries.toxicity(spark, data_dir).sort("doc_id").collect()

    baseline = score_corpus(set())
    assert score_corpus({row.doc_id for row in baseline if row.held_out}) == baseline
