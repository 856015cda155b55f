"""Gradient checks and held-out accuracy tests for the recurrent networks.

The languages and insults are synthetic test data.
"""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.texts import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    make_language_text,
)
from tests.support import assert_rows, collect_rows
from tidyreel.llm import gru, language, toxicity
from tidyreel.llm.language import UNDETERMINED, LanguageIdentifier
from tidyreel.llm.sampling import balanced_sample, in_fold
from tidyreel.llm.toxicity import ToxicityScorer

INSULTS = ["blockhead", "nitwit", "dunderpate"]
LENGTHS = np.array([5, 2, 1, 5])


def make_toxic_text(seed: int) -> str:
    rng = Random(seed)
    words = make_random_text(seed, 20 + seed % 300).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def assert_gradients(weights, loss_fn, gradients) -> None:
    """Check each gradient against central differences along itself and a random direction."""
    rng = np.random.default_rng(1)
    for name, gradient in gradients.items():
        for direction in (
            gradient,
            rng.normal(size=gradient.shape) * (weights[name] != 0),
        ):
            weights_plus, weights_minus = (
                {**weights, name: weights[name] + h * direction} for h in (1e-5, -1e-5)
            )
            finite_diff = (loss_fn(weights_plus) - loss_fn(weights_minus)) / 2e-5
            assert finite_diff == pytest.approx(
                (gradient * direction).sum(), rel=1e-4, abs=1e-9
            ), name


@pytest.fixture(scope="module")
def identifier(spark):
    langs = ["ka"] * 150 + ["ak"] * 40 + ["ru"] * 10
    rows = [
        (seed, make_language_text(lang, seed), lang) for seed, lang in enumerate(langs)
    ]
    invalid_rows = [
        (None, None, "ka"),
        (1, "", "ka"),
        (2, "123", "digits"),
        (3, "unknown", None),
    ]
    return LanguageIdentifier.fit(
        make_documents_df(spark, [*rows, *invalid_rows], ", lang string")
    )


@pytest.fixture(scope="module")
def scorer(spark):
    texts = [
        make_random_text(seed, 20 + seed % 300) if seed % 6 else make_toxic_text(seed)
        for seed in range(400)
    ]
    labels = [(100 + seed, "", int(seed % 6 == 0)) for seed in range(400)]
    edge_case_labels = [
        (0, "", 1),
        (1, "", 0),
        (50, "", None),
        (None, "", 1),
        (100, "", 0),
        (9_999, "", 1),
    ]
    docs = make_documents_df(spark, [*enumerate(texts, 100), *make_edge_case_rows()])
    return ToxicityScorer.fit(
        docs, make_documents_df(spark, [*labels, *edge_case_labels], ", toxic int")
    )


def test_both_directions_match_gru_equations_and_ignore_padding():
    rng = np.random.default_rng(0)
    weights = gru.init_gru_weights(rng, 3, 2)
    inputs = rng.normal(size=(5, 3, 4))
    states = gru.run_gru(weights, inputs, LENGTHS).reshape(5, 2, 2, 4)
    for seq_idx, length in enumerate(LENGTHS):
        for direction, steps in enumerate([range(length), reversed(range(length))]):
            state = np.zeros(2)
            for step in steps:
                preactivations = (
                    weights[direction] @ [*state, *inputs[step, :, seq_idx], 1]
                ).reshape(4, 2)
                update, reset = 1 / (1 + np.exp(-preactivations[:2]))
                state = (1 - update) * state + update * np.tanh(
                    reset * preactivations[2] + preactivations[3]
                )
                assert states[step, direction, :, seq_idx] == pytest.approx(
                    state, abs=1e-5
                )


def test_language_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 2, 1])
    weights = {
        name: param.astype(float)
        for name, param in language.init_weights(rng, 3, 3).items()
    }
    spans = rng.integers(0, 6, (5, 4))

    def compute_loss(weights) -> float:
        _, probs = language.forward(weights, spans, LENGTHS)
        return -np.log(probs[:, labels, range(4)][gru.sequence_mask(LENGTHS)]).mean()

    assert_gradients(
        weights,
        compute_loss,
        language.compute_gradients(weights, spans, LENGTHS, labels),
    )


def test_toxicity_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    is_toxic = np.array([True, False, True, False])
    initial_weights = toxicity.new_weights(rng, np.ones(4), 3)
    weights = {
        name: rng.normal(0, 3, param.shape) for name, param in initial_weights.items()
    }
    weights["gru"] = initial_weights["gru"].astype(float)
    word_indices = np.array([1, 1, 2, 3, 3])
    feature_indices = np.array([0, 1, 1, 2, 3])
    windows = toxicity.WindowBatch(rng.integers(0, 4, (5, 4)), LENGTHS)

    def compute_loss(weights) -> float:
        *_, scores = toxicity.forward(
            weights,
            toxicity.word_vectors(weights, word_indices, feature_indices),
            windows,
        )
        return -np.log(np.where(is_toxic, scores, 1 - scores)).mean()

    assert_gradients(
        weights,
        compute_loss,
        toxicity.gradients(weights, word_indices, feature_indices, windows, is_toxic),
    )


def test_identifies_held_out_texts_including_rare_languages(spark, identifier):
    langs = dict(enumerate([*SYLLABLES] * 20, 1_000))
    docs = make_documents_df(
        spark,
        [(seed, make_language_text(lang, seed, 6)) for seed, lang in langs.items()],
    )
    assert identifier.languages == sorted(SYLLABLES)
    assert_rows(
        docs.select("doc_id", identifier.identify("text")["lang"]), langs.items()
    )


def test_labels_every_byte_and_predicts_majority_language(spark, identifier):
    ka_text = make_language_text("ka", 1, 2_000)
    ak_text = make_language_text("ak", 2, 6_000)
    docs = make_documents_df(spark, [(1, ka_text + ak_text)])
    prediction, labels = docs.select(
        identifier.identify("text"), identifier.label_bytes("text")
    ).first()
    assert prediction.lang == "ak" and prediction.score == pytest.approx(0.75, abs=0.03)
    expected = ["ka"] * len(ka_text) + ["ak"] * len(ak_text)
    assert np.mean(np.array(identifier.languages)[labels] == expected) > 0.98


def test_language_is_undetermined_for_text_without_letters_or_untrained_model(
    spark, identifier
):
    docs = make_documents_df(spark, make_edge_case_rows())
    for text, prediction in collect_rows(
        docs.select("text", identifier.identify("text"))
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction["lang"] in SYLLABLES and 0 < prediction["score"] <= 1
        else:
            assert prediction == {"lang": UNDETERMINED, "score": 0}
    untrained = LanguageIdentifier.fit(make_documents_df(spark, [], ", lang string"))
    assert_rows(
        docs.select(untrained.identify("text")["lang"]).distinct(), [(UNDETERMINED,)]
    )


def test_flags_held_out_insults_in_any_position_or_form_without_false_positives(
    spark, scorer
):
    long_text = make_random_text(7, 30_000)
    toxic = [make_toxic_text(seed) for seed in range(1_000, 1_030)]
    toxic += [
        f"{long_text} nitwit blockhead",
        "You NITWIT!",
        f"{make_random_text(8, 50)} (blockheaded)",
    ]
    clean = [
        long_text,
        *(make_random_text(seed, seed % 400) for seed in range(2_001, 2_600, 7)),
    ]
    docs = make_documents_df(
        spark, [*((1, text) for text in toxic), *((0, text) for text in clean)]
    )
    predictions_df = docs.select(
        "doc_id", scorer.score("text") >= toxicity.TOXICITY_THRESHOLD
    ).distinct()
    assert_rows(predictions_df, [(0, False), (1, True)])


def test_toxicity_is_zero_for_text_without_words_or_untrained_model(spark, scorer):
    docs = make_documents_df(spark, make_edge_case_rows())
    for text, score in collect_rows(docs.select("text", scorer.score("text"))):
        assert (
            0 < score < toxicity.TOXICITY_THRESHOLD
            if (text or "").strip()
            else score == 0
        )
    for labels in ([], [(5, "", 1)]):
        untrained = ToxicityScorer.fit(
            docs, make_documents_df(spark, labels, ", toxic int")
        )
        assert_rows(docs.select(untrained.score("text")).distinct(), [(0.0,)])
    for rows in ([], [(1, None)], [(1, "a")]):
        assert len(
            collect_rows(make_documents_df(spark, rows).select(scorer.score("text")))
        ) == len(rows)


@pytest.mark.parametrize(
    ("clean", "toxic", "cut"),
    [
        ([-6, -1], [5, 7], 0),
        ([-6, 0.5, 1], [4, 7], 2.5),
        ([-6, -5], [-1, 7], -3),
        ([-6, -5, 0.5, 1, 9], [-7, 4, 7], 2.5),
        ([2], [2], 0),
    ],
)
def test_threshold_changes_only_to_reduce_errors_and_ignores_label_noise(
    clean, toxic, cut
):
    is_toxic = np.repeat([False, True], [len(clean), len(toxic)])
    assert toxicity.find_best_threshold(np.array(clean + toxic, float), is_toxic) == cut


def test_windows_overlap_and_cover_every_word():
    sizes = [0, 1, 128, 129, 224, 225]
    windows = toxicity.overlapping_windows(np.cumsum([0, *sizes]))
    assert [
        (doc, start - sum(sizes[:doc]), length) for doc, start, length in zip(*windows)
    ] == [
        (1, 0, 1),
        (2, 0, 128),
        *[(3, start, 128) for start in (0, 1)],
        *[(4, start, 128) for start in (0, 96)],
        *[(5, start, 128) for start in (0, 96, 97)],
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "id AS doc_id", "nullif(sign(id - 20), 0) AS label"
    )
    sample = collect_rows(balanced_sample(df, 200))
    assert sample == collect_rows(balanced_sample(df.repartition(7), 200))
    labels = [label for _, label in sample]
    assert labels.count(-1) == 20 and 70 < labels.count(1) < 130 and None not in labels


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, *range(-5, 20)]
    expected = [(n, n is not None and crc32(str(n).encode()) % 4 == 2) for n in ids]
    assert_rows(
        make_documents_df(spark, [(n, "") for n in ids]).select(
            "doc_id", in_fold(4, 2)
        ),
        expected,
    )
