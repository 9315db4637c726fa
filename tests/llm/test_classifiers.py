"""Test the three classifiers on small corpora with synthetic languages and insults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from forecourt.llm import language, passages, quality, toxicity
from forecourt.llm.samples import SampleLimits, sample_by_table
from tests.helpers import assert_rows_equal, create_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, build_edge_case_rows, prose

LABELS = "doc_id long, quality int, toxic int"
INSULTS = ["grobwitch", "snarflug", "vexbrudge", "quagjowl"]
SYLLABLES = {
    "ka": ("ka", "lo", "mi", "ne", "ru"),
    "zu": ("zü", "sch", "ach", "ne", "ung"),
    "ya": ("я", "по", "сто", "ри"),
}
SPAM_TEXT = " BUY!! NOW!! $$$ ###" * 25


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def create_labelled_documents(spark, texts, labels):
    labels_df = create_dataframe(
        spark, LABELS, [(doc_id, label, label) for doc_id, label in enumerate(labels)]
    )
    return documents(spark, enumerate(texts)), labels_df


def collect_ordered_by_id(df, column="score"):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        prose(seed, 50 + 3 * seed) + SPAM_TEXT * (seed % 3 == 0) for seed in range(150)
    ]
    return quality.train(
        *create_labelled_documents(
            spark, texts, [int(seed % 3 > 0) for seed in range(150)]
        )
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [(prose if seed % 4 else insulting)(seed, 20 + seed) for seed in range(240)]
    return toxicity.train(
        *create_labelled_documents(
            spark, texts, [int(seed % 4 == 0) for seed in range(240)]
        )
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (prose(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    rows += [(None, "xx"), ("123", "xx"), ("unlabelled words", None)]
    return language.train(
        create_dataframe(spark, "text string, lang string", rows), steps=3000
    )


def test_sample_respects_limits_and_weights_preserve_class_proportions(spark):
    texts = (
        [prose(seed, 20) for seed in range(400)] + ["copied"] * 300 + ["long " * 9000]
    )
    docs_df, labels_df = create_labelled_documents(
        spark, texts, [int(seed < 40) for seed in range(701)]
    )
    labels_df = labels_df.union(labels_df).union(
        create_dataframe(spark, LABELS, [(0, 0, 0), (1,), (None, 1, 1)])
    )
    sample = sample_by_table(docs_df, labels_df, "toxic", SampleLimits(rows=60))
    assert len(set(sample.texts)) == len(sample.texts) == 60
    assert 20 <= sample.labels.sum() <= 40
    assert sample.weights @ sample.labels == pytest.approx(40 / 402)
    assert (
        sample_by_table(
            docs_df.repartition(7), labels_df, "toxic", SampleLimits(60)
        ).texts
        == sample.texts
    )
    small_sample = sample_by_table(
        docs_df, labels_df, "toxic", SampleLimits(text_bytes=2000)
    )
    assert 1800 < len("".join(small_sample.texts)) <= 2000


def test_attention_gradients_match_finite_differences(quality_model):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in quality_model.weights.items()
    }
    model = quality.QualityModel(weights, quality_model.centre)
    features = rng.random((7, passages.NUM_FEATURES)) / 3
    bag_offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - model.forward(features, bag_offsets).score)
        ).mean()

    for name, gradient in model.gradients(features, bag_offsets, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        base_loss = compute_loss()
        weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_attention_detects_spam_at_end_of_long_text(spark, quality_model):
    texts = [prose(1000, 2000), prose(1000, 2000) + SPAM_TEXT]
    result = quality.score(documents(spark, enumerate(texts)), quality_model)
    (clean_score, spam_score), (_, attention) = collect_ordered_by_id(
        result
    ), collect_ordered_by_id(result, "attention")
    assert clean_score > 0.9 and spam_score < 0.3
    assert sum(attention) == pytest.approx(1, abs=1e-4)
    assert sum(attention[-2:]) > 0.5


def test_passage_features_are_independent_of_batching():
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    batch_features, bag_offsets = passages.extract_passage_features(pa.array(texts))
    for text, features in zip(texts, np.split(batch_features, bag_offsets[1:-1])):
        assert np.array_equal(
            passages.extract_passage_features(pa.array([text]))[0], features
        )


def test_detects_insults_in_unseen_texts_of_any_length(spark, toxicity_model):
    toxic = [
        insulting(1000 + num_words, num_words) for num_words in (5, 80, 900, 20_000)
    ]
    toxic.append(prose(1, 40) + " GROBWITCHES, snarflugs!")
    clean = [
        prose(2000 + num_words, num_words) for num_words in (1, 5, 80, 900, 20_000)
    ]
    scores = collect_ordered_by_id(
        toxicity.score(documents(spark, enumerate(toxic + clean)), toxicity_model)
    )
    assert min(scores[:5]) > 0.5 and max(scores[5:]) < 0.1


def test_toxic_dictionary_compresses_insults_better(toxicity_model):
    insult_gain, clean_gain = toxicity_model.dictionaries.gains(
        pa.array([b"snarflug", b"kalomi"])
    )
    assert insult_gain > toxicity_model.thresholds[-1] >= clean_gain


def test_identifies_known_languages_and_rejects_unknown(spark, language_model):
    texts = [prose(99, 12, syllables) for syllables in SYLLABLES.values()]
    texts += [prose(1, 300, SYLLABLES["ka"]) + " " + prose(2, 30_000, SYLLABLES["zu"])]
    texts += [prose(3, 80, ("αβ", "γδ", "εζ")), "12 + 3", None]
    result = language.identify(documents(spark, enumerate(texts)), language_model)
    *known, unknown, digits, null = collect_ordered_by_id(result, "lang_pred")
    assert known == ["ka", "zu", "ya", "zu"]
    assert unknown in SYLLABLES and digits == null == "und"
    assert collect_ordered_by_id(result, "rejected") == [False] * 4 + [True] * 3


def test_clean_texts_are_accepted_despite_label_noise(spark):
    rows = [
        (prose(seed, 60, syllables), lang if seed % 10 else "ka")
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    docs_df = create_dataframe(spark, "text string, lang string", rows)
    assert (
        language.identify(docs_df, language.train(docs_df, steps=3000))
        .filter("rejected")
        .isEmpty()
    )


def test_subwords_do_not_cross_word_boundaries():
    assert sorted(language.hash_subwords("Ab, c")) == sorted(
        language.hash_subwords("c  ab")
    )
    assert len(language.hash_subwords("ab")) == len(
        [" a", "ab", "b ", " ab", "ab ", " ab "]
    )


@pytest.mark.parametrize(
    ("apply", "model"),
    [
        (quality.score, "quality_model"),
        (toxicity.score, "toxicity_model"),
        (language.identify, "language_model"),
    ],
)
def test_scoring_handles_edge_case_rows_and_empty_input(spark, request, apply, model):
    model = request.getfixturevalue(model)
    result = apply(documents(spark, build_edge_case_rows()), model)
    assert_rows_equal(
        result.select("doc_id", "text", "row"),
        [(*row, "row") for row in build_edge_case_rows()],
    )
    scores = {(row.text or "", row.score) for row in result.collect()}
    assert len(scores) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)
    assert apply(documents(spark, []), model).collect() == []
    # The bytes are deliberately invalid UTF-8.
    for text in (lit(None), lit(b"\xff\xfe x").cast("string")):
        assert (
            0
            <= apply(spark.range(1).withColumn("text", text), model).first().score
            <= 1
        )


@pytest.mark.parametrize("marks", [[], [None, None]])
def test_models_trained_without_labels_return_defaults(spark, marks):
    docs_df, labels_df = create_labelled_documents(spark, ["some words", None], marks)
    assert collect_ordered_by_id(
        quality.score(docs_df, quality.train(docs_df, labels_df))
    ) == [0.5, 0.5]
    assert collect_ordered_by_id(
        toxicity.score(docs_df, toxicity.train(docs_df, labels_df))
    ) == [0, 0]
    empty_model = language.train(docs_df.withColumn("lang", lit(None).cast("string")))
    assert collect_ordered_by_id(
        language.identify(docs_df, empty_model), "lang_pred"
    ) == ["und", "und"]


@pytest.mark.parametrize("marks", [[1, 0] * 7, [1] * 13, [None] * 4 + [1, 0]])
def test_training_handles_edge_case_texts(spark, marks):
    docs_df, labels_df = create_labelled_documents(spark, EDGE_CASE_TEXTS, marks)
    lang_df = docs_df.join(
        labels_df.selectExpr("doc_id", "string(toxic) AS lang"), "doc_id"
    )
    for result in (
        quality.score(docs_df, quality.train(docs_df, labels_df, steps=5)),
        toxicity.score(docs_df, toxicity.train(docs_df, labels_df)),
        language.identify(docs_df, language.train(lang_df, steps=50)),
    ):
        assert all(0 <= score <= 1 for score in collect_ordered_by_id(result))
