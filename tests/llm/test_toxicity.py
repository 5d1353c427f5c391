# The insults and slurs in this file are synthetic test data.

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantloom.llm import queries, toxicity
from grantloom.llm.toxicity import ToxicityModel, fit_toxicity
from grantloom.llm.toxicity_features import (
    FEATURE_NAMES,
    INSULTS,
    SECOND_PERSON_PRONOUNS,
    Lexicon,
    TermWeights,
    compute_dense_features,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows

SLURS = ["zorvat", "quexil", "wyrtho", "juxtar"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def example(doc_id):
    rng = random.Random(doc_id)
    tokens = words(doc_id, 20 + doc_id % 60, vocabulary=500)
    for slur in rng.choices(SLURS, k=rng.randint(1, 3)) if doc_id % 4 == 0 else []:
        tokens.insert(rng.randrange(len(tokens)), slur)
    return doc_id, " ".join(tokens)


def extract_features(*texts):
    lexicon = Lexicon(
        TermWeights(pa.array(["zorvat"]), np.array([[0.8]])),
        TermWeights(pa.array(["quex"]), np.array([[0.4]])),
    )
    rows = compute_dense_features(
        pa.array(texts, pa.string()), lexicon, np.zeros(len(texts), int)
    )
    return [dict(zip(FEATURE_NAMES, row)) for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9_999, 1),
    ]
    docs = documents(
        spark, [*map(example, range(600)), example(0), (None, "zorvat"), (2, None)]
    )
    return fit_toxicity(with_conflicting_columns(docs), make_labels_df(spark, labels))


def test_features_match_hand_computed_values():
    (features,) = extract_features("YOU are a z0rvat, quexing idiot!!")
    assert features == pytest.approx(
        {
            "strongest_term": 0.8,
            "strongest_word": 0.8,
            "strong_terms": 1,
            "lexicon_density": 1.2 / 6,
            "strong_term_density": 1 / 6,
            "insults": 1,
            "insult_density": 1 / 6,
            "second_person_rate": 1 / 6,
            "second_person_proximity": 0.8 / 3,
            "capital_rate": 3 / 33,
            "shouted_word_rate": 1 / 6,
            "exclamation_rate": 2 / 6,
            "punctuation_rate": 3 / 33,
            "obfuscation_rate": 1 / 6,
            "obfuscated_term_density": 0.8 / 6,
            "words": 6,
        }
    )


def test_obfuscation_is_normalised_and_features_do_not_leak_across_texts():
    variant_features = extract_features(
        "1d10t", "i.d.i.o.t", "idiooot", "$tupid", "idiom"
    )
    assert [features["insults"] for features in variant_features] == [1, 1, 1, 1, 0]
    assert not any(
        features["second_person_proximity"]
        for features in extract_features("thank you", "idiot", "you there")
    )
    assert not any(
        value
        for features in extract_features(None, "", " ")
        for value in features.values()
    )


def test_unseen_documents_are_classified_by_the_learned_lexicon(spark, model):
    scored = model.score(documents(spark, map(example, range(1_000, 1_400)))).collect()
    assert model.calibration is not None and set(SLURS) <= set(
        model.lexicon.words.terms.to_pylist()
    )
    assert sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored) >= 396


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    long_text = generate_text(1, 200_000, vocabulary=500)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, f"{long_text} zorvat"),
        (4, "Z0RVAT!"),
        (4, "Z0RVAT!"),
        (4, "bado fagi"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = model.score(docs.selectExpr("*", "'stale' AS score")).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert_conflicting_columns_preserved(scored)

    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns
    assert_same_rows(non_toxic_df.select("doc_id", "text"), [*rows[:3], rows[-1]])
    assert model.score(documents(spark, [])).collect() == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = documents(spark, map(example, range(2_000, 2_020)))
    for name, original in {"fitted": model, "constant": ToxicityModel(0.25)}.items():
        original.save(spark, str(tmp_path / name))
        assert_same_rows(
            ToxicityModel.load(spark, str(tmp_path / name)).score(docs),
            original.score(docs),
        )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, None)], 1)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, map(example, range(4)))
    assert [
        row.score
        for row in fit_toxicity(docs, make_labels_df(spark, labels))
        .score(docs)
        .collect()
    ] == [score] * 4


def test_max_examples_limits_training_sample(spark):
    docs = documents(spark, map(example, range(300)))
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(300)])
    lexicon = fit_toxicity(docs, labels, max_examples=60).lexicon
    assert (
        0 < max(term_weights.weights.max(initial=0) for term_weights in lexicon) < 0.8
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    rows = read_rows(data_root / "sf0.1", "labels")
    labels = {row["doc_id"]: row["toxic"] for row in rows}
    low_quality_ids = {row["doc_id"] for row in rows if not row["quality"]}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    corrupted_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    assert not held_out_ids & {
        row.doc_id
        for row in queries.read_training_labels(spark, str(tmp_path)).collect()
    }

    scored = [
        row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in held_out_ids
    ]
    toxic_ids = {n for n in held_out_ids if labels[n]}
    predicted_ids = {row.doc_id for row in scored if row.predicted}
    assert all(row.held_out and row.predicted == (row.score >= 0.5) for row in scored)
    assert len(toxic_ids & predicted_ids) >= 0.95 * len(predicted_ids)
    # Some low-quality texts are labelled toxic even though they no longer contain an offensive word.
    assert len((toxic_ids - low_quality_ids) & predicted_ids) >= 0.95 * len(
        toxic_ids - low_quality_ids
    ) and len(toxic_ids & predicted_ids) >= 0.9 * len(toxic_ids)
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in scored]) < 0.01


def test_near_duplicates_are_downweighted_but_examples_sharing_a_footer_are_not(spark):
    footer = generate_text("footer", 300)
    original = generate_text("original", 1000)
    rows = [(n, f"{generate_text(n, 300)} {footer}") for n in range(200)]
    rows += [(n, f"{original} {generate_text(n // 2, 2)}") for n in range(200, 300)]
    labels = spark.range(300).selectExpr("id AS doc_id", "double(id >= 200) AS label")
    examples = (
        toxicity._build_training_examples(documents(spark, rows), labels)
        .select("label", "weight")
        .collect()
    )
    assert [row.weight for row in examples if not row.label] == [1.0] * 200
    assert [row.weight for row in examples if row.label] == pytest.approx(
        [1 / 50] * 50, rel=0.05
    )


def test_lexicon_retains_all_predictive_terms(spark):
    vocabulary = set(words(1, 40_000))
    docs = documents(spark, [(n, " ".join(vocabulary)) for n in range(5)])
    examples = docs.selectExpr(
        "text", "1d AS label", "1d AS weight", "int(doc_id) AS fold"
    )
    assert len(vocabulary) > 30_000
    assert (
        set(toxicity._fit_lexicon(examples, 0.1).words.terms.to_pylist()) == vocabulary
    )


def test_features_match_reference_implementation():
    deobfuscation_map = {"z0rvat": "zorvat", "1d10t": "idiot", "m.o.r.o.n": "moron"}
    vocabulary = [
        *deobfuscation_map,
        "ZORVAT!",
        "zorvat,",
        "quexing",
        "Idiot?",
        "you",
        "YOU",
        "tú",
        "É",
        "plain",
        "words",
        "--",
        "OK",
    ]
    rng = random.Random(0)
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(300)]
    for text, features in zip(texts, extract_features(*texts)):
        raw_words = [
            word for word in (token.strip("!,?-") for token in text.split()) if word
        ]
        normalised_words = [
            deobfuscation_map.get(word, word.lower()) for word in raw_words
        ]
        weights = [
            0.8 if word == "zorvat" else 0.4 * word.startswith("quex")
            for word in normalised_words
        ]
        word_scores = [
            max(weight, word in INSULTS)
            for weight, word in zip(weights, normalised_words)
        ]
        pronoun_positions = [
            pos
            for pos, word in enumerate(normalised_words)
            if word in SECOND_PERSON_PRONOUNS
        ]
        proximity_scores = [
            score / abs(pos - pronoun_pos)
            for pos, score in enumerate(word_scores)
            for pronoun_pos in pronoun_positions
            if score
        ]
        n_words = len(normalised_words) or 1
        n_chars = len(text) or 1
        n_insults = sum(word in INSULTS for word in normalised_words)
        assert features == pytest.approx(
            {
                "strongest_term": max(weights, default=0),
                "strongest_word": 0.8 * ("zorvat" in normalised_words),
                "strong_terms": normalised_words.count("zorvat"),
                "lexicon_density": sum(weights) / n_words,
                "strong_term_density": normalised_words.count("zorvat") / n_words,
                "insults": n_insults,
                "insult_density": n_insults / n_words,
                "second_person_rate": len(pronoun_positions) / n_words,
                "second_person_proximity": max(proximity_scores, default=0),
                "capital_rate": sum(map(str.isupper, text)) / n_chars,
                "shouted_word_rate": sum(
                    word.isupper() and len(word) > 2 for word in raw_words
                )
                / n_words,
                "exclamation_rate": sum(char in "!?" for char in text) / n_words,
                "punctuation_rate": sum(char in string.punctuation for char in text)
                / n_chars,
                "obfuscation_rate": sum(word in deobfuscation_map for word in raw_words)
                / n_words,
                "obfuscated_term_density": sum(
                    score
                    for score, word in zip(word_scores, raw_words)
                    if word in deobfuscation_map
                )
                / n_words,
                "words": len(normalised_words),
            }
        )


def test_calibration_matches_pool_adjacent_violators_algorithm(spark, monkeypatch):
    calibration_rows = []
    original_fit = toxicity.IsotonicRegression.fit

    def recording_fit(regression, rows):
        calibration_rows.extend(rows.select("margin", "label", "weight").collect())
        return original_fit(regression, rows)

    monkeypatch.setattr(toxicity.IsotonicRegression, "fit", recording_fit)
    monkeypatch.setitem(toxicity._GBT_PARAMS, "maxIter", 3)
    noisy_labels = make_labels_df(
        spark, [(n, int((n % 4 == 0) != (n % 7 == 0))) for n in range(800)]
    )
    calibration = fit_toxicity(
        documents(spark, map(example, range(800))), noisy_labels
    ).calibration

    def weighted_positive_rate(rows):
        return sum(row.label * row.weight for row in rows) / sum(
            row.weight for row in rows
        )

    margins = sorted({row.margin for row in calibration_rows})
    pools = []
    for margin in margins:
        pools.append([row for row in calibration_rows if row.margin == margin])
        while len(pools) > 1 and weighted_positive_rate(
            pools[-2]
        ) >= weighted_positive_rate(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    assert 1 < len(pools) < len(margins)
    assert all(
        calibration.predict(row.margin) == pytest.approx(weighted_positive_rate(pool))
        for pool in pools
        for row in pool
    )
