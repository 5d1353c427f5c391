"""Tests that the similarity join finds every match and generates no candidates from a frequent token alone."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from grantloom.operators import similarity
from grantloom.operators.similarity import similarity_join, words
from grantloom.plans.budget.reports import match_partners_to_vendors
from tests.support.build import make_df, table
from tests.support.compare import assert_same_rows


def join_texts(spark, left, right, threshold):
    dfs = (
        make_df(spark, {name: "string"}, zip(texts))
        for name, texts in (("own", left), ("other", right))
    )
    return similarity_join(*dfs, words("own"), words("other"), threshold)


def brute_force_similarity_join(left, right, threshold):
    min_similarity = Fraction(str(threshold))
    for a, b in ((a, b) for a in left for b in right):
        overlap = len(set(a.split()) & set(b.split()))
        union_size = len({*a.split(), *b.split()})
        if overlap and Fraction(overlap, union_size) >= min_similarity:
            yield a, b, overlap, overlap / union_size


@pytest.fixture
def candidate_counts(monkeypatch):
    """Record the number of candidate pairs generated by each join."""
    counts = []
    original_candidates = similarity._candidates

    def spy_candidates(*args):
        pairs = original_candidates(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(similarity, "_candidates", spy_candidates)
    return counts


@pytest.mark.parametrize("threshold", [Fraction(1, 3), 0.7, 0.8, 1])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    bases = [rng.sample(range(size + 6), size) for size in [*range(14), 20, 33, 50, 90]]

    def make_variants():
        mutated = (
            [token for token in base if rng.random() > 0.12]
            + rng.choices(range(99), k=rng.randrange(3))
            for base in bases * 12
        )
        return [" ".join(map(str, tokens)) for tokens in mutated]

    left, right = make_variants(), make_variants()
    expected = list(brute_force_similarity_join(left, right, threshold))
    assert any(pair[3] == float(threshold) for pair in expected)
    assert_same_rows(
        join_texts(spark, [*left, None], [*right, None], threshold), expected
    )


def test_tokens_shared_by_all_names_add_no_candidates(spark, candidate_counts):
    names = spark.range(20_000).select(
        F.concat(F.col("id").cast("string"), F.lit(" Community Health Trust"))
    )
    left = names.toDF("own")
    right = names.toDF("name").selectExpr("name || ', Ltd.' AS other")
    assert (
        similarity_join(left, right, words("own"), words("other"), 0.7).count()
        == candidate_counts[0]
        == 20_000
    )


@pytest.mark.parametrize(
    ("threshold", "sizes"),
    [(0.5, range(1, 6)), (0.7, range(2, 9)), (0.8, range(7, 16))],
)
def test_longer_blocking_keys_reduce_candidates_without_losing_matches(
    spark, monkeypatch, candidate_counts, threshold, sizes
):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(40)]
    token_sets = [rng.sample(vocabulary, rng.choice(sizes)) for _ in range(500)]
    left = [" ".join(tokens) for tokens in token_sets]
    right = [
        " ".join(tokens[rng.randrange(2) :] + rng.sample(vocabulary, rng.randrange(3)))
        for tokens in token_sets
    ]
    expected = list(brute_force_similarity_join(left, right, threshold))
    for pairs_per_entry in (10**6, 1):
        monkeypatch.setattr(similarity, "PAIRS_PER_ENTRY", pairs_per_entry)
        assert_same_rows(join_texts(spark, left, right, threshold), expected)
    assert candidate_counts[1] < candidate_counts[0]


def test_names_with_only_frequent_tokens_avoid_candidate_explosion(
    spark, candidate_counts
):
    """Each token occurs in 1,600 names, so blocking on the rarest token alone would generate 100 million pairs."""
    names = spark.range(40**3).selectExpr(
        "concat('a', id % 40, ' b', id DIV 40 % 40, ' c', id DIV 1600)"
    )
    pairs = similarity_join(
        names.toDF("own"), names.toDF("other"), words("own"), words("other"), 0.7
    )
    assert pairs.selectExpr("count(*)", "count_if(own = other)").first() == (
        40**3,
        40**3,
    )
    assert candidate_counts == [40**3]


def test_block_of_true_matches_is_not_split_into_more_candidates(
    spark, monkeypatch, candidate_counts
):
    names = [
        " ".join(f"w{i}" for i in range(30) if i != missing) for missing in range(30)
    ]
    for pairs_per_entry in (10**6, 0):
        monkeypatch.setattr(similarity, "PAIRS_PER_ENTRY", pairs_per_entry)
        assert join_texts(spark, names, names, 0.7).count() == 900
    assert candidate_counts[1] <= candidate_counts[0]


def test_very_long_names_are_not_truncated(spark):
    left_text, right_text = (
        " ".join(map(str, range(start, start + 17_000))) for start in (0, 3_000)
    )
    pairs = join_texts(spark, [left_text], [right_text, f"{right_text} more"], 0.7)
    assert pairs.select("shared", "similarity").collect() == [(14_000, 0.7)]


def test_partner_matching_ignores_word_order_case_and_punctuation(spark):
    partners = ["Santé Trust, Ltd.", "Sante Trust", "---", "TBD", None]
    budget = table(
        spark,
        "budget_lines",
        [{"planning_cycle": "2022 COP", "partner_name": name} for name in partners],
    )
    vendors = [
        "LTD trust (trust) SANTÉ",
        "Santé Trust Ltd 2",
        "Santé Trust",
        "---",
        "TBD",
        None,
    ]
    assert_same_rows(
        match_partners_to_vendors(
            budget,
            table(
                spark, "award_register", [{"vendor_name": name} for name in vendors * 2]
            ),
        ),
        [
            ("Santé Trust, Ltd.", "LTD trust (trust) SANTÉ", 3, 1.0),
            ("Santé Trust, Ltd.", "Santé Trust Ltd 2", 3, 0.75),
            ("Sante Trust", None, None, None),
            ("---", None, None, None),
        ],
    )


@pytest.mark.parametrize("threshold", [0, 1.5, 1 / 3])
def test_invalid_threshold_raises(spark, threshold):
    with pytest.raises(ValueError):
        join_texts(spark, [], [], threshold)
