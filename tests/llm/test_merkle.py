import random
from collections import Counter
from itertools import product

import pytest

from grantloom.llm.merkle import compare_trees, build_merkle_tree
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def collect_tree_diffs(spark, pairs):
    texts_df = spark.createDataFrame(pairs, "old string, new string")
    trees_df = texts_df.withColumns(
        {"old_tree": build_merkle_tree("old"), "new_tree": build_merkle_tree("new")}
    )
    return (
        trees_df.withColumn("difference", compare_trees("old_tree", "new_tree"))
        .select("*", "difference.*")
        .collect()
    )


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    texts = [
        "".join(parts)
        for size in range(6)
        for parts in product(["a", "\n", "\r", " ", "# "], repeat=size)
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*texts, *texts, None]])
    )
    roots = {
        (text or "", root)
        for text, root in docs.select("text", build_merkle_tree("text").root).collect()
    }
    assert len(roots) == len({root for _, root in roots}) == len(set(texts))


def test_sections_end_at_blank_lines_and_before_headings(spark):
    text = "é one\n\ntwo\r\n \r\nthree\n## Four"
    (row,) = collect_tree_diffs(spark, [(text, text)])
    sections = [
        [text[leaf.start : leaf.end] for leaf in section.paragraphs]
        for section in row.old_tree.sections
    ]
    assert sections == [["é one"], ["two"], ["three"], ["## Four"]]


def test_edits_in_long_text_are_located_and_change_few_section_digests(spark):
    lines = [generate_text(n, 12) for n in range(20_000)]
    edited = [*lines[:3], "inserted 😀", *lines[3:15_000], "rewritten", *lines[15_001:]]
    (row,) = collect_tree_diffs(spark, [("\n".join(lines), "\n".join(edited))])
    assert [row.old[start:end] for start, end in row.removed] == [lines[15_000]]
    assert [row.new[start:end] for start, end in row.added] == [
        "inserted 😀",
        "rewritten",
    ]
    old_digests, new_digests = (
        {section.digest for section in tree.sections}
        for tree in (row.old_tree, row.new_tree)
    )
    assert len(old_digests) > 1_000 and len(old_digests - new_digests) <= 3


def test_edit_within_paragraph_is_reported_at_sentence_level(spark):
    old = "It costs 3.50 now.  Is that so?! 好。Stay."
    reordered = "Stay.\nIs that so?! 好。 It costs 3.50 now."
    edited, moved = collect_tree_diffs(
        spark, [(old, old.replace("so", "true")), (old, reordered)]
    )
    assert [edited.old[start:end] for start, end in edited.removed] == ["Is that so?!"]
    assert [edited.new[start:end] for start, end in edited.added] == ["Is that true?!"]
    assert edited.likeness == pytest.approx(50 / 76)
    assert (moved.is_equal, moved.likeness, moved.removed, moved.added) == (
        False,
        1,
        [],
        [],
    )


def test_similarity_matches_paragraph_multiset_reference(spark):
    rng = random.Random(0)

    def generate_random_text():
        return "\n".join(
            rng.choices(["", "a", "bb", "ccc", "dddd", "# e"], k=rng.randrange(12))
        )

    for row in collect_tree_diffs(
        spark, [(generate_random_text(), generate_random_text()) for _ in range(400)]
    ):
        old_counts, new_counts = Counter(row.old.splitlines()), Counter(
            row.new.splitlines()
        )
        shared_chars, total_chars = (
            len("".join(lines.elements()))
            for lines in (old_counts & new_counts, old_counts + new_counts)
        )
        assert row.likeness == pytest.approx(
            2 * shared_chars / total_chars if total_chars else 1
        )
        assert row.is_equal == (row.old == row.new)


def test_diff_matches_sentence_multiset_reference(spark):
    rng = random.Random(1)

    def generate_random_text():
        sentences = rng.choices(["a.", "bb!", "ccc?", "dddd."], k=rng.randrange(12))
        return "".join(
            sentence + rng.choice([" ", " ", "\n", "\n\n"]) for sentence in sentences
        )

    for row in collect_tree_diffs(
        spark, [(generate_random_text(), generate_random_text()) for _ in range(5_000)]
    ):
        old_counts = Counter(row.old.split())
        new_counts = Counter(row.new.split())
        assert (
            Counter(row.old[start:end] for start, end in row.removed)
            == old_counts - new_counts
        )
        assert (
            Counter(row.new[start:end] for start, end in row.added)
            == new_counts - old_counts
        )


def test_null_texts_are_treated_as_empty_and_null_trees_compare_as_null(spark):
    rows = collect_tree_diffs(spark, [(None, ""), ("a", None)])
    assert [(row.is_equal, row.likeness) for row in rows] == [(True, 1), (False, 0)]
    trees_df = documents(spark, [(1, "a")]).select(
        build_merkle_tree("text").alias("tree")
    )
    trees_df = trees_df.selectExpr("tree", "IF(tree.root = '', tree, NULL) AS missing")
    assert trees_df.select(compare_trees("tree", "missing")).first()[0] is None


def test_empty_input_returns_no_rows(spark):
    assert collect_tree_diffs(spark, []) == []
