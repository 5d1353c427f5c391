import random
import re
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantloom.llm import decontamination, queries
from grantloom.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    map_canonical_item_ids,
    flag_contaminated,
)
from grantloom.llm.tiling import greedy_string_tiling
from grantloom.llm.tokens import TokenBlock, hash_tokens
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEM = words("item", 40)


def tokenize(text):
    spaced = re.sub(
        "([\u3040-\u30ff\u3400-\u9fff])",
        r" \1 ",
        unicodedata.normalize("NFKC", text or "").casefold(),
    )
    return re.findall(r"[^\W_]+", spaced)


def make_benchmark_df(spark, rows):
    return documents(spark, rows).selectExpr(
        "doc_id AS item_id", "text", "'clash' AS seeds"
    )


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(doc)):
                pairs = zip(item[item_start:], doc[doc_start:])
                mismatches = (
                    n
                    for n, (item_token, doc_token) in enumerate(pairs)
                    if item_token is None or item_token != doc_token
                )
                length = next(
                    mismatches, min(len(item) - item_start, len(doc) - doc_start)
                )
                best = (item_start, doc_start, length) if length > best[2] else best
        item_start, doc_start, length = best
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append(best)


@given(
    st.lists(
        st.none() | st.text("aAbßsé\u0301e7_- \0\n漢か・ﬁ😀", max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_term_hashes_map_one_to_one_to_regex_tokens(texts):
    block = TokenBlock.of_terms(pa.array(texts, pa.string()))
    expected = [tokenize(text) for text in texts]
    assert block.sizes.tolist() == [len(terms) for terms in expected]
    pairs = set(
        zip(block.hashes.tolist(), (term for terms in expected for term in terms))
    )
    assert len(pairs) == len(dict(pairs)) == len({term for _, term in pairs})


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_tiling_matches_brute_force(item, doc, min_match):
    assert greedy_string_tiling(
        hash_tokens(item), hash_tokens(doc), min_match
    ) == brute_force_tiles(item, doc, min_match)


def test_matches_equal_brute_force_when_items_share_many_ngrams(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_ADDRESS_BITS", 1)
    items = [(n, generate_text(f"item {n}", 8 + n, vocabulary=4)) for n in range(12)]
    docs = [(n, generate_text(n, n, vocabulary=4)) for n in range(45)]
    expected = {}
    for doc_id, text in docs:
        for item_id, item in items:
            tiles = brute_force_tiles(item.split(), text.split(), 3)
            if sum(length for *_, length in tiles) / len(item.split()) >= 0.6:
                expected[doc_id, item_id] = sorted(tiles)
    matches = find_benchmark_matches(
        documents(spark, docs),
        make_benchmark_df(spark, items),
        min_match=3,
        min_coverage=0.6,
    )
    assert {
        (row.doc_id, row.item_id): list(map(tuple, row.tiles))
        for row in matches.collect()
    } == expected
    assert 20 < len(expected) < len(docs) * len(items) / 2


def test_flags_contaminated_documents_with_edge_cases(spark):
    chunks = [" ".join(BENCHMARK_ITEM[start : start + 8]) for start in range(0, 40, 8)]
    cases = {
        1: (
            f"{generate_text(1, 30)} {' '.join(BENCHMARK_ITEM).upper()}, {generate_text(2, 30)}",
            1.0,
        ),
        2: (f" {generate_text(3, 9)}.\n".join(reversed(chunks)), 1.0),
        3: (" ".join(BENCHMARK_ITEM[:20]), 0.5),
        4: (" ".join(BENCHMARK_ITEM[:19] * 3), 0.0),
        5: (" ".join(random.Random(0).sample(BENCHMARK_ITEM, 40)), 0.0),
        6: (None, 0.0),
        7: ("", 0.0),
        8: (f"{generate_text(4, 200_000)} {' '.join(BENCHMARK_ITEM)}", 1.0),
        None: (" ".join(BENCHMARK_ITEM[10:]), 0.75),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()] + [
        (3, cases[3][0]),
        (3, "same id, clean text"),
    ]
    benchmark = make_benchmark_df(
        spark,
        [
            (9, " ".join(BENCHMARK_ITEM)),
            (8, "  ".join(BENCHMARK_ITEM)),
            (7, None),
            (None, ""),
            (6, "?!"),
        ],
    )
    docs = with_conflicting_columns(documents(spark, rows))

    flagged = flag_contaminated(
        docs.selectExpr("*", "'stale' AS Coverage"), benchmark
    ).collect()
    coverage_by_text = dict(cases.values())
    assert len(flagged) == len(rows)
    for row in flagged:
        coverage = coverage_by_text.get(row.text, 0.0)
        expected = (True, 2, 8, coverage) if coverage else (False, 0, None, 0.0)
        assert (row.contaminated, row.n_items, row.item_id, row.coverage) == expected
    assert_conflicting_columns_preserved(flagged)

    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [3, 4, 5, 6, 7]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, " ".join(BENCHMARK_ITEM))]), ([(1, " ".join(BENCHMARK_ITEM))], [])],
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, docs, items):
    assert drop_contaminated(
        documents(spark, docs), make_benchmark_df(spark, items)
    ).count() == len(docs)


def test_query_flags_documents_containing_benchmark_item(spark, sample):
    items = [
        f" {' '.join(tokenize(row['text']))} " for row in read_rows(sample, "benchmark")
    ]
    texts = {
        row["doc_id"]: f" {' '.join(tokenize(row['text']))} "
        for row in read_rows(sample, "documents")
    }
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = queries.benchmark_leaks(spark, sample).collect()
    assert len(result) == len(texts)
    assert (
        full_match_ids
        and {row.doc_id for row in result if row.contaminated} == full_match_ids
    )


def test_short_items_require_full_match_and_duplicates_map_to_canonical_id(spark):
    items = [
        (5, "Who wrote Moby Dick?"),
        (3, "who wrote moby-dick"),
        (3, "WHO wrote Moby Dick"),
        (7, "Ishmael"),
    ]
    texts = [
        "Who wrote Moby Dick?",
        "So who wrote Moby Dick, Ishmael?",
        "Who wrote Moby",
        "Moby Dick, who wrote",
    ]
    benchmark = make_benchmark_df(spark, [*items, (9, " ".join(BENCHMARK_ITEM))])
    matches = find_benchmark_matches(
        documents(spark, [*enumerate(texts), (4, " ".join(BENCHMARK_ITEM))]), benchmark
    )
    assert sorted(
        (row.doc_id, row.item_id, row.n_items, *row.tiles[0])
        for row in matches.collect()
    ) == [
        (0, 3, 2, 0, 0, 4),
        (1, 3, 2, 0, 1, 4),
        (1, 7, 1, 0, 5, 1),
        (4, 9, 1, 0, 0, 40),
    ]
    assert sorted(map_canonical_item_ids(benchmark).collect()) == [
        (3, 3),
        (5, 3),
        (7, 7),
        (9, 9),
    ]
