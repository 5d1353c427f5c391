from collections import defaultdict

from pyspark.sql import functions as F

from grantloom.llm import queries, sql
from grantloom.llm.boilerplate import (
    drop_boilerplate,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def test_removes_lines_by_distinct_site_count_with_edge_cases(spark):
    long_text = "\n".join(words(1, 50_000))
    cases = [
        (1, "Menu\nown\n\nTwo sites\n  Menu\r", "a", "own\n\nTwo sites", [0, 4]),
        (2, "Menu", "", "", [0]),
        (3, "Menu\n\nmenu", None, "\nmenu", [0]),
        (3, "Menu\n\nmenu", None, "\nmenu", [0]),
        (3, "Two sites\n\nTwo sites", None, "Two sites\n\nTwo sites", []),
        (None, "Two sites\n\nMenu", None, "Two sites\n", [2]),
        (4, None, "b", None, []),
        (5, "", "c", "", []),
        (
            6,
            long_text.replace("\n", "\nMenu\n"),
            "a",
            long_text,
            list(range(1, 99_999, 2)),
        ),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:3] for case in cases]))
    result = remove_boilerplate(docs, min_sites=3).collect()
    assert_same_rows(
        [
            (row.doc_id, row.text, row.n_lines, tuple(row.removed_lines))
            for row in result
        ],
        [
            (n, cleaned, 0 if text is None else text.count("\n") + 1, tuple(removed))
            for n, text, _, cleaned, removed in cases
        ],
    )
    assert_conflicting_columns_preserved(result)

    cleaned_docs = drop_boilerplate(docs, min_sites=3)
    assert cleaned_docs.columns == docs.columns
    assert_same_rows(
        cleaned_docs.select("doc_id", "text"),
        [(case[0], case[3]) for case in cases if case[0] != 2],
    )


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(
    spark, without_broadcasts
):
    lines = spark.range(1, 700).selectExpr(
        "id AS line_hash", "explode(sequence(id * 1000 + 1, id * 1001)) AS site"
    )
    result = find_boilerplate_lines(
        lines.union(lines), min_sites=300, sketch_bits=7
    ).collect()
    assert sorted(row.line_hash for row in result) == list(range(300, 700))
    assert all(row.n_sites == row.line_hash for row in result if row.is_exact)
    assert any(row.n_sites != row.line_hash for row in result if not row.is_exact)


def test_site_accepts_column_expression(spark, without_broadcasts):
    pages = [(n, f"Same host\nPage {n}", f"https://one.example/{n}") for n in range(3)]
    pages += [
        (n, f"Other hosts\nPage {n}", f"https://host{n}.example/") for n in range(3, 6)
    ]
    result = remove_boilerplate(
        documents(spark, pages), F.expr("parse_url(source, 'HOST')"), min_sites=3
    )
    assert sorted(row.doc_id for row in result.collect() if row.removed_lines) == [
        3,
        4,
        5,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.documents_without_boilerplate(spark, sample),
        sql.DOCUMENTS_WITHOUT_BOILERPLATE,
        sample,
    )


def test_query_matches_python_reference(spark, sample):
    docs = read_rows(sample, "documents")
    sites_by_line = defaultdict(set)
    expected = []
    for doc in docs:
        for line in filter(
            None, (line.encode().strip() for line in (doc["text"] or "").split("\n"))
        ):
            sites_by_line[line].add(doc["source"])
    for doc in docs:
        lines = [] if doc["text"] is None else doc["text"].split("\n")
        kept_lines = [
            line for line in lines if len(sites_by_line[line.encode().strip()]) < 10
        ]
        expected.append(
            (
                doc["doc_id"],
                "\n".join(kept_lines) if lines else None,
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    assert_same_rows(queries.documents_without_boilerplate(spark, sample), expected)


def test_preserves_body_of_duplicate_documents_when_many_sites_quote_each_line(spark):
    body = [" ".join(words(f"body {number}", 30)) for number in range(4)]
    rows = [(site, "\n".join([*body, "Footer"]), str(site)) for site in range(3)]
    quotes = [(line, site) for line in body for site in range(3)]
    rows += [
        (9 + n, f"{' '.join(words(n, 90))}\n{line}\nFooter", str(site))
        for n, (line, site) in enumerate(quotes)
    ]
    text_by_id = dict(
        drop_boilerplate(documents(spark, rows), min_sites=3, spare_copies=True)
        .drop("source")
        .collect()
    )
    assert [text_by_id.pop(site) for site in range(3)] == ["\n".join(body)] * 3
    assert text_by_id == {9 + n: " ".join(words(n, 90)) for n in range(12)}
