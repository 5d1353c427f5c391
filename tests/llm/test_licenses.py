# The copyright holders and the "House" license in this file are fictional test data.

import textwrap
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from grantloom.llm import queries
from grantloom.llm.license_catalog import LICENSE_TEXTS
from grantloom.llm.licenses import load_builtin_licenses, read_licenses, scan_licenses
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.plain_licenses import normalize_text
from tests.support.compare import assert_same_rows


def collect_licenses(spark, rows, catalog=None):
    results = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), catalog
    ).collect()
    return [(row.doc_id, *row.licenses) for row in results]


def test_matching_ignores_formatting_but_not_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright © 2019 Example Ltd\r\n\r\n{textwrap.fill(mit, 37)}\r\n",
            "MIT",
        ),
        (
            textwrap.indent(
                mit.upper().replace("SUBLICENSE", "sub-licence").replace('"', "”"),
                " * ",
            ),
            "MIT",
        ),
        (
            f"# Copyright 2001-2020 Example\n# All rights reserved.\n{bsd.replace('holder', 'owner')}",
            "BSD-3-Clause",
        ),
        (
            bsd.replace("1. ", "* ").replace("2. ", " (b) ").replace(" and ", " & "),
            "BSD-3-Clause",
        ),
        (LICENSE_TEXTS["BSD-2-Clause"], "BSD-2-Clause"),
        (LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        (mit.replace("free of charge", "for a fee"),),
        (f"{mit} The Software shall be used for good.",),
        ("It was never released under the MIT License, they say.",),
        (
            "// SPDX-License-Identifier: GPL-2.0-or-later\nint main() {}",
            "GPL-2.0-or-later",
        ),
        (
            "Licensed under the GPLv2\nand\nlicensed under CC BY-SA 4.0!",
            "CC-BY-SA-4.0",
            "GPL-2.0-only",
        ),
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    assert_same_rows(
        collect_licenses(spark, rows),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


def test_matches_include_scope(spark):
    text = f"Intro\n\n{LICENSE_TEXTS['MPL-2.0']}\n\nMore\nAll rights reserved."
    mixed_doc, license_only_doc = (
        scan_licenses(documents(spark, [(1, text), (2, LICENSE_TEXTS["ISC"])]))
        .orderBy("doc_id")
        .collect()
    )
    assert mixed_doc.matches == [
        ("LicenseRef-All-Rights-Reserved", "line"),
        ("MPL-2.0", "paragraph"),
    ]
    assert license_only_doc.matches == [("ISC", "document")]


def test_embedded_multi_paragraph_license_matches_only_in_full(spark):
    grant, condition, disclaimer = LICENSE_TEXTS["MIT"].split("\n\n")
    header = textwrap.indent(
        f"Copyright (c) 2020 Example\n\n{LICENSE_TEXTS['BSD-3-Clause']}",
        " * ",
        lambda _: True,
    )
    cases = [
        ([f"/*\n{header}\n */\nint main() {{}}"], "BSD-3-Clause"),
        (
            [
                "Read me",
                grant,
                condition,
                disclaimer,
                "Also",
                LICENSE_TEXTS["ISC"],
                LICENSE_TEXTS["MIT"],
            ],
            "ISC",
            "MIT",
        ),
        (["Read me", grant, condition, "Not for sale.", disclaimer],),
        (["Read me", grant, disclaimer, condition],),
        (["Read me", grant, grant, grant],),
        ([disclaimer],),
    ]
    rows = [(doc_id, "\n\n".join(case[0])) for doc_id, case in enumerate(cases)]
    results = scan_licenses(documents(spark, rows * 3)).orderBy("doc_id").collect()
    assert [row.matches for row in results] == [
        [(license_id, "passage") for license_id in case[1:]] for case in cases
    ]


def test_each_builtin_text_matches_only_its_own_license(spark):
    catalog = load_builtin_licenses(spark)
    docs = catalog.withColumn("doc_id", F.xxhash64("license_id"))
    matches_df = scan_licenses(docs).selectExpr(
        "doc_id", "filter(matches, m -> m.scope = 'document').license_id AS ids"
    )
    assert (
        matches_df.where("size(ids) <> 1 OR xxhash64(get(ids, 0)) <> doc_id").collect()
        == []
    )


def test_edge_case_rows_with_file_based_catalog(spark, tmp_path, without_broadcasts):
    for name, text in {
        "House": "Use it\nfreely.",
        "House-2": "use it freely",
        "Blank": "© 2020 Example\n--",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text, encoding="utf-8")
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "No"),
        *((doc_id, "Use it freely") for doc_id in (None, 4, 4)),
    ]
    rows.append((5, f"{generate_text(1, 200_000)}\nUse it, freely"))
    expected = [
        (1,),
        (2,),
        (3,),
        (4,),
        *((doc_id, "House", "House-2") for doc_id in (None, 4, 5)),
    ]
    assert_same_rows(
        collect_licenses(spark, rows, read_licenses(spark, str(tmp_path))), expected
    )


def test_empty_tables(spark):
    assert collect_licenses(spark, []) == []
    assert collect_licenses(
        spark, [(1, LICENSE_TEXTS["MIT"])], load_builtin_licenses(spark).limit(0)
    ) == [(1,)]


def test_query_detects_notices_without_python_udfs(spark, sample):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc["doc_id"],
            *(
                license_id
                for notice, license_id in notices.items()
                if notice in (doc["text"] or "").splitlines()
            ),
        )
        for doc in read_rows(sample, "documents")
    ]
    result_df = queries.document_licenses(spark, sample)
    assert_same_rows(
        [(row.doc_id, *row.licenses) for row in result_df.collect()], expected
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "BroadcastHashJoin" in get_executed_plan(result_df)


def test_detects_license_on_same_line_as_copyright_statement(spark):
    single_line_mit = " ".join(LICENSE_TEXTS["MIT"].split())
    texts = [
        "Copyright 2020 Foo Inc. Licensed under the MIT License.",
        "// © 2020 J. Foo. All rights reserved. Released under the MIT License",
        "Licensed under the MIT License. Copyright (c) 2020 Foo Inc.",
        f"Copyright (c) 2020 Foo Inc. {single_line_mit}",
        f"MIT License Copyright (c) 2020 Foo {single_line_mit}",
    ]
    rows = [
        *enumerate(texts),
        (
            9,
            "Copyright 2020 Foo Inc. Licensed under the MIT License, except on Sundays.",
        ),
    ]
    assert_same_rows(
        collect_licenses(spark, rows), [*((doc_id, "MIT") for doc_id in range(5)), (9,)]
    )


def test_system_license_files_match_at_document_scope(spark):
    licenses_dir = Path("/usr/share/common-licenses")
    license_id_by_file = {
        name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")
    }
    license_id_by_file |= {
        name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")
    }
    license_id_by_file |= {
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    license_id_by_file |= {"Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"}
    if not all((licenses_dir / name).exists() for name in license_id_by_file):
        pytest.skip("this system has no copies of the common licences")
    texts = [
        (licenses_dir / name).read_text(encoding="utf-8") for name in license_id_by_file
    ]
    variants = [
        *texts,
        *(textwrap.indent(text.upper(), "# ") for text in texts),
        *(f"{text} No." for text in texts),
    ]
    results = (
        scan_licenses(documents(spark, enumerate(variants))).orderBy("doc_id").collect()
    )
    document_matches = [
        [match.license_id for match in row.matches if match.scope == "document"]
        for row in results
    ]
    assert document_matches == [
        [license_id] for license_id in license_id_by_file.values()
    ] * 2 + [[]] * len(license_id_by_file)


def test_query_matches_dictionary_lookup_reference(spark, sample):
    license_ids_by_text = defaultdict(set)
    for license_id, text in load_builtin_licenses(spark).collect():
        license_ids_by_text[normalize_text(text)].add(license_id)

    def lookup_licenses(text):
        parts = [text, *text.split("\n\n"), *text.split("\n")]
        return sorted(
            {
                license_id
                for part in parts
                for license_id in license_ids_by_text.get(normalize_text(part), ())
            }
        )

    assert_same_rows(
        [
            (row.doc_id, *row.licenses)
            for row in queries.document_licenses(spark, sample).collect()
        ],
        [
            (doc["doc_id"], *lookup_licenses(doc["text"] or ""))
            for doc in read_rows(sample, "documents")
        ],
    )
