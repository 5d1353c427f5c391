import re
from hashlib import blake2b, sha256

import pytest
from pyspark.sql import functions as F

from grantloom.llm.revisions import compare_revisions, with_next_text
from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def compute_merkle_root(text):
    """Compute the reference Merkle root line by line, hashing paragraphs, then sections, then the root."""

    def hash_node(level, content):
        return blake2b(content, digest_size=16, person=level).digest()

    parts = re.split(r"([\r\n](?:\s*[\r\n])?)", text)
    section_digests = b""
    section_bytes = b""
    while any(parts):
        (line, separator), parts = [*parts, ""][:2], parts[2:]
        leaf = hash_node(b"paragraph", line.encode())
        section_bytes += leaf + separator.encode() + b"\0"
        if (
            not any(parts)
            or separator.count("\n") > 1
            or re.match(r"#{1,6}\s", "".join(parts[:2]))
            or leaf[0] % 8 == 0
        ):
            section_digests = section_digests + hash_node(b"section", section_bytes)
            section_bytes = b""
    return hash_node(b"root", section_digests).hex()


def test_merkle_roots_match_reference(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    rows += [
        (-1, "\n\n# Title\r\nText \n \n## Part\n"),
        (-2, generate_text(1, 200_000).replace("ba ", "\n")),
    ]
    comparison_df = compare_revisions(
        with_next_text(documents(spark, rows)), F.concat("text", F.lit("\nMore."))
    )
    texts = [(doc_id, text or "", (text or "") + "\nMore.") for doc_id, text in rows]
    assert_same_rows(
        comparison_df.select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            "changed_sentences",
        ),
        [
            (
                doc_id,
                len(text),
                sha256(edited.encode()).hexdigest(),
                compute_merkle_root(text),
                compute_merkle_root(edited),
                0,
            )
            for doc_id, text, edited in texts
        ],
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(None, None)] * 2, [(None, "", "")]),
        (
            [
                (None, "n"),
                (2, "y"),
                (2, "x"),
                (1, "b"),
                (1, "a"),
                (1, "a"),
                (2**63 - 1, "y"),
            ],
            [
                (1, "a", "b"),
                (1, "b", "x"),
                (2, "x", "y"),
                (2, "y", "y"),
                (2**63 - 1, "y", "n"),
                (None, "n", "a"),
            ],
        ),
    ],
)
def test_with_next_text_handles_null_and_duplicate_ids(spark, rows, expected):
    assert_same_rows(
        with_next_text(with_conflicting_columns(documents(spark, rows))), expected
    )
