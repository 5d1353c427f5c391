"""Format-preserving pseudonymization of PII.

A keyed permutation maps each validated value to another valid value of the same shape. The mapping is
deterministic across documents and runs, has no collisions, and needs no lookup table or shuffle.
Anyone with the key can reverse it.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from grantloom.llm.documents import flatten_doc
from grantloom.llm.feistel import FeistelPermutation
from grantloom.llm.personal_data import PII_FORMATS, PiiFormat
from grantloom.llm.tokens import iter_block_slices

PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))

# Every PII format contains one of these in its value or prefix, so texts without a match can be skipped.
_PII_PREFILTER_PATTERN = re.compile("[0-9@=:]|AKIA")
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_REWRITE_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))]
)


def pseudonymize(
    docs: DataFrame, key: bytes, *, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace PII of the given ``kinds`` in ``text`` and record the replaced spans in ``pseudonyms``.

    Each span has a ``kind`` and code point offsets into the new text, from ``start`` to ``end`` (exclusive).
    Separators and case are preserved and do not affect the mapping. Values that fail validation are left
    unchanged: a wrong check digit, an invalid date or one outside 1900 to 2099, or an octet above 255.

    No rows are dropped, and texts and values are never truncated. A null text stays null and has no spans,
    an existing ``pseudonyms`` column is overwritten, and empty input returns no rows. This is not
    anonymization: small domains such as dates are vulnerable to frequency analysis.
    """
    rewritten = docs.select(
        F.struct("*").alias("doc"),
        _rewrite_text(PiiRewriter(key, kinds, 1), F.lit(None)).alias("new"),
    )
    return flatten_doc(rewritten, text=F.col("new.text"), pseudonyms=F.col("new.spans"))


def depseudonymize(
    docs: DataFrame, key: bytes, *, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse :func:`pseudonymize` on the ``text`` column.

    If the ``pseudonyms`` column is present, only the spans it lists are restored. Without it, a pseudonym
    and the preceding digits may be misread as another valid value. Dates are restored to the same day,
    but may gain zero-padding or a full month name if the pseudonym's formatting was ambiguous.
    """
    has_spans = (
        dict(docs.dtypes).get("pseudonyms")
        == from_arrow_type(pa.list_(_SPAN_TYPE)).simpleString()
    )
    start_offsets = F.col("pseudonyms.start") if has_spans else F.lit(None)
    restored = docs.select(
        F.struct("*").alias("doc"),
        _rewrite_text(PiiRewriter(key, kinds, -1), start_offsets).alias("old"),
    )
    return flatten_doc(restored, text=F.col("old.text"))


class PiiRewriter:
    """Shifts each PII value in a text by ``steps`` positions in the keyed permutation for its format."""

    def __init__(self, key: bytes, kinds: Collection[str], steps: int) -> None:
        if not key or not kinds or not set(kinds) <= set(PII_KINDS):
            raise ValueError(f"give a key and some of the kinds {PII_KINDS}")
        self._key, self._steps = key, steps
        self._formats = [
            pii_format for pii_format in PII_FORMATS if pii_format.kind in kinds
        ]
        patterns = [
            f"{pii_format.lead}({pii_format.pattern})" for pii_format in self._formats
        ]
        self._patterns = list(map(re.compile, patterns))
        self._any_pattern = re.compile(rf"(?<![^\W_])(?:{'|'.join(patterns)})")

    def __call__(
        self, text: str | None, start_offsets: Collection[int] | None = None
    ) -> tuple[str | None, list[tuple[str, int, int]]]:
        """Return the rewritten text and the ``(kind, start, end)`` span of each replacement in it.

        If ``start_offsets`` is given, only values that begin at one of those offsets are rewritten.
        """
        if text is None or not _PII_PREFILTER_PATTERN.search(text):
            return text, []
        segments = []
        spans = []
        last_end = 0
        length_delta = 0
        for kind, start, end, replacement in self._new_values(
            text, None if start_offsets is None else set(start_offsets)
        ):
            segments += text[last_end:start], replacement
            spans.append(
                (kind, start + length_delta, start + length_delta + len(replacement))
            )
            last_end = end
            length_delta = length_delta + len(replacement) - (end - start)
        return "".join(segments) + text[last_end:], spans

    def _new_values(
        self, text: str, start_offsets: set[int] | None
    ) -> Iterator[tuple[str, int, int, str]]:
        """Yield replacements. If a match fails validation, try the remaining formats there, then the next offset."""
        position = 0
        while candidate := self._any_pattern.search(text, position):
            position = candidate.start() + 1
            for index in range(candidate.lastindex - 1, len(self._formats)):
                pii_format = self._formats[index]
                match = self._patterns[index].match(text, candidate.start())
                if match and (start_offsets is None or match.start(1) in start_offsets):
                    if (replacement := self._rewrite(pii_format, match[1])) not in (
                        None,
                        match[1],
                    ):
                        yield pii_format.kind, *match.span(1), replacement
                        position = match.end()
                        break

    def _rewrite(self, pii_format: PiiFormat, value: str) -> str | None:
        def shift(index: int, domain_size: int) -> int:
            return FeistelPermutation(self._key, pii_format.kind, domain_size).shift(
                index, self._steps
            )

        try:
            return pii_format.rewrite(value, shift)
        except ValueError:
            return None


def _rewrite_text(rewriter: PiiRewriter, start_offsets: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite(texts: pa.Array, offsets: pa.Array) -> pa.Array:
        chunks = (
            map(rewriter, texts[block].to_pylist(), offsets[block].to_pylist())
            for block in iter_block_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(chunk), _REWRITE_RESULT_TYPE) for chunk in chunks]
        )

    return rewrite("text", start_offsets.cast("array<int>"))
