"""Pure-Python reference implementation of line-by-line licence text normalization."""

import re

from grantloom.llm.license_catalog import LICENSE_START_PHRASES
from grantloom.llm.licenses import EQUIVALENT_SPELLINGS

_COPYRIGHT_PATTERN = re.compile(
    r"copyright:? *(\(c\)|©|\d{4}|[<\[{](year|yyyy))|^[\W_]*(\(c\) *\d{4}|©)"
)


def normalize_text(text):
    cleaned_lines = []
    for line in text.lower().split("\n"):
        if copyright_match := _COPYRIGHT_PATTERN.search(line):
            rest = line[copyright_match.end() :]
            license_start = min(
                (
                    rest.find(phrase)
                    for phrase in LICENSE_START_PHRASES
                    if phrase in rest
                ),
                default=len(rest),
            )
            line = line[: copyright_match.start()] + rest[license_start:]
        cleaned_lines.append(re.sub(r"^[\W_]*(\d\d?|[a-z])[.)][ \t]", "", line))
    text = "\n".join(cleaned_lines).replace("&", "and")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = text.replace(variant, canonical)
    return "".join(filter(str.isalnum, text))
