"""Separate a message's own text from the text it quotes with ``>`` prefixes."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)*")
_CODE_FENCE_PATTERN = re.compile(r" {0,3}(?:```|~~~)")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s")
_ASCII_NON_ALNUM_BYTES = bytes(
    byte for byte in range(128) if not chr(byte).isalnum()
).replace(b"\n", b"")
_UNICODE_NON_WORD_PATTERN = re.compile(r"[^\x00-\x7f\w]")
_BLANK_LINES_PATTERN = re.compile(r"\n(?:[ \t]*\n){2,}")

# Matches the end of an email client's quote attribution line in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb[^:]{0,200}|a écrit|escribió)\s?:\s*$"
)


def _parse_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and unprefixed text. In a code block, ``>`` is literal."""
    in_code_block = False
    for line in text.replace("\r\n", "\n").split("\n"):
        prefix = "" if in_code_block else _QUOTE_PREFIX_PATTERN.match(line)[0]
        in_code_block ^= bool(_CODE_FENCE_PATTERN.match(line))
        yield prefix.count(">"), line[len(prefix) :]


def _strip_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    filtered_lines, next_level = [], 0
    for level, line in reversed(lines):
        if not (next_level > level and _ATTRIBUTION_PATTERN.search(line)):
            filtered_lines.append((level, line))
        if line.strip():
            next_level = level
    return filtered_lines[::-1]


def _extract_passages(paragraph: str) -> list[bytes]:
    """Split a single-line paragraph into sentences, keeping only case-folded letters and digits."""
    sentences = _SENTENCE_END_PATTERN.sub(
        "\n", unicodedata.normalize("NFKC", paragraph).casefold()
    )
    return (
        _UNICODE_NON_WORD_PATTERN.sub("", sentences)
        .encode()
        .translate(None, _ASCII_NON_ALNUM_BYTES)
        .split()
    )


def split_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the unquoted text and the quote level, hash and length of each distinct passage.

    Level 0 is unquoted. A passage is a sentence normalised to its letters and digits, so that a
    quote matches its source even if it is shortened, rewrapped or spaced differently.
    """
    lines = _strip_attributions(list(_parse_quote_levels(text)))
    passages = set()
    for (level, _), paragraph in groupby(
        lines, lambda line: (line[0], not line[1].strip())
    ):
        for passage in _extract_passages(" ".join(map(itemgetter(1), paragraph))):
            passages.add((level, xxhash.xxh3_64_intdigest(passage) >> 1, len(passage)))
    if any(level for level, _ in lines):
        unquoted = "\n".join(line if level == 0 else "" for level, line in lines)
        text = _BLANK_LINES_PATTERN.sub("\n\n", unquoted).strip()
    return text, sorted(passages)
