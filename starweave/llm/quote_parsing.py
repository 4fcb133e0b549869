"""Parse a message into blocks by quote level, and into hashed passages used to match quotes.

A *passage* is a sentence or a five-word shingle. Shingles match quotes that were truncated
mid-sentence. Passage hashes ignore case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import xxhash

SHINGLE_WORDS = 5
# Java regex that matches every message containing a quote.
QUOTE_LINE_PATTERN = r"(?md)^ {0,3}>"

_QUOTE_MARKERS = re.compile(r" {0,3}>[> \t]*")
_SENTENCE_END = re.compile(r"[.!?。](?:\s|$)|\n\n")
_WORD = re.compile(r"\w+")
# Components of an attribution line, such as
# "On Mon, 3 March 2025 at 9:15, Kim Lee <kim@example.org> wrote:".
_DATE_WORD = (
    r"\d[\w:./+-]*|at|um|à|[AP]M"
    r"|(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun|Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]*\.?"
)
_NAME_WORD = r"[A-ZÀ-ÖØ-Þ][\w.'-]*|<?[\w.+-]+@[\w.-]+>?"
_ATTRIBUTION_VERB = "wrote|writes|said|schrieb|a écrit|escribió"
_ATTRIBUTION = re.compile(
    rf"(?:(?:On|Am|Le|El)(?:,? (?:{_DATE_WORD})){{1,8}},? )?"
    rf"(?:(?:(?:{_NAME_WORD}) ){{1,4}}|[\w.-]+ )(?:{_ATTRIBUTION_VERB}) ?:"
)


@dataclass(frozen=True)
class _QuoteBlock:
    """Consecutive raw ``lines`` at one quote level, and their ``contents`` without the markers."""

    level: int
    lines: tuple[str, ...]
    contents: tuple[str, ...]

    def passages(self) -> Iterator[tuple[int, int, range]]:
        """Yield each passage's hash, size and word range. Shingle size is its first word's length."""
        words: list[str] = []
        for sentence in _SENTENCE_END.split("\n".join(self.contents).casefold()):
            if tokens := _WORD.findall(sentence):
                yield _hash_words(tokens), len(" ".join(tokens)), range(
                    len(words), len(words) + len(tokens)
                )
                words += tokens
        for start in range(len(words) - SHINGLE_WORDS + 1):
            end = start + SHINGLE_WORDS
            yield _hash_words(words[start:end]), len(words[start]), range(start, end)

    def is_quoted_from(self, known_hashes: Collection[int]) -> bool:
        """Return whether this block is a quote whose words are all covered by known passages."""
        all_positions, covered_positions = set(), set()
        for passage_hash, _, span in self.passages() if self.level else ():
            all_positions.update(span)
            if passage_hash in known_hashes:
                covered_positions.update(span)
        return bool(all_positions) and all_positions == covered_positions


def parse_message(text: str) -> list[tuple[int, int, int]]:
    """Return the quote level, hash and size of each passage in a message."""
    return [
        (block.level, *passage[:2])
        for block in _parse_blocks(text)
        for passage in block.passages()
    ]


def strip_quotes(text: str, known_hashes: Collection[int]) -> str:
    """Remove quotes that consist entirely of passages in ``known_hashes``.

    A standalone attribution line is removed along with the quote below it, as are the surrounding
    blank lines. Everything else, including other quotes, is left unchanged.
    """
    output_lines: list[str] = []
    next_level, next_removed = 0, False
    for block in reversed(_parse_blocks(text)):
        is_empty_quote = block.level > 0 and not "".join(block.contents).strip()
        should_remove = block.is_quoted_from(known_hashes) or (
            is_empty_quote and next_level > block.level and next_removed
        )
        lines = list(block.lines)
        if should_remove:
            while output_lines and not output_lines[-1].strip():
                output_lines.pop()
        else:
            while next_removed and lines and not block.contents[len(lines) - 1].strip():
                lines.pop()
            output_lines += reversed(lines)
        next_level = block.level
        next_removed = should_remove
    return "\n".join(reversed(output_lines))


def _parse_blocks(text: str) -> list[_QuoteBlock]:
    """Split a message into blocks by quote level.

    Fenced code is never treated as a quote. An attribution line that precedes a deeper quote level
    gets empty content.
    """
    lines: list[list] = []
    in_code_fence, last_nonblank = False, None
    for line in text.split("\n"):
        markers = None if in_code_fence else _QUOTE_MARKERS.match(line)
        in_code_fence ^= line.startswith("```")
        level, content = (
            (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)
        )
        lines.append([level, line, content.strip()])
        if content.strip():
            if (
                last_nonblank
                and level > last_nonblank[0]
                and _ATTRIBUTION.fullmatch(last_nonblank[2])
            ):
                last_nonblank[2] = ""
            last_nonblank = lines[-1]
    return [
        _QuoteBlock(level, *list(zip(*group))[1:])
        for level, group in groupby(lines, itemgetter(0))
    ]


def _hash_words(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words)) >> 1
