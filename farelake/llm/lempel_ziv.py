"""Relative Lempel-Ziv parsing of a block of words against reference blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, repeat

Span = tuple[int, int]

_UNKNOWN_WORD = "\0"


class RelativeParse:
    """Factorization of a target word sequence against references and its own earlier words.

    Each distinct target word is encoded as one character, so matching a word sequence reduces to
    a substring search. Matches cannot span two references.
    """

    def __init__(
        self, target: Sequence[bytes], references: Iterable[Sequence[bytes]]
    ) -> None:
        char_by_word = {
            word: chr(code_point)
            for code_point, word in enumerate(dict.fromkeys(target), 1)
        }
        encoded = (
            "".join(map(char_by_word.get, words, repeat(_UNKNOWN_WORD)))
            for words in (*references, target)
        )
        self._text = _UNKNOWN_WORD.join(encoded)
        self._size = len(target)
        self._origin = len(self._text) - self._size

    def factors(self) -> Iterator[Span]:
        """Greedily factorize the target into longest previous matches and single-word literals."""
        start = 0
        while start < self._size:
            end = start + max(self._longest_match(start), 1)
            yield start, end
            start = end

    def repeated_spans(self, min_words: int) -> list[Span]:
        """Return the spans covered by previously seen sequences of at least `min_words` words.

        Long factors match directly. Any other match starts in one factor and ends in the next,
        since a greedy factor starting inside the match would extend at least to its end. Checking
        the windows that cross each factor boundary therefore finds all remaining matches.
        """
        factors = list(self.factors())
        long_factors = (
            (start, end) for start, end in factors if end - start >= min_words
        )
        spans = [
            factor for factor in long_factors if self._seen_before(factor[0], min_words)
        ]
        for (start, boundary), (_, end) in pairwise(factors):
            if min(boundary - start, end - boundary) < min_words <= end - start:
                min_start = max(start, boundary - min_words) + 1
                max_start = end - min_words
                window_starts = range(min_start, min(max_start + 1, boundary))
                spans += [
                    (pos, pos + min_words)
                    for pos in window_starts
                    if self._seen_before(pos, min_words)
                ]
        return merge_spans(spans)

    def _seen_before(self, start: int, length: int) -> bool:
        pos = self._origin + start
        return self._text.find(self._text[pos : pos + length], 0, pos + length - 1) >= 0

    def _longest_match(self, start: int) -> int:
        """Find the length of the longest previous match at `start` using exponential search."""
        length, step, is_doubling = 0, 1, True
        while step:
            if start + length + step <= self._size and self._seen_before(
                start, length + step
            ):
                length += step
            else:
                is_doubling = False
            step = step * 2 if is_doubling else step // 2
        return length


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge overlapping or adjacent ones. End offsets are exclusive."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
