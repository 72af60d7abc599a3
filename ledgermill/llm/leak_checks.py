"""Checks for whether a span of text leaks a benchmark item. Words are represented as integer codes."""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgermill.llm.latent import PASSAGE_WORDS, WINDOW_WORDS

EXCERPT_SPAN = 3 * PASSAGE_WORDS
# Strong evidence indicates that a document contains an item. Weak evidence is a match that is not specific to one item.
STRONG_EVIDENCE = SUBSEQUENCE, ANSWER, EXCERPT, PARAPHRASE = (
    "subsequence",
    "answer",
    "excerpt",
    "paraphrase",
)
WEAK_EVIDENCE = SHARED_PASSAGE, SHORT_ITEM = ("shared_passage", "short_item")


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection.

    Shares are fractions of the item's words, matched in order within a span about as long as the item.

    - `subsequence`: the longest common subsequence (LCS) covers `lcs_share` of the words;
    - `answer`: the LCS covers `lcs_share_with_answer`, and the answer appears verbatim;
    - `excerpt`: `excerpt_words` of any 16 consecutive item words match within 48 words, regardless of item length;
    - `paraphrase`: none of the above, but a text window and an item window reach `min_cosine` similarity in the latent
      space, and one of the two shares is reached around that window when the item is split into clauses matched in any
      order. Each split incurs a penalty of `cut_words` words.

    Every match requires at least `least_words` words, or all words of a shorter item. If an item has no answer, its
    last `answer_words` words are used instead. Two kinds of match are reported as weak evidence:

    - `shared_passage`: a match on a passage shared by at least `shared_items` items, such as an instruction;
    - `short_item`: a match on an item with fewer than `telling_words` words, such as "Yes."
    """

    lcs_share: float = 0.7
    lcs_share_with_answer: float = 0.5
    excerpt_words: int = 13
    least_words: int = 8
    answer_words: int = 5
    min_cosine: float = 0.6
    cut_words: int = 2
    shared_items: int = 8
    telling_words: int = 4

    def needed(self, share: float, num_words: int) -> int:
        """Return the minimum number of matched words for an item of `num_words` words to reach `share`."""
        return max(
            math.ceil(share * num_words - 1e-9), min(self.least_words, num_words), 1
        )


class Item(NamedTuple):
    """A benchmark item's `words` and `answer`, and the length of the `span` to match them in.

    `alone` and `with_answer` are the minimum numbers of matched words without and with the answer present.
    """

    words: list[int]
    answer: list[int]
    span: int
    alone: int
    with_answer: int

    @classmethod
    def of(
        cls, words: list[int], answer: list[int], length: int, rule: LeakRule
    ) -> "Item":
        span = PASSAGE_WORDS + max(length, PASSAGE_WORDS) + 2 * (length // 4 + 2)
        thresholds = (
            rule.needed(share, len(words))
            for share in (rule.lcs_share, rule.lcs_share_with_answer)
        )
        return cls(words, answer or words[-rule.answer_words :], span, *thresholds)


class Match(NamedTuple):
    """A match in the span from `first_word` to `end_word` (exclusive). `words` is the number of matched item words."""

    evidence: str
    words: int
    has_answer: bool
    first_word: int
    end_word: int


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for term_mask in filter(None, map(position_masks.get, right)):
        matches = unmatched & term_mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def clause_lcs_score(left: Sequence[int], right: np.ndarray, cut_words: int) -> int:
    """Return the maximum total LCS length against `right` over all ways to split `left` into clauses.

    Each split incurs a penalty of `cut_words`. This is the standard LCS dynamic program with one extra transition, a
    jump back to any position in `right`, as in Leusch, Ueffing and Ney, "CDER: efficient MT evaluation using block
    movements" (2006).
    """
    scores = np.zeros(len(right) + 1, np.int64)
    for term in left:
        scores = np.maximum(scores, scores[-1] - cut_words)
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + (right == term))
        )
    return int(scores[-1])


def _iter_matching_spans(
    wanted: list[int], terms: list[int], span: int, min_matches: int
) -> Iterator[tuple[int, int]]:
    """Yield `(LCS length, start)` for each run of `span` terms matching at least `min_matches` of `wanted`, best first.

    Uses branch and bound: a range's LCS length is an upper bound for every span within it, so ranges are bisected only
    while they reach `min_matches`.
    """
    heap, ranges = [], [(0, len(terms) - 1)]
    while True:
        for low, high in ranges:
            if (
                match_length := lcs_length(wanted, terms[low : high + span])
            ) >= min_matches:
                heapq.heappush(heap, (-match_length, low, high))
        if not heap:
            return
        negated_length, low, high = heapq.heappop(heap)
        middle = (low + high) // 2
        ranges = [(low, middle), (middle + 1, high)] if low < high else []
        if not ranges:
            yield -negated_length, low


def _contains_answer(terms: list[int], answer: list[int]) -> bool:
    starts = (i for i, term in enumerate(terms) if term == answer[0])
    return all(map(terms.__contains__, answer)) and any(
        terms[i : i + len(answer)] == answer for i in starts
    )


def sliding_passages(section: list[int]) -> list[list[int]]:
    return [
        section[i : i + PASSAGE_WORDS]
        for i in range(max(len(section) - PASSAGE_WORDS, 0) + 1)
    ]


def _has_excerpt(terms: list[int], sections: list[list[int]], rule: LeakRule) -> bool:
    candidates = (
        section
        for section in sections
        if lcs_length(section, terms) >= rule.excerpt_words
    )
    passages = (
        passage for section in candidates for passage in sliding_passages(section)
    )
    return any(
        any(_iter_matching_spans(passage, terms, EXCERPT_SPAN, rule.excerpt_words))
        for passage in passages
    )


def match_in_order(
    text: np.ndarray,
    start: int,
    end: int,
    item: Item,
    sections: list[list[int]],
    rule: LeakRule,
) -> Match | None:
    """Return the best span of `text[start:end]` that leaks the item, or None. Ties go to the earliest span.

    Only `sections` are checked for excerpt matches.
    """
    terms = text[start:end].tolist()
    is_present = set(terms).__contains__
    sections = [
        section
        for section in sections
        if sum(map(is_present, section)) >= rule.excerpt_words
    ]
    if _has_excerpt(terms, sections, rule):
        min_matches = rule.needed(0, len(item.words))
    else:
        min_matches = (
            min(item.alone, item.with_answer)
            if _contains_answer(terms, item.answer)
            else item.alone
        )
    if sum(map(is_present, item.words)) < min_matches:
        return None
    for match_length, offset in _iter_matching_spans(
        item.words, terms, item.span, min_matches
    ):
        has_answer = _contains_answer(
            terms[offset : offset + item.span + len(item.answer) + PASSAGE_WORDS],
            item.answer,
        )
        if match_length >= item.alone:
            evidence = SUBSEQUENCE
        elif has_answer and match_length >= item.with_answer:
            evidence = ANSWER
        elif _has_excerpt(
            terms[offset : offset + max(item.span, EXCERPT_SPAN)], sections, rule
        ):
            evidence = EXCERPT
        else:
            continue
        return Match(
            evidence,
            match_length,
            has_answer,
            start + offset,
            min(start + offset + item.span, len(text)),
        )
    return None


def match_by_clauses(
    text: np.ndarray, window_start: int, item: Item, rule: LeakRule
) -> Match | None:
    """Match the item's clauses in any order, within one item length of the window at word offset `window_start`."""
    start = max(window_start - len(item.words), 0)
    end = min(window_start + WINDOW_WORDS + len(item.words), len(text))
    terms = text[start:end].tolist()
    has_answer = _contains_answer(terms, item.answer)
    min_matches = min(item.alone, item.with_answer) if has_answer else item.alone
    shared_words = list(filter(set(terms).__contains__, item.words))
    if (
        len(shared_words) < min_matches
        or (score := clause_lcs_score(shared_words, text[start:end], rule.cut_words))
        < min_matches
    ):
        return None
    return Match(PARAPHRASE, score, has_answer, start, end)
