"""Run a tokenizer from the `tokenizers` library over Arrow batches.

Most tokenizers first split text into words, and words repeat often in a corpus. Each task therefore splits its texts
where such a tokenizer is guaranteed to split, encodes each distinct piece once, and assembles the cached results. Ids
and offsets are identical to those from encoding each full text. Other tokenizers receive the texts unsplit.
"""

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgermill.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    get_byte_buffer,
    concat_ranges,
    release_memory,
    slice_batch,
)

# The split patterns of the public GPT-2 and CLIP tokenizers.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
# Tokenizer steps that split at every `_find_safe_splits` position, and steps that process each side independently.
SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {"type": "Split", "pattern": {"Regex": BYTE_BPE_PATTERN}, "behavior": "Isolated"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_BPE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Bytes of text per cache lookup, bytes per tokenizer call, and the size above which the piece cache is reset.
LOOKUP_BATCH_BYTES = 8 << 20
ENCODE_CALL_BYTES = 1 << 13
MAX_CACHE_BYTES = 12 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to TOKENIZER_DIR. Executors do not need a copy."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class Tokens(NamedTuple):
    """The concatenated tokens of several texts. `bounds` holds each text's offsets, and `spans` are in characters."""

    ids: np.ndarray
    spans: np.ndarray | None
    bounds: np.ndarray


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    steps = []
    for component, key in (
        (tokenizer.normalizer, "normalizers"),
        (tokenizer.pre_tokenizer, "pretokenizers"),
    ):
        if component is not None:
            step = json.loads(component.__getstate__())
            steps += step.get(key, [step])

    def count_matching_steps(specs: tuple) -> int:
        return sum(
            any(spec.items() <= step.items() for spec in specs) for step in steps
        )

    only_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_cacheable = (
        only_special
        and tokenizer.post_processor is None
        and not getattr(tokenizer.model, "dropout", None)
    )
    return (
        is_cacheable
        and count_matching_steps(SPLITTING_STEPS) == 1
        and count_matching_steps(LOCAL_STEPS) == len(steps) - 1
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask over the `len(data) + 1` UTF-8 byte boundaries, true where the tokenizer is guaranteed to split.

    A split is safe between an ASCII letter and an ASCII non-letter, and between a visible one- or two-byte character
    and a space or LF. No character from U+00C0 to U+07FF, whose lead byte is at least 0xC3, is whitespace.
    """
    is_letter = (data | 32) - ord("a") < 26
    is_ascii = data < 128
    ends_visible = is_ascii & (data > ord(" "))
    ends_visible[1:] |= data[:-1] >= 0xC3
    is_space_or_lf = (data == ord(" ")) | (data == ord("\n"))
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = (
        is_letter[:-1] & (is_ascii & ~is_letter)[1:]
        | ends_visible[:-1] & is_space_or_lf[1:]
    )
    return splits


def _slice_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(data, offsets).view(pa.string())


def _pretokenize(texts: pa.Array, splits_at_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into non-empty pieces. Return the pieces and the offsets that delimit each text's pieces."""
    data, offsets = get_byte_buffer(texts)
    is_split = _find_safe_splits(data) & splits_at_words
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return _slice_strings(data, split_offsets), split_offsets.searchsorted(offsets)


def _encode_pieces(
    tokenizer: Tokenizer, pieces: pa.Array, splits_at_words: bool
) -> Tokens:
    """Tokenize each piece. For speed, adjacent pieces that the tokenizer will split again are passed as one string."""
    data, byte_offsets = get_byte_buffer(pieces)
    char_offsets = lengths_to_offsets(pc.utf8_length(pieces).to_numpy())
    needs_split = ~(_find_safe_splits(data) & splits_at_words)[byte_offsets]
    strings = _slice_strings(data, byte_offsets[needs_split]).to_pylist()
    encoding = tokenizer.encode(strings, is_pretokenized=True, add_special_tokens=False)
    spans = (
        np.fromiter(chain.from_iterable(encoding.offsets), np.int32).reshape(-1, 2).T
    )
    spans = spans + char_offsets[needs_split][np.array(encoding.word_ids, np.intp)]
    piece_indices = (
        char_offsets.searchsorted(spans[0], "right") - 1
        if splits_at_words
        else np.array(encoding.word_ids, np.intp)
    )
    counts = np.bincount(piece_indices, minlength=len(pieces))
    return Tokens(
        np.array(encoding.ids, np.int32),
        (spans - char_offsets[piece_indices]).astype(np.int32),
        lengths_to_offsets(counts),
    )


class _PieceCache:
    """A per-task cache of distinct pieces and their tokens."""

    def __init__(self, tokenizer: Tokenizer, splits_at_words: bool):
        self.tokenizer = tokenizer
        self.at_words = splits_at_words
        self.pieces = pa.array([], pa.string())
        self.widths = np.zeros(0, np.int32)
        self.tokens = Tokens(
            np.zeros(0, np.int32), np.zeros((2, 0), np.int32), lengths_to_offsets([])
        )

    def number(self, piece_arrays: Sequence[pa.Array]) -> list[np.ndarray]:
        """Return the cache index of every piece in each array, encoding and caching any new pieces."""
        dict_array = (
            pa.chunked_array([self.pieces, *piece_arrays])
            .dictionary_encode()
            .combine_chunks()
        )
        num_cached = len(self.pieces)
        self.pieces, self.widths = (
            dict_array.dictionary,
            pc.utf8_length(dict_array.dictionary).to_numpy(),
        )
        new_chunks = slice_batch(
            pa.record_batch({"piece": self.pieces[num_cached:]}),
            "piece",
            ENCODE_CALL_BYTES,
        )
        ids, spans, offset_arrays = zip(
            self.tokens,
            *(
                _encode_pieces(self.tokenizer, chunk[0], self.at_words)
                for chunk in new_chunks
            )
        )
        self.tokens = Tokens(
            np.hstack(ids),
            np.hstack(spans),
            lengths_to_offsets(
                np.hstack([np.diff(offsets) for offsets in offset_arrays])
            ),
        )
        return np.split(
            dict_array.indices.to_numpy()[num_cached:],
            np.cumsum([len(pieces) for pieces in piece_arrays[:-1]], dtype=int),
        )

    def gather(
        self, piece_indices: np.ndarray, offsets: np.ndarray, with_spans: bool
    ) -> Tokens:
        """Assemble the tokens of each text from the cache. `offsets` delimits each text's `piece_indices`."""
        token_offsets = self.tokens.bounds.take(piece_indices)
        counts = self.tokens.bounds.take(piece_indices + 1) - token_offsets
        token_indices = concat_ranges(token_offsets, counts)
        spans = None
        if with_spans:
            char_starts = lengths_to_offsets(self.widths.take(piece_indices))
            char_starts = (
                char_starts[:-1]
                - np.repeat(char_starts[offsets[:-1]], np.diff(offsets))
            ).astype(np.int32)
            spans = self.tokens.spans.take(token_indices, axis=1) + np.repeat(
                char_starts, counts
            )
        return Tokens(
            self.tokens.ids.take(token_indices),
            spans,
            lengths_to_offsets(counts)[offsets],
        )


@dataclass(frozen=True)
class Encoder:
    """A serializable tokenizer that can be sent to executors. Special-token strings are encoded as ordinary text."""

    definition: str
    vocabulary_size: int
    splits_at_words: bool

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "Encoder":
        return cls(
            tokenizer.to_str(),
            max(tokenizer.get_vocab().values()) + 1,
            _splits_at_words(tokenizer),
        )

    @classmethod
    def from_file(cls, path: Path | str) -> "Encoder":
        return cls.of(Tokenizer.from_file(str(path)))

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        release_memory()
        return tokenizer

    def encode(
        self, batches: Batches, with_spans: bool = False, frugal: bool = False
    ) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
        """Yield small chunks of rows with the tokens of their `text`, which must not be null. Adds no special tokens.

        Unused memory is released at the end or, if `frugal`, after every lookup, at the cost of reallocating it.
        """
        yield from self._encode(batches, with_spans, frugal)
        release_memory()

    def _encode(
        self, batches: Batches, with_spans: bool, frugal: bool
    ) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
        cache = None
        for lookup_batch in (
            part
            for batch in batches
            for part in slice_batch(batch, "text", LOOKUP_BATCH_BYTES, batch.num_rows)
        ):
            if cache is None or cache.pieces.nbytes > MAX_CACHE_BYTES:
                cache = _PieceCache(
                    cache.tokenizer if cache else self.tokenizer(), self.splits_at_words
                )
            chunks = list(slice_batch(lookup_batch, "text"))
            piece_arrays, offset_arrays = zip(
                *(_pretokenize(chunk["text"], self.splits_at_words) for chunk in chunks)
            )
            index_arrays = cache.number(piece_arrays)
            if frugal:
                release_memory()
            for chunk, piece_indices, piece_offsets in zip(
                chunks, index_arrays, offset_arrays
            ):
                yield chunk, cache.gather(piece_indices, piece_offsets, with_spans)
