"""Vectorized tokenization of text batches into hashed words.

An *alphabet* is a lookup array that maps each code point to its normalized value, or to 0 if it is a word delimiter.
"""

import sys
import unicodedata

import numpy as np
import pyarrow as pa

from ledgermill.llm.batches import lengths_to_offsets, mix64, concat_ranges

ASCII_SPACES = "\t\n\v\f\r "
# Unicode blocks of the scripts that write vowels and accents as combining marks, from Latin to Khmer.
MARK_BLOCKS = range(0x0300, 0x1800)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_whitespace_alphabet() -> np.ndarray:
    """Build an alphabet that splits only on ASCII whitespace and lowercases only A to Z."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] = alphabet[ord("a") : ord("z") + 1]
    alphabet[to_code_points(ASCII_SPACES)] = 0
    return alphabet


def build_letter_alphabet(digits: bool = True) -> np.ndarray:
    """Build an alphabet whose words are lowercased runs of Unicode letters, combining marks and, by default, digits."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_word_char = (
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    )
    is_word_char[
        [
            code
            for code in MARK_BLOCKS
            if unicodedata.category(chr(code)).startswith("M")
        ]
    ] = True
    alphabet = code_points * is_word_char
    uppercase_codes = np.flatnonzero(np.strings.isupper(characters) & is_word_char)
    alphabet[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return alphabet


def hash_words(texts: pa.Array, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offsets into it. `texts` must not contain nulls."""
    strings = texts.to_pylist()
    codes = alphabet.take(to_code_points(" ".join([*strings, ""])))
    is_word_char = codes != 0
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    # Multilinear hashing: each character position in a word has its own random odd multiplier.
    multipliers = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64)) | 1
    terms = multipliers.take(concat_ranges(0, lengths)) * codes[is_word_char]
    hashes = mix64(np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1]))
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(string) + 1 for string in strings])
    )
