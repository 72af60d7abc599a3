"""Token counts per section or field, computed from the offsets of a single encoding of the whole text.

Encoding sections separately changes the tokens at their boundaries, so the counts do not sum to the document total.
Instead, each text is encoded once and the tokens' character spans are joined with the section spans. Both are in the
same row and the tokens are sorted, so the interval join is a binary search per section and tokens are never shuffled.

A document's `sections` are an array of (`name`, `start`, `end`), with zero-based, end-exclusive character offsets.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from ledgermill.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from ledgermill.llm.corpus import sanitize_text
from ledgermill.llm.encoding import Encoder

SECTIONS_TYPE = "array<struct<name: string, start: int, end: int>>"
COUNTS_SCHEMA = "doc_id long, section_no int, name string, start int, end int, n_tokens long, n_crossing long, doc_tokens long"
SENTENCE_END_PATTERN = r"[.!?\n](?:(?<=\n)\s*|\s+)"
# A token that crosses a boundary is attributed to the section containing its anchor character.
ANCHOR_CHARACTER = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends - 1) // 2,
    "last": lambda starts, ends: ends - 1,
}


def with_field_sections(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate the `fields` columns into `text` and set `sections` to one section per field.

    Each section includes its trailing separator. Null fields are treated as empty.
    """
    values = [
        coalesce(make_valid_utf8(col(name).cast("string")), lit("")) for name in fields
    ]
    parts = [*(concat(value, lit(separator)) for value in values[:-1]), values[-1]]
    sections = []
    start = lit(0)
    for name, part in zip(fields, parts):
        end = start + length(part)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return df.withColumns({"text": concat(*parts), "sections": array(*sections)})


def _with_split_sections(batches: Batches, pattern: str, section_name: str) -> Batches:
    find_matches = re.compile(pattern).finditer

    def find_section_ends(text: str) -> np.ndarray:
        return np.array(
            [
                *(
                    end
                    for match in find_matches(text)
                    if 0 < (end := match.end()) < len(text)
                ),
                len(text),
            ],
            np.int32,
        )

    for batch in batches:
        ends = [find_section_ends(text.as_py()) for text in batch["text"]]
        starts = np.concatenate([np.insert(doc_ends[:-1], 0, 0) for doc_ends in ends])
        fields = {
            "name": pa.repeat(section_name, len(starts)),
            "start": starts,
            "end": np.concatenate(ends),
        }
        sections = to_list_array(
            pa.record_batch(fields).to_struct_array(),
            lengths_to_offsets([len(doc_ends) for doc_ends in ends]),
        )
        yield batch.append_column("sections", sections)


def _attribute_tokens_to_spans(
    batches: Batches, encoder: Encoder, deciding_character: Callable
) -> Batches:
    for batch, tokens in encoder.encode(batches, with_spans=True):
        # Shift each text into a disjoint offset range so that one binary search covers the whole batch.
        base_offsets = np.arange(batch.num_rows) << 32
        token_counts = np.diff(tokens.bounds)
        starts, ends = tokens.spans + np.repeat(base_offsets, token_counts)
        anchors = np.sort(
            deciding_character(starts, np.maximum(ends, starts + 1)), kind="stable"
        )
        section_counts = batch["sections"].value_lengths().to_numpy()
        doc_indices = np.repeat(np.arange(batch.num_rows), section_counts)
        names, *section_bounds = batch["sections"].flatten().flatten()
        lower = (
            section_bounds[0].fill_null(0).to_numpy().clip(0)
            + base_offsets[doc_indices]
        )
        upper = np.maximum(
            section_bounds[1].fill_null(2**31 - 1).to_numpy()
            + base_offsets[doc_indices],
            lower,
        )
        num_overlapping = (
            starts.searchsorted(upper) - ends.searchsorted(lower, "right")
        ) * (upper > lower)
        num_contained = (
            ends.searchsorted(upper, "right") - starts.searchsorted(lower)
        ).clip(0, num_overlapping)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "section_no": concat_ranges(0, section_counts).astype(np.int32),
                "name": names,
                "start": section_bounds[0],
                "end": section_bounds[1],
                "n_tokens": anchors.searchsorted(upper) - anchors.searchsorted(lower),
                "n_crossing": num_overlapping - num_contained,
                "doc_tokens": token_counts[doc_indices],
            }
        )


def _make_token_attributor(encoder: Encoder, rule: str) -> Callable[[Batches], Batches]:
    if rule not in ANCHOR_CHARACTER:
        raise ValueError(f"The rule must be one of {', '.join(ANCHOR_CHARACTER)}.")
    return partial(
        _attribute_tokens_to_spans,
        encoder=encoder,
        deciding_character=ANCHOR_CHARACTER[rule],
    )


def count_section_tokens(
    docs: DataFrame, encoder: Encoder, rule: str = "middle"
) -> DataFrame:
    """Count the tokens in each of the `sections` of `docs`, returning one row per section.

    The columns are `doc_id`, `section_no`, `name`, `start`, `end`, `n_tokens` (tokens attributed to the section),
    `n_crossing` (tokens that only partly overlap it) and `doc_tokens` (tokens in the whole text).

    A token is attributed to the section containing its `first`, `middle` or `last` character, depending on `rule`.
    `middle` selects the section with most of the token, or the earlier one on a tie. Sections that partition a text
    therefore count every token exactly once. Sections may also overlap or leave gaps; each is counted independently.
    A null start or end defaults to that of the text, a section that ends before it starts is empty, and a row with
    null or empty `sections` gets one unnamed section spanning the whole text.
    """
    default_sections = expr("array(struct(null, 0, null))").cast(SECTIONS_TYPE)
    sections = when(
        array_size("sections") > 0, col("sections").cast(SECTIONS_TYPE)
    ).otherwise(default_sections)
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text(), sections.alias("sections")
    )
    return texts.mapInArrow(_make_token_attributor(encoder, rule), COUNTS_SCHEMA)


def count_split_tokens(
    docs: DataFrame,
    encoder: Encoder,
    rule: str = "middle",
    pattern: str = SENTENCE_END_PATTERN,
    section_name: str = "sentence",
) -> DataFrame:
    """Split each text after every match of `pattern` and count tokens per section, as in `count_section_tokens`.

    The sections cover the text exactly. A null or empty text has one empty section.
    """
    attribute_tokens = _make_token_attributor(encoder, rule)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        lambda batches: attribute_tokens(
            _with_split_sections(batches, pattern, section_name)
        ),
        COUNTS_SCHEMA,
    )
