"""A streaming table function over HTML pages that emits rows while a page is still being read.

Every unclosed element contains the rest of its page, so a one-megabyte page can expand to gigabytes of rows.
Returning one array per page would require all of them to fit in memory at once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from ledgermill.operators.skew import repartition_small_scan

PageReader = Callable[[str], Iterable[dict]]

# Flush a batch once it reaches this many rows, or this many characters in the `text` and `segment` fields.
BATCH_ROWS = 8192
BATCH_CHARS = 4 << 20


def _iter_row_batches(
    pages: pa.Array, read: PageReader, keep_empty: bool
) -> Iterator[tuple[list[int], list[dict]]]:
    """Yield size-bounded batches of parsed rows, along with the index of each row's source page."""
    page_indices, rows, char_count = [], [], 0
    for page_index, page in enumerate(pages):
        row = None
        for row in read(page.as_py() or ""):
            page_indices.append(page_index)
            rows.append(row)
            char_count += len(row.get("text") or row.get("segment") or "")
            if char_count >= BATCH_CHARS or len(rows) >= BATCH_ROWS:
                yield page_indices, rows
                page_indices, rows, char_count = [], [], 0
        if keep_empty and row is None:
            page_indices.append(page_index)
            rows.append({})
    if rows:
        yield page_indices, rows


def expand_pages(
    batches: Iterable[pa.RecordBatch],
    read: PageReader,
    layout: pa.StructType,
    keep_empty: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Expand one partition's pages into rows. This is the `mapInArrow` function for `flat_map_pages`."""
    for batch in batches:
        passthrough = batch.drop_columns("html")
        for page_indices, rows in _iter_row_batches(batch["html"], read, keep_empty):
            columns = [
                *passthrough.take(page_indices).columns,
                *pa.array(rows, layout).flatten(),
            ]
            yield pa.record_batch(columns, [*passthrough.schema.names, *layout.names])


def flat_map_pages(
    filings: DataFrame,
    read: PageReader,
    fields: Sequence[tuple],
    keep_empty: bool = False,
) -> DataFrame:
    """Expand each filing into the rows that `read` yields for its `html`, keeping the filing's other columns.

    A null page is treated as empty, and invalid UTF-8 is replaced with U+FFFD. With `keep_empty`, a page without rows
    produces one row with null `fields`. Nothing is truncated: a task holds its input, one parsed page and one bounded batch.
    """
    layout = pa.struct(fields)
    schema = StructType([*filings.drop("html").schema, *from_arrow_type(layout)])
    pages_df = repartition_small_scan(filings, "file_name").withColumn(
        "html", make_valid_utf8("html")
    )
    return pages_df.mapInArrow(
        partial(expand_pages, read=read, layout=layout, keep_empty=keep_empty), schema
    )
