"""Push a join filter on names down into Python code, where Spark's runtime filters do not apply."""

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr

SLOTS = 1 << 22


@dataclass(frozen=True)
class NameFilter:
    """A single-hash Bloom filter, stored sparsely: `words` maps a word index to its non-zero 64-bit word.

    There are no false negatives, and the false positive rate is 1 in 40,000 for a table of 100 names. It can therefore
    pre-filter rows for a join but cannot replace the join. It has at most 65,536 words, regardless of table size.
    """

    words: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame) -> "NameFilter":
        """Build a filter from the `name` column of a DataFrame."""
        slots_df = df.select((crc32("name") % SLOTS).cast("int").alias("slot")).dropna()
        return cls(
            dict(
                slots_df.groupBy(expr("slot >> 6"))
                .agg(expr("bit_or(1L << (slot & 63))"))
                .collect()
            )
        )

    def __contains__(self, name: str | None) -> bool:
        word_index, bit_index = divmod(zlib.crc32((name or "").encode()) % SLOTS, 64)
        return name is not None and bool(self.words.get(word_index, 0) >> bit_index & 1)
