"""Count distinct element positions per file using bitmasks.

Elements can be delivered more than once, and a distinct count would shuffle all of them. Grouping by
`position_word_index()` merges up to 64 adjacent positions into one mask before the shuffle, and duplicates do not
affect the result.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright


def position_word_index() -> Column:
    """Return the index of the 64-bit word that contains the row's `position`."""
    return shiftright("position", 6).alias("word")


def position_bit_mask() -> Column:
    """Return the bitmask for the row's `position` within its word."""
    return expr("shiftleft(1L, position & 63)")


def count_distinct_positions() -> Column:
    """Return an aggregate that counts distinct positions in rows grouped by file and word index."""
    return bit_count(bit_or(position_bit_mask()))
