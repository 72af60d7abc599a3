"""Join keys for matching different spellings of a company name."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Any odd multiplier gives a usable polynomial hash modulo 2^64; this one is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def name_key(name: Column) -> Column:
    """Normalize a name to lowercase NFKC letters and digits. Uses a UDF because Spark lacks Unicode normalization."""

    def normalize_name(text: str) -> str:
        return "".join(
            c
            for c in unicodedata.normalize("NFKC", text).lower()
            if c.isalpha() or c.isdecimal()
        )

    def name_keys(names: pa.Array) -> pa.Array:
        return pa.array(
            [normalize_name(text) for text in names.to_pylist()], pa.string()
        )

    return arrow_udf(name_keys, "string")(name)


def deletion_hashes(name: Column) -> Column:
    """Return the hash of each variant of the name with one code point deleted, then the hash of the full name.

    Prefix sums compute all hashes in linear time, whereas building and hashing each variant would be quadratic.
    """

    def compute_hashes(text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
        powers = np.cumprod(np.full(len(codes) + 1, _HASH_MULTIPLIER, np.uint64))
        hashes = np.insert(np.cumsum(codes * powers[1:]), 0, 0)
        shifted_prefix_sums = np.cumsum(codes * powers[:-1])
        hashes[:-1] += shifted_prefix_sums[-1:] - shifted_prefix_sums
        return hashes.view(np.int64)

    def name_hashes(names: pa.Array) -> pa.Array:
        return pa.array(
            [compute_hashes(text) for text in names.to_pylist()], pa.list_(pa.int64())
        )

    return arrow_udf(name_hashes, "array<bigint>")(name)
