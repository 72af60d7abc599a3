"""Exact and fuzzy line-level deduplication with MinHash LSH, using only DataFrame operations.

Lines are split on LF and compared after trimming ASCII whitespace. Each line is represented by its set of distinct
`shingle_chars`-character shingles; a shorter line is a single shingle. Lines whose signatures match in a band are
candidates, and candidates are linked if their exact Jaccard similarity meets the threshold. Only the first line of
each connected component is kept, ordered by `doc_id` (nulls last) and then by line number.
Shingles are identified by 64-bit hashes and whole lines by 128-bit hashes.

A bucket of near-duplicates is never expanded into all pairs. Its lines are first verified against one representative
(the hub), which links most of them, and only lines still in different components are then paired. In both steps, a
bound with no false negatives prunes most dissimilar pairs before their texts are compared.

Templated lines, such as a sentence with a varying ID, form hot buckets without being similar enough to be linked.
They go through both steps again, bucketed by their rarest shingles (prefix filtering). Two similar lines always share
one of those shingles, and the template's own shingles are never among the rarest for lines that differ this much.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    max_by,
    octet_length,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermill.functions.evaluation import prevent_filter_pushdown
from ledgermill.llm.corpus import ROW_KEY, unpack_row_struct, with_row_key
from ledgermill.llm.stages import stored, materialize_lookup, stores_result
from ledgermill.llm.union_find import union_find, with_root
from ledgermill.operators.skew import lookup_join, skew_join, tiled_join

LINE_PADDING = " \t\v\f\r"
# Two independent hashes of a line. Lines are considered equal only if both match.
LINE_KEY = ["line_id", "line_check"]
# Batching shingles per row amortizes the cost of looking up and updating the line's aggregate. Must be powers of two.
SHINGLES_PER_ROW = 32
FLIPS_PER_ROW = 16
HASHES = [f"h{step}" for step in range(SHINGLES_PER_ROW)]
# Number of multiplications that keeps the generated method small enough for the JVM to JIT-compile.
SEED_PRODUCTS = 168
CHAR_BYTES = {"UTF-16LE": 2, "UTF-32": 4}
# A task that builds shingle sets uses about 17 bytes per shingle.
SHINGLES_PER_TASK = 6_000_000
PARITY_WORDS = [f"parity_{word}" for word in range(16)]
# Ranking one shingle of a line costs about as much as comparing against this many lines in each of its buckets. A
# bucket is therefore hot if the line count outside its largest component exceeds this times its mean shingles per line.
OUTSIDERS_PER_SHINGLE = 4
_BOTH = "left_shingles + right_shingles AS both"


@dataclass(frozen=True)
class LineSimilarity:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection."""

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    band_rows: int = 3

    def __post_init__(self):
        if (
            min(self.shingle_chars, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1."
            )

    def recall(self, jaccard: float) -> float:
        """Return the probability that a pair becomes a candidate: by default 99.7% at Jaccard 0.8, 99.997% at 0.9."""
        return 1 - (1 - jaccard**self.band_rows) ** self.bands

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and `LINE_KEY`."""
    exploded = posexplode_outer(split("text", "\n")).alias("line_no", "line")
    lines = with_row_key(docs).select("doc_id", *ROW_KEY, exploded)
    line = col("line")
    # Trimming a character set decodes the whole line, so only trim lines that need it.
    is_padded = greatest(
        *(
            check(char)
            for char in LINE_PADDING
            for check in (line.startswith, line.endswith)
        )
    )
    lines = lines.withColumn(
        "line", when(is_padded, btrim(line, lit(LINE_PADDING))).otherwise(line)
    )
    return lines.filter(line != "").withColumns(
        {"line_id": xxhash64(line), "line_check": xxhash64(lit(1), line)}
    )


def _rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind `rows` to another session, so that its configuration applies to subsequent transformations."""
    # A union uses the session of its left side. That side is known to be empty, so the optimizer removes the union.
    return (
        spark.range(1)
        .select()
        .filter(lit(False))
        .unionByName(rows, allowMissingColumns=True)
    )


def _encode_fixed_width(
    lines: DataFrame, encoding: str, similarity: LineSimilarity
) -> DataFrame:
    """Encode `line` as fixed-width bytes (`wide`) for random access, and add the offset of its `last` shingle."""
    encoded = lines.withColumn(
        "wide", expr(f"coalesce(encode(line, '{encoding}'), x'')")
    ).drop("line")
    width = CHAR_BYTES[encoding] * similarity.shingle_chars
    return encoded.withColumn("last", expr(f"greatest(length(wide) - {width - 1}, 1)"))


def _hash_shingle_chunks(
    encoded: DataFrame, encoding: str, similarity: LineSimilarity
) -> DataFrame:
    """Explode each `wide` line into chunks of 64-bit shingle `HASHES` from offset `start`. The last hash may repeat.

    Separate columns use code generation, whereas a higher-order array function would be interpreted per shingle.
    """
    char_bytes = CHAR_BYTES[encoding]
    other_cols = encoded.drop("wide", "last").columns
    width = char_bytes * similarity.shingle_chars
    chunks = encoded.selectExpr(
        "*", f"explode(sequence(1, last, {char_bytes * SHINGLES_PER_ROW})) AS start"
    )
    # A chunk's start and an offset within it share no bits, so OR adds them without an overflow check.
    starts = (f"least(start | {char_bytes * i}, last)" for i in range(SHINGLES_PER_ROW))
    hashes = (
        expr(f"xxhash64(substring(wide, {pos}, {width})) AS {name}")
        for name, pos in zip(HASHES, starts)
    )
    return chunks.select(*other_cols, "start", *hashes)


def _compute_signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct line's occurrence count (`copies`) and LSH `buckets`, one per band.

    For signatures only, a character above U+FFFF counts as two. Each shingle is hashed once, and each permutation
    multiplies that hash by its own odd factor, modulo 2**32. The factors are independent, so a shingle that is the
    minimum under one permutation is no more likely to be the minimum under another.

    Each minimum is initialized with a `seed`, the minimum over the line's last few shingles. It then changes less
    often within a chunk, which reduces branch mispredictions.
    """
    digests = (
        sha256(str(i).encode()).digest()
        for i in range(similarity.bands * similarity.band_rows)
    )
    factors = [int.from_bytes(digest[:4], signed=True) | 1 for digest in digests]
    # Overflow checks cost more than the multiply. Called as a function, `*` uses its DataFrame's session ANSI setting.
    non_ansi_spark = lines.sparkSession.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    encoded = _encode_fixed_width(
        _rebind_to_session(lines.select("line_id", "line"), non_ansi_spark),
        "UTF-16LE",
        similarity,
    )

    def permute_sql(hashes: list[str], factor: int) -> str:
        return ", ".join(f"`*`({value}, {factor})" for value in hashes)

    tail_cols = [f"tail_{i}" for i in range(max(SEED_PRODUCTS // len(factors), 2))]
    tail_shingles = (
        f"substring(wide, greatest(last - {2 * i}, 1), {2 * similarity.shingle_chars})"
        for i in range(len(tail_cols))
    )
    seeded = encoded.selectExpr(
        "*",
        *(
            f"int(xxhash64({shingle}) >> 32) AS {name}"
            for name, shingle in zip(tail_cols, tail_shingles)
        ),
    )
    seeds = (
        f"least({permute_sql(tail_cols, factor)}) AS seed_{i}"
        for i, factor in enumerate(factors)
    )
    seeded = seeded.selectExpr(
        "line_id", "wide", f"greatest(last - {2 * len(tail_cols)}, 1) AS last", *seeds
    )
    chunk_hashes = [f"int(shiftright({name}, 32))" for name in HASHES]
    minhashes = [
        f"bigint(min(least(seed_{i}, {permute_sql(chunk_hashes, factor)}))) << 32"
        for i, factor in enumerate(factors)
    ]
    bands = [
        f"xxhash64({band}, {', '.join(minhashes[band :: similarity.bands])})"
        for band in range(similarity.bands)
    ]
    signatures = (
        _hash_shingle_chunks(seeded, "UTF-16LE", similarity)
        .groupBy("line_id")
        .agg(
            expr("count_if(start = 1) AS copies"),
            expr(f"array({', '.join(bands)}) AS buckets"),
        )
    )
    return _rebind_to_session(signatures, lines.sparkSession)


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of each multi-line bucket, with its `size` and `hub` (the most frequent line if size > 2)."""
    bands = array(signatures.drop("line_id", "copies").columns)
    entries = signatures.select("line_id", "copies", explode(bands).alias("bucket"))
    size = count("*").alias("size")
    rank = col("copies") + col("line_id") / 2.0**64
    # Nearly all buckets are singletons, so shuffle only the line ID with each entry.
    buckets = entries.groupBy("bucket").agg(
        size, F.max("line_id").alias("hub"), F.min("line_id").alias("other")
    )
    buckets = stored(buckets.filter("size > 1"))
    # Most remaining buckets have two lines, and the aggregate already contains both IDs.
    pair_members = buckets.filter("size = 2").selectExpr(
        "bucket", "size", "hub", "explode(array(hub, other)) AS line_id"
    )
    large_entries = stored(
        lookup_join(
            entries,
            buckets.filter("size > 2").select("bucket"),
            ["bucket"],
            "left_semi",
        )
    )
    large_buckets = large_entries.groupBy("bucket").agg(
        size, max_by("line_id", rank).alias("hub")
    )
    return pair_members.unionByName(
        skew_join(large_entries.drop("copies"), large_buckets, ["bucket"])
    )


def _sum_column(rows: DataFrame, size: Column) -> int:
    return rows.select(F.sum(size)).first()[0] or 0


def _build_shingle_sets(
    lines: DataFrame, max_shingles: int, similarity: LineSimilarity
) -> DataFrame:
    """Group by every column except `line` and collect the distinct shingle hashes of each group as `shingles`.

    `max_shingles` bounds the total shingle count. Lines are repartitioned before shingling to avoid shuffling shingles.
    """
    keys = lines.drop("line").columns
    cores = lines.sparkSession.sparkContext.defaultParallelism
    partitioned = lines.repartition(
        max(max_shingles // SHINGLES_PER_TASK + 1, cores), *keys
    )
    shingles = array_distinct(flatten(collect_list("run"))).alias("shingles")
    hashed = _hash_shingle_chunks(
        _encode_fixed_width(partitioned, "UTF-32", similarity), "UTF-32", similarity
    )
    # If inlined into `collect_list`, the hash expressions would be interpreted along with it instead of compiled.
    return (
        hashed.select(*keys, prevent_filter_pushdown(array(HASHES)).alias("run"))
        .groupBy(keys)
        .agg(shingles)
    )


def _build_line_shingle_sets(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    return _build_shingle_sets(
        texts.select("line_id", "line"),
        _sum_column(texts, octet_length("line")),
        similarity,
    )


def _compute_parity_bitmaps(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's count of distinct `shingles` and a parity bitmap in which each shingle flips one bit."""
    shingle_sets = _build_line_shingle_sets(texts, similarity)
    starts = f"sequence(0, size(shingles) - 1, {FLIPS_PER_ROW})"
    chunks = shingle_sets.selectExpr(
        "*", "bigint(size(shingles)) AS size", f"explode({starts}) AS start"
    )
    offsets, flips = range(FLIPS_PER_ROW), []
    for i in offsets:
        bit_index = f"int(get(shingles, start | {i}) & {64 * len(PARITY_WORDS) - 1})"
        flips += [
            f"coalesce(1L << ({bit_index} >> 6), 0L) AS word_{i}",
            f"coalesce({bit_index} & 63, 0) AS bit_{i}",
        ]
    # Each shingle's target word is one-hot encoded, so selecting it is branchless.
    words = (
        expr(
            f"bit_xor({' ^ '.join(f'((word_{i} >> {word} & 1) << bit_{i})' for i in offsets)}) AS {name}"
        )
        for word, name in enumerate(PARITY_WORDS)
    )
    return (
        chunks.selectExpr("line_id", "size", *flips)
        .groupBy("line_id")
        .agg(F.max("size").alias("shingles"), *words)
    )


def _alias_pair_side(rows: DataFrame, end: str) -> DataFrame:
    """Rename `line_id` to `end` ("left" or "right") and prefix all other columns except `bucket` with it."""
    return rows.toDF(
        *(
            {"line_id": end, "bucket": "bucket"}.get(name, f"{end}_{name}")
            for name in rows.columns
        )
    )


def _may_be_similar(similarity: LineSimilarity) -> Column:
    """Build a pair prefilter: the bitmaps' Hamming distance is a lower bound on the number of differing shingles."""
    numerator, denominator = similarity.ratio
    hamming_distance = " + ".join(
        f"bit_count(left_{name} ^ right_{name})" for name in PARITY_WORDS
    )
    return expr(
        f"({hamming_distance}) * {denominator + numerator}L <= (left_shingles + right_shingles) * {denominator - numerator}"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the (`left`, `right`) pairs that meet the exact Jaccard threshold. `both` is their total shingle count."""
    pairs = stored(pairs)
    endpoints = pairs.withColumn("line_id", explode(array("left", "right")))
    lines = lookup_join(texts.select("line_id", "line"), endpoints, ["line_id"]).drop(
        "line_id"
    )
    unions = _build_shingle_sets(lines, _sum_column(pairs, col("both")), similarity)
    numerator, denominator = similarity.ratio
    is_similar = (
        F.size("shingles").cast("long") * (denominator + numerator)
        <= col("both") * denominator
    )
    return unions.filter(is_similar).select("left", "right")


def _pairs_with_hubs(
    members: DataFrame, parities: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    pair_exprs = "least(line_id, hub) AS left", "greatest(line_id, hub) AS right"
    pairs = members.filter("line_id != hub").selectExpr(*pair_exprs).distinct()
    for side in ("left", "right"):
        pairs = skew_join(pairs, _alias_pair_side(parities, side), [side])
    return pairs.filter(_may_be_similar(similarity)).selectExpr("left", "right", _BOTH)


def _get_multi_component_members(
    members: DataFrame, parities: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, with their `root`, the `largest` component and `is_crowded`."""
    rooted = with_root(members, roots, "line_id", "root").join(parities, "line_id")
    components = rooted.groupBy("bucket", "root").agg(
        count("*").alias("lines"), F.sum("shingles").alias("shingles")
    )
    bucket_stats = components.groupBy("bucket").agg(
        count("*").alias("sets"),
        F.max(struct("lines", "root"))["root"].alias("largest"),
        expr(
            f"sum(lines) - max(lines) > {OUTSIDERS_PER_SHINGLE} * sum(shingles) / sum(lines) AS is_crowded"
        ),
    )
    return skew_join(rooted, bucket_stats.filter("sets > 1").drop("sets"), ["bucket"])


def _likely(met: DataFrame, similarity: LineSimilarity) -> DataFrame:
    candidates = met.filter(_may_be_similar(similarity))
    return candidates.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right", _BOTH
    ).distinct()


def _find_cross_component_pairs(
    members: DataFrame, crowded: DataFrame | None, similarity: LineSimilarity
) -> DataFrame:
    """Return candidate pairs not yet connected. A bucket's largest component never probes, so it is not self-joined.

    Pairs of two `crowded` (hot-bucket) lines are also skipped, because prefix filtering handles them.
    """

    def join_on_bucket(probe: DataFrame, build: DataFrame) -> DataFrame:
        return skew_join(
            _alias_pair_side(probe.filter("root != largest"), "left"),
            _alias_pair_side(build, "right"),
            ["bucket"],
        )

    if crowded is None:
        pairs = join_on_bucket(members, members)
    else:
        hot, non_hot = (
            members.join(crowded, "line_id", how) for how in ("left_semi", "left_anti")
        )
        pairs = join_on_bucket(non_hot, members).unionByName(
            join_on_bucket(hot, non_hot)
        )
    return _likely(
        pairs.filter("right_root = right_largest OR left_root < right_root"), similarity
    )


def _get_prefix_members(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Assign each line to one `bucket` per prefix (rarest) shingle, and attach that bucket's `hub`.

    With shingles sorted rarest first, the first shingle that two similar lines share starts a suffix covering at least
    the threshold fraction of each line, and a larger fraction of the smaller line (Xiao et al., "Efficient similarity
    joins for near duplicate detection", 2008). `is_early` flags the shingles that satisfy this stricter bound.
    """
    numerator, denominator = similarity.ratio
    shingle_sets = _build_line_shingle_sets(texts, similarity)
    entries = shingle_sets.selectExpr(
        "line_id",
        "bigint(size(shingles)) AS length",
        "explode_outer(shingles) AS bucket",
    )
    shared = skew_join(
        entries, entries.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    ordered = shared.groupBy("line_id", "length").agg(
        expr("sort_array(collect_list((count, bucket))).bucket shared")
    )
    ranked = ordered.selectExpr(
        "line_id",
        "length",
        "bigint(size(shared)) size",
        "posexplode(shared) AS (at, bucket)",
    )
    prefixes = ranked.filter(
        f"(size - at) * {denominator} >= {numerator} * length"
    ).selectExpr(
        "line_id",
        "bucket",
        f"(size - at) * {denominator + numerator} >= {2 * numerator} * length AS is_early",
    )
    prefixes = stored(prefixes)
    return skew_join(
        prefixes,
        prefixes.filter("is_early").groupBy("bucket").agg(expr("max(line_id) hub")),
        ["bucket"],
    )


def _find_prefix_pairs(members: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Pair each line with equal-sized or smaller lines of other components for which the shared shingle `is_early`."""
    probe = _alias_pair_side(members, "left").withColumn(
        "from_largest", expr("left_root = left_largest")
    )
    allowed_probes = expr(
        "explode(if(right_root = right_largest, array(false), array(false, true)))"
    )
    build = _alias_pair_side(members.filter("is_early"), "right").withColumn(
        "from_largest", allowed_probes
    )
    pairs = tiled_join(probe, build, ["bucket", "from_largest"])
    return _likely(
        pairs.filter("left_root != right_root AND right_shingles <= left_shingles"),
        similarity,
    )


def _merge_components(
    lines: DataFrame, roots: DataFrame, edges: DataFrame
) -> DataFrame:
    """Merge the components in `roots` that `edges` connect, and update the `root` column of `lines`."""
    for side in ("left", "right"):
        edges = with_root(edges, roots, side, side)
    return with_root(lines, union_find(edges), "root", "root")


def _link_hot_bucket_lines(
    lines: DataFrame,
    crowded: DataFrame,
    parities: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return `lines` after merging the components of all similar lines in `crowded`, using prefix filtering."""
    members = stored(_get_prefix_members(crowded, similarity))
    lines = stored(lines)
    parities = stored(parities.join(crowded, "line_id", "left_semi"))
    hub_edges = _verify_pairs(
        _pairs_with_hubs(members.filter("is_early"), parities, similarity),
        crowded,
        similarity,
    )
    lines = stored(_merge_components(lines, lines.select("line_id", "root"), hub_edges))
    roots = lines.select("line_id", "root")
    pairs = _find_prefix_pairs(
        stored(_get_multi_component_members(members.drop("hub"), parities, roots)),
        similarity,
    )
    return _merge_components(lines, roots, _verify_pairs(pairs, crowded, similarity))


@stores_result
def _find_fuzzy_components(
    members: DataFrame, places: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the `LINE_KEY` and connected-component `root` of each line that shares a bucket."""
    texts = stored(
        places.filter("shares_bucket")
        .select(*LINE_KEY, "line")
        .dropDuplicates(["line_id"])
    )
    parities = stored(_compute_parity_bitmaps(texts, similarity))
    roots = union_find(
        _verify_pairs(
            _pairs_with_hubs(members, parities, similarity), texts, similarity
        )
    )
    non_hubs = members.filter("size > 2 AND line_id != hub").select("bucket", "line_id")
    hot_metrics = Observation()
    unresolved = stored(
        _get_multi_component_members(non_hubs, parities, roots).observe(
            hot_metrics, count_if("is_crowded").alias("lines")
        )
    )
    in_hot_buckets = texts.join(unresolved.filter("is_crowded"), "line_id", "left_semi")
    hot_texts = stored(in_hot_buckets) if hot_metrics.get["lines"] else None
    edges = _verify_pairs(
        _find_cross_component_pairs(
            unresolved.filter("NOT is_crowded"), hot_texts, similarity
        ),
        texts,
        similarity,
    )
    lines = _merge_components(
        with_root(texts.select(LINE_KEY), roots, "line_id", "root"), roots, edges
    )
    return (
        lines
        if hot_texts is None
        else _link_hot_bucket_lines(lines, hot_texts, parities, similarity)
    )


def _find_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return every line except the first of its component, once per input row that contains it."""
    lines = _explode_lines(docs.select("doc_id", "text"))
    # Parquet reads and writes one column per band faster than a single array column.
    bands = (
        col("buckets")[band].alias(f"band_{band}") for band in range(similarity.bands)
    )
    signatures = stored(
        _compute_signatures(lines, similarity).select("line_id", "copies", *bands)
    )
    members = stored(_get_bucket_members(signatures))
    exact_duplicates = signatures.filter("copies > 1").selectExpr(
        "line_id", "false AS shares_bucket"
    )
    candidates = exact_duplicates.union(members.selectExpr("line_id", "true")).groupBy(
        "line_id"
    )
    candidates = materialize_lookup(
        candidates.agg(F.max("shares_bucket").alias("shares_bucket"))
    )
    occurrences = skew_join(lines, candidates, ["line_id"])
    occurrences = stored(
        occurrences.withColumn("line", when(col("shares_bucket"), col("line")))
    )
    occurrences = skew_join(
        occurrences.drop("line"),
        _find_fuzzy_components(members, occurrences, similarity),
        LINE_KEY,
        "left",
    )
    component_key = {
        "part_id": coalesce("root", "line_id"),
        "part_check": coalesce("root", "line_check"),
    }
    occurrences = occurrences.withColumns(component_key).withColumn(
        "place",
        struct(
            col("doc_id").isNull().alias("no_id"),
            "doc_id",
            "row_hash",
            "line_no",
            "line_id",
        ),
    )
    first_occurrences = occurrences.groupBy(*component_key).agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    duplicates = skew_join(
        occurrences, first_occurrences.filter("lines > 1"), list(component_key)
    ).filter("NOT place <=> first")
    return duplicates.selectExpr(
        "doc_id",
        "line_no",
        *ROW_KEY,
        "first.doc_id AS kept_doc_id",
        "first.line_no AS kept_line_no",
        "first.line_id = line_id AS is_exact",
    )


@stores_result
def duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return one row per line to remove, with its `doc_id`, zero-based `line_no` and `ROW_KEY`.

    `kept_doc_id` and `kept_line_no` identify the retained line, and `is_exact` indicates an exact match with it. Blank
    lines are never duplicates. Rows with the same ID and text count as one document.
    """
    return _find_duplicate_lines(docs, similarity).distinct()


@stores_result
def _collect_removals(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return, per `ROW_KEY`, the line numbers to remove (`removed`) and how many are near-duplicates (`fuzzy`)."""
    fuzzy_count = expr(
        "bigint(size(collect_set(line_no) FILTER (WHERE NOT is_exact))) AS fuzzy"
    )
    return (
        _find_duplicate_lines(docs, similarity)
        .groupBy(ROW_KEY)
        .agg(collect_set("line_no").alias("removed"), fuzzy_count)
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return every row of `docs` with duplicate lines removed from `text` and counted in `n_removed_lines`.

    `n_fuzzy_lines` counts the removed lines that do not exactly match the retained line. Remaining lines keep their
    order and bytes. Texts with no removed lines, including null texts, are unchanged.
    """
    removals = _collect_removals(docs, similarity)
    packed = with_row_key(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    columns = {
        "text": when(col("removed").isNull(), col("text")).otherwise(deduplicated_text),
        "n_removed_lines": coalesce(array_size("removed"), lit(0)).cast("long"),
        "n_fuzzy_lines": coalesce("fuzzy", lit(0)),
    }
    return unpack_row_struct(lookup_join(packed, removals, ROW_KEY, "left"), columns)
