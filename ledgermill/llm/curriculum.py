"""Mix sources according to target weights that change during training, using only DataFrame operations.

A *schedule* lists a source's weights at evenly spaced times from the start (0) to the end (1) of training, linearly
interpolated. Its integral determines the source's share of the words, and its shape determines when they are sampled.
Each source is read in a new random order every epoch. A *draw* is one occurrence of a document: its `position` is the
time at which the source's cumulative word demand reaches its midpoint. Sorting by position gives the training order.

Documents are never split. Only sizes and hashes are shuffled until `sort_in_training_order` joins the texts back.
Sources may be numerous and heavily skewed, so they stay in a DataFrame and prefix sums are range-partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgermill.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    sanitize_text,
    with_row_key,
)
from ledgermill.llm.stages import stored, stores_result
from ledgermill.operators.ordering import with_row_number, with_exclusive_prefix_sum
from ledgermill.operators.skew import lookup_join, skew_join


@dataclass(frozen=True)
class Curriculum:
    """A planned training run.

    - `documents`: one row per input row, with `doc_id`, `source`, `size`, its source's `source_size` and `target`,
      the words `taken` from it including repeats, and the `offsets` of its draws in ascending order.
    - `draws`: `doc_id`, the `ROW_KEY` columns, `source`, `size`, the zero-based `epoch`, `position`, and `offset`,
      the number of words that precede the draw in the run.
    """

    documents: DataFrame
    draws: DataFrame


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. A null text counts as 0."""
    return regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _source_key() -> Column:
    """Return a non-null key that sorts sources by code point, nulls last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources of `docs`, ordered by code point with nulls last."""
    sources = stored(docs.select("source").distinct().select("source", _source_key()))
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    numbered = with_row_number(sources, ["source_key"], "turn", first=0)
    return numbered.select(
        "source",
        get(schedule_array, (col("turn") % len(schedules)).cast("int")).alias(
            "weights"
        ),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's `weights`, their cumulative trapezoidal integral `areas` (unit step) and mean `weight`."""
    clean_weights = (
        "transform(weights, w -> if(w > 0 AND w < double('inf'), double(w), 0D))"
    )
    deduplicated = (
        schedules.groupBy(_source_key())
        .agg(F.expr(f"max({clean_weights}) AS weights"))
        .filter("size(weights) > 0")
    )
    curves = deduplicated.withColumn(
        "weights", F.expr("if(size(weights) = 1, concat(weights, weights), weights)")
    )
    trapezoid_step = (
        "sums || array(sums[step - 1] + (weights[step - 1] + weights[step]) / 2)"
    )
    areas = F.expr(
        f"aggregate(sequence(1, size(weights) - 1), array(0D), (sums, step) -> {trapezoid_step})"
    )
    return curves.withColumn("areas", areas).withColumn(
        "weight", F.expr("element_at(areas, -1) / (size(areas) - 1)")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by `weight`, capping each source at its limit and redistributing the excess.

    An iteration can only increase the words per unit of weight, so the set of capped sources grows until it converges.
    """
    limit = col("source_size") * max_epochs
    weight = col("weight")
    allocation, prev_uncapped_count = lit(0.0), None
    while True:
        is_uncapped = allocation < limit
        total_size, capped_size, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(~is_uncapped, limit)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if uncapped_count == prev_uncapped_count or not uncapped_weight:
            return sources.withColumn("target", least(allocation, limit))
        allocation = greatest(
            allocation,
            (budget * total_size - (capped_size or 0)) * weight / uncapped_weight,
        )
        prev_uncapped_count = uncapped_count


def _select_draws(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Select the draws that fit entirely within each source's target, plus the one that brings it closest to the target.

    The `before` column is the number of words from the same source that precede the draw.
    """
    targets = sources.filter("target > 0").selectExpr(
        "source_key", "target", "int(ceil(target / source_size)) AS epochs"
    )
    candidates = lookup_join(sized.filter("size > 0"), targets, ["source_key"])
    candidates = candidates.withColumn(
        "epoch", F.expr("explode(sequence(0, epochs - 1))")
    )
    candidates = candidates.withColumn(
        "lot", xxhash64(lit(seed), "epoch", "row_hash")
    ).drop("epochs")
    ordered = stored(
        with_exclusive_prefix_sum(
            candidates, ["source_key"], ["epoch", "lot", "row_no"], "size", "before"
        )
    )
    within_target = ordered.filter("before + size <= target")
    filled_sizes = ordered.filter(
        "before <= target AND target < before + size"
    ).selectExpr("source_key", "before AS filled")
    overflow = lookup_join(
        ordered.filter("before + size > target"), stored(filled_sizes), ["source_key"]
    )
    draw_struct = struct(
        *(
            col("filled" if name == "before" else name).alias(name)
            for name in ordered.columns
        )
    )
    best_fit = min_by(
        draw_struct, F.expr("struct(abs(filled + size - target), before)")
    ).alias("draw")
    final_draws = (
        overflow.filter("size < 2 * (target - filled)")
        .groupBy("source_key")
        .agg(best_fit)
    )
    return within_target.union(final_draws.select("draw.*")).drop("target", "lot")


def _with_position(draws: DataFrame) -> DataFrame:
    """Add `position` by inverting cumulative demand: find the segment with the draw's midpoint and solve a quadratic."""
    column_exprs = {
        "area": "least((before + size / 2) / target, 1D) * element_at(areas, -1)",
        "step": "greatest(size(filter(areas, passed -> passed < area)) - 1, 0)",
        "rest": "area - areas[step]",
        "reached": "sqrt(greatest(pow(weights[step], 2) + 2 * (weights[step + 1] - weights[step]) * rest, 0D))",
        "position": "(step + least(zeroifnull(try_divide(2 * rest, weights[step] + reached)), 1D)) / (size(areas) - 1)",
    }
    for name, expr in column_exprs.items():
        draws = draws.withColumn(name, F.expr(expr))
    return draws


@stores_result
def _build_draws(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    curves = sources.select("source_key", "target", "weights", "areas")
    positioned = _with_position(
        lookup_join(_select_draws(sized, sources, seed), curves, ["source_key"])
    )
    # The prefix sum is computed with a range sort on these keys, so it gives each draw's offset in the run.
    sort_keys = ["position", "source_key", "before"]
    positioned = stored(
        positioned.select(
            "row_no", "doc_id", *ROW_KEY, "source", "size", "epoch", *sort_keys
        )
    )
    return with_exclusive_prefix_sum(positioned, (), sort_keys, "size", "offset").drop(
        "source_key", "before"
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Curriculum:
    """Plan a training run of `budget` times the word count of `docs`. `schedules` has the `weights` of each `source`.

    No document is drawn more than `max_epochs` times. An exhausted source's shortfall is redistributed to the others by
    weight, and the run is shorter if all are exhausted. Each source ends within half a document of its target, usually
    much closer. `size` overrides `word_count`, for example with a token count. The plan is deterministic for a given
    input and `seed`, regardless of partitioning.

    A null source is treated like any other. A source without a schedule has zero weight and is never drawn. Null,
    negative and non-finite weights count as 0. If a source has several schedules, the lexicographically greatest is
    used. A document with no words, or with a null or negative `size`, has size 0 and is never drawn. Duplicate rows
    are treated as separate documents. Ties in position are broken by source.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and there must be at least one epoch."
        )
    size = greatest(
        (word_count() if size is None else size).cast("long"), lit(0)
    ).alias("size")
    sized = with_row_key(
        docs.select("doc_id", "text", "source", _source_key(), size)
    ).drop("text")
    sized = stored(sized.withColumn("row_no", monotonically_increasing_id()))
    source_sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = stored(
        source_sizes.join(_integrate_schedules(schedules), "source_key", "left").fillna(
            {"weight": 0.0}
        )
    )
    sources = _with_targets(sources, budget, max_epochs)
    draws = _build_draws(sized, sources, seed)

    draw_offsets = draws.groupBy("row_no").agg(
        sort_array(collect_list("offset")).alias("offsets")
    )
    documents = lookup_join(
        sized, sources.select("source_key", "source_size", "target"), ["source_key"]
    )
    documents = documents.join(draw_offsets, "row_no", "left").withColumn(
        "offsets", coalesce("offsets", array())
    )
    taken = (col("size") * F.size("offsets")).alias("taken")
    columns = ["doc_id", "source", "size", "source_size", "target", taken, "offsets"]
    return Curriculum(documents.select(columns), draws.drop("row_no"))


def sort_in_training_order(docs: DataFrame, plan: Curriculum) -> DataFrame:
    """Join each draw in `plan` to its `text` in `docs`, range-sorted so that the partitions follow training order."""
    texts = select_keyed_texts(docs).drop("doc_id").dropDuplicates(ROW_KEY)
    return (
        skew_join(plan.draws, texts, ROW_KEY)
        .drop(*ROW_KEY)
        .orderBy("position", "offset")
    )
