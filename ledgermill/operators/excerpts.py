"""Select the excerpts of a filing that cover the most metrics within a fixed-size model request.

Line-based passages work poorly for filings without line breaks. Instead, the text is split into overlapping windows,
each window gets a bitmask of the metrics it states, and the fewest windows that cover the most metrics are selected.
This is the budgeted maximum coverage problem, solved exactly because nine metrics have only 512 possible unions. Each
filing is a single row, so the search runs within that row, in time linear in the text length and without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    bit_count,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    size,
    sort_array,
    substring,
    transform,
    when,
)

from ledgermill.functions.evaluation import prevent_filter_pushdown
from ledgermill.functions.numbers import DOLLAR_AMOUNT_PATTERN
from ledgermill.operators.inference import COVER_LINES
from ledgermill.operators.passages import METRIC_TERMS
from ledgermill.operators.skew import repartition_small_scan

# One pattern per metric: its name, a connecting word or a tab, and an amount (ASCII case-insensitive).
STATED_METRIC_PATTERNS = tuple(
    rf"(?i:{term}(?: was | of | at |\t)){DOLLAR_AMOUNT_PATTERN}"
    for term in METRIC_TERMS
)
# Number of characters needed after an amount to tell whether it continues, e.g. with ",000".
LOOKAHEAD = 4

# For each window count (0, 1, 2, ...), the distinct `unions` of metric bitmasks that many windows can cover.
_COVERAGE_UNIONS_SQL = """aggregate(sequence(1, {budget}), array(array(0)), (unions, more) -> array_append(unions, array_distinct(
    flatten(transform(element_at(unions, -1), covered -> transform(kinds, kind -> covered | kind)))
)))"""
# The maximum number of metrics covered at each window count.
_MAX_COVERAGE_SQL = "transform(unions, level -> array_max(transform(level, covered -> bit_count(covered))))"
# At each step, pick the first window bitmask that still lets the remaining windows reach maximum coverage.
_CHOSEN_WINDOWS_SQL = """aggregate(
    reverse(slice(unions, 1, int(array_position(reach, array_max(reach))) - 1)),
    struct(0 AS covered, cast(array() AS array<int>) AS chosen),
    (so_far, level) -> transform(
        filter(kinds, kind -> exists(level, later -> bit_count(so_far.covered | kind | later) = array_max(reach))),
        kind -> struct(so_far.covered | kind AS covered, array_append(so_far.chosen, kind) AS chosen)
    )[0]
).chosen"""


def _to_bitmask(conditions: list[Column]) -> Column:
    return sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )


@dataclass(frozen=True)
class WindowSearch:
    """Sliding-window search that selects at most `budget` windows of `width` code points, at multiples of `stride`.

    Can be passed as the `search` of `extract_from_passages`, whose requests then hold at most `budget + 1` windows.
    """

    width: int = 400
    stride: int = 200
    budget: int = 4

    def __post_init__(self):
        if min(self.width, self.stride, self.budget) < 1:
            raise ValueError("The width, the stride and the budget must be positive.")

    def _coverage(self, text: Column) -> Column:
        """Return one bitmask per window, marking the metrics whose statement fits entirely inside it."""

        def window_bitmask(window: Column) -> Column:
            match_ends = (
                length(regexp_substr(window, lit(rf"(?s)\A.*?{pattern}")))
                for pattern in STATED_METRIC_PATTERNS
            )
            return when(
                window.contains("$"),
                _to_bitmask([end <= self.width for end in match_ends]),
            ).otherwise(0)

        window_pattern = lit(
            f"(?s)(?=(.{{1,{self.width + LOOKAHEAD}}}+)).{{1,{self.stride}}}+"
        )
        return transform(regexp_extract_all(text, window_pattern, 1), window_bitmask)

    def _choose(self, texts: DataFrame) -> DataFrame:
        df = repartition_small_scan(texts, "file_name").select(
            "file_name", coalesce("text", lit("")).alias("text")
        )
        derived_columns = {
            "coverage": self._coverage(col("text")),
            "kinds": expr("array_distinct(array_append(coverage, 0))"),
            "unions": expr(
                _COVERAGE_UNIONS_SQL.format(
                    budget=min(self.budget, len(STATED_METRIC_PATTERNS))
                )
            ),
            "reach": expr(_MAX_COVERAGE_SQL),
            "window_starts": sort_array(
                transform(
                    expr(_CHOSEN_WINDOWS_SQL),
                    lambda mask: (array_position("coverage", mask) - 1) * self.stride,
                )
            ).cast("array<int>"),
        }
        for name, expression in derived_columns.items():
            df = df.withColumn(name, prevent_filter_pushdown(expression))
        return df

    def fit(self, texts: DataFrame) -> DataFrame:
        """Return each text's selected windows, with the number of metrics it states and the number they cover.

        Ties go to the earliest windows. A null text, or one that states no metrics, gets no windows.
        """
        return self._choose(texts).select(
            "file_name",
            bit_count(
                _to_bitmask(
                    [col("text").rlike(pattern) for pattern in STATED_METRIC_PATTERNS]
                )
            ).alias("metrics_stated"),
            array_max("reach").alias("metrics_covered"),
            size("window_starts").alias("window_count"),
            "window_starts",
            transform(
                "window_starts", lambda start: substring("text", start + 1, self.width)
            ).alias("excerpts"),
        )

    def _safe_excerpt(self, start: Column) -> Column:
        """Return the window at `start`, dropping any truncated trailing amount, which a model would misread."""
        window = substring("text", start + 1, self.width)
        trailing_amount = regexp_extract(window, r"\$[0-9,.]*+\z", 0)
        lookahead_text = substring("text", start + self.width + 1, LOOKAHEAD)
        is_truncated = length(
            regexp_extract(
                concat(trailing_amount, lookahead_text), f"^{DOLLAR_AMOUNT_PATTERN}", 0
            )
        ) > length(trailing_amount)
        return when(
            is_truncated, left(window, length(window) - length(trailing_amount))
        ).otherwise(window)

    def openings(self, texts: DataFrame) -> DataFrame:
        """Return the first window of each text, which supplies a request's cover lines."""
        return texts.select("file_name", self._safe_excerpt(lit(0)).alias("text"))

    def __call__(self, texts: DataFrame) -> DataFrame:
        """Return the selected windows as passages. `line_no` is the index among all windows, offset by `COVER_LINES`."""
        selected = self._choose(texts).select(
            "file_name", "text", explode("window_starts").alias("start")
        )
        line_no = expr(f"int(start div {self.stride}) + {COVER_LINES} AS line_no")
        return selected.select(
            "file_name", line_no, self._safe_excerpt(col("start")).alias("passage")
        )
