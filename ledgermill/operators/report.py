"""Build the analysis report from the six standard analyses, as a single table and as lines of text."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    greatest,
    length,
    lit,
    lpad,
    map_from_arrays,
    regexp_replace,
    rpad,
    transform,
    when,
)

from ledgermill.operators import analyses
from ledgermill.schemas import GoldTables
from ledgermill.session import run_concurrently


class Section(NamedTuple):
    title: str
    analysis: Callable[[GoldTables], DataFrame]
    metrics: tuple[str, ...]


# The report heading, and its sections in display order.
HEADING = "Financial Analysis Report"
SECTIONS = (
    Section(
        "1. Year-over-Year Revenue Growth",
        analyses.revenue_growth,
        ("revenue_growth_percent",),
    ),
    Section("2. Net Margin by Year", analyses.net_margin, ("net_margin_percent",)),
    Section(
        "3. Assets vs Liabilities YoY Change",
        analyses.assets_liabilities_change,
        ("assets_change_percent", "liabilities_change_percent"),
    ),
    Section(
        "4. Operating Cash Flow Trend",
        analyses.operating_cash_flow_trend,
        ("operating_cash_flow", "ocf_to_revenue_percent"),
    ),
    Section(
        "5. Liquidity Indicator",
        analyses.liquidity_indicator,
        ("liquidity_ratio_percent",),
    ),
    Section(
        "Summary Statistics",
        analyses.summary_statistics,
        (
            "avg_revenue_billions",
            "avg_net_income_billions",
            "avg_operating_cash_flow_billions",
        ),
    ),
)

# Column widths for the text report. Longer values widen the line and are never truncated.
_LABEL_COLUMN_WIDTHS = {"fiscal_year": 11, "company_name": 40}
_VALUE_COLUMN_WIDTH = 32
_COLUMN_SEPARATOR = "  "


def _build_section_entries(
    number: int, section: Section, gold: GoldTables
) -> DataFrame:
    analysis_df = section.analysis(gold)
    id_cols = [name for name in analysis_df.columns if name.endswith("statement_id")]
    return analysis_df.select(
        lit(number).alias("section_no"),
        *[
            name
            for name in analysis_df.columns
            if name in ("company_name", "fiscal_year")
        ],
        array(*id_cols).cast("array<bigint>").alias("statement_ids"),
        array(*section.metrics).alias("figures"),
    )


def report_entries(gold: GoldTables) -> DataFrame:
    """Union the result rows of all sections, with `figures` in the order of each section's metrics.

    The sections form a single query plan, so Spark runs their shared shuffles only once.
    """
    builders = [
        partial(_build_section_entries, number, section, gold)
        for number, section in enumerate(SECTIONS, 1)
    ]
    section_dfs = run_concurrently(gold.documents.sparkSession, builders)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )


def unpivot_report_entries(entries: DataFrame) -> DataFrame:
    """Unpivot the report to long format: one row per value, with its section title and metric name."""
    title = element_at(lit([section.title for section in SECTIONS]), col("section_no"))
    metric_names = element_at(
        lit([list(section.metrics) for section in SECTIONS]), col("section_no")
    )
    metric_values = explode(map_from_arrays(metric_names, "figures")).alias(
        "metric", "value"
    )
    return entries.select(
        "section_no", title.alias("title"), "company_name", "fiscal_year", metric_values
    )


def _format_section_header(number: int, section: Section) -> str:
    is_per_filing = section.analysis is not analyses.summary_statistics
    labels = [
        name.ljust(width)
        for name, width in _LABEL_COLUMN_WIDTHS.items()
        if is_per_filing
    ]
    column_header = _COLUMN_SEPARATOR.join(
        labels + [metric.rjust(_VALUE_COLUMN_WIDTH) for metric in section.metrics]
    )
    heading_lines = [HEADING, "=" * len(HEADING)] if number == 1 else []
    return "\n".join(
        [*heading_lines, "", section.title, "-" * len(section.title), column_header]
    )


def _format_value(figure: Column) -> Column:
    """Format a value with two decimal places if that is lossless, otherwise at full precision."""
    rounded = figure.try_cast("decimal(18, 2)")
    text = when(rounded == figure, rounded.cast("string")).otherwise(
        figure.cast("string")
    )
    return lpad(coalesce(text, lit("n/a")), _VALUE_COLUMN_WIDTH, " ")


def render_report_lines(entries: DataFrame) -> DataFrame:
    """Render the report as text lines, sorted by section and then fiscal year. Empty sections keep their header."""
    headers = lit(
        [
            _format_section_header(number, section)
            for number, section in enumerate(SECTIONS, 1)
        ]
    )
    number = col("id").cast("int")
    headers_df = entries.sparkSession.range(
        1, len(SECTIONS) + 1, numPartitions=1
    ).select(number.alias("section_no"), element_at(headers, number).alias("head"))
    labels = [
        rpad(regexp_replace(name, r"\v", " "), greatest(length(name), lit(width)), " ")
        for name, width in _LABEL_COLUMN_WIDTHS.items()
    ]
    formatted_row = concat_ws(
        _COLUMN_SEPARATOR, *labels, transform("figures", _format_value)
    )
    return (
        headers_df.unionByName(entries, allowMissingColumns=True)
        .orderBy("section_no", "fiscal_year", "company_name", "statement_ids")
        .select(coalesce("head", formatted_row).alias("value"))
    )
