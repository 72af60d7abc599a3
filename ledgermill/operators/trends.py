"""Ratios, trends and rankings over company-years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from ledgermill.functions.numbers import percent_of
from ledgermill.operators.company_years import (
    COMPANY_YEAR_KEY,
    company_years,
    company_year_window,
    previous_year_value,
)
from ledgermill.operators.ordering import value_at_rank, compute_value_ranks
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import CASH, INCOME, METRICS, STATEMENTS, GoldTables
from ledgermill.scratch import materialize


def company_ratios(gold: GoldTables) -> DataFrame:
    """Compute operating margin, return on assets, return on equity, leverage and cash flow after investing."""
    return company_years(gold, *STATEMENTS).select(
        *COMPANY_YEAR_KEY,
        "document_id",
        percent_of(col("operating_income"), col("revenue")).alias(
            "operating_margin_percent"
        ),
        percent_of(col("net_income"), col("total_assets")).alias(
            "return_on_assets_percent"
        ),
        percent_of(col("net_income"), col("total_equity")).alias(
            "return_on_equity_percent"
        ),
        percent_of(col("total_liabilities"), col("total_equity")).alias(
            "liabilities_to_equity_percent"
        ),
        (col("operating_cash_flow") + col("investing_cash_flow")).alias(
            "cash_after_investing"
        ),
    )


def consecutive_year_growth(gold: GoldTables) -> DataFrame:
    """Compute year-over-year growth for each metric.

    The denominator is the absolute prior-year value, so a shrinking loss counts as positive growth.
    """
    metric_values = array(*METRICS)
    with_prior_df = company_years(gold, *STATEMENTS).select(
        *COMPANY_YEAR_KEY,
        lit(list(METRICS)).alias("metric"),
        metric_values.alias("value"),
        previous_year_value(metric_values).alias("prior_value"),
    )
    value = col("value")
    prior_value = col("prior_value")
    return (
        with_prior_df.select(
            *COMPANY_YEAR_KEY, inline(arrays_zip("metric", "value", "prior_value"))
        )
        .filter(value.isNotNull() & prior_value.isNotNull())
        .withColumn(
            "growth_percent", percent_of(value - prior_value, F.abs(prior_value))
        )
    )


def long_run_growth(gold: GoldTables) -> DataFrame:
    """Compute each company's revenue CAGR and longest annual growth streak, over years with positive revenue."""
    revenue, year = col("revenue"), col("year")
    has_growth = coalesce(revenue > previous_year_value(revenue), lit(False))
    streaks_df = (
        company_years(gold, INCOME)
        .filter(revenue > 0)
        .withColumn("base_year", when(~has_growth, year))
        .withColumn("streak", year - F.max("base_year").over(company_year_window()))
    )
    growth_factor = max_by(revenue, year) / min_by(revenue, year)
    company_growth_df = streaks_df.groupBy("company_name").agg(
        count("*").alias("years"),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
        (
            (F.pow(growth_factor, try_divide(lit(1.0), F.max(year) - F.min(year))) - 1)
            * 100
        ).alias("cagr_percent"),
        F.max("streak").cast("bigint").alias("longest_streak"),
    )
    return company_growth_df.filter(col("years") >= 2)


def trailing_years(gold: GoldTables, span: int = 3) -> DataFrame:
    """Compute average revenue and pooled net margin over a rolling window of `span` fiscal years.

    Missing years reduce the number of rows in the window.
    """
    window = company_year_window().rangeBetween(1 - span, 0)
    is_complete = col("revenue").isNotNull() & col("net_income").isNotNull()
    revenue = when(is_complete, col("revenue"))
    net_income = when(is_complete, col("net_income"))
    return company_years(gold, INCOME).select(
        *COMPANY_YEAR_KEY,
        count(revenue).over(window).alias("years"),
        avg(revenue).over(window).alias("avg_revenue"),
        percent_of(F.sum(net_income).over(window), F.sum(revenue).over(window)).alias(
            "net_margin_percent"
        ),
    )


def top_companies_by_year(gold: GoldTables, top: int = 10) -> DataFrame:
    """Return each year's top companies by revenue, including ties, with their share of the year's total.

    Distinct revenue values are ranked instead of companies, and each task keeps only its local top N before the
    shuffle. This prevents a large year or a large tie from being concentrated in one task.
    """
    revenue_df = materialize(
        company_years(gold, INCOME)
        .filter(col("revenue") > 0)
        .select(*COMPANY_YEAR_KEY, "revenue")
    )
    rank_window = Window.partitionBy("fiscal_year").orderBy(desc("revenue"))
    ranks_df = (
        revenue_df.groupBy("fiscal_year", "revenue")
        .agg(count("*").alias("tied"))
        .withColumn("level", row_number().over(rank_window))
        .filter(col("level") <= top)
        .withColumn("revenue_rank", F.sum("tied").over(rank_window) - col("tied") + 1)
        .filter(col("revenue_rank") <= top)
        .join(
            revenue_df.groupBy("fiscal_year").agg(
                F.sum("revenue").alias("year_revenue")
            ),
            "fiscal_year",
        )
    )
    revenue_share = percent_of(col("revenue"), col("year_revenue")).alias(
        "share_percent"
    )
    # Safe to broadcast: at most `top` rows for each of 10,000 possible four-digit years.
    ranked_df = revenue_df.join(broadcast(ranks_df), ["fiscal_year", "revenue"])
    return ranked_df.select(*COMPANY_YEAR_KEY, "revenue_rank", "revenue", revenue_share)


def margin_peer_ranks(gold: GoldTables) -> DataFrame:
    """Compute each company's exact net margin percentile within its fiscal year, and that year's exact median."""
    margin_col = "net_margin_percent"
    peer_count = col("total")
    margins_df = materialize(
        company_years(gold, INCOME)
        .filter((col("revenue") > 0) & col("net_income").isNotNull())
        .select(
            *COMPANY_YEAR_KEY,
            percent_of(col("net_income"), col("revenue")).alias(margin_col),
        )
    )
    ranks_df = compute_value_ranks(margins_df, ["fiscal_year"], margin_col)
    lower = value_at_rank(margin_col, ceil(peer_count / 2))
    upper = value_at_rank(margin_col, floor(peer_count / 2) + 1)
    medians_df = ranks_df.groupBy("fiscal_year").agg(
        (lower / 2 + upper / 2).alias("median_margin_percent")
    )
    percentile = zeroifnull(try_divide("before", peer_count - 1)).alias("percentile")
    # Safe to broadcast: at most one median for each of 10,000 possible four-digit years.
    ranked_df = skew_join(margins_df, ranks_df, ["fiscal_year", margin_col]).join(
        broadcast(medians_df), "fiscal_year"
    )
    return ranked_df.select(
        *COMPANY_YEAR_KEY,
        margin_col,
        peer_count.alias("peers"),
        percentile,
        "median_margin_percent",
    )


def _cash_flow_sign(flow: str) -> Column:
    return when(col(flow) < 0, "-").when(col(flow) >= 0, "+")


def cash_flow_transitions(gold: GoldTables) -> DataFrame:
    """Count year-to-year transitions between sign patterns (e.g. '+--') of operating, investing and financing flows."""
    sign_pattern = concat(*map(_cash_flow_sign, CASH.metrics))
    transitions_df = company_years(gold, CASH).select(
        "company_name",
        previous_year_value(sign_pattern).alias("from_pattern"),
        sign_pattern.alias("to_pattern"),
    )
    counts_df = (
        transitions_df.dropna()
        .groupBy("from_pattern", "to_pattern")
        .agg(
            count("*").alias("transitions"),
            count_distinct("company_name").alias("companies"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_pattern"))
    return counts_df.withColumn("share", col("transitions") / total_outgoing)
