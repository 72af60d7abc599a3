"""The six standard analyses, over every stored filing exactly as it was loaded.

Per-filing results keep their `statement_id`, which `order_by_fiscal_year` uses and then drops.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, expr, inline, lit, struct

from ledgermill.functions.numbers import (
    finite,
    nullify_non_finite,
    percent_change,
    percent_of,
    round2,
    to_billions,
)
from ledgermill.operators.colocation import JoinFunction, apply_per_document
from ledgermill.operators.exact_sums import sum_terms, to_sum_term, exact_mean
from ledgermill.operators.ordering import sample_boundary_candidates, with_lag
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import (
    BALANCE,
    CASH,
    HEADER_FIELDS,
    INCOME,
    METRICS,
    GoldTables,
    StatementSpec,
)

COMPANY_PARTITION_KEYS = ("company_name",)
FILING_ORDER = ("fiscal_year", "document_id", "statement_id")
FILING_COLUMNS = ("statement_id", "company_name", "fiscal_year")

# The metrics that summaries average, and the levels of the summary by year and type.
AVERAGED_METRICS = ("revenue", "net_income", "operating_cash_flow")
ROLLUP_LEVELS = {
    "year_type": ("fiscal_year", "document_type"),
    "year": ("fiscal_year", "NULL"),
    "all": ("NULL", "NULL"),
}


def _get_metric_columns(statements: DataFrame) -> list[str]:
    return [name for name in statements.columns if name in METRICS]


def _select_finite_metrics(
    statements: DataFrame, id_name: str = "statement_id"
) -> DataFrame:
    return statements.select(
        col("id").alias(id_name),
        "document_id",
        *nullify_non_finite(*_get_metric_columns(statements)),
    )


def select_document_headers(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("id AS document_id", *HEADER_FIELDS)


def join_documents(
    statements: DataFrame, documents: DataFrame, join: JoinFunction = skew_join
) -> DataFrame:
    """Each statement that has a document, with that document's headers. Non-finite metrics become null."""
    joined = join(
        _select_finite_metrics(statements),
        select_document_headers(documents),
        ["document_id"],
    )
    return joined.select(
        "document_id", "statement_id", *HEADER_FIELDS, *_get_metric_columns(statements)
    )


def join_statement_documents(gold: GoldTables, statement: StatementSpec) -> DataFrame:
    """`join_documents` for one of the statement tables, without a shuffle where they are bucketed."""
    return apply_per_document(
        gold,
        lambda part, join: join_documents(part.of(statement), part.documents, join),
    )


def join_income_cash(gold: GoldTables) -> DataFrame:
    """Every combination of a document, one of its cash flow rows and one of its income statements."""

    def combinations(part: GoldTables, join: JoinFunction) -> DataFrame:
        cash = join_documents(part.cash_flows, part.documents, join)
        return join(
            cash,
            _select_finite_metrics(part.income_statements, "income_statement_id"),
            ["document_id"],
        )

    return apply_per_document(gold, combinations)


def lag_metrics(
    gold: GoldTables,
    statement: StatementSpec,
    metrics: Sequence[str],
    series: Sequence[str] = COMPANY_PARTITION_KEYS,
) -> DataFrame:
    """Each statement with its document and the `previous_<metric>` of the filing before, however many years back."""
    sample = join_documents(
        sample_boundary_candidates(gold.of(statement)), gold.documents, DataFrame.join
    )
    return with_lag(
        join_statement_documents(gold, statement), series, FILING_ORDER, metrics, sample
    )


def require_prior_period(lagged: DataFrame, metric: str) -> DataFrame:
    """Drop first filings, and those that follow a filing without this metric."""
    return lagged.filter(col(f"previous_{metric}").isNotNull())


def order_by_fiscal_year(results: DataFrame) -> DataFrame:
    """Sort by year as text, then company. The ids let the sort split a company and year that has very many rows."""
    ids = [name for name in results.columns if name.endswith("statement_id")]
    return results.orderBy("fiscal_year", "company_name", *ids).drop(*ids)


def rounded_percent_change(metric: str, name: str) -> Column:
    """The percent change of a metric from its `previous_<metric>`."""
    return round2(percent_change(col(metric), col(f"previous_{metric}"))).alias(name)


def compute_growth_from_lag(lagged: DataFrame) -> DataFrame:
    """Revenue growth of income statements that already have their `previous_revenue`."""
    return require_prior_period(lagged, "revenue").select(
        *FILING_COLUMNS, rounded_percent_change("revenue", "revenue_growth_percent")
    )


def revenue_growth(
    gold: GoldTables, series: Sequence[str] = COMPANY_PARTITION_KEYS
) -> DataFrame:
    """Percent change in revenue from the previous filing of the series."""
    return compute_growth_from_lag(lag_metrics(gold, INCOME, ["revenue"], series))


def net_margin(gold: GoldTables) -> DataFrame:
    """Net income as a percent of revenue."""
    margin = round2(percent_of(col("net_income"), col("revenue")))
    return join_statement_documents(gold, INCOME).select(
        *FILING_COLUMNS, margin.alias("net_margin_percent")
    )


def assets_liabilities_change(
    gold: GoldTables, series: Sequence[str] = COMPANY_PARTITION_KEYS
) -> DataFrame:
    """Percent change in assets and in liabilities, wherever the previous filing of the series has assets."""
    lagged = lag_metrics(gold, BALANCE, ["total_assets", "total_liabilities"], series)
    return require_prior_period(lagged, "total_assets").select(
        *FILING_COLUMNS,
        rounded_percent_change("total_assets", "assets_change_percent"),
        rounded_percent_change("total_liabilities", "liabilities_change_percent"),
    )


def operating_cash_flow_trend(gold: GoldTables) -> DataFrame:
    """Operating cash flow, and that flow as a percent of revenue."""
    share = round2(percent_of(col("operating_cash_flow"), col("revenue"))).alias(
        "ocf_to_revenue_percent"
    )
    return join_income_cash(gold).select(
        "income_statement_id", *FILING_COLUMNS, "operating_cash_flow", share
    )


def liquidity_indicator(gold: GoldTables) -> DataFrame:
    """By how many percent assets exceed liabilities. This is not the current ratio, and equity is not used."""
    assets = col("total_assets")
    liabilities = col("total_liabilities")
    cover = round2(percent_of(assets - liabilities, liabilities)).alias(
        "liquidity_ratio_percent"
    )
    return join_statement_documents(gold, BALANCE).select(*FILING_COLUMNS, cover)


def changes_in_single_series(gold: GoldTables) -> DataFrame:
    """Revenue, asset and liability changes with all filings as one series, whatever company name they carry."""
    revenue = revenue_growth(gold, series=()).toDF(*FILING_COLUMNS, "revenue")
    balance = assets_liabilities_change(gold, series=()).toDF(
        *FILING_COLUMNS, "total_assets", "total_liabilities"
    )
    revenue, balance = (
        part.unpivot(list(FILING_COLUMNS), None, "metric", "change_percent")
        for part in (revenue, balance)
    )
    return revenue.unionByName(balance).select(
        "metric", *FILING_COLUMNS, "change_percent"
    )


def build_statement_terms(statements: DataFrame, statement: StatementSpec) -> DataFrame:
    """For each row, its `document_id`, a count of 1 named after its table, and its averaged metrics as exact terms."""
    averaged = [metric for metric in statement.metrics if metric in AVERAGED_METRICS]
    terms = [
        part
        for metric in averaged
        for part in to_sum_term(metric, to_billions(finite(col(metric))))
    ]
    return statements.select(
        "document_id", lit(1).cast("long").alias(statement.table), *terms
    )


def sum_combination_terms(
    combined: DataFrame, keys: Sequence[str], sign: Column | int = 1
) -> DataFrame:
    """The terms `value` of each `figure` over all combinations, from documents' income terms beside their cash terms.

    Each income row is part of as many combinations as there are cash flow rows, and vice versa. Multiplying by these
    counts gives the sums without ever forming the combinations. The figure `filings` only counts them.
    """

    def weighted(
        figure: str, number: Column, multiple: Column, count: Column
    ) -> Column:
        weight = col(INCOME.table if figure in CASH.metrics else CASH.table) * sign
        term = {
            "value_bin": number,
            "value_sum": multiple * weight,
            "value_count": count * weight,
        }
        return struct(
            lit(figure).alias("figure"),
            *(part.alias(name) for name, part in term.items()),
        )

    figures = [
        weighted(name, *(col(f"{name}_{part}") for part in ("bin", "sum", "count")))
        for name in AVERAGED_METRICS
    ]
    filings = weighted("filings", lit(0), lit(0).cast("decimal(38)"), col(INCOME.table))
    return sum_terms(
        combined.select(*keys, inline(array(filings, *figures))), [*keys, "figure"]
    )


def compute_means_in_billions(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From `combination_sums`, the number of `filings` and the means. Each skips its own nulls."""
    filings = expr("sum(value_count) FILTER (WHERE figure = 'filings') AS filings")
    means = (
        exact_mean("value", col("figure") == name).alias(f"avg_{name}_billions")
        for name in AVERAGED_METRICS
    )
    return sums.groupBy(*keys).agg(filings, *means)


def _build_document_terms(gold: GoldTables) -> DataFrame:
    def side_by_side(part: GoldTables, _: JoinFunction) -> DataFrame:
        income, cash = (
            sum_terms(build_statement_terms(part.of(each), each), ["document_id"])
            for each in (INCOME, CASH)
        )
        return (
            select_document_headers(part.documents)
            .join(income, "document_id")
            .join(cash, "document_id")
        )

    return apply_per_document(gold, side_by_side)


def summary_statistics(gold: GoldTables) -> DataFrame:
    """One row: mean revenue, net income and operating cash flow in billions, over all rows of `join_income_cash`.

    The sums are exact, so the means do not depend on the order or the partitioning of the rows.
    """
    means = compute_means_in_billions(
        sum_combination_terms(_build_document_terms(gold), ()), ()
    ).drop("filings")
    return means.select(*[round2(col(name)).alias(name) for name in means.columns])


def summary_by_year_and_type(gold: GoldTables) -> DataFrame:
    """The same means, unrounded, per fiscal year and document type, per year, and overall."""
    groups = (
        f"('{level}' level, {year} fiscal_year, {kind} document_type)"
        for level, (year, kind) in ROLLUP_LEVELS.items()
    )
    group = expr(f"explode(array({', '.join(groups)}))")
    combined = _build_document_terms(gold)
    finest = sum_combination_terms(combined, ROLLUP_LEVELS["year_type"])
    sums = sum_terms(
        finest.withColumn("group", group).drop(*ROLLUP_LEVELS["year_type"]),
        ["group", "figure"],
    )
    by_group = combined.withColumn("group", group).groupBy("group")
    companies = by_group.agg(count_distinct("company_name").alias("companies"))
    means = (f"avg_{name}_billions" for name in AVERAGED_METRICS)
    return (
        compute_means_in_billions(sums, ["group"])
        .join(companies, "group")
        .select("group.*", "filings", "companies", *means)
    )


def companies_overview(documents: DataFrame) -> DataFrame:
    """Each company name with its number of filings and its first and last fiscal year."""
    return documents.groupBy("company_name").agg(
        F.count("*").alias("filings"),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
    )
