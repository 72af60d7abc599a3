"""Data quality checks for the gold tables. Parquet enforces no constraints, and extracted values can be wrong."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
    when,
    zeroifnull,
)

from ledgermill.operators.analyses import (
    FILING_COLUMNS,
    select_document_headers,
    join_statement_documents,
)
from ledgermill.operators.company_years import (
    COMPANY_YEAR_KEY,
    ROW_COUNT_COLUMNS,
    company_years,
    is_whole,
    get_latest_documents,
    company_year_window,
    with_latest_statements,
)
from ledgermill.operators.exact_sums import sum_terms, to_sum_term, exact_mean
from ledgermill.operators.skew import skew_join
from ledgermill.schemas import (
    BALANCE,
    DEFAULT_RECORD,
    HEADER_FIELDS,
    INCOME,
    STATEMENTS,
    UNKNOWN,
    GoldTables,
    StatementSpec,
)


def orphan_statements(gold: GoldTables) -> DataFrame:
    """Return the statement rows that reference a nonexistent document."""
    key_dfs = [
        gold.of(statement).select(
            lit(statement.table).alias("table_name"),
            col("id").alias("statement_id"),
            "document_id",
        )
        for statement in STATEMENTS
    ]
    orphans_df = skew_join(
        reduce(DataFrame.union, key_dfs),
        select_document_headers(gold.documents),
        ["document_id"],
        "left_anti",
    )
    return orphans_df.select("table_name", "statement_id", "document_id")


def incomplete_documents(gold: GoldTables) -> DataFrame:
    """Return the documents with a missing or duplicate statement."""
    row_counts_df = with_latest_statements(
        select_document_headers(gold.documents), gold, *STATEMENTS
    )
    return row_counts_df.filter(~is_whole()).select(
        "document_id", *COMPANY_YEAR_KEY, *ROW_COUNT_COLUMNS.values()
    )


def balance_identity_check(
    gold: GoldTables, rel_tolerance: float = 0.005, abs_tolerance: float = 0.001
) -> DataFrame:
    """Return the balance sheets where liabilities plus equity differ from assets by more than both tolerances."""
    difference = col("total_assets") - col("total_liabilities") - col("total_equity")
    threshold = greatest(lit(abs_tolerance), rel_tolerance * F.abs("total_assets"))
    unbalanced_df = join_statement_documents(gold, BALANCE).filter(
        F.abs(difference) > threshold
    )
    return unbalanced_df.select(
        *FILING_COLUMNS, "total_assets", difference.alias("difference")
    )


def duplicate_company_years(gold: GoldTables) -> DataFrame:
    """Return the company-years with multiple documents, and flag those with conflicting revenues."""
    duplicates_df = (
        gold.documents.groupBy(COMPANY_YEAR_KEY)
        .agg(count("*").alias("filings"), F.max("id").alias("latest_document_id"))
        .filter(col("filings") > 1)
    )
    revenue_stats_df = (
        join_statement_documents(gold, INCOME)
        .groupBy(COMPANY_YEAR_KEY)
        .agg(
            count_distinct("revenue").alias("distinct_revenues"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
    )
    distinct_count = zeroifnull("distinct_revenues")
    joined_df = duplicates_df.join(revenue_stats_df, COMPANY_YEAR_KEY, "left")
    return joined_df.withColumns(
        {"distinct_revenues": distinct_count, "conflicting": distinct_count > 1}
    )


def missing_fiscal_years(documents: DataFrame) -> DataFrame:
    """Return each gap in a company's sequence of fiscal years."""
    year = col("year")
    previous_year = lag("year").over(company_year_window())
    gaps_df = get_latest_documents(documents).select(
        "company_name",
        (previous_year + 1).alias("first_missing"),
        (year - 1).alias("last_missing"),
        (year - previous_year - 1).alias("missing_years"),
    )
    return gaps_df.filter(col("missing_years") > 0)


def _unpivot_metrics(gold: GoldTables, statement: StatementSpec) -> DataFrame:
    """Unpivot to `metric` and `value` rows. A placeholder row with `weight` 0 preserves the metrics of an empty table."""
    is_default_expr = " AND ".join(
        f"{name} <=> {DEFAULT_RECORD[name]!r}"
        for name in (*HEADER_FIELDS, *statement.metrics)
    )
    statements_df = join_statement_documents(gold, statement).selectExpr(
        "1L AS weight", f"{is_default_expr} is_default", *statement.metrics
    )
    placeholder_df = statements_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS weight", "false AS is_default"
    )
    return statements_df.unionByName(placeholder_df, allowMissingColumns=True).unpivot(
        placeholder_df.columns, None, "metric", "value"
    )


def default_record_impact(gold: GoldTables) -> DataFrame:
    """Return each metric's null and zero counts, and its exact mean with and without failed extractions' zero rows."""
    values_df = reduce(
        DataFrame.union, [_unpivot_metrics(gold, statement) for statement in STATEMENTS]
    )
    non_default_zeros = expr("bigint(value <=> 0 AND NOT is_default) AS zeros")
    terms_df = values_df.select(
        "metric",
        "is_default",
        "weight",
        non_default_zeros,
        *to_sum_term("value", col("value")),
    )
    by_metric = sum_terms(terms_df, ["metric", "is_default"]).groupBy("metric")
    return by_metric.agg(
        expr("sum(weight) AS statements"),
        expr("sum(if(is_default, weight, 0)) AS default_rows"),
        expr("sum(weight - value_count) AS null_values"),
        expr("sum(zeros) AS other_zeros"),
        exact_mean("value").alias("mean_all"),
        exact_mean("value", ~col("is_default")).alias("mean_without_defaults"),
    )


def unit_error_suspects(gold: GoldTables, factor: float = 300) -> DataFrame:
    """Return revenues and assets at least `factor` times above or below the company's median over three or more years."""
    value = col("value")
    median = col("company_median")
    sorted_values = sort_array(
        collect_list(value).over(Window.partitionBy("company_name", "metric"))
    )
    direction = when(value >= factor * median, "too_large").when(
        value * factor <= median, "too_small"
    )
    return (
        company_years(gold, INCOME, BALANCE)
        .unpivot(COMPANY_YEAR_KEY, ["revenue", "total_assets"], "metric", "value")
        .filter(value > 0)
        .withColumn("history", sorted_values)
        .filter(size("history") >= 3)
        .withColumn(
            "company_median", get("history", ((size("history") - 1) / 2).cast("int"))
        )
        .select(
            *COMPANY_YEAR_KEY, "metric", value, median, direction.alias("direction")
        )
        .filter(col("direction").isNotNull())
    )


def review_sample(
    documents: DataFrame, per_year: int = 20, seed: str = "review"
) -> DataFrame:
    """Return a sample of documents stratified by fiscal year, with weights. Hashing the ids makes it deterministic.

    Spark keeps only the first `per_year` rows of each year in every task before the shuffle.
    """
    eligible_df = select_document_headers(documents).filter(
        col("company_name") != UNKNOWN
    )
    id_hash = sha2(concat(lit(f"{seed}:"), col("document_id").cast("string")), 256)
    ranked_df = eligible_df.withColumn(
        "draw", row_number().over(Window.partitionBy("fiscal_year").orderBy(id_hash))
    )
    weight = count("*") / least(count("*"), lit(per_year))
    weights_df = eligible_df.groupBy("fiscal_year").agg(weight.alias("weight"))
    sample_df = ranked_df.filter(col("draw") <= per_year).join(
        weights_df, "fiscal_year"
    )
    return sample_df.select("document_id", *COMPANY_YEAR_KEY, "draw", "weight")
