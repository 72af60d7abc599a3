"""Forecasting and imputation models for company-years.

All features are ratios, so one model covers companies of all sizes, and they use only the current and prior years
to avoid leakage. Training and inference data are split by year, as they would be in production.
"""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from ledgermill.functions.numbers import clip
from ledgermill.learning.linear import fit_logistic_regression, fit_linear_regression
from ledgermill.operators.company_years import (
    COMPANY_YEAR_KEY,
    company_years,
    company_year_window,
    next_year_value,
    previous_year_value,
)
from ledgermill.schemas import BALANCE, CASH, INCOME, GoldTables
from ledgermill.scratch import materialize

# Outlier thresholds: a larger yearly change or ratio to revenue is more likely a unit error than a real value.
MAX_LOG_GROWTH = math.log(3)
MAX_RATIO = 2.0


def _nullify_outliers(value: Column, limit: float) -> Column:
    return when(F.abs(value) <= limit, value)


def _log_growth(later: Column, earlier: Column) -> Column:
    return _nullify_outliers(log(later) - log(earlier), MAX_LOG_GROWTH)


def _ratio_to_revenue(amount: Column | str) -> Column:
    return try_divide(amount, "revenue")


def forecast_revenue(gold: GoldTables, last_training_year: int = 2021) -> DataFrame:
    """Forecast next year's revenue for each company-year from `last_training_year` on, alongside the actual if known.

    Growth is autocorrelated, so it is regressed on the company's latest growth and its average growth to date.
    """
    revenue = col("revenue")
    assets = col("total_assets")
    growth = col("growth")
    # Add one zero-growth year to shrink the average toward zero for companies with a short history.
    avg_growth = zeroifnull(F.sum(growth).over(company_year_window())) / (
        count(growth).over(company_year_window()) + 1
    )
    features = {
        "usual_growth": avg_growth,
        "latest_growth": coalesce(
            growth, _log_growth(assets, previous_year_value(assets)), avg_growth
        ),
    }
    examples = materialize(
        company_years(gold, INCOME, BALANCE)
        .withColumn("growth", _log_growth(revenue, previous_year_value(revenue)))
        .withColumns(
            {**features, "next_revenue": next_year_value(when(revenue > 0, revenue))}
        )
        .filter(revenue > 0)
        .select(*COMPANY_YEAR_KEY, "year", revenue, "next_revenue", *features)
    )
    training = examples.filter(col("year") < last_training_year)
    expected_growth = fit_linear_regression(
        training, list(features), _log_growth(col("next_revenue"), revenue)
    )
    forecast = clip(
        revenue * exp(expected_growth), sys.float_info.min, sys.float_info.max
    )
    recent = examples.filter(col("year") >= last_training_year)
    return recent.select(
        *COMPANY_YEAR_KEY, revenue, "next_revenue", forecast.alias("predicted_revenue")
    )


def predict_next_year_loss(
    gold: GoldTables, last_training_year: int = 2020
) -> DataFrame:
    """Predict the probability of a net loss next year for each company-year after `last_training_year`."""

    def scale_margin(margin: Column) -> Column:
        """Apply tanh scaling to emphasize margins near zero, since a margin beyond 15% is unlikely to change sign."""
        return tanh(margin / 0.15)

    net_income = col("net_income")
    margin = clip(when(col("revenue") > 0, _ratio_to_revenue(net_income)), -1, 1)
    features = {
        "net_margin": scale_margin(margin),
        "operating_margin": scale_margin(
            coalesce(_ratio_to_revenue("operating_income"), margin)
        ),
        "usual_margin": scale_margin(avg(margin).over(company_year_window())),
        "share_of_losses": avg((net_income < 0).cast("double")).over(
            company_year_window()
        ),
    }
    examples = materialize(
        company_years(gold, INCOME)
        .withColumns({**features, "next_loss": next_year_value(net_income) < 0})
        .filter(margin.isNotNull())
        .select(*COMPANY_YEAR_KEY, "year", "next_loss", *features)
    )
    is_training = col("year") <= last_training_year
    probability = fit_logistic_regression(
        examples.filter(is_training), list(features), col("next_loss")
    )
    return examples.filter(~is_training).select(
        *COMPANY_YEAR_KEY, "next_loss", probability.alias("loss_probability")
    )


def impute_operating_income(
    gold: GoldTables, last_training_year: int = 2020
) -> DataFrame:
    """An estimate of operating income from revenue, net income and operating cash flow, beside the reported one."""
    margin = _ratio_to_revenue("net_income")
    # Profits are taxed and losses are not, so fit a separate slope for each.
    features = {
        "profit_margin": greatest(margin, lit(0.0)),
        "loss_margin": least(margin, lit(0.0)),
        "cash_margin": zeroifnull(
            _nullify_outliers(
                _ratio_to_revenue("operating_cash_flow") - margin, MAX_RATIO
            )
        ),
    }
    examples = materialize(
        company_years(gold, INCOME, CASH)
        .filter((col("revenue") > 0) & col("net_income").isNotNull())
        .withColumns(
            {
                **features,
                "is_test": col("year") > last_training_year,
                "reported": col("operating_income"),
            }
        )
        .select(
            *COMPANY_YEAR_KEY, "is_test", "revenue", "net_income", "reported", *features
        )
    )
    training = examples.filter(~col("is_test") & (F.abs(margin) <= MAX_RATIO))
    operating_margin = fit_linear_regression(
        training,
        list(features),
        _nullify_outliers(_ratio_to_revenue("reported"), MAX_RATIO),
    )
    estimate = clip(
        operating_margin * col("revenue"), -sys.float_info.max, sys.float_info.max
    )
    return examples.select(
        *COMPANY_YEAR_KEY, "is_test", "revenue", "reported", estimate.alias("estimate")
    )
