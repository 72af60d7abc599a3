"""Spark MLlib models trained on the stored filings: forecasting, imputation, peer clustering and suggestions."""
