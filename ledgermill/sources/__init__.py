"""Input readers for tables with explicit schemas and for directories of filings."""
