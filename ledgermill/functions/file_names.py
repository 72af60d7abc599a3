"""Extract filing metadata from file paths."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, when, year

# Naming convention for PDF filings: company-YYYYMMDD.pdf.
PDF_NAME_PATTERN = r"(?s)^(.+)-([0-9]{4})([0-9]{2})([0-9]{2})\.pdf\z"
# Naming convention for inline-XBRL reports: FILER-YYYYMMDD.htm. Names from the same filer sort by date.
HTML_REPORT_NAME_PATTERN = r"(?s)^.+-[0-9]{8}\.htm\z"


def base_name(path: Column) -> Column:
    """Return the part of the path after the last '/'."""
    return substring_index(path, "/", -1)


def filer_code(file_name: Column) -> Column:
    """Return the part of the file name before the last '-', or the whole name if it has none."""
    return regexp_replace(file_name, r"-[^-]*+\z", "")


def file_stem(file_name: Column) -> Column:
    """Return the file name without its extension, or null if it has no '.'. All formats of a report share a stem."""
    return when(file_name.contains("."), regexp_replace(file_name, r"\.[^.]*+\z", ""))


def named_period_end(file_name: Column) -> Column:
    """Parse the period end date from a PDF file name. Return null for nonconforming names and invalid dates."""
    period_end = when(
        file_name.rlike(PDF_NAME_PATTERN),
        regexp_replace(file_name, PDF_NAME_PATTERN, "$2-$3-$4"),
    ).try_cast("date")
    return when(year(period_end) >= datetime.MINYEAR, period_end)
