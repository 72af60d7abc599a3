import math
from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql.functions import col

from ledgermill.functions import file_names, numbers, text, times
from ledgermill.functions.names import deletion_hashes, name_key


def check(spark, column_fn, arg_types: str, cases: dict) -> None:
    """Assert that a column function returns the expected results. `cases` maps its arguments to each result."""
    rows = [args if isinstance(args, tuple) else (args,) for args in cases]
    df = spark.createDataFrame(
        rows,
        ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(arg_types.split())),
    )
    results = (
        df.select(column_fn(*map(col, df.columns))).toArrow().column(0).to_pylist()
    )
    assert dict(zip(cases, results)) == cases


def test_strip_text_removes_only_unicode_whitespace(spark):
    cases = {
        "\t\xa0 a b\u2009\u202f\n": "a b",
        "\u200ba": "\u200ba",
        "\u3000": "",
        None: None,
    }
    check(spark, text.strip_text, "string", cases)


def test_attribute_or_default_replaces_only_nulls(spark):
    check(
        spark,
        text.attribute_or_default,
        "string",
        {None: "Unknown", "": "", "usd": "usd"},
    )


def test_ascii_lower_preserves_non_ascii_letters(spark):
    check(
        spark,
        text.ascii_lower,
        "string",
        {"USD É\N{KELVIN SIGN}": "usd É\N{KELVIN SIGN}"},
    )


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {
        "274,515": 274515.0,
        "-4,289": -4289.0,
        "0": 0.0,
        " 12.50 ": 12.5,
        "\xa07\n": 7.0,
        "1,5": 15.0,
    }
    invalid = [
        "(123)",
        "$5",
        "—",
        "",
        ".5",
        "5.",
        "+5",
        "1e3",
        "1 000",
        "NaN",
        "٣",
        "5\n,",
        ", 5",
        None,
    ]
    check(spark, numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_to_millions_applies_scale_and_sign_exactly(spark):
    cases = {
        ("110,502", 3, None): 110.502,
        ("5,000", 3, "-"): -5.0,
        ("-2", 6, "-"): 2.0,
        ("7", None, ""): 7e-6,
        ("0", 2**31 - 1, None): 0.0,
        ("1", -(2**31), None): 0.0,
        ("1", 400, None): math.inf,
        ("(1)", 6, None): None,
    }
    check(spark, numbers.to_millions, "string int string", cases)


def test_percent_change_with_zero_and_negative_bases(spark):
    cases = {
        (150.0, 100.0): 50.0,
        (5.0, 0.0): None,
        (5.0, -0.0): None,
        (-50.0, -100.0): -50.0,
        (None, 1.0): None,
    }
    check(spark, numbers.percent_change, "double double", cases)


def test_round2_rounds_half_away_from_zero(spark):
    check(
        spark,
        numbers.round2,
        "double",
        {1.005: 1.01, -1.005: -1.01, 0.125: 0.13, 1e300: 1e300},
    )


def test_non_finite_values_become_null(spark):
    check(
        spark,
        numbers.finite,
        "double",
        {math.nan: None, math.inf: None, -math.inf: None, -1e308: -1e308},
    )


def test_is_close_uses_relative_tolerance(spark):
    cases = {
        (0.0, 0.0): True,
        (1e12, 1e12 + 100): True,
        (1e-12, 2e-12): False,
        (math.inf, 1.0): False,
    }
    check(spark, numbers.is_close, "double double", cases)


def test_extracts_path_components(spark):
    check(
        spark,
        file_names.base_name,
        "string",
        {"./a/b.pdf": "b.pdf", "b.pdf": "b.pdf", "a/": ""},
    )
    check(
        spark,
        file_names.filer_code,
        "string",
        {"a-b-2020.htm": "a-b", "plain": "plain", "-x\n": ""},
    )
    check(
        spark,
        file_names.file_stem,
        "string",
        {"a.b.pdf": "a.b", ".pdf": "", "plain": None},
    )


def test_named_period_end_requires_valid_name_and_date(spark):
    valid = {"a-b-20200229.pdf": date(2020, 2, 29), "a-00010101.pdf": date(1, 1, 1)}
    invalid = [
        "a-20210229.pdf",
        "a-00000101.pdf",
        "-20200101.pdf",
        "a-20200101.PDF",
        "a-20200101.pdf\n",
        "2020-01-01",
    ]
    check(spark, file_names.named_period_end, "string", valid | dict.fromkeys(invalid))


def test_time_functions_use_utc(spark):
    end_of_day = datetime(2025, 3, 1, 23, 59, 59, 999999, UTC)
    check(
        spark,
        times.utc_day,
        "timestamp",
        {end_of_day: date(2025, 3, 1), end_of_day.replace(1969): date(1969, 3, 1)},
    )
    assert (
        times.format_run_stamp(
            datetime(2025, 3, 20, 8, tzinfo=timezone(timedelta(hours=2)))
        )
        == "20250320_060000"
    )
    assert times.format_run_stamp(datetime(2025, 3, 20, 6)) == "20250320_060000"


def test_name_key_normalizes_text_but_preserves_accents(spark):
    check(
        spark,
        name_key,
        "string",
        {"Ｃafé, Inc. ²": "caféinc2", "CAFE inc": "cafeinc", " .-": ""},
    )


def test_deletion_hashes_match_hashes_of_single_character_deletions(spark):
    names = ["a😀b\0", "😀b\0", "ab\0", "a😀\0", "a😀b", ""]
    hashes_df = spark.createDataFrame(
        [(name,) for name in names], "name string"
    ).select(deletion_hashes(col("name")))
    original_hashes, *variant_hashes, empty_hashes = [
        row[0] for row in hashes_df.collect()
    ]
    assert original_hashes[:-1] == [hashes[-1] for hashes in variant_hashes]
    assert len(set(original_hashes + empty_hashes)) == 6
