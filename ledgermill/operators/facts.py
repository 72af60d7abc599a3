"""Extract elements, facts, amounts and records from inline XBRL filings without calling a model."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    expr,
    isnull,
    lit,
    shiftleft,
    struct,
    substring,
    when,
)

from ledgermill.functions.contexts import (
    CONTEXT_FIELDS,
    PERIOD_FIELDS,
    find_contexts,
    whole_company_numbers,
)
from ledgermill.functions.evaluation import prevent_filter_pushdown
from ledgermill.functions.file_names import HTML_REPORT_NAME_PATTERN, filer_code
from ledgermill.functions.markup import ELEMENT_FIELDS, ElementSelection, find_elements
from ledgermill.functions.numbers import (
    RELATIVE_TOLERANCE,
    finite,
    nullify_non_finite,
    is_finite,
    parse_number,
    to_millions,
)
from ledgermill.functions.text import ascii_lower, attribute_or_default, strip_text
from ledgermill.operators.balancing import CHUNK_AMOUNTS, choose_balanced_triples
from ledgermill.operators.name_filter import NameFilter
from ledgermill.operators.pages import flat_map_pages
from ledgermill.operators.records import validate_headers
from ledgermill.operators.skew import lookup_join, skew_join
from ledgermill.schemas import (
    BALANCE,
    FACT_TAGS,
    FIELDS,
    HEADER_FIELDS,
    METRICS,
    NOT_APPLICABLE,
    NUMERIC_TAG,
    TEXT_TAG,
)
from ledgermill.scratch import materialize

CONTEXT_KEY = ["file_name", "context_ref"]

# Period lengths, in days, that count as a fiscal year. The range allows for 52- and 53-week years.
FISCAL_YEAR_DAYS_RANGE = (350, 380)


def _with_integer_scale(elements: DataFrame) -> DataFrame:
    return elements.withColumn("scale", col("scale").try_cast("int"))


def extract_elements(
    html_filings: DataFrame,
    wanted: ElementSelection = ElementSelection(),
    keep_untagged: bool = False,
) -> DataFrame:
    """Extract the `wanted` elements of each filing, using the `tagged_elements` schema. Each file is parsed once.

    With `keep_untagged`, a file with no matching elements yields one row of nulls. Spark cannot push filters down into
    the parser, so jobs that need only some elements should specify them in `wanted`; this does not affect positions.
    """
    parser = partial(find_elements, wanted=wanted)
    return _with_integer_scale(
        flat_map_pages(html_filings, parser, ELEMENT_FIELDS, keep_untagged)
    )


def extract_facts(
    html_filings: DataFrame, tags: Sequence[str] = FACT_TAGS
) -> DataFrame:
    """Extract facts with the given tags, in the format of `all_facts`. Text extraction is skipped for other elements."""
    return all_facts(
        extract_elements(
            html_filings.select("file_name", "html"),
            ElementSelection(names=dict.fromkeys(tags)),
        )
    )


def extract_contexts(html_filings: DataFrame) -> DataFrame:
    """Extract all contexts that each filing defines, including unused ones, using the `fact_contexts` schema."""
    return flat_map_pages(
        html_filings.select("file_name", "html"), find_contexts, CONTEXT_FIELDS
    )


def _build_concept_filter(fields: Sequence[str], concept_map: DataFrame) -> NameFilter:
    return NameFilter.of(concept_map.filter(col("field").isin(*fields)))


def _is_numeric() -> Column:
    return col("tag") == NUMERIC_TAG


def _text_value() -> Column:
    return strip_text(coalesce("text", lit("")))


def _amount_in_millions() -> Column:
    return to_millions(col("text"), col("scale"), col("sign"))


def keep_parsed_facts(facts: DataFrame) -> DataFrame:
    """Drop numeric facts whose text is not a plain number. Zeros and empty text facts are kept."""
    return facts.filter((col("tag") == TEXT_TAG) | col("value_num").isNotNull())


def all_facts(elements: DataFrame) -> DataFrame:
    """Return numeric and text facts in long format. `value_num` is the displayed number, before scale and sign."""

    def numeric_attribute(attribute: str) -> Column:
        return when(_is_numeric(), attribute_or_default(col(attribute))).otherwise(
            NOT_APPLICABLE
        )

    facts = elements.select(
        "file_name",
        "position",
        "tag",
        attribute_or_default(col("name")).alias("name"),
        prevent_filter_pushdown(when(_is_numeric(), parse_number(col("text")))).alias(
            "value_num"
        ),
        when(col("tag") == TEXT_TAG, _text_value()).alias("value_text"),
        numeric_attribute("unit_ref").alias("unit"),
        numeric_attribute("decimals").alias("decimals"),
        "context_ref",
        "scale",
        "sign",
    )
    return keep_parsed_facts(facts)


def normalize_to_millions(elements: DataFrame) -> DataFrame:
    """Return each plain number as displayed and in millions. All units are treated alike, with no currency conversion."""
    attributes = {"name": "name", "unit": "unit_ref", "decimals": "decimals"}
    parsed = elements.filter(_is_numeric()).select(
        "file_name",
        "position",
        *[
            attribute_or_default(col(source)).alias(name)
            for name, source in attributes.items()
        ],
        prevent_filter_pushdown(parse_number(col("text"))).alias("value_num"),
        _amount_in_millions().alias("value_millions"),
    )
    valid = parsed.filter(col("value_num").isNotNull())
    return valid.select(
        "file_name",
        "position",
        *attributes,
        *nullify_non_finite("value_num", "value_millions"),
    ).distinct()


def parse_amounts(elements: DataFrame) -> DataFrame:
    """Keep numeric elements that hold a plain, finite number, and add its signed `value` in millions."""
    return (
        elements.filter(_is_numeric())
        .withColumn("value", prevent_filter_pushdown(_amount_in_millions()))
        .filter(is_finite(col("value")))
    )


def with_periods(elements: DataFrame, contexts: DataFrame) -> DataFrame:
    """Join elements to their context's period and segment, keeping only those whose context has an end date."""
    return skew_join(
        elements, contexts.filter(col("period_end").isNotNull()).distinct(), CONTEXT_KEY
    )


def with_field_candidates(
    elements: DataFrame, concept_map: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the record `field` that each element maps to, its `header` text or `amount`, and its `precedence`.

    The lowest precedence wins. It orders by concept map priority, then by position in the file.
    """
    field = col("field")
    candidates = lookup_join(elements, concept_map, ["name"], how).withColumns(
        {
            "header": when(
                field.isin(*HEADER_FIELDS) & (col("tag") == TEXT_TAG), _text_value()
            ),
            "amount": when(field.isin(*METRICS) & _is_numeric(), _amount_in_millions()),
            "precedence": shiftleft(col("priority").cast("bigint"), 32).bitwiseOR(
                col("position") + 2**31
            ),
        }
    )
    return candidates.withColumn("amount", finite(col("amount")))


def best_candidate_aggregates(fields: Sequence[str]) -> list[Column]:
    """Build aggregates over `with_field_candidates` that pick each field's best non-null value, or null if none exists."""

    def best_candidate(field: str) -> Column:
        value_column = "header" if field in HEADER_FIELDS else "amount"
        return expr(
            f"min_by({value_column}, precedence) FILTER (WHERE field = '{field}' AND {value_column} IS NOT NULL) {field}"
        )

    return [best_candidate(field) for field in fields]


def select_balancing_facts(
    elements: DataFrame,
    concept_map: DataFrame,
    tolerance: float = RELATIVE_TOLERANCE,
    chunk_amounts: int = CHUNK_AMOUNTS,
) -> DataFrame:
    """Return each file's `status` and three amounts from `choose_balanced_triples`, along with their positions."""
    balance_concepts = concept_map.filter(col("field").isin(*BALANCE.metrics))
    candidates = with_field_candidates(
        elements.filter(_is_numeric()), balance_concepts, "inner"
    ).dropna(subset="amount")
    triples = choose_balanced_triples(candidates, tolerance, chunk_amounts)
    facts_by_metric = {
        metric: col("triple")[index] for index, metric in enumerate(BALANCE.metrics)
    }
    positions = {
        metric: fact["precedence"].bitwiseAND(2**32 - 1) - 2**31
        for metric, fact in facts_by_metric.items()
    }
    return (
        elements.select("file_name")
        .distinct()
        .join(triples, "file_name", "left")
        .select(
            "file_name",
            coalesce("status", lit("incomplete")).alias("status"),
            *(fact["amount"].alias(metric) for metric, fact in facts_by_metric.items()),
            *(
                position.cast("int").alias(f"{metric.removeprefix('total_')}_position")
                for metric, position in positions.items()
            ),
        )
    )


def records_from_facts(
    elements: DataFrame, concept_map: DataFrame, balanced: bool = False
) -> DataFrame:
    """Build a twelve-field record for each file from its best mapped facts, regardless of context and unit.

    If `balanced`, the balance sheet comes from `select_balancing_facts`, and `elements` is read more than once.
    """
    records = (
        with_field_candidates(elements, concept_map)
        .groupBy("file_name")
        .agg(*best_candidate_aggregates(FIELDS))
    )
    if balanced:
        records = records.drop(*BALANCE.metrics).join(
            select_balancing_facts(elements, concept_map), "file_name"
        )
    return records.select("file_name", *FIELDS)


def records_from_html(
    html_filings: DataFrame, concept_map: DataFrame, balanced: bool = False
) -> DataFrame:
    """Apply `records_from_facts` to every filing, adding a rejection `reason` if a header field is not tagged.

    The parser extracts only candidate elements: mapped numeric facts, and the first text fact of each mapped concept.
    """
    name_filters = {
        TEXT_TAG: _build_concept_filter(HEADER_FIELDS, concept_map),
        NUMERIC_TAG: _build_concept_filter(METRICS, concept_map),
    }
    wanted = ElementSelection(names=name_filters, first_texts=True)
    elements = extract_elements(
        html_filings.select("file_name", "html"), wanted, keep_untagged=True
    )
    return validate_headers(
        records_from_facts(
            materialize(elements) if balanced else elements, concept_map, balanced
        )
    )


def current_period_metrics(
    elements: DataFrame, contexts: DataFrame, concept_map: DataFrame
) -> DataFrame:
    """Return each file's nine metrics, using only company-level USD facts for its latest fiscal year."""
    company_contexts = contexts.filter(isnull("segment"))
    is_annual = datediff("period_end", "period_start").between(*FISCAL_YEAR_DAYS_RANGE)
    year_ends = (
        company_contexts.filter(is_annual)
        .groupBy("file_name")
        .agg(F.max("period_end").alias("year_end"))
    )
    current_contexts = (
        skew_join(
            company_contexts.filter(is_annual | isnull("period_start")),
            year_ends,
            ["file_name"],
        )
        .filter(col("period_end") == col("year_end"))
        .select(CONTEXT_KEY)
        .distinct()
    )
    usd_facts = elements.filter(_is_numeric() & (ascii_lower(col("unit_ref")) == "usd"))
    candidates = with_field_candidates(usd_facts, concept_map, "inner")
    metrics = (
        skew_join(candidates, current_contexts, CONTEXT_KEY)
        .groupBy("file_name")
        .agg(*best_candidate_aggregates(METRICS))
    )
    files = elements.select("file_name").distinct()
    return files.join(year_ends, "file_name", "left").join(metrics, "file_name", "left")


def annual_history(html_filings: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return the nine metrics per `filer` and `year_end`, from all reports named FILER-YYYYMMDD.htm.

    Only mapped, company-level USD amounts are used. A year is included if any amount spans it, even as a comparative,
    and balances dated at its year end are assigned to it. The latest report takes precedence, so restated figures
    replace older ones; within a report, ties are broken by concept map priority and then by position. Requires one
    parse and one shuffle.
    """
    reports = html_filings.filter(
        col("file_name").rlike(HTML_REPORT_NAME_PATTERN)
    ).select("file_name", "html")
    parser = partial(
        whole_company_numbers, names=_build_concept_filter(METRICS, concept_map)
    )
    numeric_facts = _with_integer_scale(
        flat_map_pages(reports, parser, [*ELEMENT_FIELDS, *PERIOD_FIELDS])
    )
    is_annual = datediff("period_end", "period_start").between(*FISCAL_YEAR_DAYS_RANGE)
    eligible_facts = numeric_facts.filter(
        (is_annual | isnull("period_start")) & (ascii_lower(col("unit_ref")) == "usd")
    )
    candidates = with_field_candidates(eligible_facts, concept_map, "inner").dropna(
        subset="amount"
    )
    report_date = substring("file_name", -len("YYYYMMDD.htm"), len("YYYYMMDD")).cast(
        "int"
    )
    by_filer_year = candidates.withColumn(
        "precedence", struct(-report_date, "precedence")
    ).groupBy(
        filer_code(col("file_name")).alias("filer"), col("period_end").alias("year_end")
    )
    return (
        by_filer_year.agg(
            bool_or(is_annual).alias("is_year"), *best_candidate_aggregates(METRICS)
        )
        .filter("is_year")
        .drop("is_year")
    )
