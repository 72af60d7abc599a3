"""Parse inline-XBRL contexts, which define the reporting period and company segment of each fact."""

import re
from collections.abc import Container, Iterator
from datetime import date

import pyarrow as pa

from ledgermill.functions.markup import (
    ElementSelection,
    Span,
    parse_attributes,
    find_spans,
    read_elements,
)
from ledgermill.functions.text import WHITE_SPACE
from ledgermill.schemas import NUMERIC_TAG

# Lowercase XBRL tags for a context, its period boundaries and its segment members.
CONTEXT_TAG = "xbrli:context"
PERIOD_TAGS = {
    "xbrli:startdate": "period_start",
    "xbrli:enddate": "period_end",
    "xbrli:instant": "period_end",
}
MEMBER_TAGS = ("xbrldi:explicitmember", "xbrldi:typedmember")

_TAGS = frozenset({CONTEXT_TAG, *PERIOD_TAGS, *MEMBER_TAGS})
_LEADING_DATE = re.compile(f"[{WHITE_SPACE}]*+([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})")

PERIOD_FIELDS = [("period_start", pa.date32()), ("period_end", pa.date32())]
CONTEXT_FIELDS = [
    ("context_ref", pa.string()),
    *PERIOD_FIELDS,
    ("segment", pa.string()),
]


def _parse_leading_date(text: str, span: Span) -> date | None:
    try:
        return (
            match := _LEADING_DATE.match(text, span.start, span.end)
        ) and date.fromisoformat(match[1])
    except ValueError:
        return None


def _parse_contexts(
    text: str, spans: list[Span]
) -> tuple[dict[str, dict], dict[str, list[Span]]]:
    """Return the periods and segment members, keyed by context id. For duplicate ids, keep the first context.

    An element belongs to its nearest enclosing context. `period_start` and `period_end` are each parsed from the
    leading date of the first matching element, or are null if there is no valid date.
    """
    periods = {}
    members = {}
    context_id_by_span = {None: None}
    for span in spans:
        context_id = context_id_by_span[span.enclosing]
        if span.tag == CONTEXT_TAG:
            declared_id = parse_attributes(span).get("id")
            if context_id := None if declared_id in periods else declared_id:
                periods[context_id], members[context_id] = {}, []
        elif context_id and span.tag in MEMBER_TAGS:
            members[context_id].append(span)
        elif (
            context_id
            and (period_field := PERIOD_TAGS.get(span.tag))
            and period_field not in periods[context_id]
        ):
            periods[context_id][period_field] = _parse_leading_date(text, span)
        context_id_by_span[span] = context_id
    return periods, members


def find_contexts(page: str) -> Iterator[dict]:
    """Yield each `context_ref` defined in a page, with its period and `segment`.

    The segment is a sorted list of `dimension=text` members joined by semicolons, or null if there are no members.
    """
    text, spans = find_spans(page, _TAGS)
    periods, members = _parse_contexts(text, spans)
    for context_id, period in periods.items():
        segment_parts = sorted(
            f"{parse_attributes(member).get('dimension', '')}={text[member.start : member.end].strip(WHITE_SPACE)}"
            for member in members[context_id]
        )
        yield {
            "context_ref": context_id,
            "segment": ";".join(segment_parts) or None,
            **period,
        }


def whole_company_numbers(page: str, names: Container[str | None]) -> Iterator[dict]:
    """Yield the numeric facts in `names` whose context has no segment, with their periods. Parses the page once."""
    text, spans = find_spans(page, _TAGS | {f"ix:{NUMERIC_TAG}"})
    periods, members = _parse_contexts(text, spans)
    numeric_spans = (span for span in spans if span.tag not in _TAGS)
    for fact in read_elements(
        text, numeric_spans, ElementSelection(names={NUMERIC_TAG: names})
    ):
        if (context_id := fact.get("context_ref")) in periods and not members[
            context_id
        ]:
            yield fact | periods[context_id]
