"""Extract inline-XBRL elements from HTML.

Filings are rarely well-formed XML, so `xpath` fails on them, and matching nested tags requires a stack. This is the
only step that needs Python; Spark handles cleaning and casting. Pages are tokenized with a single non-backtracking
regex, because `html.parser` takes quadratic time on some malformed files and could stall a job.
"""

import html
import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa

from ledgermill.functions.text import WHITE_SPACE
from ledgermill.schemas import FACT_TAGS, NUMERIC_TAG

# Lowercase names of the attributes to extract, mapped to their output columns.
ATTRIBUTE_COLUMNS = {
    "name": "name",
    "unitref": "unit_ref",
    "decimals": "decimals",
    "contextref": "context_ref",
    "scale": "scale",
    "sign": "sign",
    "id": "element_id",
    "continuedat": "continued_at",
}

# HTML elements that have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = (
    r"""(?: [^>=/]++ | /(?!>) | =\s*+ (?: "[^"]*+"? | '[^']*+'? | [^\s>]*+ ) )*+"""
)
_MARKUP = re.compile(
    rf"""<(?:
        (script|style) (?=[\s/>]) {_ATTRIBUTES} > .*? (?: </\s*+\1\s*+> | \Z )  # code, with all that it holds
      | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) (/?>)?                               # a tag: name, attributes, ending
      | !-- .*? (?: --> | \Z )                                                  # a comment
      | !\[CDATA\[ (.*?) (?: \]\]> | \Z )                                       # literal text
      | [!?/] [^>]*+ >?                                                         # a declaration, or debris
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++) (?: \s*+=\s*+ (?: "([^"]*+)" | '([^']*+)' | (\S*+) ) )?""",
    re.VERBOSE,
)

# Python rejects integer strings with thousands of digits. Eight digits are enough to detect an out-of-range entity.
_OVERLONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_PADDED_NUMBER = re.compile(f"[{WHITE_SPACE}]*+([-0-9.,]*+)[{WHITE_SPACE}]*+")

_TEXT_FIELDS = ("tag", "text", *ATTRIBUTE_COLUMNS.values())
ELEMENT_FIELDS = [
    ("position", pa.int32()),
    *((name, pa.string()) for name in _TEXT_FIELDS),
]


@dataclass(frozen=True)
class ElementSelection:
    """The `ix:` elements to extract. Positions count every element matching `tags`, whether it is extracted or not.

    - `names` maps each selected tag to its selected concepts, or to None for any concept. The default selects all.
    - If `first_texts` is set, only the first text element of each concept is extracted.
    - Unless `raw` is set, a numeric element's text is null if it cannot be a plain number.
    """

    tags: Sequence[str] = FACT_TAGS
    names: Mapping[str, Container[str | None] | None] | None = None
    first_texts: bool = False
    raw: bool = False


@dataclass(eq=False)
class Span:
    """A matched element with its start tag, nearest matched ancestor and text offsets."""

    tag: str
    attributes: str
    enclosing: "Span | None"
    start: int
    end: int = 0


def _unescape_html(text: str) -> str:
    return html.unescape(_OVERLONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def parse_attributes(span: Span) -> dict[str, str]:
    """Parse the attributes of an element's start tag into a dict keyed by lowercase name."""
    return {
        name.lower(): _unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            span.attributes
        )
    }


def _tokenize_markup(page: str) -> Iterator[tuple]:
    """Yield one tuple per markup token, containing its regex groups and the text that follows it."""
    return batched(_MARKUP.split(page)[1:], _MARKUP.groups + 1)


def find_spans(page: str, wanted: Container[str]) -> tuple[str, list[Span]]:
    """Return the text inside elements whose lowercase tag is in `wanted`, and their spans in document order.

    An unclosed element ends where its parent ends.
    """
    spans, text_chunks, offset, stack, open_tags = (
        [],
        [],
        0,
        [("", None, None)],
        Counter(),
    )

    def close_innermost() -> str:
        tag, span, _ = stack.pop()
        open_tags[tag] -= 1
        if span:
            span.end = offset
        return tag

    for _, name, attributes, terminator, cdata, text_after in _tokenize_markup(page):
        # A tag with no terminator was truncated at the end of the file.
        tag = name.lower() if terminator else ""
        if tag.startswith("/"):
            while open_tags[tag[1:]] and close_innermost() != tag[1:]:
                pass
        elif tag and tag not in VOID_ELEMENTS:
            enclosing = stack[-1][2]
            span = Span(tag, attributes, enclosing, offset) if tag in wanted else None
            if span:
                spans.append(span)
            stack.append((tag, span, span or enclosing))
            open_tags[tag] += 1
            if terminator == "/>":
                close_innermost()
        if stack[-1][2] and (cdata or text_after):
            text_chunks.append((cdata or "") + _unescape_html(text_after))
            offset += len(text_chunks[-1])
    while stack:
        close_innermost()
    return "".join(text_chunks), spans


def read_elements(
    text: str, spans: Iterable[Span], wanted: ElementSelection
) -> Iterator[dict]:
    """Yield the `position`, `tag`, extracted attributes and `text` of each selected element.

    Each unclosed element can span the rest of the page, so the selection and plain-number checks avoid rescanning or
    copying that text.
    """
    names = dict.fromkeys(wanted.tags) if wanted.names is None else wanted.names
    seen_concepts = set()
    match = None
    for position, span in enumerate(spans):
        if (tag := span.tag.removeprefix("ix:")) not in names:
            continue
        attributes, start, end = parse_attributes(span), span.start, span.end
        if names[tag] is not None and attributes.get("name") not in names[tag]:
            continue
        if wanted.first_texts and tag != NUMERIC_TAG:
            if attributes.get("name") in seen_concepts:
                continue
            seen_concepts.add(attributes.get("name"))
        if wanted.raw or tag != NUMERIC_TAG:
            element_text = text[start:end]
        else:
            match = (
                match
                if match and start < match.end(1)
                else _PADDED_NUMBER.match(text, start)
            )
            element_text = (
                text[max(start, match.start(1)) : min(end, match.end(1))]
                if end <= match.end()
                else None
            )
        column_values = {
            column: attributes[name]
            for name, column in ATTRIBUTE_COLUMNS.items()
            if name in attributes
        }
        yield {"position": position, "tag": tag, "text": element_text, **column_values}


def find_elements(
    page: str, wanted: ElementSelection = ElementSelection()
) -> Iterator[dict]:
    """Parse a page and yield the selected elements in the format of `read_elements`."""
    return read_elements(
        *find_spans(page, {f"ix:{tag}" for tag in wanted.tags}), wanted
    )
