"""Strict parsing of the JSON replies returned by an extraction model.

Spark's JSON functions are unsuitable: they accept trailing text, reject or mishandle duplicate keys, and do not
distinguish a missing key from a null or 1.5 from "1.5". Each reply is therefore parsed once with the standard library,
in Arrow batches, and all downstream processing is native Spark. The parser is recursive, so a reply nested
thousands of levels deep is treated as invalid JSON.
"""

import json
import math
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, get
from pyspark.sql.pandas.types import from_arrow_type

from ledgermill.schemas import HEADER_FIELDS, METRICS, SECTIONS

# Reasons for rejecting a reply's record, most severe first.
MISSING_KEY, NULL_HEADER, BAD_METRIC = REJECT_REASONS = (
    "missing_key",
    "null_header",
    "bad_metric",
)

_NOT_JSON = object()
_JSON_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_OBJECT_START = re.compile(r'\{\s*+"')
_STRING_OR_BRACE = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[{}]')
# Except for strings, a truncated JSON token fails to parse within this many characters of the truncation point.
_MAX_TRUNCATED_TOKEN_LENGTH = 16
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    float: "number",
    bool: "boolean",
}

_RECORD_TYPE = pa.struct(
    [("is_json", pa.bool_()), ("reason", pa.string())]
    + [(header, pa.string()) for header in HEADER_FIELDS]
    + [(metric, pa.float64()) for metric in METRICS]
)
_KEYS_TYPE = pa.list_(
    pa.struct(
        [("section", pa.string()), ("field", pa.string()), ("json_type", pa.string())]
    )
)


def _decode_json_replies(replies: pa.Array):
    """Yield each reply's JSON value, or `_NOT_JSON` if it is invalid.

    Integers are parsed as Decimals, which have no size limit and cannot be confused with booleans.
    """
    decode = json.JSONDecoder(parse_int=Decimal).decode
    for reply in replies.to_pylist():
        try:
            yield decode(reply or "")
        except (ValueError, RecursionError):
            yield _NOT_JSON


def _sanitize_surrogates(text: str) -> str:
    """JSON escapes can spell half a surrogate pair, which UTF-8 cannot hold."""
    return (
        text
        if text.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _parse_header(value) -> str | None:
    if isinstance(value, Decimal):
        return str(value or 0)
    return _sanitize_surrogates(value) if isinstance(value, str) else None


def _parse_metric(value) -> float | None:
    if (
        isinstance(value, (float, Decimal))
        or isinstance(value, str)
        and _JSON_NUMBER.fullmatch(value)
    ):
        number = float(value)
        return number if math.isfinite(number) else None
    return None


def _dict_or_empty(value) -> dict:
    return value if isinstance(value, dict) else {}


def _parse_record(reply) -> dict:
    if reply is _NOT_JSON:
        return {"is_json": False}
    record, reject_reasons = {"is_json": True}, set()
    for section, fields in SECTIONS.items():
        section_values = _dict_or_empty(_dict_or_empty(reply).get(section))
        for field in fields:
            is_header = field in HEADER_FIELDS
            value = section_values.get(field)
            record[field] = _parse_header(value) if is_header else _parse_metric(value)
            if field not in section_values:
                reject_reasons.add(MISSING_KEY)
            elif record[field] is None and (is_header or value is not None):
                reject_reasons.add(NULL_HEADER if is_header else BAD_METRIC)
    record["reason"] = min(reject_reasons, key=REJECT_REASONS.index, default=None)
    return record


def _decode_json_at(
    reply: str, start: int, decoder: json.JSONDecoder
) -> tuple[object, int]:
    """Return the JSON value at `start` and its end offset, or `_NOT_JSON` and the end of the valid JSON prefix.

    The cost of a decode error is proportional to the input length, so decoding uses a window that doubles as needed.
    """
    window_size = 64
    while True:
        try:
            value, length = decoder.raw_decode(reply[start : start + window_size])
            return value, start + length
        except json.JSONDecodeError as error:
            is_truncated = (
                error.pos >= window_size - _MAX_TRUNCATED_TOKEN_LENGTH
                or error.msg.startswith("Unterminated string")
            )
            if not is_truncated or start + window_size >= len(reply):
                return _NOT_JSON, start + error.pos
        except RecursionError:
            return _NOT_JSON, start + window_size // 4
        window_size *= 2


def _find_unclosed_braces(reply: str, start: int, end: int) -> list[int]:
    open_positions = []
    for token in _STRING_OR_BRACE.finditer(reply, start, end):
        if token[0] == "{":
            open_positions.append(token.start())
        elif token[0] == "}":
            open_positions.pop()
    return open_positions


def find_embedded_record(reply: str) -> dict | None:
    """Return the first valid record among the top-level JSON objects embedded in a text. Runs in linear time."""
    decoder = json.JSONDecoder(parse_int=Decimal)
    position = 0
    invalid_starts = set()
    while match := _OBJECT_START.search(reply, position):
        start, position = match.start(), match.end() - 1
        if start in invalid_starts:
            continue
        value, end = _decode_json_at(reply, start, decoder)
        if value is _NOT_JSON:
            # Skip objects that are still open at the error offset, since they would fail at the same position.
            invalid_starts.update(_find_unclosed_braces(reply, start, end))
        elif (record := _parse_record(value))["reason"] is None:
            return record
        else:
            position = end
    return None


def _list_keys(reply) -> list[tuple]:
    keys = set()
    for section, body in _dict_or_empty(reply).items():
        keys.add(
            (_sanitize_surrogates(section), None, _JSON_TYPES.get(type(body), "null"))
        )
        for field, value in _dict_or_empty(body).items():
            keys.add(
                (
                    _sanitize_surrogates(section),
                    _sanitize_surrogates(field),
                    _JSON_TYPES.get(type(value), "null"),
                )
            )
    return list(keys)


def _apply_reply_udf(read, result_type: pa.DataType, reply: Column) -> Column:
    def parse_batch(replies: pa.Array) -> pa.Array:
        return pa.array(
            [read(value) for value in _decode_json_replies(replies)], result_type
        )

    return arrow_udf(parse_batch, from_arrow_type(result_type))(reply)


def first_block_text(content: Column) -> Column:
    """Return the text of a message's first content block, or null if there is none."""
    return get(content, 0)["text"]


def is_json(reply: Column) -> Column:
    """Check whether the reply is exactly one JSON value. Surrounding whitespace, bare NaN and Infinity are allowed."""
    return _apply_reply_udf(lambda value: value is not _NOT_JSON, pa.bool_(), reply)


def parse_reply(reply: Column) -> Column:
    """Parse a reply into a struct of `is_json`, the twelve record fields and the rejection `reason`, if any.

    Headers must be strings or integers, which are converted to strings. Metrics must be finite numbers, quoted or not.
    Any other value becomes null.
    """
    return _apply_reply_udf(_parse_record, _RECORD_TYPE, reply)


def parse_embedded_record(reply: Column) -> Column:
    """Extract the first valid record embedded in a non-JSON reply, with the same schema as `parse_reply`.

    Returns null if the reply is valid JSON or contains no valid record.
    """

    def extract_records(replies: pa.Array) -> pa.Array:
        decoded_replies = zip(replies.to_pylist(), _decode_json_replies(replies))
        records = [
            find_embedded_record(text or "") if value is _NOT_JSON else None
            for text, value in decoded_replies
        ]
        return pa.array(records, _RECORD_TYPE)

    return arrow_udf(extract_records, from_arrow_type(_RECORD_TYPE))(reply)


def extract_reply_keys(reply: Column) -> Column:
    """Return (section, field, json_type) for each key in the top two levels of a reply that is a JSON object."""
    return _apply_reply_udf(_list_keys, _KEYS_TYPE, reply)
