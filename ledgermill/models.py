"""Extraction prompts and built-in model implementations.

A model is any picklable callable that takes a filing's bytes (None if it has no content) and returns a text
response. It runs inside Spark tasks and may raise: the error is recorded for that filing and the job continues.
A passage model takes a request instead: the `REQUEST_SETTINGS` plus the selected `lines` of a narrative.
"""

import base64
import json
import os
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from http import HTTPStatus

from ledgermill.fingerprints import fingerprint
from ledgermill.schemas import FIELDS, METRICS, SECTIONS

Model = Callable[[bytes | None], str]
PassageModel = Callable[[dict], str]

# Request settings: the default model, the JSON-only response format, and the attachment search tool.
DEFAULT_MODEL_NAME = "gpt-4o"
RESPONSE_FORMAT = "json_object"
SEARCH_TOOL = "file_search"

INSTRUCTIONS = "Act as a financial analyst who reads 10-K reports. Answer with one JSON object and nothing else."
PROMPT = "\n".join(
    [
        "Read the attached annual report. Return a JSON object with these sections, each an object with these keys:",
        *(f"- {section}: {', '.join(fields)}" for section, fields in SECTIONS.items()),
        "Give fiscal_year as four digits. Give every amount as a plain number in millions of USD, for the whole "
        "company and the reported year, all on one accounting basis. Use null for an amount that is not stated.",
    ]
)

REQUEST_SETTINGS = {
    "response_format": RESPONSE_FORMAT,
    "instructions": INSTRUCTIONS,
    "prompt": PROMPT,
}

# The power of ten that converts an amount in each unit to millions.
UNIT_EXPONENTS = {"dollars": -6, "thousands": -3, "millions": 0, "billions": 3}

_LABELS = "|".join(field.replace("_", " ") for field in FIELDS)
_LABEL_PATTERN = re.compile(rf"\(({_LABELS}): ", re.ASCII | re.IGNORECASE)
_UNIT_PATTERN = re.compile(
    rf"\(amounts in ({'|'.join(UNIT_EXPONENTS)})\)".encode(), re.IGNORECASE
)
_AMOUNT_PATTERN = re.compile(r"-?[0-9][0-9,]*(?:\.[0-9]+)?")
_FISCAL_YEAR_PATTERN = re.compile("fiscal ([0-9]{4})", re.ASCII | re.IGNORECASE)
_STATED_AMOUNT_PATTERN = re.compile(
    rf"({'|'.join(METRICS).replace('_', ' ')})(?: was | of | at |\t)(\(?)\$([0-9]+(?:,[0-9]{{3}})*(?:\.[0-9]+)?)",
    re.ASCII | re.IGNORECASE,
)


def model_identity(model: Callable) -> str:
    """Return a fingerprint of a model and its request settings, used as the cache key for stored responses.

    It covers the model's full definition (see `fingerprint`) and is stable across restarts. It does not cover
    dependencies resolved at run time: files, environment variables, dynamic imports or remote services.
    Models that rely on those should define a string attribute `identity`, which is hashed in place of the model.
    """
    return fingerprint((model, REQUEST_SETTINGS))


def _extract_labelled_values(content: bytes | None) -> dict[str, str]:
    if not content or not content.startswith(b"%PDF-"):
        raise ValueError("The content is not a PDF.")
    text, values = content.decode("latin-1"), {}
    for match in _LABEL_PATTERN.finditer(text, 0, max(text.rfind(")"), 0)):
        if (field := match[1].lower().replace(" ", "_")) not in values:
            values[field] = text[match.end() : text.index(")", match.end())]
    return values


def _format_reply(values: dict) -> str:
    return json.dumps(
        {
            section: {name: values.get(name) for name in fields}
            for section, fields in SECTIONS.items()
        }
    )


def quote_labelled_fields(content: bytes | None) -> str:
    """Offline model for uncompressed PDFs: return each field's first `(Net income: 1,204.5)` value verbatim."""
    return _format_reply(_extract_labelled_values(content))


def read_labelled_amounts(content: bytes | None) -> str:
    """Like `quote_labelled_fields`, but convert amounts to millions using the `(Amounts in thousands)` unit label."""
    values = _extract_labelled_values(content)
    unit_match = _UNIT_PATTERN.search(content)
    exponent = UNIT_EXPONENTS[unit_match[1].decode().lower()] if unit_match else 0
    for metric in METRICS:
        if _AMOUNT_PATTERN.fullmatch(values.get(metric, "")):
            values[metric] = float(
                Decimal(values[metric].replace(",", "")).scaleb(exponent)
            )
    return _format_reply(values)


def read_stated_amounts(request: dict) -> str:
    """Offline passage model: read the company from line 0 and each metric's first match like `revenue was $1,204.5`."""
    lines = {line["line_no"]: line["text"] for line in request["lines"]}
    text = "\n".join(lines.values())
    year_match = _FISCAL_YEAR_PATTERN.search(text)
    values = {
        "company_name": lines.get(0),
        "fiscal_year": year_match and year_match[1],
        "document_type": "10-K",
    }
    for label, open_paren, digits in _STATED_AMOUNT_PATTERN.findall(text):
        values.setdefault(
            label.lower().replace(" ", "_"),
            float(digits.replace(",", "")) * (-1 if open_paren else 1),
        )
    return _format_reply(values)


@dataclass(frozen=True)
class ChatModel:
    """Client for a hosted LLM at a chat-completions `url` that accepts PDF attachments, including scanned ones.

    The API key is read on the executor from the environment variable `key_variable`, so it never appears in query
    plans or logs. Rate limits, server errors and timeouts are retried with exponential backoff.
    """

    url: str
    key_variable: str | None = None
    name: str = DEFAULT_MODEL_NAME
    timeout_seconds: float = 600
    attempts: int = 5
    first_pause_seconds: float = 2

    @property
    def identity(self) -> str:
        return f"{self.name} at {self.url}"

    def __call__(self, content: bytes | None) -> str:
        if not content:
            raise ValueError("The filing has no content.")
        if not content.startswith(b"%PDF-"):
            return self._ask(
                {"type": "text", "text": content.decode(errors="replace")},
                REQUEST_SETTINGS,
            )
        data_url = f"data:application/pdf;base64,{base64.b64encode(content).decode()}"
        return self._ask(
            {"type": "file", "file": {"filename": "filing.pdf", "file_data": data_url}},
            REQUEST_SETTINGS,
        )

    def read_passages(self, request: dict) -> str:
        """Send the request's lines to the model as text. Implements the `PassageModel` interface."""
        return self._ask(
            {
                "type": "text",
                "text": "\n".join(line["text"] for line in request["lines"]),
            },
            request,
        )

    def _ask(self, content_part: dict, settings: dict) -> str:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable].strip()}"
        request = urllib.request.Request(
            self.url, json.dumps(self._body(content_part, settings)).encode(), headers
        )
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if not self._may_pass(error):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._send(request)

    def _body(self, content_part: dict, settings: dict) -> dict:
        return {
            "model": self.name,
            "response_format": {"type": settings["response_format"]},
            "messages": [
                {"role": "system", "content": settings["instructions"]},
                {
                    "role": "user",
                    "content": [
                        content_part,
                        {"type": "text", "text": settings["prompt"]},
                    ],
                },
            ],
        }

    def _send(self, request: urllib.request.Request) -> str:
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    @staticmethod
    def _may_pass(error: OSError) -> bool:
        if not isinstance(error, urllib.error.HTTPError):
            return True
        return (
            error.code == HTTPStatus.TOO_MANY_REQUESTS
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
