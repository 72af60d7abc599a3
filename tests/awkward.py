"""Generate small edge-case tables with hot keys, ties, duplicates, nulls, non-finite numbers and unusual text.

All data is synthetic, including the chat turns and the deliberately corrupted replies and files.
Values are sampled from small pools so that keys collide and rare cases occur together.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta

from ledgermill.schemas import INCOME, METRICS, STATEMENTS
from tests.support import message, make_reply_text

COMPANIES = [
    "Alder",
    "alder",
    "Alder ",
    "Aalder",
    "Older",
    "Ａlder",
    "Ålder",
    "",
    "-",
    ".",
    "x",
    "😀x",
    "\uffffx",
]
YEARS = [str(year) for year in range(2016, 2025)] * 3 + [
    "",
    "21",
    "FY2021",
    "2021 ",
    "2021\n",
    "٢٠٢١",
    "0000",
    "a/b",
]
METRIC_VALUES = [
    None,
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    1.005,
    -40.0,
    100.0,
    100.0,
    125.5,
    250.0,
    9e7,
    0.002,
]
DAYS = ["20201231", "20210229", "00000101", "15821010"]
FILE_NAMES = [
    *(f"{code}-{day}.pdf" for code in ("ab", "a-b", "c\nd") for day in DAYS),
    *(f"f{number}-20211231.pdf" for number in range(25)),
    *(
        "-20201231.pdf",
        "ab-20201231.PDF",
        "_x.pdf",
        ".pdf",
        "é 5%+[1]:*.pdf",
        "",
        "plain",
        "x.htm",
        ".y.html",
        "z.gz",
    ),
]
CONTENTS = [
    None,
    b"",
    b"%PDF",
    b"%PDF-1.4 (Company name: Caf\xe9) (REVENUE: 1,5) (Revenue: 2) (Net income: (Total assets: 3)) (Total equity: 4",
    b"%PDF-1.4 (Company name: Oak) (Fiscal year: 2020) (Document type: 10-K) (Amounts in thousands) (Revenue: 1,500)",
    b"\xef\xbb\xbf<p>a\r\nb\rc</p>",
    b"<p>\xff\xed\xa0\x80</p>",
]
NUMBERS = [
    "10",
    "10",
    "1,0",
    "20",
    " 20\u2009",
    "30",
    "0",
    "-10",
    "0.01",
    "9" * 400,
    "(5)",
    "1e3",
    "5.",
    "٣",
    "",
    None,
]
TEXTS = [
    "Alder",
    " ALDER\xa0",
    "Birch",
    "Cedar",
    "Élm",
    "élm",
    "Fir",
    "Gum",
    "2020",
    "",
    " ",
    "\u200b",
    None,
]
CONCEPT_MAP = [
    {"name": f"m:{field}{variant}", "field": field, "priority": priority}
    for field in (
        "company_name",
        "fiscal_year",
        "document_type",
        "revenue",
        "total_assets",
    )
    for variant, priority in (("", -(2**31)), ("Too", -(2**31)), ("Else", 2**31 - 1))
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near midnight UTC. Pairs are often exactly ten minutes apart, or one microsecond more."""
    offset = timedelta(
        minutes=5 * rng.randrange(-14, 14), microseconds=rng.choice([0, 0, 1])
    )
    return datetime(2025, 1, 18, tzinfo=UTC) + offset


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows
        + rng.choices(rows, k=len(rows) // 5)
        + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(rows, len(rows))


def _generate_gold_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_headers() -> dict:
        if rng.random() < 0.7:
            return {"company_name": "Unknown", "fiscal_year": "2023"}
        document_type = rng.choice(["10-K", "10-K/A", ""])
        return {
            "company_name": rng.choice(COMPANIES),
            "fiscal_year": rng.choice(YEARS),
            "document_type": document_type,
        }

    def generate_metrics(metrics: tuple[str, ...]) -> dict:
        is_default = rng.random() < 0.1
        return {
            metric: 0.0 if is_default else rng.choice(METRIC_VALUES)
            for metric in metrics
        }

    ids = rng.sample(range(-100, 2000), 1000)
    tables = {
        "gold_documents": [
            {"id": doc_id, **generate_headers(), "created_at": _random_timestamp(rng)}
            for doc_id in ids
        ]
    }
    for statement in STATEMENTS:
        foreign_keys = (
            rng.sample(ids, 950) + rng.choices(range(-200, 2100), k=100) + [ids[0]] * 12
        )
        rows = enumerate(rng.sample(foreign_keys, len(foreign_keys)))
        tables[statement.table] = [
            {"id": n, "document_id": doc_id, **generate_metrics(statement.metrics)}
            for n, doc_id in rows
        ]
    return tables


def _generate_reply(rng: random.Random) -> str | None:
    fields = {
        metric: rng.choice([None, 0, 10, -10, 0.01, "20", "-2.5e1", 10000])
        for metric in METRICS
    }
    fields |= {
        "company_name": rng.choice([*COMPANIES[:3], "Unknown", 7]),
        "fiscal_year": rng.choice([*YEARS, 2020]),
    }
    valid_reply = make_reply_text(**fields)
    corrupted_replies = [
        *(
            None,
            "",
            "{}",
            "[1]",
            "null",
            "No.",
            f"```{valid_reply}```",
            f"{valid_reply} Done.",
            valid_reply[:-9],
            f"[{valid_reply}]",
        ),
        *(
            make_reply_text(**fields | {"revenue": invalid})
            for invalid in ("1,234", " 1", "01", True, math.nan, {"a": 1}, "1e999")
        ),
        *(
            make_reply_text(**fields | {"fiscal_year": invalid})
            for invalid in (None, 2020.5, False, [2020])
        ),
        valid_reply.replace('"revenue"', '"Revenue"'),
        valid_reply.replace('"revenue"', '"revenue": "n/a", "revenu\\u0065"'),
        valid_reply[:-1] + ', "cash_flow": null, "": {"": []}}',
        valid_reply[:-1] + ",}",
    ]
    return (
        rng.choice(corrupted_replies) if rng.random() < 0.5 else f" \n{valid_reply}\t"
    )


def _generate_run_inputs(rng: random.Random) -> dict[str, list[dict]]:
    names = FILE_NAMES + rng.choices(FILE_NAMES, k=10) + ["annual.pdf"] * 25
    filings = [
        {
            "filing_id": 3 * index,
            "path": rng.choice(["", "/a/", "b.c/d/"]) + name,
            "content": rng.choice(CONTENTS),
        }
        for index, name in enumerate(rng.sample(names, len(names)))
    ]
    messages = []
    for message_id in range(400):
        filing_id = 0 if rng.random() < 0.3 else 3 * rng.randrange(len(names) + 3)
        role = rng.choice(["user", "assistant", "assistant", "tool"])
        turn = message(
            message_id,
            filing_id,
            _generate_reply(rng),
            role,
            turn=rng.randrange(3),
            created_at=_random_timestamp(rng),
        )
        if rng.random() < 0.1:
            turn["content"] = rng.choice(
                [None, [], [None], [{"type": "image", "text": None}, *turn["content"]]]
            )
        messages.append(turn)
    lines = [
        "Revenues and REVENUE: $10,000",
        "net income (10) 0.010",
        "",
        "total  assets 1,2345",
        "total aſſets 25\r",
    ]
    texts = [
        {
            "file_name": name,
            "text": rng.choice(["\n", "\r\n"]).join(
                rng.choices(lines, k=rng.randrange(40))
            ),
        }
        for name in FILE_NAMES[2:]
    ]
    texts.append({"file_name": FILE_NAMES[0], "text": None})
    return {
        "raw_filings": filings,
        "model_messages": _shuffle_with_duplicates(rng, messages),
        "filing_texts": texts,
    }


def _generate_element(rng: random.Random, filer: int) -> dict:
    tag = rng.choice(["nonfraction"] * 6 + ["nonnumeric", "continuation"])
    mapped_name = rng.choice(
        CONCEPT_MAP[9:] if tag == "nonfraction" else CONCEPT_MAP[:10]
    )["name"]
    return {
        "tag": tag,
        "name": rng.choice(
            [
                mapped_name,
                mapped_name,
                f"own:{filer + rng.randrange(3)}",
                rng.choice([None, "", "Unknown"]),
            ]
        ),
        "text": rng.choice(NUMBERS if tag == "nonfraction" else TEXTS),
        "unit_ref": rng.choice(["usd", "usd", "usd", "USD", "uſd", None]),
        "decimals": rng.choice(["", "INF", None]),
        "context_ref": rng.choice(
            ["0", "0", "1", "1", "2", "3", "4", "5", "6", "", None]
        ),
        "scale": rng.choice([6, 6, 6, 6, 9, None]),
        "sign": rng.choice([None, None, None, None, "-", ""]),
        "element_id": rng.choice(["a", "b", "c", "d", "", None]),
        "continued_at": rng.choice(["a", "b", "c", "d", "e", "", None]),
        "received_at": _random_timestamp(rng),
    }


def _generate_tagged_tables(rng: random.Random) -> dict[str, list[dict]]:
    files = [
        (f"f{filer}-{year}1231.htm", filer)
        for filer in range(8)
        for year in (2020, 2021, 2022)
    ]
    files += [
        ("", 0),
        ("plain", 1),
        ("ab-20201231.xml", 2),
        ("ab-20201231.htm", 2),
        ("a-b-2020.htm", 3),
    ]
    elements = [
        {"file_name": name, "position": position - 2, **_generate_element(rng, filer)}
        for name, filer in files
        for position in range(
            700 if name == "f0-20211231.htm" else rng.choice([1, 12, 90])
        )
    ]
    year_end = date(2020, 12, 31)
    periods = [
        (365, year_end, None),
        (None, date(2019, 12, 31), None),
        (365, year_end, "East"),
        (365, year_end, ""),
    ]
    periods += [
        (None, year_end, None),
        (90, year_end, None),
        (381, date(2021, 12, 31), None),
        (None, None, None),
    ]
    contexts = [
        {
            "file_name": name,
            "context_ref": str(index) if period_end else "",
            "period_start": days and period_end - timedelta(days),
            "period_end": period_end,
            "segment": segment,
        }
        for name, _ in [*files, ("unused.htm", 0)]
        for index, (days, period_end, segment) in enumerate(periods)
        if rng.random() < 0.9
    ]
    return {
        "tagged_elements": _shuffle_with_duplicates(rng, elements),
        "fact_contexts": _shuffle_with_duplicates(rng, contexts),
    }


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_ts": f"2024010{rng.choice('1235689')}_000000",
            "company": rng.choice([*COMPANIES[:4], "Unknown", None]),
            "fiscal_year": rng.choice(["2020", "2021", "", None]),
            **dict.fromkeys(
                INCOME.metrics, rng.choice([None, math.nan, 0.0, -0.0, 5.0])
            ),
            "net_income": rng.choice([None, 1.0, 1.0]),
        }
        for _ in range(200)
    ]
    return _shuffle_with_duplicates(rng, rows + [{"run_ts": "20240104_000000"}])


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = (
        _generate_gold_tables(rng)
        | _generate_run_inputs(rng)
        | _generate_tagged_tables(rng)
    )
    return tables | {
        "concept_map": CONCEPT_MAP,
        "income_snapshots": _generate_snapshots(rng),
    }
