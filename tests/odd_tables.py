"""Small synthetic input tables with edge-case values for the tests."""

import datetime
import json
import random
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from basketlake.schemas import INPUT_SCHEMAS, MEMBER_FIELDS, RAW_COLUMNS

# U+FF21 sorts before U+1F600 by code point, but after it in UTF-16.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'q"r',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "null",
    "A/B=C%2F",
    "..",
    "#hash",
    "é",
    "é",
    "Ａ",
    "\U0001f600",
    "x" * 1700,
    "__HIVE_DEFAULT_PARTITION__",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "n/d",
    "-",
    "1.5",
    "1.234,5",
    " 3,250 ",
    "-1,5",
    "+2",
    "0,0005",
    "-0,0005",
    "1e3",
    "2,5E-1",
    ",5",
    "5,",
    "0",
    "101",
    "1 000",
    "1_0",
    "0x10",
    "NaN",
    "Infinity",
    "1d",
    "9" * 15,
    "9" * 18,
    "9" * 19,
    "1e40",
]
TICKERS = [f"TK{number}" for number in range(14)]
INDEXES = {
    "ALL": TICKERS[:12],
    "NEAR": TICKERS[:10],
    "CHAIN": TICKERS[:8],
    "COPY": TICKERS[:8],
    "FIVE": TICKERS[7:12],
    "FOUR": TICKERS[7:11],
    "ONE": TICKERS[13:],
}
HISTORY_DATES = [
    datetime.date(2024, 11, 28) + datetime.timedelta(days)
    for days in (0, 1, 4, 26, *range(32, 52), 64, 66, 67, 68)
]


def _maybe_edge_case(rng: random.Random, default, edge_cases, probability=0.05):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_day_keys(rng: random.Random, date: datetime.date) -> tuple[str, str, str]:
    edge_cases = [
        (f"{date:%Y}", str(date.month), str(date.day)),
        (f"{date:%Y}", "02", "30"),
    ]
    return _maybe_edge_case(rng, (f"{date:%Y}", f"{date:%m}", f"{date:%d}"), edge_cases)


def _random_description(rng: random.Random, ticker: str) -> list[str | None]:
    ticker_no = TICKERS.index(ticker)
    defaults = (
        f"SECTOR {ticker_no % 3}",
        ticker,
        f"NAME {ticker_no // 2}",
        ("ON  NM", "PN")[ticker_no % 2],
    )
    return [_maybe_edge_case(rng, text, EDGE_CASE_TEXTS, 0.03) for text in defaults]


def _random_raw_member(rng: random.Random, ticker: str) -> list[str | None]:
    weights = [f"{rng.randrange(30)},{rng.randrange(4) * 250:03d}" for _ in range(2)]
    numbers = [*weights, f"{rng.randrange(7)}.000.000.00{rng.randrange(2)}"]
    return _random_description(rng, ticker) + [
        _maybe_edge_case(rng, n, EDGE_CASE_NUMBERS, 0.2) for n in numbers
    ]


def _with_duplicates(rng: random.Random, rows: list) -> list:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[len(rows) // 2]] * 40
    return rng.sample(all_rows, len(all_rows))


def refined_history(rng: random.Random) -> list[tuple]:
    rows = []
    for index, members in INDEXES.items():
        for date in HISTORY_DATES:
            is_last = date == HISTORY_DATES[-1]
            next_day = date + datetime.timedelta(1)
            trade_dates = (
                [date]
                if is_last
                else _maybe_edge_case(rng, [date], [[], [next_day], [date, next_day]])
            )
            partition_values = _random_day_keys(rng, date)
            for trade_date, ticker in (
                (d, t) for d in trade_dates for t in [*members, rng.choice(members)]
            ):
                has_constant_weight = index == "ONE" or ticker == "TK1"
                weight = (
                    Decimal(5)
                    if has_constant_weight
                    else Decimal(rng.randrange(1, 12)) ** 2 / 4
                )
                weight = _maybe_edge_case(
                    rng, weight, [None, Decimal(0), Decimal("-0.5"), weight * 90]
                )
                quantity = Decimal(10**9 * (TICKERS.index(ticker) % 4 + date.day // 11))
                quantity = _maybe_edge_case(
                    rng, quantity, [None, Decimal(-1), quantity + 1]
                )
                description = _random_description(rng, ticker)
                description[1] = ticker if is_last else description[1]
                numbers = (weight, Decimal(rng.randrange(9)), quantity)
                rows.append(
                    (index, *description, *numbers, *partition_values, trade_date)
                )
    return _with_duplicates(rng, rows)


def raw_snapshot(rng: random.Random) -> list[tuple]:
    rows = [
        ("ODD", None, ticker, "NAME", "ON", "1", "1", "1", "2025", "02", "03")
        for ticker in EDGE_CASE_TEXTS
    ]
    for partition_values in (
        ("2025", "002", "006"),
        ("0000", "01", "01"),
        ("2025", "13", "1"),
    ):
        rows.append(("ODD", *_random_raw_member(rng, "TK0"), *partition_values))
    for index, members in {**INDEXES, "ONE": TICKERS[12:]}.items():
        for day in rng.sample([1, 2, 3, 4, 5, 12, 13], 6):
            partition_values = _random_day_keys(rng, datetime.date(2025, 2, day))
            tickers = [*members, rng.choice(members)]
            rows += [
                (index, *_random_raw_member(rng, ticker), *partition_values)
                for ticker in tickers
            ]
    return _with_duplicates(rng, rows)


def legacy_history(rng: random.Random) -> list[tuple]:
    rows = []
    for index in ("ALL", "FOUR", "OLD"):
        for month, day in ((11, 27), (11, 28), (12, 2), (2, 30)):
            for ticker in TICKERS[:4]:
                date = rng.choice([None, datetime.date(2024, 11, 28)])
                quantity = rng.choice(
                    [None, Decimal("2.50"), Decimal("-2.50"), Decimal("7.49")]
                )
                description = _random_description(rng, ticker)[1:]
                rows.append(
                    (
                        index,
                        *description,
                        quantity,
                        Decimal("1.25"),
                        date,
                        2024,
                        month,
                        day,
                    )
                )
    return _with_duplicates(rng, rows)


def _random_object_key(rng: random.Random, index: str) -> str:
    day = rng.choice(["03", "03", "04", "22", "22", "30", "4"])
    prefix = _maybe_edge_case(rng, "", ["sent again+é/", "/", "ano=20/"], 0.2)
    name = rng.choice(["data", "data", "data-2"])
    key = f"{prefix}{index}/ano=2025/mes=02/dia={day}/{name}.parquet"
    return _maybe_edge_case(
        rng, key, ["loose.parquet", "x/ano=20255/mes=022/dia=055/y"]
    )


def _random_timestamp(
    rng: random.Random, start: datetime.datetime, n_steps: int, step_minutes: int
):
    jitter = datetime.timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return (
        start
        + datetime.timedelta(minutes=step_minutes * rng.randrange(n_steps))
        + jitter
    )


def raw_files(rng: random.Random) -> list[tuple]:
    rows = []
    for file_id in rng.sample(range(1000), 90):
        index = rng.choice(["ALL", "FOUR", "NEW"])
        members = [
            dict(zip(RAW_COLUMNS, _random_raw_member(rng, t)))
            for t in rng.sample(TICKERS, 4)
        ]
        members = _maybe_edge_case(rng, members, [None, [], [None, *members]], 0.15)
        landed_at = _random_timestamp(rng, datetime.datetime(2025, 2, 22, 22), 48, 5)
        bucket = _maybe_edge_case(rng, "landing", ["drafts"], 0.1)
        rows.append(
            (file_id, landed_at, bucket, _random_object_key(rng, index), index, members)
        )
    return rows


def notifications(rng: random.Random) -> list[tuple]:
    def make_s3_record(bucket, key):
        return {"s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": 1}}}

    edge_case_records = [
        None,
        7,
        {},
        {"s3": 5},
        {"s3": [1]},
        [make_s3_record("b", "nested/x")],
        make_s3_record("", "k"),
        make_s3_record("b", None),
        make_s3_record("b", "a%zz/%2/b+c%2Bd%/x"),
        make_s3_record("b", "twice%253D/x"),
        json.dumps(make_s3_record("b", "text/x")),
    ]
    rows = []
    for notification_id in range(150):
        keys = [
            _random_object_key(rng, rng.choice(["ALL", "FOUR"]))
            for _ in range(rng.choice([1, 1, 3]))
        ]
        records = [make_s3_record("landing", quote_plus(key)) for key in keys]
        records = [
            _maybe_edge_case(rng, record, edge_case_records, 0.2) for record in records
        ]
        body = json.dumps({"Records": records})
        edge_case_bodies = [
            None,
            "",
            "{}",
            body[:-1],
            body + "}",
            f"[{body}]",
            body.replace('"', "'"),
        ]
        sent_at = _random_timestamp(rng, datetime.datetime(2025, 2, 22, 22), 48, 5)
        rows.append(
            (
                notification_id,
                sent_at,
                _maybe_edge_case(rng, body, edge_case_bodies, 0.15),
            )
        )
    return _with_duplicates(rng, rows)


def payloads(rng: random.Random) -> list[tuple]:
    edge_case_members = [
        None,
        3,
        "text",
        '{"cod": "inside a string"}',
        [{"cod": "nested"}],
        {},
        {
            "cod": 12,
            "part": 1.25,
            "type": True,
            "partacum": "1",
            "extra": {"cod": None, "n": [1]},
        },
    ]
    rows = []
    for payload_id in rng.sample(range(1000), 160):
        members = [
            dict(zip(MEMBER_FIELDS, _random_raw_member(rng, t)))
            for t in rng.sample(TICKERS, 2)
        ]
        edge_case_pages = [
            None,
            2,
            [],
            {"totalPages": "2", "totalRecords": 4},
            {"totalRecords": 4.5},
        ]
        page = _maybe_edge_case(
            rng, {"totalPages": 2, "totalRecords": 4}, edge_case_pages, 0.2
        )
        results = [
            _maybe_edge_case(rng, member, edge_case_members, 0.15) for member in members
        ]
        body = json.dumps(
            {"page": page, "results": results},
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        edge_case_bodies = [
            None,
            "",
            " ",
            "null",
            "7",
            "<html>",
            body[:-2],
            body + " x",
            body + body,
            f"[{body}]",
            f"{body},0",
            '{"results": []}',
            '{"results": null}',
            '{"results": {"cod": "A"}}',
            '{"results": "[1]"}',
            '{"Results": [1]}',
            "{'results': [1]}",
            '{"results": [NaN]}',
            '{"results": [1,]}',
        ]
        captured_at = _random_timestamp(
            rng, datetime.datetime(2025, 3, 8, 23, 30), 3, 90
        )
        status = _maybe_edge_case(rng, 200, [None, 304, 399, 400, 599, 600], 0.2)
        index = rng.choice(["ALL", "FOUR", "ONE"])
        page_number = rng.randint(1, 2)
        body = _maybe_edge_case(rng, body, edge_case_bodies, 0.35)
        rows.append((payload_id, captured_at, index, page_number, status, body))
    return rows


def export_lines(rng: random.Random) -> list[tuple]:
    def format_csv_field(text):
        text = text or ""
        needs_quotes = (
            any(character in text for character in '",') or rng.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    rows = []
    for line_no in range(1, 301):
        numbers = [
            f"{rng.randrange(4)}.{rng.randrange(3)}",
            "1.000",
            f"{rng.randrange(99)}.50",
        ]
        numbers = [
            _maybe_edge_case(rng, number, EDGE_CASE_NUMBERS[:-4], 0.1)
            for number in numbers
        ]
        date = _maybe_edge_case(
            rng, "2024-10-01", ["2024-10-1", "2024-02-30", " 2024-10-02", ""], 0.2
        )
        description = _random_description(rng, rng.choice(TICKERS))
        values = ["ALL", *description, *numbers, "2024", "10", "01", date]
        values[3] = _maybe_edge_case(rng, values[3], EDGE_CASE_TEXTS, 0.3)
        line = ",".join(map(format_csv_field, values))
        header = ",".join(map(format_csv_field, INPUT_SCHEMAS["refined_history"].names))
        edge_case_lines = [
            "",
            " ",
            header,
            line[:20],
            f"{line},",
            f'"{line}',
            f'a"{line}',
            f'"a"b{line}',
        ]
        rows.append(
            (
                line_no % 2,
                line_no,
                _maybe_edge_case(rng, line, [*edge_case_lines, "," * 11], 0.2),
            )
        )
    return rows


def quote_pages(rng: random.Random) -> list[tuple]:
    rows = []
    for page_id in rng.sample(range(1000), 240):
        price = f"{rng.choice([100, 100, 101, 104])},{rng.choice([1, 3])}"
        price = _maybe_edge_case(
            rng, price, ["", "0", "-5", "R$ 1,0", "1e999", "1.200&#44;5&nbsp;"], 0.2
        )
        html = (
            f'<p>a < b</p><div data-test="instrument-price-last"><b>{price}</b></div>'
        )
        html = _maybe_edge_case(
            rng, html, [None, "", f"<!-- {html} -->", html.replace("div", "p")], 0.1
        )
        start = datetime.datetime(2025, 3, rng.choice([3, 8, 8, 8, 8, 12]), 23)
        url = rng.choice(["busy", "busy", "busy", "Busy", "quiet", "blocked"])
        status = (
            403
            if url == "blocked"
            else _maybe_edge_case(rng, 200, [None, 500, 302], 0.2)
        )
        rows.append((page_id, _random_timestamp(rng, start, 18, 15), url, status, html))
    return rows


BUILDERS = (
    refined_history,
    raw_snapshot,
    legacy_history,
    raw_files,
    notifications,
    payloads,
    export_lines,
    quote_pages,
)


def as_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named input table's schema."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_all(output_dir: Path, seed: int = 1) -> None:
    """Write one Parquet file per input table."""
    for build in BUILDERS:
        name = build.__name__
        pq.write_table(
            as_table(name, build(random.Random(seed))), output_dir / f"{name}.parquet"
        )
