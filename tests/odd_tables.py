"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parwatch.config import DAY, HOUR
from tests.rows import (
    T0,
    make_address,
    make_price_row,
    make_response_line,
    make_response_row,
    encode_round_data,
    to_utc_datetime,
)

# 2024-03-10 02:30 UTC. This wall-clock time does not exist in New York because of the DST transition.
DST_TRANSITION_TIMESTAMP = 1_710_037_800
LATEST_TIMESTAMP = 1_710_060_000

SYMBOLS = (
    "A,B",
    'Q"T',
    " pad ",
    "line\nfeed",
    "\\N",
    "Ａ",
    "\U0001f4b5",
    "ten chars.",
    "eleven char",
)

PRICES = [
    *(
        ("EDGE", T0 + offset, price)
        for offset, price in ((0, 1.0), (60, 1.0002), (DAY, 0.9998), (DAY + 1, 1.0004))
    ),
    *(
        ("BANDS", T0 + HOUR * step, price)
        for step, price in enumerate((1.001, 0.999, 1.005, 0.995, 0.0, -1.0, 1.0))
    ),
    *(("STEP", T0 + 60 * step, 1.0004 if step == 4 else 1.0001) for step in range(6)),
    *(("FLAT", T0 + HOUR * step, 0.99987) for step in range(60)),
    *(
        ("WILD", T0 + 2 * HOUR * step, 100.0 if step == 0 else 1 + step % 5 * 1e-6)
        for step in range(40)
    ),
    *(("PEER", T0 + 10, price) for price in (1.0001, 1.0005, 1.0005, None)),
    *(
        ("HOLE", T0 + 60 * step, price)
        for step, price in enumerate((None, None, 1.0002, None, 1.0004, None))
    ),
    *(
        ("GAPS", T0 + offset, 0.9)
        for offset in (0, HOUR, 2 * HOUR + 1, 4 * HOUR + 1, 6 * HOUR + 2, 3 * DAY)
    ),
    *(
        ("LATE", T0 + step, 1.01 + step / 1000, delay)
        for step, delay in enumerate((-1, -0.5, 0, 600.9, 601, 3 * DAY))
    ),
    *(
        ("CLOCK", DST_TRANSITION_TIMESTAMP + offset, 1.002 + offset / 1e6)
        for offset in (-HOUR, 0, HOUR)
    ),
    *(
        (token, None, price)
        for token in ("EDGE", "UNTIMED", None)
        for price in (1.0, 1.002, None)
    ),
    *((None, LATEST_TIMESTAMP - step, 1 + step / 1e4) for step in range(3)),
    *(
        (symbol, LATEST_TIMESTAMP, price)
        for symbol in SYMBOLS[:-1]
        for price in (0.9999999, 1.0078125)
    ),
    *[("USDC", T0 + 5, 1.0003)] * 30,
    ("", LATEST_TIMESTAMP, 0.99999999),
    ("!NULL", LATEST_TIMESTAMP, None),
    ("DAI", LATEST_TIMESTAMP, 1.0),
    ("usdc", LATEST_TIMESTAMP, 1.0),
    ("EARLY", 1_000_000, 1.0),
]

FEEDS = [
    *(
        (symbol, make_address(1).swapcase() if index % 2 else make_address(1))
        for index, symbol in enumerate(SYMBOLS)
    ),
    ("WIDE", make_address(2)),
    ("UNWANTED", make_address(3)),
    ("IDLE", make_address(4)),
    ("CUT", make_address(5)[:-1]),
    ("BREAK", make_address(6) + "\n"),
]

WANTED = [
    (symbol,)
    for symbol in (*SYMBOLS, "WIDE", "WIDE", "wide", "IDLE", "CUT", "BREAK", "NOFEED")
]

_VALID_RESULT = encode_round_data(99_987_000, round_id=2**65 + 1)
_ANSWERS = (
    0,
    -1,
    2**63 - 1,
    2**63,
    2**64,
    -(2**64),
    10**38 - 1,
    10**38,
    1 - 10**38,
    -(10**38),
    2**200,
    -(2**255),
)

RESPONSES = [
    (LATEST_TIMESTAMP + 0.999999, make_address(1), _VALID_RESULT),
    (
        DST_TRANSITION_TIMESTAMP,
        make_address(1).lower(),
        "0x" + _VALID_RESULT[2:].upper(),
    ),
    *(
        (
            LATEST_TIMESTAMP + 3 * DAY * step,
            make_address(2),
            encode_round_data(answer, round_id=step),
            18,
        )
        for step, answer in enumerate(_ANSWERS)
    ),
    *(
        (T0 + DAY * 2 * step, make_address(2), _VALID_RESULT, decimals)
        for step, decimals in enumerate((None, -1, 0, 255, 256))
    ),
    *(
        (
            T0,
            make_address(3),
            encode_round_data(10**8 + step, 10**25 - step, 2**63, 2**63 - step),
        )
        for step in (0, 1, 4, 2**32 + 4)
    ),
    *(
        (T0, make_address(3), encode_round_data(answer, 7, T0, T0 - answer))
        for answer in (DAY, DAY + 1)
    ),
    *(
        (T0, make_address(2), text)
        for text in (
            None,
            "",
            "0x",
            _VALID_RESULT + "\n",
            _VALID_RESULT[:-1],
            "0X" + _VALID_RESULT[2:],
        )
    ),
    *(
        (T0, make_address(2), _VALID_RESULT[:-trim_length] + suffix)
        for trim_length, suffix in ((1, "g"), (1, "é"), (2, "é"), (1, "\n"))
    ),
    (T0, make_address(2), _VALID_RESULT, 8, ""),
    *(
        (T0, feed_address, _VALID_RESULT)
        for feed_address in (
            make_address(5)[:-1],
            make_address(6) + "\n",
            make_address(99),
            "",
        )
    ),
]

SNAPSHOTS = [
    (9001, T0 + 60, "EDGE", 1.0002),
    (9002, T0 + 60, "EDGE", 1.0009),
    (9002, T0 + 60, "EDGE", 1.0007),
    (9002, T0 + 100, "STEP", 1.0001),
    *(
        (9003, T0 + 10, "PEER", price)
        for price in (1.0003, 1.0005 - 5e-13, 1.0005 - 5e-12)
    ),
    (9003, T0, "HOLE", 1.0),
    (9004, T0 + 60, "EDGE", 2.0),
    (9004, T0 + 60, "eleven char", 1.0),
    *((9005, T0 - 30 * DAY, symbol, 1e-7) for symbol in SYMBOLS[:-1] * 2),
]

RESPONSE_LINES = [
    make_response_line(T0 + 0.25),
    make_response_line(
        polled_at="2024-03-10T02:30:00.000001+05:30", error=None, node={"polled_at": 1}
    ),
    make_response_line(error='quota "é"\n'),
    f" {make_response_line()}\r",
    *(
        make_response_line(decimals=value)
        for value in ("8", 8.5, True, 2**31, None, -1)
    ),
    *(
        make_response_line(polled_at=text)
        for text in ("2024-03-01T00:00:00", "2024-02-30T00:00:00Z", "2024-03-01")
    ),
    *(make_response_line(polled_at=value) for value in (T0, None)),
    *(
        make_response_line(**{field: value})
        for field in ("feed_address", "result", "error")
        for value in (5, ["x"], {})
    ),
    make_response_line().replace("polled_at", "POLLED_AT"),
    *(
        make_response_line() + suffix
        for suffix in (" x", "}", make_response_line(), ',"seal":1}')
    ),
    *(
        "",
        " \t\r",
        "{}",
        "null",
        "7",
        '"text"',
        f"[{make_response_line()}]",
        make_response_line()[:-1],
        "{'decimals': 8}",
    ),
]

EXPORT_FILES = {
    "reordered.csv": (
        'Price,"TOKEN_SYMBOL",note,timestamp\r',
        f'1.0,"A,B","say ""hi""",{T0}\r',
        f'1e0,"Q""T",,"{T0}"',
        f'.5,in"side,,+{T0}',
        f"5., pad ,,{-T0}",
        f"1.0,FAR,,{2**63 - 1}",
        f"1.0,OVER,,{2**63}",
        f'1.0,"OPEN,,{T0}',
        f"1.0,eleven char,,{T0}",
        f"1.0,,,{T0}",
        f"1.0,MORE,,{T0},",
        f"1.0,FLOAT,,{T0}.0",
        *(
            f"{price},BAD,,{T0}"
            for price in (
                "nan",
                "inf",
                "1e999",
                "0",
                "-1",
                " 1",
                "1d",
                "0x1p0",
                '"1,0"',
                "",
            )
        ),
        "",
        "\r",
    ),
    "full.csv": (
        "timestamp,token_symbol,price,deviation_from_peg",
        *(f"{T0 + 10},PEER,1.0001,{deviation}" for deviation in ("1e-4", "", "nan")),
        "timestamp,token_symbol,price,deviation_from_peg",
    ),
    "headless.csv": ("", f"{T0},LOST,1.0,0.0"),
}


def write(sample_dir: str, output_dir: Path) -> None:
    """Write each table in ``sample_dir`` to ``output_dir`` with its edge-case rows appended."""
    export_lines = [
        (name, line) for name, lines in EXPORT_FILES.items() for line in lines
    ]
    edge_cases_by_table = {
        "prices": [make_price_row(*row) for row in PRICES],
        "feeds": FEEDS,
        "wanted": WANTED,
        "rounds": [make_response_row(*row) for row in RESPONSES],
        "snapshots": [
            (*row, row[-1] - 1, to_utc_datetime(row[1])) for row in SNAPSHOTS
        ],
        "response_lines": [
            (10**9 + index, "odd.jsonl", line)
            for index, line in enumerate(RESPONSE_LINES)
        ],
        "export_lines": [
            (10**9 + index, *line) for index, line in enumerate(export_lines)
        ][::-1],
    }
    for name, rows in edge_cases_by_table.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row, strict=True)) for row in rows],
            sample.schema,
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
