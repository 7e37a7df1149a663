"""Small versions of the standard tables, populated with edge cases.

All data is synthetic, including the malformed CSV lines. Rows are written in random order, and
each table is skewed so that one series, region or file holds about a third of its rows.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_BAR_FIELDS = {
    "index_name": _TEXT,
    "trade_date": _TEXT,
    **dict.fromkeys(["open", "high", "low", "close"], _NUMBER),
    "volume": _LONG,
}
_COUNTRY_FIELDS = {
    "region": _TEXT,
    "population": _LONG,
    "gdp": _NUMBER,
    "surface_area": _NUMBER,
}
_LINE_FIELDS = {"line_seq": _LONG, "file_name": _TEXT, "line_text": _TEXT}

SCHEMAS = {
    "index_prices": {"row_seq": _LONG, **_BAR_FIELDS, "loaded_at": _TIME},
    "official_prices": {"row_seq": _LONG, **_BAR_FIELDS, "loaded_at": _TIME},
    "price_corrections": {
        "correction_id": _LONG,
        **_BAR_FIELDS,
        "is_delete": pa.bool_(),
        "issued_at": _TIME,
        "reason": _TEXT,
    },
    "index_listings": {
        "index_name": _TEXT,
        "market_code": _TEXT,
        "country_id": _LONG,
        "sector": _TEXT,
        "renamed_to": _TEXT,
    },
    "market_calendar": {"market_code": _TEXT, "session_date": pa.date32()},
    "country_stats": {
        "row_seq": _LONG,
        "country_id": _LONG,
        "country_name": _TEXT,
        **_COUNTRY_FIELDS,
        "urban_pct": _NUMBER,
        "income_group": _TEXT,
        "source_note": _TEXT,
    },
    "country_revisions": {
        "revision_id": _LONG,
        "country_id": _LONG,
        "report_year": pa.int32(),
        **_COUNTRY_FIELDS,
        "issued_at": _TIME,
    },
    "price_csv_lines": _LINE_FIELDS,
    "country_csv_lines": _LINE_FIELDS,
}

SERIES_NAMES = [
    "",
    "NA",
    "a",
    "A",
    "a ",
    'say "hi", twice',
    "two\nlines",
    "Ünïcode 𝄞",
    "ｚ",
    "flat",
]
NOTES = [
    "plain",
    "",
    "NA",
    " padded ",
    'a,"b"',
    "a\\b\\",
    "line\nfeed",
    "cr\r\nlf",
    "#",
    "推計",
]
FIRST_DAY = date(2024, 8, 1)
DAY_COUNT = 75


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all standard tables as Parquet. Those missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every standard table."""
    rng = random.Random(seed)
    official_bars = _bars(rng, dirty=False)
    return {
        "index_prices": _bars(rng, dirty=True),
        "official_prices": official_bars,
        "price_corrections": _generate_corrections(rng, official_bars),
        "index_listings": _generate_listings(),
        "market_calendar": _generate_calendar(),
        "country_stats": _generate_countries(rng),
        "country_revisions": _generate_revisions(rng),
        "price_csv_lines": _interleave_lines(rng, _generate_price_files(rng)),
        "country_csv_lines": _interleave_lines(rng, _generate_country_files(rng)),
    }


def _maybe_corrupt(
    rng: random.Random, value: object, probability: float, *bad_values: object
) -> object:
    return rng.choice(bad_values) if rng.random() < probability else value


def _bars(rng: random.Random, dirty: bool) -> list[tuple]:
    """Generate interleaved, correlated price series. They fail validation only if `dirty`."""
    levels = dict.fromkeys([*SERIES_NAMES, "Quorvane Composite"], 100.0)
    bad_prices = [
        None,
        None,
        math.nan,
        0.0,
        math.inf,
        *([-3.5, -math.inf] if dirty else []),
    ]
    bad_dates = [
        None,
        "",
        "2024-02-30",
        "2024-8-5",
        "5 Aug 2024",
        "2024-08-02",
        "0000-01-01",
    ]
    rows, row_seq = [], -(2**62)
    for day_offset in range(DAY_COUNT):
        day, market_return = FIRST_DAY + timedelta(day_offset), rng.gauss(0, 0.02)
        keys = [(name, str(day)) for name in SERIES_NAMES if rng.random() < 0.93]
        keys += [
            ("Quorvane Composite", f"{day} 1{hour}:00:00.000") for hour in range(5)
        ]
        for name, trade_date in keys:
            levels[name] *= (
                1 if name == "flat" else 1 + market_return + rng.gauss(0, 0.012)
            )
            prices = [levels[name] * factor for factor in (0.999, 1.01, 0.99, 1)]
            volume = rng.randrange(1000)
            if rows:
                prices = [
                    _maybe_corrupt(rng, price, 0.03, *bad_prices) for price in prices
                ]
                volume = _maybe_corrupt(rng, volume, 0.1, None, 0, -1)
            if dirty:
                name = (
                    None
                    if len(rows) < 3 or day_offset == 40
                    else _maybe_corrupt(rng, name, 0.02, None)
                )
                trade_date = (
                    None
                    if len(rows) < 2
                    else _maybe_corrupt(rng, trade_date, 0.04, *bad_dates)
                )
                prices[3] = (
                    None if day_offset in (0, 20, 21, 22, DAY_COUNT - 1) else prices[3]
                )
            row_seq += rng.choice([1, 1, 1, 7, 2**54])
            loaded_at = datetime(2024, 11, 1 + day_offset // 10, 0, 0, 0, 123456)
            rows.append((row_seq, name, trade_date, *prices, volume, loaded_at))
    rows[-1] = (*rows[-1][:-1], rows[0][-1])
    return rows


def _generate_corrections(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    keys = [bar[1:3] for bar in rng.sample(bars, 40) if bar[1] not in ("a", "flat")]
    keys += [
        ("new", "2024-01-01"),
        ("A", "2023-12-31"),
        (None, "2024-08-05"),
        ("flat", None),
    ]
    rows = []
    for correction_id in rng.sample(range(1000), 150):
        prices = [
            _maybe_corrupt(rng, rng.uniform(50, 150), 0.15, None, math.nan, -1.0)
            for _ in range(4)
        ]
        issued_at = datetime(2024, 12, rng.randint(1, 3))
        is_delete = rng.random() < 0.3
        rows.append(
            (correction_id, *rng.choice(keys), *prices, 5, is_delete, issued_at, None)
        )
    return rows + rows[:20]


def _generate_listings() -> list[tuple]:
    chain = {f"step {n}": f"step {n + 1}" for n in range(20)} | {
        "step 20": "A",
        "a": "step 0",
    }
    cycles = {
        "NA": "NA",
        "": "loop 3",
        "loop 3": "ｚ",
        "ｚ": "Ünïcode 𝄞",
        "Ünïcode 𝄞": "loop 3",
    }
    renames = chain | cycles | {"flat": "not listed"}
    names = sorted({*SERIES_NAMES, *renames, "Quorvane Composite"} - {"a "})
    markets = ["X", "X", "Y", None, "X", "unknown"]
    countries = [1, 1, 2, 1, 1, 2, None]
    return [
        (
            name,
            markets[n % len(markets)],
            countries[n % len(countries)],
            None,
            renames.get(name),
        )
        for n, name in enumerate(names)
    ]


def _generate_calendar() -> list[tuple]:
    days = [
        FIRST_DAY + timedelta(day_offset) for day_offset in range(-5, DAY_COUNT + 5)
    ]
    return [("X", day) for day in days if day.weekday() < 5] + [
        ("Y", day) for day in days[27:50]
    ]


def _generate_country_values(rng: random.Random, *bad_gdp_values: float) -> tuple:
    population = int(rng.lognormvariate(10, 2)) + 1
    return (
        rng.choice(
            ["North", "North", "North", "north", "North ", "South", "", "NA", None]
        ),
        _maybe_corrupt(rng, population, 0.1, None),
        _maybe_corrupt(
            rng,
            population * rng.lognormvariate(8, 2),
            0.15,
            None,
            math.nan,
            1e6,
            *bad_gdp_values,
        ),
        _maybe_corrupt(rng, rng.lognormvariate(7, 2), 0.1, None, math.nan, 50.0),
    )


def _generate_countries(rng: random.Random) -> list[tuple]:
    rows = [(-5, *[None] * 9), (10**15, *[None] * 9)]
    rows.append((1, 1, "Empty", "Isle", 0, 5.0, 2.0, None, None, None))
    for i in range(400):
        country_id = _maybe_corrupt(rng, i % 150, 0.05, None)
        details = _maybe_corrupt(rng, 50.0, 0.3, None, math.nan), rng.choice(
            ["low", "high", None]
        )
        note = _maybe_corrupt(rng, rng.choice(NOTES), 0.2, None)
        rows.append(
            (
                2 + i**3,
                country_id,
                f"C{i}",
                *_generate_country_values(rng, 0.0),
                *details,
                note,
            )
        )
    return rows


def _generate_revisions(rng: random.Random) -> list[tuple]:
    rows = []
    for revision_id in rng.sample(range(5000), 500):
        year = rng.choice([2018, 2019, 2021, 2022, 2022, None])
        country_id = rng.choice([7, None, *rng.sample(range(120, 170), 2)])
        values = _generate_country_values(
            rng, *([-99.0, math.inf] if year in (2018, 2021) else [])
        )
        issued_at = datetime(2024, 1, rng.randint(1, 3))
        rows.append((revision_id, country_id, year, *values, issued_at))
    return rows + rows[:30]


def _generate_price_files(rng: random.Random) -> dict[str, list[str]]:
    header = "Index Name,Date,Open,High,Low,Close"
    edge_values = ["", "NA", '"N/A"', " 7 ", "1e2", "+.5", "3.", "0", "INF", '"12"']
    long_file = [header, "x,first,1,1,1,1"] + [
        f"{rng.choice('xy')},d{n},1,2,1,{_maybe_corrupt(rng, rng.uniform(9, 11), 0.05, *edge_values)}"
        for n in range(150)
    ]
    invalid_numbers = [
        "abc",
        "1d",
        "0x10",
        "1,5",
        "١٢",
        "1e",
        ".",
        "\t1",
        " NaN",
        "- 1",
        "1 2",
        " ",
    ]
    return {
        "long.csv": long_file,
        "a b+c%20/ü=é:*.csv": [
            "",
            "  ",
            f'"Close",x,{header}',
            '5,"q","a ""b"", c",d1,1,1,1,9',
        ],
        "": [header, "s,d1,1,1,1,1", "s,d1,1,1,1,1"],
        "_hidden.csv": [header, "s,d1,1,1,-infinity,1"],
        "007": [header],
        "carriage return.csv": [header, "a\rb,d1,1,1,1,1", "s,d2,1,1,1,1\r"],
        "blank.csv": ["", " "],
        "broken header.csv": ['Index "Name",Date', "a,b", "c"],
        "no close.csv": ["Index Name,Date,Open,High,Low,close", "s,d1,1,1,1,1"],
        "broken lines.csv": [
            header,
            '" s\\",d0,1,1,1,1',
            *(f's,d{n},1,1,1,"{text}"' for n, text in enumerate(invalid_numbers)),
            *(
                's,"d1,1',
                's,"d"x,1',
                's,d"2,1',
                "s,d3,1,1,1,1,",
                header,
                "s,d4",
                '"","d5"',
                "\t",
            ),
            '"' + 'x""' * 5000 + '",d6,1,1,1,1',
        ],
    }


def _generate_country_files(rng: random.Random) -> dict[str, list[str]]:
    header = "region,population,gdp,surface_area"

    def generate_line() -> str:
        return ",".join(
            "NA" if value is None else str(value)
            for value in _generate_country_values(rng)
        )

    return {
        "long.csv": [
            f"{header},note",
            *(f"{generate_line()},{rng.choice(['x', ''])}" for _ in range(120)),
        ],
        "tied.csv": [f"name,{header}", "a,E,1,9,1", '"b, c",E,2,18,1', "d,W,3,3,0"],
        "no region.csv": [
            "gdp,population,surface_area",
            "4,2,1",
            "6,3,",
            "8,4,2",
            "many,1,1",
        ],
        "twice.csv": [f"{header},gdp,,x", "E,1,2,3,word,,", "E,1,2,3,,1,2"],
        "empty column.csv": [f"{header},note", "E,1,2,3,", "E,2,4,3"],
        "empty region.csv": [header, ",1,2,3", "NULL,1,2,3"],
        "empty measure.csv": [header, "E,,2,3", "E,None,2,3"],
        "negative.csv": [header, "E,-1,2,-3", "E,1,-inf,3"],
        "zeros.csv": [header, "E,0,0,3", "W,0,5,3", "W,1,5,3"],
        "infinite.csv": ["population,gdp,surface_area", "0,5,3", "1,5,3", "2,inf,1"],
        "header only.csv": [header],
        "misspelled.csv": ["region,population,GDP,surface_area", "E,1,2,3", 'E,"'],
        "blank.csv": [""],
    }


def _interleave_lines(
    rng: random.Random, files: Mapping[str, list[str]]
) -> list[tuple]:
    """Return one row per line, randomly interleaving files but preserving order within each."""
    file_order = [name for name, lines in files.items() for _ in lines]
    rng.shuffle(file_order)
    line_iters = {name: iter(lines) for name, lines in files.items()}
    return [
        (3 * i - 50, name, next(line_iters[name])) for i, name in enumerate(file_order)
    ]
