"""Generate a small dataset with frequent edge cases: nulls, ties, duplicates and boundary values.

All names and deliberately corrupted text are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

from footprint_mart.schemas import FEEDS, Feed

WAREHOUSES = ["North", 'Pier, "7"', "Café Süd", "NA", "倉庫 😀", "two\nlines\\"]
MISSPELT_WAREHOUSES = [
    *(None, "", " ", "north", "North ", "Nort", "Norrth", "Sorth", "NaN", "倉庫 😁"),
    unicodedata.normalize("NFD", "CAFÉ\u00a0 Süd"),
    "😀" * 100,
    "w" * 101,
]
PRODUCTS = ["Kettle", '12" Lamp', "null", " Tape\t", "Mug"]
EDGE_CASE_PRODUCTS = [None, "", "kettle", "p" * 200, "p" * 201]
CATEGORIES = ["Kitchen", "Lighting", "Paint, Glue", "Electronics", "Unmeasured"]
EDGE_CASE_CATEGORIES = [None, "", "NaN", "kitchen", "c" * 100, "c" * 101]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
BAD_DATES = [
    *(
        None,
        "",
        "pending",
        "2023-02-29",
        "2024-3-1",
        " 2024-03-01",
        "2024-03-01\n",
        "0000-01-01",
    ),
    *(
        "31/02/2024",
        "1/13/2024",
        "1/3/24",
        "001/3/2024",
        "20240230",
        "240301",
        "+20240301",
    ),
    "２０２４０３０１",
]

# The feed date range covers a leap day and the start of US daylight saving time.
FIRST_FEED_DAY = date(2024, 2, 24)
FEED_DAYS = 20


class _DirtyDataGenerator(random.Random):
    def spoil(
        self, value: object, edge_cases: list, probability: float = 0.06
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else value

    def arrival(self, day: date) -> datetime:
        """Sample an arrival time from a small set to produce ties and exact 2- and 7-day gaps."""
        lag = self.spoil(1, [-1, 0, 3, 8, 9, 30], 0.25)
        return datetime.combine(day, datetime.min.time()) + timedelta(
            days=lag, hours=2.5, microseconds=self.spoil(0, [1], 0.2)
        )

    def copies(self) -> range:
        return range(self.spoil(1, [0, 0, 2, 3], 0.3))


def _generate_feeds(rng: _DirtyDataGenerator) -> dict[str, list[tuple]]:
    sales, energy, waste = [], [], []
    for day in (FIRST_FEED_DAY + timedelta(n) for n in range(FEED_DAYS)):
        for site_id, site in enumerate(WAREHOUSES, 1):
            energy += [
                (
                    rng.spoil(
                        f"{day.day}/{day.month:0{rng.choice([1, 2])}}/2024", BAD_DATES
                    ),
                    rng.spoil(site, MISSPELT_WAREHOUSES),
                    rng.choice([None, "Alder", "Birch"]),
                    rng.spoil(
                        rng.randrange(10_000, 12_000) / 100,
                        [*NON_FINITE_VALUES, 0.0, -5.0, 900.0, 4_999_999.99, 5e6],
                        0.15,
                    ),
                    rng.spoil(
                        rng.randrange(60) * 1.0,
                        [*NON_FINITE_VALUES, 100.0, 100.5, -1.0],
                        0.3,
                    ),
                    rng.spoil(
                        None, ["", 'Meter showed "7".', "Chiller ran\r\nall night"], 0.3
                    ),
                    rng.arrival(day),
                )
                for _ in rng.copies()
            ]
            for product_id, (product, category) in enumerate(
                zip(PRODUCTS, CATEGORIES), 1
            ):
                names = (
                    rng.spoil(site, MISSPELT_WAREHOUSES),
                    rng.spoil(product, EDGE_CASE_PRODUCTS),
                )
                sales += [
                    (
                        rng.spoil(day.isoformat(), BAD_DATES),
                        rng.spoil(site_id, [None, 1, 77, -4, 2**62]),
                        names[0],
                        rng.spoil(product_id, [None, 10 + product_id, 2**40]),
                        names[1],
                        rng.spoil(rng.randrange(1, 40), [None, 0, -3, 2**31 - 1]),
                        rng.spoil(
                            rng.randrange(100, 90_000) / 100,
                            [
                                *NON_FINITE_VALUES,
                                0.0,
                                -0.0,
                                1.005,
                                -2.675,
                                9_999_999_999.994,
                                1e10,
                            ],
                            0.15,
                        ),
                        rng.arrival(day),
                    )
                    for _ in rng.copies()
                ]
                co2 = (
                    None
                    if category == "Unmeasured"
                    else rng.randrange(1, 90_000) * 2 / 10_000
                )
                waste += [
                    (
                        rng.spoil(f"{day:%Y%m%d}", BAD_DATES),
                        *names,
                        rng.spoil(category, EDGE_CASE_CATEGORIES, 0.1),
                        rng.spoil(
                            rng.randrange(1, 900) / 100,
                            [
                                *NON_FINITE_VALUES,
                                0.0,
                                -0.0,
                                -1.5,
                                999_999.99994,
                                999_999.99995,
                            ],
                            0.2,
                        ),
                        co2
                        and rng.spoil(co2, [*NON_FINITE_VALUES, 0.0, -2.0, 1e6], 0.2),
                        rng.arrival(day),
                    )
                    for _ in rng.copies()
                ]
    feeds = {"sales_feed": sales, "energy_feed": energy, "waste_feed": waste}
    return {name: rows + rng.sample(rows, 25) for name, rows in feeds.items()}


def _generate_stored_tables(rng: _DirtyDataGenerator) -> dict[str, list[tuple]]:
    days = [
        date(2022, 12, 30) + timedelta(n)
        for n in (0, 1, 2, 33, 62, *range(360, 425, 2))
    ]
    date_ids = rng.sample(range(3, 90), len(days))
    dates = [
        (
            key,
            day,
            rng.spoil(day.year, [None]),
            day.month,
            (day.month + 2) // 3,
            weekday,
        )
        for key, day in zip(date_ids, days)
        for weekday in [rng.spoil(f"{day:%A}", [None])]
    ]
    run_timestamps = [
        datetime(2024, 2, 1, 7, 0, 0, n) + timedelta(n // 4) for n in range(12)
    ]

    def generate_amount(scale: int, edge_cases: list) -> Decimal | None:
        value = rng.spoil(rng.randrange(1, 900_000), [None, 0, *edge_cases], 0.15)
        return value and Decimal(value).scaleb(-scale)

    facts = [
        (
            fact_id,
            rng.spoil(rng.choice(date_ids), [None, 1]),
            rng.spoil(rng.choice([1, 2, 3, 8, 9]), [None, 404]),
            rng.spoil(rng.choice([1, 2, 3, 20, 21, 25]), [None, 404]),
            rng.spoil(rng.randrange(1, 40), [None, 0, -2]),
            generate_amount(2, [-500]),
            generate_amount(4, [-7, 9_999_999_999]),
            generate_amount(4, []),
            generate_amount(4, []),
            rng.spoil(rng.choice(run_timestamps[:9]), [None]),
        )
        for fact_id in rng.sample(range(5, 5_000), 900)
    ]
    # Add dimension members with all-null measures, and two whose exact intensity ratios tie.
    facts += [
        (5_001, date_ids[0], 10, 30, None, None, None, None, None, run_timestamps[9]),
        (
            5_002,
            date_ids[0],
            11,
            31,
            0,
            Decimal("0.3"),
            Decimal("0.1"),
            None,
            None,
            None,
        ),
        (
            5_003,
            date_ids[0],
            12,
            31,
            0,
            Decimal("2.1"),
            Decimal("0.7"),
            None,
            None,
            None,
        ),
    ]
    log_rows = [
        (
            log_id * 3,
            rng.spoil(rng.choice(run_timestamps[2:9] + run_timestamps[10:]), [None]),
            rng.choice([None, "all_sources", "nightly"]),
            rng.choice([None, 0, 30, 90]),
            rng.choice([None, 0, 2]),
            rng.choice(["SUCCESS", "SUCCESS", "FAILED", "FAILED", "success", None]),
            rng.choice([None, "", "disk full", "Disk full", "timeout\nin line 2"]),
        )
        for log_id in range(1, 70)
    ]
    return {
        "dim_date": dates,
        "fact_daily": facts,
        "etl_log": [
            *log_rows,
            (500, run_timestamps[9], "nightly", 1, 0, "SUCCESS", "Loaded 1 records"),
        ],
        "dim_location": [
            (1, "North", "Old Town", "US", "East"),
            (2, 'Pier, "7"', None, None, None),
            (3, " padded\r\n", "", "US", "Unknown"),
            (8, "North", "NA", "US", "West"),
            (9, "倉庫 😀", "\\N", "US", ""),
            *(
                (key, f"Annex {key}", "Alder", "US", "Isles")
                for key in (10, 11, 12, 13)
            ),
        ],
        "dim_product": [
            (1, "Kettle", None, None),
            (2, '12" Lamp', "NaN", "Desk"),
            (3, "null", "Paint, Glue", None),
            (20, "Kettle", "Kitchen", None),
            (21, "Radio", "Electronics", None),
            (25, "", "", None),
            (30, "Unsold", "Nothing", None),
            (31, "Unsold", None, None),
        ],
    }


def _to_csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", " ").replace("\r", " ")


def _build_csv_lines(feeds: dict[str, list[tuple]]) -> list[tuple]:
    sales_header = (
        "date,warehouse_id,warehouse_name,product_id,product_name,units_sold,revenue"
    )
    files = {
        ("edges.csv", "sales"): [
            sales_header,
            '2024-03-01,+1,"North",007,"a ""b"", c",10.0,-0.50',
            '2024-03-01,NA,"NA",None,"",null,NaN',
            "2024-03-01,9223372036854775807,N,-9223372036854775808,K,2147483647,1",
            "2024-03-01,9223372036854775808,N,1,K,1,1",
            "2024-03-01,1,N,1,K,2147483648,1",
            *(
                f"2024-03-01,1,N,1,K,{units},1"
                for units in ("10.5", "ten", " 1", "1e1", "١")
            ),
            *(
                f"2024-03-01,1,N,1,K,1,{revenue}"
                for revenue in ("1e3", ".5", "5.", "inf", "9" * 400)
            ),
            *(
                f"2024-03-01,1,{name},1,K,1,1"
                for name in ('a"b', '"a"b', '"open', ' "a"')
            ),
            '2024-03-01,1,"' + 'long, ""text"" ' * 3_000 + '",1,K,1,1',
            *(
                "",
                " ",
                ",,,,,,",
                sales_header,
                "2024-03-01,1,N,1,K,1",
                "2024-03-01,1,N,1,K,1,1,",
            ),
        ],
        ("header_only.csv", "sales"): [sales_header],
        ("quoted_header.csv", "waste"): [
            '"trans_date",wh_name,prod_name,"x,y",category,waste_kg,co2_kg',
            "20240301,N,K,1.5e-3,C,1,2",
        ],
        ("lacks_column.csv", "waste"): [
            "trans_date,wh_name,WASTE_KG",
            "20240301,N,1",
            'a,"b',
        ],
        ("broken_header.csv", "energy"): ['report_date,"location', "1/3/2024,N"],
        ("other_feed.csv", "water"): [
            sales_header,
            "2024-03-01,1,N,1,K,1,1",
            sales_header,
        ],
    }
    for feed in FEEDS:
        rows = [feed.columns, *(row[:-1] for row in feeds[f"{feed.name}_feed"][:120])]
        files[f"{feed.name}.csv", feed.name] = [
            _to_csv_line([*row][::-1]) for row in rows
        ]
    lines = [
        (file_name, line_number, feed, line)
        for (file_name, feed), file_lines in files.items()
        for line_number, line in enumerate(file_lines, 1)
    ]
    return [*lines, ("headless.csv", 2, "sales", "2024-03-01,1,N,1,K,1,1")]


def _to_json_document(feed: Feed, row: tuple) -> str:
    def to_json_value(value: object) -> object:
        return "NaN" if isinstance(value, float) and not math.isfinite(value) else value

    return json.dumps(
        {"_id": {"$oid": "1"}, **dict(zip(feed.columns, map(to_json_value, row)))}
    )


def _build_lake_docs(feeds: dict[str, list[tuple]]) -> list[tuple]:
    units = [
        "10.0",
        "10.5",
        '"10"',
        '"10.0"',
        '"ten"',
        '" 1"',
        '"1e1"',
        "1e1",
        "1.5e7",
        '""',
    ]
    units += ["2147483648", "true", "[1]", '{"value":1}', "null", '"NaN"', '"NA"']
    bodies = [
        *(("sales", f'{{"units_sold":{value}}}') for value in units),
        *(
            ("sales", f'{{"product_id":{value}}}')
            for value in (2**63 - 1, 2**63, "1e19")
        ),
        *(
            ("waste", f'{{"trans_date":{value}}}')
            for value in (20240301, -5, "1.0", "false")
        ),
        *(
            ("waste", f'{{"co2_kg":{value}}}')
            for value in (3, '"-3.25"', "2.5E-3", '"Infinity"')
        ),
        *(
            ("energy", body)
            for body in ("{}", "", "null", "7", "[{}]", '{"city":"A"', "{} x")
        ),
        *(
            ("energy", body)
            for body in ("{},{}", "{'city':'A'}", ' {"City":1,"x":{"y":[]}} ')
        ),
        ("water", '{"litres":3}'),
    ]
    for feed in FEEDS:
        rows = feeds[f"{feed.name}_feed"]
        bodies += [
            (feed.name, _to_json_document(feed, row))
            for row in rows
            if row[0] != "0000-01-01"
        ]
    return [(f"{index:024x}", feed, body) for index, (feed, body) in enumerate(bodies)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the rows for every table in a data directory, keyed by table name."""
    rng = _DirtyDataGenerator(seed)
    feeds = _generate_feeds(rng)
    lookup_sites = [*WAREHOUSES[:5], "Forth", "north ", "Nort"]
    return {
        **feeds,
        **_generate_stored_tables(rng),
        "csv_lines": _build_csv_lines(feeds),
        "lake_docs": _build_lake_docs(feeds),
        "site_lookup": [
            (name, f"City {n}", ["West", "South"][n % 2])
            for n, name in enumerate(lookup_sites)
        ],
        "emission_factors": [("Kitchen", 2.0), ("Lighting", 0.0), ("Unused", 1.0)],
    }
