"""A small synthetic retail dataset covering the edge cases its key constraints allow.

Values are sampled from short lists of nulls, ties and boundary cases. The data is skewed: one
account, one customer, one order and one event each make up about a third of their tables.
The hierarchies contain cycles.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import START

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
ACCOUNT_IDS = [None, -5, 2**62, *range(1, 22), *[7] * 12]
SKUS = [None, "", "a", "A", "É", "～", "\U0001f600", "retired", *"BCDEFGH", *"AAAAA"]
EVENT_TYPES = [
    None,
    "",
    " ",
    "ping",
    "\tview",
    " View ",
    "CART",
    "Purchase ",
    "error",
    "search",
]
EVENT_TYPES += ["view", "click", "cart", "purchase"] * 3
TEXTS = [
    None,
    "",
    " ",
    " F ",
    "F",
    "f",
    'say "hi"',
    "a,b",
    "two\nlines",
    "a\r\nb",
    "\\N",
    "null",
]
PRICES = [
    None,
    0.0,
    -0.005,
    0.005,
    1.005,
    2.675,
    -7.5,
    7.5,
    7.5,
    0.1 + 0.2,
    1e-300,
    123456.789,
]
PRICES += [9999999999999998.0, 1e16, -1e300, float("nan"), float("inf"), float("-inf")]
AMOUNTS = [None, *map(Decimal, ["0.00", "0.01", "-3.50", "19.99", "9999999999.99"])]
PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    '{"channel":"Mail","client":{"os":"x"},"q":" Red\\t\\n SHOES ","qty":2,"tags":[1,[2],null]}',
    '{"channel":7,"client":"{\\"os\\":\\"x\\"}","q":"red shoes","qty":"2","tags":"[1]"}',
    '{"Channel":"x","client":{"os":"a","os":5},"q":"caf\\u00e9","qty":2.0,"tags":{}}',
    '{"q":"first","q":"last","qty":1,"qty":null,"":0," k ":null}',
    '{"q":" ","qty":2147483648,"\\u0063hannel":"É"}',
    '{"q":"cut off',
    '{"q":"x"} trailing',
    '{"q":"x",}',
    '{"qty":NaN}',
    "{'q':'x'}",
]
ORDER_DATES = [
    None,
    datetime(1996, 1, 1),
    datetime(1997, 1, 1) - MICROSECOND,
    datetime(1997, 1, 1),
]
ORDER_DATES += [
    datetime(1997, 4, 6, 2, 30, 0, 1),
    datetime(1998, 1, 1),
    datetime(1500, 2, 3),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "activity_log": _generate_events(rng),
        "account_updates": _generate_account_updates(rng),
        "checkouts": _generate_checkouts(rng),
        "payment_lines": _generate_payment_lines(rng),
        **_generate_catalogue_tables(rng),
        **_generate_order_tables(rng),
    }


def _rows(rng, count: int, id_column: str, **choices: list) -> list[dict]:
    return [
        {
            id_column: row_id,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for row_id in range(count)
    ]


def _boundary_timestamps(*days: int) -> list[datetime]:
    return [
        START + timedelta(days=day, minutes=30 * step) + offset_micros * MICROSECOND
        for day in days
        for step in range(8)
        for offset_micros in (-1, 0, 0, 1)
    ]


def _generate_events(rng) -> list[dict]:
    events = _rows(
        rng,
        900,
        "event_id",
        received_ts=_boundary_timestamps(-45, -7, 0, 0, 0, 1),
        account_id=ACCOUNT_IDS,
        event_type=EVENT_TYPES,
        sku=SKUS,
        amount=AMOUNTS,
        latency_ms=[None, -1, 0, 1, 10, 10, 31, 500, 2**31 - 1],
        payload=PAYLOADS,
    )
    lags = [0 * HOUR] * 4 + [
        2 * HOUR,
        -2 * HOUR,
        2 * HOUR + MICROSECOND,
        -3 * HOUR,
        120 * HOUR,
    ]
    for row in events:
        if rng.random() < 0.95:
            row["event_ts"] = row["received_ts"] - rng.choice(lags)
        if rng.random() < 0.9:
            row["device_id"] = (row["account_id"] or 0) % 97 + (rng.random() < 0.04)
    hot_event = next(
        row for row in events if row["event_type"] == "purchase" and row["account_id"]
    )
    return events + rng.sample(events, 60) + [hot_event] * 450


def _generate_account_updates(rng) -> list[dict]:
    updates = _rows(
        rng,
        300,
        "change_id",
        account_id=[account for account in ACCOUNT_IDS if account not in (None, 3)],
        change_type=["insert", "update", "update", "delete"],
        changed_ts=_boundary_timestamps(-7, 0),
        received_ts=_boundary_timestamps(0, 3),
        email=TEXTS,
        tier=[None, "gold", "gold", "Gold"],
        market=[None, "west", "west"],
        referrer_id=[None, None, 99, 3, *range(1, 22)],
    )
    return updates + rng.sample(updates, 30)


def _generate_checkouts(rng) -> list[dict]:
    def generate_basket(size: int) -> list:
        quantities = [None, -1, 0, 1, 1, 1, 2, 3, 2**31 - 1]
        entries = [
            tuple(map(rng.choice, (SKUS, quantities, AMOUNTS))) for _ in range(size)
        ]
        return [entry if rng.random() < 0.95 else None for entry in entries]

    checkouts = _rows(
        rng,
        200,
        "checkout_id",
        account_id=ACCOUNT_IDS,
        placed_ts=_boundary_timestamps(-12, -7, 0, 0, 8, 10),
        currency=[None, "EUR", " usd ", "USD", "GBP", "XXX"],
        basket=[
            None,
            generate_basket(300),
            *[generate_basket(size % 6) for size in range(60)],
        ],
        shipping=[None, (None, None), ("west", True), ("east", False)],
        note=TEXTS,
        was_returned=[None, True, False, False],
    )
    return [row | {"order_ref": f"R{row['checkout_id']}"} for row in checkouts]


def _generate_payment_lines(rng) -> list[dict]:
    field_choices = [
        ["", '""', " P1", '"P,1"', *[f"P{number}" for number in range(80)]],
        ["", "unknown", '"R1"', *[f"R{number}" for number in range(40)]],
        ["2024-02-30 00:00:00", "2024-3-10 02:30:00", *["2024-03-10 02:30:00"] * 8],
        ["1.5", "+1.00", "0.00", "-0.00", "19.99", '"0.01"', "-3.50", "9999999999.99"],
        [
            "",
            '""',
            " ",
            '"a, ""b"""',
            "back\\",
            '"two\nlines"',
            '"open',
            'in"side',
            "a,b",
        ],
    ]
    lines = [",".join(map(rng.choice, field_choices)) for _ in range(300)]
    return _rows(
        rng,
        300,
        "line_id",
        file_name=["a.csv", "b.csv"],
        received_ts=_boundary_timestamps(0, 1),
        raw_line=[*[None, "", "payment_ref,order_ref,paid_ts,amount,memo"] * 4, *lines],
    )


def _generate_catalogue_tables(rng) -> dict[str, list[dict]]:
    skus = [sku for sku in dict.fromkeys(SKUS) if sku not in (None, "retired")]
    attributes = dict(brand=[None, "", "x", "X"], category_id=[None, 99, *range(9)])
    products = _rows(
        rng, len(skus), "sku", title=["t"], list_price=AMOUNTS, **attributes
    )
    parent_ids = [None, 0, 1, 2, 5, 6, 4, 6, 8, 77, 7, 10]
    periods = dict(
        starts_ts=_boundary_timestamps(-7, 0), ends_ts=[None, *_boundary_timestamps(0)]
    )
    rates = [None, *map(Decimal, ["0.500000", "0.923457", "1.166665"])]
    return {
        "products": [row | {"sku": sku} for row, sku in zip(products, skus)],
        "categories": [
            dict(category_id=category_id, parent_id=parent_id, category_name="c")
            for category_id, parent_id in enumerate(parent_ids)
        ],
        "promotions": _rows(rng, 30, "promo_id", sku=SKUS[1:], **periods),
        "exchange_rates": [
            dict(
                currency=code,
                rate_date=START + timedelta(day),
                eur_rate=rng.choice(rates),
            )
            for code, days in {
                "EUR": (-20, 0),
                "USD": (-8, -7, -1, 9),
                "GBP": (0, 1),
            }.items()
            for day in days
        ],
    }


def _generate_order_tables(rng) -> dict[str, list[dict]]:
    line_items = _rows(
        rng,
        400,
        "l_orderkey",
        l_orderkey=[*range(-5, 200), *[1] * 100],
        l_partkey=[None, 0, 1, 99],
        l_suppkey=[None, 0, 1, 99],
        l_linenumber=[None, 1, 2],
        l_extendedprice=PRICES,
        l_returnflag=TEXTS,
        l_linestatus=TEXTS,
        l_shipdate=ORDER_DATES,
    )
    return {
        "lineitem": line_items + rng.sample(line_items, 20),
        "orders": _rows(
            rng,
            300,
            "o_orderkey",
            o_custkey=[None, *range(43), *[2] * 20],
            o_orderstatus=TEXTS,
            o_totalprice=PRICES,
            o_orderdate=ORDER_DATES,
            o_orderpriority=TEXTS,
        ),
        "customer": _rows(
            rng, 40, "c_custkey", c_nationkey=[None, 0, 1, 2, 9], c_mktsegment=TEXTS[:4]
        ),
        "part": _rows(rng, 2, "p_partkey"),
        "supplier": _rows(rng, 2, "s_suppkey"),
        "nation": [
            dict(n_nationkey=n, n_name=f"N{n}", n_regionkey=n % 2) for n in range(4)
        ],
        "region": [dict(r_regionkey=key, r_name=f"R{key}") for key in range(3)],
    }
