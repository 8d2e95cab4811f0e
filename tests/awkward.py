"""A small synthetic marketplace dataset for tests, in which nearly every row has a data quality issue."""

import datetime
import random

PADDING = [
    " ",
    "\t",
    "\r\n",
    "\x1f",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
MISSING_VALUES = [None, None, "", " ", "NA", "null", "#N/A N/A", " N/A "]
CATEGORIES = [
    "Ropa",
    "ropa",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "a.b",
    "x`y",
    'say "hi", ok',
    "row_no",
    "seller_name",
    "all",
    "c1",
    "a\rb",
    "\N{WRAPPED PRESENT}",
    "\N{FULLWIDTH TILDE}",
]
NAMES = [
    "Ana Paz",
    "ANA PAZ",
    "Ána  Paz",
    "Ana Pas",
    "Bo",
    "B",
    "Iván Río",
    "Ivan Rio",
    "Zoe\nLuz",
    "Wu " * 12 + "Li",
    "Wu " * 12 + "Lo",
]
MISTYPED_NAMES = ["Ana Pz", "Anna Pazz", "Nobody Known", "Wu " * 12 + "L"]
BAD_DATES = [
    "2023-02-29",
    "2023-7-4",
    "0000-01-01",
    "2023-01-05x",
    "2023-01-05 10:00",
    "soon",
]
BAD_NUMBERS = ["12,50", "$5", "7d", "1e", "inf", "0x1F", "1_0"]


def make_edge_case_tables(seed):
    """Generate rows for every table except uploads. Product P0 and order O0 each get about a third of the sales."""
    rng = random.Random(seed)

    def add_noise(text):
        draw = rng.random()
        if draw < 0.08:
            return rng.choice(MISSING_VALUES)
        return (
            rng.choice(PADDING) + text + rng.choice(["", *PADDING])
            if draw < 0.25
            else text
        )

    def make_skewed_id(prefix, count):
        return add_noise(
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count)}"
        )

    def maybe_replace(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def make_price():
        return maybe_replace(
            [None, float("nan"), 0.0, -0.0, -4.25, 1999.99],
            rng.choice([5.0, 5.1, 7.35, 12.5]),
        )

    def make_quantity():
        return maybe_replace([None, 0, -2], rng.randint(1, 3))

    def make_date():
        days = rng.choice([rng.randrange(40), rng.randrange(600)])
        return datetime.date(2022, 11, 1) + datetime.timedelta(days)

    def make_timestamp():
        minutes = rng.choice([0, 0, 30, 60, 61, 85, 120, 1439])
        return datetime.datetime(2022, 11, 29) + datetime.timedelta(
            rng.randrange(4), minutes=minutes
        )

    def make_order_line():
        return (
            make_skewed_id("O", 40),
            make_skewed_id("P", 30),
            make_quantity(),
            make_price(),
            add_noise(maybe_replace(BAD_DATES, str(make_date()))),
        )

    def make_shop_row():
        sale_date = make_date()
        amount = rng.choice(["12.5", "12.50", "+5", "5.1e0", ".5", "7."])
        formatted_date = rng.choice(
            [
                f"{sale_date:%m/%d/%Y}",
                f"{sale_date.month}/{sale_date.day}/{sale_date.year}",
            ]
        )
        date = maybe_replace(["2/30/2023", "1/1/0000", str(sale_date)], formatted_date)
        fields = [
            rng.choice(CATEGORIES),
            maybe_replace(MISTYPED_NAMES, rng.choice(NAMES)),
            maybe_replace(["1.0", "99999999999999999999"], str(rng.randint(-1, 3))),
            maybe_replace(BAD_NUMBERS, amount),
            amount,
            date,
            rng.choice(["TRUE", "false"]),
            f"{rng.randrange(100):05d}",
            rng.choice(['a "b"\\', "x\r\ny", "#z"]),
        ]
        return make_skewed_id("O", 60), make_skewed_id("P", 30), *map(add_noise, fields)

    def make_product():
        return (
            add_noise(rng.choice(['Mesa 27"', "Silla, azul"])),
            add_noise(rng.choice(CATEGORIES)),
            make_skewed_id("S", 14),
        )

    def make_operation():
        return maybe_replace(["delete", "delete", " delete ", "NA"], "upsert")

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 5)

    def make_seller(i):
        return (
            add_noise(f"S{i % 12}"),
            add_noise(rng.choice(NAMES)),
            make_skewed_id("R", 5),
        )

    def make_product_rename():
        return (
            add_noise(f"P{rng.randrange(30)}"),
            make_skewed_id("P", 36),
            maybe_replace([None], make_timestamp().date()),
        )

    def make_till_row_pair():
        sold_at = make_timestamp() + datetime.timedelta(rng.randrange(60))
        date_formats = ["%m/%d/%Y %I:%M %p", "%d-%b-%y", "%d/%m/%Y", "%Y%m%d", "%Y-%m"]
        dates = [
            add_noise(
                maybe_replace(
                    [*BAD_DATES, "1/5/2024 0:45 PM", "31-FEB-24"], f"{sold_at:{fmt}}"
                )
            )
            for fmt in date_formats
        ]
        product_id = make_skewed_id("P", 30)
        serial = 94001112062138512345 + rng.randrange(9)
        original = (
            str(serial),
            product_id,
            "2",
            maybe_replace(["NA", None], "12.5"),
            "True",
            *dates,
        )
        near_duplicate = (
            str(serial + rng.randrange(2)),
            product_id,
            "2.0",
            "12.50",
            "TRUE",
            *dates,
        )
        return [original, near_duplicate]

    def make_arrival_time():
        return datetime.datetime(2022, 11, 29, 6) + datetime.timedelta(
            hours=12 * rng.randrange(10)
        )

    empty_sale = (None, " ", None, float("nan"), None)
    sales = add_duplicates(
        [
            (*make_order_line()[:4], maybe_replace([None], make_timestamp()))
            for _ in range(200)
        ]
        + [empty_sale]
    )
    events = [(i, make_arrival_time(), *sale) for i, sale in enumerate(sales)]
    product_states = [make_product() for _ in range(3)]
    return {
        "order_lines": add_duplicates(
            [make_order_line() for _ in range(500)]
            + [(None,) * 5, (" ", None, None, None, "NA")]
        ),
        "products": add_duplicates(
            [(add_noise(f"P{i % 34}"), *make_product()) for i in range(45)]
            + [(None, *make_product())]
        ),
        "sellers": add_duplicates(
            [make_seller(i) for i in range(18)] + [(None, "Bo", "R1")]
        ),
        "sales_regions": [
            (add_noise(f"R{i % 4}"), make_skewed_id("M", 3)) for i in range(6)
        ]
        + [(None, "M9"), (None, None)],
        "shop_exports": add_duplicates(
            [make_shop_row() for _ in range(200)] + [(None,) * 11]
        ),
        "sale_feed": add_duplicates(events),
        "order_corrections": [
            (
                i,
                *make_order_line()[:2],
                make_operation(),
                *make_order_line()[2:],
                make_timestamp(),
            )
            for i in range(60)
        ],
        "product_updates": [
            (
                i,
                make_skewed_id("P", 40),
                make_operation(),
                *rng.choice(product_states),
                make_timestamp(),
            )
            for i in range(120)
        ],
        "product_renames": add_duplicates([make_product_rename() for _ in range(25)]),
        "price_list": add_duplicates(
            [(add_noise(f"P{i % 27}"), make_price()) for i in range(35)]
        ),
        "till_exports": [row for _ in range(120) for row in make_till_row_pair()]
        + [(None,) * 10],
    }
