"""Small edge-case tables that are far dirtier than production data. All data, including corrupted text, is synthetic.

Values are sampled from short lists, so ties, rounding midpoints, empty groups and duplicate keys are common.
"""

import json
import random
from datetime import date, timedelta

from tests.support import FEED_START_TIME, csv_text, line, message
from tillmart.schema import LINE_COLUMNS, REQUIRED_COLUMNS, TABLE_TYPES
from tillmart.sources.json_exports import FILE_NAMES, label_field

NAN = float("nan")
AMOUNTS = [
    "0.00",
    "0.01",
    "0.25",
    "1.01",
    "8.00",
    "16.00",
    "-8.00",
    "-0.05",
    "200.00",
    "1999.99",
    None,
]
MONTHS = [
    (2023, 11),
    *((2024, month) for month in (1, 2, 6, 12)),
    *((2025, month) for month in (1, 3, 7, 8, 12)),
]

COLUMN_VALUES = {
    "order_time": [
        "00:00:00",
        "05:59:59",
        "06:00:00",
        "12:00:00",
        "21:59:59",
        "24:00:00",
        "9:00:00",
        "noon",
        "",
        None,
    ],
    "order_status": ["Fulfilled", " fulfilled ", "in-transit", "In  Transit", "", None],
    "customer_id": ["C0"] * 12 + [f"C{n}" for n in range(1, 25)] + ["", None, None],
    "customer_name": ['Ana "Bo" Test', "Test, Ana", " Ñu ", "back\\slash", "", None],
    "customer_age": [-1, 24, 25, 34, 35, 49, 50, 199, None],
    "customer_gender": [
        "Female",
        " MALE",
        "non binary",
        "Non-Binary",
        "F",
        "",
        "  ",
        None,
    ],
    "customer_segment": ["Household", "household", "Trade", None],
    "store_id": ["S1", "S2", "S3", None],
    "country": ["Veldoria", "Harnmark", "null", None],
    "region": [
        "NRW",
        " north east",
        "North Rhine-Westphalia",
        "évry-sous-Brume",
        "VAL D'OMBREL",
        "",
        None,
    ],
    "city": ["norby", "ÅSK  BY", None],
    "sales_channel": ["Web Shop"] * 3 + ["B2B Portal", "web shop", "", None],
    "product_name": ["Pan", "Pan", 'Pan, 12"', None],
    "product_category": [
        "Kitchenware",
        " KITCHENWARE ",
        "Cycling",
        "cycling",
        "Cycling\t",
        "épicerie fine",
        "",
        None,
    ],
    "product_subcategory": ["Pans", "Spares", None],
    "quantity": [1, 2, 8, 0, -1, None],
    "unit_price": AMOUNTS,
    "discount_percentage": [0.0, -0.0, 1.0, 12.5, 100.0, NAN, None],
    "sales_amount": AMOUNTS,
    "cost_amount": AMOUNTS,
    "profit": AMOUNTS,
    "shipping_method": ["Ground", "GND", " gnd", "Courier", None],
    "delivery_days": [-1, 0, 1, 2, 4, 5, 90, None],
    "return_flag": ["Yes", "Yes", "No", "No", "yes", "Yes ", None],
    "return_reason": [
        "Damaged",
        "Defective",
        "Late Delivery",
        "damaged",
        "Quality Fault",
        "",
        None,
    ],
    "customer_rating": [0.0, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 4.1, 5.0, 10.0, NAN, None],
    "inventory_level": [-3, 0, 29, 30, 500, None],
    "promotion_code": ["CLUBTEN", " clubten", "THAW15", "", None, None],
    "payment_method": [
        "PayPal",
        "paypal\t",
        " DebitCard",
        "debitcard\t",
        "upi",
        "apple   pay",
        "a\xa0b",
        "",
        None,
    ],
}

# Raw field values that pass or fail each CSV validation rule.
CSV_FIELD_VALUES = {
    "order_date": [
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "17/05/2024",
        "2024-01-05 ",
        "0000-01-01",
        '""',
        "",
    ],
    "order_year": ["+2025", "2025.0", ""],
    "transaction_id": ["", '""', " "],
    "quantity": ["007", "-0", "2147483648", " 1", "1e2", "two", "١", '"3"'],
    "sales_amount": [
        "1.500",
        "1.505",
        "-0.1",
        "00000000001.1",
        "10000000000",
        '"1,204.50"',
        ".5",
        "5.",
        "1e3",
    ],
    "customer_rating": ["4", "+4.25", "NaN", "Infinity", "4d"],
    "customer_name": [
        *('"open', 'in"side', '"a"b', '"a,""b"""', '""""', '" a "'),
        *(" a ", "a,b", '"a\nb"', "a\\", '"a\\"', "#", "x" * 9000),
    ],
    "payment_method": ["Cash\r", "Cash\n", '""', "null", "\t"],
}

MALFORMED_JSON = [
    "",
    " ",
    "null",
    "3",
    '"[]"',
    "[1,2",
    "[1] x",
    "[1]]",
    "[1],[2]",
    "{}{}",
]
MALFORMED_JSON += ["{'a':1}", "no space left", None]
EDGE_CASE_JSON = [
    "[]",
    " [ ] ",
    "{}",
    "[null,3,[1]]",
    '{"return_reasons":null,"delivery_speed":[1,2],"shipping_methods":7}',
]


def generate_line(rng, transaction_number):
    year, month = rng.choice(MONTHS)
    return line(
        transaction_id=f"T{transaction_number:04d}",
        order_id=f"O{rng.choice([0, rng.randrange(120), rng.randrange(120)])}",
        order_date=date(year, month, rng.choice([1, 2, 28])),
        order_year=year - (rng.random() < 0.04),
        product_id=f"P{rng.randrange(14)}",
        **{column: rng.choice(values) for column, values in COLUMN_VALUES.items()},
    )


def mutate_line(rng, original):
    column = rng.choice(list(COLUMN_VALUES))
    return line(**original | {column: rng.choice(COLUMN_VALUES[column])})


def generate_lines(rng, count=400):
    lines = [generate_line(rng, i) for i in range(count)]
    # These two rows would collide under a hash that skips nulls.
    null_swapped = [
        line(store_name="x", sales_representative=None),
        line(store_name=None, sales_representative="x"),
    ]
    lines += (
        [mutate_line(rng, original) for original in lines[:60]]
        + lines[40:90]
        + [lines[0]] * 50
        + null_swapped
    )
    rng.shuffle(lines)
    return lines


def generate_csv_rows(rng):
    header = ",".join(map(label_field, LINE_COLUMNS))
    csv_lines = [csv_text(values) for values in generate_lines(rng, 120)]
    csv_lines += [
        csv_text(**{column: text})
        for column, variants in CSV_FIELD_VALUES.items()
        for text in variants
    ]
    csv_lines += [
        "",
        " ",
        header,
        header.upper(),
        "Transaction_ID",
        "T1,O1",
        "T1,O1",
        "," * 35,
        csv_text() + ",",
    ]
    csv_lines += [
        csv_text(transaction_id="", quantity="two"),
        csv_text(customer_age="x", quantity="two"),
    ]
    file_lines = [(f"till_{rng.randrange(3)}.csv", text) for text in csv_lines] + [
        ("only_header.csv", header)
    ]
    return [
        {"line_id": i, "file_name": name, "line_no": i + 1, "line_text": text}
        for i, (name, text) in enumerate(file_lines)
    ]


def generate_feed(rng):
    messages = [
        message(
            feed_id,
            rng.choice(["new", "new", "new", "amend", "amend", "void", "Void"]),
            hours=rng.choice([0, 0.5, 24, 167.99, 168, 720, 720.01, 744]),
            **generate_line(rng, rng.randrange(370, 450)),
        )
        for feed_id in range(300)
    ]
    messages += messages[:30] + [
        resent | {"feed_id": resent["feed_id"] + 1000} for resent in messages[30:60]
    ]
    rng.shuffle(messages)
    return messages


def generate_requests(rng):
    months = [
        f"{year}-{month:02d}"
        for year in (2023, 2024, 2025)
        for month in (1, 2, 6, 7, 12)
    ]
    months += [None] * 8 + [
        "",
        "2019-01",
        "2031-05",
        "2024-13",
        " 2024-01",
        "2024-01\n",
        "٢٠٢٤-01",
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": FEED_START_TIME,
            "dataset": rng.choice(
                [*FILE_NAMES, *["kpis"] * 6, "products", "KPIS", None]
            ),
            "start_month": rng.choice(months),
            "end_month": rng.choice(months),
            "category": rng.choice(
                [None] * 4
                + ["Kitchenware", " Cycling\t", "cycling", "Épicerie Fine\xa0", " "]
            ),
            "channel": rng.choice([None] * 4 + ["Web Shop", " B2B Portal", "Fax", ""]),
        }
        for request_id in range(900)
    ]


def generate_archive(rng):
    def generate_record():
        fields = {
            "Year_Month": rng.choice(["2019-01", "2019-02", None]),
            "Payment_Method": rng.choice(["UPI", "Upi", "credit\tcard", "É", None]),
            "revenue": rng.choice([1.5, 0, 1e21, None]),
            "profit": -2.25,
            "orders_count": 3,
            "customers_count": rng.choice([1, 2, 3, 4, None]),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def generate_file_text():
        valid_json = json.dumps(
            [generate_record() for _ in range(rng.randrange(1, 4))],
            indent=rng.choice([None, 2]),
        )
        return rng.choice(
            [
                valid_json,
                valid_json,
                valid_json,
                rng.choice(MALFORMED_JSON),
                rng.choice(EDGE_CASE_JSON),
            ]
        )

    file_names = [
        FILE_NAMES[dataset]
        for dataset in ("monthly", "payments", "fulfillment", "kpis")
    ] + ["notes.txt"]
    files = [
        (rng.randrange(40), rng.choice(file_names), generate_file_text())
        for _ in range(250)
    ] + [(99, "notes.txt", "[]")]
    files += [
        (100 + i, name, content)
        for i, content in enumerate(MALFORMED_JSON + EDGE_CASE_JSON)
        for name in file_names
    ]
    return [
        {
            "file_id": file_id,
            "run_id": run_id,
            "written_at": FEED_START_TIME + timedelta(days=rng.randrange(2)),
            "file_name": name,
            "file_text": content,
        }
        for file_id, (run_id, name, content) in enumerate(files)
    ]


def generate_aliases():
    aliases = [
        ("shipping_method", "gnd", "Overland"),
        ("shipping_method", " GND ", "Ground"),
        ("shipping_method", "gnd", None),
        ("shipping_method", "ground", "Road"),
        ("shipping_method", None, "Ground"),
        ("customer_gender", "", "Unspecified"),
        ("region", "ÉVRY-SOUS-BRUME", "Évry"),
        ("Region", "nrw", "Wrong Column"),
        (None, "f", "No Column"),
    ]
    return [
        dict(zip(TABLE_TYPES["label_aliases"], (i, *alias)))
        for i, alias in enumerate(aliases)
    ]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    return {
        "transaction_lines": generate_lines(rng),
        "transaction_csv": generate_csv_rows(rng),
        "transaction_feed": generate_feed(rng),
        "dashboard_requests": generate_requests(rng),
        "stored_exports": generate_archive(rng),
        "label_aliases": generate_aliases(),
    }


def generate_minimal_tables():
    """Return the edge-case tables with all optional line columns set to null in transaction lines and feed messages."""
    tables = generate_edge_case_tables()
    null_fields = {
        column: None for column in LINE_COLUMNS if column not in REQUIRED_COLUMNS
    }
    return tables | {
        name: [row | null_fields for row in tables[name]]
        for name in ("transaction_lines", "transaction_feed")
    }
