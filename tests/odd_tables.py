"""Generate input tables dominated by edge-case values. The text is synthetic and intentionally malformed.

Values are sampled from small pools to produce many key collisions, duplicate rows and offsetting quantities.
"""

import random
from datetime import timedelta

from tests.builders import (
    BASE_TIMESTAMP,
    make_allow_list,
    catalog,
    change,
    order,
    make_posting,
    make_stock_row,
)

ATTRIBUTE_POOLS = {
    "material_id": ["M1", "M11", "M2", "M3", "M4", "M5", "", "Ü😀", None],
    "material_type": ["MADE", "MADE", "MADE", "TRAD", "", "made", None],
    "sales_org": ["1000", "1000", "1000", "O2", "O3", " 1000", "", "a/b=%", None],
    "plant": ["P1", "P2", None],
    "batch_id": [
        *[
            "L1A1",
            "L2A1",
            "L3A1",
            "L1N2",
            "L2N2",
            "ZZ",
            "LZZ",
            "x😀é",
            "😀é",
            "L\tA1",
            "L\x00A1",
            "A" * 300 + "1",
        ],
        *[
            "12345",
            "11",
            "12345\n",
            "１２",
            "-1",
            "1e1",
            "L A1",
            "L\u00a0A1",
            "1",
            " ",
            "",
            None,
        ],
    ],
    "deletion_flag": ["", "", "", "X", "X", "x", "X ", None],
    "grid_value": ["1032", "032", "RED032", "%", "😀", "\uffff", "", None],
    "stock_category": [
        "A01",
        "A01",
        "A01",
        "N02",
        "Z",
        "1",
        "A01 ",
        "a01",
        "😀0é",
        "",
        None,
    ],
    "created_on": [
        "20240229",
        "20250131",
        "20230229",
        "18991231",
        "19000101",
        "00000000",
        "20240101\n",
        "",
        None,
    ],
    "created_by": ["U1", "U2", "", None],
    "changed_by": ["", None],
    "storage_location": ["W1", "W2", " W1", None],
    "valuation_type": ["032", "032", "034", "_32", "XRED032", "", None],
}
# Many sparsely populated slots, so a single posting can add a conflicting batch or supply a missing category.
SPARSE_POOLS = {
    "material_id": [f"S{i}" for i in range(70)],
    "sales_org": ["1000", "1000", "O2"],
    "plant": ["P1", "P1", "P2"],
    "batch_id": ["L1A1", "L1A1", "L2A1", "L3A1", "12345", None],
    "deletion_flag": ["", "", "", "X"],
    "stock_category": ["A01", "A01", "N02"],
}
QUANTITIES = [0, 0, 0, 5, -5, 5, -5, "0.001", "-0.001", "9999999999.999", None]
ORDER_POOLS = {
    "order_id": ["A", "B", "C", "D", "E", "F", "A ", "", "😀" * 10, None],
    "created_on": ["20240101", "20240201", "2024", "", None],
    "sales_org": ["1000", "ÑÑÑÑ", " 100", "", None],
    "net_value": [1, "-2.50", "99999999999.99", "-99999999999.99", 0, None],
}
OVERFLOW_OVERRIDES = [
    {"order_id": "0123456789 "},
    {"created_on": "2024-01-01"},
    {"net_value": 10**11},
    {"sales_org": "1000 ", "net_value": -(10**11)},
]
EXPORTED_QUANTITIES = [
    *["0", "-0", "007", "1.5", "-9999999999.999", r"\N"],
    *[
        "",
        " 1",
        "1 ",
        "1,5",
        "1e3",
        "1-",
        "+1",
        ".5",
        "1.",
        "1.2345",
        "12345678901",
        "１",
        "1\n",
        r"\N ",
        "qty_13",
    ],
]


def generate_edge_case_tables(seed=0):
    """Return rows for all eight input tables, keyed by table name."""
    rng = random.Random(seed)

    def sample_row(pools):
        return {name: rng.choice(pool) for name, pool in pools.items()}

    def sample_quantities():
        return {
            name: rng.choice(QUANTITIES)
            for name in rng.sample(["qty_01", "qty_01", "qty_13"], 2)
        }

    # A real batch row that is indistinguishable from the placeholder row for a missing batch.
    blank_row = dict.fromkeys(ATTRIBUTE_POOLS, "") | {
        "sales_org": "O3",
        "stock_category": None,
    }
    batch_rows = [
        sample_row(pools)
        for _ in range(700)
        for pools in (ATTRIBUTE_POOLS, SPARSE_POOLS)
    ]
    opening_rows = batch_rows[:1100:2] + batch_rows[1:300:2]
    stock = [
        make_stock_row(**rng.choice(opening_rows), **sample_quantities())
        for _ in range(1200)
    ] + [make_stock_row(**blank_row)]

    postings = [
        make_posting(
            -i,
            rng.choice([0, 30.99, 31, 95, 400]),
            **rng.choice(batch_rows),
            **sample_quantities(),
        )
        | {
            "posted_at": rng.choice(
                [
                    None,
                    *(
                        BASE_TIMESTAMP + timedelta(hours=hours)
                        for hours in (-1, 0, 23, 24, 100)
                    ),
                ]
            ),
            "source_batch_id": rng.choice([*ATTRIBUTE_POOLS["batch_id"], *[None] * 40]),
        }
        for i in range(1, 1200)
    ]
    changes = [
        change(
            -i,
            kind=rng.choice(["I", "I", "U", "D", "i", None]),
            day=rng.choice([None, 1, 2, 3]),
            week=rng.randrange(20, 30),
            **(sample_row(ORDER_POOLS) | rng.choice([*OVERFLOW_OVERRIDES, *[{}] * 20])),
        )
        for i in range(1, 80)
    ]
    changes.append(change(-100, kind="U", week=31))
    orders = [order(**sample_row(ORDER_POOLS)) for _ in range(40)]

    line_prefix = "|".join(
        [
            '"quoted',
            r"\N",
            "",
            " padded ",
            r"\N ",
            "😀",
            "line\nfeed",
            *"abcdef",
            *["0"] * 12,
        ]
    )
    lines = [f"{line_prefix}|{quantity}" for quantity in EXPORTED_QUANTITIES]
    lines += [None, "", " ", line_prefix, f"{line_prefix}|0|", "|" * 25]

    return {
        "batch_stock": stock,
        "allowed_categories": make_allow_list(
            ("1000", "A01"),
            (" O2", "A01 "),
            ("O2", "A01"),
            ("O2", "Z\t"),
            ("O3", None),
            ("O3", "Z"),
            (" ", " "),
        ),
        "rule_catalog": catalog(
            ("6", "Shared"),
            ("8 ", " Shared"),
            ("8", "Shared"),
            ("5", None),
            (None, "None"),
        ),
        "stock_postings": postings + postings[::9],
        "stock_export_lines": [
            {"line_id": -i, "file_name": "odd.txt", "raw_line": line}
            for i, line in enumerate(lines * 2, 1)
        ],
        "order_headers": rng.choices(orders[:30], k=50),
        "order_extract": rng.choices(orders[20:], k=12)
        + [order("longer than declared")],
        "order_changes": changes + changes[::7],
    }
