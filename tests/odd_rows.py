"""Small edge-case versions of all input datasets.

All values are synthetic test data, including the deliberately corrupted lines.
"""

import random
from datetime import datetime, timedelta
from functools import cache

from orderloom.sources.labels import MODEL_FEATURE_FIELDS

HOT_USER = "777"
HOT_PRODUCT = "P00"

# Keys that expose bugs from trimming, case folding, numeric casts, substring matching or UTF-16 ordering.
USER_IDS = [
    "12",
    "3124",
    "012",
    "12 ",
    " 12",
    "１２",
    "2",
    "10",
    "aB",
    "Ab",
    "～",
    "😀",
    "a@b",
    "a",
    " ",
]
USER_IDS += [f"u{n}" for n in range(45)]
PRODUCT_CODES = [
    "12",
    "012",
    "p01",
    "P01 ",
    "\u00e9",
    "e\u0301",
    "～",
    "😀",
    "b@c",
    "c",
    " ",
]
PRODUCT_CODES += [f"P{n:02d}" for n in range(30)]

# Values that can only appear in typed tables, not in the raw line inputs.
CSV_EDGE_CASES = [
    None,
    "",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\rlf\r\n",
    "\ufeffmark",
    "back\\",
    "#",
]

VALID_DATES = [
    "20180101",
    "20180102",
    "20181031",
    "20181101",
    "20181215",
    "20181215",
    "20160229",
]
VALID_DATES += ["19700101", "20991231", "00010101", "15821010", "99991231"]
INVALID_DATES = [
    "",
    "20180230",
    "20181301",
    "2018011",
    "201801011",
    "20180101 ",
    "2018-1-1",
    "n/a",
]
INVALID_DATES += ["00000000", "00000101", "２０１８０１０１", "+2018011", "19000229"]

MALFORMED_ORDER_LINES = [
    "",
    ",,,,,,,,,",
    ",,,,,",
    ",,,,",
    "junk",
    '"',
    "no,system,area,user,channel,product,name,fee,date,remark",
    '1,a,R1,"12",app,"P01","one, two",5,20180101,""',
    '1,a,R1,"1""2",app,"P,01",name,5,"20180101"',
    '1,a,R1,"""",app,"""""",name,5,20180101,',
    '1,a,R1,12,app,P01,na"me,5,20180101,',
    '1,a,R1,12,app,"P01"x,name,5,20180101,',
    '1,a,R1,12,app, "P01",name,5,20180101,',
    '1,a,R1,12,app,P01,name,5,20180101,"cut off',
    '1,a,R1,12,app,P01,name,5,20180101,"' + 'long "", ' * 3000 + '"',
    "1,a,R1,12,app,P01,name,5,20180101" + "," * 3000,
]


def make_order_line(user: str, product: str, order_date: str) -> str:
    """Build a well-formed order export line."""
    return f'1,"a",R1,"{user}",app,"{product}",name,5.00,{order_date},""'


def make_label_line(device: str, labels: dict[int, str] | None = None) -> str:
    """Build a label line with only the month, device number and given fields populated."""
    fields = {0: "201812", 50: device, **(labels or {})}
    return ",".join(fields.get(position, "") for position in range(260))


def make_vector_line(code: str, *elements: float) -> str:
    """Build a vector line from the given leading elements, zero-padded to 16 dimensions."""
    return ",".join([code, *map(str, elements), *["0"] * (16 - len(elements))])


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Return rows by dataset name. A hot user and a hot product each get about a third of the orders."""
    rng = random.Random(7)
    order_lines = _assign_sparse_line_ids(rng, _generate_order_lines(rng))
    start = datetime(2018, 1, 8, 23, 59)
    return {
        "order_lines": [
            (line_id, rng.choice(["a.csv", "A.csv", "ü/=", ""]), line)
            for line_id, line in order_lines
        ],
        "order_records": [
            (*row, start + timedelta(minutes=rng.choice([0, 1, 1440, 1441, 500_000])))
            for row in _generate_typed_rows(rng, 900)
        ],
        "catalog_lines": _assign_sparse_line_ids(rng, _generate_catalog_lines(rng)),
        "train_rows": _generate_typed_rows(rng, 420),
        "test_rows": _generate_typed_rows(rng, 70)
        + [("only_in_test", "unknown", "20181201")],
        "label_lines": _assign_sparse_line_ids(rng, _generate_label_lines(rng)),
        "candidate_lines": _assign_sparse_line_ids(rng, _generate_candidate_lines(rng)),
        "vector_lines": _assign_sparse_line_ids(rng, _generate_vector_lines(rng)),
        "excluded_users": [
            (user, None) for user in [None, "", "12", "12", "31", "u1", "nobody"]
        ],
    }


def _assign_sparse_line_ids(
    rng: random.Random, lines: list[str]
) -> list[tuple[int, str]]:
    """Assign increasing line IDs with gaps, then shuffle the rows."""
    rows = [(5 * index + rng.randrange(5), line) for index, line in enumerate(lines)]
    return rng.sample(rows, len(rows))


def _generate_order(rng: random.Random) -> list[str]:
    user = HOT_USER if rng.random() < 1 / 3 else rng.choice([*USER_IDS, ""])
    product = (
        HOT_PRODUCT if rng.random() < 1 / 3 else rng.choice([*PRODUCT_CODES, "", ""])
    )
    return [
        user,
        product,
        rng.choice(VALID_DATES if rng.random() < 0.7 else INVALID_DATES),
    ]


def _generate_typed_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    rows = [
        tuple(
            rng.choice(CSV_EDGE_CASES) if rng.random() < 0.08 else value
            for value in _generate_order(rng)
        )
        for _ in range(n_rows)
    ]
    invalid_date_rows = [("undated", f"P0{n}", "20180101\n") for n in range(1, 7)]
    return (
        rows
        + rows[: n_rows // 10]
        + invalid_date_rows
        + [(None, None, None), ("no_product", None, "")]
    )


def _generate_order_lines(rng: random.Random) -> list[str]:
    well_formed = [make_order_line(*_generate_order(rng)) for _ in range(700)]
    truncated = [line[: rng.randrange(len(line))] for line in well_formed[:60]]
    unquoted = [line.replace('"', "") for line in well_formed[60:120]]
    return (
        well_formed
        + truncated
        + unquoted
        + MALFORMED_ORDER_LINES
        + well_formed[:40]
        + MALFORMED_ORDER_LINES[:3]
    )


def _generate_catalog_lines(rng: random.Random) -> list[str]:
    templates = ['"{}","name",5', "{},name", "{}", '"{}"']
    catalog_codes = PRODUCT_CODES[:-6] * 2
    return [rng.choice(templates).format(code) for code in catalog_codes] + [
        "",
        '"",x',
        ",",
        'ne"ver,x',
    ]


def _generate_label_lines(rng: random.Random) -> list[str]:
    values = ["", "", "0", "00", "1.0", "1", " ", '"', "是", "～", "😀"]
    lines = [
        make_label_line(
            _generate_order(rng)[0],
            {field: rng.choice(values) for field in MODEL_FEATURE_FIELDS},
        )
        for _ in range(60)
    ]
    truncated = [
        ",".join(make_label_line(f"u{n}").split(",")[:n]) for n in (1, 50, 51, 52, 258)
    ]
    return (
        lines
        + truncated
        + [
            "",
            make_label_line(""),
            make_label_line("12"),
            lines[0],
            lines[1] + ",extra,",
        ]
    )


def _generate_candidate_lines(rng: random.Random) -> list[str]:
    lines = [
        ",".join([_generate_order(rng)[0], *rng.choices(pool, k=rng.randrange(40))])
        for pool in ([*PRODUCT_CODES, "", "unknown"], PRODUCT_CODES[:22])
        for _ in range(30)
    ]
    return lines + [
        "",
        ",",
        "12",
        "12,,,",
        ",P01",
        ",unknown",
        "12,P01,,P01,",
        "2,P28",
        lines[0],
    ]


def _generate_vector_lines(rng: random.Random) -> list[str]:
    def make_random_line(code: str) -> str:
        return make_vector_line(
            code, *(round(rng.uniform(-1, 1), 5) for _ in range(16))
        )

    invalid_values = [
        "NaN",
        "Infinity",
        "1e999",
        "",
        "0x1p3",
        "1d",
        "1_0",
        "１",
        "\t1",
        ".",
    ]
    malformed_lines = [
        make_vector_line(f"P{15 + n}", value) for n, value in enumerate(invalid_values)
    ]
    return [
        make_random_line(code) for code in PRODUCT_CODES[:-1] + PRODUCT_CODES[:3]
    ] + [
        *malformed_lines,
        "P25,1,2",
        make_random_line("P26") + ",1",
        "P28,,,",
        make_vector_line("P01"),
        make_vector_line("P02", " +1.5 ", ".5", "5.", "7.01E-4", "-0") + ",,",
        make_vector_line("P03", 1, 2),
        make_vector_line("P04", 1, 2),
        make_random_line(""),
        make_random_line(""),
        "",
    ]
