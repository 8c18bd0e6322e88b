"""Generate random low-cardinality tables in which ties, boundary values and hot keys are common.

All addresses, user names and corrupted lines are synthetic test data.
"""

import random
from datetime import date, timedelta

from tests.support.frames import timestamp_at, write_tables

_CLIENTS = ["10.1.1.1"] * 4 + [
    "10.1.1.2",
    "010.001.002.3",
    "10.200.0.9",
    "11.0.0.1",
    "256.1.1.1",
    "2001:db8::1",
    "ann",
]
_USERS = ["-"] * 12 + ["ann", "Ann", "bo", "10.1.1.2"]
_REQUEST_GAPS = (
    [0] * 40
    + [1] * 20
    + [2, 7, 20, 59, 60, 61] * 5
    + [299, 300, 301, 600, 601, 1799, 1800, 1801, 3600]
)
_ARRIVAL_DELAYS = [0, 1, 5] * 10 + [900, 3599, 3600, 3600.000001, 90000, -30, -9000]
_UTC_OFFSETS = [0] * 6 + [60, 330, -300, -210, 1080, -1080]
_STATUSES = [200] * 8 + [
    204,
    299,
    302,
    399,
    400,
    401,
    403,
    404,
    410,
    499,
    500,
    503,
    599,
    600,
    199,
    "007",
    "0200",
]
_SIZES = [0, 10, 10, 512, 4096, 6_000_000_000, "-", "-7", "+9", "0012"]
_REQUESTS = [
    *(
        f"GET /p/{product}"
        for product in [
            "pen",
            "ink",
            "cap",
            "pad",
            "mug",
            "Mug",
            "thé",
            "bag",
            "",
            "pen?x=1",
        ]
    ),
    *[
        "GET /",
        "GET /basket",
        "GET /checkout",
        "POST /checkout/pay",
        "POST /account/signin",
    ]
    * 2,
    *[
        "get /basket",
        "GET /checkout/pay",
        "GET /a.css",
        "GET /api/1/2/x3",
        "GET /t/12/",
        "GET 7",
        "GET ?only",
    ],
    *(
        f"GET /search{query}"
        for query in [
            "",
            "?q=",
            "?q=Pen+ink",
            "?faq=1&q=%20pen%20%20INK",
            "?q=%C3%89",
            "?q=%C3",
        ]
    ),
]
_REFERRERS = [
    *[
        "-",
        "",
        "https://shop.example/",
        "https://shop.example/p/pen?x#y",
        "https://shop.example/basket",
    ]
    * 3,
    *[
        "HTTP://WWW.Find.test:80/x",
        "https://www.www.find.test",
        "https://www.shop.example/",
    ],
    *["https://", "?x", "app://z"],
]
_CORRUPTIONS = [
    lambda line: None,
    lambda line: " \t",
    lambda line: f" {line}",
    lambda line: line[: len(line) // 2],
    lambda line: line[:-1],
    lambda line: line + line,
    lambda line: line.replace('" "', '"\t"'),
    lambda line: line.replace("/2024:", "/2124:"),
    lambda line: line.replace('1.1" ', '1.1" 9999999999'),
    lambda line: line.replace(" HTTP/1.1", ""),
    lambda line: line.replace("agent", 'a\\"gent\\\\'),
]

_DATES = [
    "2021-02-30",
    "2021/05/06",
    "06/05/2021",
    "0987-01-01",
    "0987-02-30",
    "1969-12-31",
    "2100-01-01",
    "2024-3-9",
]
_CITIES = ["Lyon"] * 6 + ["lyon", "Lyons", "Évry", "EVRY", "Le Mans", "A_B"]
_CITIES += ["UNKNOWN", "INVALID", "𝒩ice", "Ｎice", "Pau"]
_PRODUCTS = ["pen"] * 5 + ["ink", "cap", "pad", "mug", "thé", "bag", "rare"]
_PRICES = [
    "10",
    "10.00",
    "12.5",
    "+8",
    "50",
    "2",
    "50.01",
    "1.99",
    "0",
    "-10",
    "999999999999.50",
] * 4
_EDGE_CASE_PRICES = [
    "12,5",
    "7f",
    ".5",
    "12.",
    "1e2",
    "0x1.8p6",
    "0x10",
    "inf",
    "1.125",
    "1234567890123",
    "n/a",
]


def write(folder, seed=1):
    rng = random.Random(seed)
    sales_rows = _generate_sales_text(rng)
    return write_tables(
        folder,
        access_log=_generate_access_log(rng),
        sales_text=sales_rows,
        sales_resends=_generate_sales_resends(rng),
        robot_reviews=[
            (
                ip,
                rng.choice([True, False, None]),
                timestamp_at(rng.randrange(3) * 7 * 86400),
            )
            for ip in _CLIENTS * 2
        ],
        city_directory=[
            (
                city,
                rng.choice(["North", "South", None]),
                date(rng.choice([2020, 2023, 2024]), 1, 1),
            )
            for city in ["Lyon", "Lyon", "Évry", "Nice", "Pau", "Le Mans"] * 2
        ],
        network_blocks=[
            *[
                ("10.0.0.0/8", "Wide"),
                ("10.1.1.77/24", "Beta"),
                ("10.1.1.0/24", "Alpha"),
                ("10.1.1.2/32", "One"),
            ]
            * 2,
            *[
                ("10.1.2.0/24", None),
                ("010.200.0.0/09", "Padded"),
                ("11.0.0.0/33", "Long"),
                ("11.0/8", "Short"),
            ],
            *[
                ("256.0.0.0/1", "High"),
                ("2001:db8::/32", "Six"),
                ("11.0.0.0/8 ", "Spaced"),
            ],
        ],
    )


def _generate_access_log(rng):
    rows = []
    for _ in range(70):
        ip, second = (
            rng.choice(_CLIENTS),
            rng.choice([0, 0, 1, 7, 8, 9, 30, 44]) * 86400 + rng.randrange(12) * 1800,
        )
        client_profile = [
            rng.sample(_REQUESTS, rng.choice([1, 4, 30])),
            rng.sample(_STATUSES, rng.choice([2, 20])),
        ]
        if rng.random() < 0.2:
            client_profile = [["POST /account/signin"], [401] * 8 + [403, 302, 500]]
        for _ in range(rng.randrange(1, 70)):
            second += rng.choice(_REQUEST_GAPS)
            line = _generate_log_line(rng, ip, second, *map(rng.choice, client_profile))
            log_position = (
                f"web{rng.randrange(3)}",
                rng.randrange(6),
                rng.choice([rng.randrange(1, 400), 640, 1000]),
            )
            rows += [
                (
                    *log_position,
                    timestamp_at(second + rng.choice(_ARRIVAL_DELAYS)),
                    line,
                )
                for _ in range(rng.choice([1] * 9 + [3]))
            ]
    return [
        (line_id, *row)
        for line_id, row in zip(rng.sample(range(-(10**12), 10**12), len(rows)), rows)
    ]


def _generate_log_line(rng, ip, second, request, status):
    offset_minutes = rng.choice(_UTC_OFFSETS)
    utc_offset = f"{'-' if offset_minutes < 0 else '+'}{abs(offset_minutes) // 60:02}{abs(offset_minutes) % 60:02}"
    line = (
        f"{ip} - {rng.choice(_USERS)} [{timestamp_at(second + offset_minutes * 60):%d/%b/%Y:%H:%M:%S} {utc_offset}] "
        f'"{request} HTTP/1.1" {status} {rng.choice(_SIZES)} "{rng.choice(_REFERRERS)}" "agent/1.0"'
    )
    return rng.choice(_CORRUPTIONS)(line) if rng.random() < 0.08 else line


def _generate_sales_text(rng):
    files = [
        [_generate_sales_line(rng) for _ in range(rng.randrange(1, 40))]
        for _ in range(40)
    ]
    files += [
        ["Date city", *reversed(files[0]), ""],
        files[0],
        files[1] + files[1][:1],
        files[2],
        ["date"],
        ["date"],
    ]
    files.append(
        [
            "2024-03-11 Metz pen NaN",
            "2024-03-11 Caen pen -Infinity",
            "x Pau pen Infinity",
        ]
    )
    rows = [
        (file_id, line_no, timestamp_at(rng.randrange(4) * 86400), line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_sales_resends(rng):
    rows = []
    for file_id in rng.sample(range(60), 20):
        for revision in rng.sample(range(1, 5), rng.randrange(1, 4)):
            lines = ["date city product price"] + [
                _generate_sales_line(rng) for _ in range(rng.choice([0, 3, 12]))
            ]
            for line_no, line in list(enumerate(lines, 1)) * rng.choice([1, 2]):
                rows.append(
                    (
                        file_id,
                        revision,
                        line_no,
                        timestamp_at(rng.randrange(9) * 86400),
                        line,
                    )
                )
    return rows


def _generate_sales_line(rng):
    if rng.random() < 0.1:
        return rng.choice(
            [None, "", "\x1a", " DATED 1 2 3", "END", "2024-03-10 Lyon pen 4"]
        )
    sale_date = rng.choice(
        [date(2020, 12, 27), date(2022, 12, 28), date(2024, 3, 6)]
    ) + timedelta(rng.randrange(12))
    tokens = [
        rng.choice(_DATES) if rng.random() < 0.1 else str(sale_date),
        rng.choice(_CITIES),
        rng.choice(_PRODUCTS),
        rng.choice(_PRICES + _EDGE_CASE_PRICES),
    ]
    separator = rng.choice([" "] * 6 + ["  ", "\t", " \x0b"])
    return (
        rng.choice([""] * 6 + ["\x01", " "])
        + separator.join(tokens)
        + rng.choice([""] * 6 + [" note", "\x1a "])
    )
