"""Small input tables covering edge cases. All IDs, texts and corrupt values are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tastemill.schemas import INPUT_TABLES

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 1, 1)

# The last two user IDs sort differently by code point than by UTF-16 code unit.
USER_IDS = [f"U{n}" for n in range(18)] + [
    "u1",
    "U1 ",
    "007",
    "7",
    "nan",
    "",
    "é",
    "\N{FULLWIDTH TILDE}",
    "😋",
]
PRODUCT_IDS = [f"P{n}" for n in range(12)] + ["0042", "42", "p1", "", "U1"]
WORDS = "tea Tea CAFÉ café cafe\N{COMBINING ACUTE ACCENT} 包装 très crisp stale jam rice 3x 😋 <br /> it's".split(
    " "
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "float": pa.float32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

CSV_FILES = {
    "quotes.csv": (
        "Id,ProductId,UserId,ProfileName,Score,Time,Summary,Text\n"
        '1,P1,U1,"J ""Q, X"" Doe",5,10,"",plain\n'
        '2,P2,U1, padded ,4,11,"a,b","two\nlines\r\n\nand a blank one"\n'
        "\n"
        '"3","0042","007","back\\","3.5"," 12 ","""",""""""\n'
        "4,P1,U1,,1,9,,older rating that comes later\n"
        "5,P3,U2,,2,13,,last line without an ending"
    ),
    "reordered.csv": (
        "\N{BYTE ORDER MARK}\r\nTime,Score,UserId,ProductId\r\n\r\n10,2,U1,P1\r\n,4,é,p1\r\n5, -1 ,U1 ,42\r\n"
    ),
    "bad_records.csv": (
        '"UserId","ProductId","Score","Time"\n'
        'U3,P1,5\nU3,P1,5,1,extra\n,P1,5,1\nU3,"",5,1\n,,,\n""\n'
        'U3,P1,,1\nU3,P1,NaN,1\nU3,P1,five,1\nU3,P1,"3,5",1\nU3,P1,Infinity,1\nU3,P1,4f,1\nU3,P1,1e99,1\n'
        "U3,P2,.5,2024-01-01\nU3,P3,4.,1.0\nU3,P4,+4,9223372036854775808\nU3,P5,4e0,-9223372036854775808\n"
    ),
    "lower_case.csv": "userid,productid,score,time\nU4,P1,5,1\n",
    "padded_name.csv": "UserId, ProductId,Score,Time\nU4,P1,5,1\n",
    "header_only.csv": "UserId,ProductId,Score,Time",
    "blank.csv": "\n\r\n",
    "empty.csv": "",
    "null.csv": None,
}
CSV_FILES["resent.csv"] = CSV_FILES["quotes.csv"]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"null",
    b"42",
    b'"U1"',
    b"{}",
    b'[{"UserId": "U1"}]',
    b'{"UserId": "U1", "ProductId": "P',
    b'{"UserId": "U1"} trailing',
    b'{"UserId": "U1"}{"UserId": "U2"}',
    b"{'UserId': 'U1'}",
    b'{"UserId": "U1\xff", "ProductId": "P1", "Score": 4, "Time": 1}',
    b'{"userid": "U1", "Client": {"UserId": "U2"}}',
    b'{"UserId": 7, "ProductId": 42, "Score": 5, "Time": 0}',
    b'{"UserId": 7.5, "ProductId": true, "Score": [4], "Time": {}}',
    b'{"UserId": null, "ProductId": "P1", "Score": 4, "Time": 1}',
    b'{"UserId": "U2", "ProductId": "P1", "Score": NaN, "Time": 1}',
    b'{"UserId": "U2", "ProductId": "P2", "Score": "NaN", "Time": 1}',
    b'{"UserId": "U2", "ProductId": "P3", "Score": "4", "Time": "1"}',
    b'{"UserId": "U2", "ProductId": "P4", "Score": 4.5, "Time": 1.0}',
    b'{"UserId": "U2", "ProductId": "P5", "Score": 4e0, "Time": 9223372036854775808}',
    b'{"UserId": "U2", "ProductId": "P6", "Score": 6, "Time": 9223372036854775807}',
    b'{"UserId": "U2", "ProductId": "P7", "Score": 5, "Time": -1}',
    b' {\n"Time": 86400, "Score": 2.5, "ProductId": "\\u00501", "UserId": "\\ud83d\\ude0b"\n} ',
    b'{"UserId": "only a user"}',
]

EDGE_CASE_JSON_LISTS = [
    None,
    "",
    "[]",
    "null",
    "7",
    '{"item_index":1,"rating":4.5}',
    '[{"item_index":1,"rating":4.5},{"item_in',
    '[{"item_index":1,"rating":4.5}] x',
    "[{'item_index':1}]",
    ' [ {"ProductId":"P3","Score":4.125}, {"ProductId":"unlisted","Score":-0.375}, {} ] ',
    '[{"item_index":999,"ProductId":"P1","rating":1234.5},{"item_index":2},{"item_index":2,"rating":4,"Score":1}]',
]


def make_event_payload(user, product="P1", score=4.0, time=1):
    return json.dumps(
        {"UserId": user, "ProductId": product, "Score": score, "Time": time}
    ).encode()


def build_input_tables():
    """Return the rows for each input table. Timestamps are day-aligned so that they land exactly on boundaries."""
    rng = random.Random(7)

    def random_day():
        return START_TIME + timedelta(days=rng.randrange(28))

    def random_vector(size):
        return [rng.randint(-4, 8) / 4 for _ in range(size)]

    def random_rating():
        score = rng.choice(
            [1.0, 2.0, 3.0, 4.0, 5.0] * 4 + [3.5, 0.0, -1.0, 6.0, NAN, None]
        )
        return (
            rng.choice([*USER_IDS, None]),
            rng.choice([*PRODUCT_IDS, None]),
            score,
            rng.choice([None, 0, 5, 5, 86400]),
        )

    def random_text():
        return rng.choice(
            [None, "", "123", *[" ".join(rng.choices(WORDS, k=2)) + "<br />x"] * 3]
        )

    ratings = [random_rating() for _ in range(260)] + [
        ("U1", "P1", INF, 99999),
        ("loner", "rare", 5.0, 1),
    ]
    ratings += [(f"island{u}", f"isle{p}", 3.0, 1) for u in range(5) for p in range(5)]
    reviews = [
        (review_id, *row, None, None, random_text())
        for review_id, row in enumerate(ratings)
    ]

    payloads = [
        make_event_payload(*random_rating()) for _ in range(150)
    ] + EDGE_CASE_PAYLOADS
    payloads += payloads[::9]
    messages = [
        (n % 3, 2**32 + 2 * n, random_day(), rng.choice([None, b"k"]), payload)
        for n, payload in enumerate(payloads)
    ]

    def random_recommendations_json():
        return json.dumps(
            [
                {"item_index": rng.randrange(30), "rating": rng.randrange(40) / 8}
                for _ in range(3)
            ]
        )

    recommendations = [
        (
            rng.choice(USER_IDS[4:]),
            rng.randrange(4),
            random_day(),
            random_recommendations_json(),
        )
        for _ in range(70)
    ]
    recommendations += [
        (user, 9, random_day(), payload)
        for user, payload in zip(USER_IDS[2:], EDGE_CASE_JSON_LISTS)
    ]
    recommendations += [
        ("7", 9, START_TIME, None),
        ("7", 9, START_TIME, "[]"),
        ("007", 9, START_TIME, "[]"),
        ("007", 1, datetime.max, "[{}]"),
    ]

    padded_ids = ["\tU5\n", "\N{NO-BREAK SPACE}U5\N{IDEOGRAPHIC SPACE}"]
    raw_user_ids = [
        *USER_IDS,
        *USER_IDS,
        None,
        " ",
        *padded_ids,
        "U%",
        "U5' OR ''='",
        "U 5",
    ]
    shared_vector = random_vector(3)
    return {
        "reviews": reviews + reviews[::11],
        "review_files": [
            (name, START_TIME, content) for name, content in CSV_FILES.items()
        ],
        "rating_messages": messages,
        "user_recommendations": recommendations + recommendations[::7],
        "lookup_requests": [
            (request_id, random_day(), raw_user_id)
            for request_id, raw_user_id in enumerate(raw_user_ids)
        ],
        "staged_factors": [(user, "user", random_vector(4)) for user in USER_IDS[::2]]
        + [(product, "item", random_vector(4)) for product in PRODUCT_IDS[::5]],
        "user_vocab": [(user, 3 * index) for index, user in enumerate(USER_IDS[3:])],
        "item_vocab": [
            (product, 2 * index)
            for index, product in enumerate(reversed(PRODUCT_IDS[2:]))
        ],
        "user_factors": [
            (0, [0.0, -0.0, 0.0]),
            *[(3 * index, random_vector(3)) for index in range(2, 26)],
        ],
        "item_factors": [
            (0, [0.0] * 3),
            *[
                (2 * n, shared_vector if n % 3 == 0 else random_vector(3))
                for n in range(2, 17)
            ],
        ],
    }


def to_arrow(table_name, rows):
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, INPUT_TABLES[table_name].split(", "))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(data_dir, tables, part=0):
    """Write one Parquet part file per table under `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow(table_name, rows),
            data_dir / f"{table_name}.parquet" / f"{part}.parquet",
        )
    return str(data_dir)
