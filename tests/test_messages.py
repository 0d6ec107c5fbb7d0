import json
import random

import numpy as np

from tastemill.operators import serving
from tastemill.operators.messages import decode, encode
from tastemill.schemas import RATINGS, STORED_LISTS
from tests.support import assert_same_rows

# Synthetic payload values. Many are deliberately malformed.
IDS = [
    '"U1"',
    '""',
    '" 07 "',
    '"é😋"',
    '"a,b: }"',
    r'"a\"b"',
    r'"a\\"',
    r'"\u0041"',
    '"tab\there"',
    "7",
    "7.5",
    "null",
]
IDS += [
    "1" * 40,
    "9" * 2000,
    "12345678901234567891.0",
    "-0",
    '"7:"',
    '":7"',
    "[1]",
    "{1: 2}",
    json.dumps('"' * 9000),
]
SCORES = [
    "4",
    "4.0",
    "0.1",
    "3.14159265358979312",
    "10",
    "-1",
    "04",
    "4.",
    "4e0",
    "NaN",
    '"4"',
    "true",
]
SCORES += [
    "Infinity",
    "-Infinity",
    "+INF",
    "-NaN",
    '"NaN"',
    '{"a":1,"a":2}',
    "4 5",
    "1e-3",
]
TIMES = [
    "0",
    "1735700000",
    "999999999999999999",
    "9223372036854775808",
    "-1",
    "01",
    "1.0",
    '"1"',
]
PAYLOAD_SUFFIXES = ["}"] * 8 + [
    "}\n",
    "} }",
    "",
    ',"Time": 5}',
    ",}",
    ',"x":[[1],"]}"]}',
]
PAYLOAD_SUFFIXES += [
    '}],"x":[1',
    '}],"closed":true} junk',
    '}],"found":[{}',
    '},"closed":true}',
    "},{}",
    '}"',
]


def only_nan(constant):
    return float(constant if constant == "NaN" else "not JSON")


def reference_parse_payload(payload):
    try:
        event = json.loads(payload.decode(), parse_constant=only_nan)
    except ValueError:
        return False, None, None, None, None
    user, product = (
        str(event[key]) if type(event[key]) in (str, int) else None
        for key in ("UserId", "ProductId")
    )
    score, timestamp = event["Score"], event["Time"]
    return (
        True,
        user,
        product,
        float(np.float32(score)) if type(score) in (int, float) else None,
        timestamp if type(timestamp) is int and timestamp < 2**63 else None,
    )


def test_decode_matches_json_parser_on_valid_and_malformed_payloads(spark):
    rng = random.Random(3)

    def sample_value(values):
        return rng.choice(values[: rng.choice([3, 5, len(values)])])

    def make_payload():
        padding = rng.choice(["", " ", " ", "  "])
        fields = {
            "UserId": sample_value(IDS),
            "ProductId": sample_value(IDS),
            "Score": sample_value(SCORES),
            "Time": sample_value(TIMES),
        }
        body = f",{padding}".join(
            f'"{name}":{padding}{value}' for name, value in fields.items()
        )
        return (
            ("{" + body + rng.choice(PAYLOAD_SUFFIXES))
            .encode()
            .replace(b"U1", rng.choice([b"U1"] * 9 + [b"U\xff"]))
        )

    payloads = [make_payload() for _ in range(3000)]
    rows = decode(
        spark.createDataFrame([(payload,) for payload in payloads], "payload binary")
    ).collect()
    assert_same_rows(
        rows, [(payload, *reference_parse_payload(payload)) for payload in payloads]
    )


def test_bulk_and_single_lookups_agree_on_malformed_json(spark):
    # Synthetic recommendation lists with deliberately malformed JSON.
    entry = '{"item_index":1,"rating":4.5}'
    invalid = [
        f'[{entry}]],"x":[',
        f'[{entry}]],"closed":true}} junk',
        f'[]],"found":[[{entry}]',
        f"[{entry}],[]",
    ]
    invalid += [
        f'[{entry}],"closed":true}}',
        '[{"rating":NaN}]',
        "",
        "[",
        f"[{entry}] x",
    ]
    expected = dict.fromkeys(invalid, "invalid_json") | dict.fromkeys(
        ['{"a":[],"b":1}', "null", '"]}"'], "empty"
    )
    expected[f'[{entry},{{"item_index":2,"tags":[],"x":[1]}}] '] = "success"
    texts = list(expected)
    lists_df = spark.createDataFrame(
        [(str(n), 0, None, text) for n, text in enumerate(texts)], STORED_LISTS
    )
    responses_df = serving.answer_requests(
        lists_df.selectExpr("int(user_id) AS request_id", "user_id AS typed_id"),
        lists_df,
    )
    assert {
        texts[row.request_id]: row.status for row in responses_df.collect()
    } == expected
    assert {
        text: serving.build_response(lists_df, str(n))["status"]
        for n, text in enumerate(texts)
    } == expected


def test_ratings_encode_decode_round_trip(spark):
    ratings = [
        ("U1", "P1", 4.5, 1),
        ('a"b\\', "\n\t", -1.0, -(2**63)),
        ("", "007", 1e-9, 0),
        ("😋", " é ", 3e38, None),
    ]
    df = spark.createDataFrame(ratings, RATINGS)
    assert decode(encode(df)).select(*df.columns).collect() == df.collect()
