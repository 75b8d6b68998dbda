"""Tests comparing the scalar SQL helpers with their plain Python equivalents."""

import json
import math
import unicodedata

import numpy as np
import pytest
from hypothesis import settings

from millrace.functions import text
from millrace.functions.numeric import is_finite_vector
from millrace.functions.sql import literal, quoted
from millrace.functions.strict_json import contains_records, is_json
from millrace.runtime import create_small_dataframe
from tests.support import INF, NAN, assert_rows


def test_literals_and_quoted_identifiers_round_trip(spark):
    values = [
        "",
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "%_\\%",
        "--",
        -(2**63),
        2**63 - 1,
    ]
    values += [-0.1, 5e-324, INF, NAN, True, ["a", "b"]]
    df = spark.range(1).selectExpr(
        *(
            f"{literal(value)} AS {quoted(f'a `b`.{i}')}"
            for i, value in enumerate(values)
        )
    )
    assert df.columns[0] == "a `b`.0"
    assert_rows(df, [tuple(values)], tolerance=0)


def test_white_space_matches_unicode_property():
    separators = {
        chr(code) for code in range(0x3100) if unicodedata.category(chr(code))[0] == "Z"
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def _count_significant_digits(number: str) -> int:
    return len(number.replace("-", "").replace(".", "").strip("0"))


def test_is_finite_vector_checks_length_and_elements(spark):
    vectors = [
        [1, 2],
        None,
        [],
        [1],
        [1, 2, 3],
        [1, None],
        [None, None],
        [NAN, 1],
        [1, INF],
        [-INF, 1],
    ]
    df = create_small_dataframe(spark, enumerate(vectors), "no int, v array<float>")
    assert_rows(
        df.selectExpr("no", is_finite_vector("v", 2)),
        [(i, i == 0) for i in range(len(vectors))],
    )


def _check_json_in_python(response: str) -> tuple[bool, bool]:
    try:
        value = json.loads(response, parse_constant=lambda constant: math.sqrt(-1))
    except (ValueError, TypeError):
        return False, False
    items = value if isinstance(value, list) else [value]
    return True, {type(item) for item in items} == {dict}


def test_json_validation_matches_python_parser(spark):
    # Synthetic responses, most of them intentionally malformed.
    valid_json = ' [{"a": 1.5e3, "b": "x\\"y\\u00e9", "c": [null, {"d": true}]}, {}]\n'
    responses = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        valid_json[:pos] + valid_json[pos + 1 :] for pos in range(len(valid_json))
    ]
    responses += [
        None,
        "null",
        "3",
        '"ok"',
        "[]",
        "[1]",
        "[{}, null]",
        '[{}, ""]',
        "[[{}]]",
        '{"a":1,"a":2}',
        "{} {}",
        "{},{}",
    ]
    responses += [
        '{"a":1,}',
        "[{},]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        "{} thanks",
        "{}] [",
        "{},1]",
        "\xa0{}",
    ]
    responses += ["```json\n{}\n```", "{} // done", '{"a":Infinity}', "{a:1}"]
    df = create_small_dataframe(spark, enumerate(responses), "no int, t string")
    assert_rows(
        df.selectExpr(
            "no", is_json("t"), f"{is_json('t')} AND {contains_records('t')}"
        ),
        [(i, *_check_json_in_python(response)) for i, response in enumerate(responses)],
    )
