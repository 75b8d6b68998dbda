"""Tests for fault rule thresholds and audits of inconsistent stored labels."""

import math
from datetime import datetime, timedelta

import pytest
from millrace.operators import validation
from millrace.plans import data_checks
from tests.support import (
    INF,
    VALID_READING,
    assert_rows,
    create_data_dir,
    make_table_df,
)

LABEL_THRESHOLDS = [
    ("temperature", 100, INF, "Overheating"),
    ("pressure", 200, INF, "Pressure Issue"),
    *((f"vibration_{axis}", 0.2, INF, "Vibration Issue") for axis in "xyz"),
    ("oil_level", 5, -INF, "Low Oil Level"),
    ("tablet_weight", 0.5, -INF, "Tablet Weight Issue"),
    ("tablet_weight", 1.5, INF, "Tablet Weight Issue"),
    ("tablet_thickness", 2, -INF, "Tablet Thickness Issue"),
    ("tablet_thickness", 4, INF, "Tablet Thickness Issue"),
    ("tooling_wear", 0.1, INF, "Tooling Wear Issue"),
]


@pytest.fixture
def reviewed(spark):
    """Return synthetic reviews: five of an overheating, low-oil reading and three of a normal one.

    The first two reviews in each group are labelled correctly.
    """
    contexts = [
        "Overheating; Low Oil Level",
        "\tLow Oil Level\xa0;;Overheating;Overheating",
        None,
    ]
    contexts += ["Overheating, Low Oil Level", "overheating; Low Oil Level"]
    faulty_reading = VALID_READING | {"temperature": 120, "oil_level": 1}
    rows = [
        faulty_reading | {"review_id": i, "context": context}
        for i, context in enumerate(contexts)
    ]
    rows += [
        VALID_READING | {"review_id": 5 + i, "context": context}
        for i, context in enumerate([None, " ; ", "Belt"])
    ]
    return make_table_df(spark, "reviewed_readings", rows)


def test_step_check_measures_intervals_across_days_and_dst_changes(spark, tmp_path):
    hours = {1: [0, 6, 12, 18, 24, 30], 2: [0, 6, 6, 11.5, 100], 3: [5], None: [0]}
    timestamps = [
        (press_id, datetime(2025, 3, 8, 18) + timedelta(hours=hour))
        for press_id in hours
        for hour in hours[press_id]
    ]
    rows = [
        {"reading_id": i, "press_id": press_id, "reading_ts": ts}
        for i, (press_id, ts) in enumerate([*timestamps, (1, None)])
    ]
    assert_rows(
        data_checks.press_step_check(
            spark, create_data_dir(tmp_path, press_readings=rows[::-1] + rows[:3])
        ),
        [
            (1, 6, 6, 5, 0, 0, 21_600, True),
            (2, 5, 4, 1, 1, 1, 318_600, False),
            (3, 1, 1, 0, 0, 0, None, True),
        ],
    )


def test_failed_checks_raise_in_strict_mode(spark, tmp_path, small_dir):
    pairs = [
        {"pair_id": i, "split_name": name, "pair_label": 1}
        for i, name in enumerate(["train", "validation", "test"])
    ]
    valid_dir = create_data_dir(
        tmp_path,
        press_readings=[VALID_READING | {"reading_id": 1}],
        sentence_pairs=pairs,
    )
    for check in (data_checks.press_not_null_checks, data_checks.pair_split_checks):
        check(spark, valid_dir, strict=True)
        with pytest.raises(validation.CheckFailed):
            check(spark, small_dir, strict=True)


def test_check_table_validates_column_order_types_and_presence(spark):
    df = spark.range(20).selectExpr("id", "id AS n", "1D AS x")
    schema = {"n": "bigint", "x": "double"}
    data_checks.check_table(df, "id", schema, strict=True)
    for bad_schema in (
        dict(reversed(schema.items())),
        schema | {"x": "float"},
        {"n": "bigint"},
        schema | {"y": "double"},
    ):
        with pytest.raises(validation.CheckFailed):
            data_checks.check_table(df, "id", bad_schema, strict=True)


def test_check_table_detects_nulls_in_wide_table(spark):
    df = spark.range(15).selectExpr(
        "id", *(f"nullif(id, {i - 62}) AS c{i}" for i in range(65))
    )
    report_df = data_checks.check_table(df, "id", dict(df.drop("id").dtypes))
    assert_rows(
        report_df.filter("NOT success").select("column_name", "n_missing"),
        [("c62", 1), ("c63", 1), ("c64", 1)],
    )
