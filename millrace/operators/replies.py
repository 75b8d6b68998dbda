"""Parse a language model's raw replies into typed press readings, entirely within the JVM."""

from pyspark.sql import DataFrame

from millrace import press
from millrace.functions.sql import all_of, columns, quoted
from millrace.functions.strict_json import (
    contains_records,
    is_json,
    is_present,
    parse_json_objects,
    typed_value,
)

MAX_TRIES = 3

_OBJECTS = parse_json_objects("reply_text", press.EXTERNAL_NAMES.values())
_STATUS = f"""CASE WHEN http_status IS DISTINCT FROM 200 THEN 'call_failed'
    WHEN NOT {is_json("reply_text")} THEN 'not_json'
    WHEN NOT {contains_records("reply_text")} THEN 'wrong_shape' ELSE 'ok' END"""


def parse_status(replies_df: DataFrame) -> DataFrame:
    """Return each reply's parse status and its total and complete record counts.

    Rows are deduplicated after parsing, so the reply text is never shuffled.
    """
    is_complete = all_of(
        is_present(f"record.{quoted(key)}") for key in press.EXTERNAL_NAMES.values()
    )
    return (
        replies_df.selectExpr(
            "reply_id", "request_id", "reply_text", f"{_STATUS} AS parse_status"
        )
        .selectExpr(
            "* EXCEPT (reply_text)",
            f"if(parse_status = 'ok', {_OBJECTS}, array()) AS records",
        )
        .selectExpr(
            "* EXCEPT (records)",
            "size(records) AS n_records",
            f"size(filter(records, record -> {is_complete})) AS n_complete",
        )
        .distinct()
    )


def select_first_valid_reply(
    replies_df: DataFrame, max_attempts: int = MAX_TRIES
) -> DataFrame:
    """Return one row per request with the ``reply_text`` of its first valid attempt, or null if there is none."""
    is_valid = f"attempt_no BETWEEN 1 AND {max_attempts} AND {_STATUS} = 'ok'"
    candidate = f"if({is_valid}, struct(attempt_no, reply_id, reply_text), NULL)"
    candidates_df = replies_df.selectExpr("request_id", f"{candidate} AS usable")
    return candidates_df.groupBy("request_id").agg(
        *columns(reply_text="min(usable).reply_text")
    )


def parse_reply_records(valid_replies_df: DataFrame) -> DataFrame:
    """Return one reading per JSON object in ``reply_text``. A missing or invalid value nulls only that field."""
    value_exprs = (
        f"{typed_value(f'record.{quoted(press.EXTERNAL_NAMES[name])}', data_type)} AS {name}"
        for name, data_type in press.VALUE_TYPES.items()
    )
    records_df = valid_replies_df.selectExpr(
        "request_id", f"posexplode({_OBJECTS}) AS (record_no, record)"
    )
    return records_df.selectExpr("request_id", "record_no", *value_exprs)
