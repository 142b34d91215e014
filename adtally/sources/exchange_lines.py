"""Parse JSON messages from ad exchanges, one impression per line."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from adtally.functions.json_text import as_integer, as_text, parse_struct
from adtally.functions.times import utc_date
from adtally.sources.tables import IMPRESSION_COLUMNS

MESSAGE_FIELDS = tuple(name for name in IMPRESSION_COLUMNS if name != "partition_date")

OK = "ok"


def parse_lines(
    lines_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add ``status``, ``partition_date`` and one typed column per field. Supports streaming.

    ``status`` is the first of the following that applies:

    * ``malformed``: the line is not exactly one valid JSON object;
    * ``bad_type``: a numeric field is neither null nor a 64-bit integer;
    * ``no_time``: ``request_unixtime``, which ``fields`` must include, is null or missing;
    * ``ok``: the line is valid. Field columns are populated only for these rows.

    A non-string value in a string field is kept as compact JSON with its original number
    formatting. The last duplicate key takes precedence, and unrequested fields are ignored.
    """
    int_fields = [name for name in fields if IMPRESSION_COLUMNS[name] == "bigint"]
    message = col("_message")
    values = {
        name: (as_integer if name in int_fields else as_text)(message[name])
        for name in fields
    }
    type_mismatches = [
        values[name].isNull() & message[name].isNotNull() for name in int_fields
    ]
    status = (
        when(message.isNull(), "malformed")
        .when(reduce(operator.or_, type_mismatches), "bad_type")
        .when(message["request_unixtime"].isNull(), "no_time")
        .otherwise(OK)
    )
    # The generator blocks predicate pushdown, so downstream filters cannot re-parse the JSON.
    parsed_message = explode(array(parse_struct("line", fields)))
    return (
        lines_df.withColumn("_message", parsed_message)
        .withColumns(
            {"status": status, "partition_date": utc_date("received_unixtime")}
        )
        .withColumns(
            {name: when(col("status") == OK, value) for name, value in values.items()}
        )
        .drop("_message")
    )


def require_request_id(parsed_df: DataFrame) -> DataFrame:
    """Flag valid lines as ``no_request_id`` if they lack the ID needed for deduplication."""
    is_missing_id = (col("status") == OK) & col("request_id").isNull()
    return parsed_df.withColumn(
        "status", when(is_missing_id, "no_request_id").otherwise(col("status"))
    )
