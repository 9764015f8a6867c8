"""Parse the tracker's JSON lines against the event schema. Invalid lines get a status instead of raising."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.dates import EPOCH, add_seconds, utc_literal
from liftboard.functions.ids import null_to_sentinel
from liftboard.sources.schemas import EVENT_COLUMNS, EVENT_ID_COLUMNS
from liftboard.vocabulary import NIL_UUID

STATUS_OK = "ok"
REQUIRED_FIELDS = (
    "event_id",
    "event_timestamp",
    "section",
    "event_type",
    "user_type",
    "is_registered",
)
MAX_EPOCH_SECONDS = 2**32 - 1

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Read these fields as variants to preserve the JSON type: validation must distinguish 1 from "1".
_TYPED_FIELDS = (*EVENT_ID_COLUMNS, "event_timestamp", "is_registered")
_SENTINEL_FIELD = "event_id"


def _parse_with_sentinels(payload: Column, variant_fields: Sequence[str]) -> Column:
    """Parse the payload as the middle element of a JSON array, between two sentinels derived from its hash.

    Spark's parser stops after the first value and ignores trailing content. With this wrapping, anything other than
    a single object yields an extra element, a syntax error, or a missing sentinel. Sentinels reuse an event field
    to avoid reserving another field name.
    """
    sentinel = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":'), F.xxhash64(payload), F.lit("}")
    )
    wrapped_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        payload,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    fields_ddl = ", ".join(
        f"{name} {'variant' if name in variant_fields else 'string'}"
        for name in EVENT_COLUMNS
    )
    return F.from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed(parsed_col: str) -> str:
    sentinel_checks = (
        f"try_cast(get({parsed_col}.items, {index}).{_SENTINEL_FIELD} AS BIGINT) = xxhash64(payload)"
        for index in (0, 2)
    )
    is_single_object = (
        f"size({parsed_col}.items) = 3 AND get({parsed_col}.items, 1) IS NOT NULL"
    )
    return f"(({parsed_col}.error IS NULL AND {is_single_object} AND {' AND '.join(sentinel_checks)}) IS TRUE)"


def _parse_event_timestamp() -> Column:
    """Parse a timestamp given in the tracker's format or as integer epoch seconds. Return null if invalid."""
    raw_value = F.col("event_timestamp")
    json_type = F.col("event_timestamp_kind")
    seconds = raw_value.try_cast("long")
    is_epoch = (json_type == "BIGINT") & seconds.between(0, MAX_EPOCH_SECONDS)
    return F.when(is_epoch, add_seconds(utc_literal(EPOCH), seconds)).when(
        raw_value.rlike(_TIMESTAMP_PATTERN), raw_value.try_cast("timestamp_ntz")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the event columns, which are null unless the status is ``ok``.

    The other statuses, in order of precedence, are ``malformed`` (not exactly one JSON object),
    ``missing_field`` and ``bad_value``. Missing optional ids default to the nil UUID sentinel.
    """
    parsed = lines.withColumn(
        "parsed", _parse_with_sentinels(F.col("payload"), _TYPED_FIELDS)
    )
    parsed = parsed.withColumn("typed", F.expr(_is_well_formed("parsed")))
    # Variants reject objects with duplicate keys. Reparse failed lines as strings to distinguish that from bad syntax.
    parsed = parsed.withColumn(
        "retried", _parse_with_sentinels(F.when(~F.col("typed"), F.col("payload")), ())
    )
    flattened = parsed.selectExpr(
        *lines.columns,
        "typed",
        f"typed OR {_is_well_formed('retried')} AS well_formed",
        *(
            f"IF(typed, CAST(get(parsed.items, 1).{name} AS STRING), get(retried.items, 1).{name}) AS {name}"
            for name in EVENT_COLUMNS
        ),
        *(
            f"schema_of_variant(get(parsed.items, 1).{name}) AS {name}_kind"
            for name in _TYPED_FIELDS
        ),
    )
    bad_value_conditions = [
        "NOT typed",
        "event_time IS NULL",
        "is_registered_kind != 'BIGINT' OR is_registered NOT IN ('0', '1')",
        *(
            f"{name} IS NOT NULL AND ({name}_kind != 'STRING' OR length({name}) != {len(NIL_UUID)})"
            for name in EVENT_ID_COLUMNS
        ),
    ]
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(reduce(or_, map(F.isnull, REQUIRED_FIELDS)), "missing_field")
        .when(reduce(or_, map(F.expr, bad_value_conditions)), "bad_value")
        .otherwise(STATUS_OK)
    )
    output_cols = {
        **{name: F.col(name) for name in EVENT_COLUMNS},
        **{name: null_to_sentinel(F.col(name)) for name in EVENT_ID_COLUMNS},
        "event_timestamp": F.col("event_time"),
        "is_registered": F.col("is_registered").try_cast("int"),
    }
    validated = flattened.withColumn("event_time", _parse_event_timestamp()).withColumn(
        "status", status
    )
    is_valid = F.col("status") == STATUS_OK
    return validated.select(
        *lines.columns,
        "status",
        *(F.when(is_valid, value).alias(name) for name, value in output_cols.items()),
    )
