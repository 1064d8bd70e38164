"""Parsers for stored JSON feed responses, each with a ``feed_id``, a ``fetched_at`` timestamp and a raw ``payload``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from epitally.functions.columns import bind, evaluate_once
from epitally.sources.parsed import ParseResult

FETCH_COLUMNS = ["feed_id", "fetched_at"]

_STRICT_JSON = {"allowSingleQuotes": "false"}


def _parse_payload(schema: DataType) -> Column:
    """Parse the payload with ``schema``, returning null unless it is exactly one JSON value.

    The parser ignores trailing content after the first object. To detect it, the payload is wrapped in an array inside
    an envelope whose last field, a checksum of the payload, is reached only if all preceding text is well formed.
    """
    checksum = F.xxhash64("payload")
    envelope_json = F.concat(
        F.lit('{"body":['),
        "payload",
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    envelope = F.from_json(
        envelope_json,
        StructType().add("body", ArrayType(schema)).add("seal", "long"),
        _STRICT_JSON,
    )
    return bind(
        envelope,
        lambda x: F.when(
            (x["seal"] == checksum) & (F.size(x["body"]) == 1), x["body"][0]
        ),
    )


def _with_parsed_content(feeds_df: DataFrame, content: Column) -> DataFrame:
    """Add the parsed ``content``. Only unreadable payloads keep their text, for the side table."""
    is_malformed = F.col("content").isNull()
    return feeds_df.withColumn("content", evaluate_once(content)).select(
        *FETCH_COLUMNS,
        "content",
        F.when(is_malformed, "unreadable payload").alias("reason"),
        F.when(is_malformed, F.col("payload")).alias("text"),
    )


def parse_record_list(
    feeds_df: DataFrame, array_field: str, record_schema: StructType
) -> ParseResult:
    """Parse ``{array_field: [record, ...]}`` payloads into one row per record, with a 1-based ``record_no``."""
    records = _parse_payload(StructType().add(array_field, ArrayType(record_schema)))[
        array_field
    ]
    parsed_df = (
        _with_parsed_content(feeds_df, records)
        .select(
            *FETCH_COLUMNS,
            "reason",
            "text",
            F.posexplode_outer("content").alias("index", "record"),
        )
        .filter(F.col("record").isNotNull() | F.col("reason").isNotNull())
        .select(
            *FETCH_COLUMNS,
            "reason",
            "text",
            (F.col("index") + 1).alias("record_no"),
            "record.*",
        )
    )
    return ParseResult(
        parsed_df,
        [*FETCH_COLUMNS, "record_no", *record_schema.names],
        [*FETCH_COLUMNS, "text"],
    )


def parse_keyed_series(
    feeds_df: DataFrame, key_column: str, record_schema: StructType
) -> ParseResult:
    """Parse ``{key: [record, ...], ...}`` payloads into one row per record, with the key in ``key_column``."""
    parsed_df = (
        _with_parsed_content(
            feeds_df, _parse_payload(MapType(StringType(), ArrayType(record_schema)))
        )
        .select(
            *FETCH_COLUMNS,
            "reason",
            "text",
            F.explode_outer("content").alias(key_column, "records"),
        )
        .select(
            *FETCH_COLUMNS,
            "reason",
            "text",
            key_column,
            F.explode_outer("records").alias("record"),
        )
        .filter(F.col("record").isNotNull() | F.col("reason").isNotNull())
        .select(*FETCH_COLUMNS, "reason", "text", key_column, "record.*")
    )
    return ParseResult(
        parsed_df,
        [*FETCH_COLUMNS, key_column, *record_schema.names],
        [*FETCH_COLUMNS, "text"],
    )


def reject_records(parsed: ParseResult, condition: Column, reason: str) -> ParseResult:
    """Reject accepted records that match ``condition``, serializing their fields to JSON for the quarantine table."""
    fields = [name for name in parsed.accepted_columns if name not in FETCH_COLUMNS]
    should_reject = F.isnull("reason") & condition
    updated_columns = {
        "text": F.when(should_reject, F.to_json(F.struct(*fields))).otherwise(
            F.col("text")
        ),
        "reason": F.when(should_reject, reason).otherwise(F.col("reason")),
    }
    return replace(parsed, rows=parsed.rows.withColumns(updated_columns))
