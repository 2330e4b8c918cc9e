"""Parse, validate and flatten JSON pages from the supplier API.

A page is `{"count": n, "next": url, "results": [...]}`, and a result is
`{"consumption": kWh, "interval_start": time, "interval_end": time}`. Bodies are parsed as variants
and then cast to the declared schema. This preserves each value's JSON type, so numeric strings can
be distinguished from numbers, and one malformed element does not invalidate the whole page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    json_array_length,
    lit,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from wattledger.operators.readings import has_valid_times, with_parsed_times

PAGE_SCHEMA = "struct<count: variant, next: string, results: array<variant>>"
RESULT_SCHEMA = (
    "struct<consumption: variant, interval_start: string, interval_end: string>"
)

OK = "ok"
BAD_CONSUMPTION = "bad_consumption"
BAD_TIME = "bad_time"
GOOD_PAGE, BAD_PAGE = "good_page", "bad_page"
QUARANTINE_STATUSES = [BAD_PAGE, BAD_CONSUMPTION, BAD_TIME]

_END_OF_BODY_MARKER = "wattledger: end of body"


# Spark's JSON parser rejects very long strings and keys. Strings that long cannot be timestamps or
# URLs, so this pattern truncates them without splitting a character or escape sequence.
_MAX_STRING_LENGTH = 16_384
_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_LONG_STRING_PATTERN = (
    rf'"({_JSON_CHAR_PATTERN}{{0,{_MAX_STRING_LENGTH}}}+){_JSON_CHAR_PATTERN}*+("?)'
)
# A parsed variant is limited to 128 MiB. Bodies below this size in bytes cannot exceed that limit.
_MAX_SAFE_BODY_SIZE = 8 << 20


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add `is_good` and, for valid pages, `results`, `next_url` and `declared_count`.

    A page is valid if its `body` is a JSON object with a `results` array. A valid page that exceeds
    Spark's size limit raises an error instead of being marked invalid. Calls
    `allow_duplicate_json_keys`, which changes the session config.
    """
    allow_duplicate_json_keys(pages_df.sparkSession)
    wrapped_json = _parse_wrapped(col("body"))
    has_end_marker = try_variant_get("_json", "$[1]", "string") == _END_OF_BODY_MARKER
    is_valid = col("_page.results").isNotNull()
    count = col("_page.count")
    is_integer = schema_of_variant(count) == "BIGINT"
    return (
        pages_df.withColumn("_json", wrapped_json)
        .withColumn(
            "_page", when(has_end_marker, try_variant_get("_json", "$[0]", PAGE_SCHEMA))
        )
        .select(
            *pages_df.columns,
            is_valid.alias("is_good"),
            col("_page.results").alias("results"),
            when(is_valid, col("_page.next")).alias("next_url"),
            when(is_valid & is_integer, count.try_cast("bigint")).alias(
                "declared_count"
            ),
        )
    )


def flatten_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per page (`item_no` 0) and one per result (`item_no` from 1).

    `status` is 'good_page' or 'bad_page' for page rows, and 'ok', 'bad_consumption' or 'bad_time'
    for result rows. Invalid records retain their JSON in `text`. Timestamps are returned as raw
    strings, in UTC and in wall-clock time.
    """
    page_placeholder = array(lit(None).cast("variant"))
    page_and_results = coalesce(concat(page_placeholder, "results"), page_placeholder)
    items_df = parse_pages(pages_df).select(
        "page_id",
        "meter_id",
        "fetched_at",
        "is_good",
        when(~col("is_good"), col("body")).alias("bad_body"),
        posexplode_outer(page_and_results).alias("item_no", "item"),
    )

    results_df = items_df.withColumn(
        "result", try_variant_get("item", "$", RESULT_SCHEMA)
    ).withColumns(
        {
            "consumption": _parse_json_number(col("result.consumption")),
            "start_time": col("result.interval_start"),
            "end_time": col("result.interval_end"),
        }
    )
    status = (
        when(~col("is_good"), BAD_PAGE)
        .when(col("item_no") == 0, GOOD_PAGE)
        .when(col("consumption").isNull(), BAD_CONSUMPTION)
        .when(~has_valid_times(), BAD_TIME)
        .otherwise(OK)
    )
    is_invalid_result = col("status").isin(BAD_CONSUMPTION, BAD_TIME)
    return (
        with_parsed_times(results_df)
        .withColumn("status", status)
        .select(
            *(
                "page_id",
                "item_no",
                "meter_id",
                "consumption",
                "start_time",
                "end_time",
            ),
            *("start_utc", "end_utc", "start_wall", "end_wall"),
            col("fetched_at").alias("loaded_at"),
            "status",
            when(is_invalid_result, to_json("item"))
            .otherwise(col("bad_body"))
            .alias("text"),
        )
    )


def _parse_wrapped(body: Column) -> Column:
    """Parse `[body, marker]` as a variant, returning null if the body is not valid JSON.

    Spark stops parsing after the first JSON value. Appending a marker ensures that trailing text
    invalidates the page instead of being silently ignored.
    """

    def wrap(text: Column) -> Column:
        return concat(lit("["), text, lit(f',"{_END_OF_BODY_MARKER}"]'))

    size = octet_length(body)
    truncated = wrap(regexp_replace(body, _LONG_STRING_PATTERN, '"$1$2'))
    is_large_valid_json = (size > _MAX_SAFE_BODY_SIZE) & (
        json_array_length(truncated) == 2
    )
    return coalesce(
        try_parse_json(wrap(body)),
        when(size > _MAX_STRING_LENGTH, try_parse_json(truncated)),
        when(
            is_large_valid_json,
            raise_error("a page is too large to parse; ask for smaller pages"),
        ),
    )


def _parse_json_number(value: Column) -> Column:
    """Cast a variant to double if it is a finite JSON number; otherwise return null."""
    return when(to_json(value).rlike(r"^-?\d"), value.try_cast("double"))
