"""Validate captured exchange API responses and extract the index members they list.

A capture is the set of pages requested for one index at one time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    map_entries,
    posexplode,
    reverse,
    size,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructType

from basketlake.functions import json_text
from basketlake.functions.days import day_keys_from_date, truncate_to_hour
from basketlake.functions.evaluation import evaluate_once, let
from basketlake.functions.responses import request_failed
from basketlake.operators.joins import lookup_join
from basketlake.schemas import (
    API_MEMBER_SCHEMA,
    INDEX,
    MEMBER_FIELDS,
    RAW_SCHEMA,
    RAW_COLUMNS,
)

CAPTURE_KEYS = (INDEX, "captured_at")
OUTCOMES = ("ok", "empty", "malformed", "http_error")


def with_outcome(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``outcome``, ``status_code`` and ``member_count``."""
    body = col("body")
    failed = request_failed(col("http_status"))
    results_length = coalesce(json_text.json_length(body, "results"), lit(0))
    count_if_valid = evaluate_once(
        when(~failed & json_text.is_valid_json(body), results_length)
    )
    member_count = col("_members")
    outcome = (
        when(failed, "http_error")
        .when(member_count.isNull(), "malformed")
        .when(member_count > 0, "ok")
        .otherwise("empty")
    )
    return payloads.withColumn("_members", count_if_valid).select(
        *payloads.columns,
        outcome.alias("outcome"),
        when(member_count > 0, 200)
        .when(member_count == 0, 404)
        .otherwise(500)
        .alias("status_code"),
        coalesce(member_count, lit(0)).alias("member_count"),
    )


def is_usable() -> Column:
    """Return whether a row from ``with_outcome`` lists any members."""
    return col("outcome") == "ok"


def outcome_report(classified: DataFrame) -> DataFrame:
    """Select the key and outcome columns from ``with_outcome``, omitting the response body."""
    return classified.select(
        "payload_id", *CAPTURE_KEYS, "outcome", "status_code", "member_count"
    )


def filter_well_formed(payloads: DataFrame) -> DataFrame:
    """Keep successful responses with valid JSON, whether or not they list members."""
    succeeded = ~request_failed(col("http_status"))
    return payloads.filter(succeeded & json_text.is_valid_json(col("body")))


def _explode_members(valid_payloads: DataFrame) -> DataFrame:
    records = json_text.json_records(
        json_text.quote_numbers(col("body")), "results", API_MEMBER_SCHEMA
    )
    exploded = valid_payloads.select(
        "payload_id", *CAPTURE_KEYS, posexplode(records).alias("place", "member")
    )
    return exploded.select(
        "payload_id",
        (col("place") + 1).alias("member_no"),
        *CAPTURE_KEYS,
        *(
            col("member")[field].alias(name)
            for field, name in zip(MEMBER_FIELDS, RAW_COLUMNS)
        ),
    )


def flatten(payloads: DataFrame) -> DataFrame:
    """Flatten usable payloads to one row per member, keeping declared fields as raw strings."""
    return _explode_members(filter_well_formed(payloads))


def to_raw_rows(valid_payloads: DataFrame) -> DataFrame:
    """Convert well-formed payloads to raw member rows, with day keys from the capture date."""
    return (
        _explode_members(valid_payloads)
        .withColumns(day_keys_from_date(col("captured_at")))
        .select(RAW_SCHEMA.names)
    )


def latest_captures(usable_payloads: DataFrame) -> DataFrame:
    """Return each page's last-attempt ``payload_id`` for the latest capture per index and day."""
    pages = usable_payloads.groupBy(*CAPTURE_KEYS, "page_number").agg(
        F.max("payload_id").alias("payload_id")
    )
    day = col("captured_at").cast("date").alias("day")
    latest = usable_payloads.groupBy(INDEX, day).agg(
        F.max("captured_at").alias("captured_at")
    )
    return lookup_join(pages, latest, CAPTURE_KEYS, "left_semi")


def capture_completeness(payloads: DataFrame) -> DataFrame:
    """Compare each capture's received page and member counts with the totals the API reports."""

    def get_reported_total(field_name: str) -> Column:
        pagination_schema = StructType().add(field_name, LongType())
        return json_text.json_field(col("body"), "page", pagination_schema)[field_name]

    totals = get_reported_total("totalPages").alias("pages"), get_reported_total(
        "totalRecords"
    ).alias("members")
    page = when(is_usable(), struct("payload_id", "member_count", *totals))
    classified = with_outcome(payloads).withColumn("page", evaluate_once(page))
    pages = classified.groupBy(*CAPTURE_KEYS, "page_number").agg(
        count("*").alias("tries"), F.max("page").alias("kept")
    )
    captures = pages.groupBy(*CAPTURE_KEYS).agg(
        F.sum("tries").alias("payload_count"),
        count("kept").alias("pages_received"),
        coalesce(F.sum("kept.member_count"), lit(0)).alias("members_received"),
        F.max("kept.pages").alias("pages_expected"),
        F.max("kept.members").alias("members_expected"),
    )
    has_all_pages = col("pages_received").eqNullSafe(col("pages_expected"))
    has_all_members = col("members_received").eqNullSafe(col("members_expected"))
    return captures.withColumn("complete", has_all_pages & has_all_members)


def field_drift(payloads: DataFrame) -> DataFrame:
    """Report schema drift as present, absent, null and non-string counts per day and field."""
    # With string values cleared, most of a day's members are identical, so group before parsing.
    elements = json_text.json_elements(
        json_text.clear_string_values(col("body")), "results"
    )
    shapes = (
        filter_well_formed(payloads)
        .select(
            col("captured_at").cast("date").alias("capture_date"),
            explode(elements).alias("shape"),
        )
        .filter(col("shape").startswith("{"))
        .groupBy("capture_date", "shape")
        .agg(count("*").alias("members"))
    )
    fields = shapes.select("*", inline(_last_value_of_each_field(col("shape"))))

    def count_members_if(condition: Column) -> Column:
        return F.sum(when(condition, col("members")).otherwise(0))

    field_counts = fields.groupBy("capture_date", col("key").alias("field_name")).agg(
        F.sum("members").alias("present_count"),
        count_members_if(col("value").isNull()).alias("null_count"),
        count_members_if(col("value") != "").alias("non_text_count"),
    )
    daily_totals = shapes.groupBy("capture_date").agg(
        F.sum("members").alias("all_members")
    )
    return lookup_join(field_counts, daily_totals, ["capture_date"]).select(
        "capture_date",
        "field_name",
        col("field_name").isin(*MEMBER_FIELDS).alias("declared"),
        "present_count",
        (col("all_members") - col("present_count")).alias("absent_count"),
        "null_count",
        "non_text_count",
    )


def _last_value_of_each_field(json_object: Column) -> Column:
    def keep_last(entries: Column) -> Column:
        reversed_keys = reverse(entries["key"])
        return F.filter(
            entries,
            lambda entry, i: (
                array_position(reversed_keys, entry["key"]) == size(entries) - i
            ),
        )

    return let(map_entries(from_json(json_object, "map<string,string>")), keep_last)


def hourly_health(payloads: DataFrame) -> DataFrame:
    """Count payloads per clock hour and outcome. Supports batch and streaming input."""
    hour = truncate_to_hour(col("captured_at")).alias("hour_start")
    outcome_counts = [
        count_if(col("outcome") == name).alias(f"{name}_count") for name in OUTCOMES
    ]
    return (
        with_outcome(payloads)
        .groupBy(hour)
        .agg(
            count("*").alias("payload_count"),
            *outcome_counts,
            F.sum("member_count").alias("member_total"),
        )
    )
