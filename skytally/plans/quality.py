"""Data quality checks for the feed and the ingested tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_to,
    parse_iso,
)
from skytally.functions.envelope import decode_envelopes
from skytally.functions.values import is_present, null_if_missing, to_finite_double
from skytally.operators.sequences import (
    bucket_index,
    with_previous_row,
    with_running_total,
)
from skytally.plans.observations import DESTINATION, ORIGIN, nullify_markers
from skytally.schemas import DIMENSION_SCHEMAS, FLIGHT, FLIGHT_FIELDS, select_fields
from skytally.sources.storage import materialize

NUMERIC_FIELDS = (
    "latitude",
    "longitude",
    "heading",
    "altitude",
    "ground_speed",
    "on_ground",
    "vertical_speed",
)


def flight_field_profile(flights: DataFrame) -> DataFrame:
    """Profile each flight field: nulls, missing-value markers, cardinality, maximum length and invalid numbers.

    All fields are profiled in a single scan, and each distinct value is evaluated once.
    """
    string_values = F.array(*(F.col(name).cast("string") for name in FLIGHT_FIELDS))
    value_counts = (
        flights.select(F.posexplode(string_values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    # Add a zero-count row per field so that every field appears even when the table is empty.
    placeholders = flights.sparkSession.range(
        0, len(FLIGHT_FIELDS), numPartitions=1
    ).selectExpr("id", "NULL", "0")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_numeric_field = F.col("field").isin(*NUMERIC_FIELDS)
    is_invalid_number = F.when(
        is_numeric_field & is_present("value"), to_finite_double("value").isNull()
    )
    return (
        value_counts.union(placeholders)
        .withColumn(
            "field", F.get(F.lit(list(FLIGHT_FIELDS)), F.col("place").cast("int"))
        )
        .groupBy("field")
        .agg(
            count_rows_where(F.col("value").isNull()).alias("nulls"),
            count_rows_where(~is_present("value")).alias("markers"),
            F.count(null_if_missing("value")).alias("distinct_values"),
            F.max(F.length(null_if_missing("value"))).alias("max_length"),
            F.when(is_numeric_field, count_rows_where(is_invalid_number)).alias(
                "not_numeric"
            ),
        )
    )


def unmatched_codes(
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    aircraft_types: DataFrame,
) -> DataFrame:
    """Return observed codes missing from their dimension table, with counts of affected observations and flights."""
    dimension_keys = {
        ORIGIN: airports.select("iata"),
        DESTINATION: airports.select("iata"),
        "airline_iata": airlines.select("code"),
        "airline_icao": airlines.select("icao"),
        "aircraft_code": aircraft_types.select("aircraft_code"),
    }
    known_codes = reduce(
        DataFrame.union,
        (
            codes.toDF("code").withColumn("field", F.lit(name))
            for name, codes in dimension_keys.items()
        ),
    )
    observed_codes = flights.unpivot("id", list(dimension_keys), "field", "code").where(
        is_present("code")
    )
    return (
        observed_codes.join(known_codes.distinct(), ["field", "code"], "left_anti")
        .groupBy("field", "code")
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct(null_if_missing("id")).alias("flights"),
        )
    )


def dimension_key_conflicts(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Return duplicate dimension keys and the number of observations that would fan out in a join on each."""
    conflicts = _find_duplicate_keys(airports, "airports", "iata").union(
        _find_duplicate_keys(airlines, "airlines", "icao")
    )
    foreign_keys = [("airlines", F.col("airline_icao")), ("airports", F.col(ORIGIN))]
    foreign_keys.append(("airports", F.nullif(F.col(DESTINATION), F.col(ORIGIN))))
    keys = F.array(
        *(
            F.struct(F.lit(name).alias("dimension"), code.alias("code"))
            for name, code in foreign_keys
        )
    )
    key_counts = (
        flights.select(F.inline(keys))
        .groupBy("dimension", "code")
        .agg(F.count("*").alias("observations"))
    )
    return conflicts.join(key_counts, ["dimension", "code"], "left").fillna(
        {"observations": 0}
    )


def _find_duplicate_keys(dimension: DataFrame, name: str, key: str) -> DataFrame:
    rows = nullify_markers(dimension, key).drop("ord")
    return (
        rows.groupBy(F.col(key).alias("code"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*rows.columns)).alias("versions"),
        )
        .where(F.col("row_count") > 1)
        .select(F.lit(name).alias("dimension"), "*")
    )


def shared_transponder_addresses(flights: DataFrame) -> DataFrame:
    """Return addresses shared by multiple registrations, for which per-aircraft metrics mix different airframes."""
    registration_counts = (
        nullify_markers(flights, "icao_24bit", "registration")
        .groupBy("icao_24bit", "registration")
        .count()
    )
    return (
        registration_counts.groupBy("icao_24bit")
        .agg(
            F.count("*").alias("registrations"),
            F.sum("count").alias("observations"),
            F.min(F.struct(-F.col("count"), "registration"))["registration"].alias(
                "main_registration"
            ),
            (F.max("count") / F.sum("count")).alias("main_share"),
        )
        .where(F.col("registrations") > 1)
    )


def dimension_publications(
    messages: DataFrame, max_missing_share: float = 0.1
) -> DataFrame:
    """Return the size of each snapshot published to the dimension topics, and whether it was truncated.

    `missing_tail` counts the previous snapshot's entries after the last entry common to both. Entries that never
    reappear are treated as intentional deletes and excluded, unless there is no later snapshot yet. A snapshot is
    truncated (`cut_short`) if `missing_tail`, minus the malformed messages after its last entry, exceeds
    `max_missing_share` of the previous snapshot's entries.
    """
    key_schema = StructType.fromDDL(
        "icao string, iata string, zone string, subzone string"
    )
    snapshot_keys = ["topic", "at"]
    entry_key = F.expr(
        "CASE topic WHEN 'airlines' THEN array(icao) WHEN 'airports' THEN array(iata) ELSE array(zone, subzone) END"
    )
    decoded = materialize(
        decode_envelopes(
            messages.where(F.col("topic").isin(*DIMENSION_SCHEMAS)), key_schema
        )
        .select(
            "topic",
            "msg_offset",
            parse_iso("envelope.timestamp").alias("at"),
            "envelope.data.*",
        )
        .select(
            *snapshot_keys,
            "msg_offset",
            F.when(is_present(entry_key[0]), entry_key).alias("entry")
        )
    )
    entry_offsets = (
        decoded.dropna()
        .groupBy(*snapshot_keys, "entry")
        .agg(F.min("msg_offset").alias("place"))
    )
    topic_window = Window.partitionBy("topic").orderBy("at")
    snapshots = materialize(
        decoded.dropna(subset="at")
        .groupBy(*snapshot_keys)
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS messages",
                    "count(DISTINCT entry) AS entries",
                    "min(msg_offset) AS first",
                ),
            )
        )
        .withColumn("earlier", F.lag(F.struct("at", "entries")).over(topic_window))
        .withColumn("next", F.lead("first").over(topic_window))
        .join(
            entry_offsets.groupBy(*snapshot_keys).agg(
                F.max("place").alias("last_place")
            ),
            snapshot_keys,
            "left",
        )
    )

    next_seen_at = F.lead("at").over(Window.partitionBy("topic", "entry").orderBy("at"))
    last_common_offset = F.max(F.when(F.expr("back_at = at"), F.col("place"))).over(
        Window.partitionBy(*snapshot_keys)
    )
    missing_tail_counts = (
        entry_offsets.select(
            "topic",
            F.col("at").alias("earlier_at"),
            "place",
            next_seen_at.alias("back_at"),
        )
        .join(
            snapshots.withColumn("earlier_at", F.col("earlier.at")),
            ["topic", "earlier_at"],
        )
        .withColumn("reached", last_common_offset)
        .where(
            "coalesce(place > reached, true) AND (next IS NULL OR back_at IS NOT NULL)"
        )
        .groupBy(*snapshot_keys)
        .agg(F.count("*").alias("missing_tail"))
    )
    malformed_counts = (
        decoded.where("at IS NULL OR entry IS NULL")
        .select("topic", "msg_offset")
        .join(snapshots, "topic")
        .where("msg_offset > last_place AND coalesce(msg_offset < next, true)")
        .groupBy(*snapshot_keys)
        .agg(F.count("*").alias("damaged"))
    )
    is_truncated = F.col("missing_tail") - F.col("damaged") > max_missing_share * F.nvl(
        "earlier.entries", F.lit(0)
    )
    return (
        snapshots.join(missing_tail_counts, snapshot_keys, "left")
        .join(malformed_counts, snapshot_keys, "left")
        .fillna(0, ["missing_tail", "damaged"])
        .withColumns({"published_at": F.col("at"), "cut_short": is_truncated})
        .select(
            "topic", "published_at", "messages", "entries", "missing_tail", "cut_short"
        )
    )


def poll_health(messages: DataFrame, poll_interval_seconds: int = 60) -> DataFrame:
    """Return each poll's size and the gap since the previous poll. Gaps over two intervals are flagged as pauses."""
    polls = (
        decode_envelopes(messages, select_fields(FLIGHT, "id"))
        .groupBy(F.unix_micros(parse_iso("envelope.timestamp")).alias("micros"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(null_if_missing("envelope.data.id")).alias("flights"),
        )
        .where(F.col("micros").isNotNull())
    )
    time_buckets = [
        bucket_index("micros", SECONDS_PER_DAY * MICROS_PER_SECOND),
        bucket_index("micros", MICROS_PER_SECOND),
    ]
    gap = F.col("micros") - F.col("previous.micros")
    return with_previous_row(polls, [], ["micros"], time_buckets).select(
        F.timestamp_micros("micros").alias("polled_at"),
        "messages",
        "flights",
        gap.alias("gap_micros"),
        F.coalesce(
            gap > 2 * poll_interval_seconds * MICROS_PER_SECOND, F.lit(False)
        ).alias("after_pause"),
    )


def arrival_lag_by_hour(messages: DataFrame) -> DataFrame:
    """Return exact lag quantiles in seconds per arrival hour, and the count of messages from other event-time hours.

    Quantiles are computed from a lag histogram to avoid sorting an hour's messages in a single partition.
    """
    arrival_time = F.unix_seconds("received_at")
    event_time = F.col("envelope.data.time")
    arrival_hour = floor_to(arrival_time, SECONDS_PER_HOUR)
    histogram = materialize(
        decode_envelopes(messages, select_fields(FLIGHT, "time"))
        .where(event_time.isNotNull())
        .groupBy(
            arrival_hour.alias("hour_start"), (arrival_time - event_time).alias("lag")
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(floor_to(event_time, SECONDS_PER_HOUR) != arrival_hour).alias(
                "misplaced"
            ),
        )
    )
    totals = histogram.groupBy("hour_start").agg(F.sum("count").alias("messages"))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("messages") * percent, F.col("lag"))
        )

    return (
        with_running_total(histogram, ["hour_start"], "count", "reached", order="lag")
        .join(totals, "hour_start")
        .groupBy("hour_start", "messages")
        .agg(
            percentile(50).alias("median_lag"),
            percentile(99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
            F.sum("misplaced").alias("other_hour"),
        )
    )
