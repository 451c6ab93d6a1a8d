"""Tests that table maintenance jobs are idempotent and leave unaffected data unchanged."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from skytally.maintenance import layout, merges
from skytally.maintenance.retention import TieredHistory
from skytally.maintenance.rollup import HourlyRollup, refresh_hourly_airline_counts
from skytally.schemas import HOUR_COLUMNS, LANDED_FLIGHT
from skytally.sources import hourly_table
from skytally.sources.tables import landed_between, read_table
from skytally.sources.topics import TopicArchive
from tests.support import (
    BASE_EPOCH_SECONDS,
    get_parquet_mtimes,
    encode_envelope,
    make_flight,
    create_df,
    make_messages,
    get_physical_plan,
    record_shuffles,
    collect_sorted_rows,
    measure_shuffle_bytes,
    write_parquet_file,
)


def read_stored_rows(spark, path, *columns):
    return collect_sorted_rows(
        spark.read.schema(LANDED_FLIGHT).parquet(str(path)), *columns
    )


class TestCompaction:
    @pytest.fixture(scope="class")
    @classmethod
    def source(cls, spark, awkward_dir, tmp_path_factory):
        path = tmp_path_factory.mktemp("fragments") / "with space"
        layout.write_by_hour(
            read_table(spark, awkward_dir, "flights").repartition(6), str(path)
        )
        return path

    @staticmethod
    def files_per_hour(path):
        return Counter(file.parent for file in get_parquet_mtimes(path))

    def test_small_partitions_compact_to_one_file_with_same_rows(
        self, spark, source, tmp_path
    ):
        for _ in range(2):
            layout.compact(spark, str(source), str(tmp_path))
        assert read_stored_rows(spark, tmp_path) == read_stored_rows(spark, source)
        assert self.files_per_hour(tmp_path) == dict.fromkeys(
            self.files_per_hour(source), 1
        )
        summary_df = layout.compaction_summary(spark, str(source), str(tmp_path))
        assert set(collect_sorted_rows(summary_df, "files_before", "files_after")) == {
            (6, 1)
        }

    def test_large_partitions_compact_to_multiple_files(self, spark, source, tmp_path):
        max_file_bytes = max(
            (source / file).stat().st_size for file in get_parquet_mtimes(source)
        )
        layout.compact(
            spark, str(source), str(tmp_path), target_file_bytes=2 * max_file_bytes
        )
        assert read_stored_rows(spark, tmp_path) == read_stored_rows(spark, source)
        assert set(self.files_per_hour(tmp_path).values()) == {3}

    def test_shuffles_once_with_auto_broadcast_disabled(
        self, spark, source, tmp_path, monkeypatch
    ):
        session = spark.newSession()
        shuffle_counts = record_shuffles(monkeypatch)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        layout.compact(session, str(source), str(tmp_path))
        assert read_stored_rows(spark, tmp_path) == read_stored_rows(spark, source)
        assert shuffle_counts[str(tmp_path)] == 1

    @pytest.mark.parametrize("new_files", [1, 2])
    def test_shuffle_read_per_task_stays_near_target_file_size(
        self, spark, tmp_path, monkeypatch, new_files
    ):
        def measure_and_write(df, *args, **kwargs):
            shuffle_bytes.extend(measure_shuffle_bytes(df))
            original_write(df, *args, **kwargs)

        shuffle_bytes = []
        original_write = layout.overwrite_partitions
        landed_path = tmp_path / "landed"
        monkeypatch.setattr(layout, "overwrite_partitions", measure_and_write)
        flights_df = (
            spark.range(300_000, numPartitions=3)
            .toDF("n")
            .join(F.broadcast(create_df(spark, "flights", [make_flight()])))
        )
        lat, lon = (F.round(F.rand(seed) * 90, 4).cast("string") for seed in (10, 20))
        overrides = {
            "id": F.hex(F.col("n") % 500),
            "time": F.expr("int(n / 500)"),
            "latitude": lat,
            "longitude": lon,
        }
        layout.write_by_hour(
            flights_df.withColumns(overrides).drop("n"), str(landed_path)
        )
        target_bytes = (
            sum(
                (landed_path / file).stat().st_size
                for file in get_parquet_mtimes(landed_path)
            )
            // new_files
            + 1
        )
        layout.compact(
            spark,
            str(landed_path),
            f"{tmp_path}/compacted",
            target_file_bytes=target_bytes,
        )
        before_df, after_df = (
            spark.read.parquet(f"{tmp_path}/{name}") for name in ("landed", "compacted")
        )
        assert after_df.count() == 300_000 and before_df.exceptAll(after_df).isEmpty()
        assert (
            len(shuffle_bytes) == new_files and max(shuffle_bytes) < 1.5 * target_bytes
        )

    def test_preserves_edge_case_strings_and_null_rows_byte_for_byte(
        self, spark, tmp_path
    ):
        # The strings are synthetic, and the callsign is deliberately not valid UTF-8.
        rows = [
            make_flight(text, on_ground=text)
            for text in ("", " ", "N/A", "a\0b", "é✈\U0001f6eb")
        ]
        flights_df = create_df(
            spark, "flights", (rows + [make_flight(None, None, on_ground=None)]) * 2
        )
        flights_df = flights_df.withColumn(
            "callsign", F.concat("id", F.lit(b"\xff\xc3").cast("string"))
        )
        layout.write_by_hour(flights_df, f"{tmp_path}/landed")
        layout.compact(spark, f"{tmp_path}/landed", f"{tmp_path}/compacted")
        hex_cols = [F.hex(name) for name in LANDED_FLIGHT.names]
        assert read_stored_rows(
            spark, tmp_path / "compacted", *hex_cols
        ) == collect_sorted_rows(flights_df, *hex_cols)

    def test_hours_can_be_compacted_one_range_at_a_time(self, spark, source, tmp_path):
        boundaries = datetime(2024, 1, 1), datetime(2025, 1, 1), datetime(2026, 1, 1)
        layout.compact(
            spark, str(source), str(tmp_path), hours=landed_between(*boundaries[:2])
        )
        first_range_mtimes = get_parquet_mtimes(tmp_path)
        layout.compact(
            spark, str(source), str(tmp_path), hours=landed_between(*boundaries[1:])
        )
        assert first_range_mtimes.items() < get_parquet_mtimes(tmp_path).items()
        assert read_stored_rows(spark, tmp_path) == read_stored_rows(spark, source)

    def test_rewrites_only_changed_partitions_and_preserves_merged_rows(
        self, spark, tmp_path
    ):
        def append_and_compact(flight_id, hour):
            flights_df = create_df(
                spark, "flights", [make_flight(flight_id, 1, on_ground=None, hour=hour)]
            )
            flights_df.write.partitionBy(*HOUR_COLUMNS).parquet(
                f"{tmp_path}/landed", "append"
            )
            layout.compact(spark, f"{tmp_path}/landed", str(target))

        target = tmp_path / "compacted"
        append_and_compact("quiet", 5)
        mtimes_before = get_parquet_mtimes(target)
        append_and_compact("a", 0)
        replay = make_messages(
            encode_envelope(id="merged", time=1),
            encode_envelope(id="lands later", time=1),
        )
        merges.merge_new_observations(
            create_df(spark, "flight_messages", replay), str(target)
        )
        append_and_compact("lands later", 0)
        assert read_stored_rows(spark, target, "id") == [
            ("a",),
            ("lands later",),
            ("merged",),
            ("quiet",),
        ]
        assert (
            mtimes_before.items() < get_parquet_mtimes(target).items()
            and len(get_parquet_mtimes(target)) == 2
        )

    def test_job_count_does_not_grow_with_partition_count(self, spark, tmp_path):
        def count_compaction_jobs(num_hours):
            rows = [
                make_flight(day=1 + hour // 24, hour=hour % 24)
                for hour in range(num_hours)
            ]
            layout.write_by_hour(
                create_df(spark, "flights", rows), f"{tmp_path}/{num_hours}"
            )
            spark.sparkContext.setLocalProperty(
                "spark.jobGroup.id", f"compact {num_hours}"
            )
            layout.compact(
                spark, f"{tmp_path}/{num_hours}", f"{tmp_path}/{num_hours} compacted"
            )
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
            assert (
                len(read_stored_rows(spark, f"{tmp_path}/{num_hours} compacted"))
                == num_hours
            )
            return len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"compact {num_hours}"
                )
            )

        assert 0 < count_compaction_jobs(40) <= count_compaction_jobs(4)

    def test_rejects_in_place_compaction(self, spark, source):
        with pytest.raises(ValueError, match="apart from its source"):
            layout.compact(spark, str(source), f"file:{source}/")


def test_repartitioning_again_overwrites_table(spark, tmp_path):
    layout.repartition_by_observation_time(
        create_df(
            spark, "flights", [make_flight("old", BASE_EPOCH_SECONDS + SECONDS_PER_DAY)]
        ),
        str(tmp_path),
    )
    rows = [
        make_flight("punctual", hour=0),
        make_flight("late", hour=6),
        make_flight("untimed", None, hour=6),
    ]
    summary_df = layout.repartition_by_observation_time(
        create_df(spark, "flights", rows), str(tmp_path)
    )
    assert collect_sorted_rows(summary_df) == [
        (2025, 1, 1, 0, 2, 1, 0),
        (2025, 1, 1, 6, 1, 0, 1),
    ]
    assert read_stored_rows(spark, tmp_path, "id", "hour") == [
        ("late", 0),
        ("punctual", 0),
        ("untimed", 6),
    ]


class TestMerge:
    @pytest.fixture
    def replay(self, spark, tmp_path):
        layout.write_by_hour(
            create_df(
                spark, "flights", [make_flight("held", 1, callsign="STORED")] * 2
            ),
            str(tmp_path),
        )
        observations = [
            ("held", "AGAIN"),
            ("new", "N/A"),
            ("new", "SECOND"),
            ("N/A", "NO ID"),
        ]
        payloads = (
            encode_envelope(id=flight_id, time=1, callsign=callsign)
            for flight_id, callsign in observations
        )
        return create_df(
            spark,
            "flight_messages",
            make_messages(*payloads, received_at=datetime(2025, 1, 1, 9)),
        )

    def test_inserts_only_missing_observations_exactly_once(
        self, spark, replay, tmp_path
    ):
        mtimes_before = get_parquet_mtimes(tmp_path)
        assert collect_sorted_rows(
            merges.merge_new_observations(replay, str(tmp_path)), "id"
        ) == [("new",)]
        assert merges.merge_new_observations(replay, str(tmp_path)).isEmpty()
        assert read_stored_rows(spark, tmp_path, "id", "callsign", "hour") == [
            ("held", "STORED", 0)
        ] * 2 + [("new", "N/A", 9)]
        assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()

    def test_orphan_files_from_killed_merge_are_not_committed(
        self, spark, replay, tmp_path
    ):
        orphan_file = (
            tmp_path
            / "_temporary/0/task_0_m_000000/year=2025/month=1/day=1/hour=9/part-killed.parquet"
        )
        write_parquet_file(orphan_file, "flights", [make_flight("new", 1)])
        merges.merge_new_observations(replay, str(tmp_path))
        assert read_stored_rows(spark, tmp_path, "id").count(("new",)) == 1

    def test_rejects_streaming_sink_table(self, replay, tmp_path):
        (tmp_path / "_spark_metadata").mkdir()
        with pytest.raises(ValueError, match="a stream owns"):
            merges.merge_new_observations(replay, str(tmp_path))


@pytest.mark.parametrize(
    ("kind", "open_table", "seed", "upsert"),
    [
        (
            "flights",
            merges.flight_state_table,
            merges.seed_flight_state,
            merges.upsert_flight_state,
        ),
        (
            "airports",
            merges.airport_table,
            merges.seed_airports,
            merges.upsert_airports,
        ),
    ],
    ids=["flights", "airports"],
)
def test_upsert_is_idempotent(
    spark, awkward_dir, tmp_path, kind, open_table, seed, upsert
):
    table = open_table(spark, str(tmp_path))
    messages_df = TopicArchive(awkward_dir).read(spark, kind)
    seed(table, read_table(spark, awkward_dir, kind))
    first_run, second_run = (
        collect_sorted_rows(upsert(table, messages_df)) for _ in range(2)
    )
    assert {row[-1] for row in first_run} == {"inserted", "updated", "kept"}
    assert second_run == [(*row[:-1], "kept") for row in first_run]


class TestHourlyRefresh:
    FIRST_DAY = [
        make_flight("a", airline_icao="AAA"),
        make_flight("a", BASE_EPOCH_SECONDS + SECONDS_PER_HOUR, airline_icao="AAA"),
    ]
    LATE_ROWS = [
        make_flight("a", airline_icao="AAA", day=2),
        make_flight("b", airline_icao="AAA", day=2),
    ]
    FINAL = [
        (BASE_EPOCH_SECONDS, "AAA", 3, 2),
        (BASE_EPOCH_SECONDS + SECONDS_PER_HOUR, "AAA", 1, 1),
    ]

    @staticmethod
    def refresh(spark, path, rows):
        return collect_sorted_rows(
            refresh_hourly_airline_counts(create_df(spark, "flights", rows), str(path))
        )

    def test_late_rows_rewrite_only_their_partition(self, spark, tmp_path):
        self.refresh(spark, tmp_path, self.FIRST_DAY + self.LATE_ROWS[:1])
        unaffected_partition = (
            tmp_path / "summary" / f"hour_start={BASE_EPOCH_SECONDS + SECONDS_PER_HOUR}"
        )
        mtimes_before = get_parquet_mtimes(unaffected_partition)
        assert (
            self.refresh(spark, tmp_path, self.FIRST_DAY + self.LATE_ROWS) == self.FINAL
        )
        assert get_parquet_mtimes(unaffected_partition) == mtimes_before

    def test_day_processed_just_before_failure_is_counted_once(
        self, spark, tmp_path, monkeypatch
    ):
        original_take_in = HourlyRollup.take_in

        def process_then_fail(*args):
            original_take_in(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HourlyRollup, "take_in", process_then_fail)
            self.refresh(spark, tmp_path, self.FIRST_DAY + self.LATE_ROWS)
        assert (
            self.refresh(spark, tmp_path, self.FIRST_DAY + self.LATE_ROWS) == self.FINAL
        )

    def test_day_filter_is_pushed_down_to_scan(
        self, spark, sample_dir, tmp_path, monkeypatch
    ):
        session, plans = spark.newSession(), []
        session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
        monkeypatch.setattr(
            HourlyRollup,
            "take_in",
            lambda _, df, day: plans.append(get_physical_plan(df)),
        )
        refresh_hourly_airline_counts(
            read_table(session, sample_dir, "flights"), str(tmp_path)
        )
        assert "EqualTo(year,2024), EqualTo(month,12), EqualTo(day,31)" in plans[0]


def test_expiry_downsamples_old_partitions_and_counts_each_row_once_across_failures(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_flight("a", 599, callsign="B"),
        make_flight("a", 599),
        make_flight("a", 600),
        make_flight("N/A"),
        make_flight("a", 0, hour=1),
    ]
    rows += [
        make_flight("a", 599, callsign="A", hour=2),
        make_flight("b", None, hour=2),
        make_flight("a", 1, hour=3),
    ]
    layout.write_by_hour(create_df(spark, "flights", rows), f"{tmp_path}/live")
    mtimes_before = get_parquet_mtimes(tmp_path / "live")
    history = TieredHistory(spark, f"{tmp_path}/live", f"{tmp_path}/archive")

    def read_archived_rows():
        return collect_sorted_rows(
            history.archive(), "id", "time", "callsign", "observations"
        )

    def raise_interrupted(*_):
        raise InterruptedError

    history.expire(datetime(2025, 1, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(hourly_table, "touch", raise_interrupted)
        history.expire(datetime(2025, 1, 1, 2))
    assert (read_archived_rows(), history.live().count()) == (
        [(None, None, None, 1), ("a", 599, "B", 2), ("a", 600, None, 1)],
        4,
    )

    for hour in (3, 3, 1):
        history.expire(datetime(2025, 1, 1, hour))
    assert read_archived_rows() == [
        (None, None, None, 2),
        ("a", 599, "A", 4),
        ("a", 600, None, 1),
    ]
    assert collect_sorted_rows(history.live(), "id", "hour") == [("a", 3)]
    assert get_parquet_mtimes(tmp_path / "live") == mtimes_before
