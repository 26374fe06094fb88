"""Tests that operators which rewrite the archive are lossless and idempotent."""

import pytest

from floorpulse.operators.quality import deduplicate_readings, split_by_validity
from floorpulse.operators.spellings import normalize_spellings, find_spelling_variants
from floorpulse.schema import READING_FIELDS, READING_SCHEMA
from tests.builders import NAN, make_reading, make_readings_df
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def readings(spark, odd_rows):
    return make_readings_df(spark, odd_rows["sensor_readings"])


def test_deduplication_compares_maps_by_entries_and_treats_nans_as_equal(spark):
    positions = [
        {"lat": 1.0, "lon": NAN},
        {"lon": NAN, "lat": 1.0},
        {},
        None,
        {"lat": None},
    ]
    rows = [
        make_reading(0, temperature=NAN, gps_coordinates=position)
        for position in positions
    ]
    deduplicated = deduplicate_readings(make_readings_df(spark, rows))
    assert collect_sorted_rows(deduplicated, "copies") == [(1,), (1,), (1,), (2,)]


def test_deduplication_keeps_earliest_arrival_and_ignores_sign_of_zero(spark):
    arrivals = [
        (None, "a", 0.0),
        (5, None, -0.0),
        (5, "c", 0.0),
        (5, "b", 0.0),
        (6, "b", -0.0),
    ]
    rows = [
        make_reading(
            0,
            processing_timestamp=ts,
            record_id=record_id,
            vibration=zero,
            gps_coordinates={"lat": zero},
        )
        for ts, record_id, zero in arrivals
    ]
    deduplicated = deduplicate_readings(make_readings_df(spark, rows))
    assert collect_sorted_rows(
        deduplicated, "processing_timestamp", "record_id", "copies", "distinct_ids"
    ) == [(5, "b", 5, 3)]


def test_deduplication_is_idempotent(readings):
    deduplicated = deduplicate_readings(readings).select(*READING_FIELDS)
    assert set(collect_sorted_rows(deduplicate_readings(deduplicated), "copies")) == {
        (1,)
    }


def test_split_by_validity_preserves_all_rows(readings):
    valid, invalid = split_by_validity(readings)
    scalar_cols = readings.drop("gps_coordinates").columns
    assert valid.schema == READING_SCHEMA
    assert_same_rows(
        collect_sorted_rows(valid, *scalar_cols)
        + collect_sorted_rows(invalid, *scalar_cols),
        collect_sorted_rows(readings, *scalar_cols),
    )


def test_normalize_spellings_merges_only_variants(spark):
    locations = [
        "Mill 4",
        "Mill 4",
        "mill 4",
        "Mill\N{NO-BREAK SPACE}4 ",
        "Mill4",
        "",
        None,
    ]
    machine_ids = ["M-1"] * 6 + ["M\N{NON-BREAKING HYPHEN}1"]
    readings = make_readings_df(
        spark,
        [
            make_reading(0, machine, location=location)
            for machine, location in zip(machine_ids, locations)
        ],
    )
    normalized = normalize_spellings(readings, find_spelling_variants(readings))
    assert normalized.schema == READING_SCHEMA
    assert_same_rows(
        collect_sorted_rows(normalized, "machine_id", "location"),
        [("M-1", location) for location in ["Mill 4"] * 4 + ["Mill4", "", None]],
    )
    assert find_spelling_variants(normalized).isEmpty()
