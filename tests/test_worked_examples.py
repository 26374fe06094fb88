"""Small test cases with hand-calculated expected results."""

from datetime import date

from floorpulse.functions.epochs import HOUR
from floorpulse.models.condition import fit_error_classifier, with_predicted_code
from floorpulse.plans import bridging, data_quality, log_health, operations
from tests.builders import (
    MIDNIGHT,
    make_delivery,
    epoch_to_datetime,
    make_log_record,
    make_reading,
    make_readings_df,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

EXAMPLE_DATE = date(2025, 3, 5)


def test_silent_loss_audit_classifies_each_record(spark, tmp_path):
    measures = {
        "temperature": 1,
        "vibration": 1,
        "power_consumption_kw": 1,
        "defect_count": 1,
    }
    # The second payload is deliberately truncated.
    unusable_payloads = [
        None,
        '{"status": "id',
        {"other": 1},
        {"status": "idle"},
        {"timestamp": -1},
    ]
    usable_payloads = [
        make_reading(0, **measures),
        make_reading(0),
        make_reading(0, None, **measures),
        make_reading(0, None),
    ]
    records = [
        make_log_record(*offset_and_payload)
        for offset_and_payload in enumerate(unusable_payloads + usable_payloads)
    ]
    records += [
        make_log_record(9, None, at=MIDNIGHT + HOUR),
        make_log_record(0, None, topic="other"),
    ]
    result_df = log_health.audit_silent_loss(
        spark, write_tables(tmp_path, log_records=records)
    )
    assert collect_sorted_rows(result_df) == [
        (MIDNIGHT, 9, 1, 2, 2, 4, 2, 2),
        (MIDNIGHT + HOUR, 1, 1, *[0] * 5),
    ]


def test_redeliveries_are_counted_on_all_topics_unless_filtered(spark, tmp_path):
    deliveries = [
        make_delivery(1, "a"),
        make_delivery(2, "a") | {"dup_flag": True},
        make_delivery(3, "b") | {"dup_flag": True},
        make_delivery(4, "a", topic="gateway/health"),
        make_delivery(5, "a", topic="gateway/health"),
        make_delivery(6, "a", topic="$SYS/clients"),
    ]
    data_dir = write_tables(tmp_path, device_messages=deliveries)
    dup_flagged_row = (1, True, 2, 1, 0.5)
    assert collect_sorted_rows(bridging.audit_redeliveries(spark, data_dir)) == [
        (1, False, 4, 1, 0.25),
        dup_flagged_row,
    ]
    filtered_df = bridging.audit_redeliveries(spark, data_dir, "machine/#")
    assert collect_sorted_rows(filtered_df) == [(1, False, 1, 0, 0.0), dup_flagged_row]


def test_clock_offset_is_median_of_event_minus_processing_time(spark, tmp_path):
    offsets_by_machine = {
        "fast": [290, 300, -9000],
        "right": [-60],
        "slow": [-61, -100],
        "zero": [-MIDNIGHT],
    }
    rows = [
        make_reading(offset, machine, processing_timestamp=MIDNIGHT)
        for machine, offsets in offsets_by_machine.items()
        for offset in offsets
    ]
    result_df = data_quality.machine_clock_offsets(
        spark, write_tables(tmp_path, sensor_readings=rows)
    )
    assert collect_sorted_rows(
        result_df, "machine_id", "reading_count", "offset_seconds", "clock_state"
    ) == [
        ("fast", 3, 290, "ahead"),
        ("right", 1, -60, "in_step"),
        ("slow", 2, -61, "behind"),
        ("zero", 1, -MIDNIGHT, "reset"),
    ]


def test_daily_equipment_effectiveness_and_unproductive_energy(spark, tmp_path):
    def make_status_reading(second, status, power_kw, **fields):
        return make_reading(
            second, status=status, power_consumption_kw=power_kw, **fields
        )

    # 240 s active at 9 kW, 60 s awaiting maintenance at 6 kW, and the last reading
    # counts as 300 s idle at 1.2 kW.
    rows = [
        make_status_reading(0, "active", 9.0, production_count=3000, defect_count=1),
        make_status_reading(120, "active", 9.0, production_count=2000, defect_count=4),
        make_status_reading(240, "maintenance_required", 6.0),
        make_status_reading(300, "idle", 1.2),
    ]
    data_dir = write_tables(tmp_path, sensor_readings=rows)
    effectiveness = collect_sorted_rows(
        operations.daily_equipment_effectiveness(spark, data_dir)
    )
    assert_same_rows(effectiveness, [("M-1", EXAMPLE_DATE, 0.8, 0.5, 0.999, 0.3996)])
    energy = collect_sorted_rows(operations.daily_unproductive_energy(spark, data_dir))
    assert_same_rows(energy, [("M-1", EXAMPLE_DATE, 0.8, 0.1, 0.1, 0.25)])


def test_decreasing_consumer_lag_yields_catch_up_time_estimate(spark, tmp_path):
    # The log end offsets at the three commits are 100, 120 and 140; offset 500 arrives
    # one second after the last commit.
    seconds_by_offset = {99: -5, 119: HOUR, 139: HOUR + 1, 500: 2 * HOUR + 1}
    records = [
        make_log_record(offset, None, at=MIDNIGHT + second)
        for offset, second in seconds_by_offset.items()
    ]
    consumer = {"group_id": "g", "topic": "machine-data", "log_partition": 0}
    commits = [
        consumer
        | {
            "commit_id": n,
            "next_offset": offset,
            "committed_at": epoch_to_datetime(MIDNIGHT + n * HOUR),
        }
        for n, offset in enumerate([10, 60, 110])
    ]
    data_dir = write_tables(tmp_path, log_records=records, offset_commits=commits)
    actual = collect_sorted_rows(log_health.consumer_lag_trends(spark, data_dir))
    assert_same_rows(
        actual, [("g", "machine-data", 0, EXAMPLE_DATE, 3, 90, 30, -30.0, 1.0)]
    )


def test_classifier_predicts_many_separable_error_codes(spark):
    rows = [
        make_reading(
            0,
            error_code=f"E{n}",
            temperature=25 + 9 * (n % 8) + jitter,
            vibration=n // 8 / 2,
        )
        for n in range(64)
        for jitter in (-0.5, 0.0, 0.5)
    ]
    readings_df = make_readings_df(spark, rows)
    predictions_df = with_predicted_code(readings_df, fit_error_classifier(readings_df))
    assert predictions_df.filter("error_code = predicted_code").count() == len(rows)
