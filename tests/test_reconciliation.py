"""Test reconciliation of staged counts with device signals against hand-computed results."""

from datetime import date

from catchment.plans.exchange.reconciliation import staged_counts_reconciliation
from tests.support import to_multiset, write_tables

DAY = date(2020, 1, 15)


def test_each_device_has_one_outcome_per_day_and_campaign(spark, tmp_path):
    lines = [
        *["twice\t1\t2020-01-15\tprimary\t1"] * 2,
        *["huge\t1\t2020-01-15\t\t999999999999999999"] * 10,
        "uncounted\t1\t2020-01-15\t\t\\N",
        "theirs\t1\t2020-01-15\t\t",
        "ours\t1\t2020-01-15\t\tNULL",
        "\t\t\t\t1",
    ]
    devices = ["twice", "twice", "huge", "uncounted", "ours"]
    signals = [
        {"device_id": device, "campaign_id": 1, "observation_date": DAY}
        for device in devices
    ]
    data_dir = write_tables(
        tmp_path,
        staged_lines=[
            (1, line_number, line, DAY)
            for line_number, line in enumerate(lines, start=1)
        ],
        device_signals=[*signals, {"device_id": None}, {"device_id": ""}],
    )
    assert to_multiset(staged_counts_reconciliation(spark, data_dir)) == to_multiset(
        [(DAY, 1, 1, 2, 1, 1), (None, None, 1, 0, 0, 1)]
    )
