from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from citypulse.operators import enrich, rollups
from citypulse.plans.indicator_store import IndicatorStore
from citypulse.plans.tables import CityTables
from tests.oracle import assert_rows_match, rows_of_spark


def files(folder: str) -> dict[str, set]:
    """The data files of each day, with the time of their last change."""
    return {
        day: {(f.name, f.stat().st_mtime_ns) for f in os.scandir(os.path.join(folder, day)) if f.name.startswith("part-")}
        for day in os.listdir(folder) if day.startswith("date=")
    }


def test_only_touched_days_are_rewritten(spark, odd_dir, tmp_path):
    t = CityTables.from_parquet_dir(spark, odd_dir)
    late_days = ["2025-04-02", "2025-04-05"]

    def late(record_id):
        return F.coalesce(F.col("date").isin(late_days) & F.col(record_id).endswith("7"), F.lit(False))

    store = IndicatorStore(spark, str(tmp_path), t.sensors_valid, t.zones_valid)
    store.take_in("first", t.weather.where(~late("reading_id")), t.traffic.where(~late("event_id")))
    indicators = str(tmp_path / "indicators")
    before = files(indicators)
    second = t.weather.where(late("reading_id")), t.traffic.where(late("event_id"))
    expected = rows_of_spark(
        rollups.daily_zone_aggregates(enrich.enrich_events(*t.validated())).where("date IS NOT NULL")
    )
    for _ in range(2):  # the same delivery again changes nothing
        assert store.take_in("second", *second) == late_days
        assert_rows_match(rows_of_spark(store.indicators()), expected)
    after = files(indicators)
    assert {day for day in after if after[day] != before.get(day)} == {f"date={d}" for d in late_days}


def test_a_mended_delivery_replaces_its_own_facts(spark, tiny_dir, tmp_path):
    t = CityTables.from_parquet_dir(spark, tiny_dir)
    one_day = [df.where("date = '2025-04-02'") for df in (t.weather, t.traffic)]
    store = IndicatorStore(spark, str(tmp_path), t.sensors_valid, t.zones_valid)
    assert store.take_in("a", *one_day) == ["2025-04-02"]
    first = rows_of_spark(store.indicators())
    assert store.take_in("b", *(df.where("date = '2025-04-03'") for df in (t.weather, t.traffic))) == ["2025-04-03"]
    # b held the wrong day: the day it leaves is brought up to date as well.
    assert store.take_in("b", *(df.limit(0) for df in one_day)) == ["2025-04-03"]
    assert_rows_match(rows_of_spark(store.indicators()), first)


def test_names_of_deliveries(spark, tmp_path):
    with pytest.raises(ValueError):
        IndicatorStore(spark, str(tmp_path), None, None).take_in("../x", None, None)
