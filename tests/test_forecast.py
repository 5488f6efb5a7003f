"""The queue forecast: what it may know, and how good it is."""

import datetime as dt

from callfold import jobs
from callfold.config import FactConfig
from callfold.plans.forecast import ForecastSettings, expected_legs, volume_forecast

DAILY = "queue_name string, day date, legs bigint"
LAST = dt.date(2026, 3, 29)


def days_back(n):
    return LAST - dt.timedelta(days=n)


def test_the_forecast_beats_last_week(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        rows = jobs.queue_volume_forecast(spark, f"{data_dir}/{folder}", FactConfig(as_of=dt.date(2026, 7, 1))).collect()
        assert all(r.forecast >= 0 for r in rows) and len({(r.queue_name, r.day) for r in rows}) == len(rows)
        errors = [sum((value - r.actual) ** 2 for r, value in zip(rows, values, strict=True)) for values in zip(*[(r.forecast, r.baseline) for r in rows], strict=True)]
        assert errors[0] <= errors[1]


def test_counts_within_the_test_days_change_no_forecast(spark):
    past = [("A", days_back(n), 1 + n % 7) for n in range(28, 200)] + [("B", days_back(400), 5)]
    one = past + [("A", LAST, 1), ("New", LAST, 4)]
    other = past + [("A", LAST, 99)] + [("B", days_back(n), 50) for n in range(28)]
    found = [{(r.queue_name, r.day): r for r in volume_forecast(spark.createDataFrame(rows, DAILY)).collect()} for rows in (one, other)]
    assert {k: r.forecast for k, r in found[0].items()} == {k: r.forecast for k, r in found[1].items()}
    assert len(found[0]) == 56 and found[1]["A", LAST].actual == 99 and found[0]["B", LAST].actual == 0
    assert found[0]["A", days_back(27)].baseline == 1 + 34 % 7


def test_weekday_effects_are_learned(spark):
    rows = [("A", days_back(n), 70 if days_back(n).weekday() == 0 else 10) for n in range(28, 28 + 7 * 20)]
    rows += [("B", days_back(n), 10) for n in range(28, 28 + 7 * 20)]
    found = {(r.queue_name, r.weekday): r.forecast for r in expected_legs(spark.createDataFrame(rows, DAILY), days_back(27), ForecastSettings()).collect()}
    assert 60 < found["A", 0] <= 70 and 9 < found["A", 3] < 13 and 9 < found["B", 0] < 14


def test_an_empty_table_has_no_forecast(spark):
    assert volume_forecast(spark.createDataFrame([], DAILY)).count() == 0
