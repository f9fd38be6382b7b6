"""Grid alignment edges and forecast-to-times text."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from habitcast.operators import forecast as fc
from habitcast.operators.series import active_slots, slot_counts, time_grid, window_observations
from habitcast.plans.forecasts import AS_OF


def test_grid_edges(spark):
    grid = time_grid(AS_OF)
    start = grid.start
    fmt = "%a %b %d %H:%M:%S +0000 %Y"
    times = [start - timedelta(seconds=1), start, start + timedelta(minutes=14, seconds=59),
             AS_OF - timedelta(seconds=1), AS_OF]
    rows = [(f"k{i}", "e1", "u1", t.strftime(fmt)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "row_key string, enterpriseid string, userid string, created_at string")
    counts = {r.slot: r.n for r in slot_counts(window_observations(df, grid), grid).collect()}
    assert counts == {0: 2, 1343: 1}


def test_forecast_to_next_times_text(spark):
    as_of = datetime(2024, 1, 31)
    df = spark.createDataFrame([("e", "u", [0.9, 0.1, float("nan"), 0.7])], "enterpriseid string, userid string, forecast array<double>")
    text = df.select(fc.next_times_text(F.col("forecast"), F.lit(0.5), as_of)).first()[0]
    assert text == "2024-01-31T00:00:00.000Z,2024-01-31T00:45:00.000Z"
    empty = df.select(fc.next_times_text(F.col("forecast"), F.lit(5.0), as_of)).first()[0]
    assert empty == ""


def test_ar1_matches_brute_force_least_squares(spark):
    size = 50
    slots = [1, 2, 3, 10, 11, 30, 49]
    df = spark.createDataFrame([("e", "u", slots)], "enterpriseid string, userid string, slots array<long>")
    fit = fc.fit_ar1(df, size).first()
    x = [1.0 if i in slots else 0.0 for i in range(size)]
    import numpy as np

    a = np.column_stack([np.ones(size - 1), x[:-1]])
    c, phi = np.linalg.lstsq(a, np.array(x[1:]), rcond=None)[0]
    assert abs(fit.phi - phi) < 1e-12 and abs(fit.intercept - c) < 1e-12 and fit.status == "ok"
    path = fc.forecast_ar1(fc.fit_ar1(df, size), 5).first().forecast
    f, want = x[-1], []
    for _ in range(5):
        f = c + phi * f
        want.append(f)
    assert np.allclose(path, want, rtol=1e-12, atol=1e-15)


def test_active_slots_are_sorted_and_bounded(spark):
    grid = time_grid(AS_OF)
    rows = [(f"k{i}", "e1", "u1", (grid.start + timedelta(minutes=15 * s)).strftime("%a %b %d %H:%M:%S +0000 %Y"))
            for i, s in enumerate([5, 3, 3, 1343, 0])]
    df = spark.createDataFrame(rows, "row_key string, enterpriseid string, userid string, created_at string")
    got = active_slots(slot_counts(window_observations(df, grid), grid)).first().slots
    assert got == [0, 3, 5, 1343]
