"""Visits and sales forecasts.  All users, products and orders are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from shoplens.operators import dimensions, restocking, visits
from shoplens.plans import jobs
from shoplens.sources.tables import Tables
from tests.builders import at, behavior, order, orders, stock


def _plain_visits(events, bought, gap):
    found = []
    for user in {e[1] for e in events if e[1] is not None}:
        run = []
        for e in sorted((e for e in events if e[1] == user and e[4]), key=lambda e: e[4]) + [None]:
            if run and (e is None or e[4] - run[-1][4] > gap):
                start, end = run[0][4], run[-1][4]
                products = {r[3] for r in run if r[2] == "click" and r[3] is not None}
                lines = sum(o[1] == user and o[4] is not None and start <= o[4] <= end + gap for o in bought)
                found.append((user, start, end, len(run), len(products), lines))
                run = []
            run.append(e)
    return sorted(found)


@pytest.mark.parametrize("minutes", [30, 7])
def test_visits_equal_a_plain_walk(spark, minutes):
    draw = random.Random(minutes)
    when = lambda: at(0, 0) + timedelta(minutes=draw.randrange(1500))
    events = [("file", draw.choice([1, 2, 3]), draw.choice(["click", "Click", "hover"]), draw.choice([None, 5, 6, 7]), when()) for _ in range(150)]
    events += [("file", 9, "click", i % 11, at(0, 0) + timedelta(minutes=i)) for i in range(600)]  # never pauses
    events += [("webhook", None, "click", 5, when()), ("file", 4, "click", 5, None), *events[:5]]
    bought = [order(i, draw.choice([1, 2, 3, 9]), 5, 1, when(), 1, 10) for i in range(120)]
    bought += [order(200, 1, 5, 1, None, 1, 10), order(201, None, 5, 1, when(), 1, 10), order(202, 9, 5, 1, at(10, 29), 1, 10)]
    gap = timedelta(minutes=minutes)
    active = visits.activity(behavior(spark, events), gap)
    got = visits.visits(active, orders(spark, bought), gap).collect()
    assert sorted(map(tuple, got)) == _plain_visits(events, bought, gap)


def test_forecast_lies_between_last_week_and_the_median(spark):
    as_of = datetime(2024, 3, 25)
    draw = random.Random(1)
    rows = [order(i, 1, product, draw.randrange(1, 5), as_of - timedelta(minutes=1 + draw.randrange(7 * 1440)), 1, 10)
            for i, product in enumerate([*range(20)] * 10 + [99] * 900)]
    rows += [order(5000, 1, 50, 4, as_of - timedelta(days=60), 1, 10), order(5001, 1, 51, 4, as_of, 1, 10), order(5002, 1, 52, 4, None, 1, 10), order(5003, 1, 3, None, as_of - timedelta(days=1), 1, 10)]
    on_hand = dimensions.current_stock(stock(spark, [(1, 0, 3, 1), (2, 1, -4, 1), (3, 2, 1000, 1)]))
    got = {r.product_id: r for r in restocking.restock_forecast(orders(spark, rows), on_hand, as_of).collect()}
    sold = {p: sum(r[3] or 0 for r in rows if r[2] == p and r[4] and as_of - timedelta(days=7) <= r[4] < as_of) for p in got}
    assert set(got) == {*range(20), 99, 50}
    middle = sorted(sold.values())[len(sold) // 2 - 1 : len(sold) // 2 + 1]
    for p, r in got.items():
        assert min(sold[p], middle[0]) <= r.forecast_units <= max(sold[p], middle[1])
        assert r.restock_units == max(0, r.forecast_units - max(0, r.stock_quantity or 0))
    assert got[99].forecast_units > 0.95 * sold[99] and got[50].forecast_units > 0
    assert got[1].stock_quantity == -4 and got[2].restock_units == 0 and got[3].stock_quantity is None


def test_forecast_beats_repeating_last_week(spark, data_root):
    folder = f"{data_root}/sf0.01"
    as_of = jobs.DEFAULT_FORECAST_AS_OF
    bought = Tables(spark, folder)("order_data")
    units = lambda day: {r.product_id: r.units for r in restocking.last_week(bought, day).collect()}
    before, after = units(as_of), units(as_of + timedelta(days=7))
    forecast = {r.product_id: r.forecast_units for r in jobs.restock_forecast(spark, folder).collect()}
    error = lambda guess: sum((guess[p] - after[p]) ** 2 for p in forecast)
    assert set(forecast) == set(before) and error(forecast) < 0.95 * error(before)
