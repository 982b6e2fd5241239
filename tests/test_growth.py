import math

import pytest

from growthlens.operators import carts, experiment_interactions, growth
from growthlens.schemas import EVENT_LOG_SCHEMA
from tests.logs import assignments, at, event_log, registry


def test_growth_of_a_small_log(spark):
    log = event_log(spark, [
        (1, "a", "s", "page_view", "03-03"), (2, "b", "s", "purchase", "03-09 23:59:59", "5.00"),  # the first week
        (3, "a", "s", "purchase", "03-10", "2.00"), (4, "c", "s", "purchase", "03-11", None),
        (5, "b", "s", "purchase", "03-25", "1.00"), (6, "b", "s", "Purchase", "03-26", "9.00"), (7, "d", "s", "purchase", "03-25", "4.00")])
    found = [(str(r.week)[5:], *(float(v) if v is not None else None for v in tuple(r)[1:])) for r in growth.growth_accounting(log).orderBy("week").collect()]
    # week, active, new, retained, returning, lost, revenue of new, retained and returning users, quick ratio
    assert found == [("03-03", 2, 2, 0, 0, 0, 5, 0, 0, None), ("03-10", 2, 1, 1, 0, 1, 0, 2, 0, 1.0),
                     ("03-17", 0, 0, 0, 0, 2, 0, 0, 0, 0.0), ("03-24", 2, 1, 0, 1, 0, 4, 0, 1, None)]


def test_carts_of_a_small_log(spark):
    from decimal import Decimal

    rows = [(1, "a", "add_to_cart", "03-01 10:00:00", "p"), (2, "a", "checkout", "03-01 10:00:00", "p"), (3, "a", "add_to_cart", "03-01", "q"),
            (4, "a", "remove_from_cart", "03-01", "q"), (5, "b", "purchase", "03-01", "p", "1.00"), (6, "b", "purchase", "03-01", "p", "1.01"),
            (7, "b", "purchase", "03-01", "p"), (8, "b", "add_to_cart", "03-02", "p"), (9, "b", "checkout", "03-01 23:00:00", "p"),
            (10, "usr_guest", "add_to_cart", "03-02", "p"), (11, "c", "add_to_cart", "03-02", None), (12, "c", "add_to_cart", "03-02", "r"),
            (13, "c", "Purchase", "03-03 00:59:59", "r", "5.00")]
    log = spark.createDataFrame([(i, u, "s", k, at(t), p, None, Decimal(r[0]) if r else None, None, None, at(t)) for i, u, k, t, p, *r in rows], EVENT_LOG_SCHEMA)
    found = {(r.user_id, r.product_id): (r.hours_open, r.checkout_started, r.expected_value) for r in carts.open_carts(log).collect()}
    assert found == {("a", "p"): (38, True, 1.01), ("b", "p"): (24, False, 1.01), ("c", "r"): (24, False, None)}


def test_interactions(spark):
    people, won = [], {}
    # Users of both experiments by (arm in e1, arm in e2): (users, conversions in e1)
    cells = {("control", "control"): (10, 2), ("treatment", "control"): (10, 4), ("control", "treatment"): (20, 4), ("treatment", "treatment"): (10, 9)}
    for (a, b), (n, wins) in cells.items():
        for i in range(n):
            people += [("e1", f"{a}{b}{i}", a, "03-01", int(i < wins)), ("e2", f"{a}{b}{i}", b, "03-01", 0)]
    people += [("e1", "alone", "control", "03-01", 1), ("e3", "other", "control", "03-01", 1), ("e1", "other", "holdout", "03-01", 1),
               ("e4", "controlcontrol0", "control", "03-01", 1)]
    found = {(r.experiment_id, r.other_experiment_id): tuple(r)[2:] for r in experiment_interactions.interactions(
        assignments(spark, people), registry(spark, [("e1", None, 0.02)])).collect()}
    assert found.keys() == {(a, b) for a in ("e1", "e2", "e4") for b in ("e1", "e2", "e4") if a != b}
    error = math.sqrt(0.2 * 0.8 / 10 + 0.4 * 0.6 / 10 + 0.2 * 0.8 / 20 + 0.9 * 0.1 / 10)
    p = math.erfc(0.5 / error / math.sqrt(2))
    assert found["e1", "e2"] == (50, 0.2, 0.7, 0.5, pytest.approx(error, abs=1e-6), pytest.approx(p, abs=1e-6), p < 0.02)
    assert found["e2", "e1"] == (50, 0.0, 0.0, 0.0, 0.0, None, None)  # nobody converted
    assert found["e1", "e4"] == (1, None, None, None, None, None, None)
