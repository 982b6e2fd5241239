"""What the reports over events should return, worked out with plain Python loops over the stored log.

Each function takes the clean events as dicts and returns rows as dicts with the report's columns.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq

STAGES = ["page_view", "add_to_cart", "checkout", "purchase"]
WEEKS = range(9)


def stored_events(data_dir: str) -> list[dict]:
    """One row per event id, the earliest received; times in UTC."""
    found: dict[int, dict] = {}
    for row in pq.read_table(os.path.join(data_dir, "event_log.parquet")).to_pylist():
        if row["event_id"] not in found or row["received_at"] < found[row["event_id"]]["received_at"]:
            found[row["event_id"]] = row
    return list(found.values())


def rounded(value: Fraction, scale: int) -> float:
    """Half away from zero, exactly."""
    units = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return float(Fraction(units if value >= 0 else -units, 10**scale))


def percent(n: int, d: int | None, scale: int = 2) -> float | None:
    return rounded(Fraction(100 * n, d), scale) if d else None


def money(values) -> Decimal | None:
    """The sum, None if no value is known."""
    known = [v for v in values if v is not None]
    return sum(known, Decimal(0)) if known else None


def groups(rows, key) -> dict:
    found: dict = {}
    for row in rows:
        found.setdefault(key(row), []).append(row)
    return found


def users(events, stage: str) -> int:
    return len({e["user_id"] for e in events if e["event_type"] == stage})


def _funnel(counts: list[tuple[int, int]]) -> list[dict]:
    rows, before = [], None
    for order, n in counts:
        begins = before is None
        rows.append({
            "stage_order": order, "stage_name": STAGES[order - 1], "unique_users": n, "overall_conv_pct": percent(n, counts[0][1]),
            "step_conv_pct": 100.0 if begins else percent(n, before), "step_dropoff_pct": 0.0 if begins else percent(before - n, before)})
        before = n
    return rows


def funnel_metrics(events):
    return _funnel([(k, n) for k, stage in enumerate(STAGES, 1) if (n := users(events, stage))])


def funnel_metrics_all_stages(events):
    return _funnel([(k, users(events, stage)) for k, stage in enumerate(STAGES, 1)])


def funnel_dropoff_severity(events):
    return [row | {"severity": "green" if row["step_dropoff_pct"] < 30 else "yellow" if row["step_dropoff_pct"] < 60 else "red"}
            for row in funnel_metrics(events)]


def segmented_funnel(*dims: str, stages_only: bool = False):
    def rows(events):
        out = []
        for key, of in groups((e for e in events if not stages_only or e["event_type"] in STAGES), lambda e: tuple(e[d] for d in dims)).items():
            counts = [users(of, stage) for stage in STAGES]
            revenue = money(e["revenue"] for e in of if e["event_type"] == "purchase")
            out.append(dict(zip(dims, key)) | dict(zip(("visitors", "cart_users", "checkout_users", "buyers"), counts)) | {
                "total_revenue": revenue, "overall_conv_pct": percent(counts[3], counts[0]),
                "avg_order_value": rounded(Fraction(revenue) / counts[3], 2) if counts[3] and revenue is not None else None})
        return out
    return rows


def device_breakdown(events):
    return [{c: v for c, v in row.items() if c != "avg_order_value"} for row in segmented_funnel("device_type")(events)]


def category_revenue(events):
    out = []
    for category, of in groups((e for e in events if e["event_type"] == "purchase"), lambda e: e["category"]).items():
        known = [e["revenue"] for e in of if e["revenue"] is not None]
        out.append({"category": category, "buyers": len({e["user_id"] for e in of}), "purchases": len(of), "total_revenue": money(known),
                    "avg_order_value": rounded(Fraction(sum(known)) / len(known), 2) if known else None})
    return out


def kpi_overview(events):
    orders = [e for e in events if e["event_type"] == "purchase"]
    return [{"total_users": len({e["user_id"] for e in events}), "total_sessions": len({e["session_id"] for e in events}),
             "total_orders": len(orders), "total_revenue": money(e["revenue"] for e in orders) or Decimal(0)}]


def monday(time: dt.datetime) -> dt.date:
    day = (time if time.tzinfo is None else time.astimezone(dt.timezone.utc)).date()
    return day - dt.timedelta(days=day.weekday())


def first_events(events) -> dict[str, dict]:
    """Each user's earliest event; of several at once, that with the smallest id."""
    found: dict[str, dict] = {}
    for e in sorted(events, key=lambda e: (e["event_timestamp"], e["event_id"])):
        found.setdefault(e["user_id"], e)
    return found


def user_cohorts(events):
    return [{"user_id": u, "first_event_at": e["event_timestamp"], "cohort_week": monday(e["event_timestamp"])} for u, e in first_events(events).items()]


def cohort_sizes(events):
    sizes = groups(user_cohorts(events), lambda r: r["cohort_week"])
    return [{"cohort_week": week, "cohort_size": len(sizes[week]), "cohort_rank": rank} for rank, week in enumerate(sorted(sizes, reverse=True), 1)]


def bought_in_weeks(events, segment=lambda first: ()) -> dict[tuple, list[dict]]:
    """Purchases by (cohort week, segment of the first event, week since then)."""
    firsts = first_events(events)

    def key(e):
        first = firsts[e["user_id"]]
        cohort = monday(first["event_timestamp"])
        return cohort, segment(first), (monday(e["event_timestamp"]) - cohort).days // 7

    return {k: v for k, v in groups((e for e in events if e["event_type"] == "purchase"), key).items() if k[2] in WEEKS}


def cohort_retention(events):
    sizes = {r["cohort_week"]: r for r in cohort_sizes(events)}
    out = []
    for (cohort, _, week), of in bought_in_weeks(events).items():
        buyers, size = len({e["user_id"] for e in of}), sizes[cohort]["cohort_size"]
        out.append({"cohort_week": str(cohort), "cohort_size": size, "cohort_rank": sizes[cohort]["cohort_rank"], "week_number": week,
                    "active_users": buyers, "retention_pct": percent(buyers, size, 1)})
    return out


def cohort_revenue(events):
    out, totals = [], {}
    for (cohort, _, week), of in sorted(bought_in_weeks(events).items()):
        revenue = money(e["revenue"] for e in of)
        totals[cohort] = money([totals.get(cohort), revenue])
        out.append({"cohort_week": str(cohort), "week_number": week, "buying_users": len({e["user_id"] for e in of}), "weekly_revenue": revenue,
                    "cumulative_revenue": totals[cohort]})
    return out


def retention_by_first(column: str, name: str):
    def rows(events):
        sizes = groups(first_events(events).values(), lambda e: (monday(e["event_timestamp"]), e[column]))
        out = []
        for (cohort, value, week), of in bought_in_weeks(events, lambda first: first[column]).items():
            buyers, size = len({e["user_id"] for e in of}), len(sizes[cohort, value])
            out.append({"cohort_week": cohort, name: value, "week_number": week, "segment_size": size, "active_users": buyers,
                        "retention_pct": percent(buyers, size, 1)})
        return out
    return rows


def _rates(events) -> dict[str, dict[int, float]]:
    return {cohort: {r["week_number"]: r["retention_pct"] for r in of} for cohort, of in groups(cohort_retention(events), lambda r: r["cohort_week"]).items()}


def retention_matrix(events, last: int = 10):
    rates = _rates(events)
    return [{"cohort_week": cohort} | {f"wk_{n}": rates[cohort].get(n, 0.0) for n in WEEKS} for cohort in sorted(rates)[-last:]]


def retention_matrix_censored(events):
    end = max((monday(e["event_timestamp"]) for e in events), default=None)
    out = []
    for cohort, rates in _rates(events).items():
        start = dt.date.fromisoformat(cohort)
        out.append({"cohort_week": start} | {f"wk_{n}": None if start + dt.timedelta(weeks=n) > end else rates.get(n, 0.0) for n in WEEKS})
    return out


def retention_curves(events):
    return [{"cohort_week": row["cohort_week"], "week_number": n, "retention_pct": row[f"wk_{n}"]} for row in retention_matrix(events, 5) for n in WEEKS]


def retention_summary(events):
    rows = retention_matrix(events)
    means = {n: sum(r[f"wk_{n}"] for r in rows) / len(rows) if rows else None for n in (0, 1, 4, 8)}
    return [{f"avg_wk{n}": mean for n, mean in means.items()} | {
        "wk1_label": "Good" if rows and means[1] > 10 else "Needs attention", "wk4_label": "Healthy" if rows and means[4] > 5 else "High churn"}]
