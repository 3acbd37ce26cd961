"""Shapes of the physical plans: no pair-emitting joins, Python only where the booking order or the
composed form of names demands it, filters pushed into the Parquet scans."""

import inspect

import pytest

from innkeep import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
IN_PYTHON = {"book_reservations", "stream_booking_decisions", "misspelt_guest_pairs"}

JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == "innkeep.jobs" and not n.startswith("_"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in JOBS if not n.startswith("stream_")])
def test_no_cartesian_and_little_python(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in IN_PYTHON:
        assert not any(p in plan for p in PYTHON_NODES), plan


def test_booking_fold_is_the_only_python(spark, sf0001):
    from innkeep.operators import booking
    from innkeep.sources.tables import HotelTables
    plan = plan_of(booking.decide_in_order(HotelTables(spark, sf0001)))
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("name, pushed", [
    ("customer_room_charges", "EqualTo(customer_id,1)"),
    ("reservations_by_dates", "EqualTo(arrival,2024-07-01)"),
    ("service_order_counts", "StringStartsWith(contact_number,+420)"),
    ("completed_card_payments", "EqualTo(method,card)"),
])
def test_filters_reach_the_scan(spark, sf0001, name, pushed):
    assert pushed in plan_of(getattr(jobs, name)(spark, sf0001))


def test_narrow_reports_read_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.payments_in_usd(spark, sf0001))
    assert "ReadSchema: struct<payment_id:bigint,amount:decimal(12,2),currency:string," \
           "customer_id:bigint>" in plan
    assert "date_of_birth" not in plan


@pytest.mark.parametrize("name", ["misspelt_guest_pairs"])
def test_tables_of_guests_are_not_broadcast(spark, sf0001, name):
    """They grow with the hotel, and the driver would have to hold them."""
    assert "BroadcastExchange" not in plan_of(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name, kinds", [("settle_stays", {"Inner"}), ("guest_account_history", {"Inner", "LeftSemi"})])
def test_facts_of_guests_are_looked_up_by_hash(spark, sf0001, name, kinds):
    """Else a task sorts its stays and payments in memory only to find their guests."""
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert kinds <= {line.split("], ")[2].split(",")[0] for line in plan.splitlines() if "ShuffledHashJoin" in line}
