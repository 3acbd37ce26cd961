"""Reports and billing on the seed data, with results worked out by hand."""

from decimal import Decimal

from innkeep.operators import billing, reports, services

from .builders import D, seed


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_payments_in_usd(spark):
    got = rows(reports.payments_in_usd(seed(spark)).select(
        "customer_name", "customer_status", "total_payment_in_usd"))
    assert got == [("Andrii", "Basic", Decimal("540.0")), ("Dmitrii", "Regular", Decimal("700.0")),
                   ("Ondrej", "VIP", Decimal("1000.0"))]


def test_reservation_stats(spark):
    got = rows(reports.reservation_stats(seed(spark)))
    assert got == [("Andrii", "Bohdan", 850.0, 2, 2), ("Dmitrii", "Volkov", 1300.0, 2, 4),
                   ("Ondrej", "Novak", 734.0, 3, 3)]


def test_balance_of_booked_guest(spark):
    # a seventh guest books 24 nights in room 101, orders room cleaning and pays 1000
    t = seed(spark,
             persons=[(7, "Sana", "Muden", "+420456789012", 24, "male", D(2000, 4, 3))],
             guests=[(7, 987654321, "VIP", "CZ")],
             reservations=[(9, 7, D(2023, 9, 1), D(2023, 9, 25), 2400, 1)],
             reservation_rooms=[(9, 101)],
             service_orders=[(1, 7)],
             payments=[(6, 1000, None, "card", "Completed", "usd", 7)])
    bal = {r.customer_id: r for r in billing.customer_balances(t).collect()}
    assert (bal[7].due, bal[7].paid, bal[7].balance) == (Decimal(2425), Decimal(1000), Decimal(1425))
    lines = [r.line for r in billing.balance_statements(billing.customer_balances(t))
             .where("customer_id = 7").orderBy("line_no").collect()]
    assert lines == ["Customer Sana Muden have total orders on: $2425",
                     "Customer Sana Muden paid: $1000",
                     "Customer Sana Muden have to pay: $1425"]


def test_fan_out_counts_each_stay_per_service(spark):
    # guest 1 gets a second service: each of its three stays now counts twice
    t = seed(spark, service_orders=[(2, 1)])
    due = {r.customer_id: r.due for r in billing.customer_charges(t).collect()}
    flat = {r.customer_id: r.due for r in billing.customer_charges(t, fan_out=False).collect()}
    assert due[1] == Decimal(2202 * 2 + 35 * 3)
    assert flat[1] == Decimal(2202 + 35)


def test_eligibility_is_equality_not_rank(spark):
    # a Basic guest ordering a VIP service, and a guest with a null status
    t = seed(spark, service_orders=[(1, 2), (1, 99), (None, 1)],
             guests=[(8, 111111111, None, "CZ")])
    t = t.with_table("service_orders", t.raw("service_orders").unionByName(
        spark.createDataFrame([(1, 8)], "service_id long, customer_id long")))
    got = {(r.service_id, r.customer_id): r.outcome
           for r in services.service_order_eligibility(t).collect()}
    assert got[(1, 2)] == "ineligible"
    assert got[(1, 99)] == "not_found"
    assert got[(1, 8)] == "accepted"
    assert got[(1, 1)] == "accepted"


def test_balances_for_chosen_ids(spark):
    # a staff member gets zeros, an unknown id is left out
    t = seed(spark)
    got = {r.customer_id: (r.due, r.paid, r.balance) for r in billing.customer_balances(
        t, spark.createDataFrame([(1,), (4,), (99,)], "customer_id long")).collect()}
    assert got == {1: (Decimal(2202 + 25 * 3), Decimal(1000), Decimal(2277 - 1000)),
                   4: (Decimal(0), Decimal(0), Decimal(0))}


def test_custom_rates(spark):
    got = {r.customer_id: r.total_payment_in_usd for r in
           reports.payments_in_usd(seed(spark), {"eur": "2", "gbp": "1"}).collect()}
    assert got == {1: Decimal("1000.0"), 2: Decimal("900.0"), 3: Decimal("500.0")}


def test_cascade_from_services(spark, tmp_path):
    from innkeep.plans.deletes import cascade
    t = seed(spark)
    flagged = cascade(t, "services", spark.createDataFrame([(1,)], "service_id long"))
    assert set(flagged) == {"services", "service_orders", "staff_services"}
    gone = {n: sorted(tuple(r)[:-1] for r in df.where("_gone").collect()) for n, df in flagged.items()}
    assert gone == {"services": [(1, "Room Cleaning", Decimal("25.00"), "VIP")],
                    "service_orders": [(1, 1)], "staff_services": [(1, 4)]}
