"""Keys and references found from values, on made-up tables and against plain counting."""

from collections import Counter

from innkeep import jobs
from innkeep.operators import discovery
from innkeep.operators.discovery import candidate_keys, discover_references
from innkeep.sources.schema import PAYMENT_DELIVERIES, SPECS, TIMED_REQUESTS
from innkeep.sources.tables import read_table


def test_keys_and_their_references(spark):
    rooms = spark.createDataFrame([(i, i % 7, f"r{i % 50}") for i in range(100)] + [(1, 1, "r1")], "room long, kind long, label string")
    kinds = spark.createDataFrame([(i, "x") for i in range(7)], "id long, name string")
    other = spark.createDataFrame([(i,) for i in range(50)], "n long")
    stays = spark.createDataFrame([(i, None if i % 2 else i % 100, i % 10) for i in range(1000)], "stay long, room long, nights long")
    tables = {"rooms": rooms, "kinds": kinds, "other": other, "stays": stays, "empty": other.limit(0)}
    keys = candidate_keys(tables)
    assert {(r.table_name, *r.columns) for r in keys.collect()} == {
        ("rooms", "room"), ("rooms", "room", "kind"), ("rooms", "room", "label"), ("rooms", "kind", "label"), ("kinds", "id"), ("kinds", "id", "name"),
        ("other", "n"), ("stays", "stay"), ("stays", "stay", "nights")}
    found = {tuple(r) for r in discover_references(tables, keys).collect()}
    assert found == {("rooms", "kind", "kinds", "id", 100, 100), ("rooms", "room", "stays", "stay", 100, 100), ("kinds", "id", "other", "n", 7, 7),
                     ("other", "n", "rooms", "room", 50, 50), ("stays", "room", "rooms", "room", 500, 500), ("stays", "nights", "other", "n", 1000, 1000)}


def test_references_match_plain_counting(spark, sf0001):
    columns, keys = {}, {}
    for spec in (*SPECS.values(), TIMED_REQUESTS, PAYMENT_DELIVERIES):
        rows = read_table(spark, sf0001, spec).distinct().collect()
        for c, kind in spec.columns:
            if kind.simpleString() == "bigint":
                values = Counter(r[c] for r in rows if r[c] is not None)
                columns[spec.name, c] = values
                if len(values) >= .95 * len(rows):
                    keys[spec.name, c] = values
    expected = set()
    for (table, c), values in columns.items():
        hits = [(len(k), parent, sum(n for v, n in values.items() if v in k)) for parent, k in keys.items() if parent[0] != table]
        hits = [h for h in hits if h[2] >= .95 * values.total()]
        expected |= {(table, c, *parent, values.total(), n) for size, parent, n in hits if size == min(hits)[0]}
    assert {tuple(r) for r in jobs.discover_references(spark, sf0001).collect()} == expected


def test_only_rows_of_repeated_values_are_spelt_out(spark, monkeypatch):
    spelt, plain = [], discovery._spelt
    monkeypatch.setattr(discovery, "_spelt", lambda rows: spelt.append(rows.count()) or plain(rows))
    made_up = [(i, i % 7, None if i % 50 == 0 else f"x{i}") for i in range(500)] * 2 + [(i, 8, f"x{i}") for i in range(5)] + [(None, 3, "y"), (None, 4, "y")]
    found = discovery.candidate_keys({"t": spark.createDataFrame(made_up, "filled long, value long, copies string")}).collect()
    names, rows = ("filled", "value", "copies"), set(made_up)
    expected = {}
    for columns in ((0,), (1,), (2,), (0, 1), (0, 2), (1, 2)):
        values = {tuple(r[c] for c in columns) for r in rows if all(r[c] is not None for c in columns)}
        if len(values) >= .95 * len(rows):
            expected[tuple(names[c] for c in columns)] = (len(values), len(rows))
    assert {tuple(r.columns): (r.distinct_values, r.table_rows) for r in found} == expected and len(expected) > 3
    assert sum(spelt) < 100
