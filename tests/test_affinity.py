"""Customers that are one person, against a plain-Python grouping, and products of one ticket."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tillbook.plans import affinity, jobs

CUSTOMER = "code string, name string, email string, born_at timestamp_ntz"
BORN = dt.datetime(1990, 5, 2)


def test_links_carry_over_between_registers(spark):
    # Made-up customers: 1-2 share an email, 2-s1 name and birth date, s1-s2 an email; 3 and 4 only look alike.
    shoppers = spark.createDataFrame([
        ("a1 ", "Ana Lima", " ANA@x.com ", None), ("a2", "Bia  Reis", "ana@x.com", BORN), ("a3", "Bia", "nobody", BORN),
        ("a4", "Bia", "nobody", BORN), ("a5", None, "shop@lumora.com", None), ("a6", None, "shop@lumora.com", None)], CUSTOMER)
    salon = spark.createDataFrame([("1", "bia reis ", None, BORN), ("1", None, "b@y.com", None), ("2", None, "b@y.com", None)], CUSTOMER)
    got = {r.customer_key: (r.person_key, r.customers) for r in affinity.customer_identity_groups(shoppers, salon).collect()}
    one = {k: ("RETAIL||A1", 4) for k in ("RETAIL||A1", "RETAIL||A2", "SERVICES||1", "SERVICES||2")}
    assert got == one | {f"RETAIL||A{i}": (f"RETAIL||A{i}", 1) for i in (3, 4, 5, 6)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_persons_match_plain_grouping(spark, small_dir, odd_dir, which):
    path = small_dir if which == "small" else odd_dir
    leader, members = {}, defaultdict(list)

    def find(x):
        while leader[x] != x:
            x = leader[x]
        return x

    for table, tag in (("shoppers", "RETAIL||"), ("service_customers", "SERVICES||")):
        for r in spark.read.parquet(f"{path}/{table}.parquet").collect():
            key = tag + (r.code.rstrip().upper() if table == "shoppers" else r.code)
            leader[key] = key
            email, name = (r.email or "").strip().lower(), " ".join((r.name or "").lower().split())
            if "@" in email and "." in email and "lumora" not in email:
                members[email].append(key)
            if " " in name and r.born_at:
                members[name, r.born_at.date()].append(key)
    for keys in members.values():
        for key in keys[1:]:
            a, b = sorted((find(keys[0]), find(key)))
            leader[b] = a
    sizes = Counter(map(find, leader))
    got = sorted(map(tuple, jobs.customer_identity_groups(spark, path).collect()))
    assert got == sorted((k, find(k), sizes[find(k)]) for k in leader)


def test_lift_counts_each_ticket_once(spark):
    # Made-up tickets: of 10, 4 hold X, 5 hold Y and 3 hold both; one line is repeated.
    held = ["xy"] * 3 + ["x"] + ["y"] * 2 + ["z"] * 4
    rows = [("1", str(i), p) for i, products in enumerate(held) for p in products] + [("1 ", "0", "X ")]
    got = affinity.products_bought_together(spark.createDataFrame(rows, "store_code string, sale_code string, product_code string"))
    assert [tuple(r) for r in got.collect()] == [("X", "Y", 3, 4, 5, 1.5)]


def test_tickets_are_dealt_by_the_number_of_lines(spark, monkeypatch, capsys):
    monkeypatch.setattr(affinity, "LINES_PER_TASK", 3)
    rows = [("1", str(i), p) for i in range(10) for p in "xy"]  # made-up tickets
    got = affinity.products_bought_together(spark.createDataFrame(rows, "store_code string, sale_code string, product_code string"))
    got.explain()
    assert ", 7), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert [tuple(r) for r in got.collect()] == [("X", "Y", 10, 10, 10, 1.0)]


def test_lines_are_shuffled_once_and_tickets_without_products_count(spark):
    # Made-up lines: of 6 tickets, two hold X and Y; one has no product code, one a blank one, one no sale code and one no store.
    rows = [("1", "1", "x"), ("1", "1", "y "), ("1", "2", "X"), ("1", "2", "y"), ("1", "3", None), ("1", "4", "  "),
            ("1", None, "x"), ("1", None, "y"), (None, "1", "y")]
    lines, read = spark.createDataFrame(rows, "store_code string, sale_code string, product_code string"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    got = affinity.products_bought_together(lines.mapInArrow(counted, lines.schema))
    assert [tuple(r) for r in got.collect()] == [("X", "Y", 2, 3, 4, 1.0)]
    assert read.value == 2 * len(rows)  # to count the lines and to shuffle them
