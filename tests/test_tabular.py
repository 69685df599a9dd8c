from decimal import Decimal

from kestrel.operators import tabular
from tests import fixtures
from tests.conftest import rows


def test_people_statistics(spark):
    people = fixtures.people(spark)
    avg = dict(rows(tabular.avg_friends_by_age(people)))
    assert avg[19] == 1.5 and avg[20] == 7.0 and avg[30] is None
    counts = rows(tabular.count_by_age(people))
    assert counts == [(12, 1), (13, 1), (19, 2), (20, 2), (30, 1)]
    assert sum(n for _, n in counts) == people.count()


def test_teenagers_sql_keeps_rows_as_they_are(spark):
    teens = tabular.select_age_range_sql(fixtures.people(spark), "people_view", 13, 19)
    assert sorted(rows(teens, "person_id", "name")) == [(2, "B "), (3, "c"), (4, "d")]


def test_approx_median_is_a_value_of_the_group(spark):
    people = spark.createDataFrame(
        [(i, "x", 20 + i % 2, i) for i in range(1, 1001)], "person_id long, name string, age long, num_friends long"
    )
    med = {r["age"]: (r["n"], r["median_est"]) for r in tabular.approx_median_by_key(people, "age", "num_friends").collect()}
    n, m = med[21]
    odd_values = sorted(range(1, 1001, 2))
    rank = odd_values.index(int(m)) + 1
    assert n == 500 and abs(rank - 250) <= max(1, n // 100)


def test_temperature_extremes(spark):
    weather = fixtures.readings(spark)
    low = {r["station_id"]: (r["temp_f"], r["display"]) for r in tabular.station_extreme(weather, "TMIN", True).collect()}
    assert low == {"A": (5.0, "5.00F"), "B": (32.0, "32.00F")}
    high = {r["station_id"]: r["display"] for r in tabular.station_extreme(weather, "TMAX", False).collect()}
    assert high == {"A": "86.00F", "D": "33.98F"}
    both = {r[0]: (r[1], r[2]) for r in rows(tabular.temperature_extremes(weather))}
    assert both["A"] == (5.0, 86.0) and both["B"] == (32.0, None) and both["D"][0] is None


def test_customer_totals_are_exact_decimals(spark):
    purchases = fixtures.purchases(spark)
    totals = rows(tabular.customer_totals(purchases).orderBy("customer_id"))
    assert totals == [(1, Decimal("10.00")), (2, Decimal("5.00")), (3, Decimal("3.00")), (4, None)]
    order = [c for c, _ in rows(tabular.customers_by_spend(purchases))]
    assert order == [4, 3, 2, 1]
