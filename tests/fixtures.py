"""Small invented inputs with answers worked out by hand."""

import datetime as dt

from kestrel.sources.schemas import ADJACENCY, PEOPLE, PURCHASES, RATINGS, READINGS, TITLES, VERTEX_NAMES

T0 = dt.datetime(2024, 1, 1)


def ratings(spark, triples=None):
    triples = triples or [
        (1, 1, 5.0), (1, 2, 4.0), (1, 3, 1.0), (2, 1, 3.0), (2, 2, 3.0),
        (3, 1, 4.0), (3, 3, 2.0), (4, 4, 0.0), (4, 5, 0.0),
    ]
    rows = [
        (u, i, r, T0 + dt.timedelta(hours=n), T0 + dt.timedelta(hours=n + 1))
        for n, (u, i, r) in enumerate(triples)
    ]
    return spark.createDataFrame(rows, RATINGS)


def titles(spark):
    rows = [
        (1, "Café (1999)", None, None, [], 1),
        (2, "Old Name (2001)", None, None, ["Drama"], 2),
        (2, "New �Name (2001) ", None, None, [], 9),
        (3, None, None, None, [], 3),
        (4, '"Quoted" (1980)', None, None, [], 4),
    ]
    return spark.createDataFrame(rows, TITLES)


def graph(spark):
    lines = [(1, [2, 3]), (2, [1, 4]), (3, [1, 4]), (3, [4]), (4, [2, 3, 5]), (6, [])]
    return spark.createDataFrame([(v, n, i + 1) for i, (v, n) in enumerate(lines)], ADJACENCY)


def vertex_names(spark):
    rows = [(1, "ONE", 1), (4, "FOUR", 2), (4, "FOUR/LATER", 7), (3, 'THE "THIRD"', 3)]
    return spark.createDataFrame(rows, VERTEX_NAMES)


def people(spark):
    rows = [(1, "a", 12, 10), (2, "B ", 13, 20), (3, "c", 19, 1), (4, "d", 19, 2), (5, "e", 20, 7),
            (6, None, 20, None), (7, "g", 30, None)]
    return spark.createDataFrame(rows, PEOPLE)


def readings(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        ("A", d, "TMIN", -150.0), ("A", d, "TMIN", 20.0), ("A", d, "TMAX", 300.0),
        ("B", d, "XTMIN", 0.0), ("B", d, "PRCP", 5.0), ("C", d, "tmin", -300.0),
        ("C", d, " TMAX", -9999.0), ("C", d, "TMIN ", None), ("D", d, "TMAX ", 11.0),
    ]
    return spark.createDataFrame([(*r, None, None, None, None) for r in rows], READINGS)


def purchases(spark):
    from decimal import Decimal as D

    rows = [(1, 10, D("9.99")), (2, 11, D("5.00")), (1, 12, D("0.01")), (3, 10, D("5.00")),
            (4, 1, None), (3, 2, D("-1.00")), (3, 2, D("-1.00"))]
    return spark.createDataFrame(rows, PURCHASES)
