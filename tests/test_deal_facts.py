"""Deals find their listed city whatever the case and white space of its spelling."""

from __future__ import annotations

from salespulse.plans.deal_facts import match_cities


def test_exact_spelling_wins_then_the_least_name(spark):
    cities = spark.createDataFrame(
        [("Омск", "A", "1"), ("омск", "B", "2"), ("\u00a0Тверь\u2003", "C", None)],
        "city_name string, country_name string, region_name string")
    rows = spark.createDataFrame([(1, "омск"), (2, " ОМСК\t"), (3, "тверь"), (4, "Ом ск"), (5, None), (6, "")], "id int, source_city string")
    found = {r["id"]: (r["city_name"], r["country_name"], r["region_name"]) for r in match_cities(rows, cities).collect()}
    assert found == {
        1: ("омск", "B", "2"), 2: ("Омск", "A", "1"), 3: ("\u00a0Тверь\u2003", "C", None),
        4: (None, None, None), 5: (None, None, None), 6: (None, None, None),
    }
