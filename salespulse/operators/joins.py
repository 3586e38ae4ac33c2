"""Joins of deals to the roster and to the city dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_roster(deals: DataFrame, roster: DataFrame, keep_deal_city: str | None = None) -> DataFrame:
    """Inner equi-join of deal rows to roster rows on (date_slice, rieltor_id).

    NULL or unknown agents drop out; repeats on either side multiply. When
    `keep_deal_city` is given, the deal's city is kept under that name and
    the roster's city is the `city_name` of the result. Adaptive execution
    picks broadcast or sort-merge from the measured sizes and splits a
    skewed agent's partition.
    """
    if keep_deal_city:
        deals = deals.withColumnRenamed("city_name", keep_deal_city)
    else:
        roster = roster.drop("city_name")
    return deals.join(roster, ["date_slice", "rieltor_id"], "inner")


def attach_cities(df: DataFrame, cities: DataFrame, on: str = "city_name") -> DataFrame:
    """Left lookup of country, region and foreign flag by exact city name.

    Adaptive execution picks the join from the measured size of the city list.
    Unmatched or NULL cities get NULL attributes and keep their row.
    """
    dimension = cities.select(
        F.col("city_name").alias(on), "country_name", "region_name", "is_foreign"
    ).dropDuplicates([on])
    return df.join(dimension, on, "left").select(*df.columns, "country_name", "region_name", "is_foreign")
