"""Cities compared: which ones others feed with deals, and which months are out of line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.plans.analytics import monthly_cross_city_deals
from salespulse.plans.deal_facts import latest_deals, match_cities
from salespulse.session import ensure_checkpoint_dir

DAMPING = 0.85
# Ranks count as settled when no city's can still move by more than this part of itself.
SETTLED = 1e-5


def weighted_page_rank(flows: DataFrame, damping: float = DAMPING) -> DataFrame:
    """`city_name` and `rank` of every city at either end of `flows` (agent_city, deal_city, deals).

    A city passes its rank on in proportion to its flows; one without
    outgoing flow passes it to all cities equally.
    """
    ensure_checkpoint_dir(flows.sparkSession)
    sent = flows.groupBy("agent_city").agg(F.sum("deals").alias("sent"))
    shares = flows.join(sent, "agent_city").select("agent_city", "deal_city", (F.col("deals") / F.col("sent")).alias("share")).checkpoint()
    names = shares.select(F.col("agent_city").alias("city_name")).union(shares.select("deal_city")).distinct()
    cities = names.join(sent, F.col("city_name") == F.col("agent_city"), "left").select("city_name", F.col("sent").isNull().alias("keeps")).checkpoint()
    n = cities.count()
    ranks = cities.withColumn("rank", F.lit(1 / max(1, n)))
    while n:
        received = ranks.join(shares, F.col("city_name") == F.col("agent_city")).groupBy("deal_city").agg(
            F.sum(F.col("rank") * F.col("share")).alias("received"))
        spread = ranks.agg(F.sum(F.when(F.col("keeps"), F.col("rank")).otherwise(0.0))).first()[0]
        rank = (1 - damping + damping * spread) / n + damping * F.coalesce("received", F.lit(0.0))
        moved = ranks.withColumnRenamed("rank", "old").join(received, F.col("city_name") == F.col("deal_city"), "left").select(
            "city_name", "keeps", "old", rank.alias("rank")).checkpoint()
        ranks = moved.select("city_name", "keeps", "rank")
        change = moved.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        if change * damping / (1 - damping) < SETTLED:
            break
    return ranks.select("city_name", "rank")


def city_flow_rank(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date, damping: float = DAMPING
) -> DataFrame:
    """Cities by how strongly agents of other cities bring deals there, directly and through further cities."""
    ensure_checkpoint_dir(employees.sparkSession)
    flows = monthly_cross_city_deals(employees, deals, interregional, first, last).groupBy("agent_city", "deal_city").agg(
        F.sum("deals").alias("deals")).checkpoint()
    ends = flows.select(F.col("deal_city").alias("city_name"), F.col("deals").alias("deals_in"), F.lit(0).alias("deals_out")).union(
        flows.select("agent_city", F.lit(0), "deals"))
    totals = ends.groupBy("city_name").agg(F.sum("deals_in").alias("deals_in"), F.sum("deals_out").alias("deals_out"))
    return weighted_page_rank(flows, damping).join(totals, "city_name").select("city_name", "rank", "deals_in", "deals_out")


# Months whose mean is the forecast, and months whose errors give the usual range.
LEVEL_MONTHS, ERROR_MONTHS = 6, 12
# Width of the usual range in standard deviations.
DEVIATIONS = 2.0


def city_deal_anomalies(
    deals: DataFrame, interregional: DataFrame, cities: DataFrame, first: dt.date, start: dt.date, last: dt.date
) -> DataFrame:
    """Months from `start` to `last` in which a city's counted deals leave its usual range.

    The forecast is the mean of the city's months before. The range widens
    with the forecast, as counts do, and with how far the city's own earlier
    months lay from theirs, taking the median so that one odd month does not
    hide the next. Later deals never change a month's range.
    """
    month_number = F.year("month") * 12 + F.month("month")
    counted = (
        latest_deals(deals, interregional)
        .where(F.col("counted") & F.col("month").between(F.lit(first), F.lit(last)))
        .groupBy("month", "source_city").agg(F.count("*").alias("deals"))
    )
    per_city = match_cities(counted, cities).where("city_name is not null").groupBy("city_name", "month").agg(F.sum("deals").alias("deals"))
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    filled = (
        per_city.groupBy("city_name")
        .agg(F.min("month").alias("began"), F.map_from_entries(F.collect_list(F.struct("month", "deals"))).alias("dealt"))
        .select("city_name", "began", "dealt", F.explode(months).alias("month"))
        .select("city_name", "began", "month", F.coalesce(F.try_element_at("dealt", F.col("month")), F.lit(0)).alias("deals"))
    )

    def before(months: int):
        return Window.partitionBy("city_name").orderBy(month_number).rangeBetween(-months, -1)

    expected = F.coalesce(F.avg("deals").over(before(LEVEL_MONTHS)), F.lit(0.0))
    # Squared errors in units of what counts of that size vary by on their own.
    error = F.when(F.col("month") > F.lit(first), F.pow(F.col("deals") - F.col("expected"), 2) / (F.col("expected") + 1))
    # The median of squared normal errors is 0.455 of their mean.
    spread = F.greatest(F.lit(1.0), F.coalesce(F.percentile_approx("error", 0.5).over(before(ERROR_MONTHS)) / 0.455, F.lit(1.0)))
    reach = DEVIATIONS * F.sqrt(F.col("spread") * (F.col("expected") + 1))
    judged = filled.withColumn("expected", expected).withColumn("error", error).withColumn("spread", spread).withColumn("reach", reach)
    rows = judged.where((F.col("month") >= F.lit(start)) & (F.col("began") < F.col("month"))).select(
        "month", "city_name", "deals", "expected",
        F.greatest(F.lit(0.0), F.col("expected") - F.col("reach")).alias("low"), (F.col("expected") + F.col("reach")).alias("high"))
    return rows.withColumn("out_of_line", (F.col("deals") < F.col("low")) | (F.col("deals") > F.col("high")))
