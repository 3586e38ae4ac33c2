"""Forward-looking views: each agent's chance of dealing next month, each city's next-month count.

Both are trained on the monthly history as Spark jobs: the agent panel is
built with joins and per-agent windows over at most the months of the
range, the propensity model is Spark MLlib's logistic regression, and the
city forecast is a least-squares trend computed with one grouped aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.functions.periods import add_months, months_between
from salespulse.operators.activity import agent_flags
from salespulse.operators.feeds import classified_deals
from salespulse.operators.roster import sales_roster
from salespulse.plans.history import city_deals_trend
from salespulse.session import ensure_checkpoint_dir

FEATURES = ["tenure_months", "hr_tenure_known", "deals_this_month", "dealt_this_month", "dealt_last_3", "dealt_last_6"]


def _month_index(col: str) -> F.Column:
    return F.year(col) * 12 + F.month(col)


def agent_month_panel(employees: DataFrame, deals: DataFrame, interregional: DataFrame,
                      first: dt.date, last: dt.date) -> DataFrame:
    """One row per (month, eligible agent) with activity features and next month's outcome.

    `dealt_next` is whether the agent is an eligible dealing agent next
    month; it is NULL for the last month of the range, whose next month is
    not observed yet.
    """
    roster = (
        sales_roster(employees, first, last)
        .groupBy("date_slice", "rieltor_id")
        .agg(F.max("old_experience_ten_days").alias("tenure_months"),
             F.max(F.col("experience_ten_days").isNotNull().cast("int")).alias("hr_tenure_known"))
    )
    deal_rows = classified_deals(deals, interregional, first, last, with_month=True)
    counts = deal_rows.where(F.col("rieltor_id").isNotNull()).groupBy("date_slice", "rieltor_id").agg(
        F.count("*").alias("deals_this_month"))
    panel = roster.join(counts, ["date_slice", "rieltor_id"], "left").fillna(0, ["deals_this_month"])
    panel = panel.withColumn("dealt_this_month", (F.col("deals_this_month") > 0).cast("int"))
    panel = panel.withColumn("idx", _month_index("date_slice"))
    history = Window.partitionBy("rieltor_id").orderBy("idx")
    panel = (
        panel.withColumn("dealt_last_3", F.coalesce(F.sum("dealt_this_month").over(history.rangeBetween(-3, -1)), F.lit(0)))
        .withColumn("dealt_last_6", F.coalesce(F.sum("dealt_this_month").over(history.rangeBetween(-6, -1)), F.lit(0)))
    )
    dealing_next = (
        agent_flags(deal_rows).join(roster.select("date_slice", "rieltor_id"), ["date_slice", "rieltor_id"], "left_semi")
        .select(F.add_months("date_slice", -1).alias("date_slice"), "rieltor_id", F.lit(1).alias("dealt_next"))
    )
    last_month = F.lit(months_between(first, last)[-1])
    return (
        panel.join(dealing_next, ["date_slice", "rieltor_id"], "left")
        .withColumn("dealt_next", F.when(F.col("date_slice") < last_month, F.coalesce("dealt_next", F.lit(0))))
        .withColumn("tenure_months", F.coalesce(F.col("tenure_months"), F.lit(0)).cast("double"))
    )


def deal_propensity(employees: DataFrame, deals: DataFrame, interregional: DataFrame,
                    first: dt.date, last: dt.date) -> DataFrame:
    """Chance that each eligible agent of `last` closes a classified deal in the month after.

    A logistic regression is fitted on every earlier (month, agent) of the
    range, whose next month is known, and applied to the agents of `last`.
    The panel is checkpointed once, so the optimizer's passes read it
    instead of recomputing its joins and windows.
    """
    ensure_checkpoint_dir(employees.sparkSession)
    panel = agent_month_panel(employees, deals, interregional, first, last).checkpoint()
    model = fit_propensity(panel.where(F.col("dealt_next").isNotNull()))
    scored = model.transform(panel.where(F.col("date_slice") == F.lit(months_between(first, last)[-1])))
    return scored.select(
        F.col("date_slice").alias("month"),
        F.lit(add_months(months_between(first, last)[-1], 1)).alias("scored_month"),
        "rieltor_id",
        F.col("tenure_months").cast("int").alias("tenure_months"),
        "deals_this_month",
        F.col("dealt_last_3").cast("int").alias("dealt_last_3"),
        F.col("dealt_last_6").cast("int").alias("dealt_last_6"),
        vector_to_array("probability")[1].alias("probability"),
    )


def fit_propensity(training: DataFrame):
    """Logistic regression of `dealt_next` on the panel features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="dealt_next", maxIter=25, tol=1e-4, regParam=0.01)
    return Pipeline(stages=[assembler, regression]).fit(
        training.withColumn("dealt_next", F.col("dealt_next").cast("double"))
    )


def city_trend_forecast(report_rows: DataFrame, first: dt.date, last: dt.date, window: int | None = None) -> DataFrame:
    """Next month's dealing agents per city from a least-squares line over all months, or the last `window`.

    `report_rows` are city report rows (month, city_name, sum). A city's
    missing months count as zero: with x the month index over the fixed
    window, the sums of x and x*x are known in advance, so only the months
    present in the report enter the aggregate. The forecast is clipped at 0.
    """
    months = months_between(first, last)[-(window or 0):]
    k = len(months)
    target = add_months(months[-1], 1)
    # x counts months relative to the forecast month (-k .. -1), so the
    # forecast is the fitted line's intercept.
    tx = target.year * 12 + target.month
    xs = [m.year * 12 + m.month - tx for m in months]
    sx, sxx = float(sum(xs)), float(sum(x * x for x in xs))
    rows = report_rows.where(F.col("month").between(F.lit(months[0]), F.lit(months[-1]))).select(
        "city_name", (_month_index("month") - F.lit(tx)).cast("double").alias("x"), F.col("sum").cast("double").alias("y"),
        (F.col("month") == F.lit(months[-1])).alias("is_last"),
    )
    sums = rows.groupBy("city_name").agg(
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.coalesce(F.max(F.when(F.col("is_last"), F.col("y"))), F.lit(0.0)).alias("last_value"),
    )
    denominator = k * sxx - sx * sx
    slope = (F.lit(float(k)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denominator) if denominator else F.lit(0.0)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(float(k))
    return sums.select(
        "city_name",
        F.lit(target).alias("month"),
        F.greatest(intercept, F.lit(0.0)).alias("forecast_agents"),
        F.col("last_value").cast("bigint").alias("last_agents"),
        slope.alias("trend_per_month"),
    )


def city_deal_forecast(employees: DataFrame, deals: DataFrame, interregional: DataFrame,
                       first: dt.date, last: dt.date, window: int | None = None) -> DataFrame:
    """Forecast of next month's dealing agents per city from the city deals report history."""
    report = city_deals_trend(employees, deals, interregional, first, last)
    return city_trend_forecast(report, first, last, window)
