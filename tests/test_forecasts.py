"""Propensity scores beat chance on held-out months; the city trend recovers a known line."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_root
from salespulse.plans.forecasts import agent_month_panel, city_trend_forecast, deal_propensity, fit_propensity
from salespulse.sources.tables import Sources

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2025, 12, 1)


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, os.path.join(data_root(), "sf0.01"))


def test_propensity_ranks_held_out_months(src):
    panel = agent_month_panel(src.employees, src.deals, src.interregional, FIRST, LAST).cache()
    cutoff = F.lit(dt.date(2025, 6, 1))
    train = panel.where(F.col("dealt_next").isNotNull() & (F.col("date_slice") < cutoff))
    held_out = panel.where(F.col("dealt_next").isNotNull() & (F.col("date_slice") >= cutoff))
    model = fit_propensity(train)
    scored = model.transform(held_out.withColumn("dealt_next", F.col("dealt_next").cast("double")))
    auc = BinaryClassificationEvaluator(labelCol="dealt_next", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6


def test_propensity_scores_every_agent_of_the_last_month(src):
    scores = deal_propensity(src.employees, src.deals, src.interregional, FIRST, LAST)
    rows = scores.collect()
    agents = {r.employee_id for r in src.employees.where(F.col("period") == F.lit(LAST)).collect()}
    assert rows and {r.rieltor_id for r in rows} <= agents
    assert all(0.0 <= r.probability <= 1.0 and r.scored_month == dt.date(2026, 1, 1) for r in rows)
    assert len(rows) == len({r.rieltor_id for r in rows})


def test_city_trend_matches_least_squares(spark):
    months = [dt.date(2025, m, 1) for m in range(1, 13)]
    # Made-up report history: one city on an exact line, one with gaps (zero months).
    rows = [(m, "Line", 2 + 3 * i) for i, m in enumerate(months)]
    rows += [(m, "Gaps", v) for m, v in zip(months, [5, 0, 7, 0, 9, 4, 0, 0, 6, 2, 0, 8]) if v]
    report = spark.createDataFrame(rows, "month date, city_name string, sum bigint")
    result = {r.city_name: r for r in city_trend_forecast(report, months[0], months[-1], window=6).collect()}
    assert result["Line"].forecast_agents == pytest.approx(2 + 3 * 12)
    assert result["Line"].month == dt.date(2026, 1, 1) and result["Line"].last_agents == 35
    ys = [0, 0, 6, 2, 0, 8]
    slope, intercept = np.polyfit(np.arange(6), ys, 1)
    assert result["Gaps"].forecast_agents == pytest.approx(max(intercept + slope * 6, 0.0))
    assert result["Gaps"].trend_per_month == pytest.approx(slope)
