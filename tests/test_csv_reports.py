"""Publishing a city report as CSV and reading it back."""

from __future__ import annotations

import datetime as dt
import glob

from salespulse.schemas import city_report_schema
from salespulse.session import run_dir
from salespulse.sources.csv_reports import read_city_report, read_city_reports, write_city_report

# Made-up city names chosen to exercise quoting, sorting and NULL handling.
ROWS = [
    ("Ярославль", 1, None, 3, 4, dt.date(2025, 11, 1)),
    ("Abakan", None, 2, None, 2, dt.date(2025, 11, 1)),
    ("Город, с запятой", 5, None, None, 5, dt.date(2025, 11, 1)),
    ('Say "hi"', None, None, 1, 1, dt.date(2025, 11, 1)),
    ("Two\nlines", 1, 1, 1, 3, dt.date(2025, 11, 1)),
    (None, 2, None, None, 2, dt.date(2025, 11, 1)),
    (" Spaced city ", 1, None, None, 1, dt.date(2025, 11, 1)),
]


def test_round_trip_and_file_format(spark):
    report = spark.createDataFrame(ROWS, city_report_schema("date_deal"))
    path = run_dir(spark, "test-csv") + "/deals"
    write_city_report(report, path)
    files = glob.glob(path + "/*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.startswith("city_name,experience_0_3,experience_3_6,experience_6_plus,sum,date_deal\n")
    assert '"Город, с запятой",5,,,5,2025-11-01' in text
    assert '"Say ""hi""",,,1,1,2025-11-01' in text
    assert text.rstrip("\n").endswith(",2,,,2,2025-11-01")
    order = [line.split(",")[0] for line in text.splitlines()[1:4]]
    assert order == [" Spaced city ", "Abakan", '"Say ""hi"""']
    back = read_city_report(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)


def test_reading_several_kinds(spark):
    folder = run_dir(spark, "test-csv")
    for column in ("date_slice", "date_deposit"):
        write_city_report(spark.createDataFrame(ROWS[:2], city_report_schema(column)), f"{folder}/{column}")
    both = read_city_reports(spark, [f"{folder}/date_slice", f"{folder}/date_deposit"])
    kinds = sorted((r.report_kind, r.city_name) for r in both.collect())
    assert kinds == [("deposits", "Abakan"), ("deposits", "Ярославль"), ("roster", "Abakan"), ("roster", "Ярославль")]
    assert both.columns[0] == "report_kind" and both.columns[-1] == "report_date"
