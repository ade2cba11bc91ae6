"""Column functions on hand-worked values, including odd texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.functions.dates import (
    export_date_from_name,
    parse_dmy,
    percent,
    percent_half_even,
    week_floor,
    window_bounds,
)
from cohortlens.functions.text import classify_center, classify_organ, clean_name, form_label, int_text


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_dmy(spark):
    texts = [
        "5.1.2020", "05.01.2020 10:00", "05.01.70", "31.02.2020", "unbekannt", " 05.01.2020 ",
        "05/01/2020", "5-1-20", "05.01.2020x", "05.01.202", "29.02.2020", "29.02.2019", None, "",
    ]
    got = one_column(spark, texts, parse_dmy)
    d = dt.date
    assert got == [
        d(2020, 1, 5), d(2020, 1, 5), d(1970, 1, 5), None, None, d(2020, 1, 5),
        d(2020, 1, 5), d(2020, 1, 5), None, None, d(2020, 2, 29), None, None, None,
    ]


def test_export_date_and_center(spark):
    names = ["HDP_20200701", "MHHP_20200701", "X_20200701", "KUM_v2_20221014_000005", "HD_20201301_1"]
    assert one_column(spark, names, classify_center) == ["HD", "MHH", None, "KUM", "HD"]
    assert one_column(spark, names, export_date_from_name) == [
        dt.date(2020, 7, 1), dt.date(2020, 7, 1), dt.date(2020, 7, 1), None, None
    ]


def test_classify_organ(spark):
    assert one_column(spark, ["Stamm/a.csv", "LabBio/a.csv", "Niere/Herz.csv"], classify_organ) == [
        "Stammzellen", None, "Niere"
    ]


def test_week_floor_is_sunday(spark):
    got = one_column(spark, [dt.date(2020, 1, 5), dt.date(2020, 1, 11), dt.date(2020, 1, 4)], week_floor, "date")
    assert got == [dt.date(2020, 1, 5), dt.date(2020, 1, 5), dt.date(2019, 12, 29)]


def test_window_clamps_to_month_end(spark):
    df = spark.createDataFrame([(dt.date(2019, 11, 30), 3)], "tx date, m int")
    start, end = window_bounds("tx", "m")
    row = df.select(start.alias("s"), end.alias("e")).first()
    assert (row.s, row.e) == (dt.date(2020, 2, 1), dt.date(2020, 3, 28))


def test_percent_half_even(spark):
    cases = [(1, 32), (1, 0), (1, 8), (3, 8), (23, 4000), (1, 3), (2, 3), (5, 1), (0, 7), (1, 80000)]
    df = spark.createDataFrame(cases, "a long, b long")
    got = [r[0] for r in df.select(percent_half_even("a", "b")).collect()]
    # 1/8 = 12.5 exactly; 3/8 = 37.5; 23/4000 = 0.575; 1/80000 = 0.00125: ties go to the even digit.
    assert got == [3.12, None, 12.5, 37.5, 0.58, 33.33, 66.67, 500.0, 0.0, 0.0]
    raw = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert raw[0] == 100.0 * 1 / 32 and raw[1] is None


def test_form_label(spark):
    forms = ["BacterialComp", "Vir_Viral_complications", "AntiInfProphy", "ParasiteComp", "_Recipient_Information"]
    assert one_column(spark, forms, form_label) == [
        "Bacterial complications", "Vir Viral complications", "Antinfectiouse prophylaxis",
        "Parasite complications", "Recipient Information",
    ]


def test_clean_name_and_status(spark):
    assert one_column(spark, ["PatientID", "Probe_ID_Lab", "Patient_ID", "Erfassungsdatum"], clean_name) == [
        "patient_id", "probe_id_lab", "patient_id", "erfassungsdatum"
    ]
    assert one_column(spark, ["2", " 2", "-1", "NA", "2.0", "", None, "99999999999"], int_text) == [
        2, 2, -1, None, None, None, None, None
    ]
