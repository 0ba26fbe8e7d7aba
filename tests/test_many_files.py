"""Tests for CSV deliveries with too many files to open sequentially on the driver."""

from __future__ import annotations

import pytest

from footprint_mart.sources import files
from footprint_mart.sources.csv_files import Delivery, read_delivery
from tests.building import spy_on, settings, write_files
from tests.comparing import collect_sorted_rows

CSV_LAYOUTS = [
    "trans_date,wh_name,prod_name,category,waste_kg,co2_kg\n20240101,N,K,C,{},2\n",
    "\ufeffwaste_kg,co2_kg,trans_date,wh_name,prod_name,category\r\n{},2,20240101,N,K,C\r\n",
]


@pytest.mark.parametrize("multiline", [(), ("waste",)])
def test_headers_of_many_files_are_read_on_executors(
    spark, tmp_path, monkeypatch, multiline
):
    file_contents = {
        f"waste {n}%.csv": CSV_LAYOUTS[n % 2].format(n) for n in range(300)
    }
    file_contents["waste 0%.csv"] += "".join(
        f"20240101,N,K,C,{n},2\n" for n in range(300, 2_000)
    )
    folder = write_files(
        tmp_path,
        {**file_contents, "waste.csv": "", "other.csv": CSV_LAYOUTS[0].format(-1)},
    )
    paths = {"sales": None, "energy": None, "waste": "waste*.csv"}
    driver_reads = spy_on(monkeypatch, files, "first_line", lambda _, path: path)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_split_conf):
        df = read_delivery(spark, Delivery(folder, paths, multiline=multiline))
        actual = collect_sorted_rows(df, "waste_kg", "category", "reason")
    assert sorted(actual) == [(n, "C", None) for n in range(2_000)] and not driver_reads
