"""End-to-end refresh tests: reruns, failures, restarts, the warehouse and the CLI."""

import os
import uuid
from datetime import date, datetime

import pytest

from martwright import (
    LakeFolder,
    SourceSystems,
    cli,
)
from martwright.operators.relational import decimals_as_doubles
from martwright.queries.cleaning import quarantine_order_items
from martwright.sinks.layers import Layer

RUN_TIME = datetime(2021, 4, 1, 6)
MONTHLY_SALES = [(date(2016, 1, 1), 230.0), (date(2017, 2, 1), 20.0)]

# Synthetic retail data as plain CSV files, without row numbers.
SOURCE_FILES = {
    "exports/orders.csv": (
        "order_id,customer_id,order_status,order_date,required_date,shipped_date,store_id,staff_id,"
        "Extraction_Date\n"
        "1,1,4,2016-01-01,2016-01-03,2016-01-04,1,1,1700000000\n"
        "2,1,NULL,2/5/2017,2/6/2017,NULL,1,1,1700000000\n"
    ),
    "exports/order_items.csv": (
        "order_id,item_id,product_id,quantity,list_price,discount\n"
        "1,1,1,2,100,0.1\n1,1,1,2,100.0,0.10\n1,2,2,1,50,\n2,1,2,1,20,0\n2,2,2,-1,20,0\n"
    ),
    "lake/customers.csv": "customer_id,first_name,last_name,email,state\n1,ada,ek,a@b.example,WA\n",
    "lake/products.csv": (
        "product_id,product_name,brand_id,category_id,model_year,list_price\n"
        '1,"rim 16""",1,1,2016,100\n2,bell,1,1,2016,50\n'
    ),
    "lake/stores.csv": "store_id,store_name,state,zip_code\n1,north shop,wa,\n1,aa renamed,or,\n",
    "lake/staffs.csv": "staff_id,first_name,last_name,email,manager_id\n1,bo,,b@b.example,NULL\n",
    "lake/brands.csv": "brand_id,brand_name\n1,acme\n",
    "lake/categories.csv": "category_id,category_name\n1,parts\n",
    "lake/stocks.csv": "store_id,product_id,quantity\n1,1,0\n",
    "lake/extra/returns.csv": "order_id,note\n1,n/a\n1,\n",
}


@pytest.fixture
def shop(spark, tmp_path):
    for path, content in SOURCE_FILES.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    return SourceSystems(
        LakeFolder(spark, f"{tmp_path}/exports"), LakeFolder(spark, f"{tmp_path}/lake")
    )


class DiskFullStore(Layer):
    def write(self, name, df, stored_as=None):
        super().write(name, df.limit(1), stored_as)
        raise OSError("No space left")


def test_quarantine_rerun_overwrites_both_outputs(
    spark, odd_folder, empty_folder, tmp_path
):
    for input_dir, has_rows in ((odd_folder, True), (empty_folder, False)):
        quarantine_order_items(spark, input_dir, str(tmp_path))
        for suffix in ("cleaned", "rejected"):
            output_df = spark.read.parquet(
                f"{tmp_path}/quarantine/order_items_{suffix}"
            )
            assert output_df.isEmpty() != has_rows


def test_cli_lists_and_runs_queries_by_name(spark, odd_folder, tmp_path, capsys):
    cli.main(["list"])
    assert "Revenue per month." in capsys.readouterr().out
    cli.main(["query", "dim_store", odd_folder, "--output", f"{tmp_path}/stores"])
    assert (
        spark.read.parquet(f"{tmp_path}/stores")
        .filter("store_name = 'Twin Shop'")
        .count()
        == 2
    )


def test_stream_job_reports_missing_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            "stream fact-sales --lines a --orders b --output c --checkpoint d".split()
        )
    assert "fact-sales needs --rate" in capsys.readouterr().err
