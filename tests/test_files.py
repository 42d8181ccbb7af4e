"""Reading landed sales CSV files and profile JSON files, end to end."""

import json
import os

import pytest
from orderlake.sources.files import read_sales_csv

# made-up profiles and sales for the test: three profiles, four sales, one
# of them for a customer without a profile
PROFILES = [
    {"id": 21, "name": "Ola", "username": "ola9", "email": "ola@example.org",
     "address": {"geo": {"lat": "12.5000", "lng": "-7.2500"}}},
    {"id": 22, "name": "Per", "username": "per", "email": "per@example.org",
     "address": {"geo": {"lat": "-3.0100", "lng": "88.4000"}}},
    {"id": 23, "name": "Ute", "username": "ute", "email": "ute@example.org"},
]
SALES = ("product_id,customer_id,quantity,price,order_date,order_id,note\n"
         "900,21,4,2.5,4/9/2024,71,p\n901,22,1,99.0,2024-08-30,72,q\n"
         "902,23,6,0.5,4/1/2024,73,r\n903,29,8,7.25,,74,s\n")


@pytest.fixture()
def landed(tmp_path):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales" / "part-1.csv").write_text(SALES)
    (tmp_path / "users").mkdir()
    (tmp_path / "users" / "page-1.json").write_text(json.dumps(PROFILES, indent=2))
    return str(tmp_path)


def test_csv_binds_columns_by_header_and_keeps_unknown_ones(spark, landed):
    sales = read_sales_csv(spark, os.path.join(landed, "sales"))
    assert dict(sales.dtypes)["quantity"] == "bigint"
    assert dict(sales.dtypes)["note"] == "string"
    row = sales.filter("order_id = 71").first()
    assert (row.customer_id, row.product_id, row.quantity, row.price) == (21, 900, 4, 2.5)


def test_files_with_their_own_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("customer_id,product_id,quantity\n5,800,1\n")
    (tmp_path / "b.csv").write_text("quantity,note,product_id,customer_id\n2,x,801,6\n")
    rows = {(r.customer_id, r.product_id, r.quantity, r.note) for r in read_sales_csv(spark, str(tmp_path)).collect()}
    assert rows == {(5, 800, 1, None), (6, 801, 2, "x")}
