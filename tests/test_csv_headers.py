"""Test that batch and streaming ingestion map columns by each CSV file's header when layouts differ."""

from tests.support import rows_of
from tillmart.cli import main
from tillmart.plans.warehouse import Warehouse
from tillmart.streaming.csv_ingest import CsvIngest

# The malformed rows and the file with no order date column are synthetic test data.
FILES = {
    "a.csv": [
        '﻿"PRODUCT_ID",Note,order_date,Order_ID,Transaction_ID,Customer_Name',
        'P1,"x,y",2024-12-31,O1,T1," Zoë ""Z"", Jr"',
        "",
        "P1,x,2024-12-31,O1,T2",
        "P1,x,2024-02-30,O1,T3,",
        "P1,x,2023-01-01,O1,Transaction_ID,",
    ],
    "b.csv": 2
    * [
        "Transaction_ID,Order_ID,Order_Date,Order_Year,Product_ID",
        "T4,O2,2025-01-02,2024,P2",
    ],
    "c.csv": ["Transaction_ID,Order_ID,Product_ID", "T5,O3,P3"],
}


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir.mkdir()
    for file_name, lines in FILES.items():
        (landing_dir / file_name).write_text("\r\n".join(lines), encoding="utf-8")
    assert (
        main(["load", str(landing_dir), warehouse.root, str(tmp_path / "records")]) == 0
    )
    assert main(["ingest", str(landing_dir), warehouse.root, "--by-header"]) == 0

    stream_job = CsvIngest(spark, warehouse.stream_path("csv_ingest"))
    batch_outputs = spark.read.parquet(str(tmp_path / "records")), spark.read.parquet(
        warehouse.quarantine_path
    )
    for valid_df, quarantine_df in (
        batch_outputs,
        (stream_job.records(), stream_job.quarantine()),
    ):
        assert rows_of(
            valid_df, "transaction_id", "order_year", "customer_name", "quantity"
        ) == [
            ("T1", 2024, ' Zoë "Z", Jr', None),
            ("T4", 2024, None, None),
            ("T4", 2024, None, None),
            ("Transaction_ID", 2023, None, None),
        ]
        assert rows_of(
            quarantine_df, "file_name", "reason", "bad_column", "line_text"
        ) == [
            ("a.csv", "bad_shape", None, FILES["a.csv"][3]),
            ("a.csv", "bad_value", "order_date", FILES["a.csv"][4]),
            *(
                ("c.csv", "bad_header", "order_date", text)
                for text in sorted(FILES["c.csv"])
            ),
        ]
