"""Report outputs: the stored report tables, the CSV export of the profit
report and the plan as hosted-sheet records.

Outputs go to the folder given by the caller, or to a fresh folder under
the shared checkpoint folder (``spark.checkpoint.dir``) when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import inventory, profit
from shelfwise.session import scratch_path
from shelfwise.settings import DEFAULT, ReportSettings
from shelfwise.sinks.export import read_text_csv, sheet_records, typed_record, write_json_lines, write_quoted_csv
from shelfwise.sinks.store import replace_partitions
from shelfwise.sources.tables import PRODUCTS, read_table


def store_profit_report(report: DataFrame, path: str) -> None:
    """The report table by (day, product); re-run days replace their rows."""
    replace_partitions(report, path, "day")


def store_purchase_plan(plan: DataFrame, path: str) -> None:
    """The plan table by (report_date, product); re-run dates replace theirs."""
    replace_partitions(plan, path, "report_date")


def profit_report_csv_export(spark: SparkSession, folder: str, out: str | None = None,
                             settings: ReportSettings = DEFAULT) -> DataFrame:
    """Write the profit report as quoted CSV ordered by day and product, and
    read it back as text."""
    out = out or scratch_path(spark, "profit-report-csv")
    report = profit.daily_profit_report(spark, folder, settings)
    write_quoted_csv(report, out, ["day", "product_id"])
    back = read_text_csv(spark, out, profit.REPORT_COLUMNS)
    return back.select("product_id", "day", "profit", "total_profit", "payout")


def plan_sheet_records_export(spark: SparkSession, folder: str, out: str | None = None,
                              settings: ReportSettings = DEFAULT) -> DataFrame:
    """Purchase plan rows as sheet records (JSON lines, one per plan row)."""
    out = out or scratch_path(spark, "plan-records")
    plan = inventory.purchase_plan(spark, folder, settings)
    records = sheet_records(plan, ["report_date"], settings.hours_zone)
    write_json_lines(records, out)
    return records.select("report_date", "product_id", "record").withColumn(
        "record", F.col("record").cast("string")
    )


def catalogue_sheet_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The catalogue as records of a sheet with typed columns (JSON lines, one per product)."""
    products = read_table(spark, folder, PRODUCTS)
    records = products.select("product_id", typed_record(products).alias("record"))
    write_json_lines(records, out or scratch_path(spark, "catalogue-records"))
    return records
