"""Predefined parameterised queries and scripts over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from stencilmart.audience.settings import DEFAULT_SETTINGS
from stencilmart.functions.dates import in_lookback
from stencilmart.operators.relational import union_all
from stencilmart.operators.spec_columns import ColumnSpec, columns_from_specs
from stencilmart.plans.audit import AuditLog
from stencilmart.plans.parameters import (
    parse_annotated_bindings,
    parse_date,
    parse_int_list,
    read_parameters,
    run_on_family,
    run_query,
)
from stencilmart.plans.replies import StoredResult
from stencilmart.plans.scripts import run_script
from stencilmart.resources import resource_path
from stencilmart.sources.dataset import load_folder_tables
from stencilmart.sources.folders import ScratchFolder
from stencilmart.sources.tables import TableFamily
from stencilmart.sources.tsv import read_control_frame

BUSY_CATEGORIES = """
SELECT category_id, :label AS label, count(*) AS browse_count,
       count(DISTINCT user_id) AS users, max(browse_date) AS last_date
FROM {browses}
WHERE category_id IS NOT NULL AND site IN (:sites)
  AND browse_date >= date_sub(:run_date, :days) AND browse_date < :run_date
GROUP BY category_id
HAVING count(*) >= :minimum
"""
BUSY_CATEGORIES_TYPES = {
    "run_date": parse_date,
    "days": int,
    "sites": parse_int_list,
    "minimum": int,
    "label": str,
}

DAILY_PURCHASES = """
SELECT :prefix AS prefix, purchase_date,
       count(*) AS purchase_count, count(DISTINCT user_id) AS buyers
FROM IDENTIFIER(:purchases)
GROUP BY purchase_date
"""
REGIONS = {
    "home": "site IN (0, 100)",
    "north": "site IN (7, 21)",
    "rest": "site IS NULL OR site NOT IN (0, 100, 7, 21)",
}

BID_REPORT_VARIABLES = (
    "prefix",
    "run_date:date",
    "days:int",
    "sites:int_list",
    "label",
)
BID_REPORTS = [
    ("home", "2025-05-01", "90", "0, 100", "it's 0,100; ok"),
    ("north", "2025-04-15", "28", "7", "007"),
    ("idle", "2025-05-01", "90", "", "none"),
]


def param_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequently browsed categories in the lookback window, using a typed parameter file."""
    values = read_parameters(
        spark, resource_path("busy_categories.tsv"), BUSY_CATEGORIES_TYPES
    )
    browses_df = load_folder_tables(spark, sf_dir)["browses"]
    return run_query(spark, BUSY_CATEGORIES, values, browses=browses_df)


def param_table_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write purchases to one prefixed table per region and run the same daily report on each."""
    purchases_df = load_folder_tables(spark, sf_dir)["purchases"]
    base_family = TableFamily.scratch(spark, "regions")
    reports = []
    for region, site_filter in REGIONS.items():
        family = base_family.with_prefix(f"{region}_")
        family.table("purchases").create(purchases_df.where(site_filter))
        reports.append(
            run_on_family(family, DAILY_PURCHASES, ["purchases"], {"prefix": region})
        )
    return union_all(reports)


def spec_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's browse count per window and last browse date per site in the specs."""

    def count_browses_in_window(row: Row) -> Column:
        return count_if(
            expr(in_lookback("browse_date", DEFAULT_SETTINGS.run_date, row.days))
        )

    def get_last_browse_date(row: Row) -> Column:
        return F.max(when(col("site") == row.site, col("browse_date")))

    def read_spec_table(file_name: str, value_column: str) -> DataFrame:
        return read_control_frame(
            spark,
            resource_path(file_name),
            f"row_no int, name string, {value_column} int",
        )

    specs = [
        ColumnSpec(
            read_spec_table("window_columns.tsv", "days"), count_browses_in_window
        ),
        ColumnSpec(read_spec_table("site_columns.tsv", "site"), get_last_browse_date),
    ]
    browses_df = load_folder_tables(spark, sf_dir)["browses"].where(
        "user_id IS NOT NULL"
    )
    return columns_from_specs(browses_df, specs, keys=["user_id"])


def _create_input_database(spark: SparkSession, sf_dir: str, *table_names: str) -> str:
    family = TableFamily.scratch(spark, "script")
    for name in table_names:
        family.table(name).attach(f"{sf_dir}/{name}.parquet")
    return family.database


def run_script_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a logged five-statement script that reports the cohort's recent purchases."""
    database = _create_input_database(spark, sf_dir, "purchases", "cohort_users")
    values = {"database": database, "run_date": DEFAULT_SETTINGS.run_date}
    log_folder = ScratchFolder(spark, "script_log").path
    return run_script(
        spark, resource_path("recent_cohort_purchases.sql"), log_folder, values=values
    )


def typed_script_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the bid report for three sets of command-line parameters and union the outputs."""
    database = _create_input_database(spark, sf_dir, "bids", "cohort_users")
    scratch = ScratchFolder(spark, "bids")
    results = []
    for raw_values in BID_REPORTS:
        values = parse_annotated_bindings(
            [("database", database), *zip(BID_REPORT_VARIABLES, raw_values)]
        )
        output_folder, log_folder = (
            f"{scratch.path}/{values['prefix']}/{name}" for name in ("output", "log")
        )
        run_script(
            spark,
            resource_path("cohort_bids.sql"),
            log_folder,
            values=values,
            output=output_folder,
        )
        results.append(StoredResult(spark, output_folder).read())
    return union_all(results)


def script_reply_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a script with two sorted purchase reports and return its log with all result rows."""
    values = {"database": _create_input_database(spark, sf_dir, "purchases")}
    log_folder = ScratchFolder(spark, "script_log").path
    run_script(spark, resource_path("purchase_reports.sql"), log_folder, values=values)
    return AuditLog(spark, log_folder).transcript()
