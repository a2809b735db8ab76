"""Refresh pipeline: load CSV lines into the clean table, then export the dashboard documents.

Every step is idempotent: it overwrites its own output, leaves its inputs unchanged and uses no state from
earlier runs. A refresh that fails at any point can simply be rerun.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, from_json, lit, when

from tillmart.plans.dashboard.export import export_dashboard, stored_document
from tillmart.plans.marts.catalog import MARTS
from tillmart.plans.profiling.profile import Census, numeric_summary
from tillmart.plans.warehouse import Warehouse
from tillmart.session import run_concurrently
from tillmart.sources.csv_exports import (
    ACCEPTED,
    REJECTED,
    get_accepted_records,
    read_csv_files,
    rejected_lines,
)
from tillmart.sources.csv_headers import check_lines_by_header
from tillmart.sources.workspace import materialize

# Columns profiled on every load for label frequencies and numeric distributions.
PROFILED_LABEL_COLUMNS = ("customer_gender", "payment_method")
PROFILED_NUMERIC_COLUMNS = ("customer_age",)


@dataclass(frozen=True)
class LoadCounts:
    accepted_lines: int
    rejected_lines: int


def write_profile(raw: DataFrame, output_dir: str) -> None:
    """Profile the raw lines and overwrite the four JSON reports in ``output_dir``."""
    profile = Census.of(raw, PROFILED_LABEL_COLUMNS).stored()
    reports = {
        "shape": profile.shape,
        "missing_values": profile.missing_values,
        "label_frequencies": profile.label_frequencies,
        "age_distribution": partial(numeric_summary, raw, PROFILED_NUMERIC_COLUMNS),
    }

    def write_report(name: str) -> None:
        reports[name]().write.json(
            f"{output_dir}/{name}", mode="overwrite", ignoreNullFields=False
        )

    run_concurrently(
        raw.sparkSession, (partial(write_report, name) for name in reports)
    )


def _materialize_checked_lines(checked_lines: DataFrame) -> DataFrame:
    """Materialize the typed columns so the CSV is parsed only once. Raw text is kept only for rejected lines."""
    text_if_rejected = when(col("status") == REJECTED, col("line_text"))
    return materialize(
        checked_lines.withColumn("line_text", text_if_rejected), "checked-lines"
    )


def load_csv_folder(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Parse each CSV file using its own header and return typed records. Rejects overwrite the quarantine table."""
    checked = _materialize_checked_lines(
        check_lines_by_header(read_csv_files(warehouse.spark, csv_dir))
    )
    rejected_lines(checked).write.parquet(warehouse.quarantine_path, mode="overwrite")
    return get_accepted_records(checked)


def load_clean_table(checked_lines: DataFrame, warehouse: Warehouse) -> LoadCounts:
    """Rebuild the warehouse's clean table, quarantine table and profile from the output of ``check_lines``."""
    checked = _materialize_checked_lines(checked_lines)
    raw = get_accepted_records(checked)

    def count_lines() -> LoadCounts:
        return LoadCounts(
            *checked.agg(
                *(count_if(col("status") == s) for s in (ACCEPTED, REJECTED))
            ).first()
        )

    counts, *_ = run_concurrently(
        warehouse.spark,
        [
            count_lines,
            lambda: warehouse.rebuild_clean_table(raw),
            lambda: rejected_lines(checked).write.parquet(
                warehouse.quarantine_path, mode="overwrite"
            ),
            lambda: write_profile(raw, warehouse.profile_path),
        ],
    )
    return counts


def refresh(checked_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load, clean and export the lines, and return one row with the load counts and the exported KPIs."""
    counts = load_clean_table(checked_lines, warehouse)
    sales = warehouse.sales()
    export_dashboard(sales, warehouse.exports_path)

    clean_row_count = sales.table.count()
    load_stats = {
        "accepted_lines": counts.accepted_lines,
        "rejected_lines": counts.rejected_lines,
        "duplicate_count": counts.accepted_lines - clean_row_count,
        "clean_rows": clean_row_count,
    }
    kpis = from_json("file_text", MARTS["kpis"].rows(sales).schema).alias("kpis")
    exported_kpis = stored_document(
        warehouse.spark, warehouse.exports_path, "kpis"
    ).select(kpis)
    return exported_kpis.select(
        *(lit(count).cast("bigint").alias(name) for name, count in load_stats.items()),
        "kpis.*",
    )
