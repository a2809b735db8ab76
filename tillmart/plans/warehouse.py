"""The warehouse directory, written by the refresh jobs and read by the dashboard."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, sort_array

from tillmart.operators.cleaning import clean_lines
from tillmart.operators.sales import Sales
from tillmart.schema import to_ddl
from tillmart.sources.clean_table import read_clean_table, write_clean_table
from tillmart.sources.stamps import rebuild_if_stale, read_marker, compute_signature
from tillmart.sources.workspace import new_scratch_path

# Maps each dashboard filter menu to the column that supplies its options.
FILTER_MENU_COLUMNS = {
    "months": "year_month",
    "categories": "product_category",
    "channels": "sales_channel",
}
FILTER_MENU_SCHEMA = f"earliest bigint, latest bigint, {to_ddl(dict.fromkeys(FILTER_MENU_COLUMNS, 'array<string>'))}"


@dataclass(frozen=True)
class Warehouse:
    """Storage layout for job outputs. Jobs overwrite only these subdirectories, never ``root`` itself."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a new one in the shared scratch directory if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    @property
    def clean_path(self) -> str:
        return f"{self.root}/clean_lines"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def profile_path(self) -> str:
        return f"{self.root}/profile"

    @property
    def exports_path(self) -> str:
        return f"{self.root}/exports"

    @property
    def menus_path(self) -> str:
        return f"{self.root}/menus"

    @property
    def answers_path(self) -> str:
        return f"{self.root}/answers"

    @property
    def cube_path(self) -> str:
        return f"{self.root}/filter_cube"

    @property
    def sketches_path(self) -> str:
        return f"{self.root}/sketches"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def monthly_path(self) -> str:
        return f"{self.root}/monthly_figures"

    def stream_path(self, job_name: str) -> str:
        """Return the directory for a streaming job's checkpoint and tables."""
        return f"{self.root}/streams/{job_name}"

    def rebuild_clean_table(
        self, raw: DataFrame, source_version: str | None = None
    ) -> None:
        """Clean the raw lines and overwrite the clean table, unless it was already built from the given ``source_version``."""
        path = self.clean_path
        rebuild_if_stale(
            self.spark,
            path,
            source_version or uuid.uuid4().hex,
            lambda: write_clean_table(clean_lines(raw), path),
        )

    def clean_version(self) -> str:
        """Return a version string that changes whenever the clean table does."""
        return read_marker(self.spark, self.clean_path) or compute_signature(
            self.spark, self.clean_path
        )

    def clean_table(self) -> DataFrame:
        return read_clean_table(self.spark, self.clean_path)

    def sales(self) -> Sales:
        """Return the stored clean table as ``Sales`` input for any mart or report."""
        return Sales.from_clean(self.clean_table())

    def menus(self) -> DataFrame:
        """Return a single row with the ``earliest`` and ``latest`` month and the options for ``FILTER_MENU_COLUMNS``.

        The row is computed once per version of the clean table.
        """

        def write_menus() -> None:
            month_bounds = (
                expr(f"bigint({agg_func}(month)) AS {name}")
                for name, agg_func in (("earliest", "min"), ("latest", "max"))
            )
            option_lists = (
                sort_array(collect_set(column)).alias(name)
                for name, column in FILTER_MENU_COLUMNS.items()
            )
            filter_values_df = (
                self.sales()
                .occurrences("month", *FILTER_MENU_COLUMNS.values())
                .distinct()
            )
            filter_values_df.agg(*month_bounds, *option_lists).write.parquet(
                self.menus_path, mode="overwrite"
            )

        rebuild_if_stale(self.spark, self.menus_path, self.clean_version(), write_menus)
        return self.spark.read.schema(FILTER_MENU_SCHEMA).parquet(self.menus_path)

    def month_span(self) -> tuple[int | None, int | None]:
        return tuple(self.menus().select("earliest", "latest").first())
