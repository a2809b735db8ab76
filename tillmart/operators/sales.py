"""The sales view that every mart and report reads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tillmart.functions import months
from tillmart.functions.labels import mart_payment_label
from tillmart.functions.rules import (
    Rule,
    derive_columns,
    apply_rule,
    get_input_columns,
    get_source_columns,
    deduplicate,
)
from tillmart.operators.cleaning import (
    clean_lines,
    compute_fills_from_raw,
    compute_median_fills,
    get_median_source_columns,
    clean_columns,
    get_raw_source_columns,
)
from tillmart.operators.dedupe import distinct_rows
from tillmart.operators.hot_keys import Census

# Derived report columns that extend or override the clean table's columns.
REPORT_COLUMNS: dict[str, Rule] = {
    "year_month": months.year_month,
    "month": months.booking_month,
    "calendar_month": months.calendar_month,
    "payment_method": mart_payment_label,
}


@dataclass(frozen=True, eq=False)
class Sales:
    """Clean sales lines, read from the stored clean table or cleaned on the fly from raw lines.

    A report requests the columns it needs and gets the same rows either way. For raw input, only those columns
    are shuffled and cleaned, and medians are computed over all lines regardless of the view's filters.
    """

    table: DataFrame
    is_clean: bool
    census: Census
    conditions: tuple[Rule, ...] = ()
    rules: Mapping[str, Rule] = field(default_factory=REPORT_COLUMNS.copy)

    @classmethod
    def from_raw(cls, raw_df: DataFrame) -> "Sales":
        return cls(raw_df, is_clean=False, census=Census(raw_df))

    @classmethod
    def from_clean(cls, clean_df: DataFrame) -> "Sales":
        return cls(clean_df, is_clean=True, census=Census(clean_df))

    @classmethod
    def from_columns(cls, lines_df: DataFrame) -> "Sales":
        """Create a view over lines that a job has already prepared, using their columns as is."""
        return cls(lines_df, is_clean=True, census=Census(lines_df), rules={})

    def cleaned_as(self, clean_df: DataFrame) -> "Sales":
        """Return a view over a job's own cleaned version of this table."""
        return Sales(clean_df, is_clean=True, census=self.census)

    def where(self, *conditions: Rule) -> "Sales":
        """Return a view filtered by the conditions, which are rules over the clean table's columns."""
        return replace(self, conditions=self.conditions + conditions)

    def with_columns(self, **rules: Rule) -> "Sales":
        """Return a view with additional derived columns, defined as rules over the clean table's columns."""
        return replace(self, rules={**self.rules, **rules})

    def lines(self, *columns: str) -> DataFrame:
        """Select the columns from the deduplicated lines."""
        return self._clean(columns, drop_copies=True).select(
            derive_columns(deduplicate(columns), self.rules)
        )

    def occurrences(self, *columns: str) -> DataFrame:
        """Select the columns from all lines, possibly with duplicates. Saves a shuffle when duplicates are harmless."""
        df = self._clean(columns, drop_copies=self._needs_medians(columns))
        return df.select(derive_columns(deduplicate(columns), self.rules))

    def lines_and_occurrences(
        self, keys: Sequence[str], amount_cols: Sequence[str], id_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``keys`` with ``amount_cols`` from deduplicated lines, and with ``id_cols`` allowing duplicates."""
        if self._needs_medians(keys):
            if len(id_cols) > 1 and not self.conditions:
                # Each id column would widen the deduplication shuffle, and each distinct count would reread all of it.
                return self.lines(*keys, *amount_cols), self._filled_occurrences(
                    [*keys, *id_cols], beside=[*keys, *amount_cols]
                )
            # Both outputs require deduplication, so they share one shuffle.
            lines_df = self.lines(*keys, *amount_cols, *id_cols)
            return lines_df, lines_df
        return self.lines(*keys, *amount_cols), self.occurrences(*keys, *id_cols)

    def _filled_occurrences(
        self, columns: Sequence[str], beside: Sequence[str]
    ) -> DataFrame:
        """Select from all raw rows, duplicates included, imputing missing values with medians of ``lines(*beside)``.

        A query plan that also contains those lines computes their shuffle and medians only once.
        """
        source_cols = self._sources(columns)
        fill_values = compute_median_fills(
            distinct_rows(
                self.table, get_raw_source_columns(self._sources(beside)), self.census
            )
        ).scalar()
        df = clean_columns(
            self.table.selectExpr(*get_raw_source_columns(source_cols)),
            source_cols,
            fill_values,
        )
        return df.select(derive_columns(deduplicate(columns), self.rules))

    def _sources(self, columns: Sequence[str]) -> list[str]:
        return deduplicate(
            [
                *get_source_columns(columns, self.rules),
                *get_input_columns(*self.conditions),
            ]
        )

    def _needs_medians(self, columns: Sequence[str]) -> bool:
        return not self.is_clean and bool(
            get_median_source_columns(self._sources(columns))
        )

    def _clean(self, columns: Sequence[str], *, drop_copies: bool) -> DataFrame:
        source_cols = self._sources(columns)
        if self.is_clean:
            df = self.table
        elif not drop_copies:
            df = clean_columns(
                self.table.selectExpr(*get_raw_source_columns(source_cols)), source_cols
            )
        elif self.conditions and get_median_source_columns(source_cols):
            # The filter is pushed down to the scan, so the medians need a separate unfiltered pass.
            fill_values = compute_fills_from_raw(
                self.table, source_cols, census=self.census
            ).scalar()
            df = clean_lines(self.table, source_cols, fill_values, census=self.census)
        else:
            df = clean_lines(self.table, source_cols, census=self.census)
        for condition in self.conditions:
            df = df.where(apply_rule(condition))
        return df
