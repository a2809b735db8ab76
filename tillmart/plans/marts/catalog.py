"""Mart definitions: the grouping keys, measures and sort order of each mart."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillmart.functions.rules import Rule, get_input_columns, deduplicate
from tillmart.operators.groupings import Grouping, aggregate_groupings
from tillmart.operators.measures import (
    get_required_columns,
    get_required_overall_counts,
    compute_measures,
    summarize,
    get_required_totals,
)
from tillmart.operators.sales import Sales
from tillmart.operators.selection import SELECT_ALL, Selection


@dataclass(frozen=True)
class Mart:
    """Definition of an aggregate table for the dashboard.

    ``order`` lists the sort columns, with a ``-`` prefix for a descending measure; the keys break ties. ``ignores``
    lists the filters set by the mart's own chart, which are skipped so that unselected values stay visible.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    order: tuple[str, ...] = ()
    top: int | None = None
    conditions: tuple[Rule, ...] = ()
    ignores: tuple[str, ...] = ()

    @property
    def columns_read(self) -> list[str]:
        return deduplicate(
            [
                *self.keys,
                *get_required_columns(get_required_totals(self.measures)),
                *get_input_columns(*self.conditions),
            ]
        )

    @property
    def sort_terms(self) -> list[str]:
        """SQL expressions that give the mart's row order when sorted ascending."""
        return deduplicate([*self.order, *self.keys])

    def in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*map(expr, self.sort_terms))

    def conditions_under(self, filters: Mapping[str, Rule]) -> tuple[Rule, ...]:
        """Return the selection filters that apply to this mart, followed by the mart's own conditions."""
        return (
            *(rule for name, rule in filters.items() if name not in self.ignores),
            *self.conditions,
        )

    def leading(self, df: DataFrame) -> DataFrame:
        """Return the first ``top`` rows in sort order, or all rows if no limit is set."""
        return self.in_order(df).limit(self.top) if self.top else df

    def rows(self, sales: Sales, selection: Selection = SELECT_ALL) -> DataFrame:
        """Aggregate the selected sales lines into the mart's rows, in no guaranteed order."""
        filtered_sales = sales.where(*self.conditions_under(selection.conditions()))
        return self.leading(summarize(filtered_sales, self.keys, self.measures))

    def table(self, sales: Sales, selection: Selection = SELECT_ALL) -> DataFrame:
        """Aggregate the selected sales lines into the mart's rows, in sort order."""
        mart_df = self.rows(sales, selection)
        return self.in_order(mart_df) if self.keys and not self.top else mart_df

    def record(self, rename_key: Callable[[str], str] = str) -> Column:
        """Return a mart row as a struct column, with the keys renamed by ``rename_key``."""
        return expr(self._record_sql(rename_key))

    def record_list(self, rename_key: Callable[[str], str] = str) -> Column:
        """Return an aggregate expression that collects the mart's rows into a sorted array of structs."""
        sortable_struct = f"struct(struct({', '.join(self.sort_terms)}), {self._record_sql(rename_key)} AS record)"
        return expr(f"sort_array(collect_list({sortable_struct})).record")

    def _record_sql(self, rename_key: Callable[[str], str]) -> str:
        fields = [*(f"{key} AS {rename_key(key)}" for key in self.keys), *self.measures]
        return f"struct({', '.join(fields)})"


# The dashboard depends on these column names and their order.
MARTS = {
    "kpis": Mart(
        keys=(),
        measures=(
            "total_revenue",
            "total_profit",
            "total_cost",
            "total_orders",
            "total_transactions",
            "total_customers",
            "total_units_sold",
            "average_rating",
            "average_delivery_days",
            "return_rate_pct",
            "discount_frequency_pct",
            "profitable_orders_pct",
            "overall_profit_margin_pct",
            "average_order_value",
            "average_customer_spend",
        ),
    ),
    "monthly": Mart(
        keys=("order_year", "order_month", "year_month"),
        measures=(
            "revenue",
            "profit",
            "orders_count",
            "customers_count",
            "units_sold",
            "avg_rating",
            "profit_margin_pct",
        ),
    ),
    "categories": Mart(
        keys=("product_category",),
        measures=(
            "revenue",
            "profit",
            "units_sold",
            "orders_count",
            "return_rate_pct",
            "profit_margin_pct",
        ),
        order=("-revenue",),
        ignores=("category",),
    ),
    "subcategories": Mart(
        keys=("product_category", "product_subcategory"),
        measures=(
            "revenue",
            "profit",
            "units_sold",
            "avg_unit_price",
            "profit_margin_pct",
        ),
        order=("product_category", "-revenue"),
    ),
    "regional": Mart(
        keys=("country", "region"),
        measures=(
            "revenue",
            "profit",
            "orders_count",
            "customers_count",
            "profit_margin_pct",
            "aov",
        ),
        order=("country", "-revenue"),
    ),
    "channels": Mart(
        keys=("sales_channel",),
        measures=(
            "revenue",
            "profit",
            "orders_count",
            "avg_delivery_days",
            "profit_margin_pct",
            "pct_of_total_revenue",
        ),
        order=("-revenue",),
        ignores=("channel",),
    ),
    "segments": Mart(
        keys=("customer_segment",),
        measures=(
            "customer_count",
            "orders_count",
            "revenue",
            "profit",
            "profit_margin_pct",
            "aov",
        ),
        order=("-revenue",),
    ),
    "demographics": Mart(
        keys=("age_group", "customer_gender"),
        measures=("customer_count", "revenue", "avg_rating"),
    ),
    "payments": Mart(
        keys=("payment_method",),
        measures=("transaction_count", "revenue", "share_of_transactions_pct"),
        order=("-revenue",),
    ),
    "top_products": Mart(
        keys=("product_id", "product_name", "product_category"),
        measures=("revenue", "profit", "units_sold", "avg_rating", "profit_margin_pct"),
        order=("-revenue",),
        top=10,
    ),
    "return_reasons": Mart(
        keys=("return_reason",),
        measures=("return_count", "returned_value"),
        order=("-return_count",),
        conditions=(lambda return_flag: return_flag == "Yes",),
    ),
    "delivery_speed": Mart(
        keys=("delivery_speed_category",), measures=("count", "avg_days")
    ),
    "shipping_methods": Mart(
        keys=("shipping_method",), measures=("count", "avg_days", "revenue")
    ),
}

# The marts nested as arrays in the fulfillment record.
FULFILLMENT_LISTS = ("return_reasons", "delivery_speed", "shipping_methods")


def get_mart_input_columns(*names: str) -> list[str]:
    """Return the distinct sales columns required by the named marts."""
    return deduplicate(column for name in names for column in MARTS[name].columns_read)


def build_marts(
    sales: Sales, names: Iterable[str] = MARTS, selection: Selection = SELECT_ALL
) -> dict[str, DataFrame]:
    """Eagerly compute the named marts together. The returned DataFrames are cheap to read."""
    filters = selection.conditions()
    mart_groupings = {
        name: Grouping(MARTS[name].keys, MARTS[name].conditions_under(filters))
        for name in names
    }
    overall_groupings = {
        name: Grouping((), grouping.conditions)
        for name, grouping in mart_groupings.items()
    }

    required_totals = {
        grouping: get_required_totals(MARTS[name].measures)
        for name, grouping in mart_groupings.items()
    }
    for name, grouping in overall_groupings.items():
        if overall_counts := get_required_overall_counts(MARTS[name].measures):
            required_totals[grouping] = deduplicate(
                [*required_totals.get(grouping, ()), *overall_counts]
            )
    aggregates = aggregate_groupings(sales, required_totals)

    def build_mart(name: str) -> DataFrame:
        mart = MARTS[name]
        return mart.leading(
            compute_measures(
                aggregates[mart_groupings[name]],
                aggregates.get(overall_groupings[name]),
                mart.keys,
                mart.measures,
            )
        )

    return {name: build_mart(name) for name in mart_groupings}


def fulfillment(
    marts: Mapping[str, DataFrame], rename_key: Callable[[str], str] = str
) -> DataFrame:
    """Return a single row with a sorted array column for each of the three fulfillment marts."""
    first_df, *other_dfs = (
        marts[name].agg(MARTS[name].record_list(rename_key).alias(name))
        for name in FULFILLMENT_LISTS
    )
    return first_df.withColumns({df.columns[0]: df.scalar() for df in other_dfs})
