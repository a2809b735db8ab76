"""Serve dashboard requests from a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillmart.operators.selection import SELECT_ALL, Selection
from tillmart.plans.dashboard.export import build_documents, stored_document
from tillmart.plans.dashboard.filters import kpis_with_previous
from tillmart.plans.marts.catalog import MARTS
from tillmart.plans.warehouse import FILTER_MENU_COLUMNS, Warehouse
from tillmart.sources.json_exports import FILE_NAMES, as_json

DATASETS = (*FILE_NAMES, "filters")


def answer(
    warehouse: Warehouse, dataset: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return one row with the response in ``file_text``: the stored export if unfiltered, otherwise recomputed."""
    if dataset not in DATASETS:
        raise ValueError(
            f"Unknown dataset {dataset!r}; choose one of {', '.join(DATASETS)}."
        )
    if dataset == "filters":
        return warehouse.menus().select(
            as_json(struct(lit(True).alias("enabled"), *FILTER_MENU_COLUMNS)).alias(
                "file_text"
            )
        )
    if selection.start and selection.end:
        selection = selection.within(*warehouse.month_span())
    if selection.is_everything:
        return stored_document(warehouse.spark, warehouse.exports_path, dataset)
    if dataset == "kpis":
        return _build_kpi_document(warehouse, selection)
    return build_documents(warehouse.sales(), [dataset], selection)[dataset].select(
        "file_text"
    )


def _build_kpi_document(warehouse: Warehouse, selection: Selection) -> DataFrame:
    # The dashboard falls back to comparing with the last month when the "previous" field is absent.
    record = MARTS["kpis"].record()
    with_previous = record.withField("previous", col("previous"))
    json_text = when(col("previous").isNull(), as_json(record)).otherwise(
        as_json(with_previous)
    )
    return kpis_with_previous(
        warehouse.sales(), selection, warehouse.month_span()
    ).select(json_text.alias("file_text"))
