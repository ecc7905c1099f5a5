"""Jobs that publish reports and version history as tables, so consumers need not recompute them."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.plans.changes import version_history
from tamiz.reports.standard import by_category, by_month, by_region
from tamiz.schema import PERIOD
from tamiz.scratch import materialize, scratch_scope
from tamiz.warehouse.catalog import Warehouse

CATEGORY_REPORT = "ventas_por_categoria"
REGION_REPORT = "ventas_por_region"
MONTH_REPORT = "ventas_mensuales"
HISTORY = "ventas_history"


def publish_reports(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write the three standard sales reports and return the union of their common metrics."""
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        projected = sales.select(
            "fecha", "categoria", "region", "cliente_id", "cantidad", "total"
        )
        sales = materialize(projected)
        warehouse.replace(CATEGORY_REPORT, by_category(sales))
        warehouse.replace(REGION_REPORT, by_region(sales))
        warehouse.replace(MONTH_REPORT, by_month(sales))

    def read_report(table: str, report: str, label: str) -> DataFrame:
        return warehouse.table(table).withColumns(
            {"report": F.lit(report), "label": F.col(label)}
        )

    reports = [
        read_report(CATEGORY_REPORT, "categoria", "categoria"),
        read_report(REGION_REPORT, "region", "region"),
        read_report(MONTH_REPORT, "mes", PERIOD),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports
    ).select(
        "report",
        "label",
        "total_transacciones",
        "unidades_vendidas",
        "total_ventas",
        "ticket_promedio",
        "clientes_unicos",
        "sort_order",
    )


def publish_history(
    warehouse: Warehouse, sales: DataFrame, changes: DataFrame
) -> DataFrame:
    """Write and return the ``version_history`` built from ``sales`` and ``changes``."""
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        warehouse.replace(HISTORY, version_history(sales, changes))
    return warehouse.table(HISTORY)
