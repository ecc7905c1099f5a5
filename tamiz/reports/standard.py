"""The three standard reports: by category, by region and by month.

Each report's SQL backs both a warehouse view and a DataFrame function. Rows are pre-aggregated by
raw value, so names are normalized once per subtotal rather than once per sale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.text import name_key_sql
from tamiz.schema import REVENUE_TYPE

_REVENUE_SQL = f"CAST(sum(revenue) AS {REVENUE_TYPE})"
_AMOUNTS_SQL = f"""{_REVENUE_SQL} AS total_ventas,
       CAST({_REVENUE_SQL} / sum(sales) AS decimal(16,6)) AS ticket_promedio"""

_BY_CATEGORY_SQL = f"""
SELECT min(categoria) AS categoria,
       sum(sales) AS total_transacciones,
       sum(units) AS unidades_vendidas,
       {_AMOUNTS_SQL},
       min(fecha) AS primera_venta,
       max(fecha) AS ultima_venta
FROM {{subtotals}}
GROUP BY {name_key_sql("categoria")}
"""

_CATEGORY_SUBTOTALS_SQL = """
SELECT categoria, fecha, count(*) AS sales, sum(cantidad) AS units, sum(total) AS revenue
FROM {sales}
GROUP BY categoria, fecha
"""

_BY_REGION_SQL = f"""
SELECT min(region) AS region,
       sum(sales) AS total_transacciones,
       sum(units) AS unidades_vendidas,
       {_AMOUNTS_SQL},
       count(DISTINCT {name_key_sql("cliente_id")}) AS clientes_unicos
FROM (
    SELECT region, cliente_id, count(*) AS sales, sum(cantidad) AS units, sum(total) AS revenue
    FROM {{sales}}
    GROUP BY region, cliente_id
)
GROUP BY {name_key_sql("region")}
"""

_BY_MONTH_SQL = f"""
SELECT year(fecha) AS anio,
       month(fecha) AS mes,
       date_format(fecha, 'yyyy-MM') AS periodo,
       sum(sales) AS total_transacciones,
       {_AMOUNTS_SQL}
FROM (SELECT fecha, count(*) AS sales, sum(total) AS revenue FROM {{sales}} GROUP BY fecha)
GROUP BY ALL
"""

# View definitions by name; {sales} is a placeholder for the sales table.
VIEWS = {
    "v_ventas_por_categoria": _BY_CATEGORY_SQL.format(
        subtotals=f"({_CATEGORY_SUBTOTALS_SQL})"
    )
    + "ORDER BY total_ventas DESC, categoria",
    "v_ventas_por_region": _BY_REGION_SQL + "ORDER BY total_ventas DESC, region",
    "v_ventas_mensuales": _BY_MONTH_SQL + "ORDER BY anio DESC, mes DESC",
}


def by_category(sales: DataFrame) -> DataFrame:
    """Rank categories by descending revenue, with sale count, units, average sale and date range."""
    report = combine_category_subtotals(category_subtotals(sales))
    return _number_report_rows(report, F.desc("total_ventas"), "categoria")


def category_subtotals(sales: DataFrame) -> DataFrame:
    """Pre-aggregate the category report's metrics by raw category name and date."""
    return sales.sparkSession.sql(_CATEGORY_SUBTOTALS_SQL, sales=sales)


def combine_category_subtotals(subtotals: DataFrame) -> DataFrame:
    """Aggregate the output of ``category_subtotals`` into an unsorted category report."""
    return subtotals.sparkSession.sql(_BY_CATEGORY_SQL, subtotals=subtotals)


def by_region(sales: DataFrame) -> DataFrame:
    """Rank regions by descending revenue, with sale count, units, average sale and customer count."""
    report = sales.sparkSession.sql(_BY_REGION_SQL, sales=sales)
    return _number_report_rows(report, F.desc("total_ventas"), "region")


def by_month(sales: DataFrame) -> DataFrame:
    """Report sale count, revenue and average sale for each month with sales, newest first."""
    report = sales.sparkSession.sql(_BY_MONTH_SQL, sales=sales)
    return _number_report_rows(report, F.desc("anio"), F.desc("mes"))


def load_preview(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows by ID with the table's row count, as a post-load check."""
    row_count = sales.agg(F.count("*")).scalar()
    return sales.orderBy("id").limit(limit).withColumn("table_rows", row_count)


def _number_report_rows(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add row numbers. A global window is safe because reports have one row per name or month."""
    return report.withColumn(
        "sort_order", F.row_number().over(Window.orderBy(*order_by))
    )
