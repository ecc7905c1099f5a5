"""Like-for-like price index, fitted by least squares: log price = product effect + month effect.

Each product's fixed effect is the mean of its log prices net of month effects, so it can be
eliminated. This leaves one equation per month, solved by the conjugate gradient method. Each
iteration makes one Spark pass over the products and collects only per-month vectors to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.errors import TamizError
from tamiz.functions.dates import month_index, month_start, year_month
from tamiz.operators.names import normalize_names
from tamiz.schema import PERIOD
from tamiz.scratch import materialize

_TOLERANCE = 1e-12


def price_index(sales: DataFrame) -> DataFrame:
    """Compute the monthly price index, using the month with the most sales as the base (100).

    The index is null for months not connected to the base month by a chain of shared products.
    """
    monthly_by_raw_name = (
        sales.filter(F.col("precio_unitario") > 0)
        .groupBy("producto", month_start("fecha").alias("month"))
        .agg(F.count("*").alias("n"), F.sum(F.log("precio_unitario")).alias("y"))
    )
    products = materialize(
        normalize_names(monthly_by_raw_name, "producto")
        .groupBy("producto", "month")
        .agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
        .groupBy("producto")
        .agg(
            F.collect_list(F.struct("month", "n", "y")).alias("cells"),
            F.sum("n").alias("sales"),
            (F.sum("y") / F.sum("n")).alias("mean"),
        )
        .drop("producto")
    )
    monthly_counts = (
        products.select(F.inline("cells"))
        .groupBy("month")
        .agg(F.sum("n").alias("row_count"))
    )
    effect = (
        F.lit(None).cast("double")
        if products.isEmpty()
        else _MonthEquations(products).solve()
    )
    return monthly_counts.select(
        year_month("month").alias(PERIOD),
        "row_count",
        (100 * F.exp(effect)).alias("price_index"),
    )


class _MonthEquations:
    """Normal equations for the month effects. Vectors cover every month from first to last."""

    def __init__(self, products: DataFrame):
        self.products = products
        n = F.col("n")
        centered = F.col("y") - n * F.col("mean")
        monthly_sums = self._per_month(
            products, n, centered, n * (1 - n / F.col("sales"))
        )
        self.first = min(monthly_sums)
        self.size = max(monthly_sums) - self.first + 1
        self.rows, self.target, self.diagonal = self._dense(monthly_sums)

    def solve(self) -> Column:
        """Return the effect of ``month`` relative to the base month, or null if disconnected."""
        base_index = int(np.argmax(self.rows))
        connected = self._connected_to(base_index)
        effects = self._conjugate_gradients(connected)
        return self._entry(
            np.where(connected, effects - effects[base_index], None), F.col("month")
        )

    def _connected_to(self, base_index: int) -> np.ndarray:
        reachable = np.arange(self.size) == base_index
        while reachable.sum() < np.count_nonzero(self.rows):
            next_reachable = self._through_products(reachable.astype(float)) > 0
            if np.array_equal(next_reachable, reachable):
                break
            reachable = next_reachable
        return reachable

    def _conjugate_gradients(self, connected: np.ndarray) -> np.ndarray:
        effects = np.zeros(self.size)
        if connected.sum() == 1:
            return effects
        preconditioner = np.divide(
            1, self.diagonal, out=np.zeros(self.size), where=connected
        )
        residual = self.target * connected
        direction = 0.0
        prev_rho = 1.0
        for _ in range(10 * connected.sum()):
            # Effects are identified only up to a constant, so center to prevent rounding drift.
            residual -= connected * residual[connected].mean()
            scaled_residual = residual * preconditioner
            if np.abs(scaled_residual).max() < _TOLERANCE:
                return effects
            rho = residual @ scaled_residual
            direction = scaled_residual + rho / prev_rho * direction
            matvec = self.rows * direction - self._through_products(direction)
            step_size = rho / (direction @ matvec)
            effects += step_size * direction
            residual -= step_size * matvec
            prev_rho = rho
        raise TamizError("the price index did not converge")

    def _through_products(self, vector: np.ndarray) -> np.ndarray:
        """Average ``vector`` per product, then sum by month, weighting both by sales count."""

        def add_weighted_entry(acc: Column, cell: Column) -> Column:
            return acc + cell["n"] * self._entry(vector, cell["month"])

        weighted_sum = F.aggregate("cells", F.lit(0.0), add_weighted_entry)
        product_averages = self.products.withColumn(
            "average", weighted_sum / F.col("sales")
        )
        return self._dense(
            self._per_month(product_averages, F.col("n") * F.col("average"))
        )[0]

    def _entry(self, vector: np.ndarray, month: Column) -> Column:
        entries = F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")
        return entries[month_index(month) - self.first]

    def _dense(self, monthly_sums: dict[int, list[float]]) -> np.ndarray:
        vectors = np.zeros((self.size, len(monthly_sums[self.first])))
        vectors[[month - self.first for month in monthly_sums]] = list(
            monthly_sums.values()
        )
        return vectors.T

    @staticmethod
    def _per_month(products: DataFrame, *terms: Column) -> dict[int, list[float]]:
        product_months = products.select("*", F.inline("cells"))
        totals = product_months.groupBy(month_index("month")).agg(*map(F.sum, terms))
        return {month: sums for month, *sums in totals.collect()}
