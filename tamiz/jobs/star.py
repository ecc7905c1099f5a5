"""Sales star schema for reporting: a fact table and five dimensions with stable surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.errors import VerificationError
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.operators.names import known_name
from tamiz.operators.ordered import add_row_numbers
from tamiz.schema import NUMBER_FIELDS
from tamiz.scratch import materialize, scratch_scope
from tamiz.warehouse.catalog import Warehouse
from tamiz.warehouse.sales import rows_and_revenue

FACT_TABLE = "hechos_ventas"
UNKNOWN_KEY = 0

# Maps each dimension field to its surrogate key column. The dimension table is ``dim_<field>``.
DIMENSION_KEYS = {
    "producto": "producto_key",
    "categoria": "categoria_key",
    "cliente_id": "cliente_key",
    "region": "region_key",
    "vendedor": "vendedor_key",
}


def publish_star_schema(warehouse: Warehouse, sales: DataFrame) -> None:
    """Overwrite the dimension tables and ``hechos_ventas``, and verify them against ``sales``.

    Matching names map to one dimension member. Missing names and placeholders map to the unknown
    member (key 0). Other keys start at 1 in order of first sale, so later sales never change them.
    """
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        members = materialize(_extract_dimension_members(sales))
        facts = base = sales.select(
            "id", "fecha", *NUMBER_FIELDS, *map(known_name, DIMENSION_KEYS)
        )
        for field, key in DIMENSION_KEYS.items():
            field_members = members.filter(F.col("field") == field).withColumnRenamed(
                "member", field
            )
            keyed_members = materialize(add_row_numbers(field_members, "first_id", key))
            unknown_member = warehouse.spark.range(UNKNOWN_KEY, 1).select(
                "id", F.lit(None)
            )
            dimension = keyed_members.select(key, F.col("shown").alias(field)).union(
                unknown_member
            )
            warehouse.replace(f"dim_{field}", dimension)
            facts = lookup_join(
                facts, keyed_members.select(field, key), [field], "left", base=base
            )
        warehouse.replace(
            FACT_TABLE,
            facts.drop(*DIMENSION_KEYS).fillna(
                UNKNOWN_KEY, list(DIMENSION_KEYS.values())
            ),
        )
        _verify_star_schema(warehouse, sales)


def read_star_schema(warehouse: Warehouse) -> DataFrame:
    """Join the fact table to its dimensions, with each key followed by its member's name."""
    joined = facts = warehouse.table(FACT_TABLE)
    for field, key in DIMENSION_KEYS.items():
        dimension = warehouse.table(f"dim_{field}")
        joined = lookup_join(
            joined, dimension, [key], size=estimate_memory_bytes(dimension), base=facts
        )
    dimension_columns = (
        name for field, key in DIMENSION_KEYS.items() for name in (key, field)
    )
    return joined.select("id", "fecha", *dimension_columns, *NUMBER_FIELDS)


def _extract_dimension_members(sales: DataFrame) -> DataFrame:
    """Extract the known members of all dimensions in a single pass over the sales."""

    def build_member_struct(field: str) -> Column:
        member = known_name(field).alias("member")
        name = F.col(field).alias("name")
        return F.struct(F.lit(field).alias("field"), member, name)

    return (
        sales.select("id", F.inline(F.array(*map(build_member_struct, DIMENSION_KEYS))))
        .filter(F.isnotnull("member"))
        .groupBy("field", "member", "name")
        .agg(F.min("id").alias("id"))
        .groupBy("field", "member")
        .agg(F.min("id").alias("first_id"), F.min("name").alias("shown"))
    )


def _verify_star_schema(warehouse: Warehouse, sales: DataFrame) -> None:
    facts = warehouse.table(FACT_TABLE)
    actual = rows_and_revenue(facts)
    expected = rows_and_revenue(sales)
    if actual != expected:
        raise VerificationError(
            f"the facts have rows and revenue {actual}, not {expected}"
        )

    keys = facts.unpivot([], list(DIMENSION_KEYS.values()), "column", "key").withColumn(
        "listed", F.lit(0)
    )
    for field, key in DIMENSION_KEYS.items():
        keys = keys.union(
            warehouse.table(f"dim_{field}").select(F.lit(key), key, F.lit(1))
        )
    dimension_row_counts = keys.groupBy("column", "key").agg(
        F.sum("listed").alias("rows")
    )
    if violation := dimension_row_counts.filter(F.col("rows") != 1).first():
        raise VerificationError(
            f"{violation.column} {violation.key} has {violation.rows} dimension rows"
        )
