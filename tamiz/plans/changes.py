"""Upserts and deletes for stored sales, which may arrive late, duplicated or out of order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import lookup_join
from tamiz.operators.ordered import running_totals
from tamiz.operators.validation import Rules, failed_codes, validate
from tamiz.schema import NOT_NULL_FIELDS, REASON, SALE_FIELDS

UPSERT = "U"
DELETE = "D"


def change_rules() -> Rules:
    """Return rules that accept only deletes and upserts with all required fields set."""
    op = F.col("op")
    return {
        "operacion_desconocida": ~op.isin(UPSERT, DELETE),
        **{
            f"valor_nulo:{name}": (op == UPSERT) & F.isnull(name)
            for name in NOT_NULL_FIELDS
        },
    }


def usable_changes(changes_df: DataFrame) -> DataFrame:
    """Return the changes that pass validation, including duplicates."""
    return changes_df.filter(failed_codes(change_rules()) == "")


def invalid_changes(changes_df: DataFrame) -> DataFrame:
    """Return the distinct changes that fail validation, with their ``rejection_reason``."""
    return validate(changes_df, change_rules()).filter(F.col(REASON) != "").distinct()


def latest_changes(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each sale's latest change by ``changed_at``, then ``change_id``.

    Also supports streaming DataFrames.
    """
    latest = F.max_by(F.struct(*df.columns), F.struct("changed_at", "change_id"))
    return (
        df.groupBy("venta_id", *extra_keys)
        .agg(latest.alias("latest"))
        .select("latest.*")
    )


def is_valid_at(as_of: datetime) -> Column:
    """Return a point-in-time filter for the ``version_history`` rows in effect at ``as_of``."""
    has_started = F.coalesce(F.col("valid_from") <= as_of, F.lit(True))
    return has_started & (F.col("is_current") | (F.col("valid_to") > as_of))


def version_history(sales_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each sale: the stored row, then one version per upsert."""
    is_upsert = F.col("op") == UPSERT
    sequenced_df = running_totals(
        usable_changes(changes_df).distinct().withColumnRenamed("venta_id", "id"),
        keys=["id"],
        order=["changed_at", "change_id"],
        sums={"step": F.lit(1), "updates": is_upsert.cast("int")},
    )

    stored_df = sales_df.withColumns({"step": F.lit(0), "version_no": F.lit(1)})
    first_versions_df = stored_df.join(
        changes_df, sales_df["id"] == changes_df["venta_id"], "semi"
    )
    upserts_df = lookup_join(
        sequenced_df.filter(is_upsert),
        first_versions_df.select("id", "version_no"),
        ["id"],
        "left",
    ).withColumn("version_no", F.coalesce("version_no", F.lit(0)) + F.col("updates"))
    next_changes_df = sequenced_df.select(
        "id", (F.col("step") - 1).alias("step"), F.col("changed_at").alias("valid_to")
    )
    return (
        stored_df.unionByName(upserts_df, allowMissingColumns=True)
        .join(next_changes_df, ["id", "step"], "left")
        .select(
            "id",
            F.col("version_no").cast("int"),
            "change_id",
            *SALE_FIELDS,
            F.coalesce("changed_at", "created_at").alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )
