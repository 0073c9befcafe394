"""Landed shared expenses and groups, flattened to the owner's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.functions.dates import local_date
from pursefit.operators.merge import last_per_key
from pursefit.operators.rules import categorize_labels, shared_label_lookup
from pursefit.sources.tables import read_table


def money(text: Column) -> Column:
    """Decimal text as ``decimal(18,2)``; null when it does not parse."""
    return F.trim(text).try_cast("decimal(18,2)")


def latest_groups(groups: DataFrame) -> DataFrame:
    """One row per (owner, group id): the name of its latest landing."""
    return last_per_key(groups.select("owner_id", "id", "landed_seq", "name"),
                        ["owner_id", "id"], ["landed_seq"]).drop("landed_seq")


def live_expenses(payloads: DataFrame) -> DataFrame:
    """Landed expenses that are not soft-deleted."""
    return payloads.where(F.col("deleted_at").isNull())


def normalize_shared_expenses(payloads: DataFrame, groups: DataFrame,
                              rules: DataFrame) -> DataFrame:
    """One typed row per live (not soft-deleted) landed expense.

    The owner's shares come from the first participant whose id is the
    owner's (three nulls when the owner is not among them); the category
    is the rule category of the service's label; the group name is that of
    the group's latest landing, and both group columns are null when the
    expense has no group or the group is unknown.
    """
    live = live_expenses(payloads)
    own = F.get(F.filter("users", lambda u: u["id"] == F.col("owner_id")), 0)
    rows = live.select(
        "landed_seq", "owner_id", "id", local_date("date").alias("date"),
        "description", F.col("payment").alias("is_payment"),
        money(F.col("cost")).alias("cost"),
        F.col("category.name").alias("_label"),
        F.transform("users", lambda u: u["first_name"]).alias("user_names"),
        money(own["net_balance"]).alias("net_balance"),
        money(own["paid_share"]).alias("paid_share"),
        money(own["owed_share"]).alias("owed_share"),
        F.when(F.col("group_id") != 0, F.col("group_id")).alias("_gid"))
    rows = categorize_labels(rows, F.col("_label"), rules).drop("_label")
    g = latest_groups(groups).select(F.col("owner_id").alias("_gowner"),
                                     F.col("id").alias("group_id"),
                                     F.col("name").alias("group_name"))
    joined = rows.join(g, (rows["owner_id"] == g["_gowner"]) & (rows["_gid"] == g["group_id"]),
                       "left")
    return joined.select(
        "landed_seq", "owner_id", "id", "date", "description", "is_payment", "cost",
        "category", "user_names", "net_balance", "paid_share", "owed_share",
        "group_id", "group_name")


def categorize_shared_labels(payloads: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct non-null label in the landed expenses and its category."""
    labels = (payloads.select(F.col("category.name").alias("label"))
              .where(F.col("label").isNotNull()).distinct())
    lookup = shared_label_lookup(rules).withColumnRenamed("label", "_l")
    return (labels.join(lookup, labels["label"] == lookup["_l"], "left")
            .select("label", "category"))


def expense_revisions(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored expenses whose latest landing deletes or changes them."""
    latest = last_per_key(
        payloads.select("owner_id", "id", "landed_seq", "deleted_at",
                        money(F.col("cost")).alias("source_cost"),
                        F.col("description").alias("source_description")),
        ["owner_id", "id"], ["landed_seq"])
    st = stored.select("owner_id", "id", F.col("cost").alias("stored_cost"),
                       F.col("description").alias("stored_description")).distinct()
    j = st.join(latest, ["owner_id", "id"])
    deleted = F.col("deleted_at").isNotNull()
    changed = (~F.col("source_cost").eqNullSafe(F.col("stored_cost"))
               | ~F.col("source_description").eqNullSafe(F.col("stored_description")))
    return (j.where(deleted | changed)
            .select("owner_id", "id",
                    F.when(deleted, F.lit("deleted")).otherwise(F.lit("changed")).alias("status"),
                    "stored_cost", "source_cost", "stored_description", "source_description"))


# ------------------------------------------------------------------ jobs
def normalize_shared_expenses_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_shared_expenses(read_table(spark, base, "expense_payloads"),
                                     read_table(spark, base, "expense_groups"),
                                     read_table(spark, base, "category_rules"))


def categorize_shared_labels_job(spark: SparkSession, base: str) -> DataFrame:
    return categorize_shared_labels(read_table(spark, base, "expense_payloads"),
                                    read_table(spark, base, "category_rules"))


def expense_revisions_job(spark: SparkSession, base: str) -> DataFrame:
    return expense_revisions(read_table(spark, base, "shared_expenses"),
                             read_table(spark, base, "expense_payloads"))
