"""Jobs over the category rule set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pursefit.operators.rules import category_rule_table, rule_coverage
from pursefit.sources.bank import explode_elements
from pursefit.sources.tables import read_table


def category_rule_table_job(spark: SparkSession, base: str) -> DataFrame:
    return category_rule_table(read_table(spark, base, "category_rules"))


def category_rule_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How many landed and stored transactions each bank rule decided or lost."""
    return rule_coverage(read_table(spark, base, "category_rules"),
                         explode_elements(read_table(spark, base, "bank_pages")),
                         read_table(spark, base, "bank_txns"))
