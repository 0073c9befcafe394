"""Category suggestions for bank rows no rule categorised.

A vote model learned from the stored rows that do carry a category.  The
features are the payee name and merchant name folded by
:func:`~pursefit.functions.text.normalized_name` (case, store numbers,
punctuation and ``PENDING`` prefixes removed), the words of the payee name,
the account and the sign of the amount.  A row takes, in order, the majority
category of its folded payee name, of its folded merchant name, the
weighted vote of its payee words, the majority of its account and amount
sign, and finally the overall majority; the first that exists wins.

Everything is an aggregation or an equi-join: counts per (key, category)
combine on the map side, predictions are made once per distinct feature
tuple and joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.functions.text import normalized_name
from pursefit.sources.tables import read_table

CATEGORIES = ["general", "grocery", "income", "housing", "recreation", "restaurants",
              "transfer", "transportation", "travel"]


def features(bank: DataFrame) -> DataFrame:
    return bank.select(
        "*",
        normalized_name(F.col("name")).alias("_name_key"),
        normalized_name(F.col("merchant_name")).alias("_merchant_key"),
        F.when(F.col("amount") < 0, F.lit("in")).otherwise(F.lit("out")).alias("_sign"))


def _majority(train: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Most frequent category per key (ties to the smaller category)."""
    counts = train.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("category")))
    return counts.groupBy(*keys).agg(best["category"].alias(out))


def learned_fill(bank: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Rows that are held out or uncategorised, with a predicted category.

    ``held_out`` marks rows never trained on and always predicted; by
    default, rows whose id ends in a digit.
    """
    held_out = held_out if held_out is not None else F.col("id").rlike(r"\d$")
    rows = features(bank).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    train = rows.where(~F.col("held_out") & F.col("category").isNotNull())
    by_name = _majority(train.where(F.col("_name_key") != ""), ["_name_key"], "_p_name")
    by_merchant = _majority(train.where(F.col("_merchant_key") != ""),
                            ["_merchant_key"], "_p_merchant")
    by_account = _majority(train, ["account", "_sign"], "_p_account")
    overall = _majority(train.withColumn("_all", F.lit(1)), ["_all"], "_p_all")
    words = (train.select(F.explode(F.split("_name_key", " ")).alias("_word"), "category")
             .where(F.col("_word") != ""))
    word_counts = words.groupBy("_word", "category").agg(F.count(F.lit(1)).alias("_n"))
    word_totals = word_counts.groupBy("_word").agg(F.sum("_n").alias("_t"))
    # A word votes for each category by its share of that word's rows.
    word_votes = word_counts.join(word_totals, "_word").select(
        "_word", "category", (F.col("_n") / F.col("_t")).alias("_w"))

    todo = rows.where(F.col("held_out") | F.col("category").isNull())
    tuples = todo.select("_name_key", "_merchant_key", "account", "_sign").distinct()
    vote = (tuples.select("_name_key", F.explode(F.array_distinct(F.split("_name_key", " ")))
                          .alias("_word"))
            .distinct()
            .join(word_votes, "_word")
            .groupBy("_name_key", "category").agg(F.sum("_w").alias("_score"))
            .groupBy("_name_key")
            .agg(F.min(F.struct((-F.col("_score")).alias("_neg"), F.col("category")))
                 ["category"].alias("_p_words")))
    # The overall majority is one value: a scalar subquery, not a join.
    predicted = (tuples.join(by_name, "_name_key", "left")
                 .join(by_merchant, "_merchant_key", "left")
                 .join(vote, "_name_key", "left")
                 .join(by_account, ["account", "_sign"], "left")
                 .withColumn("_p_all", overall.select("_p_all").scalar()))
    predicted = predicted.select(
        "_name_key", "_merchant_key", "account", "_sign",
        F.coalesce("_p_name", "_p_merchant", "_p_words", "_p_account", "_p_all",
                   F.lit(CATEGORIES[0])).alias("predicted"))
    keys = ["_name_key", "_merchant_key", "account", "_sign"]
    out = todo.join(predicted, [todo[k].eqNullSafe(predicted[k]) for k in keys], "left")
    return out.select(todo["owner_id"], todo["id"], todo["name"], "held_out",
                      todo["category"], "predicted")


def learned_category_fill(spark: SparkSession, base: str) -> DataFrame:
    return learned_fill(read_table(spark, base, "bank_txns"))


def resolved_merchants(bank: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Rows that are held out or have no merchant name, with the one their payee stands for.

    A payee is told by its folded name.  It stands for the merchant that most
    of its rows with a merchant name have; payees whose rows do not agree,
    such as insurers, stand for none.
    """
    held_out = held_out if held_out is not None else F.col("id").rlike(r"\d$")
    # Upper case first, since some small letters have a longer capital form.
    payee = normalized_name(F.upper("name"))
    rows = bank.withColumn("held_out", F.coalesce(held_out, F.lit(False))).withColumn("payee", payee)
    counts = (rows.where(~F.col("held_out") & F.col("merchant_name").isNotNull() & (F.col("payee") != ""))
              .groupBy("payee", "merchant_name").agg(F.count("*").alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("fewer"), "merchant_name"))
    known = (counts.groupBy("payee").agg(best.alias("best"), F.sum("n").alias("all"))
             .where(-2 * F.col("best.fewer") > F.col("all"))
             .select("payee", F.col("best.merchant_name").alias("resolved")))
    return (rows.where(F.col("held_out") | F.col("merchant_name").isNull()).join(known, "payee", "left")
            .select("owner_id", "id", "name", "held_out", "merchant_name", "resolved"))


def resolve_merchants(spark: SparkSession, base: str) -> DataFrame:
    return resolved_merchants(read_table(spark, base, "bank_txns"))
