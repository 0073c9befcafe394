"""Landed bank feed pages: flattening, validation and request completeness.

A landed page row holds one page of one request: the account, the request
id, the offset of the page, the total the bank declared, and an array of
transaction elements.  Flattening is a ``posexplode``: one row per element,
identified by the page's ``landed_seq`` and the element's position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pursefit.functions.dates import iso_date
from pursefit.operators.merge import first_per_key
from pursefit.operators.rules import categorize_elements
from pursefit.sources.tables import read_table

ELEMENT = "t"


def explode_elements(pages: DataFrame) -> DataFrame:
    """One row per transaction element: ``landed_seq``, ``position``,
    ``owner_id``, ``account`` and the element struct ``t``.  Empty pages
    give no rows."""
    return pages.select("landed_seq", "owner_id", "account",
                        F.posexplode("transactions").alias("position", ELEMENT)) \
        .withColumn("position", F.col("position").cast("int"))


def categorize_transactions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule category of every landed element (null when no rule matches)."""
    el = explode_elements(pages)
    out = categorize_elements(el, ELEMENT, rules)
    return out.select("landed_seq", "position",
                      F.col(f"{ELEMENT}.transaction_id").alias("transaction_id"),
                      "category")


def typed_elements(elements: DataFrame, rules: DataFrame) -> DataFrame:
    """Typed, categorised rows of exploded elements.

    ``date`` is the ``yyyy-MM-dd`` text as a date (null when it does not
    parse); the provider's own category path and codes are replaced by the
    rule category.
    """
    el = categorize_elements(elements, ELEMENT, rules)
    t = F.col(ELEMENT)
    return el.select(
        "landed_seq", "position", "owner_id",
        t["transaction_id"].alias("id"), t["name"].alias("name"),
        iso_date(t["date"]).alias("date"), "category",
        t["merchant_name"].alias("merchant_name"), "account",
        t["amount"].cast("decimal(18,2)").alias("amount"))


def normalize_bank_transactions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Typed, categorised rows of every landed element, without dedup."""
    return typed_elements(explode_elements(pages), rules)


def violation_reasons() -> F.Column:
    """Array of the checks an element ``t`` fails."""
    t = F.col(ELEMENT)
    tid = t["transaction_id"]
    return F.filter(F.array(
        F.when(tid.isNull() | (tid == ""), F.lit("null_id")),
        F.when(iso_date(t["date"]).isNull(), F.lit("bad_date")),
        F.when(t["amount"].isNull(), F.lit("null_amount")),
    ), lambda r: r.isNotNull())


def bank_page_violations(pages: DataFrame) -> DataFrame:
    """One row per landed element and failed check."""
    el = explode_elements(pages)
    return el.select("landed_seq", "position", "owner_id",
                     F.col(f"{ELEMENT}.transaction_id").alias("transaction_id"),
                     F.explode(violation_reasons()).alias("reason"))


def is_storable() -> F.Column:
    """Whether an element ``t`` passes every check."""
    return F.size(violation_reasons()) == 0


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per request: pages, elements fetched, the declared total on the last
    page, the next offset to fetch and whether the request is complete."""
    n = F.coalesce(F.size("transactions"), F.lit(0)).cast("long")
    last = F.max(F.struct(F.col("page_offset"), F.col("total_transactions"), n.alias("n")))
    agg = (pages.groupBy("owner_id", "account", "request_id")
           .agg(F.count(F.lit(1)).alias("pages"), F.sum(n).alias("fetched"),
                last.alias("_last")))
    return agg.select(
        "owner_id", "account", "request_id", "pages",
        F.col("fetched").cast("long").alias("fetched"),
        F.col("_last.total_transactions").alias("expected"),
        (F.col("_last.page_offset") + F.col("_last.n")).alias("next_offset"),
        (F.col("fetched") >= F.col("_last.total_transactions")).alias("complete"))


def page_coverage(pages: DataFrame) -> DataFrame:
    """Each request's offsets as runs that are wholly received or wholly missing.

    ``pages`` may hold several feeds, told apart by ``source_table``.  Pages
    become intervals; sorted by start, one begins a new run where it leaves a
    gap to all intervals before it.  No offset is ever listed on its own.
    """
    request = ["source_table", "owner_id", "account", "request_id"]
    n = F.coalesce(F.size("transactions"), F.lit(0))
    newest = F.max(F.struct("page_offset", "landed_seq", "total_transactions"))
    # Just before offset 0 every request has a mark, so that a gap can follow it.
    totals = pages.groupBy(*request).agg(newest["total_transactions"].alias("total"))
    marks = totals.select(*request, F.lit(-1).cast("long").alias("first"),
                          F.lit(-1).cast("long").alias("last"))
    landed = (pages.where(n > 0).select(
        *request, F.greatest("page_offset", F.lit(0)).alias("first"),
        (F.col("page_offset") + n - 1).alias("last")).where("last >= first").distinct())
    of_request = Window.partitionBy(*request)
    in_order = of_request.orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (landed.unionByName(marks)
            .withColumn("opens", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*request, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    after = F.coalesce(F.lead("first").over(of_request.orderBy("first")), F.col("total"))
    end = F.col("total") - 1

    def run(first: Column, last: Column, received: bool) -> Column:
        return F.struct(first.alias("from_offset"), F.least(last, end).alias("to_offset"),
                        F.lit(received).alias("received"))

    return (runs.join(totals, request).withColumn("after", after)
            .select(*request, F.inline(F.array(
                run(F.greatest("first", F.lit(0)), F.col("last"), True),
                run(F.col("last") + 1, F.col("after") - 1, False))))
            .where("to_offset >= from_offset")
            .withColumn("transactions", F.col("to_offset") - F.col("from_offset") + 1))


# ------------------------------------------------------------------ jobs
def bank_page_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Which transactions of each landed bank request arrived and which are missing."""
    feeds = [read_table(spark, base, name).withColumn("source_table", F.lit(name))
             for name in ("bank_pages", "bank_backfill_pages")]
    return page_coverage(feeds[0].unionByName(feeds[1]))


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bank_pages")


def _rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "category_rules")


def normalize_bank_transactions_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_bank_transactions(_pages(spark, base), _rules(spark, base))


def categorize_transactions_job(spark: SparkSession, base: str) -> DataFrame:
    return categorize_transactions(_pages(spark, base), _rules(spark, base))


def bank_page_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return bank_page_violations(_pages(spark, base))


def page_completeness_job(spark: SparkSession, base: str) -> DataFrame:
    return page_completeness(_pages(spark, base))


def rule_hit_report(spark: SparkSession, base: str) -> DataFrame:
    """Elements decided per category and winning field family; elements no
    rule matched form one row with both null."""
    el = categorize_elements(explode_elements(_pages(spark, base)), ELEMENT,
                             _rules(spark, base), with_field=True)
    return (el.groupBy("category", "field_group")
            .agg(F.count(F.lit(1)).alias("transactions")))


def recategorized_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows whose category the current rules would set differently.

    The rule category of a stored (owner, id) comes from its first landed
    element (least landed_seq, then position).
    """
    cats = categorize_elements(explode_elements(_pages(spark, base)), ELEMENT,
                               _rules(spark, base))
    first = first_per_key(
        cats.select("owner_id", F.col(f"{ELEMENT}.transaction_id").alias("id"),
                    "landed_seq", "position",
                    F.col("category").alias("rule_category")),
        ["owner_id", "id"], ["landed_seq", "position"])
    stored = (read_table(spark, base, "bank_txns")
              .select("owner_id", "id", F.col("category").alias("stored_category"))
              .distinct())
    return (stored.join(first, ["owner_id", "id"])
            .where(~F.col("stored_category").eqNullSafe(F.col("rule_category")))
            .select("owner_id", "id", "stored_category", "rule_category"))
