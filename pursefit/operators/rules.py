"""The ordered, multi-field category rule set.

Rules are rows ``(category, category_rank, source, field, value)``.  A bank
transaction takes the category of the matching rule with the least field
rank, then the least category rank: the transaction id beats the payee name,
which beats the provider's finance codes, which beat the provider's category
path.  Specificity inside a field does not break ties, and values compare as
exact text.

The rule set is reduced to one row per (source, field, value).  While it is
small, adaptive execution sends it to every task, and categorising a fact
table is a chain of hash lookups without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field ranks of bank rules (lower wins) and the family each field reports in.
BANK_FIELD_RANKS = {
    "transaction_id": 1,
    "name": 2,
    "personal_finance_category.primary": 3,
    "personal_finance_category.detailed": 3,
    "category.0": 4,
    "category.1": 4,
    "category.2": 4,
}
FIELD_GROUPS = {
    "transaction_id": "transaction_id",
    "name": "name",
    "personal_finance_category.primary": "personal_finance_category",
    "personal_finance_category.detailed": "personal_finance_category",
    "category.0": "category",
    "category.1": "category",
    "category.2": "category",
}
SHARED_FIELD_RANKS = {"category": 1}


def _rank_expr(mapping: dict[str, int], field: Column) -> Column:
    expr = None
    for name, rank in mapping.items():
        expr = (F.when(field == name, F.lit(rank)) if expr is None
                else expr.when(field == name, F.lit(rank)))
    return expr


def category_rule_table(rules: DataFrame) -> DataFrame:
    """One ranked row per (source, field, value) of the rule set.

    ``category`` and ``category_rank`` come from the value's row with the least
    category rank; ``listed_in`` counts the distinct categories carrying it.
    """
    field_rank = (F.when(F.col("source") == "bank",
                         _rank_expr(BANK_FIELD_RANKS, F.col("field")))
                  .when(F.col("source") == "shared",
                        _rank_expr(SHARED_FIELD_RANKS, F.col("field"))))
    best = F.min(F.struct("category_rank", "category"))
    return (rules.where(F.col("value").isNotNull())
            .groupBy("source", "field", "value")
            .agg(best.alias("_best"),
                 F.count_distinct("category").alias("listed_in"))
            .select("source", "field", "value",
                    F.col("_best.category").alias("category"),
                    F.col("_best.category_rank").alias("category_rank"),
                    field_rank.cast("int").alias("field_rank"),
                    "listed_in"))


def bank_rule_lookups(rules: DataFrame) -> DataFrame:
    """Reduced bank rules."""
    return (category_rule_table(rules)
            .where((F.col("source") == "bank") & F.col("field_rank").isNotNull())
            .select("field", "value", "category", "category_rank", "field_rank"))


def _probe_columns(element: str) -> dict[str, Column]:
    """The text each bank rule field compares against, from a transaction
    element struct column.  Path levels beyond the array's end are null."""
    e = F.col(element)
    return {
        "transaction_id": e["transaction_id"],
        "name": e["name"],
        "personal_finance_category.primary": e["personal_finance_category"]["primary"],
        "personal_finance_category.detailed": e["personal_finance_category"]["detailed"],
        "category.0": F.get(e["category"], 0),
        "category.1": F.get(e["category"], 1),
        "category.2": F.get(e["category"], 2),
    }


def categorize_elements(df: DataFrame, element: str, rules: DataFrame,
                        out: str = "category", with_field: bool = False) -> DataFrame:
    """Add the rule category of each transaction element in struct column
    ``element``; null when no rule matches.

    One left hash join per rule field against the reduced rule table, each
    giving ``(field_rank, category_rank, category)`` or null; the least
    non-null struct wins.  Rows are never multiplied, since the reduced
    table holds one row per (field, value).
    """
    table = bank_rule_lookups(rules)
    probes = _probe_columns(element)
    hits = []
    for i, (field, probe) in enumerate(probes.items()):
        key, hit = f"_rk{i}", f"_rh{i}"
        lookup = (table.where(F.col("field") == field)
                  .select(F.col("value").alias(key),
                          F.struct("field_rank", "category_rank", "category",
                                   F.lit(FIELD_GROUPS[field]).alias("field_group"))
                          .alias(hit)))
        df = (df.withColumn(f"_rp{i}", probe)
              .join(lookup, F.col(f"_rp{i}") == F.col(key), "left")
              .drop(key, f"_rp{i}"))
        hits.append(F.col(hit))
    win = F.least(*hits)
    df = df.withColumn("_rwin", win)
    cols = [F.col("_rwin.category").alias(out)]
    if with_field:
        cols.append(F.col("_rwin.field_group").alias("field_group"))
    return df.select(*[c for c in df.columns
                       if not c.startswith("_rh") and c != "_rwin"], *cols)


def shared_label_lookup(rules: DataFrame) -> DataFrame:
    """Shared-expense label to category, least category rank winning."""
    return (category_rule_table(rules)
            .where((F.col("source") == "shared") & (F.col("field") == "category"))
            .select(F.col("value").alias("label"), "category"))


def categorize_labels(df: DataFrame, label: Column, rules: DataFrame,
                      out: str = "category") -> DataFrame:
    """Add the category of the shared-expense label ``label`` (null when the
    label is null or unmapped; never the text ``None``)."""
    lookup = shared_label_lookup(rules).select(
        F.col("label").alias("_lbl"), F.col("category").alias("_lcat"))
    df = df.withColumn("_lprobe", label)
    joined = df.join(lookup, F.col("_lprobe") == F.col("_lbl"), "left")
    return joined.drop("_lprobe", "_lbl").withColumnRenamed("_lcat", out)


def rule_coverage(rules: DataFrame, elements: DataFrame, stored: DataFrame) -> DataFrame:
    """Per bank rule, how many transactions it decided and how many it lost to others.

    A transaction carries all rules that match it in an array, so its winner
    is known without bringing its matches together again.  ``elements`` has the
    element struct ``t``; stored rows know only their id and name, and their
    counts are null for rules on other fields.
    """
    keys = ["category", "field", "value"]
    ranked = (rules.where("source = 'bank' and value is not null").groupBy(*keys)
              .agg(F.min("category_rank").alias("category_rank"))
              .withColumn("field_rank", _rank_expr(BANK_FIELD_RANKS, F.col("field"))))
    matches = ranked.where("field_rank is not null").groupBy("field", "value").agg(
        F.collect_list(F.struct("field_rank", "category_rank", *keys)).alias("rules"))
    landed = elements.select(F.lit(True).alias("landed"),
                             *[c.alias(f) for f, c in _probe_columns("t").items()])
    rows = landed.unionByName(stored.select(
        F.lit(False).alias("landed"), F.col("id").alias("transaction_id"), "name"),
        allowMissingColumns=True)
    for i, field in enumerate(BANK_FIELD_RANKS):
        lookup = matches.where(F.col("field") == field).select(
            F.col("value").alias(f"_v{i}"), F.col("rules").alias(f"_r{i}"))
        rows = rows.join(lookup, F.col(f"`{field}`") == F.col(f"_v{i}"), "left")
    found = F.flatten(F.array_compact(F.array(*[f"_r{i}" for i in range(len(BANK_FIELD_RANKS))])))
    best = F.array_min("found")
    outcome = (F.when(F.col("r.field_rank") > best["field_rank"], "lost_to_field")
               .when(F.col("r.category_rank") > best["category_rank"], "lost_to_category")
               .otherwise("decided"))
    outcomes = ["decided", "lost_to_field", "lost_to_category"]
    counts = (rows.select("landed", found.alias("found"))
              .select("landed", "found", F.explode("found").alias("r"))
              .select("landed", *[f"r.{k}" for k in keys], outcome.alias("outcome"))
              .groupBy(*keys).agg(*[
                  F.count_if((F.col("landed") == side) & (F.col("outcome") == o)).alias(f"{name}_{o}")
                  for name, side in (("landed", True), ("stored", False)) for o in outcomes]))
    of_stored = F.col("field").isin("transaction_id", "name")
    return ranked.join(counts, keys, "left").select(
        *keys, *[F.coalesce(f"landed_{o}", F.lit(0)).alias(f"landed_{o}") for o in outcomes],
        *[F.when(of_stored, F.coalesce(f"stored_{o}", F.lit(0))).alias(f"stored_{o}")
          for o in outcomes])
