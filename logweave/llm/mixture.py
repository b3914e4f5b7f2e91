"""Mixing sources to target weights by hierarchical budgets.

A token budget flows down a tree of categories, for instance domain, language and source.
Each node passes its budget to its children by their weights. A child that can't use its
share, because its texts run out even when repeated, leaves the rest to its siblings first;
only what the whole family can't use goes back up. Each leaf then takes a prefix of its
documents in a seeded order, epoch after epoch, until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.common import read_columns, saved, unused_name

#: Passes over a leaf's documents at most.
MAX_EPOCHS = 3
#: Share of the corpus' tokens that the mixture is made of.
BUDGET_SHARE = 0.6
#: Target weights by path in the tree (form, language, source). A child without an entry has the weight 1.
TARGET_WEIGHTS = {("article",): 5.0, ("note",): 2.0, ("report",): 3.0,
                  ("article", "en"): 4.0, ("note", "en"): 4.0, ("report", "en"): 4.0}
LEVELS = ("form", "lang", "source")
#: Documents of a leaf are ordered by hash; equal slices of the hash range are summed first.
SLICES = 4096
#: Most budgets (one a leaf and epoch) that are sent to all tasks; more are joined by a shuffle.
MOST_SENT = 50_000


def token_count(text: Column) -> Column:
    """Words split at blanks; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_form(text: Column) -> Column:
    """Domain of a text by its length: note, article or report."""
    n = F.coalesce(F.length(text), F.lit(0))
    return F.when(n < 1000, "note").when(n < 6000, "article").otherwise("report")


def share_budget(budget: float, needs: Sequence[tuple[float, float]]) -> list[float]:
    """Split ``budget`` over ``(weight, capacity)`` pairs by weight, none above its capacity.

    What a full one can't take is shared by weight among the others, until all is spent or
    all are full."""
    given, left = [0.0] * len(needs), min(budget, sum(c for _, c in needs))
    free = [i for i, (w, c) in enumerate(needs) if w > 0 and c > 0]
    while free and left > 1e-9:
        total = sum(needs[i][0] for i in free)
        full = [i for i in free if left * needs[i][0] / total >= needs[i][1]]
        if not full:
            for i in free:
                given[i] = left * needs[i][0] / total
            break
        for i in full:
            given[i] = needs[i][1]
        left -= sum(needs[i][1] for i in full)
        free = [i for i in free if i not in set(full)]
    return given


def leaf_budgets(supply: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float,
                 max_epochs: int) -> dict[tuple, float]:
    """Token budget of each leaf of the tree that the paths in ``supply`` span."""
    capacity: dict[tuple, float] = {}
    children: dict[tuple, set] = {}
    for path, tokens in supply.items():
        for depth in range(len(path) + 1):
            usable = all(weights.get(path[:d], 1.0) > 0 for d in range(1, len(path) + 1))
            capacity[path[:depth]] = capacity.get(path[:depth], 0.0) + tokens * max_epochs * usable
            if depth:
                children.setdefault(path[:depth - 1], set()).add(path[:depth])
    given = {(): min(budget, capacity.get((), 0.0))}
    for node in sorted(children, key=len):
        own = sorted(children[node], key=str)
        shares = share_budget(given[node], [(weights.get(c, 1.0), capacity[c]) for c in own])
        given.update(zip(own, shares))
    return {path: given[path] for path in supply}


def mix_sources(documents: DataFrame, levels: Sequence[str], tokens: str, weights: Mapping[tuple, float],
                budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """The mixture: ``doc_id``, categories, token count and ``epoch``, once for each epoch that takes a document.

    ``documents`` has a ``doc_id``, the category columns ``levels`` from the root down and the
    token count in the column ``tokens``. ``budget_share`` is the size of the mixture as a
    share of all tokens. A document enters an epoch if the tokens before it, in that epoch's
    order and after the full epochs before, are fewer than the leaf's budget; so a leaf goes
    over its budget by less than one document. Null categories form categories of their own;
    rows without tokens are never taken; repeated rows count as often as they come. Other columns are
    ignored; an empty table gives an empty result.

    Only one row per leaf reaches the driver: the tree of categories must fit there, the
    documents need not. Running totals are made from sums over slices of the hash range, so no task
    ever holds a whole leaf.
    """
    leaf = [F.coalesce(F.col(c).cast("string"), F.lit("\0null")).alias(f"_{i}") for i, c in enumerate(levels)]
    names = [f"_{i}" for i in range(len(levels))]
    rows = saved(documents.select("doc_id", *levels, tokens, *leaf).where(F.coalesce(F.col(tokens), F.lit(0)) > 0))
    supply = {tuple(r[n] for n in names): r["_n"]
              for r in rows.groupBy(*names).agg(F.sum(tokens).alias("_n")).collect()}
    budgets = leaf_budgets(supply, weights, budget_share * sum(supply.values()), max_epochs)
    plan = [(*path, epoch, min(float(supply[path]), budgets[path] - epoch * supply[path]))
            for path in supply for epoch in range(max_epochs) if budgets[path] > epoch * supply[path]]
    schema = ", ".join(f"{n} string" for n in names) + ", epoch int, _budget double"
    wanted = documents.sparkSession.createDataFrame(plan, schema)
    if len(plan) <= MOST_SENT:
        wanted = F.broadcast(wanted)
    # a row's place in an epoch: the slice of its hash, then the hash itself
    drawn = (rows.join(wanted, names).withColumn("_hash", F.xxhash64("doc_id", "epoch", F.lit(seed)))
             .withColumn("_slice", F.pmod(F.shiftright("_hash", 40), F.lit(SLICES))))
    key = [*names, "epoch"]
    drawn = drawn.repartition(*key, "_slice")  # else all of a leaf could stay where the join put it
    sums = drawn.groupBy(*key, "_slice").agg(F.sum(tokens).alias("_sum"), F.first("_budget").alias("_limit"))
    earlier = Window.partitionBy(*key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    whole = sums.where(F.col("_before") < F.col("_limit")).select(*key, "_slice", "_before")
    within = Window.partitionBy(*key, "_slice").orderBy("_hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (drawn.join(whole, [*key, "_slice"])
              .withColumn("_before", F.col("_before") + F.coalesce(F.sum(tokens).over(within), F.lit(0))))
    return placed.where(F.col("_before") < F.col("_budget")).select("doc_id", *levels, tokens, "epoch")


def _measured(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_form(F.col("text")).alias("form"), "lang", "source",
                            token_count(F.col("text")).alias("n_tokens"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the mixture, each with its category and the epoch that takes it."""
    documents = read_columns(spark, base_dir, "documents", "doc_id", "text", "lang", "source")
    return mix_sources(_measured(documents), LEVELS, "n_tokens", TARGET_WEIGHTS)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mixture with all columns of ``documents`` and the ``epoch`` that takes each row. Rows without an id are told apart by
    their text; an ``epoch`` that ``documents`` has already is replaced."""
    documents = documents.drop("epoch")
    key = unused_name(documents, "row_key")
    keyed = documents.withColumn(key, F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.md5("text")).alias("text_key")))
    chosen = (mix_sources(_measured(keyed.withColumn("doc_id", F.col(key))), LEVELS, "n_tokens", TARGET_WEIGHTS)
              .select(F.col("doc_id").alias(key), "epoch").distinct())
    return keyed.join(chosen, key).select(*documents.columns, "epoch")
