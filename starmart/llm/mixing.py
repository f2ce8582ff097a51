"""Mixing sources: rake token weights to target shares and sample documents by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import staged

MISSING = "(none)"
SCALE = 1 << 40


def register(text: Column) -> Column:
    """A coarse topic read off the text's form: legal, contact, tabular or prose; null is prose."""
    low = F.lower(F.coalesce(text, F.lit("")))
    return (F.when(low.contains("license") | low.contains("copyright"), "legal")
            .when(low.contains("@") | low.contains("phone"), "contact")
            .when(low.contains(" | "), "tabular").otherwise("prose"))


def corpus_columns() -> dict[str, Column]:
    """The mixing columns of a document table: source, language and topic."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": register(F.col("text"))}


def tempered(cells: DataFrame, column: str, alpha: float = 0.7) -> DataFrame:
    """Target shares ``value, share`` that lean from today's token shares towards equal ones.

    ``alpha`` 1 keeps the shares as they are, 0 makes all values equal.
    """
    held = cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(alpha)).alias("raised"))
    total = held.agg(F.sum("raised")).first()[0] or 1.0
    return held.select("value", (F.col("raised") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float,
         tolerance: float = 1e-3, max_rounds: int = 12) -> DataFrame:
    """Fit ``weight``, the tokens to take of each cell, to the target shares of every column.

    ``cells`` has one row per combination of the columns, with its ``tokens``. Each
    round scales the cells to one column's shares of ``budget`` after the other; no cell
    gives more than it holds, so the others make up for a scarce one where they can. Values
    without a target keep their scaled weight. Rounds end when no cell moves by more than
    ``tolerance`` of itself. ``gap`` tells what is still missing then, or after ``max_rounds``: how far the worst of a
    cell's columns is from its target, as a share of that target. It stays above zero where
    a value holds too few tokens or where targets contradict each other.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    fitted = cells.withColumn("weight", F.col("tokens") * F.lit(min(1.0, budget / total)))
    for column, target in targets.items():
        fitted = fitted.join(target.select(F.col("value").alias(column), F.col("share").alias(f"share of {column}")),
                             column, "left")
    fitted = staged(fitted, "cells")
    for _ in range(max_rounds):
        moved = fitted.withColumn("was", F.col("weight"))
        for column in targets:
            held = moved.groupBy(column).agg(F.sum("weight").alias("held"))
            wanted = F.col("weight") * F.col(f"share of {column}") * F.lit(float(budget)) / F.col("held")
            moved = moved.join(held, column).withColumn("weight", F.least(
                F.coalesce(wanted, "weight"), F.col("tokens").cast("double"))).drop("held")
        moved = staged(moved, "cells")
        change = moved.agg(F.max(F.abs(F.col("weight") - F.col("was")) / F.greatest("weight", F.lit(1e-9)))).first()[0]
        fitted = moved.drop("was")
        if (change or 0) <= tolerance:
            break
    gaps = []
    for column in targets:
        held = fitted.groupBy(column).agg(F.sum("weight").alias(f"held of {column}"))
        fitted = fitted.join(held, column)
        wanted = F.col(f"share of {column}") * F.lit(float(budget))
        gaps.append(F.coalesce(F.abs(F.col(f"held of {column}") / F.nullif(wanted, F.lit(0.0)) - 1), F.lit(0.0)))
    return fitted.withColumn("gap", F.greatest(*gaps, F.lit(0.0), F.lit(0.0)))


def mix(docs: DataFrame, columns: dict[str, Column], targets: dict[str, DataFrame] | None = None,
        keep: float = 0.7, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
        drawn: Column | None = None) -> DataFrame:
    """``id``, the mixing ``columns``, ``tokens``, ``probability``, ``gap`` and ``sampled`` for every row.

    Token weights are raked to the ``targets`` (value and share per column; by default
    :func:`tempered` shares), for a sample of ``keep`` of all tokens. A document's
    probability is the share of its cell's tokens that is wanted, and ``gap`` what :func:`rake` left open there; a hash of its id decides, or
    of ``drawn`` where ids change from run to run, so a rerun takes the same documents. Tokens are runs of anything but white
    space, one at least. A null in a column is a value of its own, ``(none)``; a null text
    counts as one token. Rows that repeat an id share one decision where their columns agree.
    """
    names = list(columns)
    measured = staged(docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(F.col(id_col).cast("long") if drawn is None else drawn, F.lit(seed)).alias("draw"),
        *[F.coalesce(c.cast("string"), F.lit(MISSING)).alias(n) for n, c in columns.items()],
        F.greatest(F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")
        .alias("tokens")), "measured")
    cells = staged(measured.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "cells")
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    fitted = rake(cells, targets or {n: tempered(cells, n) for n in names}, budget)
    chance = fitted.select(*names, (F.col("weight") / F.col("tokens")).alias("probability"), "gap")
    draw = F.pmod("draw", F.lit(SCALE)) / SCALE
    return measured.join(chance, names).select(
        "id", *names, "tokens", "probability", "gap", (draw < F.col("probability")).alias("sampled"))
