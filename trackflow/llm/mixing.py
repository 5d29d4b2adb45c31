"""Mix document sources to target weights, repeating or thinning each source's documents.

Targets come from capped water-filling: every source gets words in proportion to its weight, no
source more than ``MAX_EPOCHS`` times its size, and what the capped ones leave goes to the others by
weight until none is above its cap. A source is then taken in whole repetitions, plus a fraction of
its documents in a seeded random order. Documents are never cut: the one that would pass the target
is taken if that comes nearer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.corpus import WORD_PATTERN, ranked, stored, text_or_empty

WEIGHTS = (3, 1, 2)  # of the sources in code point order, repeating
SHARE = 1.5
MAX_EPOCHS = 2
SEED = 17
#: A source's random order is summed up in this many ranges first, so that no task orders a whole source.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def _ticket() -> Column:
    """A document's place in the seeded random order of its source, the same in every run."""
    return F.xxhash64(F.lit(SEED), F.col("doc_id"), text_or_empty())


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` by capped water-filling from rows (source, size).

    The level is found by summing over the sources again while more of them reach their cap; only
    sums reach the driver, so there may be any number of sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = ranked(totals.withColumn("unnamed", F.col("source").isNull()), "unnamed", "source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    sources = stored(order.select("source", "source_size", weight.cast("double").alias("weight")), "sources")
    cap = MAX_EPOCHS * F.col("source_size")
    total = SHARE * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        row = sources.agg(F.sum(full.cast("int")).alias("capped"), F.sum(F.when(full, cap)).alias("given"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"] or row["capped"] == capped:
            break
        capped, level = row["capped"], (total - (row["given"] or 0)) / row["open"]
    return sources.select("source", "source_size", F.least(F.col("weight") * level, cap.cast("double")).alias("target"))


def repetitions(documents: DataFrame) -> DataFrame:
    """How each source is taken: ``(source, source_size, target, whole, last_ticket, with_last)``.

    Every document is taken ``whole`` times, and once more if its ticket lies below ``last_ticket``, or
    is that very ticket and ``with_last`` holds.
    """
    sizes = stored(documents.select("source", _ticket().alias("ticket"), word_count(text_or_empty()).alias("size")), "sizes")
    words = F.round("target").cast("bigint")
    targets = stored(source_targets(sizes), "targets").withColumn(
        "whole", F.coalesce(F.floor(F.try_divide(words, F.col("source_size"))), F.lit(0)).cast("int"))
    targets = targets.withColumn("extra", words - F.col("whole") * F.col("source_size"))
    span = F.floor(F.shiftright("ticket", 64 - RANGES.bit_length() + 1))
    ranges = sizes.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("words").over(before), F.lit(0))
    named = targets.select(F.col("source").alias("name"), "extra")
    edge = (ranges.withColumn("start", start).join(named, F.col("source").eqNullSafe(F.col("name")))
            .where("start <= extra and extra < start + words").select("name", "span", F.col("start").alias("range_start"), "extra"))
    inside = (sizes.withColumn("at", span).join(edge, F.col("source").eqNullSafe(F.col("name")) & (F.col("at") == F.col("span")))
              .groupBy("name", "ticket", "range_start", "extra").agg(F.sum("size").alias("words")))
    passed = F.col("range_start") + F.coalesce(F.sum("words").over(
        Window.partitionBy("name").orderBy("ticket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = (inside.withColumn("passed", passed).where("passed <= extra and extra < passed + words")
           .select("name", F.col("ticket").alias("last_ticket"), ((F.col("extra") - F.col("passed")) * 2 > F.col("words")).alias("with_last")))
    return targets.join(cut, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", "target", "whole", "last_ticket", "with_last")


def _times(row: Column, size: Column, ticket: Column) -> Column:
    """How often a document is taken; those without words aren't."""
    again = (ticket < row["last_ticket"]) | ((ticket == row["last_ticket"]) & row["with_last"])
    return F.when(size > 0, row["whole"] + F.coalesce(again, F.lit(False)).cast("int")).otherwise(0)


def _with_plan(documents: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` of each document beside its size, ticket and its source's row of the plan."""
    plan = stored(repetitions(documents), "repetitions").select(F.struct("*").alias("plan"))
    rows = documents.select(*columns, F.col("source").alias("of_source"), word_count(text_or_empty()).alias("size"),
                            _ticket().alias("ticket"))
    return rows.join(plan, F.col("of_source").eqNullSafe(F.col("plan.source")))


def mixture_sizes(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size in words, source_size, target of its source, and taken, the words
    the mix takes from it with repetitions counted.

    Null texts have size 0, documents without a source are a source of their own (last), repeated
    rows count each. An empty table gives no rows.
    """
    return _with_plan(documents, [F.col("doc_id")]).select(
        "doc_id", "size", "plan.source_size", "plan.target",
        (_times(F.col("plan"), F.col("size"), F.col("ticket")) * F.col("size")).alias("taken"))


def mixed(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, whole and with all its columns.

    Documents whose source is thinned may be left out. Documents without words aren't taken.
    """
    taken = _with_plan(documents, [F.struct("*").alias("row")])
    copies = F.array_repeat("row", _times(F.col("plan"), F.col("size"), F.col("ticket")))
    return taken.select(F.explode(copies).alias("row")).select("row.*")
