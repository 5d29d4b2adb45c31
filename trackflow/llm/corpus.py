"""Shared pieces of the corpus operators: input tables, written intermediates, a global row order."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.sources.workspace import new_run_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage at a copy that outlives any executor, and fixes values that a recomputation
    could change (row numbers, sampled range bounds).
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ranked(df: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, each row's place (from 0) in the order of the named columns, nulls first.

    Rows are dealt by range and sorted where they lie. Only one count per partition is summed up
    centrally, so no task sees the whole table. Meant for narrow rows.
    """
    slots = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("slot", F.monotonically_increasing_id()), "slots")
    part = F.shiftright("slot", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slots.groupBy(part.alias("part")).count()
               .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    row = F.col("slot").bitwiseAND((1 << 33) - 1)
    return (slots.withColumn("part", part).join(F.broadcast(offsets), "part")
            .withColumn("rank", F.col("offset") + row).drop("part", "offset", "slot"))


def possibly_in(keys: DataFrame) -> Callable[[Column], Column]:
    """A test, without a join, whether a 64-bit key may be in the one column of ``keys``.

    It never misses a key. The bitmap behind it has a fixed size, so it lets more others pass the
    more keys there are; use it to keep most rows out of a join that then decides.
    """
    bits = 24
    (name,) = keys.columns
    place = F.col(name).bitwiseAND((1 << bits) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(31).cast("int"))
    words = keys.groupBy(F.shiftright(place, 5).alias("word")).agg(F.bit_or(bit).alias("set"))
    bitmap = np.zeros(1 << (bits - 5), np.uint32)
    for word, value in words.collect():
        bitmap[word] = value

    @F.pandas_udf("boolean")
    def possible(keys: pd.Series) -> pd.Series:
        places = keys.to_numpy() & ((1 << bits) - 1)
        return pd.Series((bitmap[places >> 5] >> (places & 31).astype(np.uint32)) & 1 == 1)

    return possible
