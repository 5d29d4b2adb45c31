"""Rearrange texts so that a language model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at two word borders. The middle moves to the end, behind
markers that name the parts, so a model that reads from left to right sees both sides before it.

The cuts are found with an indexable skip list. Its lowest lane holds the text's units (a word with
the white space before it), and each express lane skips over ``SKIP`` nodes of the lane below. Every
node knows how many units and how many characters it spans, so one descent from the top lane turns
a unit's rank into the exact character where it starts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trackflow.llm.corpus import text_or_empty

#: Nodes of a lane that one node of the lane above spans.
SKIP = 8
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are rearranged, and how many of those have the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
SPACES = np.array([0x20, *range(0x09, 0x0E)], np.uint32)


@dataclass
class SkipList:
    """Lanes from the lowest up: the units and the characters that each node spans."""

    lanes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def over(cls, widths: np.ndarray) -> "SkipList":
        """A list whose units have these widths in characters."""
        lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(lanes[-1][0]) > SKIP:
            starts = np.arange(0, len(lanes[-1][0]), SKIP)
            lanes.append((np.add.reduceat(lanes[-1][0], starts), np.add.reduceat(lanes[-1][1], starts)))
        return cls(lanes)

    def characters_before(self, rank: int) -> int:
        """Characters in the first ``rank`` units."""
        node = units = characters = 0
        for lane_units, lane_characters in reversed(self.lanes):
            while node < len(lane_units) and units + lane_units[node] <= rank:
                units += int(lane_units[node])
                characters += int(lane_characters[node])
                node += 1
            node *= SKIP
        return characters


def unit_widths(text: str) -> np.ndarray:
    """Characters of each unit: white space with the word after it; white space at the end is one more."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    space = np.isin(codes, SPACES) if len(codes) else np.zeros(0, bool)
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.diff(ends, prepend=0, append=len(codes)) if len(codes) else np.zeros(0, np.int64)


CUTS = StructType([StructField(name, LongType()) for name in ("units", "first", "second")])


@F.pandas_udf(CUTS)
def _cuts(texts: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Unit count and the characters before the two cuts, at ranks ``a`` and ``b`` modulo units + 1."""
    found = np.zeros((len(texts), 3), np.int64)
    for i, (text, x, y) in enumerate(zip(texts, a, b)):
        widths = unit_widths(text)
        units = SkipList.over(widths)
        ranks = sorted((x % (len(widths) + 1), y % (len(widths) + 1)))
        found[i] = len(widths), *map(units.characters_before, ranks)
    return pd.DataFrame(found, columns=CUTS.names)


def _part(text: str, start: str, end: str) -> Column:
    """Characters ``start`` (from 0) to ``end`` of a text."""
    return F.expr(f"substring({text}, int({start} + 1), int({end} - {start}))")


def rearranged(documents: DataFrame, seed: int = 42) -> DataFrame:
    """``documents`` with n (units), form, prefix_chars, middle_chars and output.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix first) or 'plain' for a text left as it
    is: half of all, empty ones and those that contain a marker already. Lengths are null for these.
    Null texts count as empty. Seed and ``doc_id`` alone decide where a text is cut, so equal rows
    give equal results and so does every rerun; rows without id share one choice. Other columns stay,
    unless they have one of the new names.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = text_or_empty()
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text, F.lit(marker))
    plain = (text == "") | marked | (draws[2] % 100 >= REARRANGED)
    form = F.when(plain, "plain").when(draws[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n", "form", "prefix_chars", "middle_chars", "output")]
    cut = documents.select(F.struct(*kept).alias("kept"), text.alias("text"), form.alias("form"),
                           _cuts(text, draws[0], draws[1]).alias("cut"))
    prefix, middle = _part("text", "0", "cut.first"), _part("text", "cut.first", "cut.second")
    suffix = _part("text", "cut.second", "char_length(text)")
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    moved = F.col("form") != "plain"
    return cut.select("kept.*", "text", F.col("cut.units").alias("n"), "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
                      F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one. Parts contain no markers, so each marker is found exactly."""
    def between(start: str, end: str | None) -> Column:
        rest = F.substring_index(output, start, -1)
        return F.substring_index(rest, end, 1) if end else rest

    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(output))


def rearrangement_digest(documents: DataFrame) -> DataFrame:
    """Per document: how it was cut, and digests of the rearranged text and of the text restored from it."""
    return rearranged(documents.select("doc_id", "text")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
