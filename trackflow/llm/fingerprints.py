"""Document fingerprints by winnowing, in Spark expressions only.

Words are hashed, every run of ``GRAM`` words gets a hash composed of its parts' hashes, and the
smallest hash of every ``WINDOW`` successive runs is kept with its position; the rightmost wins a
tie. Two texts that share ``GRAM + WINDOW - 1`` successive words therefore always share a kept
hash, and kept positions tell where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.corpus import ranked, stored, text_or_empty

GRAM = 5
WINDOW = 16
#: Longer words count as several, so that text without spaces is fingerprinted too.
LONGEST_WORD = 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _ahead(values: Column, step: int) -> Column:
    """The array without its first ``step`` elements, to be zipped with the array itself."""
    return F.slice(values, F.lit(step + 1), F.greatest(F.size(values) - step, F.lit(0)))


def _fold(values: Column, length: int, join: Callable[[Column, Column, int], Column]) -> Column:
    """Join every ``length`` successive elements, in log2(length) passes over the array.

    ``join(a, b, step)`` gets the results for two spans that start ``step`` elements apart.
    """
    have = 1
    while have < length:
        step = min(have, length - have)
        values = _let(values, _joined_with_later(step, join))
        have += step
    return values


def _joined_with_later(step: int, join: Callable[[Column, Column, int], Column]) -> Callable[[Column], Column]:
    return lambda values: F.zip_with(values, _ahead(values, step), lambda a, b: join(a, b, step))


def _at_least_one(count: Column) -> Column:
    return F.greatest(count, F.lit(1))


def fingerprint(text: Column) -> Column:
    """The text's fingerprint: ``array<struct<position int, hash bigint>>`` in text order.

    ``position`` is the index of the run's first word. Texts shorter than a run or a window count
    as one; a text without words has an empty fingerprint, a null text a null one.
    """
    low = F.lit(WINDOW - 1).cast("bigint")  # WINDOW is a power of two; these bits tell how far right the minimum lies
    words = F.regexp_extract_all(text, F.lit(rf"[^\x20\x09-\x0D]{{1,{LONGEST_WORD}}}"), F.lit(0))
    grams = _let(F.transform(words, lambda w: F.xxhash64(w)),
                 lambda h: F.slice(_fold(h, GRAM, lambda a, b, _: F.xxhash64(a, b)), F.lit(1),
                                   F.greatest(F.size(h) - (GRAM - 1), F.lit(1))))

    def smaller(a: Column, b: Column, step: int) -> Column:
        return F.least(a.bitwiseOR(low), b.bitwiseOR(low) - 1) if step == 1 else F.least(a, b - step)

    minima = _let(grams, lambda g: F.slice(_fold(g, WINDOW, smaller), F.lit(1),
                                           F.greatest(F.size(g) - (WINDOW - 1), F.lit(1))))

    def pick(windows: Column) -> Callable[[Column, Column], Column]:
        def new_minimum(m: Column, i: Column) -> Column:
            last = F.get(windows, i - 1)  # the same run lies one place further left in the next window
            same = (m == last + 1) & (last.bitwiseAND(low) != low)
            position = (i + low - m.bitwiseAND(low)).cast("int")
            return F.when(~F.coalesce(same, F.lit(False)), F.struct(position.alias("position"), m.bitwiseOR(low).alias("hash")))
        return new_minimum

    return _let(minima, lambda m: F.array_compact(F.transform(m, pick(m))))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes in two fingerprints' hash arrays, 0 to 1; two empty ones are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(prints: Column) -> Column:
    """A fingerprint as ``position:hash`` entries in text order, separated by commas."""
    return F.array_join(F.transform(prints, lambda p: F.concat(
        p["position"].cast("string"), F.lit(":"), F.lower(F.hex(p["hash"])))), ",")


def successors(documents: DataFrame) -> DataFrame:
    """Link every document to the next by ``doc_id`` (the last to the first): narrow rows
    (doc_id, digest, n_chars, before_id, before_digest, before_chars).

    Rows equal in id and text are one document here; equal ids are ordered by text digest.
    """
    keys = documents.groupBy("doc_id", F.md5("text").alias("digest")).agg(F.first(F.length("text")).alias("n_chars"))
    order = ranked(keys, "doc_id", "digest")
    count = order.count()
    before = order.select(
        ((F.col("rank") + 1) % max(count, 1)).alias("rank"), F.col("doc_id").alias("before_id"),
        F.col("digest").alias("before_digest"), F.col("n_chars").alias("before_chars"))
    return stored(order.join(before, "rank").drop("rank"), "successors")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, and the document with its last quarter overwritten by the start
    of the next one, to show how well fingerprints survive an edit.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    Null texts count as empty. Repeated rows come out as often as they came in. An empty table gives
    no rows.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    keyed = texts.select("doc_id", F.md5("text").alias("digest"), "text")
    links = successors(texts)
    # Both joins shuffle the texts alike, so Spark does it once. Fingerprints, which are as large, come after.
    donors = (_joined(keyed, links, "doc_id", "digest")
              .select("before_id", "before_digest", F.floor(F.col("before_chars") / 4).cast("int").alias("take"),
                      "text")
              .select("before_id", "before_digest", "take", F.expr("left(text, take)").alias("start"),
                      _hashes(fingerprint(F.col("text"))).alias("next_hashes"))
              .dropDuplicates(["before_id", "before_digest"]))
    edited = _joined(keyed, donors, "before_id", "before_digest").select(
        "doc_id", "text", "next_hashes", F.length("text").cast("bigint").alias("n_chars"),
        F.expr("concat(left(text, char_length(text) - take), start)").alias("edited"))
    # The one-element array keeps both fingerprints computed once, though several columns read them.
    both = F.struct(fingerprint(F.col("text")).alias("prints"), fingerprint(F.col("edited")).alias("edited_prints"))
    return edited.select("doc_id", "next_hashes", "n_chars", "edited", F.inline(F.array(both))).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("prints")).alias("fingerprint"), as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(_hashes(F.col("prints")), _hashes(F.col("edited_prints"))).alias("near_edited"),
        likeness(_hashes(F.col("prints")), F.col("next_hashes")).alias("near_next"))


def _hashes(prints: Column) -> Column:
    return F.transform(prints, lambda p: p["hash"])


def _joined(documents: DataFrame, other: DataFrame, id_column: str, digest_column: str) -> DataFrame:
    """Join on document id (null equals null) and text digest."""
    other = other.withColumnsRenamed({id_column: "to_id", digest_column: "to_digest"})
    return documents.join(other, documents["doc_id"].eqNullSafe(other["to_id"])
                          & (documents["digest"] == other["to_digest"])).drop("to_id", "to_digest")
