"""Find passwords, keys and tokens in texts, in Spark expressions only.

Some secrets have a telling form: an assignment to a name such as ``password``, an access key with
its fixed start, a long hexadecimal number. Others only look random. Every long run of key characters
is therefore a candidate, and a window slides along it. The window's Shannon entropy follows from the
counts of its characters, which change by one character in and one out at each step. A candidate whose
most random window passes the bound of its character class is reported, unless the list of known
harmless strings matches it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.corpus import text_or_empty

#: Forms that tell a secret, each with the group whose length counts and the fewest characters it needs.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
ENTROPY = "entropy"
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Character classes from the narrowest up, and the bits per character above which a window looks random.
#: Words and paths in one letter case reach up to 3.9 bits, random digits and letters seldom less than 3.9.
CLASSES = [
    (r"^[0-9=+/_-]+$", None),  # plain numbers are no secrets
    (r"^([0-9a-f]+|[0-9A-F]+)$", 2.9),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.8),
    (r"", 4.05),
]
#: Strings that look random or secret but are known to be harmless.
ALLOWED = [
    r"(?i)example|placeholder|x{6}|your[_-]?(api|key|token|secret)",
    r"(?i)abcdefgh|0123456|1234567",
    r"^sha(1|256|384|512)-",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
]
SPANS = "array<struct<start:bigint,kind:string,end:bigint,found:string>>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern with their places, from the texts between them."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("found")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, none, add, lambda state: state["spans"])).otherwise(F.array().cast(SPANS))


def _with_length(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda span: F.length(F.regexp_extract(span["found"], pattern, group)) >= least


def highest_entropy(text: Column) -> Column:
    """The most bits per character that any WINDOW successive ASCII characters of a text have."""
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    # Characters entering the window, and as negative numbers those that leave it before.
    moves = F.flatten(F.transform(F.arrays_zip(codes.alias("enter"), F.concat(F.array_repeat(F.lit(0), WINDOW), codes).alias("leave")),
                                  lambda c: F.filter(F.array(-c["leave"], c["enter"]), lambda move: move != 0)))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0).alias("size"), F.lit(0.0).alias("sum"),
                     F.lit(None).cast("double").alias("lowest"))

    def move(state: Column, code: Column) -> Column:
        counts, place, by = state["counts"], F.abs(code), F.signum(code).cast("int")
        before = F.get(counts, place)
        total = state["sum"] + weight(before + by) - weight(before)
        size = state["size"] + by
        return F.struct(
            F.concat(F.slice(counts, F.lit(1), place), F.array(before + by), F.slice(counts, place + 2, F.lit(128))).alias("counts"),
            size.alias("size"), total.alias("sum"),
            F.when(size == WINDOW, F.least(state["lowest"], total)).otherwise(state["lowest"]).alias("lowest"))

    return F.aggregate(moves, start, move, lambda state: F.lit(math.log2(WINDOW)) - state["lowest"] / WINDOW)


def _looks_random(text: Column) -> Column:
    bound = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        bound = F.when(text.rlike(pattern), F.lit(bits).cast("double")).otherwise(bound)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= text.rlike(pattern)
    return F.coalesce(~allowed & (highest_entropy(text) >= bound), F.lit(False))


def secret_spans(text: Column) -> Column:
    """Secrets of a text as ``array<struct<start, kind, end, found>>``, by start, then kind.

    ``kind`` is 'assign', 'access', 'hex' or 'entropy'. ``start`` and ``end`` (exclusive) count
    characters. Matches of one kind don't overlap, those of different kinds may. A null or empty text
    has none.
    """
    text = F.coalesce(text, F.lit(""))
    kinds = [*FORMS, ENTROPY]
    spans = []
    for kind, (pattern, group, least) in FORMS.items():
        spans.append(F.filter(_matches(text, pattern, kind), _with_length(pattern, group, least)))
    spans.append(F.filter(_matches(text, CANDIDATE, ENTROPY), lambda span: _looks_random(span["found"])))
    order = F.array(*map(F.lit, kinds))
    return F.array_sort(F.concat(*spans), lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
        F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])).cast("int"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_digest(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each telling form it has, a digest of their places, and the
    places of all secrets."""
    found = documents.select("doc_id", F.explode(F.array(secret_spans(text_or_empty()))).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != ENTROPY)

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, FORMS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
