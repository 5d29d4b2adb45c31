"""Cuts against a plain regular expression, and exact restoration."""

import hashlib
import random
import re

import numpy as np

from trackflow.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, `kept.text` string, cut int, form string"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def awkward_texts():
    pick = random.Random(5)
    texts = [None, "", " ", "a", " a", "a ", "\n\t", "a b  c", "word " * 60_000, "x" * 100_000, "<P", "<", "a <S> b", "<M>"]
    return texts + ["".join(pick.choice("ab< \n\tß語😀PSM") for _ in range(pick.randrange(80))) for _ in range(400)]


def expected(doc_id, text):
    """The rearrangement by its definition, with plain string operations."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i * 8:i * 8 + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_skip_list_finds_every_rank():
    for n in (0, 1, 7, 8, 9, 64, 65, 1000):
        widths = np.random.default_rng(n).integers(1, 9, n)
        units = fim.SkipList.over(widths)
        assert [units.characters_before(r) for r in range(n + 1)] == [0, *np.cumsum(widths)]


def test_rearranged_texts(spark):
    texts = dict(enumerate(awkward_texts()))
    rows = [(i, t, "other", 1, "x") for i, t in texts.items()] + [(3, texts[3], "other", 1, "x")]
    found = fim.rearranged(spark.createDataFrame(rows, SCHEMA))
    got = found.withColumn("back", fim.restored(found["output"], found["form"])).collect()
    assert len(got) == len(rows) and {r["kept.text"] for r in got} == {"other"}
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")
    digests = {r.doc_id: r for r in fim.rearrangement_digest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(r.restored_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest() for i, r in digests.items())


def test_no_rows(spark):
    assert fim.rearranged(spark.createDataFrame([], SCHEMA)).count() == 0
    assert fim.rearranged(spark.createDataFrame([(None, "a b", None, None, None)], SCHEMA)).count() == 1
