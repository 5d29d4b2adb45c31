"""Document operators on small made-up rows: nulls, empty and repeated rows, extra columns, and brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackflow.llm import fingerprints, groups, language_model, line_dedup, mixing, near_duplicates, packing, personal_data, quality
from trackflow.llm.groups import similar_groups

SCHEMA = "doc_id long, text string, source string, key long, component string"


def words(seed, n=120):
    pick = random.Random(seed)
    return [pick.choice("abcdefghijklmnop") + str(pick.randrange(400)) for _ in range(n)]


def text(seed, n=120):
    return " ".join(words(seed, n))


@pytest.fixture(scope="module")
def rows(spark):
    near = words(1)
    near[60] = "changed"
    made = [(1, text(1), "a"), (2, " ".join(near), "a"), (3, text(1), None), (4, text(4), "b"), (4, text(4), "b"), (5, None, "b"),
            (6, "", "c"), (None, text(7), "c"), (8, "word", "c"), (9, text(9, 30_000), "a")]
    return spark.createDataFrame([(*r, 7, "x") for r in made], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_equal_a_plain_winnowing(spark):
    sample = [text(3, n) for n in (0, 1, 4, 5, 20, 21, 300)] + ["a b " * 100]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(sample)], "i int, t string").select(
        "i", fingerprints.fingerprint(F.col("t")).alias("p"), F.transform(F.split("t", " "), lambda w: F.xxhash64(w)).alias("h")).collect()
    for row in got:
        n = len(sample[row.i].split())
        places = [p.position for p in row.p]
        assert places == sorted(set(places)) and (n == 0) == (not places)
        grams = max(1, n - fingerprints.GRAM + 1) if n else 0
        # Every window of successive runs has a kept one.
        for start in range(max(1, grams - fingerprints.WINDOW + 1) if n else 0):
            assert any(start <= p < start + fingerprints.WINDOW for p in places)


def test_shared_passage_is_always_found(spark):
    passage = text(50, fingerprints.GRAM + fingerprints.WINDOW - 1)
    pairs = [(f"{text(i, i)} {passage} {text(i + 99, 40)}", f"{text(i + 200, 33)} {passage}") for i in range(1, 30)]
    both = spark.createDataFrame(pairs, "a string, b string").select(
        *[F.transform(fingerprints.fingerprint(F.col(c)), lambda p: p["hash"]).alias(c) for c in "ab"])
    assert both.where(F.size(F.array_intersect("a", "b")) == 0).count() == 0


def test_edits_follow_the_next_document(rows, empty):
    got = fingerprints.fingerprint_edits(rows).collect()
    assert len(got) == 10 and fingerprints.fingerprint_edits(empty).count() == 0
    by_id = {r.doc_id: r for r in got}
    edited = text(8, 0) + "word"[:3] + text(9, 30_000)[:1]
    assert by_id[8].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[1].fingerprint == by_id[3].fingerprint and by_id[5].n_chars == 0
    assert 0.3 < by_id[9].near_edited < 1 and by_id[1].near_next > 0.5


def test_near_duplicates(rows, empty):
    got = near_duplicates.duplicate_classes(rows).collect()
    assert Counter(r.class_id for r in got) == Counter({1: 3, 4: 2, 5: 2, None: 1, 8: 1, 9: 1})
    kept = near_duplicates.without_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "8", "9", "None"]
    assert near_duplicates.without_duplicates(empty).count() == 0


def test_near_duplicates_in_a_crowded_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_banded", lambda docs: docs.select(F.lit(1).cast("long").alias("bucket"), "key"))
    copies = [(i + 100, " ".join([*words(i)[:60], "changed", *words(i)[61:]])) for i in range(20, 26)]
    docs = spark.createDataFrame([(i, text(i)) for i in range(60)] + copies, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {i: i - 100 if i >= 100 else i for i in got} and len(got) == 66


def test_alignment_equals_longest_common_subsequence():
    pick = random.Random(4)
    for _ in range(100):
        a = [pick.choice("abcdefgh") for _ in range(pick.randint(1, 80))]
        b = list(a)
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(b))
            b[at:at + pick.randint(0, 2)] = ["new"]
        x, y = (near_duplicates.shingles(" ".join(t)).tolist() for t in (a, b))
        row = [0] * (len(y) + 1)
        for u in x:
            row = [0, *(0 for _ in y)] if not row else _next_row(row, u, y)
        exact = row[-1] / (len(x) + len(y) - row[-1])
        share = near_duplicates.aligned_share(" ".join(a), " ".join(b))
        assert share == pytest.approx(exact) if exact >= 0.8 else share < 0.8


def _next_row(before, u, y):
    row = [0]
    for j, v in enumerate(y):
        row.append(before[j] + 1 if u == v else max(before[j + 1], row[j]))
    return row


def test_lines(spark, empty):
    line = "this line of words is long enough to be alike another one"
    made = [(1, f"{line}\n\nown"), (2, f"{line}!\nelse\nown"), (3, "own"), (4, None), (5, ""), (None, "own\nlast")]
    docs = spark.createDataFrame([(*r, "s", 1, "x") for r in made], SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: f"{line}\n\nown", 2: "else", 4: None, 5: "", None: "last"}
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_repeated_lines_equal_a_search_of_all_pairs(spark):
    lines = [text(i, 30) for i in range(60)]
    lines += [line[:50] + "#" + line[51:] for line in lines[:40]] + [line[:30] + "#" + line[31:90] + "%" + line[91:] for line in lines[20:50]]
    group = list(range(len(lines)))
    for i, line in enumerate(lines):
        for j in range(i):
            if group[i] != group[j] and line_dedup.similar_lines(line, lines[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    removed = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert removed == {i for i, first in enumerate(group) if i != first} and len(removed) >= 70


def test_only_texts_of_one_bucket_are_compared(spark):
    pick = random.Random(5)
    # Every text shares its letters with most others, and is like its neighbour of the same bucket only.
    made = [(bucket, 1000 * bucket + i, f"{bucket} {i // 2} " + "".join(pick.sample("abcdefghij", 5))) for bucket in (1, 2) for i in range(150)]
    rows = spark.createDataFrame(made, "bucket long, key long, text string")

    def alike(a, b):
        if a.split()[0] != b.split()[0]:
            raise ValueError("texts of different buckets")
        return a.split()[1] == b.split()[1]

    def letters(text):
        return np.array([*map(ord, sorted(set(text.split()[2])))], np.uint64)

    found = similar_groups(rows.select("bucket", "key"), rows.select("key", "text"), alike, letters, 0.01)
    assert {(r.key, r.component) for r in found.collect()} >= {(1000 * b + i, 1000 * b + i - i % 2) for b in (1, 2) for i in (0, 1)}


def test_texts_with_a_common_passage_are_not_compared(spark):
    passage = text(1000, 12)
    lines = [f"{passage} {text(i, 20)}" for i in range(60)]
    made = lines + [line[:-20] + "#" + line[-19:] for line in lines]
    rows = spark.createDataFrame([(1, i, line) for i, line in enumerate(made)], "bucket long, key long, text string")
    compared = spark.sparkContext.accumulator(0)

    def alike(a, b):
        compared.add(1)
        return line_dedup.similar_lines(a, b)

    found = similar_groups(rows.select("bucket", "key"), rows.select("key", "text"), alike, line_dedup.line_shingles, 0.8)
    assert {r.key: r.component for r in found.collect()} == {i: i % 60 for i in range(120)}
    assert compared.value < 100


def test_components_of_a_chain_and_a_star(spark):
    chain = random.Random(3).sample(range(100, 140), 40)
    links = spark.createDataFrame([*zip(chain, chain[1:]), *((7, i) for i in range(200, 220)), (5, 5)], "a long, b long")
    found = groups.components(links)
    assert {r.key: r.component for r in found.collect()} == {i: 100 if i < 200 else 7 for i in [*chain, *range(200, 220)]} | {7: 7}
    joined = groups._joined(found, spark.createDataFrame([(120, 8), (210, 3), (1, 2)], "a long, b long"))
    assert {r.key: r.component for r in joined.collect()} == {
        **{i: 8 for i in [8, *chain]}, **{i: 3 for i in [3, 7, *range(200, 220)]}, 1: 1, 2: 1}


def test_long_lines_of_crowded_buckets_take_no_more_buckets(spark):
    lines = [text(i, 400) for i in range(100)]
    changed = [line[:1000] + "#" + line[1001:] for line in lines]
    rows = spark.createDataFrame(list(enumerate(lines + changed)), "key long, text string")
    dealt = groups._by_parts(rows, line_dedup.line_shingles, 0.8).collect()
    assert len(dealt) < 25 * len(rows.collect())
    of = {}
    for r in dealt:
        of.setdefault(r.key, set()).add(r.bucket)
    assert all(of[i] & of[i + 100] for i in range(100))


def test_line_bands_find_similar_lines():
    lines = [text(i, 40) for i in range(300)]
    changed = [line[:100] + "#" + line[101:] for line in lines]
    a, b = (line_dedup.line_bands(x) for x in (lines, changed))
    assert (a == b).any(axis=1).mean() > 0.98 and (a[1:] == a[:-1]).any(axis=1).mean() == 0


@pytest.mark.parametrize("letter", ["a", "ж"])
def test_short_lines_with_one_changed_letter_are_alike(letter):
    lines = [text(i, 20)[:48].replace("a", letter) for i in range(300)]
    changed = [line[:24] + "#" + line[25:] for line in lines]
    assert np.mean([line_dedup.similar_lines(*pair) for pair in zip(lines, changed)]) > 0.98
    a, b = map(line_dedup.line_bands, (lines, changed))
    assert (a == b).any(axis=1).mean() > 0.98


def test_mixture_meets_its_targets(rows, empty):
    got = mixing.mixture_sizes(rows).toPandas()
    assert len(got) == 10 and (got.taken <= 2 * got["size"]).all() and mixing.mixture_sizes(empty).count() == 0
    assert (got.taken % got["size"].clip(lower=1) == 0).all()
    for _, source in got.groupby("source_size"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= source["size"].max() / 2 + 1
    assert got.groupby("source_size").target.first().sum() == pytest.approx(1.5 * got["size"].sum())
    again = mixing.mixed(rows)
    assert again.columns == rows.columns
    assert again.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == got.taken.sum()
    assert {r.text for r in again.collect()} <= {r.text for r in rows.collect()}


def test_a_target_that_rounds_up_to_the_source_takes_it_whole(spark):
    sizes = {"a": 3, "b": 1, "c": 6}
    made = spark.createDataFrame([(i, "w " * n, s, 1, "x") for i, (s, n) in enumerate(sizes.items())], SCHEMA)
    got = {r.source_size: r for r in mixing.mixture_sizes(made).collect()}
    assert got[3].target == pytest.approx(6) and got[3].taken == 6
    small = spark.createDataFrame([(i, "w", "a", 1, "x") for i in range(97)] + [(100 + i, "w", "b", 1, "x") for i in range(52)], SCHEMA)
    for r in mixing.mixture_sizes(small).groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, abs=1)


def test_packed_ids_are_the_documents(rows, empty, tokenizer_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    odd = ["", " ", "a ", "  a b", "a\nb  c", "don't 'll", "<|endoftext|> a", "é ü　x \x1c y\x85 z", "1 22 ..b ?? !", "\xa0a b"]
    tokenizer = packing.Tokenizer(tokenizer_dir)
    encoded = map(tokenizer.encode, odd)
    assert [list(e) for e in encoded] == [plain.encode(t, add_special_tokens=False).ids + [1] for t in odd]

    pieces = packing.packed(rows.where("doc_id != 4"), tokenizer_dir).toPandas().sort_values(["doc_id", "start"])
    for row in rows.where("doc_id != 4").collect():
        own = pieces[pieces.doc_id == row.doc_id]
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == plain.encode(row.text or "", add_special_tokens=False).ids + [1] and len(ids) == own.doc_tokens.iloc[0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 2048
    assert packing.packed(empty, tokenizer_dir).count() == 0


def test_packer_fills_sequences():
    lengths = random.Random(1).choices(range(1, 6000), k=3000)
    packer, filled = packing.Packer(0), Counter()
    for first in range(0, 3000, 500):
        for _, _, length, sequence, _, context, _ in packer.place(lengths[first:first + 500]):
            filled[sequence, context] += length
    assert sum(filled.values()) == sum(lengths) and sum(n < context for (_, context), n in filled.items()) <= 1


def test_patterns_equal_regular_expressions():
    pick = random.Random(2)
    # Made-up fragments that look like personal data.
    parts = ["a@b.c", "x.y@mail-1.example.com", "@", "1.2.3.4", "300.1.1.1", "4000 0000 0000 0002", "4000000000000003", "+1 (555) 010-2233",
             "+", "12-34", ".", " ", "\n", "_", "é", "77"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        t = "".join(pick.choices(parts, k=pick.randint(1, 9)))
        spans = personal_data.pattern_spans(t)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in email.finditer(t)]
        assert [s[1:] for s in spans if s[0] == "ip"] == [m.span() for m in ip.finditer(t) if all(int(p) < 256 for p in m[0].split("."))]


def test_personal_data(spark, empty):
    made = ["mail a.b@example.com or ring (555) 014-9911 today", None, "", "nothing (at all) to see in 12 rows"]
    docs = spark.createDataFrame([(i, t, "s", 1, "x") for i, t in enumerate(made)], SCHEMA)
    got = {r.doc_id: r for r in personal_data.personal_data_digest(docs).collect()}
    assert got[0].spans == "email:5:20,phone:29:43" and (got[0].n_email, got[0].n_phone) == (1, 0)
    assert got[0].base_sha256 == hashlib.sha256(b"email:5:20").hexdigest()
    assert got[1].spans == got[2].spans == got[3].spans == ""
    assert personal_data.personal_data_digest(empty).count() == 0


def test_very_long_runs_of_zeros_are_no_obstacle():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"{zeros}1.2.3.4 and {zeros}.0.0.0 and 1.2.3.0999") == [("ip", 0, 5007), ("ip", 5012, 10018)]


def test_personal_data_in_repeated_lines():
    # Made-up numbers. The short line also lies within the longer one before it.
    line = "call 555-010-2390"
    sample = f"they call 555-010-2390 now\n{line}\n\n{line}"
    (spans,) = personal_data.field_spans([sample], personal_data.trained_field())
    assert spans == [("phone", m.start(), m.end()) for m in re.finditer("555-010-2390", sample)] and len(spans) == 3


def test_language_model(rows, empty):
    got = language_model.score_documents(rows, F.col("doc_id") == 4).collect()
    texts = [(r.doc_id == 4, (r.text or "").split() + [None]) for r in rows.collect()]
    seen = Counter(w for held, t in texts if not held for w in t)
    total, distinct = sum(seen.values()), len(seen)
    base = Counter(round(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t), 4) for _, t in texts)
    assert Counter(round(r.base_score, 4) for r in got) == base and {r.train_tokens for r in got} == {total}
    assert all(math.isfinite(r.score) and r.n_known <= r.n_tokens for r in got)
    assert language_model.score_documents(empty, F.lit(False)).count() == 0


def test_only_the_rarest_words_are_left_to_a_join(spark, monkeypatch):
    monkeypatch.setattr(language_model, "OWN_CODES", 1)
    monkeypatch.setattr(language_model, "COUNTED_WORDS", 3)
    docs = spark.createDataFrame([(1, "a a a a b b b c c d e"), (2, "A b c d new")], "doc_id long, text string")
    _, vocabulary = language_model.count_words(docs.where("doc_id = 1"))
    assert vocabulary.own == {b"a": 0} and vocabulary.counted == {b"b": 3, b"c": 2}
    coded = {r.doc_id: r for r in language_model.encoded(docs, vocabulary).collect()}
    assert [bytes(w) for w in coded[2].rare] == [b"d", b"new"] and coded[2].counted == 2
    got = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") == 2).collect()}
    assert (got[2].n_tokens, got[2].n_known, got[1].n_known) == (6, 5, 12)
    assert got[2].base_score == pytest.approx(sum(math.log10((n + 0.5) / (12 + 0.5 * 7)) for n in (4, 3, 2, 1, 0, 1)))


def test_forward_recursion_is_exact():
    k = language_model.STATES
    chance = np.random.default_rng(0)
    start, moves, emits = chance.dirichlet(np.ones(k)), chance.dirichlet(np.ones(k), k), chance.random((language_model.N_CODES, k))
    model = language_model.HiddenMarkovModel(start, moves, emits)
    rows = [np.array([3, 1]), np.array([2]), np.array([5, 1, 4])]
    exact = []
    for row in rows:
        state = start * emits[row[0]]
        for code in row[1:]:
            state = (state @ moves) * emits[code]
        exact.append(math.log(state.sum()))
    assert np.allclose(model.log_likelihoods(rows), exact)


def test_quality_separates_held_out_documents(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    model = quality.fit(quality.labelled_statistics(docs.where(~held_out), labels))
    got = quality.with_quality(docs.where(held_out), model).join(labels, "doc_id").toPandas()
    assert ((got.score >= 0.5) == (got.quality == 1)).mean() > 0.95


def test_quality_of_odd_rows(rows, empty, spark):
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(quality.labelled_statistics(rows, no_labels))
    assert {r.score for r in quality.with_quality(rows, model).collect()} == {0.5}
    assert quality.with_quality(empty, model).count() == 0
