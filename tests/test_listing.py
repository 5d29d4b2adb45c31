"""Partners, suggestions and guessed genres against brute force on made-up playlists, one of them very long."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from trackflow.functions.vocab import GENRES
from trackflow.operators import listing


@pytest.fixture(scope="module")
def lists():
    pick = random.Random(8)
    tracks = [f"t{i:03}" for i in range(300)] + ["Z", "a", "\u00e9", "\uff5e", "\U0001f600"]
    made = {f"p{i}": set(pick.sample(tracks[:60] + tracks[300:], pick.randrange(1, 12))) | {"hot"} for i in range(60)}
    return made | {"long": set(tracks), "longer": set(tracks[:290]) | {f"only{i}" for i in range(500)}, "single": {"alone"}}


@pytest.fixture(scope="module")
def contents(spark, lists):
    return spark.createDataFrame([(p, t) for p, tracks in lists.items() for t in tracks], "playlist_id string, track_id string").cache()


@pytest.fixture(scope="module")
def partners(lists):
    of = {}
    for p, tracks in lists.items():
        for t in tracks:
            of.setdefault(t, set()).add(p)
    found = {}
    for t in of:
        shares = [(-Fraction(len(of[t] & of[o]), len(of[t] | of[o])), o.encode(), len(of[t] & of[o])) for o in of if o != t and len(of[t] & of[o]) > 1]
        found[t] = [(o.decode(), n, float(-share)) for share, o, n in sorted(shares)[:10]]
    return found


def test_tracks_listed_together(spark, contents, partners, monkeypatch):
    monkeypatch.setattr(listing, "BLOCK", 50)
    got = listing.listed_together(contents).collect()
    expected = {(t, r, *row) for t, rows in partners.items() for r, row in enumerate(rows, 1)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert listing.listed_together(contents.limit(0)).count() == 0


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f.getName(): f.length() for f in map(files.apply, range(files.size())) if f.getName().startswith("shuffle")}


def test_pairs_of_tracks_are_not_shuffled(spark):
    n = 1500
    twins = spark.range(2 * n).selectExpr(f"string(id div {n}) playlist_id", f"sha1(string(id % {n})) track_id")
    twins = twins.union(twins.selectExpr("concat(playlist_id, '+')", "track_id"))
    before = _shuffle_files(spark)
    assert listing.listed_together(twins).count() == 10 * n
    assert sum(size for name, size in _shuffle_files(spark).items() if name not in before) < 3_000_000


def test_votes_are_shuffled_as_numbers(spark):
    n = 40_000
    listed = spark.range(n).selectExpr("sha1(string(id % 50)) playlist_id", "sha1(string(id)) track_id")
    partners = spark.range(n).selectExpr("id", "explode(sequence(1, 10)) step").selectExpr(
        "sha1(string(id)) track_id", f"sha1(string((id + step * 7919) % {n})) other_id")
    before = _shuffle_files(spark)
    assert listing.suggested(listed, partners).count() == 500
    shuffled = sum(size for name, size in _shuffle_files(spark).items() if name not in before)
    assert shuffled < 10_000_000


def test_suggestions(spark, contents, lists, partners):
    table = spark.createDataFrame([(t, o) for t, rows in partners.items() for o, _, _ in rows], "track_id string, other_id string")
    expected = set()
    for p, tracks in lists.items():
        votes = Counter(o for t in tracks for o, _, _ in partners[t] if o not in tracks)
        best = sorted((-n, o.encode()) for o, n in votes.items())[:10]
        expected |= {(p, r, o.decode(), -n) for r, (n, o) in enumerate(best, 1)}
    assert {tuple(r) for r in listing.suggested(contents, table).collect()} == expected


def test_guessed_genres(spark, contents, lists):
    genres = {t: GENRES[i % 10] for i, t in enumerate(sorted(set().union(*lists.values()))) if i % 3}
    known = spark.createDataFrame(list(genres.items()), "id string, genre string")
    mix = {p: Counter(genres[t] for t in tracks if t in genres) for p, tracks in lists.items()}
    got = {r.track_id: r for r in listing.guessed_genres(contents, listing.genre_mix(contents, known)).collect()}
    for t in set().union(*lists.values()):
        weights = Counter()
        for p, tracks in lists.items():
            if t in tracks:
                weights.update({g: Fraction(n, sum(mix[p].values())) for g, n in mix[p].items()})
        if weights:
            best = min((g for g in weights if weights[g] == max(weights.values())), key=GENRES.index)
            assert (got[t].genre, got[t].confidence) == (best, pytest.approx(float(weights[best] / sum(weights.values()))))
        else:
            assert t not in got


def test_equal_weights_go_to_the_lower_genre(spark):
    contents = spark.createDataFrame([("p", "x"), ("q", "x")], "playlist_id string, track_id string")
    mix = spark.createDataFrame([("p", "rock", 0.1 + 0.2), ("q", "edm", 0.3), ("q", "pop", 0.1)], "playlist_id string, genre string, share double")
    assert [r.genre for r in listing.guessed_genres(contents, mix).collect()] == ["edm"]
