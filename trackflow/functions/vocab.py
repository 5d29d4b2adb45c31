"""Fixed vocabularies of the catalogue: genre labels, payload feature fields and link fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre names in class-index order 0-9, as the production forest and the labels use them.
GENRES = ["blues", "classical", "country", "edm", "hip hop", "jazz", "metal", "pop", "r&b", "rock"]

# Audio-feature fields of a feature payload, with the Spark type each one is read as.
FEATURE_TYPES = [
    ("danceability", "double"),
    ("energy", "double"),
    ("key", "bigint"),
    ("loudness", "double"),
    ("mode", "bigint"),
    ("speechiness", "double"),
    ("acousticness", "double"),
    ("instrumentalness", "double"),
    ("liveness", "double"),
    ("valence", "double"),
    ("tempo", "double"),
    ("duration_ms", "bigint"),
    ("time_signature", "bigint"),
]
FEATURES = [name for name, _ in FEATURE_TYPES]

# The model input that payloads lack, and the training mean it is fixed to when scoring.
POPULARITY = "popularity"
POPULARITY_MEAN = 43

# Every feature name a forest may split on.
MODEL_FEATURES = FEATURES + [POPULARITY]


def genre_name(index: Column) -> Column:
    """Genre name of a class index; fails the query for an index outside 0-9."""
    names = F.array(*[F.lit(g) for g in GENRES])
    idx = index.cast("int")
    return F.when(idx.between(0, len(GENRES) - 1), F.try_element_at(names, idx + 1)).otherwise(
        F.raise_error(F.concat(F.lit("genre index out of range: "), F.coalesce(idx.cast("string"), F.lit("null"))))
    )


def genre_index(name: Column) -> Column:
    """Class index of a normalised genre name, null for a name outside the ten."""
    pos = F.array_position(F.array(*[F.lit(g) for g in GENRES]), name)
    return F.when(pos > 0, (pos - 1).cast("int"))


def normalise_genre(raw: Column) -> Column:
    """Trim white space and lower-case a human genre label."""
    return F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
