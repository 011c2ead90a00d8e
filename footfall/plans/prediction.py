"""Predictions learnt from check-in behaviour: building amenities and next places.

Both models are trained and applied as distributed Spark jobs.  Features and counts
come from grouped aggregates over the whole event table.  The amenity model is Spark
ML's multinomial naive Bayes, fitted with one distributed aggregate.  The next-place
model is a table of transition counts joined to the rows it scores.  Held-out
evaluation uses a fixed hash of the building or the user-day, so the split is the
same on every run and every cluster size.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.tags import has_tags, tag
from footfall.functions.temporal import clock_hour, day_part, day_type, is_clock_time
from footfall.operators.ordered import consecutive_pairs, top_per_group
from footfall.plans.common import DEFAULT_GRID, GridOptions, match_points, tagged_polygons

DAY_TYPES = ("Weekday", "Weekend")
HOURS = range(24)
# one visit-count feature per (day type, hour of day)
PROFILE_FEATURES = [f"{d.lower()}_{h:02d}" for d in DAY_TYPES for h in HOURS]


def _holdout(key: F.Column, folds: int) -> F.Column:
    """True for the fixed 1-in-``folds`` share of keys kept out of training."""
    return F.pmod(F.xxhash64(key), F.lit(folds)) == 0


def clean_label(value: F.Column) -> F.Column:
    """A tag value compared case- and edge-space-insensitively; empty counts as NULL."""
    v = F.lower(F.trim(value))
    return F.when(v != "", v)


# ---- amenity of a building from its visit profile -------------------------------------


def building_visit_profiles(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                            grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """One row per building object (``osm_id`` with a row tagged ``building``): its
    amenity (smallest cleaned value over its rows, NULL when it has none), its number
    of timed visits and one visit count per day type and hour.

    A visit is a distinct (object, event) pair with a valid date and clock time; a
    point inside two pieces of one object is one visit.
    """
    building_ids = polygons.where(has_tags("building")).select("osm_id").distinct()
    rows = polygons.join(building_ids, "osm_id", "left_semi")
    amenity_of = (
        rows.select("osm_id", clean_label(tag("amenity")).alias("amenity"))
        .groupBy("osm_id")
        .agg(F.min("amenity").alias("amenity"))
    )
    timed = events.where(F.col("date").isNotNull() & is_clock_time("time")).select(
        "checkin_id", "geom", day_type("date").alias("_day"), clock_hour("time").alias("_hour")
    )
    visits = (
        match_points(timed, tagged_polygons(rows, grid=grid), raw_checkins, grid)
        .select("osm_id", "checkin_id", "_day", "_hour")
        .distinct()
    )
    counts = [
        F.count(F.when((F.col("_day") == d) & (F.col("_hour") == h), 1)).alias(f"{d.lower()}_{h:02d}")
        for d in DAY_TYPES for h in HOURS
    ]
    profiles = visits.groupBy("osm_id").agg(F.count(F.lit(1)).alias("visits"), *counts)
    return amenity_of.join(profiles, "osm_id")


def _fit_amenity_model(training: DataFrame, smoothing: float):
    indexer = StringIndexer(inputCol="amenity", outputCol="_label").fit(training)
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_features")
    model = NaiveBayes(
        featuresCol="_features", labelCol="_label", smoothing=smoothing, modelType="multinomial",
        predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw",
    ).fit(assembler.transform(indexer.transform(training)))
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted_amenity", labels=indexer.labels)
    return assembler, model, to_label


def _apply_amenity_model(fitted, df: DataFrame) -> DataFrame:
    assembler, model, to_label = fitted
    scored = to_label.transform(model.transform(assembler.transform(df)))
    return scored.withColumn("probability", F.array_max(vector_to_array("_probability")))


def amenity_from_visit_profile(profiles: DataFrame, smoothing: float = 1.0,
                               folds: int = 5) -> DataFrame:
    """Predicted amenity of every untagged building that has a visit.

    Trained on the tagged buildings with visits, except the held-out fifth used
    by ``amenity_model_accuracy``.  Returns ``osm_id, visits, predicted_amenity,
    probability``.
    """
    training = profiles.where(F.col("amenity").isNotNull() & ~_holdout(F.col("osm_id"), folds))
    fitted = _fit_amenity_model(training, smoothing)
    untagged = profiles.where(F.col("amenity").isNull())
    return _apply_amenity_model(fitted, untagged).select(
        "osm_id", "visits", "predicted_amenity", "probability"
    )


def amenity_model_accuracy(profiles: DataFrame, smoothing: float = 1.0,
                           folds: int = 5) -> DataFrame:
    """Accuracy on the held-out tagged buildings, beside the accuracy of always
    guessing the most common training amenity.  One row: ``buildings, accuracy,
    majority_accuracy``."""
    usable = profiles.where(F.col("amenity").isNotNull())
    training = usable.where(~_holdout(F.col("osm_id"), folds))
    held_out = usable.where(_holdout(F.col("osm_id"), folds))
    fitted = _fit_amenity_model(training, smoothing)
    majority = fitted[2].getLabels()[0] if fitted[2].getLabels() else None
    scored = _apply_amenity_model(fitted, held_out)
    return scored.agg(
        F.count(F.lit(1)).alias("buildings"),
        F.avg((F.col("predicted_amenity") == F.col("amenity")).cast("double")).alias("accuracy"),
        F.avg((F.col("amenity") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
    )


# ---- kind of the next place ------------------------------------------------------------


def typed_checkins(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                   grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Check-ins inside a building, with the kind of place: the smallest cleaned
    ``coalesce(amenity, building)`` over the building rows holding the point, and the
    part of day of its clock time.  Check-ins without user, date or kind are skipped."""
    usable = events.where(F.col("uid").isNotNull() & F.col("date").isNotNull()).select(
        "checkin_id", "uid", "date", "time", "geom"
    )
    return (
        match_points(usable, tagged_polygons(polygons, "building", grid=grid), raw_checkins, grid)
        .groupBy("checkin_id", "uid", "date", "time")
        .agg(F.min(clean_label(F.coalesce("amenity", "building"))).alias("place_type"))
        .where(F.col("place_type").isNotNull())
        .withColumn("day_part", day_part(clock_hour("time")))
    )


def place_moves(typed: DataFrame) -> DataFrame:
    """Each typed check-in with the next one of the same user and date."""
    return consecutive_pairs(
        typed,
        ["uid", "date"],
        [F.col("time").asc_nulls_last(), F.col("checkin_id").asc()],
        ["place_type"],
    )


def _transition_counts(moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-user counts of (from, to), and the global share of each ``to`` per
    (from, part of day)."""
    personal = moves.groupBy("uid", "place_type", F.col("next_place_type").alias("candidate")).agg(
        F.count(F.lit(1)).alias("_own")
    )
    context = moves.groupBy("place_type", "day_part", F.col("next_place_type").alias("candidate")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    context_total = context.groupBy("place_type", "day_part").agg(F.sum("_n").alias("_total"))
    shares = context.join(context_total, ["place_type", "day_part"], "left").select(
        "place_type", "day_part", "candidate", (F.col("_n") / F.col("_total")).alias("_share")
    )
    return personal, shares


def _predict_next(queries: DataFrame, personal: DataFrame, shares: DataFrame, fallback: str | None) -> DataFrame:
    """Scores every candidate kind for each query row (``_qid, uid, place_type,
    day_part``): the user's own count of that move plus the kind's share of all moves
    from that place type at that part of day (so a user's history leads and the
    crowd breaks ties or fills in).  The best candidate wins, ties by name; rows with
    no candidate get ``fallback``, the most common kind overall."""
    own = queries.join(personal, ["uid", "place_type"]).select("_qid", "candidate", "_own")
    crowd = queries.join(shares, ["place_type", "day_part"]).select("_qid", "candidate", "_share")
    candidates = own.join(crowd, ["_qid", "candidate"], "full").select(
        "_qid", "candidate", (F.coalesce("_own", F.lit(0)) + F.coalesce("_share", F.lit(0.0))).alias("score")
    )
    # at most one row per known kind and query, so the per-query ranking stays small
    best = top_per_group(candidates, ["_qid"], [F.col("score").desc(), F.col("candidate").asc()], 1)
    return queries.join(best.select("_qid", F.col("candidate").alias("predicted_type"), "score"), "_qid", "left").select(
        *queries.columns,
        F.coalesce("predicted_type", F.lit(fallback)).alias("predicted_type"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _most_common_kind(moves: DataFrame) -> str | None:
    top = (
        moves.groupBy("next_place_type").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("next_place_type").asc())
        .limit(1)
        .collect()
    )
    return top[0][0] if top else None


def next_place_type(typed: DataFrame) -> DataFrame:
    """The predicted kind of each user's next place, from their latest typed check-in.

    The model is trained on every same-day move.  Returns ``user_id, date, time,
    place_type, day_part, predicted_type, score``.
    """
    moves = place_moves(typed)
    personal, shares = _transition_counts(moves)
    latest = typed.groupBy("uid").agg(
        # latest by date, then time with NULL last (as the moves are ordered), then id
        F.max(F.struct("date", F.col("time").isNull().alias("_no_time"), "time", "checkin_id",
                       "place_type", "day_part")).alias("_last")
    ).select("uid", F.col("_last.date").alias("date"), F.col("_last.time").alias("time"),
             F.col("_last.place_type").alias("place_type"), F.col("_last.day_part").alias("day_part"),
             F.col("uid").alias("_qid"))
    predicted = _predict_next(latest, personal, shares, _most_common_kind(moves))
    return predicted.select(
        F.col("uid").alias("user_id"), "date", "time", "place_type", "day_part", "predicted_type", "score"
    )


def next_place_accuracy(typed: DataFrame, folds: int = 5) -> DataFrame:
    """Accuracy on the moves of held-out user-days (a fixed fifth), trained on the
    rest, beside the accuracy of always guessing the most common kind.  One row:
    ``moves, accuracy, majority_accuracy``."""
    moves = place_moves(typed).withColumn("_held", _holdout(F.struct("uid", "date"), folds))
    train = moves.where(~F.col("_held"))
    test = moves.where("_held").select(
        "uid", "place_type", "day_part", "next_place_type", F.col("checkin_id").alias("_qid")
    )
    personal, shares = _transition_counts(train)
    fallback = _most_common_kind(train)
    predicted = _predict_next(test, personal, shares, fallback)
    return predicted.agg(
        F.count(F.lit(1)).alias("moves"),
        F.avg((F.col("predicted_type") == F.col("next_place_type")).cast("double")).alias("accuracy"),
        F.avg((F.col("next_place_type") == F.lit(fallback)).cast("double")).alias("majority_accuracy"),
    )
