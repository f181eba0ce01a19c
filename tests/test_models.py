"""Model jobs: held-out quality on data with a planted signal, and output shape on stored tables."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from skein.plans import models
from tables import comment_rows, write_tables


def test_gilded_model_finds_a_planted_signal(spark):
    # Made-up comments: bodies that praise get gilded, others do not.
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        praised = rng.random() < 0.2
        words = rng.sample(["river", "stone", "cloud", "field", "lantern", "harbor", "meadow"], 3)
        if praised:
            words.append("marvellous")
        rows.append(
            {
                "subreddit": rng.choice(["alpha", "beta", "gamma"]),
                "created_utc": str(1420070400 + rng.randrange(0, 86400 * 28)),
                "body": " ".join(words),
                "gilded": 1 if praised else 0,
            }
        )
    rows += [{"created_utc": "n/a", "body": "river"}, {"created_utc": None, "body": None}]
    data = write_tables(spark, {"comments": comment_rows(rows)})
    scored = models.gilded_comment_model(spark, data)
    assert scored.count() == 1502
    held = scored.where("held_out").select(
        F.col("gilded").cast("double").alias("label"), F.col("score").alias("rawPrediction")
    )
    assert held.count() > 100
    assert BinaryClassificationEvaluator().evaluate(held) > 0.95


def test_clusters_and_fit_on_stored_tables(spark, sf_small):
    clusters = models.community_topic_clusters(spark, sf_small, k=4)
    rows = clusters.collect()
    assert rows and len({r["subreddit"] for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} <= set(range(4))
    fit = models.apparent_temperature_model(spark, sf_small).collect()
    assert fit and all(r["rmse"] >= 0 and r["records"] > 0 for r in fit)
    assert sum(r["r2"] > 0.5 for r in fit if r["r2"] is not None) > len(fit) / 2
