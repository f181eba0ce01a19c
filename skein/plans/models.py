"""Model jobs: a gilding classifier, community topic clusters and an apparent-temperature fit.

All three train with Spark ML on features built by DataFrame operations.
Held-out rows are chosen by a hash of the key, so the split is deterministic
and needs no sampling pass.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import clean_words
from skein.functions.time import iso_weekday, utc_date, utc_hour
from skein.operators.versions import latest_comments, timed_comments
from skein.operators.forecast import current_hourly_records
from skein.plans.vocabulary import remove_stop_words, stopword_set
from skein.session import checkpoint_dir
from skein.sources.tables import read_comments, read_table


def held_out(*keys: str, folds: int = 5) -> Column:
    """True for about one row in ``folds``, chosen by a hash of the key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(folds)) == 0


def comment_features(dated: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Hashed bag of body words, community and UTC hour/weekday tokens as one sparse vector."""
    tokens = F.concat(
        F.coalesce(clean_words("body"), F.array().cast("array<string>")),
        F.array(
            F.concat(F.lit("community="), F.lower(F.coalesce("subreddit", F.lit("")))),
            F.concat(F.lit("hour="), F.coalesce(utc_hour("epoch").cast("string"), F.lit("none"))),
            F.concat(F.lit("weekday="), F.coalesce(iso_weekday(utc_date("epoch")).cast("string"), F.lit("none"))),
        ),
    )
    with_tokens = dated.withColumn("_tokens", tokens)
    return HashingTF(inputCol="_tokens", outputCol="features", numFeatures=num_features).transform(with_tokens)


def gilded_comment_model(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """Score every comment with the probability of being gilded, learnt from body, community and time.

    Logistic regression on hashed features, with positives up-weighted to
    balance the rare class. One row per current comment: id,
    subreddit, gilded (the label: gilded at least once), score, held_out.
    """
    checkpoint_dir(spark)
    comments = timed_comments(read_comments(spark, data_dir), ["subreddit", "gilded", "body"])
    # The optimiser passes over the training rows many times; a checkpoint
    # cuts the dedupe shuffle out of every pass.
    data = comment_features(comments).select(
        "id",
        "subreddit",
        (F.coalesce(F.col("gilded"), F.lit(0)) >= 1).alias("gilded"),
        held_out("id").alias("held_out"),
        "features",
    ).checkpoint(eager=True)
    stats = data.where(~F.col("held_out")).agg(
        F.count_if("gilded").alias("pos"), F.count(F.lit(1)).alias("n")
    ).first()
    pos, n = int(stats["pos"] or 0), int(stats["n"] or 0)
    weight = float(n - pos) / pos if pos else 1.0
    train = data.where(~F.col("held_out")).select(
        "features",
        F.col("gilded").cast("double").alias("label"),
        F.when(F.col("gilded"), F.lit(weight)).otherwise(F.lit(1.0)).alias("w"),
    )
    model = LogisticRegression(maxIter=30, regParam=reg, weightCol="w").fit(train)
    scored = model.transform(data)
    return scored.select(
        "id", "subreddit", "gilded", vector_to_array("probability")[1].alias("score"), "held_out"
    )


def community_topic_clusters(
    spark: SparkSession, data_dir: str, k: int = 8, dims: int = 1024, seed: int = 7
) -> DataFrame:
    """Cluster communities by the words their comments use (TF-IDF over hashed words, k-means).

    Word counts are aggregated per (community, word) first, so a community
    with a third of all comments costs one row per distinct word, and each
    community's vector has at most ``dims`` buckets. Output: subreddit,
    cluster, comments, and the cluster's five most used words.
    """
    latest = latest_comments(read_comments(spark, data_dir), ["subreddit", "body"]).where(
        F.col("subreddit").isNotNull() & F.col("body").isNotNull()
    )
    comments = latest.groupBy("subreddit").agg(F.count(F.lit(1)).alias("comments"))
    words = latest.select("subreddit", F.explode(clean_words("body")).alias("word"))
    checkpoint_dir(spark)
    counts = remove_stop_words(
        words.groupBy("subreddit", "word").agg(F.count(F.lit(1)).alias("n")), stopword_set(spark, data_dir)
    ).checkpoint(eager=True)
    buckets = counts.groupBy("subreddit", F.pmod(F.xxhash64("word"), F.lit(dims)).alias("b")).agg(
        F.sum("n").alias("tf")
    )
    communities_n = buckets.select("subreddit").distinct().count()
    idf = buckets.groupBy("b").agg(
        F.log((F.lit(communities_n + 1.0)) / (F.count(F.lit(1)) + 1.0)).alias("idf")
    )
    # ``idf`` has at most ``dims`` rows.
    weighted = buckets.join(F.broadcast(idf), "b").select(
        "subreddit", "b", (F.log1p("tf") * (F.col("idf") + 1.0)).alias("x")
    )
    vectors = weighted.groupBy("subreddit").agg(
        F.map_from_entries(F.collect_list(F.struct("b", "x"))).alias("_m")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(dims - 1)),
        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i.cast("long")), F.lit(0.0)),
    )
    features = Normalizer(inputCol="raw", outputCol="features").transform(
        vectors.select("subreddit", array_to_vector(dense).alias("raw"))
    ).checkpoint(eager=True)
    n_clusters = max(1, min(k, communities_n))
    model = KMeans(k=n_clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features).select("subreddit", F.col("cluster").cast("int"))
    top = (
        counts.join(assigned, "subreddit")
        .groupBy("cluster", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("_r", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("n"), "word")))
        .where(F.col("_r") <= 5)
        .groupBy("cluster")
        .agg(F.sort_array(F.collect_list(F.struct("_r", "word"))).alias("_terms"))
        .select("cluster", F.array_join(F.transform("_terms", lambda t: t["word"]), " ").alias("cluster_terms"))
    )
    return assigned.join(comments, "subreddit").join(top, "cluster", "left").select(
        "subreddit", "cluster", "comments", "cluster_terms"
    )


def apparent_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit apparent temperature from temperature, humidity and wind; report the fit per city.

    Linear regression with temperature-humidity and temperature-wind
    interactions on the current hourly records (Fahrenheit). One row per
    city: records, rmse, mae and r2 over all its records, and the rmse over
    its held-out records.
    """
    current = current_hourly_records(read_table(spark, data_dir, "forecasts"))
    cols = ["temperature", "humidity", "windSpeed", "apparentTemperature"]
    data = current.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)).select(
        "city",
        "time",
        "temperature",
        "humidity",
        "windSpeed",
        (F.col("temperature") * F.col("humidity")).alias("t_h"),
        (F.col("temperature") * F.col("windSpeed")).alias("t_w"),
        F.col("apparentTemperature").alias("label"),
        held_out("city", "time").alias("held_out"),
    )
    assembled = VectorAssembler(
        inputCols=["temperature", "humidity", "windSpeed", "t_h", "t_w"], outputCol="features"
    ).transform(data)
    model = LinearRegression(maxIter=50, regParam=0.0).fit(assembled.where(~F.col("held_out")))
    pred = model.transform(assembled).withColumn("_e", F.col("prediction") - F.col("label"))
    per_city = pred.groupBy("city").agg(
        F.count(F.lit(1)).alias("records"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.avg(F.abs("_e")).alias("mae"),
        (F.lit(1.0) - F.sum(F.col("_e") * F.col("_e")) / F.nullif(
            F.sum(F.col("label") * F.col("label")) - F.sum("label") * F.sum("label") / F.count(F.lit(1)),
            F.lit(0.0),
        )).alias("r2"),
        F.sqrt(F.avg(F.when(F.col("held_out"), F.col("_e") * F.col("_e")))).alias("heldout_rmse"),
    )
    return per_city
