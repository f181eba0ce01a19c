"""Two-word phrases: words that follow each other far more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import clean_words
from skein.operators.versions import latest_comments
from skein.plans.common_sql import STOP_WORDS_CTE
from skein.plans.vocabulary import remove_stop_words, stop_words
from skein.session import checkpoint_dir
from skein.sources.tables import read_comments, read_table


def log_likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How little chance explains ``both`` (Dunning's test): twice the sum of O x ln(O / E) over the four cells."""
    rows, columns = (first, total - first), (second, total - second)
    seen = ((both, first - both), (second - both, total - first - second + both))
    cell = lambda o, r, c: F.when(o > 0, o * F.ln(o * total / (r * c))).otherwise(0.0)
    return 2 * sum((cell(seen[i][j], rows[i], columns[j]) for i in range(2) for j in range(2)), F.lit(0.0))


def typical_phrases(spark: SparkSession, data_dir: str, least: int = 5, least_score: float = 10.83) -> DataFrame:
    """Phrases of two words longer than three letters and not stop words, from all different comment bodies."""
    checkpoint_dir(spark)
    bodies = latest_comments(read_comments(spark, data_dir), ["body"]).where(F.col("body").isNotNull()).select("body").distinct()
    words = bodies.select(clean_words("body", 1).alias("w")).where(F.size("w") > 1)
    neighbours = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first_word"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second_word"))
    pairs = words.select(F.inline(neighbours).alias("first_word", "second_word")).groupBy("first_word", "second_word").agg(F.count("*").alias("freq")).checkpoint()
    total = F.lit(float(pairs.agg(F.coalesce(F.sum("freq"), F.lit(0))).first()[0]))
    firsts = pairs.groupBy("first_word").agg(F.sum("freq").cast("double").alias("_first"))
    seconds = pairs.groupBy("second_word").agg(F.sum("freq").cast("double").alias("_second"))
    stops = stop_words(read_table(spark, data_dir, "stop_terms"))
    frequent = pairs.where((F.col("freq") >= least) & (F.length("first_word") > 3) & (F.length("second_word") > 3))
    kept = remove_stop_words(remove_stop_words(frequent, stops, "first_word"), stops, "second_word")
    scored = kept.join(firsts, "first_word").join(seconds, "second_word").withColumn("expected", F.col("_first") * F.col("_second") / total)
    score = log_likelihood_ratio(F.col("freq").cast("double"), F.col("_first"), F.col("_second"), total)
    return scored.where(F.col("freq") > F.col("expected")).select("first_word", "second_word", "freq", "expected", score.alias("score")).where(F.col("score") >= least_score)


TYPICAL_PHRASES_SQL = (
    r"""
WITH latest AS (
    SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
bodies AS (SELECT DISTINCT body FROM latest WHERE body IS NOT NULL),
words AS (
    SELECT list_filter(string_split(regexp_replace(lower(regexp_replace(regexp_replace(body, '[\p{Z}\p{Cc}]', ' ', 'g'), '[0-9]', '', 'g')), '\p{P}', '', 'g'), ' '), lambda t: t <> '') AS w
    FROM bodies
),
places AS (SELECT w, unnest(range(1, len(w))) AS i FROM words),
pairs AS (SELECT w[i] AS u, w[i + 1] AS v, count(*)::DOUBLE AS o FROM places GROUP BY ALL),
sums AS (
    SELECT *, sum(o) OVER (PARTITION BY u) AS r, sum(o) OVER (PARTITION BY v) AS c, sum(o) OVER () AS n FROM pairs
),
cells AS (
    SELECT u, v, o, r * c / n AS expected, unnest([
        {'o': o, 'e': r * c / n}, {'o': r - o, 'e': r * (n - c) / n},
        {'o': c - o, 'e': (n - r) * c / n}, {'o': n - r - c + o, 'e': (n - r) * (n - c) / n}]) AS cell
    FROM sums WHERE o >= 5 AND o > r * c / n AND length(u) > 3 AND length(v) > 3
),
scored AS (SELECT u, v, o, expected, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score FROM cells GROUP BY ALL),
"""
    + STOP_WORDS_CTE
    + """
SELECT u AS first_word, v AS second_word, CAST(o AS BIGINT) AS freq, expected, score FROM scored
WHERE score >= 10.83 AND u NOT IN (SELECT word FROM stop) AND v NOT IN (SELECT word FROM stop)
"""
)
