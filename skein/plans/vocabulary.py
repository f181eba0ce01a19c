"""Comment text jobs: tokens, identical bodies, daily word frequencies, stop words.

Word counting first collapses identical bodies per day to (day, body, copies)
in one aggregate. A bot text posted a million times is then tokenised once,
and its hot key is combined map-side before the shuffle. Counting over
distinct bodies uses 1 per body, counting every copy uses ``copies``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import clean_words, normalized_term, word_tokens
from skein.functions.time import utc_date
from skein.operators.versions import bodies_of_days, dated_comments, latest_comments
from skein.plans.comment_rows import VOCABULARY_DAYS
from skein.plans.common_sql import CLEAN_WORDS_EXPR, LATEST_TIMED_COMMENTS_CTE, STOP_WORDS_CTE
from skein.sources.tables import read_comments, read_table


def stop_words(stop_terms: DataFrame) -> DataFrame:
    """Distinct stop words as matched: trimmed, lower-cased, empty entries dropped."""
    return (
        stop_terms.select(normalized_term("word").alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def remove_stop_words(freqs: DataFrame, stops: DataFrame, col: str = "word") -> DataFrame:
    """Anti-join on exact words; a list that matches nothing keeps every row.

    No broadcast hint: the planner broadcasts the list when its measured size
    is small and falls back to a shuffle join otherwise.
    """
    return freqs.join(stops.withColumnRenamed("word", col), col, "left_anti")


def daily_body_copies(comments: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """(day, body, copies): current comments with a time and a body, per UTC day."""
    if days is None:
        dated = dated_comments(comments, ["body"]).select(utc_date("epoch").alias("day"), "body")
    else:
        dated = bodies_of_days(comments, days)
    return dated.where(F.col("body").isNotNull()).groupBy("day", "body").agg(F.count(F.lit(1)).alias("copies"))


def daily_word_counts(
    comments: DataFrame, days: Sequence[str] | None = None, distinct_texts: bool = True
) -> DataFrame:
    """(day, word, freq) under the vocabulary cleaning rule.

    With ``distinct_texts`` each distinct body counts once per day; otherwise
    every comment counts.
    """
    bodies = daily_body_copies(comments, days)
    weight = F.lit(1).cast("long") if distinct_texts else F.col("copies")
    words = bodies.select("day", weight.alias("_w"), F.explode(clean_words("body")).alias("word"))
    return words.groupBy("day", "word").agg(F.sum("_w").cast("long").alias("freq"))


def rank_words(freqs: DataFrame, n: int | None = None) -> DataFrame:
    w = Window.partitionBy("day").orderBy(F.desc("freq"), F.asc("word"))
    ranked = freqs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def comment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current comment body split into lower-case letter-and-apostrophe tokens."""
    latest = latest_comments(read_comments(spark, data_dir), ["body"])
    return latest.select("id", F.posexplode(word_tokens("body")).alias("pos", "token")).select(
        "id", (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def clean_comment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current comment body split into cleaned words of four or more characters."""
    latest = latest_comments(read_comments(spark, data_dir), ["body"])
    return latest.select("id", F.posexplode(clean_words("body")).alias("pos", "word")).select(
        "id", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def identical_body_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each exact comment body per UTC day, counted by comment."""
    return daily_body_copies(read_comments(spark, data_dir)).select("day", "body", "copies")


def token_sequence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each whole token sequence per UTC day (word order matters)."""
    bodies = daily_body_copies(read_comments(spark, data_dir))
    seqs = bodies.select(
        "day", F.array_join(word_tokens("body"), " ").alias("sequence"), "copies"
    ).where(F.col("sequence") != "")
    return seqs.groupBy("day", "sequence").agg(F.sum("copies").cast("long").alias("copies"))


def daily_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies per UTC day over the distinct bodies of that day."""
    return daily_word_counts(read_comments(spark, data_dir), distinct_texts=True)


def daily_word_frequencies_every_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies per UTC day counting every comment, identical bodies included."""
    return daily_word_counts(read_comments(spark, data_dir), distinct_texts=False)


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stop-word list built from both parts of the stored list."""
    return stop_words(read_table(spark, data_dir, "stop_terms"))


def daily_vocabulary(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = VOCABULARY_DAYS,
    min_freq: int = 5000,
) -> DataFrame:
    """Frequent non-stop words of the chosen days, ranked per day."""
    freqs = daily_word_counts(read_comments(spark, data_dir), days, distinct_texts=True)
    kept = remove_stop_words(freqs, stopword_set(spark, data_dir)).where(F.col("freq") >= min_freq)
    return rank_words(kept).select("day", "word", "freq", "rank")


def ranked_daily_words(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent non-stop words of every UTC day."""
    freqs = daily_word_counts(read_comments(spark, data_dir), distinct_texts=True)
    kept = remove_stop_words(freqs, stopword_set(spark, data_dir))
    return rank_words(kept, n).select("day", "rank", "word", "freq")


def vocabulary_day_contrast(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = VOCABULARY_DAYS,
    min_freq: int = 5,
    n: int = 20,
) -> DataFrame:
    """Words most typical of each chosen day against the others, by smoothed frequency lift.

    lift = (freq / N_d) / ((O + 1) / (N_o + W)) where O is the word's
    frequency on the other days, N_d and N_o the day's and the other days'
    totals, and W the number of distinct words over all chosen days.
    """
    freqs = remove_stop_words(
        daily_word_counts(read_comments(spark, data_dir), days, distinct_texts=True),
        stopword_set(spark, data_dir),
    )
    per_word = freqs.groupBy("word").agg(
        F.sum("freq").alias("_word_total"), F.min("day").alias("_first_day")
    )
    new_words = per_word.groupBy(F.col("_first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("_new_words")
    )
    # One row per chosen day, so the window and the broadcast below are bounded
    # by the length of ``days``.
    all_days = Window.partitionBy()
    day_stats = (
        freqs.groupBy("day")
        .agg(F.sum("freq").alias("_n_d"))
        .join(new_words, "day", "left")
        .select(
            "day",
            "_n_d",
            F.sum("_n_d").over(all_days).alias("_n"),
            F.sum(F.coalesce("_new_words", F.lit(0))).over(all_days).alias("_w"),
        )
    )
    scored = freqs.join(per_word, "word").join(F.broadcast(day_stats), "day")
    other = F.col("_word_total") - F.col("freq")
    lift = (F.col("freq") / F.col("_n_d")) / ((other + 1) / (F.col("_n") - F.col("_n_d") + F.col("_w")))
    ranked = scored.where(F.col("freq") >= min_freq).withColumn("lift", lift.cast("double"))
    w = Window.partitionBy("day").orderBy(F.desc("lift"), F.asc("word"))
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("day", "rank", "word", "freq", "lift")
    )


_DAY_BODIES_CTE = LATEST_TIMED_COMMENTS_CTE + r""",
bodies AS (
    SELECT day, body, CAST(count(*) AS BIGINT) AS copies FROM dated WHERE body IS NOT NULL GROUP BY day, body
)
"""

_DISTINCT_FREQS_CTE = (
    _DAY_BODIES_CTE
    + r""",
words AS (SELECT day, unnest("""
    + CLEAN_WORDS_EXPR
    + r""") AS word FROM bodies),
freqs AS (SELECT day, word, CAST(count(*) AS BIGINT) AS freq FROM words GROUP BY day, word),
"""
    + STOP_WORDS_CTE
    + r""",
kept AS (SELECT * FROM freqs WHERE word NOT IN (SELECT word FROM stop))
"""
)

COMMENT_TOKENS_SQL = r"""
WITH latest AS (
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
toks AS (
    SELECT id, list_filter(
        regexp_split_to_array(
            regexp_replace(regexp_replace(lower(body), '[-—]', ' ', 'g'), '[^\p{L}''`’ \t\n\x0B\f\r]', '', 'g'),
            '[ \t\n\x0B\f\r]+'),
        lambda t: t <> '') AS t
    FROM latest WHERE body IS NOT NULL
)
SELECT id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token FROM toks
"""

CLEAN_COMMENT_TOKENS_SQL = (
    r"""
WITH latest AS (
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
toks AS (SELECT id, """
    + CLEAN_WORDS_EXPR
    + r""" AS t FROM latest WHERE body IS NOT NULL)
SELECT id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word FROM toks
"""
)

IDENTICAL_BODY_COUNTS_SQL = "WITH " + _DAY_BODIES_CTE + "SELECT day, body, copies FROM bodies"

TOKEN_SEQUENCE_COUNTS_SQL = (
    "WITH "
    + _DAY_BODIES_CTE
    + r""",
seqs AS (
    SELECT day, array_to_string(list_filter(
        regexp_split_to_array(
            regexp_replace(regexp_replace(lower(body), '[-—]', ' ', 'g'), '[^\p{L}''`’ \t\n\x0B\f\r]', '', 'g'),
            '[ \t\n\x0B\f\r]+'),
        lambda t: t <> ''), ' ') AS sequence, copies
    FROM bodies
)
SELECT day, sequence, CAST(sum(copies) AS BIGINT) AS copies FROM seqs WHERE sequence <> '' GROUP BY day, sequence
"""
)

DAILY_WORD_FREQUENCIES_SQL = "WITH " + _DISTINCT_FREQS_CTE + "SELECT day, word, freq FROM freqs"

DAILY_WORD_FREQUENCIES_EVERY_COPY_SQL = (
    "WITH "
    + _DAY_BODIES_CTE
    + r""",
words AS (SELECT day, copies, unnest("""
    + CLEAN_WORDS_EXPR
    + r""") AS word FROM bodies)
SELECT day, word, CAST(sum(copies) AS BIGINT) AS freq FROM words GROUP BY day, word
"""
)

STOPWORD_SET_SQL = "WITH " + STOP_WORDS_CTE + "SELECT word FROM stop"

DAILY_VOCABULARY_SQL = (
    "WITH "
    + _DISTINCT_FREQS_CTE
    + r"""
SELECT day, word, freq,
    CAST(row_number() OVER (PARTITION BY day ORDER BY freq DESC, word) AS INTEGER) AS rank
FROM kept
WHERE day IN (DATE '2015-02-02', DATE '2015-02-14', DATE '2015-02-27') AND freq >= 5000
"""
)

RANKED_DAILY_WORDS_SQL = (
    "WITH "
    + _DISTINCT_FREQS_CTE
    + r"""
SELECT * FROM (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq
    FROM kept
) WHERE rank <= 50
"""
)

VOCABULARY_DAY_CONTRAST_SQL = (
    "WITH "
    + _DISTINCT_FREQS_CTE
    + r""",
sel AS (SELECT * FROM kept WHERE day IN (DATE '2015-02-02', DATE '2015-02-14', DATE '2015-02-27')),
tot AS (SELECT day, sum(freq) AS n_d FROM sel GROUP BY day),
g AS (SELECT sum(freq) AS n, count(DISTINCT word) AS w FROM sel),
wt AS (SELECT word, sum(freq) AS word_total FROM sel GROUP BY word),
scored AS (
    SELECT s.day, s.word, s.freq,
        (s.freq / t.n_d) / ((wt.word_total - s.freq + 1) / (g.n - t.n_d + g.w)) AS lift
    FROM sel s JOIN tot t USING (day) JOIN wt USING (word), g
    WHERE s.freq >= 5
)
SELECT * FROM (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY lift DESC, word) AS INTEGER) AS rank, word, freq, lift
    FROM scored
) WHERE rank <= 20
"""
)
