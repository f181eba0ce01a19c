"""A hidden Markov language model, trained on a whole corpus, that scores texts.

Latent states follow each other with learned chances and emit symbols. The
commonest words are symbols of their own; all others belong to classes by
their ending, and within a class a word has a share by its count. So the model
is of fixed size although the vocabulary grows with the corpus, and the chance
of a text is exact.

Training runs Baum-Welch: every task sums expected counts over its texts, Spark
adds them up, and the sums give the next model. The first states come from the
whole corpus, too: symbols with like neighbours start in the same one. Only sums of
fixed size reach the driver, never texts. Scoring runs the scaled forward recursion
over each whole text.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.tables import fold_of, read_table, stored
from skein.llm.words import HashIndex, WordReader, by_level, mixed, row_sums, stretch, text_slices

OWN = 1 << 15  # words with a symbol of their own
CLASSES = 1024
END = 0x5851F42D4C957F2D  # stands for the end of a text among word hashes
SEGMENT = 64  # words trained on as one sequence; one within a text starts in any state, as often as the text is in it
TRAITS = 8  # numbers that describe the neighbours of a symbol
REACH = 20  # how far off neighbours are


class Model(NamedTuple):
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # symbols x states


class Vocabulary(NamedTuple):
    words: np.ndarray  # hashes of the commonest words, sorted
    counts: np.ndarray  # in the training texts
    symbols: np.ndarray
    class_words: np.ndarray  # sum over a class's words of their count + 1, and 1 for unseen words
    tokens: int  # in the training texts
    distinct: int

    def prior(self) -> np.ndarray:
        """The chance of each symbol, whatever the state."""
        own = np.zeros(OWN)
        mine = self.symbols < OWN
        own[self.symbols[mine]] = self.counts[mine] + 1
        weights = np.r_[own, self.class_words]
        return weights / weights.sum()


def read_tokens(reader: WordReader, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of the words of each text, with an end after each, and their bounds."""
    words = reader.read(data, offsets)
    last = data[words.ends - 1].astype(np.uint64) if len(words.ends) else np.empty(0, np.uint64)
    before = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0).astype(np.uint64) if len(words.ends) else last
    ending = mixed(last * np.uint64(512) + before * np.uint64(2) + (words.ends - words.starts > 6).astype(np.uint64)) % np.uint64(CLASSES)
    return np.insert(words.hashes, words.bounds[1:], np.uint64(END)), np.insert(ending.astype(np.int32), words.bounds[1:], 0), words.bounds + np.arange(len(words.bounds))


def count_words(training: DataFrame) -> DataFrame:
    """How often each word (a hash) occurs, with its class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held, size = WordReader(fold_case=True), [], 0

        def merged() -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            words, classes, counts = map(np.concatenate, zip(*held, strict=True))
            words, first, at = np.unique(words, return_index=True, return_inverse=True)
            return [(words, classes[first], np.bincount(at, counts).astype(np.int64))]

        flush = lambda part: pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1]), pa.array(part[2])], ["word", "class", "n"])
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words, classes, _ = read_tokens(reader, data, offsets)
                words, first, counts = np.unique(words, return_index=True, return_counts=True)
                held.append((words, classes[first], counts))
                size += len(words)
                if size > 600_000:
                    held = merged()
                    size = len(held[0][0])
                    if size > 300_000:
                        yield flush(held.pop())
                        size = 0
        if held:
            yield flush(merged()[0])

    return training.select(F.col("text").cast("binary")).mapInArrow(count, "word long, class int, n long").groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, known: int = 1 << 17) -> Vocabulary:
    """The commonest words, ``known`` at most and none without its equals, and sums over all words."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("up_to", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = sizes.where(F.col("up_to") <= known).agg(F.min("n")).first()[0]
    top = counts.where(F.col("n") >= F.lit(least)).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, ends = top["word"].to_numpy(np.int64).view(np.uint64), np.int64(END)
    own = top["word"].to_numpy()[top["word"].to_numpy() != ends][: OWN - 1]
    symbols = OWN + top["class"].to_numpy(np.int64)
    symbols[np.isin(top["word"], own)] = np.arange(1, len(own) + 1)
    symbols[top["word"] == ends] = 0
    sums = counts.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).toArrow().to_pandas()
    class_words = np.ones(CLASSES)
    class_words[sums["class"]] += sums["n"]
    mine = symbols < OWN
    class_words -= np.bincount(top["class"].to_numpy()[mine], top["n"].to_numpy()[mine] + 1, minlength=CLASSES)
    order = np.argsort(words)
    return Vocabulary(words[order], top["n"].to_numpy()[order], symbols[order], class_words, int(total[0]), int(total[1]))


def settled(move: np.ndarray) -> np.ndarray:
    """How often a long text is in each state."""
    return np.linalg.matrix_power(move, 256).mean(0)


def expected_counts(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Expected starts, moves and emissions over all texts, as one vector; long texts count in segments."""
    pieces = -(-np.diff(bounds) // SEGMENT)
    part = stretch(np.zeros(len(pieces), np.int64), pieces)
    starts = np.repeat(bounds[:-1], pieces) + part * SEGMENT
    lengths = np.minimum(np.repeat(bounds[1:], pieces) - starts, SEGMENT)
    rank, levels, active = by_level(lengths)
    slot = levels[stretch(np.zeros(len(lengths), np.int64), lengths)] + np.repeat(rank, lengths)
    placed = np.empty(len(symbols), np.int64)
    placed[slot] = symbols
    opens = np.empty(len(part), bool)
    opens[rank] = part == 0
    chance, ahead, scale = model.emit[placed], np.empty((len(symbols), len(model.start))), np.empty(len(symbols))
    for t, (a, n) in enumerate(zip(levels, active, strict=False)):
        now = (np.where(opens[:, None], model.start, settled(model.move)) if t == 0 else ahead[levels[t - 1] : levels[t - 1] + n] @ model.move) * chance[a : a + n]
        scale[a : a + n] = now.sum(1)
        ahead[a : a + n] = now / scale[a : a + n, None]
    moves, behind = np.zeros_like(model.move), np.ones((0, len(model.start)))
    for t in range(len(active) - 1, -1, -1):
        a, n = levels[t], active[t]
        back = np.ones((n, len(model.start)))
        if len(behind):
            moves += ahead[a : a + len(behind)].T @ behind
            back[: len(behind)] = behind @ model.move.T
        behind = back * chance[a : a + n] / scale[a : a + n, None]
        ahead[a : a + n] *= back
    first = ahead[: len(opens)][opens].sum(0)
    emitted = np.stack([np.bincount(placed, weights, minlength=len(model.emit)) for weights in ahead.T], 1)
    return np.concatenate([first, (moves * model.move).ravel(), emitted.ravel()])


def neighbour_sums(symbols: np.ndarray, bounds: np.ndarray, traits: np.ndarray) -> np.ndarray:
    """For each symbol the sum of the traits of its neighbours, and how often it occurs."""
    own = traits[symbols]
    before = np.concatenate([np.zeros((1, traits.shape[1])), np.cumsum(own, 0)])
    at, size = np.arange(len(symbols)), np.diff(bounds)
    near = before[np.minimum(at + REACH + 1, np.repeat(bounds[1:], size))] - before[np.maximum(at - REACH, np.repeat(bounds[:-1], size))] - own
    return np.stack([np.bincount(symbols, x, minlength=len(traits)) for x in (*near.T, np.ones(len(symbols)))], 1).ravel()


def first_states(sums: np.ndarray, states: int) -> np.ndarray:
    """Groups symbols by the direction in which their neighbours differ from the average; returns each one's group.

    The groups are those of the commonest symbols (k-means on the sphere, the best
    of some starts); all others join the nearest.
    """
    times, rng = sums[:, -1], np.random.default_rng(0)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1), 1e-12)[:, None]
    mean = sums[:, :-1] / np.maximum(times, 1)[:, None]
    points = unit(mean - np.average(mean, axis=0, weights=times + 1e-9))
    common = np.argsort(-times, kind="stable")[:2000]
    some, weight, tries = points[common], np.sqrt(times[common]), []
    for _ in range(8):
        centres = some[rng.choice(len(some), states, replace=False)]
        for _ in range(25):
            near = (some @ centres.T).argmax(1)
            centres = unit(np.stack([np.bincount(near, weight * x, minlength=states) for x in some.T], 1))
        tries.append((float(((some @ centres.T).max(1) * weight).sum()), centres))
    return (points @ max(tries, key=lambda t: t[0])[1].T).argmax(1)


def updated(sums: np.ndarray, prior: np.ndarray, states: int) -> Model:
    """The next model from expected counts; each state emits one symbol in 20 by its prior chance, so all stay possible."""
    start, move, emit = np.split(sums, [states, states + states**2])
    move, emit = move.reshape(states, states) + 1, emit.reshape(-1, states) + prior[:, None]
    return Model((start + 1) / (start + 1).sum(), move / move.sum(1, keepdims=True), 0.95 * emit / emit.sum(0) + 0.05 * prior[:, None])


def to_symbols(known: HashIndex, of_known: np.ndarray, words: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's symbol, and which words are known at which place of the vocabulary."""
    at, place = known.find(words)
    symbols = OWN + classes.astype(np.int64)
    symbols[at] = of_known[place]
    return symbols, at, place


def train(training: DataFrame, vocabulary: Vocabulary, states: int = 8, passes: int = 2) -> Model:
    """Baum-Welch over all training texts, ``passes`` times, from states that group symbols by their neighbours."""
    prior, mine = vocabulary.prior(), vocabulary.symbols < OWN
    words, symbols = vocabulary.words[mine], vocabulary.symbols[mine]

    def summed(sums_of: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader, index, sums = WordReader(fold_case=True), HashIndex(words), np.zeros(size)
            for batch in batches:
                for _, data, offsets in text_slices(batch.column(0)):
                    tokens, classes, bounds = read_tokens(reader, data, offsets)
                    sums += sums_of(to_symbols(index, symbols, tokens, classes)[0], bounds)
            some = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(sums[some])], ["at", "n"])

        found = training.select(F.col("text").cast("binary")).mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(size)
        total[found.column("at").to_numpy()] = found.column("n").to_numpy()
        return total

    traits = np.random.default_rng(0).choice([-1.0, 1.0], (len(prior), TRAITS))
    traits -= prior @ traits
    near = summed(lambda found, bounds: neighbour_sums(found, bounds, traits), len(prior) * (TRAITS + 1))
    group = first_states(near.reshape(len(prior), -1), states)
    emit = prior[:, None] * np.where(group[:, None] == np.arange(states), 1.0, 0.1)
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(0))
    for _ in range(passes):
        sums = summed(lambda found, bounds, model=model: expected_counts(found, bounds, model), states + states**2 + len(prior) * states)
        model = updated(sums, prior, states)
    return model


def log_chance(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """The log10 chance of each whole sequence of symbols."""
    lengths = np.diff(bounds)
    rank, levels, active = by_level(lengths)
    slot = levels[stretch(np.zeros(len(lengths), np.int64), lengths)] + np.repeat(rank, lengths)
    placed = np.empty(len(symbols), np.int64)
    placed[slot] = symbols
    chance = model.emit.astype(np.float32)[placed]
    total, now = np.zeros(len(lengths)), np.broadcast_to(model.start, (len(lengths), len(model.start)))
    for t, (a, n) in enumerate(zip(levels, active, strict=False)):
        now = (now[:n] @ model.move if t else now) * chance[a : a + n]
        if t % 8 == 7 or n != (active[t + 1] if t + 1 < len(active) else 0):  # before a text ends, or the product gets too small
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now = now / scale[:, None]
    return total[rank]


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Adds to ``docs`` (which needs text): n_tokens, n_known, base_score and score, in place of text.

    ``base_score`` takes words as independent, ``score`` is the model's; both are
    log10 chances. A null text counts as empty. Each row is scored by itself.
    """
    keys = [c for c in docs.columns if c != "text"]
    per_class = np.log10(vocabulary.class_words)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader, index = WordReader(fold_case=True), HashIndex(vocabulary.words)
        logs = np.log10(vocabulary.counts + 1)
        for texts in batches:
            parts = []
            for _, data, offsets in text_slices(texts):
                words, classes, bounds = read_tokens(reader, data, offsets)
                symbols, at, place = to_symbols(index, vocabulary.symbols, words, classes)
                seen, share = np.zeros(len(words)), np.zeros(len(words))
                seen[at] = logs[place]
                grouped = symbols >= OWN
                share[grouped] = seen[grouped] - per_class[symbols[grouped] - OWN]
                rare = np.ones(len(words), bool)
                rare[at] = False
                parts.append((np.diff(bounds), np.diff(bounds) - row_sums(rare.astype(np.int64), bounds), row_sums(seen, bounds), row_sums(share, bounds) + log_chance(symbols, bounds, model), row_sums(rare.astype(np.int64), bounds), words[rare].view(np.int64)))
            sizes, known, base, chance, rare, words = map(np.concatenate, zip(*parts, strict=True)) if parts else [np.empty(0, np.int64)] * 6
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)], pa.int32()), pa.array(words, pa.int64()))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(chance, pa.float64()), lists], ["n_tokens", "known", "base", "chance", "rare"])

    scored = F.arrow_udf(run, "n_tokens long, known long, base double, chance double, rare array<long>").asNondeterministic()
    first = stored(docs.select(*keys, F.monotonically_increasing_id().alias("__row"), scored(F.col("text").cast("binary")).alias("__found")), "scored-texts")
    # Words beyond the commonest: their counts come by a join. Unseen ones have log10(0 + 1) = 0 and need none.
    rare = (
        first.select("__row", F.explode("__found.rare").alias("word")).groupBy("__row", "word").agg(F.count("*").alias("times")).join(counts.select("word", "n"), "word")
        .groupBy(F.col("__row").alias("__of")).agg(F.sum("times").alias("__known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("__seen"))
    )
    joined, more = first.join(rare, F.col("__row") == F.col("__of"), "left"), F.coalesce("__seen", F.lit(0.0))
    size = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return joined.select(
        *keys, "__found.n_tokens", (F.col("__found.known") + F.coalesce("__known", F.lit(0))).alias("n_known"),
        (F.col("__found.base") + more - F.col("__found.n_tokens") * size).alias("base_score"), (F.col("__found.chance") + more).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a model trained on six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold_of("doc_id", 7) == 2).alias("held_out"))
    training = docs.where("NOT coalesce(held_out, false)")
    counts = stored(count_words(training), "word-counts")
    known = vocabulary(counts)
    scores = score(docs, counts, known, train(training, known))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score")


ship_by_value(sys.modules[__name__])
