"""A toxicity score that sees through gaps and inserted characters.

Words are compared by a string kernel: the share of letter triples they have in common, in
order but not necessarily side by side, where each skipped character makes a triple count
less. So "i.d.i.o.t" and "idiiot" are near "idiot". A text is described by its best match
to each of a few landmark words (Nyström's method): the words that occur most unevenly in
labelled toxic and other texts. A linear support vector machine is trained on that, and its
margin is turned into a probability.

Defined results: null and empty texts match no landmark and get the score of a text without
toxic words; repeated rows get equal scores; unlabelled rows are never trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.llm.storage import stored
from memberflow.llm.words import word_blocks

# Labelled texts, and different lines of them, that a model is trained on at most.
TRAINING_TEXTS, TRAINING_LINES = 10_000, 100_000
LANDMARKS = 32
# Longest step between the letters of a triple, and what each skipped character costs.
STEP, DECAY = 3, 0.7
# Weaker matches than this count as none, so that long texts don't gather them.
FLOOR = 0.5
# Letters that a word is cut into pieces of; pieces overlap by half.
PIECE = 24
# Letters of the pieces of spelled-out words. One piece starts at each letter for each size,
# so a word of any length nearly fills a piece, whatever letters stand around it.
SPELLED = (5, 7, 10, 14, 20)
# Pieces that are compared at a time.
MATCHED = 200_000
_LETTER = np.zeros(256, dtype=np.int32)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_LETTER[0xC3], _LETTER[0xC4:0xC6] = 27, 28  # lead bytes of accented Latin letters


def _triples(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(position, code, weight) of the letter triples with each pair of steps."""
    n = len(letters) - 2 * STEP
    first = letters[:n]
    for one in range(1, STEP + 1):
        for two in range(1, STEP + 1):
            second, third = letters[one:one + n], letters[one + two:one + two + n]
            at = np.flatnonzero((first > 0) & (second > 0) & (third > 0))
            yield at, (first[at] << 10) + (second[at] << 5) + third[at], DECAY ** (one + two - 2)


@dataclass(frozen=True)
class Landmarks:
    """Landmark words and, for each letter triple in one of them, its normalised weights."""

    words: tuple[str, ...]
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        full = np.zeros((1 << 15, len(words)), dtype=np.float32)
        for k, word in enumerate(words):
            letters = np.concatenate([_LETTER[np.frombuffer(word.encode(), np.uint8)], np.zeros(2 * STEP, np.int32)])
            for _, codes, weight in _triples(letters):
                np.add.at(full[:, k], codes, weight)
        norms = np.sqrt((full ** 2).sum(axis=0))
        full /= np.where(norms > 0, norms, 1)
        used = np.flatnonzero(full.any(axis=1))
        columns = np.full(1 << 15, -1, dtype=np.int32)
        columns[used] = np.arange(len(used))
        return cls(tuple(words), columns, full[used])

    def match(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of text with a match, and their kernel values to each landmark."""
        sizes = np.minimum(ends - starts, 2 * PIECE)
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        codes = _LETTER[raw[np.repeat(starts, sizes) + inner]]
        kept = codes > 0  # inserted signs and blanks are left out, other letters are gaps
        lengths = np.bincount(np.repeat(np.arange(len(starts)), sizes)[kept], minlength=len(starts))
        begins = np.concatenate([[0], np.cumsum(lengths + 2 * STEP)])
        letters = np.zeros(begins[-1] + 2 * STEP, dtype=np.int32)
        inner = np.arange(len(codes[kept])) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        letters[np.repeat(begins[:-1], lengths) + inner] = codes[kept]
        piece = np.repeat(np.arange(len(starts)), np.diff(begins))
        norms = np.zeros(len(starts))
        found = []
        for at, codes, weight in _triples(letters):
            owner = piece[at]
            norms += np.bincount(owner, minlength=len(starts)) * weight ** 2
            column = self.columns[codes]
            hit = column >= 0
            found.append((owner[hit], column[hit], np.full(int(hit.sum()), weight, np.float32)))
        owner, column, weight = (np.concatenate(x) for x in zip(*found, strict=True))
        # A piece that is near a landmark shares at least two triples with it.
        hit = np.bincount(owner, minlength=len(starts))[owner] >= 2
        owner, column, weight = owner[hit], column[hit], weight[hit]
        order = np.argsort(owner, kind="stable")
        owner = owner[order]
        if len(owner) == 0:
            return np.zeros(0, np.int64), np.zeros((0, len(self.words)), np.float32)
        heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        values = np.add.reduceat(self.weights[column[order]] * weight[order, None], heads, axis=0)
        return owner[heads], values / np.sqrt(norms[owner[heads]])[:, None]


def _pieces(block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, and (text, start, end) in them of the words of a block, long ones cut, and of spelled-out words.

    Spelled-out words are runs of at least three single characters between blanks. Their
    letters are put together behind the block's bytes and cut into short overlapping pieces.
    """
    starts, ends = block.starts, block.ends
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    extra = np.maximum(0, -(-(ends - starts - PIECE) // (PIECE // 2)))
    step = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    long_starts = np.repeat(starts, extra) + step * (PIECE // 2)
    single = ends - starts == 1
    heads = single.copy()
    heads[1:] &= ~single[:-1] | (text[1:] != text[:-1])
    run = np.cumsum(heads) - 1
    sizes = np.bincount(run[single], minlength=1)
    letters = np.flatnonzero(single & (_LETTER[block.raw[starts]] > 0))
    letters = letters[sizes[run[letters]] >= 3]
    run, at = run[letters], np.arange(len(letters))
    first, last = np.searchsorted(run, run), np.searchsorted(run, run, side="right")
    spelled = [(at[kept], np.minimum(at + size, last)[kept])
               for size in SPELLED for kept in [(at + size <= last) | (at == first)]]
    a, b = (np.concatenate(x) for x in zip(*spelled, strict=True))
    n = len(block.raw)
    return (np.concatenate([block.raw, block.raw[starts[letters]]]),
            np.concatenate([text, np.repeat(text, extra), text[letters[a]]]), np.concatenate([starts, long_starts, n + a]),
            np.concatenate([ends, np.minimum(np.repeat(ends, extra), long_starts + PIECE), n + b]))


def text_features(texts, landmarks: Landmarks) -> np.ndarray:
    """The best match of each text to each landmark, a row per text."""
    out = np.zeros((len(texts), len(landmarks.words)), dtype=np.float32)
    for block in word_blocks(texts):
        if len(block.starts) == 0:
            continue
        raw, text, starts, ends = _pieces(block)
        _, first, of = np.unique(block.hashes, return_index=True, return_inverse=True)
        n = len(block.hashes)
        once = np.concatenate([first, np.arange(n, len(starts))])
        row, values, filled = np.full(len(once), -1), [], 0
        for a in range(0, len(once), MATCHED):
            some = once[a:a + MATCHED]
            piece, found = landmarks.match(raw, starts[some], ends[some])
            near = found.max(axis=1, initial=0) >= FLOOR
            row[a + piece[near]] = filled + np.arange(near.sum())
            values.append(found[near])
            filled += len(values[-1])
        values = np.concatenate(values)
        row = np.concatenate([row[:len(first)][of], row[len(first):]])
        hit = row >= 0
        np.maximum.at(out, block.first + text[hit], np.where(values[row[hit]] >= FLOOR, values[row[hit]], 0))
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the landmarks, and the scale from margin to log-odds.

    A text's margin is that of its worst landmark, so one toxic word in a long text counts
    as much as many.
    """

    landmarks: Landmarks
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts) -> np.ndarray:
        margins = worst(text_features(texts, self.landmarks), self.weights)
        return 1 / (1 + np.exp(-(margins * self.slope + self.offset)))


def worst(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The largest share that one landmark has in the margin of each text."""
    return (features * weights).max(axis=1, initial=0)


def uneven_words(lines: DataFrame, count: int) -> list[str]:
    """The words whose share of toxic lines most exceeds that of other lines."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z\x{df}-\x{24f}]{4,}"), F.lit(0)))
    sizes = {r.toxic: r["count"] for r in lines.groupBy("toxic").count().collect()}
    toxic, other = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    in_toxic, in_other = F.sum("toxic") / toxic, F.sum(1 - F.col("toxic")) / other
    spread = F.sqrt((in_toxic + in_other + 1 / toxic) / toxic)
    return [r.word for r in lines.select("toxic", F.explode(words).alias("word")).groupBy("word")
            .agg(((in_toxic - in_other) / spread).alias("excess")).orderBy(F.desc("excess"), "word").limit(count).collect()]


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS, lines: int = TRAINING_LINES,
          landmarks: int = LANDMARKS) -> ToxicityModel:
    """Train on rows (doc_id, text, toxic), at most ``texts`` of them and ``lines`` of their lines.

    The machine learns from lines with the label of their text. Each different line counts
    once, so copies of a text don't weigh more, and mostly holds a single toxic word, so
    each word gets its own weight. Whole texts then give the scale from margin to
    probability. Larger tables are sampled by hash. Raises if only one label occurs.
    """
    sample = stored(labelled.filter("toxic in (0, 1) and text is not null").select("doc_id", "text", "toxic")
                    .orderBy(F.xxhash64("doc_id"), "text").limit(texts), "labelled-texts")
    each = (sample.select(F.explode(F.split("text", "\n")).alias("text"), "toxic").filter("text <> ''")
            .groupBy("text").agg(F.max("toxic").cast("int").alias("toxic")))
    each = stored(each.orderBy(F.xxhash64("text")).limit(lines), "labelled-lines")
    marks = Landmarks.of(uneven_words(each, landmarks))
    kernel = marks.match(*_joined(marks.words))
    gram = np.eye(len(marks.words), dtype=np.float64) * 1e-3
    gram[kernel[0]] += kernel[1]
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    nystrom = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T

    line_features, line_labels = _features(each, marks)
    if len(np.unique(line_labels)) < 2:
        raise ValueError("training needs toxic and other texts")
    weights = nystrom @ support_vector_machine(line_features @ nystrom, line_labels)[0]
    features, labels = _features(sample, marks)
    return ToxicityModel(marks, weights, *margin_scale(worst(features, weights), labels))


def _features(texts: DataFrame, marks: Landmarks) -> tuple[np.ndarray, np.ndarray]:
    """Landmark matches and labels of a bounded sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column("text"), marks).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.float64()),
                                              pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "f"])

    rows = texts.repartition(12).mapInArrow(run, "label double, f array<double>").toArrow().combine_chunks()
    return (np.array(rows["f"].combine_chunks().flatten()).reshape(rows.num_rows, len(marks.words)),
            np.array(rows["label"]))


def support_vector_machine(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear machine with squared hinge loss; both classes weigh alike."""
    x = np.column_stack([features, np.ones(len(features))])
    sign, share = 2 * labels - 1, np.where(labels == 1, labels.mean(), 1 - labels.mean())
    ridge = np.diag([*np.full(features.shape[1], penalty), 1e-12])
    w, active, seen = np.zeros(x.shape[1]), np.ones(len(x), dtype=bool), set()
    while active.tobytes() not in seen:  # Newton's method ends when no text changes sides
        seen.add(active.tobytes())
        inside, weight = x[active], 1 / (len(x) * share[active])
        w = np.linalg.solve(inside.T @ (inside * weight[:, None]) + ridge, inside.T @ (weight * sign[active]))
        active = sign * (x @ w) < 1
    return w[:-1], w[-1]


def margin_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into log-odds (logistic regression by Newton's method)."""
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2) * 1e-3, x.T @ (p - labels) + 1e-3 * w)
    return float(w[0]), float(w[1])


def _joined(words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    return np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends


def score(docs: DataFrame, model: ToxicityModel, output: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(output)
    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column("text")).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(run, schema)


# A text with at least this score counts as toxic.
THRESHOLD = 0.7


def held_out(doc_id: str) -> Column:
    """Whether the labels of a document are kept for evaluation: a third, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (0 or 1); trained without the held-out labels."""
    training = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id").filter(~held_out("doc_id"))
    scored = score(docs.select("doc_id", "text"), train(training), "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
