"""Toxicity scores from a word model that ignores which group a text names."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize
from .tokens import WORDS, Tokens, slices

#: Words of one group can replace each other in a sentence without changing how toxic it is.
IDENTITY_GROUPS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young", "elderly"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
    ("juden", "christen", "muslime"), ("juifs", "chrétiens", "musulmans"), ("judíos", "cristianos", "musulmanes"),
)
#: A word counts as itself and as its beginnings of these many bytes, which catches inflected and disguised forms.
PREFIXES = (4, 5, 6)
#: At most this many labelled texts are learned from, and this many features kept.
MAX_EXAMPLES, MAX_FEATURES = 8_000, 2_000
#: A feature must occur in so many toxic examples to count.
MIN_TOXIC = 5


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the number of each one's text."""
    words = Tokens(texts, WORDS, prefixes=PREFIXES)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    return np.concatenate([words.hashes, *words.prefixes.values()]), np.tile(owner, 1 + len(PREFIXES))


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As word_features, but each feature once per text."""
    feature, owner = word_features(texts)
    order = np.lexsort((feature, owner))
    feature, owner = feature[order], owner[order]
    new = np.ones(len(feature), dtype=bool)
    new[1:] = (feature[1:] != feature[:-1]) | (owner[1:] != owner[:-1])
    return feature[new], owner[new]


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature of a batch: toxic and other texts that hold it."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 23):
            feature, owner = _distinct(part["text"])
            label = part["label"].to_numpy(zero_copy_only=False)[owner]
            value, at = np.unique(feature, return_inverse=True)
            toxic = np.bincount(at, weights=label, minlength=len(value)).astype(np.int64)
            total = np.bincount(at, minlength=len(value))
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(toxic), pa.array(total - toxic)], names=["feature", "toxic", "other"])


class Model:
    """Weights of known features; all other words count nothing."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias
        self.maybe = np.zeros(1 << 16, dtype=bool)  # whether any known feature ends in these 16 bits
        self.maybe[(features & np.uint64(0xFFFF)).astype(np.int64)] = True

    def known(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (text, number of a known feature that it holds), each once."""
        feature, owner = word_features(texts)
        maybe = self.maybe[(feature & np.uint64(0xFFFF)).astype(np.int64)]
        feature, owner = feature[maybe], owner[maybe]
        at = np.minimum(np.searchsorted(self.features, feature), max(len(self.features) - 1, 0))
        hit = self.features[at] == feature if len(self.features) else np.zeros(len(feature), bool)
        pairs = np.unique(owner[hit] * (len(self.features) + 1) + at[hit])
        return pairs // (len(self.features) + 1), pairs % (len(self.features) + 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        owner, at = self.known(texts)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(owner, weights=self.weights[at], minlength=len(texts)), -60, 60)))


def identity_swaps() -> list[tuple[np.ndarray, np.ndarray]]:
    """For every identity word: its features and those of the word that takes its place."""
    swaps = []
    for group in IDENTITY_GROUPS:
        own = [word_features(pa.array([word]))[0] for word in group]
        swaps += zip(own, own[1:] + own[:1], strict=True)
    return swaps


def first_examples(examples: DataFrame) -> DataFrame:
    """The examples with the smallest hashed ids, chosen by id so that only their texts are moved."""
    usable = examples.where("text is not null and label is not null").select("id", "text", F.col("label").cast("long").alias("label"))
    order = (F.xxhash64("id"), F.col("id"))
    chosen = usable.select("id").orderBy(*order).limit(MAX_EXAMPLES).distinct()
    return usable.join(F.broadcast(chosen), "id", "left_semi").orderBy(*order).limit(MAX_EXAMPLES)


def fit(examples: DataFrame, swap_penalty: float = 10.0, shrinkage: float = 1e-5, steps: int = 600) -> Model:
    """Learn from ``(id, text, label)`` rows, label 1 meaning toxic.

    A logistic model over the words that tell the classes apart.  For every
    example that names a group, the text with another group's word in its place
    must score the same: the squared difference of the two scores is part of the
    loss, so the weight goes to the insult, not to the group it is aimed at.
    At most 8,000 examples are used, those with the smallest hashed ids.
    """
    sample = materialize(first_examples(examples).repartition(16), examples.sparkSession, "toxicity")
    n_toxic, n = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < n_toxic < n:
        return Model(np.zeros(0, np.uint64), np.zeros(0), np.log((n_toxic + 0.5) / (n - n_toxic + 0.5)))
    counts = sample.mapInArrow(_frequencies, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    contrast = F.log((F.col("toxic") + 0.5) / n_toxic) - F.log((F.col("other") + 0.5) / (n - n_toxic))
    chosen = counts.where(F.col("toxic") >= min(MIN_TOXIC, n_toxic)).where(contrast > 1).orderBy(F.desc(contrast * F.sqrt("toxic")), "feature").limit(MAX_FEATURES)
    chosen = np.array([row.feature for row in chosen.select("feature").collect()], dtype=np.int64).view(np.uint64)
    swaps = identity_swaps()
    known = np.unique(np.concatenate([chosen, *(own for own, _ in swaps)]))
    model = Model(known, np.zeros(len(known)), 0.0)

    def presence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, at = model.known(part["text"])
                bounds = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part["label"], pa.ListArray.from_arrays(bounds, at)], names=["label", "known"])

    rows = sample.mapInArrow(presence, "label long, known array<long>").collect()
    x = np.zeros((len(rows), len(known)), dtype=np.float32)
    y = np.array([row.label for row in rows], dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, row.known] = 1
    changes = []
    for own, other in swaps:
        own, other = np.searchsorted(known, own), np.searchsorted(known, other)
        change = np.zeros(len(known), dtype=np.float32)
        np.add.at(change, own, 1)
        np.add.at(change, other, -1)
        changes.append(change * np.sqrt(x[:, own[0]].mean() + 1 / len(rows)))
    model.weights, model.bias = _descend(x, y, np.array(changes), swap_penalty, shrinkage, steps)
    return model


def _descend(x: np.ndarray, y: np.ndarray, changes: np.ndarray, swap_penalty: float, shrinkage: float, steps: int) -> tuple[np.ndarray, float]:
    """Minimise logistic loss, swap penalty and shrinkage by gradient steps with momentum scaled per weight (Adam)."""
    theta = np.zeros(x.shape[1] + 1)
    theta[-1] = np.log(y.mean() / (1 - y.mean()))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights = theta[:-1].astype(np.float32)
        error = 1 / (1 + np.exp(-np.clip(x @ weights + np.float32(theta[-1]), -60, 60))) - y  # all in single precision, or x is copied each time
        slope = np.append(x.T @ error / len(y) + 2 * swap_penalty * (changes.T @ (changes @ weights)) + 2 * shrinkage * weights, error.mean())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return theta[:-1], float(theta[-1])


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` with one row per document: the probability that its whole text is toxic.

    Null and empty texts get the score of a text without telling words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(model.score(part["text"]))], names=["id", "score"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept out of learning: one in five, by the checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, text, label)`` of labelled documents outside the held-out fifth, 8,000 ids at most.

    They are chosen from ids alone, so no text is moved to find them.
    """
    known = labels.select("doc_id", F.col("toxic").alias("label")).where("label is not null").dropDuplicates(["doc_id"]).where(~held_out())
    usable = known.join(docs.where("text is not null").select("doc_id").distinct(), "doc_id")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").alias("id"), "text", "label")


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from the labelled ones outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``toxic``.  Returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    scored = score(docs, fit(labelled_examples(docs, labels)))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents that score below 0.5, unchanged."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                yield part.filter(pa.array(model.score(part[text_column]) < 0.5))

    return docs.mapInArrow(run, docs.schema)
