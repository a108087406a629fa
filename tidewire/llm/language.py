"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrences read every word's bytes, one forwards and one backwards, and together
label each byte position with language probabilities.  A document's probabilities are
the mean over all its positions.  The state starts anew at every word, so a word that
occurs many times in a block of texts is read once and counted as often as it occurs.
The network is trained here, by backpropagation through time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T
from tidewire.llm.staging import bounded_sample, excerpt

#: Words are learned from at most this many documents of each language, and from so many characters all over each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 750, 20_000
HIDDEN = 16
TRAINING_WORDS, BATCH_WORDS, RATE = 60_000, 512, 0.01
#: A longer run of letters is read in pieces.
PIECE_BYTES = 24
#: Text read together; more of it repeats more words.
BLOCK_BYTES = 4 << 20
UNKNOWN = "und"
_LETTERS = T.byte_set(b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedReader:
    """One direction: a gated recurrent unit whose input is a byte, and what it adds to each position's logits."""

    def __init__(self, random: np.random.Generator, labels: int):
        scale = 1 / np.sqrt(HIDDEN)
        shapes = {"inputs": (256, 3 * HIDDEN), "recurrent": (HIDDEN, 3 * HIDDEN), "output": (HIDDEN, labels)}
        self.weights = {name: random.uniform(-scale, scale, shape).astype(np.float32) for name, shape in shapes.items()}

    def step(self, state: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, tuple]:
        given, kept = self.weights["inputs"][letters], state @ self.weights["recurrent"]
        gates = _logistic(given[:, :2 * HIDDEN] + kept[:, :2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN:] + reset * kept[:, 2 * HIDDEN:])
        return fresh + update * (state - fresh), (state, letters, update, reset, fresh, kept[:, 2 * HIDDEN:])

    def read(self, letters: np.ndarray, alive: np.ndarray, memory: list | None = None) -> np.ndarray:
        """Logits for each word and step; at step t the first ``alive[t]`` words still have letters."""
        state = np.zeros((len(letters), HIDDEN), dtype=np.float32)
        logits = np.zeros((*letters.shape, self.weights["output"].shape[1]), dtype=np.float32)
        for t, n in enumerate(alive):
            state, trace = self.step(state[:n], letters[:n, t])
            logits[:n, t] = state @ self.weights["output"]
            if memory is not None:
                memory.append((*trace, state))
        return logits

    def gradients(self, slopes: np.ndarray, memory: list) -> dict[str, np.ndarray]:
        """Back through time, from the logits' slopes at each step."""
        found = {name: np.zeros_like(w) for name, w in self.weights.items()}
        later = np.zeros((0, HIDDEN), dtype=np.float32)
        for t in range(len(memory) - 1, -1, -1):
            before, letters, update, reset, fresh, kept, state = memory[t]
            found["output"] += state.T @ slopes[:len(state), t]
            pull = slopes[:len(state), t] @ self.weights["output"].T
            pull[:len(later)] += later
            d_fresh = pull * (1 - update) * (1 - fresh ** 2)
            d_gates = np.hstack([pull * (before - fresh) * update * (1 - update), d_fresh * kept * reset * (1 - reset)])
            np.add.at(found["inputs"], letters, np.hstack([d_gates, d_fresh]))
            d_kept = np.hstack([d_gates, d_fresh * reset])
            found["recurrent"] += before.T @ d_kept
            later = pull * update + d_kept @ self.weights["recurrent"].T
        return found


class ByteLabeller:
    """Both directions; labels every byte of every word."""

    def __init__(self, labels: list[str]):
        random = np.random.default_rng(0)
        self.labels, self.readers = labels, [GatedReader(random, len(labels)) for _ in range(2)]

    def _both_ways(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Letters from either end (words sorted by falling size), where step t's position is seen from the other end, and words alive."""
        steps = np.arange(sizes[0])
        back = np.maximum(sizes[:, None] - 1 - steps, 0)
        alive = np.searchsorted(-sizes, -steps, "left")
        return [data[starts[:, None] + np.minimum(steps, sizes[:, None] - 1)], data[starts[:, None] + back]], back, alive

    def probabilities(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, memory: list | None = None) -> np.ndarray:
        letters, back, alive = self._both_ways(data, starts, sizes)
        traces = memory if memory is not None else [None, None]
        ahead, behind = (reader.read(x, alive, trace) for reader, x, trace in zip(self.readers, letters, traces, strict=True))
        logits = ahead + np.take_along_axis(behind, back[:, :, None], axis=1)
        logits -= logits.max(axis=2, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=2, keepdims=True)
        logits *= (np.arange(sizes[0]) < sizes[:, None])[:, :, None]
        return logits

    def fit(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> None:
        """Gradient steps on the cross-entropy of every position, words in the given order."""
        moments = [{name: np.zeros((2, *w.shape), dtype=np.float32) for name, w in r.weights.items()} for r in self.readers]
        for turn, low in enumerate(range(0, len(starts), BATCH_WORDS), 1):
            batch = low + np.argsort(-sizes[low:low + BATCH_WORDS], kind="stable")
            memory: list[list] = [[], []]
            slopes = self.probabilities(data, starts[batch], sizes[batch], memory)
            slopes[:, :, :] -= np.eye(len(self.labels), dtype=np.float32)[label[batch]][:, None, :] * (slopes.sum(axis=2, keepdims=True) > 0)
            slopes /= sizes[batch].sum()
            back = np.maximum(sizes[batch][:, None] - 1 - np.arange(slopes.shape[1]), 0)
            behind = np.take_along_axis(slopes, back[:, :, None], axis=1) * (np.arange(slopes.shape[1]) < sizes[batch][:, None])[:, :, None]
            rate = RATE * (1 - low / len(starts))
            for reader, slope, trace, moment in zip(self.readers, (slopes, behind), memory, moments, strict=True):
                for name, gradient in reader.gradients(slope, trace).items():
                    mean, square = moment[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient ** 2 - square)
                    reader.weights[name] -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)

    def label_rows(self, texts: T.Texts) -> np.ndarray:
        """Each row's mean probabilities over its letters; zeros where it has none."""
        words, starts, sizes, first = _pieces(texts)
        if not len(starts):
            return np.zeros((len(first) - 1, len(self.labels)))
        _, one, which = np.unique(T.hash_words(texts, words), return_index=True, return_inverse=True)
        order = one[np.argsort(-sizes[one], kind="stable")]
        sums = np.zeros((len(starts), len(self.labels)))
        for low in range(0, len(order), 4096):
            part = order[low:low + 4096]
            sums[part] = self.probabilities(texts.data, starts[part], sizes[part]).sum(axis=1)
        sums = sums[one][which]
        letters = np.maximum(T.sum_rows(sizes, first), 1)
        return np.stack([T.sum_rows(sums[:, k], first) for k in range(len(self.labels))], axis=1) / letters[:, None]


def _pieces(texts: T.Texts) -> tuple[T.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters, long ones cut: as Words, their first bytes, sizes, and each row's first piece."""
    words = T.find_words(texts, _LETTERS)
    size = words.ends - words.starts
    if len(size) and size.max() > PIECE_BYTES:
        cuts = -(-size // PIECE_BYTES)
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        starts = np.repeat(words.starts, cuts) + nth * PIECE_BYTES
        ends = np.minimum(starts + PIECE_BYTES, np.repeat(words.ends, cuts))
        words = T.Words(starts, ends, np.searchsorted(starts, texts.offsets), words.inside)
    return words, words.starts, words.ends - words.starts, words.first


def fit_languages(texts: pa.Array, languages: np.ndarray) -> ByteLabeller | None:
    """Train on words drawn from the texts, equally many of each language; None without words."""
    labels = sorted(set(languages.tolist()))
    flat = T.flat_texts(texts)
    _, starts, sizes, first = _pieces(flat)
    if not len(starts):
        return None
    of = np.searchsorted(labels, languages)[np.repeat(np.arange(len(first) - 1), np.diff(first))]
    random = np.random.default_rng(0)
    chosen = [random.choice(own, TRAINING_WORDS // len(labels)) for k in range(len(labels)) if len(own := np.flatnonzero(of == k))]
    chosen = random.permutation(np.concatenate(chosen))
    model = ByteLabeller(labels)
    model.fit(flat.data, starts[chosen], sizes[chosen], of[chosen])
    return model


def identify_languages(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and that language's ``score`` (0 to 1).

    ``labelled`` has the ``text`` and ``lang`` of documents to learn from; rows with a null are left out and a
    bounded sample of each language is used.  A text that is null or has no letters is ``und`` with score 0, and
    so are all texts if there is nothing to learn from.  Repeated rows are labelled alike; other columns are ignored.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").withColumn("lang", F.col("lang").cast("string"))
    sample = bounded_sample(usable, SAMPLE_DOCUMENTS, "lang").select("lang", F.lower(excerpt(F.col("text").cast("string"), SAMPLE_CHARS)).alias("text"))
    sample = sample.orderBy("lang", "text").toArrow().combine_chunks()
    model = fit_languages(sample["text"].combine_chunks(), np.array(sample["lang"].to_pylist())) if sample.num_rows else None

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in T.row_blocks(batches, "text", BLOCK_BYTES):
            shares = model.label_rows(texts) if model else np.zeros((part.num_rows, 1))
            known = np.asarray(part.column(2).to_numpy(zero_copy_only=False), dtype=bool) & (shares.max(axis=1) > 0)
            names = [model.labels[k] if ok else UNKNOWN for k, ok in zip(shares.argmax(axis=1), known, strict=True)]
            scores = np.minimum(np.where(known, shares.max(axis=1), 0.0), 1.0)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    source = docs.select(F.col(id_column).alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    source = source.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(label, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
