"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte position of a word and a document's language is the one with the
highest mean probability over all its positions. Words are separate sequences, so a word that
occurs again has the same labels and is not run again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Documents that a model is fitted on, at most, shared among the languages; each has one at least.
MAX_TRAINING = 1500
#: Longer words are cut into sequences of this many bytes.
MAX_BYTES = 24
HIDDEN, STEPS, BATCH, RATE = 16, 500, 512, 0.01
MAX_REMEMBERED = 400_000


class Network(NamedTuple):
    """Languages and weights: per direction input, recurrent and bias terms, then the output."""

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(w: dict, side: str, codes: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states of one direction, (time, sequence, unit); padding leaves the state as is."""
    n = HIDDEN
    state = np.zeros((codes.shape[1], n), np.float32)
    states = np.empty((*codes.shape, n), np.float32)
    order = range(len(codes)) if side == "f" else range(len(codes) - 1, -1, -1)
    for t in order:
        given, back = w[side + "x"][codes[t]], state @ w[side + "h"]
        gates = _sigmoid(given[:, :2 * n] + back[:, :2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(given[:, 2 * n:] + reset * back[:, 2 * n:])
        new = state + mask[t, :, None] * update * (fresh - state)
        if keep is not None:
            keep.append((t, state, update, reset, fresh, back[:, 2 * n:]))
        state = states[t] = new
    return states


def _backward(w: dict, side: str, codes: np.ndarray, mask: np.ndarray, kept: list,
              slope: np.ndarray, grads: dict) -> None:
    """Backpropagation through time for one direction."""
    carried = np.zeros_like(slope[0])
    for t, state, update, reset, fresh, back in reversed(kept):
        d = carried + slope[t]
        open_ = mask[t, :, None] * d
        d_fresh = open_ * update * (1 - fresh**2)
        d_update = open_ * (fresh - state) * update * (1 - update)
        d_reset = d_fresh * back * reset * (1 - reset)
        d_given = np.concatenate([d_update, d_reset, d_fresh], axis=1)
        d_back = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
        np.add.at(grads[side + "x"], codes[t], d_given)
        grads[side + "h"] += state.T @ d_back
        carried = d - open_ * update + d_back @ w[side + "h"].T


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    length = max(map(len, words))
    codes = np.frombuffer(b"".join(w.ljust(length, b"\0") for w in words), np.uint8)
    mask = np.arange(length)[:, None] < np.array([len(w) for w in words])
    return codes.reshape(len(words), length).T, mask.astype(np.float32)


def _probabilities(w: dict, f: np.ndarray, b: np.ndarray) -> np.ndarray:
    logits = f @ w["of"] + b @ w["ob"] + w["o"]
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def sequences(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, long ones in parts."""
    words = text.split()
    if len(max(words, key=len, default=b"")) > MAX_BYTES:
        words = [w[i:i + MAX_BYTES] for w in words for i in range(0, len(w), MAX_BYTES)]
    return words


def train(texts: list[str], labels: list[str], seed: int = 11) -> Network:
    """Fit the network; every position of a document's words has the document's language.

    All languages are drawn equally often. A language without words is left out.
    """
    words: dict[str, list[bytes]] = {}
    for text, label in zip(texts, labels):
        words.setdefault(label, []).extend(sequences(text.encode()))
    languages = tuple(sorted(label for label, found in words.items() if found))
    pools = [words[language] for language in languages]
    rng = np.random.default_rng(seed)
    size, k = 3 * HIDDEN, max(1, len(languages))
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    w = {"fx": draw(256, size), "bx": draw(256, size), "fh": draw(HIDDEN, size), "bh": draw(HIDDEN, size),
         "of": draw(HIDDEN, k), "ob": draw(HIDDEN, k), "o": np.zeros(k, np.float32)}
    if len(languages) < 2:
        return Network(languages, w)
    first = {name: np.zeros_like(v) for name, v in w.items()}
    second = {name: np.zeros_like(v) for name, v in w.items()}
    for step in range(1, STEPS + 1):
        picks = [(pool[i], c) for c, pool in enumerate(pools)
                 for i in rng.integers(len(pool), size=BATCH // len(pools) + 1)]
        codes, mask = _padded([p[0] for p in picks])
        truth = np.array([p[1] for p in picks])
        kept: dict[str, list] = {"f": [], "b": []}
        states = {side: _run(w, side, codes, mask, kept[side]) for side in "fb"}
        slope = _probabilities(w, states["f"], states["b"])
        slope[:, np.arange(len(truth)), truth] -= 1
        slope *= mask[:, :, None] / mask.sum()
        grads = {name: np.zeros_like(v) for name, v in w.items()}
        grads["o"] = slope.sum(axis=(0, 1))
        for side in "fb":
            grads["o" + side] = np.tensordot(states[side], slope, ((0, 1), (0, 1)))
            _backward(w, side, codes, mask, kept[side], slope @ w["o" + side].T, grads)
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for name, g in grads.items():  # Adam
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            w[name] = w[name] - rate * (first[name] / (1 - 0.9**step)) / (
                np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return Network(languages, w)


class Identifier:
    """Applies a network; remembers the summed label probabilities of words it has met."""

    def __init__(self, network: Network):
        self._network = network
        self._known: dict[bytes, np.ndarray] = {}

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and mean probability of each text; ``und`` and 0 if it has no letter."""
        found = [sequences(t.encode()) if any(map(str.isalpha, t)) else [] for t in texts]
        if len(self._known) > MAX_REMEMBERED:
            self._known.clear()
        self._learn(sorted(set().union(*found).difference(self._known), key=len))
        out = []
        for words in found:
            if not words or not self._network.languages:
                out.append((UNDETERMINED, 0.0))
                continue
            counts = Counter(words)
            sums = np.array([self._known[word] for word in counts])
            pooled = np.fromiter(counts.values(), float) @ sums / sum(map(len, words))
            best = int(pooled.argmax())
            out.append((self._network.languages[best], min(1.0, float(pooled[best]))))
        return out

    def _learn(self, words: list[bytes]) -> None:
        w = self._network.weights
        for at in range(0, len(words), 4096):
            part = words[at:at + 4096]
            codes, mask = _padded(part)
            labels = _probabilities(w, _run(w, "f", codes, mask), _run(w, "b", codes, mask))
            self._known.update(zip(part, (labels * mask[:, :, None]).sum(axis=0)))


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns of ``docs`` but ``text``, or replace them.

    The whole text counts. A null text, or one without a letter, is ``und`` with score 0.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "lang_pred", "score")]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(network)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = identifier([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])],
                    names=["row", "lang_pred", "score"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(label, schema).select("row.*", "lang_pred", "score")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _training_sample(usable: DataFrame) -> list[Row]:
    """Rows of ``usable(doc_id, text, lang)`` to learn from: in each language those of smallest hash.

    Languages have equal shares of ``MAX_TRAINING``; what a rare one can't fill goes to the
    others. Equal rows count once.
    """
    place = F.xxhash64("doc_id", "text")
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct(place).alias("n")).collect()
    shares, bounds, left = {}, [], MAX_TRAINING
    for turn, (lang, n) in enumerate(sorted(sizes, key=lambda r: (r.n, r.lang))):
        shares[lang] = max(1, min(n, left // (len(sizes) - turn)))
        left -= shares[lang]
        # Hashes are spread evenly, so this bound leaves a few more rows than the share.
        part = (1.5 * shares[lang] + 20) / max(1, n)
        bounds.append((lang, min(2**63 - 1, int(part * 2**64) - 2**63)))
    limits = usable.sparkSession.createDataFrame(bounds, "lang string, bound long")
    near = (usable.join(F.broadcast(limits), "lang").where(place <= F.col("bound"))
            .select("lang", place.alias("place"), "text").distinct().collect())
    taken: Counter[str] = Counter()
    sample = []
    for row in sorted(near):
        if taken[row.lang] < shares[row.lang]:
            taken[row.lang] += 1
            sample.append(row)
    return sample


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled part of ``docs(doc_id, text, lang)`` and label all of it.

    Returns ``doc_id, held_out, lang_pred, score``. Every fourth document by hashed id is held
    out and never learned from; so are rows without a language or without a letter in their
    text. About ``MAX_TRAINING`` documents are learned from, some of every language.
    """
    usable = (docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
              .where(~_held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()))
    sample = _training_sample(usable)
    network = train([r.text for r in sample], [r.lang for r in sample])
    return identify(docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "text"), network)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
