"""Language of texts from a bidirectional gated recurrent network over bytes.

The network reads a stretch of UTF-8 bytes in both directions and labels every
position.  A document's label pools the probabilities of all its positions.
It is trained with numpy by backpropagation through time, on a sample whose
size is a parameter.  Labelling covers every byte of every text; texts are cut
into stretches of the length trained on, which the tasks read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table

#: Label of texts without letters.
UNDETERMINED = "und"
#: Bytes that the network reads at once.
STRETCH = 128
#: Stretches read side by side.
SIDE_BY_SIDE = 1024
HIDDEN = 8
#: Labelled texts that the network is trained on, and passes over them.
SAMPLE = 2000
PASSES = 4


@dataclass
class Direction:
    """Weights of one reading direction; the first axis has the update gate, the reset gate and the candidate."""

    inputs: np.ndarray  # (3, 256, hidden), by byte
    states: np.ndarray  # (3, hidden, hidden)
    output: np.ndarray  # (hidden, labels)

    @classmethod
    def random(cls, rng: np.random.Generator, hidden: int, labels: int) -> Direction:
        scaled = lambda *shape: (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
        return cls(scaled(3, 256, hidden), scaled(3, hidden, hidden), scaled(hidden, labels))

    def read(self, data: np.ndarray, mask: np.ndarray, steps: list | None = None) -> np.ndarray:
        """The state after each byte of ``data`` (rows, length), as (length, rows, hidden).

        Where ``mask`` is 0 the state is 0.  ``steps`` collects what training needs.
        """
        n, length = data.shape
        state, taken = np.zeros((n, self.states.shape[1]), np.float32), np.empty((3, n, self.states.shape[1]), np.float32)
        states, partial = np.empty((length, *state.shape), np.float32), not mask.all()
        for t in range(length):
            for gate in range(3):
                np.take(self.inputs[gate], data[:, t], axis=0, out=taken[gate], mode="clip")
            carried = state @ self.states
            gates = np.tanh(taken[:2] + carried[:2]) * 0.5 + 0.5
            candidate = np.tanh(taken[2] + gates[1] * carried[2])
            before, state = state, candidate + gates[0] * (state - candidate)
            if partial:
                state *= mask[:, t, None]
            states[t] = state
            if steps is not None:
                steps.append((before, gates, candidate, carried[2]))
        return states

    def gradient(self, data: np.ndarray, mask: np.ndarray, steps: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``states``; ``wanted`` is that of each state from its own label."""
        by_step, states = np.empty((len(steps), 3, *wanted.shape[1:]), np.float32), np.zeros_like(self.states)
        later = np.zeros_like(wanted[0])
        for t in reversed(range(len(steps))):
            before, (update, reset), candidate, carried = steps[t]
            own = (later + wanted[t]) * mask[:, t, None]
            inner = own * (1 - update) * (1 - candidate ** 2)
            by_step[t] = (own * (before - candidate) * 2 * update * (1 - update), inner * carried * 2 * reset * (1 - reset), inner)
            to_states = np.stack([by_step[t, 0], by_step[t, 1], inner * reset])
            states += before.T @ to_states
            later = own * update + (to_states @ self.states.transpose(0, 2, 1)).sum(axis=0)
        order = np.argsort(data.T, axis=None, kind="stable")
        read, first = np.unique(data.T.reshape(-1)[order], return_index=True)
        inputs = np.zeros_like(self.inputs)
        inputs[:, read] = np.add.reduceat(by_step.transpose(1, 0, 2, 3).reshape(3, len(order), -1)[:, order], first, axis=1)
        return inputs, states


@dataclass
class LanguageModel:
    """A trained network. Without labels it leaves every text undetermined."""

    labels: list[str]
    forward: Direction
    backward: Direction

    def probabilities(self, data: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability of each label at each position of ``data``, as (labels, length, rows)."""
        return _pooled_directions(self.forward, self.forward.read(data, mask),
                                  self.backward, self.backward.read(data[:, ::-1], mask[:, ::-1]))

    def label(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """The most probable language of each text and its mean probability over all positions."""
        known = [i for i, text in enumerate(texts) if self.labels and text and any(map(str.isalpha, text))]
        result = [(UNDETERMINED, 0.0)] * len(texts)
        if not known:
            return result
        raw = [texts[i].encode() for i in known]
        lengths = np.array([len(r) for r in raw])
        stretches = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(raw)), stretches)
        data = np.frombuffer(b"".join(r.ljust(n * STRETCH, b"\0") for r, n in zip(raw, stretches)), np.uint8).reshape(-1, STRETCH)
        filled = np.full(len(data), STRETCH)
        filled[np.cumsum(stretches) - 1] = lengths - STRETCH * (stretches - 1)
        pooled = np.zeros((len(raw), len(self.labels)))
        # Full stretches first: only the last rows need a mask.
        order = np.argsort(-filled, kind="stable")
        for i in range(0, len(order), SIDE_BY_SIDE):
            rows = order[i:i + SIDE_BY_SIDE]
            mask = (np.arange(STRETCH) < filled[rows, None]).astype(np.float32)
            summed = (self.probabilities(data[rows], mask) * mask.T).sum(axis=1).T
            np.add.at(pooled, owner[rows], summed)
        pooled /= lengths[:, None]
        for i, best in enumerate(pooled.argmax(axis=1)):
            result[known[i]] = self.labels[best], float(min(1.0, pooled[i, best]))
        return result

    def predict(self, text: Column) -> Column:
        """:meth:`label` of a text column, as a struct of ``lang`` and ``score``."""
        model = self

        @pandas_udf("lang string, score double")
        def labelled(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(model.label(list(texts)), columns=["lang", "score"])

        return labelled(text)


def _pooled_directions(forward: Direction, ahead: np.ndarray, backward: Direction, back: np.ndarray) -> np.ndarray:
    """Label probabilities (labels, length, rows) from the states that either direction left, in its own order."""
    scores = lambda way, states: (way.output.T @ states.reshape(-1, states.shape[-1]).T).reshape(-1, *states.shape[:2])
    logits = scores(forward, ahead) + scores(backward, back)[:, ::-1]
    likely = np.exp(logits - logits.max(axis=0))
    return likely / likely.sum(axis=0)


def fit(texts: Sequence[bytes], labels: Sequence[str], hidden: int = HIDDEN, passes: int = PASSES, rate: float = 0.02,
        batch: int = 50, seed: int = 0) -> LanguageModel:
    """A network trained on the first ``STRETCH`` bytes of each of ``texts``."""
    rng, names = np.random.default_rng(seed), sorted(set(labels))
    model = LanguageModel(names, *(Direction.random(rng, hidden, len(names)) for _ in range(2)))
    if not names:
        return model
    truth = np.array([names.index(label) for label in labels])
    data = np.frombuffer(b"".join(t[:STRETCH].ljust(STRETCH, b"\0") for t in texts), np.uint8).reshape(-1, STRETCH)
    mask = (np.arange(STRETCH) < np.array([len(t) for t in texts], int).reshape(-1, 1)).astype(np.float32)
    weights = [w for d in (model.forward, model.backward) for w in (d.inputs, d.states, d.output)]
    mean, square, updates = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        order = rng.permutation(len(data))
        for rows in np.split(order, range(batch, len(order), batch)):
            both = [(model.forward, data[rows], mask[rows], []), (model.backward, data[rows, ::-1], mask[rows, ::-1], [])]
            states = [d.read(own, m, steps) for d, own, m, steps in both]
            error = np.moveaxis(_pooled_directions(model.forward, states[0], model.backward, states[1]), 0, -1).copy()
            error[:, np.arange(len(rows)), truth[rows]] -= 1
            error *= (mask[rows] / max(mask[rows].sum(), 1)).T[:, :, None]
            gradients = []
            for (direction, own, m, steps), state, off in zip(both, states, (error, error[::-1])):
                gradients += [*direction.gradient(own, m, steps, off @ direction.output.T), np.einsum("tnh,tnk->hk", state, off)]
            updates += 1
            for w, g, m1, m2 in zip(weights, gradients, mean, square):
                m1 += 0.1 * (g - m1)
                m2 += 0.01 * (g * g - m2)
                w -= rate * (m1 / (1 - 0.9 ** updates)) / (np.sqrt(m2 / (1 - 0.99 ** updates)) + 1e-8)
    return model


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          sample: int = SAMPLE, **settings) -> LanguageModel:
    """A network trained on ``sample`` stretches from the rows of ``labelled`` that have a text and a label.

    Each text offers one stretch from anywhere in it.  Ids are only hashed, to
    draw a sample that is the same each time.  Rare languages are drawn as
    often as common ones while they have rows.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & (F.char_length(text_col) > 0)).select(
        F.col(label_col).alias("label"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw"))
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    chance = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    begin = F.floor(F.pmod(F.xxhash64("draw"), F.greatest(F.char_length("text") - STRETCH, F.lit(0)) + 1)).cast("int") + 1
    drawn = (rows.select("label", F.substring("text", begin, F.lit(STRETCH)).alias("stretch"), chance.alias("chance"))
             .join(sizes, "label").orderBy(F.col("chance") * F.col("n"), "label", "stretch").limit(sample).select("label", "stretch").collect())
    return fit([r.stretch.encode() for r in drawn], [r.label for r in drawn], **settings)


def held_out(id_col: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, kept from training; rows without an id are not."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a network trained on those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    aside = held_out(F.col("doc_id"))
    model = train(docs.where(~aside & F.col("doc_id").isNotNull()))
    found = docs.select("doc_id", aside.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
