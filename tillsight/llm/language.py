"""Language of documents by a bidirectional gated recurrent network over bytes.

Texts are read in segments of fixed length. The network gives every byte a chance for each
language from the bytes before and after it; a document's chance is the mean over all its
bytes. Long and short texts so take the same path, and a batch of segments moves through
the network together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import for_tasks, map_texts, text_or_empty

SEGMENT = 64
TOGETHER = 4096  # segments that move through the network at once
UNKNOWN = "und"


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as ``position x segment``, the bytes in use per segment, and each segment's text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // SEGMENT)
    flat = b"".join(t.ljust(n * SEGMENT, b"\0") for t, n in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(counts.cumsum() - counts, counts)
    used = np.minimum(sizes[owner] - place * SEGMENT, SEGMENT)
    return np.frombuffer(flat, np.uint8).reshape(-1, SEGMENT).T, used, owner


class ByteNetwork:
    """Two gated recurrent layers, one for each reading direction, and a softmax per position.

    Gates: update ``z`` and reset ``r``; state ``h = z h + (1 - z) tanh(x + r (U h))``.
    """

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 0):
        r = np.random.default_rng(seed)
        normal = lambda *shape: r.normal(0, 0.3, shape).astype(np.float32)
        self.languages, self.hidden = languages, hidden
        self.weights = {
            **{f"x{d}": normal(256, 3 * hidden) for d in "fb"},
            **{f"u{d}": normal(3 * hidden, hidden) for d in "fb"},
            "out": normal(len(languages), 2 * hidden),
            "bias": np.zeros((len(languages), 1), np.float32),
        }

    def _gates(self, d: str, byte: np.ndarray, h: np.ndarray):
        n = self.hidden
        x, u = self.weights[f"x{d}"][byte].T, self.weights[f"u{d}"] @ h
        zr = 0.5 + 0.5 * np.tanh(0.5 * (x[: 2 * n] + u[: 2 * n]))
        z, r = zr[:n], zr[n:]
        c = np.tanh(x[2 * n :] + r * u[2 * n :])
        return z, r, c, u[2 * n :], c + z * (h - c)

    def _read(self, d: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States ``position x hidden x segment``; ``keep`` gets what training needs."""
        length, width = data.shape
        states = np.zeros((length, self.hidden, width), np.float32)
        h = np.zeros((self.hidden, width), np.float32)
        for t in range(length) if d == "f" else range(length - 1, -1, -1):
            z, r, c, u, new = self._gates(d, data[t], h)
            if keep is not None:
                keep.append((t, h, z, r, c, u))
            states[t] = h = new
        return states

    def _chances(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        n, out = self.hidden, self.weights["out"]
        logits = out[:, :n] @ forward + out[:, n:] @ backward + self.weights["bias"]
        e = np.exp(logits - logits.max(-2, keepdims=True))
        return e / e.sum(-2, keepdims=True)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean chance of each language over all bytes, ``text x language``; empty texts get zeros."""
        data, used, owner = segments(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(0, data.shape[1], TOGETHER):
            part = np.ascontiguousarray(data[:, k : k + TOGETHER])
            inside = np.arange(SEGMENT)[:, None] < used[k : k + TOGETHER]
            forward, backward = self._read("f", part), self._read("b", part)
            sums = sum(self._chances(forward[t], backward[t]) * inside[t] for t in range(SEGMENT))
            for j, s in enumerate(sums):
                total[:, j] += np.bincount(owner[k : k + TOGETHER], s, len(texts))
        return total / np.maximum([[len(t)] for t in texts], 1)

    def gradients(self, data: np.ndarray, inside: np.ndarray, target: np.ndarray) -> tuple[float, dict]:
        """Mean loss per byte and its gradients by backpropagation through time."""
        n, w = self.hidden, self.weights
        kept: dict[str, list] = {"f": [], "b": []}
        states = {d: self._read(d, data, kept[d]) for d in "fb"}
        p = self._chances(states["f"], states["b"])
        scale = inside[:, None] / inside.sum()
        wrong = p.copy()
        wrong[:, target, np.arange(data.shape[1])] -= 1
        wrong *= scale
        loss = -(np.log(p[:, target, np.arange(data.shape[1])] + 1e-9) * scale[:, 0]).sum()
        both = np.concatenate([states["f"], states["b"]], 1)
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["out"], g["bias"] = np.einsum("tkb,thb->kh", wrong, both, optimize=True), wrong.sum((0, 2))[:, None]
        for d, columns in (("f", slice(0, n)), ("b", slice(n, None))):
            back = np.zeros((n, data.shape[1]), np.float32)
            for t, h, z, r, c, u in reversed(kept[d]):
                back += w["out"][:, columns].T @ wrong[t]
                dc = back * (1 - z) * (1 - c * c)
                dz, dr = back * (h - c) * z * (1 - z), dc * u * r * (1 - r)
                du = np.concatenate([dz, dr, dc * r])
                np.add.at(g[f"x{d}"], data[t], np.concatenate([dz, dr, dc]).T)
                g[f"u{d}"] += du @ h.T
                back = back * z + w[f"u{d}"].T @ du
        return float(loss), g

    def train(self, texts: list[bytes], target: np.ndarray, steps: int, rate: float = 0.02, seed: int = 0) -> None:
        """Adam over random segments, each language equally often."""
        data, used, owner = segments(texts)
        if not data.shape[1]:
            return
        r, labels = np.random.default_rng(seed), target[owner]
        by_language = [np.flatnonzero(labels == k) for k in np.unique(labels)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            at = np.concatenate([r.choice(rows, 64) for rows in by_language])
            inside = (np.arange(SEGMENT)[:, None] < used[at]).astype(np.float32)
            _, g = self.gradients(data[:, at], inside, labels[at])
            for k in self.weights:
                mean[k] = 0.9 * mean[k] + 0.1 * g[k]
                square[k] = 0.99 * square[k] + 0.01 * g[k] ** 2
                step_size = rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step) * (1 - 0.9 * step / steps)
                self.weights[k] -= (step_size * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents that no model may learn from: a quarter, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def identify_languages(
    df: DataFrame,
    per_language: int = 200,
    passage: int = 4000,
    steps: int = 150,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for each row of ``df``.

    Learns from the text and ``lang`` of documents that are not held out: about
    ``per_language`` for each language and a passage of up to ``passage`` characters from each,
    both chosen by a hash of the id. Prediction reads whole texts and nothing else. Texts that are null or
    have no letter are ``und`` with score 0, as is everything when there is nothing to learn
    from. Rows with the same id each give a row; other columns are ignored.
    """
    known = df.where(~held_out(id_col) & F.col("lang").isNotNull() & (F.length(text_col) > 0))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, F.lit(per_language / n)).otherwise(share)
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30)
    place = 1 + F.pmod(F.xxhash64(id_col, F.lit("place")), F.greatest(F.length(text_col) - passage + 1, F.lit(1)))
    passages = known.select(chosen.alias("chosen"), "lang", F.col(text_col).substr(place.cast("int"), F.lit(passage)).alias("text"))
    sample = passages.where("chosen").collect() or passages.limit(per_language).collect()
    network = ByteNetwork(languages or [UNKNOWN])
    network.train([r["text"].encode() for r in sample], np.array([languages.index(r["lang"]) for r in sample]), steps)
    shared = for_tasks(df, network)

    def predict(ids: list, texts: list[bytes]):
        model = shared()
        chances = model.pooled(texts)
        best = chances.argmax(1)
        for i, k, p in zip(ids, best.tolist(), chances[np.arange(len(ids)), best].tolist()):
            yield i, model.languages[k], min(p, 1.0)

    id_type = df.select(id_col).schema[0].dataType.simpleString()
    lettered = F.col(text_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")
    given = df.select(
        F.struct(F.col(id_col).alias("id"), lettered.alias("lettered")).alias("of"),
        F.when(lettered, text_or_empty(text_col)).alias("text"),
    )
    found = map_texts(given, f"of struct<id:{id_type},lettered:boolean>, lang string, chance double", predict, "of")
    named = F.col("of.lettered") & F.lit(bool(languages))
    return found.select(
        F.col("of.id").alias("doc_id"),
        held_out("of.id").alias("held_out"),
        F.when(named, F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(named, F.col("chance")).otherwise(0.0).alias("score"),
    )
