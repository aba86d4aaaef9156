"""Language identification with a small convolutional network over bytes.

The network reads windows of fixed length: a learnt vector per byte, filters of several widths, the
largest response of each filter in the window, and a softmax over the languages.  It is trained in numpy
on a bounded sample of labelled documents of every language and applied to all windows of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.llm.corpus import held_out, read_documents, sent_if_small
from plancast.session import materialize

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
BYTE_DIMS = 8
#: Labelled texts of each language that the network learns from, at most, and windows taken from them in all.
SAMPLE_DOCS, SAMPLE_WINDOWS = 1_000, 3_000
EPOCHS = 5
UNKNOWN = "und"


def _unfold(vectors: np.ndarray, width: int) -> np.ndarray:
    """Neighbouring byte vectors side by side, where the widest filter fits: (windows, spots, width * dims)."""
    spots = vectors.shape[1] - max(WIDTHS) + 1
    return np.concatenate([vectors[:, i : i + spots] for i in range(width)], axis=2)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class ByteConvNet:
    """Byte vectors, one bank of filters per width, max pooling and softmax."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.labels = labels
        self.params = {"bytes": rng.standard_normal((256, BYTE_DIMS)).astype(np.float32) * 0.5}
        self.params |= {f"w{k}": make(k * BYTE_DIMS, FILTERS) for k in WIDTHS}
        self.params |= {"bias": np.zeros(FILTERS * len(WIDTHS), np.float32), "out": make(FILTERS * len(WIDTHS), len(labels))}
        self.params["base"] = np.zeros(len(labels), np.float32)

    def fit(self, windows: np.ndarray, classes: np.ndarray, epochs: int = EPOCHS, batch: int = 64, seed: int = 7) -> None:
        """Adam on the cross entropy; the gradient of a filter flows to the spot of its largest response."""
        rng, p = np.random.default_rng(seed), self.params
        first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                text, n = windows[rows], len(rows)
                vectors = p["bytes"][text]
                unfolded = {k: _unfold(vectors, k) for k in WIDTHS}
                spots = {k: (u @ p[f"w{k}"]).argmax(axis=1) for k, u in unfolded.items()}
                picked = {k: unfolded[k][np.arange(n)[:, None], s] for k, s in spots.items()}  # (n, filters, width * dims)
                pooled = np.concatenate([np.einsum("nfd,df->nf", picked[k], p[f"w{k}"]) for k in WIDTHS], axis=1) + p["bias"]
                hidden = np.maximum(pooled, 0)
                error = _softmax(hidden @ p["out"] + p["base"])
                error[np.arange(n), classes[rows]] -= 1
                error /= n
                back = error @ p["out"].T * (pooled > 0)
                grad = {"out": hidden.T @ error, "base": error.sum(0), "bias": back.sum(0), "bytes": np.zeros_like(p["bytes"])}
                for i, k in enumerate(WIDTHS):
                    own = back[:, i * FILTERS : (i + 1) * FILTERS]
                    grad[f"w{k}"] = np.einsum("nfd,nf->df", picked[k], own)
                    to_bytes = own[:, :, None] * p[f"w{k}"].T
                    for j in range(k):
                        read = text[np.arange(n)[:, None], spots[k] + j]
                        np.add.at(grad["bytes"], read, to_bytes[:, :, j * BYTE_DIMS : (j + 1) * BYTE_DIMS])
                step += 1
                for k, g in grad.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    p[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities per window and language.

        A filter's response is a sum over the bytes it covers, so the summands are looked up by byte.
        Filters are ordered by width: the j-th byte concerns only those wider than j.
        """
        p, spots, out = self.params, WINDOW - max(WIDTHS) + 1, []
        wide = [[k for k in WIDTHS if k > j] for j in range(max(WIDTHS))]
        tables = [np.concatenate([p["bytes"] @ p[f"w{k}"][j * BYTE_DIMS : (j + 1) * BYTE_DIMS] for k in ks], axis=1) for j, ks in enumerate(wide)]
        for at in range(0, len(windows), 64):
            text = windows[at : at + 64]
            sums = tables[0].take(text[:, :spots], axis=0)
            for j, table in enumerate(tables[1:], 1):
                sums[:, :, -table.shape[1] :] += table.take(text[:, j : j + spots], axis=0)
            out.append(_softmax(np.maximum(sums.max(axis=1) + p["bias"], 0) @ p["out"] + p["base"]))
        return np.concatenate(out)


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of bytes, blank at the end, and the number of windows per text."""
    coded = [t.encode() for t in texts]
    counts = np.array([max(1, -(-len(c) // WINDOW)) for c in coded])
    joined = b"".join(c.ljust(int(n) * WINDOW) for c, n in zip(coded, counts))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), counts


def training_windows(labelled: DataFrame, text_col: str, lang_col: str, key_col: str, sample_docs: int, sample_windows: int) -> DataFrame:
    """``lang`` and ``window`` (bytes) of the sampled texts: each text's first in random order, then each one's second, and so on.

    Texts are drawn by a hash of their ids, windows by a hash of their places, so all parts of a text are as likely.
    """
    order = F.xxhash64(F.col(key_col).cast("string"))
    rows = labelled.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(order.alias("o"), F.col(text_col).cast("string").alias("t"), F.col(lang_col).cast("string").alias("lang"))
    # A language's share is drawn before any row moves, half as much again as needed, so that none fills a task.
    share = F.least(F.lit(1.0), (1.5 * sample_docs + 50) / F.col("n"))
    sizes = sent_if_small(materialize(rows.groupBy("lang").agg(F.count("*").alias("n"))))
    drawn = rows.join(sizes, "lang").where(F.pmod("o", F.lit(1_000_003)) < share * 1_000_003)
    ranked = drawn.withColumn("r", F.row_number().over(Window.partitionBy("lang").orderBy("o", F.xxhash64("t"))))
    texts = ranked.where(F.col("r") <= sample_docs).select("lang", "r", F.encode("t", "UTF-8").alias("b"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("b"), F.lit(1)), F.lit(WINDOW))
    # Only the places that can be chosen are cut out of the texts.
    places = F.slice(F.array_sort(F.transform(starts, lambda at: F.struct(F.xxhash64("r", at).alias("h"), at.alias("at")))), 1, sample_windows)
    cut = texts.select("lang", "r", "b", F.posexplode(places).alias("turn", "place")).select("lang", "r", "turn", F.col("b").substr(F.col("place.at"), F.lit(WINDOW)).alias("window"))
    turns = Window.partitionBy("lang").orderBy("turn", "r")
    return cut.withColumn("k", F.row_number().over(turns)).where(F.col("k") <= sample_windows).select("lang", "k", "window")


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
    sample_docs: int = SAMPLE_DOCS, sample_windows: int = SAMPLE_WINDOWS,
) -> ByteConvNet | None:
    """A network fitted on up to ``sample_windows`` windows from up to ``sample_docs`` labelled texts of each language.

    Rows without a letter or language are left out.  None if no language is left to learn.
    """
    sample = sorted(training_windows(labelled, text_col, lang_col, key_col, sample_docs, sample_windows).collect())
    if not sample:
        return None
    labels = sorted({r.lang for r in sample})
    net = ByteConvNet(labels)
    windows = np.frombuffer(b"".join(bytes(r.window).ljust(WINDOW) for r in sample), np.uint8).reshape(-1, WINDOW)
    net.fit(windows, np.array([labels.index(r.lang) for r in sample]))
    return net


def predict(docs: DataFrame, net: ByteConvNet | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every whole text.

    The score is the mean probability of the language over the windows of the text, each weighing as much
    as it has bytes.  A null text or one without any letter gets ``und`` and score 0, as does every text
    without a trained network.  Equal scores go to the language that sorts first.
    """

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [t or "" for t in part.column(1).to_pylist()]
                known = [i for i, t in enumerate(texts) if net is not None and any(map(str.isalpha, t))]
                langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if known:
                    windows, counts = windows_of([texts[i] for i in known])
                    starts = np.cumsum(counts) - counts
                    weight = np.full(len(windows), WINDOW, np.float64)
                    weight[starts + counts - 1] = [(len(texts[i].encode()) - 1) % WINDOW + 1 for i in known]
                    mean = np.add.reduceat(net.predict(windows) * weight[:, None], starts) / np.add.reduceat(weight, starts)[:, None]
                    for i, row in zip(known, mean):
                        langs[i], scores[i] = net.labels[int(row.argmax())], min(1.0, float(row.max()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; every fourth fold stays out of the training."""
    docs = read_documents(spark, root)
    net = train(docs.where(~held_out(F.col("doc_id"), 4)))
    found = predict(docs, net)
    return found.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")
