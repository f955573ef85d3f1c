"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of bytes. Each filter's largest
response in a window is a feature, and a softmax over the features gives the
languages' probabilities. A document's probabilities are the mean over all its
windows. The network is trained here, in numpy, on a bounded sample of labelled
documents.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.frames import free_name, without
from chronofeat.llm.textbytes import slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
UNKNOWN = "und"
LANGUAGE_COLUMNS = ("lang_pred", "score")


class ByteConvNet(NamedTuple):
    """``filters[w]`` holds the response of each filter to each byte at each of its places."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Of each width's filters at every position, (windows, positions, filters)."""
        for table in self.filters:
            width = len(table)
            positions = windows.shape[1] - width + 1
            out = table[0][windows[:, :positions]]
            for place in range(1, width):
                out += table[place][windows[:, place : place + positions]]
            yield out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        features = np.concatenate([out.max(1) for out in self.responses(windows)], 1)
        return _softmax(np.maximum(features, 0) @ self.weights + self.bias)


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def byte_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover each text from start to end, padded with zeros, and the text of each window."""
    sizes = np.diff(offsets)
    n = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), n)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    at = (offsets[text] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < offsets[text + 1][:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0) if len(text) else np.zeros((0, WINDOW), np.uint8), text


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, seed: int = 5) -> ByteConvNet:
    """Train on byte windows with Adam; labels are places in ``languages``."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    net = ByteConvNet(
        languages,
        filters,
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parts = [*net.filters, net.weights, net.bias]
    moments = [(np.zeros_like(part), np.zeros_like(part)) for part in parts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for low in range(0, len(order), 64):
            some = order[low : low + 64]
            batch, rows = windows[some], np.arange(len(some))[:, None]
            outs = list(net.responses(batch))
            tops = [out.argmax(1) for out in outs]
            raw = np.concatenate([np.take_along_axis(out, top[:, None], 1)[:, 0] for out, top in zip(outs, tops, strict=True)], 1)
            features = np.maximum(raw, 0)
            error = _softmax(features @ net.weights + net.bias)
            error[np.arange(len(some)), labels[some]] -= 1
            error /= len(some)
            back = (error @ net.weights.T) * (raw > 0)
            slopes = []
            for n, (table, top) in enumerate(zip(net.filters, tops, strict=True)):
                slope, own = np.zeros_like(table), back[:, n * FILTERS : (n + 1) * FILTERS]
                for place in range(len(table)):
                    np.add.at(slope[place], (batch[rows, top + place], np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes += [features.T @ error, error.sum(0)]
            step += 1
            for part, slope, (mean, square) in zip(parts, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                part -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return net


def noise_windows(count: int, seed: int) -> np.ndarray:
    """Windows of what is no language: random bytes, encoded data or numbers, at least a quarter full."""
    rng = np.random.default_rng(seed)
    alphabets = [np.arange(1, 256), np.frombuffer(b64encode(bytes(range(256))), np.uint8), np.frombuffer(b"0123456789abcdef ", np.uint8)]
    windows = np.stack([rng.choice(alphabets[n % len(alphabets)], WINDOW) for n in range(count)]).astype(np.uint8)
    return np.where(np.arange(WINDOW) < rng.integers(WINDOW // 4, WINDOW + 1, (count, 1)), windows, 0).astype(np.uint8)


def train_language_model(
    labelled: DataFrame, per_language: int = 1500, seed: int = 5, noise: bool = False
) -> ByteConvNet | None:
    """Fit a network to (doc_id, text, lang).

    About ``per_language`` documents of each language are drawn by a hash of
    their ids, and one window of each is learned from. Rows without text or
    language are left out; None if no row is left. With ``noise`` the network also
    learns to tell random bytes, encoded data and numbers from all languages; it
    then predicts ``und`` for texts that look more like those.
    """
    usable = labelled.where("lang is not null and length(text) > 0")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}  # a row for each language
    if not counts:
        return None
    draw = F.xxhash64(F.lit(seed), "doc_id")
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, per_language / n))])
    chosen = usable.where(F.pmod(draw, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    sample = (
        chosen.select(draw.alias("draw"), "lang", F.substring("text", start.cast("int") + 1, F.lit(WINDOW)).alias("part"))
        .orderBy("draw", "lang", "part")
        .limit(2 * per_language * len(counts))  # bounds the sample even if many rows share an id
        .collect()
    )
    languages = sorted(counts)
    parts = [row["part"].encode()[:WINDOW].ljust(WINDOW, b"\0") for row in sample]
    windows = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, WINDOW)
    labels = np.array([languages.index(row["lang"]) for row in sample], np.int64)
    if noise:
        extra = max(1, len(windows) // len(languages))
        windows = np.concatenate([windows, noise_windows(extra, seed)])
        labels = np.concatenate([labels, np.full(extra, len(languages))])
        languages = [*languages, UNKNOWN]
    return fit(windows, labels, languages, seed=seed)


def _classify(net: ByteConvNet, text_column: str):
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(net.languages, object)
        for batch in batches:
            data, offsets = text_bytes(batch.column(text_column))
            best, score = np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1)
            for low, high in slices(offsets, 1 << 18):
                own = offsets[low : high + 1] - offsets[low]
                windows, text = byte_windows(data[offsets[low] : offsets[high]], own)
                total = np.zeros((high - low, len(names)))
                for at in range(0, len(windows), 1024):
                    np.add.at(total, text[at : at + 1024], net.probabilities(windows[at : at + 1024]))
                mean = total / np.maximum(np.bincount(text, minlength=high - low), 1)[:, None]
                best[low:high], score[low:high] = mean.argmax(1), np.minimum(mean.max(1), 1)
            unknown = batch.column(text_column).is_null().to_numpy(zero_copy_only=False)
            columns = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != text_column]
            names_out = [name for name in batch.schema.names if name != text_column]
            predicted = pa.array(np.where(unknown, UNKNOWN, names[best]).tolist(), pa.string())
            yield pa.record_batch(
                [*columns, predicted, pa.array(np.where(unknown, 0.0, score))], [*names_out, *LANGUAGE_COLUMNS]
            )

    return classify


def identify_languages(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every document.

    The whole text is read; no other column is. Texts that are null or have no
    letter get ``und`` and 0, as does every text if there is no network.
    Columns of these two names are replaced.
    """
    plain = without(docs, LANGUAGE_COLUMNS)
    if net is None:
        return plain.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    schema = plain.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    text_column = free_name(plain, "language_text")
    return plain.withColumn(text_column, readable).mapInArrow(_classify(net, text_column), schema)
