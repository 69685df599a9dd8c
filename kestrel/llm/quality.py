"""Scores documents for quality with a classifier trained on labelled documents.

Statistics of a text (lengths, shares of kinds of characters, repetition) are mapped to
random Fourier features, which approximate a Gaussian kernel. Each task sums its part of
the normal equations, the sums give the ridge weights, and isotonic regression on rows
left out of that fit turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kestrel.functions.hashing import keyed_unit_hash
from kestrel.llm.frames import field_type, slices, texts, written

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, list(b".,;:'\"-()")),
    "mark": np.isin(_BYTES, list(b"!?")),
    "symbol": np.isin(_BYTES, list(b"#*$%&|<>=+/\\^~_@[]{}")),
    "line": _BYTES == 10,
}
STATISTICS = ["log_words", "word_length", "distinct_words", "stutter", "copied_lines", *_KINDS]


def statistics(text: str) -> list[float]:
    """The numbers that describe a text, in the order of ``STATISTICS``; all 0 for an empty one."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, lines = len(words), raw.split(b"\n")
    return [
        np.log(n),
        min(sum(map(len, words)) / n, 50.0),
        len(set(words)) / n**0.8,  # a longer text has more repeated words
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        *(float(counts[kind].sum()) / len(raw) for kind in _KINDS.values()),
    ]


def text_statistics(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) of every text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held in slices(batches):
            values = pa.array([statistics(text) for text in held], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([ids, values], names=["id", "statistics"])

    source = texts(df, id_col, text_col)
    return source.mapInArrow(read, f"id {field_type(source, 'id')}, statistics array<double>")


@dataclass
class QualityModel:
    """Turns statistics into scores between 0 and 1."""

    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores at which the calibrated score rises
    values: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        near = np.clip((rows - self.center) / self.scale, -8, 8)
        waves = np.cos(near @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(rows), 1))])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.steps, self.values)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing function of ``raw`` nearest to ``labels``: block centres and values."""
    order = np.argsort(raw, kind="stable")
    blocks: list[list[float]] = []  # sum of raw, sum of labels, rows
    for x, y in zip(raw[order].tolist(), labels[order].tolist(), strict=True):
        blocks.append([x, y, 1.0])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit_quality(labelled: DataFrame, fit_rows: int = 200_000, waves: int = 256, width: float = 3.0, ridge: float = 1e-3) -> QualityModel:
    """Fit on ``labelled`` (id, statistics, label 0 or 1).

    Of more than ``fit_rows`` rows a share is used, chosen by a hash of the id. A fifth of the
    rows used is left to calibration. Rows with a null are passed over; without any row, all
    scores are 0.5.
    """
    labelled = labelled.dropna()
    share = min(1.0, fit_rows / max(1, labelled.count()))
    used = labelled.filter(keyed_unit_hash(F.col("id"), 1) < share).withColumn("part", keyed_unit_hash(F.col("id"), 2))
    size = len(STATISTICS)
    moments = used.agg(
        *[F.avg(F.col("statistics")[k]) for k in range(size)], *[F.stddev_pop(F.col("statistics")[k]) for k in range(size)]
    ).first()
    numbers = np.array([x or 0.0 for x in moments])
    chance = np.random.default_rng(7)
    model = QualityModel(
        numbers[:size],
        np.maximum(numbers[size:], 1e-3),
        chance.normal(0, 1 / width, (size, waves)),
        chance.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1),
        np.zeros(1),
        np.full(1, 0.5),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            rows = model.features(_matrix(batch.column(0)))
            total += rows.T @ np.column_stack([rows, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    # A fixed number of tasks sums the equations, so the driver gets as much at any size.
    fitted = used.filter("part >= 0.2").select("statistics", F.col("label").cast("double")).repartition(8)
    sums = [np.frombuffer(r.sums).reshape(waves + 1, -1) for r in fitted.mapInArrow(equations, "sums binary").collect()]
    total = np.sum([np.zeros((waves + 1, waves + 2)), *sums], axis=0)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * max(1.0, total[-1, -2]) / waves * np.eye(waves + 1), total[:, -1])
    left = used.filter("part < 0.2").select("statistics", F.col("label").cast("double")).toArrow()
    if len(left):
        raw = model.features(_matrix(left.column(0).combine_chunks())) @ model.weights
        model.steps, model.values = isotonic(raw, left.column(1).to_numpy())
    return model


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """(id, score) for rows of ``text_statistics``; a higher score means that label 1 is likelier."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.scores(_matrix(batch.column(1))))], names=["id", "score"]
            )

    kind = field_type(described, "id")
    return described.select("id", "statistics").mapInArrow(read, f"id {kind}, score double")


def quality_scores(
    df: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id column, ``score``) of every document, learnt from those with a row in ``labels``.

    Null texts count as empty and have a score too. Only the text enters a score.
    """
    described = written(text_statistics(df, id_col, text_col), "text_statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    return score_quality(described, fit_quality(described.join(known, "id"))).withColumnRenamed("id", id_col)
