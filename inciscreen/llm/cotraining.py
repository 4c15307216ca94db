"""Document quality by co-training two classifiers.

One classifier sees only what the text is made of, the other only what is known
about the page: its source, language and length. In each round either one scores all
unlabelled documents and labels those it is surest of, and the other learns from
them. The two
final scores are calibrated and combined on labelled documents that neither was
trained on, and all documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inciscreen.llm.common import broadcast_small, slices
from inciscreen.settings import materialize, spread

#: Most labelled documents, and most documents labelled by the other classifier, that one is fitted on.
SAMPLE = 20_000
ROUNDS = 2
#: Partitions of the training sample. It is small, and every step of a fit is a job over all of them.
TRAINING_PARTITIONS = 8
#: Share of the unlabelled documents that either classifier labels in a round.
CONFIDENT_SHARE = 0.1
VIEWS = ("text", "page")
_LINE, _SPACE = 10, 32


def content_features(texts: list[bytes]) -> np.ndarray:
    """Square roots of the shares of the 128 ASCII characters and of all others,
    then logs of the mean word and line lengths. An empty text has zeros only."""
    out = np.zeros((len(texts), 131))
    for row, text in enumerate(texts):
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        if total := counts.sum():
            out[row, :128] = np.sqrt(counts[:128] / total)
            out[row, 128] = np.sqrt(counts[128:].sum() / total)
            out[row, 129] = np.log(total / (counts[_SPACE] + counts[_LINE] + 1))
            out[row, 130] = np.log(total / (counts[_LINE] + 1))
    return out


def views(docs: DataFrame) -> DataFrame:
    """(doc_id, text_view, page_view) of every document, as vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4):
            features = content_features([(t or "").encode() for t in batch.column(4).to_pylist()])
            offsets = pa.array(np.arange(len(batch) + 1) * features.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.ListArray.from_arrays(offsets, pa.array(features.ravel()))], [*batch.schema.names[:4], "content"])

    length = F.floor(F.log2(F.length(F.coalesce("text", F.lit(""))) + 1)).cast("string")
    rows = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), length.alias("length"), "text"))
    rows = rows.mapInArrow(run, "doc_id long, source string, lang string, length string, content array<double>")
    hashed = FeatureHasher(inputCols=["source", "lang", "length"], outputCol="page_view", numFeatures=256).transform(rows)
    return hashed.select("doc_id", array_to_vector("content").alias("text_view"), "page_view")


def _fit(rows: DataFrame, features: str, label: str):
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=1e-3, maxIter=30, rawPredictionCol="raw", probabilityCol="chance", predictionCol="guess").fit(rows)


def _margin(model, rows: DataFrame, view: str) -> DataFrame:
    """`rows` with the classifier's log-odds of good quality."""
    return model.transform(rows).withColumn(f"{view}_margin", vector_to_array("raw")[1]).drop("raw", "chance", "guess")


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = ROUNDS) -> DataFrame:
    """Chance that each row of `docs` (doc_id, text, source, lang) is of good quality.

    `labels` has doc_id and quality (1 good, 0 bad; nulls are ignored; if an id has
    several, the lowest holds). A classifier is fitted on at most about `sample`
    labelled documents and as many that the other one labelled, picked by hash; which
    documents are surest is told from all of them, and every document is scored.

    Returns doc_id, text_score, page_score (either view alone), quality (both
    combined) and kept (quality of one half or more). Nulls in any column and empty
    texts are scored like other values; repeated rows are scored alike; other columns
    are ignored. If no document has either of the labels, as in an empty table, the
    scores are null and all rows are kept."""
    marks = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("marked")).agg(F.min("quality").cast("double").alias("label"))
    rows = views(docs)
    rows = materialize(rows.join(broadcast_small(materialize(marks)), F.col("doc_id") == F.col("marked"), "left").drop("marked"))
    total, labelled, good = rows.agg(F.count("*"), F.count("label"), F.count_if(F.col("label") == 1)).first()
    if good in (0, labelled):
        nothing = F.lit(None).cast("double")
        return rows.select("doc_id", nothing.alias("text_score"), nothing.alias("page_score"), nothing.alias("quality"), F.lit(True).alias("kept"))

    def picked(some: DataFrame, count: float) -> DataFrame:
        share = min(1.0, sample / max(1.0, count))
        return materialize(some.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).repartition(TRAINING_PARTITIONS))

    known = picked(rows.where("label is not null"), labelled)
    # a third of the labelled documents is kept for calibration
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    own = known.where(~F.coalesce(held, F.lit(False)))
    if own.select("label").distinct().count() < 2:
        own = known
    models = {v: _fit(own, f"{v}_view", "label") for v in VIEWS}
    free = rows.where("label is null")
    for _ in range(rounds if total > labelled else 0):
        for view, other in (VIEWS, VIEWS[::-1]):
            scored = _margin(models[view], free, view)
            low, high = scored.approxQuantile(f"{view}_margin", [CONFIDENT_SHARE / 2, 1 - CONFIDENT_SHARE / 2], 0.005)
            margin = F.col(f"{view}_margin")
            guess = F.when((margin <= low) & (margin < 0), 0.0).when((margin >= high) & (margin > 0), 1.0)
            sure = scored.withColumn("label", guess).where("label is not null").select(*rows.columns)
            models[other] = _fit(own.union(picked(sure, CONFIDENT_SHARE * (total - labelled))), f"{other}_view", "label")
    both = VectorAssembler(inputCols=[f"{v}_margin" for v in VIEWS], outputCol="margins")
    score = lambda some: both.transform(_margin(models["page"], _margin(models["text"], some, "text"), "page"))
    calibrated = known.where(held)
    if calibrated.select("label").distinct().count() < 2:
        calibrated = known
    final = _fit(score(calibrated), "margins", "label")
    chance = lambda v: 1 / (1 + F.exp(-F.col(f"{v}_margin")))
    out = _margin(final, score(rows), "both")
    return out.select("doc_id", chance("text").alias("text_score"), chance("page").alias("page_score"), chance("both").alias("quality"), (F.col("both_margin") >= 0).alias("kept"))
