"""Quality classifier by co-training on two views: a document's text and its metadata."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlayers.storage import stored


VIEWS = ("text", "metadata")
ROUNDS = 3
CONFIDENT = 0.95
# Share of the unlabelled documents that a view may label in a round.
PSEUDO_SHARE = 0.1
SOURCE_SLOTS = 32

_UPPER, _DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
_MARKS, _SYMBOLS = b".,;:!?'\"()-", b"#*$%&|<>@=_/\\{}[]~^+"


def text_view(text: str) -> list[float]:
    """Shares and lengths that describe how ``text`` is written, over all of it."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    kinds = [1 - len(data.translate(None, kind)) / size for kind in (_UPPER, _DIGITS, _MARKS, _SYMBOLS)]
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    distinct = len(set(words))
    short = sum(len(w) < 4 for w in words) / n
    ended = data.count(b". ") + data.count(b".\n") + data.count(b", ")
    return [
        *kinds,
        *(k > 0.08 for k in kinds),
        repeats,
        short,
        distinct / n,
        np.log1p(distinct),
        np.log1p(len(words)),
        min(size / n, 40.0),
        ended / n,
        min(data.count(b"\n") / n, 2.0),
        min(data.count(b"!") / n, 2.0),
    ]


def metadata_view(source: str | None, lang: str | None, n_chars: float | None) -> list[float]:
    """Features of a page's source, language and stated length; nulls have their own."""
    slots = np.zeros(SOURCE_SLOTS + 8)
    slots[xxhash.xxh32_intdigest(f"s{source}") % SOURCE_SLOTS] = 1
    slots[SOURCE_SLOTS + xxhash.xxh32_intdigest(f"l{lang}") % 8] = 1
    known = n_chars is not None and n_chars == n_chars
    length = np.log1p(max(float(n_chars), 0.0)) if known else 0.0
    return [*slots, length, length**2 / 10, float(not known)]


@dataclass
class View:
    """Logistic regression on one view; ``slope`` and ``shift`` make its log-odds true odds."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.slope * (x @ self.weights + self.intercept) + self.shift


@dataclass
class QualityModel:
    """Two calibrated views and the log-odds of good quality among the labels."""

    text: View | None
    metadata: View | None
    prior: float

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Chance of good quality: both views' evidence adds to the prior's."""
        if self.text is None:
            return np.full(len(text), 1 / (1 + np.exp(-self.prior)))
        odds = self.text.log_odds(text) + self.metadata.log_odds(metadata) - self.prior
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


TEXT_WIDTH, METADATA_WIDTH = len(text_view("")), len(metadata_view(None, None, None))


def _views(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    texts = np.array([text_view(t or "") for t in text], dtype=float)
    metadata = np.array([metadata_view(*m) for m in zip(source, lang, n_chars)], dtype=float)
    return texts.reshape(-1, TEXT_WIDTH), metadata.reshape(-1, METADATA_WIDTH)


def _inputs(docs: DataFrame, text_col: str) -> list:
    texts = [F.col(name).cast("string").alias(kind) for name, kind in ((text_col, "text"), ("source", "source"), ("lang", "lang"))]
    return [*texts, F.col("n_chars").cast("double").alias("n_chars")]


def document_views(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Both views of every document as vectors, with its label (null if it has none) and
    whether it is held back to calibrate, as every fifth labelled document is."""

    @F.pandas_udf("struct<text: array<double>, metadata: array<double>>")
    def views(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        texts, metadata = _views(text, source, lang, n_chars)
        return pd.DataFrame({"text": list(texts), "metadata": list(metadata)})

    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("double").alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), views(*_inputs(docs, text_col)).alias("v")).join(known, "id", "left")
    held = F.col("label").isNotNull() & (F.pmod(F.xxhash64(F.lit("held"), "id"), F.lit(5)) == 0)
    vectors = [array_to_vector(F.col("v").getField(name)).alias(name) for name in ("text", "metadata")]
    return rows.select("label", held.alias("held"), *vectors)


def _regression(rows: DataFrame, view: str, penalty: float) -> LogisticRegressionModel:
    """Fitted to the columns ``view``, ``label`` and ``weight``."""
    fit = LogisticRegression(featuresCol=view, weightCol="weight", regParam=penalty, maxIter=30, tol=1e-5)
    return fit.fit(rows.select(view, "label", "weight"))


def _chance(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``p``, the model's chance that a document is good."""
    return model.transform(rows).withColumn("p", vector_to_array("probability")[1])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Fits the classifier on all documents, with labels (1: good, 0: bad) and without.

    Each view is fitted to the labelled documents. Then, in each of ``ROUNDS`` rounds, each
    view labels those of all other documents that it is most sure of, and the other view learns from them.
    However many they are, they weigh half as much as the labelled ones. At last both views are
    calibrated on labelled documents held back. Without labels of both kinds the model only knows the prior.

    Rows of ``labels`` without an id or a label are skipped; of repeated ids the
    smallest label counts. Documents need the columns source, lang and n_chars; those without
    an id have no label. The views are stored once, in vectors of fixed length.
    """
    rows = stored(document_views(docs, labels, id_col, text_col, label_col), "quality_views")
    taught, held, others = rows.where("label is not null and not held"), rows.where("held"), rows.where("label is null")
    counts = rows.groupBy("held", (F.col("label") > 0.5).alias("good")).count().collect()
    n = {(r.held, r.good): r["count"] for r in counts}
    good, bad = (n.get((False, kind), 0) + n.get((True, kind), 0) for kind in (True, False))
    prior = float(np.log((good + 1) / (bad + 1))) if good + bad else 30.0
    labelled, unlabelled = n.get((False, True), 0) + n.get((False, False), 0), n.get((False, None), 0)
    if min(n.get((False, True), 0), n.get((False, False), 0)) < 2:
        return QualityModel(None, None, prior)

    taught = taught.withColumn("weight", F.lit(1.0))
    penalty = 1 / labelled
    models = {view: _regression(taught, view, penalty) for view in VIEWS}
    for _ in range(ROUNDS if unlabelled else 0):
        lessons = {}
        for view, model in models.items():
            sure = _chance(model, others).withColumn("sure", F.abs(F.col("p") - 0.5))
            cut = sure.agg(F.percentile_approx("sure", 1 - PSEUDO_SHARE)).first()[0]
            sure = sure.where(F.col("sure") >= max(cut, CONFIDENT - 0.5))
            weight = min(1.0, labelled / (2 * PSEUDO_SHARE * unlabelled))
            lessons[view] = sure.select(*VIEWS, (F.col("p") > 0.5).cast("double").alias("label"), F.lit(weight).alias("weight"))
        text, metadata = VIEWS
        models = {
            view: _regression(taught.select(*VIEWS, "label", "weight").union(lessons[teacher]), view, penalty)
            for view, teacher in ((text, metadata), (metadata, text))
        }
    both_held = min(n.get((True, True), 0), n.get((True, False), 0)) > 0
    return QualityModel(*[_calibrated(models[view], held if both_held else None) for view in VIEWS], prior)


def _calibrated(model: LogisticRegressionModel, held: DataFrame | None) -> View:
    """The model's numbers, rounded so that the order in which tasks end doesn't show."""
    view = View(np.round(model.coefficients.toArray(), 6), round(model.intercept, 6))
    if held is not None:
        odds = array_to_vector(F.array(vector_to_array("rawPrediction")[1])).alias("odds")
        scale = _regression(model.transform(held).select(odds, "label", F.lit(1.0).alias("weight")), "odds", 0.001)
        view.slope, view.shift = round(float(scale.coefficients[0]), 6), round(scale.intercept, 6)
    return view


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with ``score_col``, the model's chance that a document is good.

    Null texts count as empty; null metadata has its own features. An older column of
    that name is replaced."""

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series(model.probability(*_views(text, source, lang, n_chars)))

    return docs.withColumn(score_col, score(*_inputs(docs, text_col)))
