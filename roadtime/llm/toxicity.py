"""Toxicity scores from boosted trees over a few dense features of each whole text.

The features are densities of insulting words, how close they stand to a second-person
pronoun, and rates of capitals, exclamation marks and obfuscated spellings.  Scores are
calibrated by isotonic regression, so 0.5 means as likely toxic as not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadtime.llm.common import slices, stored, table

FEATURES = ["insults", "insult_density", "insult_kinds", "strongest", "addressed", "capitals", "exclamations", "obfuscated", "repeated"]
#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes".split())
#: Common English insults, known before any label is read.
INSULTS = frozenset("idiot moron stupid loser pathetic worthless trash scum disgusting clown dumb fool garbage jerk creep".split())
#: Digits and signs that stand for letters in obfuscated spellings.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
WORD = re.compile(r"[^\W\d_]+")
_CLASS = np.array([1 if 65 <= b <= 90 or 97 <= b <= 122 else 2 if chr(b) in "0123456789@$*!" else 0 for b in range(256)], np.uint8)
_TREES, _DEPTH = 20, 3


def stems(word: str) -> list[str]:
    """The whole word, marked by a final dot, and its first four, five and six letters."""
    return [word + "."] + [word[:n] for n in (4, 5, 6) if len(word) >= n]


def _stem_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 64):
        found = [sorted({s for w in set(WORD.findall(_plain(t))) for s in stems(w)}) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], names=["toxic", "stems"])


def _copies_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 64):
        keys = []
        for text in batch.column("text").to_pylist():
            words = text.lower().split() if text else []
            keys.append(min((xxhash.xxh64_intdigest(" ".join(words[k:k + 3])) >> 1 for k in range(max(1, len(words) - 2))), default=0))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], names=[*batch.schema.names, "copies_key"])


def _plain(text: str | None) -> str:
    """Lower case, with look-alike signs inside words read as letters."""
    return (text or "").lower().translate(LOOKALIKES)


class Lexicon:
    """How many toxic and other training texts hold each stem, and the weights that follow."""

    def __init__(self, counts: dict[str, tuple[int, int]], toxic: int, clean: int):
        self.counts, self.totals, self.known = counts, (toxic, clean), {}

    def weight(self, word: str, own: int | None) -> float:
        """The largest log odds of the word's stems, without the training text ``own`` itself; 0 unless clearly toxic.

        A stem's toxic texts count less their standard error, so a chance meeting in
        two or three texts weighs nothing.
        """
        best = 3.0 if word in INSULTS else 0.0
        for stem in stems(word):
            toxic, clean = self.counts.get(stem, (0, 0))
            toxic, clean = toxic - (own == 1), clean - (own == 0)
            if toxic >= 2:
                odds = math.log((toxic - math.sqrt(toxic) + 0.5) / (self.totals[0] + 1)) - math.log((max(clean, 0) + 0.5) / (self.totals[1] + 1))
                best = max(best, odds if odds >= 3 else 0.0)
        return best

    def weights(self, words: list[str], own: int | None) -> list[float]:
        if len(self.known) > 100_000:
            self.known = {}
        for word in set(words):
            if (word, own) not in self.known:
                self.known[word, own] = self.weight(word, own)
        return [self.known[w, own] for w in words]


def text_features(text: str | None, lexicon: Lexicon, own: int | None = None) -> list[float]:
    """The values of FEATURES for one whole text; all zero for a null or empty one."""
    if not text:
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode(), np.uint8)
    kind = _CLASS[raw]
    hidden = int(np.count_nonzero((kind[:-2] == 1) & (kind[1:-1] == 2) & (kind[2:] == 1)))
    words = WORD.findall(_plain(text))
    n = max(len(words), 1)
    weights = np.array(lexicon.weights(words, own))
    at = np.flatnonzero(weights)
    addressed = 0.0
    if len(at):
        you = np.array([k for k, w in enumerate(words) if w in SECOND_PERSON])
        if len(you):
            addressed = float(np.mean(1 / (1 + np.abs(at[:, None] - you[np.clip(np.searchsorted(you, at)[:, None] + [-1, 0], 0, len(you) - 1)]).min(axis=1))))
    letters = max(int(np.count_nonzero(kind == 1)), 1)
    return [float(len(at)), len(at) / n, float(len({words[k] for k in at})), float(weights.max(initial=0)), addressed,
            np.count_nonzero((raw >= 65) & (raw <= 90)) / letters, text.count("!") / n, hidden / n, 1 - len(set(words)) / n]


def _with_features(lexicon: Lexicon, schema: pa.Schema, text_at: int, own_at: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(text_at).to_pylist()
            own = batch.column(own_at).to_pylist() if own_at is not None else [None] * len(texts)
            rows = np.array([text_features(t, lexicon, y) for t, y in zip(texts, own, strict=True)])
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c) for c in rows.T)], schema=schema)

    return run


def _featured(docs: DataFrame, lexicon: Lexicon, own: str | None = None) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType(docs.schema.fields + [StructField(f"feature_{n}", DoubleType()) for n in FEATURES])
    at = docs.columns.index
    return docs.mapInArrow(_with_features(lexicon, to_arrow_schema(schema), at("text"), at(own) if own else None), schema)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


class ToxicityModel:
    """Lexicon, trees and calibration, fitted on a bounded sample of labelled documents."""

    def __init__(self, lexicon: Lexicon, trees, calibration, constant: float):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a column ``toxicity`` from 0 to 1 for each whole text; null and empty texts are scored too."""
        docs = docs.drop("toxicity")
        if self.trees is None:
            return docs.withColumn("toxicity", F.lit(self.constant))
        found = _tree_scores(self.trees, _featured(docs, self.lexicon))
        found = self.calibration.transform(found)
        return found.select(*[F.col(f"`{c}`") for c in docs.columns], F.least(F.greatest("toxicity", F.lit(0.0)), F.lit(1.0)).alias("toxicity"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"feature_{n}" for n in FEATURES], outputCol="feature_vector").transform(rows)


def _tree_scores(trees, rows: DataFrame) -> DataFrame:
    return trees.transform(_assembled(rows)).withColumn("tree_score", vector_to_array("tree_probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, stem_limit: int = 50_000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents outside the held-out fifth.

    The sample is fixed by a hash of ``doc_id``, and near copies in it count once.
    The lexicon holds the ``stem_limit`` stems found in most toxic texts; the weight
    of a stem for a training text leaves that text itself out, so features look alike
    in training and later.  Three quarters of the sample grow the trees and a quarter
    calibrates them.  Null labels are ignored and a document with several labels is
    toxic if any says so.  When one class is missing, every score is the share of
    toxic labels (0 without labels).
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` pairs of numbers are broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.mapInArrow(_copies_key, "doc_id long, text string, toxic int, copies_key long")
    rows = stored(rows.groupBy("copies_key", "toxic").agg(F.min_by("text", "doc_id").alias("text")), "labelled-sample")
    toxic, clean = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not toxic or not clean:
        return ToxicityModel(Lexicon({}, 0, 0), None, None, float(toxic > 0))
    found = rows.select("text", "toxic").mapInArrow(_stem_rows, "toxic int, stems array<string>")
    counts = (found.select("toxic", F.explode("stems").alias("stem")).groupBy("stem")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where("toxic >= 2 and toxic * 2 > clean * " + str(toxic / clean))
              .orderBy(F.desc("toxic"), "stem").limit(stem_limit).collect())
    lexicon = Lexicon({r.stem: (r.toxic, r.clean) for r in counts}, toxic, clean)
    ready = stored(_featured(rows, lexicon, own="toxic").drop("text"), "training-features")
    calibrating = F.pmod(F.xxhash64("copies_key"), F.lit(4)) == 0
    grower = GBTClassifier(featuresCol="feature_vector", labelCol="toxic", maxIter=_TREES, maxDepth=_DEPTH, seed=1, minInstancesPerNode=5,
                           predictionCol="tree_class").setProbabilityCol("tree_probability").setRawPredictionCol("tree_raw")
    trees = grower.fit(_assembled(ready.where(~calibrating)).select("feature_vector", "toxic"))
    calibration = IsotonicRegression(featuresCol="tree_score", labelCol="toxic", predictionCol="toxicity").fit(
        _tree_scores(trees, ready.where(calibrating)).select("tree_score", F.col("toxic").cast("double")))
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones outside a held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_toxicity(docs, table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
