"""Quality classifier with hierarchical empirical Bayes over sites.

A logistic model judges each text by coarse features. Its mean per host and
per section of a host are posteriors, shrunk toward the level above: a host
with few documents toward the corpus, a section toward its host. How strongly
follows from how much the levels differ. A document's score combines its own
evidence with its section's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.text_arrays import counts_between, slices, utf8, words
from fluxcast.session import stored

#: Shares of a text's bytes.
_CLASSES = {
    "upper": range(65, 91), "digit": range(48, 58), "symbol": b"#*$%&|<>{}[]=\\^~_@+/", "shout": b"!?", "stop": b".,;:", "newline": b"\n",
}
_FLAGS = np.array([np.isin(np.arange(256), list(c)) for c in _CLASSES.values()])
FEATURES = ("log_words", "word_length", *_CLASSES)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of features for each text."""
    starts, ends, first = words(data, offsets)
    count, size = np.diff(first), np.maximum(1, np.diff(offsets))
    length = np.concatenate([[0], np.cumsum(ends - starts)])
    shares = [counts_between(flags[data[: offsets[-1]]], offsets) / size for flags in _FLAGS]
    return np.column_stack([np.log1p(count), (length[first[1:]] - length[first[:-1]]) / np.maximum(1, count) / 10, *shares])


def _measured(docs: DataFrame, id_column: str, text_column: str, host: Column, section: Column) -> DataFrame:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            table = text_features(*utf8(batch.column("text")))
            flat = pa.array(table.ravel())
            features = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * len(FEATURES), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], features], ["id", "host", "section", "features"])

    plain = docs.select(F.col(id_column).alias("id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(section.cast("string"), F.lit("")).alias("section"), F.col(text_column).alias("text"))
    return plain.mapInArrow(measure, f"id {plain.schema['id'].dataType.simpleString()}, host string, section string, features array<double>")


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-3)), F.lit(1 - 1e-3))
    return F.log(p / (1 - p))


def _chance(evidence: Column) -> Column:
    return 1 / (1 + F.exp(-evidence))


def fit_text_model(measured: DataFrame, labels: DataFrame) -> Column:
    """Log odds of good quality from a text's features, fitted on all labelled documents.

    `labels` has columns id and good (0 or 1). With labels of one kind only,
    every text gets that kind's odds.
    """
    known = stored(measured.join(labels.where("id is not null and good is not null"), "id").select(array_to_vector("features").alias("features"), F.col("good").cast("double").alias("label")), "labelled")
    total, good = known.agg(F.count("*"), F.sum("label")).first()
    if not total or good in (0, total):
        return F.lit(0.0 if not total else 6.0 if good else -6.0)
    model = LogisticRegression(maxIter=50, regParam=1e-3).fit(known)
    terms = (F.element_at("features", i + 1) * float(w) for i, w in enumerate(model.coefficients))
    return sum(terms, F.lit(float(model.intercept)))


def _shrunk(groups: DataFrame, above: str) -> Column:
    """Each group's mean, moved toward the level above as far as its size and the groups' spread ask.

    `groups` has n, mean and within (the variance inside the group).
    """
    within, spread, count = groups.agg(
        F.sum(F.col("n") * F.col("within")) / F.sum("n"), F.sum(F.col("n") * F.pow(F.col("mean") - F.col(above), 2)) / F.sum("n"), F.count("*") / F.sum("n")
    ).first()
    between = max((spread or 0) - (within or 0) * float(count or 0), 1e-6)
    weight = F.col("n") / (F.col("n") + max(within or 0, 1e-6) / between)
    return weight * F.col("mean") + (1 - weight) * F.col(above)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", host: Column | None = None, section: Column | None = None, least: float = 0.5,
) -> DataFrame:
    """One row per document: text_quality, site_quality, quality (0 to 1) and kept.

    Null texts count as empty; documents without a host or section form one.
    Every row is a document of its own, also if its id repeats. Other columns
    are ignored.
    """
    host = F.col("source") if host is None else host
    section = F.col("lang") if section is None else section
    measured = stored(_measured(docs, id_column, text_column, host, section), "features")
    judged = measured.select("id", "host", "section", _chance(fit_text_model(measured, labels)).alias("text_quality"))
    sections = stored(judged.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum("text_quality").alias("sum"), F.sum(F.pow("text_quality", F.lit(2))).alias("squares")), "sections")
    overall = sections.agg(F.sum("sum") / F.sum("n")).first()[0] or 0.5
    mean, within = F.col("sum") / F.col("n"), F.greatest(F.lit(0.0), F.col("squares") / F.col("n") - F.pow(F.col("sum") / F.col("n"), 2))
    hosts = sections.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "sum", "squares"))).withColumns({"mean": mean, "within": within, "corpus": F.lit(overall)})
    hosts = hosts.select("host", _shrunk(hosts, "corpus").alias("host_quality"))
    parts = sections.withColumns({"mean": mean, "within": within}).join(hosts, "host")
    sites = stored(parts.select("host", "section", _shrunk(parts, "host_quality").alias("site_quality")), "sites")
    quality = _chance(_logit(F.col("text_quality")) + _logit(F.col("site_quality")) - _logit(F.lit(overall)))
    return judged.join(sites, ["host", "section"]).select(F.col("id").alias(id_column), "text_quality", "site_quality", quality.alias("quality")).withColumn("kept", F.col("quality") >= least)


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the corpus; the language stands for the section of a source."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
