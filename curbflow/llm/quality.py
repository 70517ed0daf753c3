"""Document quality scoring from text features and site-level priors, using hierarchical empirical Bayes.

A logistic regression on text statistics gives the evidence: the log-likelihood ratio of high to low quality.
It updates a prior estimated from the other documents on the same site. A path's rate of high-quality documents is
shrunk towards its host's, and the host's towards the corpus's. The shrinkage strength is estimated from all documents
by comparing between-site and within-site variance: the fewer documents a site has, and the less sites differ, the less
weight its own mean gets.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    struct,
    tanh,
    when,
    xxhash64,
)

from curbflow.llm.urls import extract_host, extract_section
from curbflow.llm.words import NON_BLANK, TokenizedTexts, map_texts
from curbflow.llm.workspace import Store, workspace
from curbflow.storage import stored

MAX_TRAINING_ROWS = 50_000

# Clip priors away from 0 and 1 so that a document's text evidence can always outweigh its site's prior.
_MIN_PRIOR = 0.01
_RIDGE_PENALTY = 1.0
# Each feature's effect is piecewise linear between these training quantiles, and constant beyond the outer ones.
_KNOTS = (0.0, 0.05, 0.5, 0.95, 1.0)

# ASCII character classes whose relative frequencies in a text are used as features.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)


def url_levels(url_col: str = "url") -> tuple[Column, Column]:
    """Return the host and top-level directory of a URL column, for use as `levels`."""
    return extract_host(col(url_col)), extract_section(col(url_col))


def rate_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    *,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each (`doc_id`, `text`) row, returning its `evidence`, site `prior`, posterior `score` and `keep` flag.

    `levels` identify a document's site from coarse to fine, such as host and path. `labels` give a `quality` of 0 or 1
    for some ids. They are used only to fit the text model, on at most `max_training_rows` rows sampled by id hash.
    Site statistics cover every document. `keep` is true when the score is at least `threshold`.

    A null or wordless text has null evidence and prior, and scores 0. Null is treated as a regular site, and texts are
    not truncated. Null labels are ignored, and conflicting ones averaged. Without any labels every text scores 0.5.
    Duplicate rows are preserved, empty input returns no rows, and extra columns are ignored.
    """
    with workspace(docs.sparkSession) as store:
        doc_features = store(docs.select("doc_id", *_site_and_feature_columns(levels)))
        scored = _fit_quality_model(
            doc_features, labels, len(levels), max_training_rows, store
        ).applied(doc_features)
        return stored(
            scored.select(
                "doc_id",
                "evidence",
                "prior",
                "score",
                (col("score") >= threshold).alias("keep"),
            )
        )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    *,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows that `rate_quality` flags as `keep`, with all their original columns.

    Text features are computed twice, which is cheaper than shuffling the texts to join them to their scores.
    """
    with workspace(docs.sparkSession) as store:
        doc_features = store(docs.select("doc_id", *_site_and_feature_columns(levels)))
        model = _fit_quality_model(
            doc_features, labels, len(levels), max_training_rows, store
        )
    scored = model.applied(
        docs.select(struct("*").alias("columns"), *_site_and_feature_columns(levels))
    )
    return scored.filter(col("score") >= threshold).select("columns.*")


@dataclass(frozen=True)
class _QualityModel:
    """A fitted text model and site statistics. A document's leave-one-out prior is `pooled - own_share * belief`."""

    evidence: Column
    belief: Column
    sites: DataFrame

    def applied(self, doc_features: DataFrame) -> DataFrame:
        prior = least(
            greatest(expr("pooled - own_share * belief"), lit(_MIN_PRIOR)),
            lit(1 - _MIN_PRIOR),
        )
        score = _sigmoid(col("evidence") + log(col("prior") / (1 - col("prior"))))
        return (
            doc_features.withColumn("evidence", self.evidence)
            .withColumn("belief", self.belief)
            .join(self.sites, "site", "left")
            .withColumn("prior", when(isnotnull("belief"), prior))
            .withColumn("score", coalesce(score, lit(0.0)))
        )


def _site_and_feature_columns(levels: Sequence[Column | str]) -> tuple[Column, Column]:
    site = array(
        *(
            (col(level) if isinstance(level, str) else level).cast("string")
            for level in levels
        )
    )
    features = map_texts(col("text"), _extract_text_features, pa.list_(pa.float32()))
    return site.cast("array<string>").alias("site"), features.alias("features")


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _fit_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    num_levels: int,
    max_training_rows: int,
    store: Store,
) -> _QualityModel:
    """Fit the text model, then shrink each site's mean probability towards its parent's, from the corpus level down."""
    evidence, base_log_odds = _fit_text_model(doc_features, labels, max_training_rows)
    evidence = when(isnotnull("features"), evidence)
    probability = _sigmoid(col("evidence") + base_log_odds)
    predictions = (
        doc_features.withColumn("evidence", evidence)
        .select("site", probability.alias("total"))
        .dropna()
    )
    sums = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    site_stats = store(
        predictions.selectExpr("*", "1 AS n", "total * total AS squares")
        .groupBy("site")
        .agg(*sums)
    )
    n, total, _ = site_stats.agg(*sums).first()
    sites = site_stats.select(
        "site",
        lit(total / n if n else 0.5).alias("pooled"),
        lit(0.0).alias("own_share"),
    )
    for level in range(1, num_levels + 1):
        group_key = F.slice("site", 1, level).alias("group")
        group_stats = store(site_stats.groupBy(group_key).agg(*sums))
        weight = _estimate_document_weight(group_stats, level)
        total_weight = 1 + weight * (col("n") - 1)
        sites = sites.select("*", group_key).join(group_stats, "group")
        sites = sites.select(
            "site",
            ((col("pooled") + weight * col("total")) / total_weight).alias("pooled"),
            ((col("own_share") + weight) / total_weight).alias("own_share"),
        )
    return _QualityModel(evidence, probability, stored(sites))


def _estimate_document_weight(group_stats: DataFrame, level: int) -> float:
    """Estimate a document's weight relative to the parent mean, as the ratio of between- to within-group variance.

    Both variances use the method of moments for unequal group sizes. The inverse is the strength of the beta prior.
    """
    parent_stats = group_stats.groupBy(F.slice("group", 1, level - 1)).agg(
        expr("count(*) - 1 AS between_freedom"),
        expr(
            "sum(total * total / n) - sum(total) * sum(total) / sum(n) AS between_squares"
        ),
        expr("sum(n - 1) AS within_freedom"),
        expr("sum(squares - total * total / n) AS within_squares"),
        expr("sum(n) - sum(double(n) * n) / sum(n) AS spread"),
    )
    dof_between, ss_between, dof_within, ss_within, size_factor = parent_stats.agg(
        *map(F.sum, parent_stats.columns[1:])
    ).first()
    if not dof_between or not dof_within:
        return 0.0
    within_variance = max(ss_within / dof_within, 1e-4)
    return (
        max(ss_between - dof_between * within_variance, 0.0)
        / size_factor
        / within_variance
    )


def _fit_text_model(
    doc_features: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[Column, float]:
    """Return the fitted log-likelihood ratio as an expression over `features`, and the training sample's base log odds."""
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("good"))
        .dropna()
    )
    sample = (
        doc_features.filter(col("features").isNotNull())
        .join(mean_labels.orderBy(xxhash64("doc_id")).limit(max_rows), "doc_id")
        .orderBy("doc_id", "features")
        .limit(max_rows)
        .select("features", "good")
        .toArrow()
    )
    if not sample.num_rows:
        return lit(0.0), 0.0
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
        .astype(float)
    )
    targets = sample["good"].to_numpy()
    base_log_odds = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))

    knots = np.quantile(features, _KNOTS, axis=0)
    intervals, columns = np.nonzero(np.diff(knots, axis=0) > 1e-9)
    lows = knots[intervals, columns]
    widths = knots[intervals + 1, columns] - knots[intervals, columns]
    basis = np.clip((features[:, columns] - lows) / widths, 0, 1)
    means = basis.mean(axis=0)
    scales = basis.std(axis=0)
    weights = _fit_logistic_regression(
        np.column_stack([np.ones(len(targets)), (basis - means) / scales]),
        targets,
        base_log_odds,
    )
    slopes = weights[1:] / scales
    terms = (
        f"{slope:.17e} * least(greatest((features[{column}] - {low:.17e}) / {width:.17e}, 0), 1)"
        for slope, column, low, width in zip(slopes, columns, lows, widths)
    )
    return (
        expr(" + ".join([f"{weights[0] - slopes @ means:.17e}", *terms])),
        base_log_odds,
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, offset: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method with a capped step size."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        probabilities = (1 + np.tanh((inputs @ weights + offset) / 2)) / 2
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probabilities) - _RIDGE_PENALTY * weights
        )
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _extract_text_features(texts: list[bytes]) -> list[np.ndarray | None]:
    """Extract language-independent character, word length and repetition features from each text."""
    words = TokenizedTexts(texts, NON_BLANK)
    counts = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts

    def average_per_word(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)) / counts

    columns = [np.log(counts), np.log1p(average_per_word(words.owner, lengths))]
    columns += [
        average_per_word(words.owner[mask])
        for mask in (lengths == 1, lengths <= 3, lengths > 20)
    ]
    for ngram_size, hashes in words.windows(3):
        text_indices = words.owner[: len(hashes)]
        ngram_keys = np.sort(
            (text_indices.astype(np.uint64) << 40 | hashes >> 24)[
                text_indices == words.owner[ngram_size - 1 :]
            ]
        )
        columns.append(
            average_per_word(
                (ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> 40).astype(
                    np.int64
                )
            )
        )
    classes_by_text = [text.translate(_BYTE_TO_CLASS) for text in texts]
    columns += [
        [classes.count(class_id) / (len(classes) or 1) for classes in classes_by_text]
        for class_id in range(1, len(_CHAR_CLASSES) + 1)
    ]
    return [
        row if count else None
        for row, count in zip(np.column_stack(columns).astype(np.float32), words.counts)
    ]
