"""Sampling rates that bring a corpus to target shares of domains."""

from __future__ import annotations

import itertools
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize

FEATURES = 1 << 14
STEPS_BETWEEN_SAVES = 25


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def domain_classifier(
    labelled: DataFrame, text_col: str, label_col: str, domains: list[str], most_labelled: int
) -> tuple[PipelineModel, list[str]] | None:
    """A naive Bayes model of hashed words, and the domains it knows; None without any labelled row.

    It is fitted on about ``most_labelled`` rows at most, picked by a hash of
    the text, so that the fit costs the same for any corpus.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("domain"))
    rows = rows.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    counts = dict(rows.groupBy("domain").count().collect())
    known = [d for d in domains if d in counts]
    if not known:
        return None
    part = math.ceil(sum(counts.values()) / most_labelled)
    label = (F.array_position(F.lit(known), F.col("domain")) - 1).cast("double")
    # Rare domains are taken whole.
    rare = [d for d in known if counts[d] * len(known) <= most_labelled]
    sample = rows.where(F.col("domain").isin(rare) | (F.pmod(F.xxhash64("text"), F.lit(part)) == 0))
    sample = sample.select(_tokens(F.col("text")).alias("_tokens"), label.alias("_label"))
    hashed = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES)
    model = NaiveBayes(featuresCol="_features", labelCol="_label", probabilityCol="_posterior").fit(hashed.transform(sample))
    return PipelineModel([hashed, model]), known


def fit_rates(rows: DataFrame, weights: list[float], tolerance: float) -> DataFrame:
    """Adds ``rate`` to rows of ``n_tokens`` and ``posterior``, an array with one share per domain.

    Projected gradient descent finds the rates.  Each step sums one number per
    domain over all rows; with the error scaled by a domain's tokens, a step
    size of 1 never overshoots.  Rates depend on the posteriors and on the sums
    alone, so they are an expression, saved only now and then to keep it short.

    It ends when every domain is within ``tolerance`` of its target, as a share
    of the domain's tokens, or when a step moves none by a hundredth of that:
    the targets then cannot be met, and the rates are as near as they get.
    """
    shares = [F.col("posterior")[i] for i in range(len(weights))]
    held = [F.sum(F.col("n_tokens") * p) for p in shares]
    *present, total = rows.agg(*held, F.sum("n_tokens")).first()
    wanted = [w / sum(weights) * (total or 0) for w in weights]
    rate, before = F.lit(1.0), None
    for step in itertools.count(1):
        now = rows.agg(*(F.sum(rate * F.col("n_tokens") * p) for p in shares)).first()
        errors = [(x - w) / n if n else 0.0 for x, w, n in zip(now, wanted, present, strict=True)]
        moved = before is None or any(abs(a - b) > tolerance / 100 for a, b in zip(errors, before, strict=True))
        if max(map(abs, errors)) <= tolerance or not moved:
            return rows.withColumn("rate", rate)
        change = sum((p * e for p, e in zip(shares, errors, strict=True)), F.lit(0.0))
        rate, before = F.greatest(F.lit(0.0), rate - change), errors
        if step % STEPS_BETWEEN_SAVES == 0:
            rows, rate = materialize(rows.withColumn("rate", rate)), F.col("rate")


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    text_col: str = "text",
    label_col: str = "domain",
    keep_text: bool = False,
    most_labelled: int = 20_000,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Adds ``mix``: tokens, domain posteriors (in the order of ``targets``) and ``rate`` of each document.

    Rates say how often to sample a document.  They are the non-negative ones,
    nearest to 1, with which the expected tokens of each domain come closest to
    its share of all tokens, counting a document to every domain by its posterior.

    A text without words has rate 1 or its domain's; a domain without labelled
    rows has posterior 0 everywhere and cannot be met.  Without any labelled
    row all rates are 1.  Rows and columns stay, but ``text_col`` goes unless
    ``keep_text``, and a column named ``mix`` is replaced.
    """
    domains = list(targets)
    kept = [c for c in docs.columns if c != "mix" and (keep_text or c != text_col)]
    rows = docs.select(F.struct(*kept).alias("_row"), _tokens(F.col(text_col)).alias("_tokens"))
    n_tokens = F.size("_tokens").cast("long").alias("n_tokens")
    fitted = domain_classifier(labelled, text_col, label_col, domains, most_labelled)
    if fitted is None:
        posterior, known = F.lit([0.0] * len(domains)), []
    else:
        model, known = fitted
        rows, found = model.transform(rows), vector_to_array("_posterior")
        posterior = F.array(*(found[known.index(d)] if d in known else F.lit(0.0) for d in domains))
    rows = materialize(rows.select("_row", n_tokens, posterior.alias("posterior")))
    rated = fit_rates(rows, list(targets.values()), tolerance)
    return rated.select("_row.*", F.struct("n_tokens", "posterior", "rate").alias("mix"))
