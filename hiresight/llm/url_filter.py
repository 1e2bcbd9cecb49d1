"""Allowing or blocking web addresses by rules and, where none fits, by their look.

The look is judged by a logistic regression on hashed character n-grams of host and path, which
learns from a small table of labelled addresses. All steps are Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4)
BUCKETS = 1 << 15


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        below = F.col("host").endswith("." + self.host)
        return ((F.col("host") == self.host) | below) & F.col("path").startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in small ASCII letters, and then the path.

    Both are empty for a null address and for one without ``://``.
    """
    after = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(after, "^([^/?#]*)", 1)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, letters.upper(), letters), F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def _features(urls: DataFrame) -> DataFrame:
    """``urls`` with ``features``: how often each hashed n-gram occurs in host and path."""
    look = F.concat(F.lit("^"), F.col("host"), F.col("path"), F.lit("$"))
    # An empty match before every character leaves the n-gram that follows in the group.
    grams = [F.regexp_extract_all(look, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAMS]
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS)
    return hashed.transform(urls.withColumn("grams", F.concat(*grams))).drop("grams")


def fit_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> LogisticRegressionModel | None:
    """Learn from ``labelled`` which addresses to block; both labels weigh the same in total.

    Rows without an address or label are ignored. The table should be small, some thousands of
    rows. Without usable rows there is no model, and with a single label the model gives it
    always.
    """
    host, path = host_and_path(F.col(url_col))
    rows = labelled.dropna(subset=[url_col, label_col]).select(
        host.alias("host"), path.alias("path"), F.col(label_col).cast("double").alias("label")
    )
    counts = dict(rows.groupBy("label").count().collect())
    if not counts:
        return None
    weights = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, 1.0 / n)])
    weighted = _features(rows).withColumn("weight", weights[F.col("label")])
    return LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(weighted)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: LogisticRegressionModel | None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``verdict`` is ``allow`` or ``block``. Of the rules that fit, the longest in host and path
    together decides, of equally long ones the one with the longer host, then the earlier one;
    ``rule`` names it. Where none fits, ``rule`` is null and the model of
    :func:`fit_url_model` decides; without a model the address is allowed. Null addresses and
    those without ``://`` have an empty host and path. Repeated rows are judged one by one; an
    empty table gives no rows; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host)))

    def chosen(part) -> Column:
        return F.coalesce(*[F.when(rule.fits(), F.lit(part(rule))) for rule in longest_first], F.lit(None).cast("string"))

    by_look = F.lit("allow")
    if model is not None:
        urls = model.transform(_features(urls))
        by_look = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    verdict = F.coalesce(chosen(lambda rule: rule.verdict), by_look)
    return urls.select(
        "page_id", "host", "path", chosen(lambda rule: rule.host + rule.path).alias("rule"), verdict.alias("verdict")
    )
