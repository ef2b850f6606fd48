"""Quality rules: fixed base rules, then robust outliers within each language and source.

Each text that passes the base rules becomes a vector of transformed statistics.
For every language and source the minimum-covariance-determinant estimate gives
the centre and spread of its ordinary texts: starting from medians and
quartiles, each step keeps the ``CORE`` nearest share of the group and estimates
anew from these. A text far from its group's centre, by Mahalanobis distance, is
rejected.

A few texts can't tell how far ordinary ones spread. Each estimate is therefore
averaged with that of the whole language, which weighs as much as ``PRIOR`` texts:
hardly anything in a large group, nearly everything in a group of one.

All steps are aggregations over the whole table, so a source with a third of all
texts is summed up where its rows lie, and no group is gathered in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm.quality_statistics import COUNTS, with_text_counts
from lakegate.session import stored

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of a group's texts that its estimate rests on.
CORE = 0.75
STEPS = 4
#: So many texts' weight has the language in the estimate of each of its groups.
PRIOR = 200
#: Chance that an ordinary, normally distributed text lies beyond the limit. The
#: statistics of real texts have longer tails, so the chance is set very low.
TAIL = 1e-12

#: The statistics, and the least standard deviation assumed of each: without it a
#: group whose texts nearly all have no symbols would reject its first text with one.
#: Those of the two shares are small enough for much repetition alone to pass the limit.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.03, "repeated_lines": 0.055, "repeated_words": 0.055, "capitals": 0.03}
NAMES = list(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]


def base_failed() -> Column:
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < LEAST_WORDS) | repeated


def _vector() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "capitals": F.log1p(F.col("n_upper") / words),
    }


def _chi2_share(x: float, freedom: int) -> float:
    """The chi-square distribution function, by its power series."""
    a, half = freedom / 2, x / 2
    term = math.exp(a * math.log(half) - half - math.lgamma(a + 1)) if half else 0.0
    total, k = 0.0, 1
    while half and (k <= half + 1 or term > 1e-17):
        total, term, k = total + term, term * half / (a + k), k + 1
    return total


def chi2_limit(share: float, freedom: int) -> float:
    """The value below which this share of the distribution lies."""
    low, high = 0.0, 500.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_share(mid, freedom) < share else (low, mid)
    return high


def _squared_distance() -> Column:
    """Mahalanobis distance of the row's vector from the estimate joined to it, squared."""
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(NAMES)]
    terms = [(1 if i == j else 2) * F.col("inverse")[k] * off[i] * off[j] for k, (i, j) in enumerate(PAIRS)]
    return sum(terms[1:], terms[0])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _inverse(spread: pd.Series) -> pd.Series:
    """Inverse of each covariance matrix after the least spreads are added; matrices are given as ``PAIRS``."""
    # Cutting off the farthest texts shrinks a covariance by a known factor.
    size = len(NAMES)
    factor = CORE / _chi2_share(chi2_limit(CORE, size), size + 2)

    def one(values):
        matrix = np.zeros((size, size))
        for value, (i, j) in zip(values, PAIRS, strict=True):
            matrix[i, j] = matrix[j, i] = value * factor
        inverse = np.linalg.inv(matrix + np.diag(np.square(list(LEAST_SPREAD.values()))))
        return [inverse[i, j] for i, j in PAIRS]

    return spread.map(one)


def _averaged(found: DataFrame) -> DataFrame:
    """The estimates (``group``, ``language``, ``n``, ``centre``, ``spread``) averaged with their languages'."""
    found = stored(found, "quality-estimates")
    whole = found.where(F.col("group") == F.col("language"))
    whole = whole.select("language", F.col("centre").alias("centre_of_all"), F.col("spread").alias("spread_of_all"))
    share = F.col("n") / (F.col("n") + PRIOR)

    def both(own: str) -> Column:
        return F.zip_with(own, f"{own}_of_all", lambda x, y: share * x + (1 - share) * y)

    averaged = found.join(whole, "language").select("group", both("centre").alias("centre"), _inverse(both("spread")).alias("inverse"))
    return stored(averaged, "quality-estimates")


def group_estimates(rows: DataFrame) -> DataFrame:
    """``group``, ``centre`` and ``inverse`` covariance of each group in ``rows``, which has ``group``, ``language`` and ``NAMES``.

    The whole language is a group of its own, named as in ``language``.
    """
    groups = F.explode(F.array("group", "language")).alias("group")
    rows = rows.select(groups, "language", *NAMES)
    quartiles = rows.groupBy("group", "language").agg(
        F.count("*").alias("n"), *(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in NAMES)
    )
    width = [(F.col(n)[2] - F.col(n)[0]) / 1.349 for n in NAMES]
    found = quartiles.select(
        "group",
        "language",
        "n",
        F.array(*(F.col(n)[1] for n in NAMES)).alias("centre"),
        F.array(*(width[i] * width[i] if i == j else F.lit(0.0) for i, j in PAIRS)).alias("spread"),
    )
    for _ in range(STEPS):
        near = rows.join(_averaged(found), "group").withColumn("distance", _squared_distance())
        limits = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = near.join(stored(limits, "quality-limits"), "group").where(F.col("distance") <= F.col("limit"))
        found = core.groupBy("group", "language").agg(
            F.count("*").alias("n"),
            F.array(*(F.avg(n) for n in NAMES)).alias("centre"),
            F.array(*(F.covar_pop(NAMES[i], NAMES[j]) for i, j in PAIRS)).alias("spread"),
        )
    return _averaged(found)


def _judged(docs: DataFrame, keep_text: bool) -> DataFrame:
    """``row``, the texts if wanted, their counts and the verdicts; all columns of ``docs`` but the text are in ``row``."""
    counted = stored(with_text_counts(docs, keep_text), "quality-counts")
    row, named = F.col("row"), {"ignoreNullFields": "false"}
    # Texts as names, so that a join's key has no null.
    group = F.to_json(F.struct(row["lang"].alias("lang"), row["source"].alias("source")), named).alias("group")
    language = F.to_json(F.struct(row["lang"].alias("language")), named).alias("language")
    passed = counted.where(~base_failed()).select(group, language, *(c.alias(n) for n, c in _vector().items()))
    estimates = group_estimates(stored(passed, "quality-vectors"))

    judged = counted.withColumn("group", group).join(estimates, "group", "left")
    judged = judged.withColumns(_vector()).withColumn("base_failed", base_failed())
    distance = F.when(~F.col("base_failed"), F.sqrt(F.greatest(_squared_distance(), F.lit(0.0))))
    limit = math.sqrt(chi2_limit(1 - TAIL, len(NAMES)))
    judged = judged.withColumn("distance", distance).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
    return judged.select("row", *(["text"] if keep_text else []), *COUNTS, "base_failed", "distance", "kept")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``docs`` without its texts, with their counts, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` needs the columns ``text``, ``lang`` and ``source``; columns with
    the names of the added ones are replaced. Null texts have no words and fail
    the base rules. A null language or source is one of its own. Repeated
    rows are judged each for itself. ``distance`` is null where the base rules
    failed.
    """
    judged = _judged(docs, keep_text=False)
    given = [F.col("row")[c].alias(c) for c in docs.columns if c != "text" and c not in judged.columns]
    return judged.select(*given, *judged.columns[1:])


def of_good_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns as they are."""
    kept = _judged(docs, keep_text=True).where("kept")
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
