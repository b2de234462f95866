"""Statistical column expressions: p-values of t and F statistics, the
D'Agostino-Pearson normality test and the labels and scores put on findings.

The p-values need the regularised incomplete beta function. It is written as a
Spark SQL expression (a continued fraction folded with ``aggregate`` over a
fixed sequence of steps and a Lanczos log-gamma), so it is evaluated in the JVM
on the already-aggregated rows (one per column pair, store or comparison); no
Python worker is started and no SciPy is needed. Only the chi-squared tail, asked for once
per pair of category columns, is a pandas function.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Lanczos coefficients for log-gamma (g = 5, six terms; relative error < 2e-10).
_LANCZOS = [76.18009172947146, -86.50532032941677, 24.01409824083091,
            -1.231739572450155, 0.1208650973866179e-2, -0.5395239384953e-5]
_TINY = 1e-300
# Continued-fraction terms evaluated; each term is two steps of the fold.
CF_TERMS = 500


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x > 0."""
    tmp = x + 5.5
    tmp = tmp - (x + 0.5) * F.log(tmp)
    ser = F.lit(1.000000000190015)
    for j, cof in enumerate(_LANCZOS, start=1):
        ser = ser + F.lit(cof) / (x + j)
    return -tmp + F.log(F.lit(2.5066282746310005) * ser / x)


def _beta_cf(a: Column, b: Column, x: Column) -> Column:
    """Continued fraction of the incomplete beta (modified Lentz), as a fold of
    2 * CF_TERMS uniform steps: odd steps use the even-numbered coefficient
    d_{2m}, even steps the odd-numbered d_{2m+1}."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0

    def fix(v):
        return F.when(F.abs(v) < _TINY, F.lit(_TINY)).otherwise(v)

    d0 = F.lit(1.0) / fix(F.lit(1.0) - qab * x / qap)
    init = F.struct(F.lit(1.0).alias("c"), d0.alias("d"), d0.alias("h"))

    def step(acc, i):
        m = F.ceil(i / 2.0).cast("double")
        m2 = m * 2.0
        aa = F.when(i % 2 == 1, m * (b - m) * x / ((qam + m2) * (a + m2))).otherwise(
            -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2)))
        d = F.lit(1.0) / fix(F.lit(1.0) + aa * acc["d"])
        c = fix(F.lit(1.0) + aa / acc["c"])
        return F.struct(c.alias("c"), d.alias("d"), (acc["h"] * d * c).alias("h"))

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(2 * CF_TERMS)), init, step)
    return folded["h"]


def with_incomplete_beta(df: DataFrame, out: str, a: Column, b: Column, x: Column) -> DataFrame:
    """Add column ``out`` = regularised incomplete beta I_x(a, b) (a, b > 0, 0 <= x <= 1).

    The arguments are first projected into their own columns so the fold
    refers to plain attributes; that keeps the generated code small."""
    t = f"__ib_{out}"
    df = df.withColumns({f"{t}_a": a.cast("double"), f"{t}_b": b.cast("double"),
                         f"{t}_x": x.cast("double")})
    a, b, x = F.col(f"{t}_a"), F.col(f"{t}_b"), F.col(f"{t}_x")
    swap = x >= (a + 1.0) / (a + b + 2.0)
    df = df.withColumns({
        f"{t}_swap": swap,
        f"{t}_a2": F.when(swap, b).otherwise(a),
        f"{t}_b2": F.when(swap, a).otherwise(b),
        f"{t}_x2": F.when(swap, F.lit(1.0) - x).otherwise(x),
    })
    a2, b2, x2 = F.col(f"{t}_a2"), F.col(f"{t}_b2"), F.col(f"{t}_x2")
    df = df.withColumns({
        f"{t}_front": F.when((x2 > 0) & (x2 < 1), F.exp(
            log_gamma(a2 + b2) - log_gamma(a2) - log_gamma(b2)
            + a2 * F.log(x2) + b2 * F.log(F.lit(1.0) - x2))),
        f"{t}_cf": F.when((x2 > 0) & (x2 < 1), _beta_cf(a2, b2, x2)),
    })
    inner = F.coalesce(F.col(f"{t}_front") * F.col(f"{t}_cf") / a2, F.lit(0.0))
    val = F.when(F.col(f"{t}_swap"), F.lit(1.0) - inner).otherwise(inner)
    res = (F.when(x.isNull() | a.isNull() | b.isNull(), F.lit(None).cast("double"))
           .when(x <= 0, F.lit(0.0)).when(x >= 1, F.lit(1.0))
           .otherwise(F.least(F.greatest(val, F.lit(0.0)), F.lit(1.0))))
    # Emitting the value from a one-element generator keeps it a plain attribute
    # for every consumer: a filter on it cannot be pushed below the generator,
    # so the fold is evaluated once instead of being inlined into predicates.
    keep = [c for c in df.columns if not c.startswith(t) and c != out]
    return df.select(*keep, F.inline(F.array(F.struct(res.alias(out)))))


def with_t_test_p(df: DataFrame, out: str, r2: Column, n: Column) -> DataFrame:
    """Add the two-sided p-value of a correlation (or slope) with n - 2 degrees
    of freedom, from r squared: I_x((n-2)/2, 1/2) at x = (n-2)/(n-2+t2); 0 when
    r squared is 1, null when r2 or n is null."""
    dfree = (n - 2).cast("double")
    t2 = r2 * dfree / (F.lit(1.0) - r2)
    df = with_incomplete_beta(df, out, dfree / 2.0, F.lit(0.5),
                              F.when(r2 < 1.0, dfree / (dfree + t2)))
    return df.withColumn(out, F.when(r2.isNull() | n.isNull(), F.lit(None).cast("double"))
                         .when(r2 >= 1.0, F.lit(0.0)).otherwise(F.col(out)))


def with_f_test_p(df: DataFrame, out: str, f_stat: Column, d1: Column, d2: Column) -> DataFrame:
    """Add the upper-tail probability of the F distribution with (d1, d2)
    degrees of freedom at ``f_stat`` (null when the statistic is null)."""
    d1, d2 = d1.cast("double"), d2.cast("double")
    return with_incomplete_beta(df, out, d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f_stat))


def normality_test(n: Column, g1: Column, b2: Column) -> tuple[Column, Column, Column, Column]:
    """D'Agostino-Pearson K^2 from n, population skewness g1 and population
    kurtosis b2 (not excess). Returns (z_skew, z_kurt, k2, p_value)."""
    n = n.cast("double")
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1
    delta = F.lit(1.0) / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    ya = y / alpha
    z_skew = delta * F.log(ya + F.sqrt(ya * ya + 1))
    e = 3.0 * (n - 1) / (n + 1)
    v = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (b2 - e) / F.sqrt(v)
    s = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
         * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    big_a = 6.0 + 8.0 / s * (2.0 / s + F.sqrt(1 + 4.0 / (s * s)))
    term = (F.lit(1.0) - 2.0 / big_a) / (F.lit(1.0) + xk * F.sqrt(2.0 / (big_a - 4)))
    z_kurt = ((F.lit(1.0) - 2.0 / (9.0 * big_a)) - F.cbrt(term)) / F.sqrt(2.0 / (9.0 * big_a))
    k2 = z_skew * z_skew + z_kurt * z_kurt
    return z_skew, z_kurt, k2, F.exp(-k2 / 2.0)


def correlation_strength(coef: Column) -> Column:
    """Label of |r|: none < 0.2 <= weak < 0.4 <= moderate < 0.6 <= strong < 0.8 <= very_strong."""
    a = F.abs(coef)
    return (F.when(a < 0.2, "none").when(a < 0.4, "weak").when(a < 0.6, "moderate")
            .when(a < 0.8, "strong").otherwise("very_strong"))


def correlation_direction(coef: Column) -> Column:
    return F.when(coef > 0, "positive").otherwise("negative")


def p_value_factor(p: Column) -> Column:
    return (F.when(p.isNull(), 0.7).when(p < 0.001, 1.0).when(p < 0.01, 0.9)
            .when(p < 0.05, 0.8).when(p < 0.1, 0.6).otherwise(0.4))


def confidence_score(sample_size: Column, effect_size: Column, p_value: Column | None = None) -> Column:
    """Confidence of a finding: 0.3 x sample factor + 0.4 x effect + 0.3 x
    p-value factor, rounded to 2 decimals and clipped to 0..1."""
    sample = F.lit(0.3) + 0.7 * F.least(F.lit(1.0), sample_size.cast("double") / 300.0)
    effect = F.least(F.lit(1.0), F.abs(effect_size))
    pf = p_value_factor(p_value if p_value is not None else F.lit(None).cast("double"))
    raw = F.round(0.3 * sample + 0.4 * effect + 0.3 * pf, 2)
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


def importance_label(effect_size: Column, confidence: Column, actionable: Column) -> Column:
    """high if 0.5 x effect + 0.3 x confidence + 0.2 (actionable) >= 0.6, medium if >= 0.35."""
    score = (0.5 * F.least(F.lit(1.0), F.abs(effect_size)) + 0.3 * confidence
             + F.when(actionable, 0.2).otherwise(0.0))
    return F.when(score >= 0.6, "high").when(score >= 0.35, "medium").otherwise("low")


def importance_order(c: Column) -> Column:
    """Sort key of importance: high, medium, low, anything else."""
    return F.when(c == "high", 0).when(c == "medium", 1).when(c == "low", 2).otherwise(3)


@F.pandas_udf(DoubleType())
def chi_squared_tail(x: pd.Series, freedom: pd.Series) -> pd.Series:
    """Upper tail of the chi-squared distribution at ``x`` with a whole number of degrees of freedom.
    A finite sum; meant for aggregated rows, not for whole tables."""

    def tail(x: float, k: int) -> float:
        half = x / 2
        if half <= 0:
            return 1.0
        terms = (math.exp(i * math.log(half) - math.lgamma(i + 1) - half) for i in (j + k % 2 / 2 for j in range(k // 2)))
        return min(1.0, sum(terms) + (math.erfc(math.sqrt(half)) if k % 2 else 0.0))

    return pd.Series([tail(float(a), int(k)) for a, k in zip(x, freedom, strict=True)])
