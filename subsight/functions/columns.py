"""Business rules as Column builders.

Each rule is a native Spark expression, so it runs inside whole-stage code
generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 5% critical value and the 80%-power quantile of the standard
# normal distribution, used by the conversion tests.
Z_ALPHA = 1.959964
Z_BETA = 0.841621


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(c) -> Column:
    """Full English month name ('January') of a date or timestamp."""
    return F.date_format(F.to_date(col(c)), "MMMM")


def year_month(c) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(F.to_date(col(c)), "yyyy-MM")


def clean_age(c="age") -> Column:
    """Keep an age only when 0 < age < 100; anything else is missing."""
    age = col(c)
    return F.when((age > 0) & (age < 100), age)


def revenue_category(c="revenue_net", missing_as_positive: bool = True) -> Column:
    """'<=0' for non-positive net revenue, else '>0'.

    Missing revenue falls into '>0' by default, as the original analysis did;
    pass ``missing_as_positive=False`` to keep it missing instead.
    """
    rev = col(c)
    if missing_as_positive:
        return F.when(rev <= 0, F.lit("<=0")).otherwise(F.lit(">0"))
    return F.when(rev <= 0, F.lit("<=0")).when(rev > 0, F.lit(">0"))


def uniform_draw(salt, key) -> Column:
    """Deterministic uniform number in [0, 1) for a (salt, key) pair.

    The first eight hex digits of md5('salt:key') read as an integer, divided
    by 2**32. It depends only on the key, never on partitioning or row order,
    so samples and splits are reproducible across runs and cluster sizes.
    """
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat(salt_col, F.lit(":"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def rounded_rate(conversions, rows) -> Column:
    """Conversion rate rounded half up to two decimals: floor((200c + n) / 2n) / 100.

    Null when there are no rows.
    """
    c, n = col(conversions), col(rows)
    return F.when(n > 0, F.floor((F.lit(200) * c + n) / (F.lit(2) * n)) / F.lit(100.0))


def one_sample_z(p_a, p_b, n_b) -> Column:
    """z = (pB - pA) / sqrt(pA(1 - pA) / nB); null on any division by zero."""
    p_a, p_b, n_b = col(p_a), col(p_b), col(n_b)
    se = F.sqrt(F.try_divide(p_a * (F.lit(1.0) - p_a), n_b.cast("double")))
    return F.try_divide(p_b - p_a, se)


def sample_size(p_a, p_b, z_alpha: float = Z_ALPHA, z_beta: float = Z_BETA) -> Column:
    """Rows per arm to detect pA -> pB at the given quantiles; not rounded up."""
    p_a, p_b = col(p_a), col(p_b)
    q = (p_a + p_b) / F.lit(2.0)
    num = F.pow(F.lit(z_alpha) * F.sqrt(F.lit(2.0) * q * (F.lit(1.0) - q))
                + F.lit(z_beta) * F.sqrt(p_a * (F.lit(1.0) - p_a) + p_b * (F.lit(1.0) - p_b)),
                F.lit(2.0))
    return F.try_divide(num, F.pow(p_b - p_a, F.lit(2.0)))


def is_true(c) -> Column:
    """True only for a true value; null counts as not true."""
    return F.coalesce(col(c), F.lit(False))


def churn_label(completed="trial_completed_TF", refunded="refund_after_trial_TF",
                revenue_cat="revenue_cat") -> Column:
    """1 when the subscriber did not become a paying subscriber.

    Churned when the trial was not completed, or when it was completed, the
    refund flag is known and the revenue class is not positive. A missing trial
    flag, or a completed trial with a missing refund flag, gives 0.
    """
    done, ref, cat = col(completed), col(refunded), col(revenue_cat)
    return (F.when(done == F.lit(False), F.lit(1))
            .when(done & ref.isNotNull() & ~F.coalesce(cat == F.lit(">0"), F.lit(False)), F.lit(1))
            .otherwise(F.lit(0)))


def plan_family(c, include: str = "uae", exclude: str = "7") -> Column:
    """Plans whose name contains ``include`` and not ``exclude`` (case-sensitive)."""
    plan = col(c)
    return F.coalesce(plan.contains(include) & ~plan.contains(exclude), F.lit(False))
