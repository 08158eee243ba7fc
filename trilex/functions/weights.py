"""The interpolated next-word score as column arithmetic.

For an observed trigram (w1, w2, w3):

- n3: its count; c2: total of trigrams starting with (w1, w2);
- n2: total of trigrams ending with (w2, w3);
- c1, n1: word totals of w2 and w3 over all three positions; c0: 3 * sum(n3);
- k(x) = (ln(x + 1) + 1) / (ln(x + 1) + 2), natural log;
- score = k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0

with k3 = k(n3) and k2 = k(n2). The weights follow Thede and Harper, "A
Second-Order Hidden Markov Model for Part-of-Speech Tagging" (ACL 1999).
Scores are not normalized: a context's scores may sum above one.
Everything is evaluated in doubles, in this operation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def interpolation_weight(count: str | Column) -> Column:
    """k(x): rises from 0.5 towards 1 as the count grows."""
    ln = F.log(_c(count).cast("double") + F.lit(1.0))
    return (ln + F.lit(1.0)) / (ln + F.lit(2.0))


def trigram_term(n3="n3", c2="c2", k3="k3") -> Column:
    """Weighted trigram relative frequency, k3 * (n3 / c2)."""
    return _c(k3) * (_c(n3).cast("double") / _c(c2).cast("double"))


def lower_order_term(n2="n2", c1="c1", n1="n1", c0="c0", k3="k3", k2="k2") -> Column:
    """Weighted bigram plus weighted unigram evidence."""
    one = F.lit(1.0)
    return (one - _c(k3)) * _c(k2) * _c(n2).cast("double") / _c(c1).cast("double") + (
        one - _c(k3)
    ) * (one - _c(k2)) * _c(n1).cast("double") / _c(c0).cast("double")
