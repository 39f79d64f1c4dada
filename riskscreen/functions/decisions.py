"""Decision and display expressions over a score and its threshold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskscreen import schema


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_score(score) -> Column:
    s = _col(score)
    return s.isNotNull() & ~F.isnan(s)


def apply_threshold(score, threshold) -> Column:
    """1 when score >= threshold (equality flags), else 0; null for a missing score."""
    s, t = _col(score), _col(threshold)
    return F.when(valid_score(s), (s >= t).cast("int"))


def default_decision(score) -> Column:
    """The classifier's own decision: positive when the probability exceeds one half."""
    return (_col(score) > F.lit(0.5)).cast("int")


def risk_band(score, threshold, margin: float = schema.SCREENING_MARGIN) -> dict[str, Column]:
    """Band, state, explanation and a one-decimal percentage for display."""
    s, t = _col(score), _col(threshold)
    ok = valid_score(s)

    def pick(i: int) -> Column:
        return (
            F.when(~ok, F.lit(None).cast("string"))
            .when(s < t, F.lit(schema.BAND_BELOW[i]))
            .when(s < t + F.lit(margin), F.lit(schema.BAND_SCREENING[i]))
            .otherwise(F.lit(schema.BAND_ABOVE[i]))
        )

    return {
        "risk_band": pick(0),
        "risk_state": pick(1),
        "explanation": pick(2),
        "risk_pct": F.when(ok, F.format_string("%.1f%%", s * F.lit(100.0))),
    }
