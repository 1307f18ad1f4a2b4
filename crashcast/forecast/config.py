"""Model settings; the defaults are those of a default fit."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

# Seasonal periods in days.
WEEK_DAYS = 7.0
YEAR_DAYS = 365.25


@dataclass(frozen=True)
class ForecastConfig:
    """Settings of the trend and seasonality model.

    A prior scale of ``None`` removes that penalty.  ``weekly`` and ``yearly``
    of ``None`` switch the seasonality on from the length and spacing of the
    history: weekly when the history spans at least two weeks and the closest
    two days are under a week apart, yearly when it spans at least two years.
    """

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float | None = 0.05
    seasonality_prior_scale: float | None = 10.0
    trend_prior_scale: float | None = 5.0
    sigma_prior_scale: float | None = 0.5
    weekly: bool | None = None
    yearly: bool | None = None
    weekly_order: int = 3
    yearly_order: int = 10
    interval_width: float = 0.8
    weekly_min_span_days: int = 14
    weekly_max_gap_days: int = 7
    yearly_min_span_days: int = 730

    @property
    def z(self) -> float:
        """Two-sided normal quantile of the interval width (1.2815516 for 80%)."""
        return round(NormalDist().inv_cdf(0.5 + self.interval_width / 2.0), 7)


DEFAULT = ForecastConfig()
