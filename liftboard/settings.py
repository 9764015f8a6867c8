"""Default statistical and business assumptions. Jobs and operators accept overrides as arguments."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from statistics import NormalDist

from liftboard.vocabulary import AUTOPARTS


@dataclass(frozen=True)
class Design:
    """Statistical parameters for planning and analysing experiments.

    ``arm_share`` is the share of traffic that each arm receives. ``min_weeks`` is the minimum duration, long
    enough for novelty effects to fade. ``baseline_days`` is the pre-experiment lookback window used for planning.
    """

    alpha: float = 0.05
    power: float = 0.90
    arm_share: float = 0.5
    min_weeks: int = 4
    baseline_days: int = 28

    def __post_init__(self) -> None:
        for name in ("alpha", "power", "arm_share"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must lie between 0 and 1, unlike {getattr(self, name)}"
                )
        if self.baseline_days < 1:
            raise ValueError(
                f"baseline_days must be at least 1, unlike {self.baseline_days}"
            )

    @property
    def z_alpha(self) -> float:
        """The critical value of a two-sided test."""
        return NormalDist().inv_cdf(1 - self.alpha / 2)

    @property
    def z_detectable(self) -> float:
        """The minimum detectable effect at the target power, in standard errors."""
        return self.z_alpha + NormalDist().inv_cdf(self.power)


@dataclass(frozen=True)
class Economics:
    """Rollout assumptions: redesign cost, revenue per seller contact and maximum payback period."""

    cost: float = 600_000
    value_per_contact: float = 10
    max_payback_days: float = 90


@dataclass(frozen=True)
class Experiment:
    """An A/B test definition. ``starts_at`` and ``ends_at`` (UTC) are both inclusive."""

    section: str
    starts_at: datetime
    ends_at: datetime
    mde_relative: float

    def __post_init__(self) -> None:
        if self.ends_at < self.starts_at:
            raise ValueError(
                f"ends_at ({self.ends_at}) lies before starts_at ({self.starts_at})"
            )

    def baseline_start(self, design: Design) -> datetime:
        return self.starts_at - timedelta(days=design.baseline_days)


@dataclass(frozen=True)
class LoadSchedule:
    """Batch schedule: load 1 closes the ``days_per_load``-day window from ``first_day``, load 2 the next, and so on."""

    first_day: date = date(2026, 3, 2)
    days_per_load: int = 10


DESIGN = Design()
ECONOMICS = Economics()
LOAD_SCHEDULE = LoadSchedule()

# Shows listings as a photo grid instead of a list. Runs for four weeks, Monday to Monday.
LAYOUT_TEST = Experiment(
    AUTOPARTS, datetime(2026, 3, 30), datetime(2026, 4, 27), mde_relative=0.05
)
