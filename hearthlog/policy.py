"""Business rules shared by all marts and reports."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Thresholds for completed, late, short and well-documented visits, and for overtime.

    Attributes:
        time_zone: Time zone used to bucket by hour, day, week (starting Monday) and month.
        completed_mins: A visit clocked for at least this long is completed.
        late_mins: A clock-in more than this long after the scheduled start is late.
        short_share: A visit lasting less than this fraction of its scheduled duration is short.
        min_plausible_mins: Shorter visits are excluded from duration statistics.
        max_plausible_mins: Longer visits are excluded from duration statistics.
        typical_range: Lower and upper percentiles that bound a typical visit duration.
        outlier_spreads: An outlier lies more than this many range widths outside the typical range.
        detailed_chars: A comment of at least this many characters is detailed.
        overtime_mins: A week with more clocked minutes than this is an overtime week.
        min_visits: Caregivers with fewer visits have too little history for rate-based rankings.
    """

    time_zone: str = "UTC"
    completed_mins: int = 5
    late_mins: int = 10
    short_share: float = 0.25
    min_plausible_mins: int = 6
    max_plausible_mins: int = 960
    typical_range: tuple[float, float] = (0.1, 0.9)
    outlier_spreads: float = 1.5
    detailed_chars: int = 200
    overtime_mins: int = 2400
    min_visits: int = 10

    def __post_init__(self) -> None:
        low, high = self.typical_range
        if not 0 <= low <= high <= 1:
            raise ValueError(
                "typical_range must be two ascending fractions from 0 to 1"
            )
        if not 0 < self.min_plausible_mins <= self.max_plausible_mins:
            raise ValueError(
                "min_plausible_mins must lie above 0 and not above max_plausible_mins"
            )


STANDARD = Policy()
