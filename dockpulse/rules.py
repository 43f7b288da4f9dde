"""Business rules shared by the streaming monitor and the batch jobs."""

from dataclasses import dataclass

MAX_NAME_LENGTH = 255


@dataclass(frozen=True)
class Rules:
    """Settings for filtering readings, joining them with weather and evaluating occupancy.

    Attributes:
        bucket_seconds: Width of the epoch-aligned time bucket used to join readings with weather.
        reach_seconds: Maximum time difference between a reading and the weather joined to it.
        lateness_seconds: Maximum delay from event time to arrival that streaming jobs accept.
        low_stock_percent: A station is low on stock when its occupancy is strictly below this.
        default_capacity: Fallback capacity when none can be derived from a station's counts.
    """

    bucket_seconds: int = 900
    reach_seconds: int = 1800
    lateness_seconds: int = 600
    low_stock_percent: float = 10.0
    default_capacity: int = 10

    def __post_init__(self) -> None:
        if self.bucket_seconds <= 0 or 86_400 % self.bucket_seconds:
            raise ValueError("bucket_seconds must divide a day evenly")
        if self.default_capacity <= 0:
            raise ValueError("default_capacity must be positive")
        if self.reach_seconds < 0 or self.lateness_seconds < 0:
            raise ValueError("reach_seconds and lateness_seconds must not be negative")

    @property
    def reach_covers_bucket(self) -> bool:
        """Whether every reading in a bucket joins with every weather record in that bucket."""
        return self.reach_seconds >= self.bucket_seconds - 1


DEFAULT_RULES = Rules()
