"""The service's scoring rules: thresholds, weights and lists.

To override the rules, pass a modified copy (``dataclasses.replace``) to a job.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Literal, NamedTuple

# Default run timestamp for queries. It is fixed so that results are reproducible;
# the CLI passes the current time instead.
DEFAULT_CLOCK = datetime(2024, 1, 31, 9, 30)

# Placeholder state for regions in countries without states.
NO_STATE = "no_state"

# Sentinel for a missing temperature in the home city's weather feed.
MISSING_TEMPERATURE = -999.0

# Rate windows and ranks are measured in rows (newest first), not calendar days.
RATE_MOVING_AVERAGE_WINDOWS = (5, 10, 20, 60, 500)
RATE_RANKS = {"today_rate": 1, "week_ago_rate": 5, "month_ago_rate": 20}


@dataclass(frozen=True)
class FlightRules:
    """Criteria for selecting round trips to price. Both departure bounds are exclusive."""

    home_airport: str = "ICN"
    min_batch_size: int = 30
    departs_after_days: int = 173
    departs_before_days: int = 188
    stay_days: int = 7
    score: int = 100


class Limit(NamedTuple):
    """Per-profile thresholds for a measure. Each unit past the threshold adds a penalty point."""

    measure: str
    side: Literal["above", "below"]
    summer: float
    normal: float


@dataclass(frozen=True)
class Penalty:
    """Penalty points from several limits, summed in order and divided by the profile's divisor."""

    name: str
    limits: tuple[Limit, ...]
    summer_divisor: float = 1
    normal_divisor: float = 1


# The four weather penalties, in the order they are subtracted from the score.
PENALTIES = (
    Penalty(
        "high_temp_penalty",
        (
            Limit("average_max_temp", "above", summer=31, normal=24),
            Limit("average_monthly_temp", "above", summer=28, normal=18),
            Limit("days_max_temp_over32", "above", summer=10, normal=12),
            Limit("max_temp_month", "above", summer=34, normal=31),
        ),
        normal_divisor=2,
    ),
    Penalty(
        "low_temp_penalty",
        (
            Limit("average_min_temp", "below", summer=16, normal=12),
            Limit("average_monthly_temp", "below", summer=20, normal=12),
            Limit("days_min_temp_under00", "above", summer=1, normal=25),
            Limit("min_temp_month", "below", summer=13, normal=0),
        ),
    ),
    Penalty(
        "rain_penalty",
        (
            Limit("days_precipitation_over25", "above", summer=10, normal=16),
            Limit("highest_daily_precipitation", "above", summer=34, normal=34),
            Limit("total_monthly_precipitation", "above", summer=120, normal=108),
        ),
        summer_divisor=50,
        normal_divisor=100,
    ),
    Penalty(
        "snow_penalty",
        (
            Limit("days_snow_depth_over25", "above", summer=0, normal=17),
            Limit("days_snow_fall_over25", "above", summer=0, normal=3),
            Limit("highest_daily_snow_depth", "above", summer=0, normal=2),
            Limit("highest_daily_snow_fall", "above", summer=0, normal=14),
            Limit("total_monthly_snowfall", "above", summer=0, normal=21),
        ),
        summer_divisor=50,
        normal_divisor=100,
    ),
)

# Reason codes in priority order. A poor score gets the first one whose penalty is severe.
REASONS = (
    ("rain", "rain_penalty"),
    ("snow", "snow_penalty"),
    ("tempHigh", "high_temp_penalty"),
    ("tempLow", "low_temp_penalty"),
)


@dataclass(frozen=True)
class WeatherRules:
    """Parameters for scoring a region's climate."""

    measured_after: datetime = datetime(2016, 12, 30)
    # Hot-weather destinations: Indonesia, Thailand, Vietnam, Malaysia, Laos and Singapore
    # (using the climate archive's country codes), Hawaii and Guam.
    summer_countries: tuple[str, ...] = ("ID", "TH", "VM", "MY", "LA", "SG")
    summer_states: tuple[str, ...] = ("HI", "GU")
    penalties: tuple[Penalty, ...] = PENALTIES
    severe_penalty: float = 10
    good_score: float = 80
    best_score: float = 90
    similar_degrees: float = 3


class Weights(NamedTuple):
    """The weight of each component score in a destination's total."""

    exchange: float
    weather: float
    flight: float


@dataclass(frozen=True)
class PlaceRules:
    """Parameters for combining a destination's exchange, weather and flight scores."""

    weights: Weights = Weights(exchange=0.2, weather=0.6, flight=0.2)
    # Fallback for a missing exchange or flight score.
    default_score: float = 100.0


FLIGHT_RULES = FlightRules()
WEATHER_RULES = WeatherRules()
PLACE_RULES = PlaceRules()
