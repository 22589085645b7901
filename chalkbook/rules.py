"""Training programme rules used to evaluate workout logs."""

from calendar import FRIDAY, MONDAY, SATURDAY, TUESDAY, WEDNESDAY
from collections.abc import Mapping
from dataclasses import dataclass, field


def _default_weekly_split() -> dict[str, tuple[int, ...]]:
    return {
        "pull": (MONDAY, FRIDAY),
        "push": (TUESDAY, SATURDAY),
        "legs": (WEDNESDAY,),
        "abs": (MONDAY, WEDNESDAY, FRIDAY),
    }


@dataclass(frozen=True)
class Rules:
    """Training programme configuration. Exercise names are matched exactly, after cleaning.

    Attributes:
        unilateral_exercises: Exercises whose left and right sides are logged separately.
        sides: Valid side values for a unilateral set.
        default_sets: Expected number of sets per session.
        sets_by_exercise: Per-exercise overrides of ``default_sets``.
        rep_low: Lower bound of the target rep range, inclusive.
        rep_high: Upper bound of the target rep range, inclusive.
        trend_readings: Window size, in readings, of the rolling body-weight average.
        fresh_days: Maximum days since progress for an exercise to count as fresh.
        warning_days: Maximum days since progress before an exercise counts as stale.
        weekly_split: Scheduled weekdays for each day type, in board display order.
        calf_weekdays: Scheduled weekdays for calf exercises, regardless of day type.
        calf_words: Substrings that identify a calf exercise by name.
    """

    unilateral_exercises: tuple[str, ...] = (
        "single arm row",
        "preacher curl",
        "lateral raise",
        "tricep extension",
        "calf raise",
    )
    sides: tuple[str, ...] = ("left", "right")
    default_sets: int = 2
    sets_by_exercise: Mapping[str, int] = field(
        default_factory=lambda: {"incline chest press": 1}
    )
    rep_low: int = 5
    rep_high: int = 8
    trend_readings: int = 7
    fresh_days: int = 7
    warning_days: int = 14
    weekly_split: Mapping[str, tuple[int, ...]] = field(
        default_factory=_default_weekly_split
    )
    calf_weekdays: tuple[int, ...] = (WEDNESDAY, SATURDAY)
    calf_words: tuple[str, ...] = ("calf", "calves")

    @property
    def day_types(self) -> list[str]:
        """The configured day types, in board display order."""
        return list(self.weekly_split)


DEFAULT_RULES = Rules()
