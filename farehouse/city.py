"""City-specific settings that jobs use as defaults."""

from dataclasses import dataclass
from datetime import date

# Airport zone names, and the accepted values for borough and payment type.
AIRPORTS = ("Halvern Airport", "Tessmoor Airport", "Felixby Airport")
BOROUGHS = (
    "Aldmere",
    "Brenwick",
    "Corvale",
    "Dunholt",
    "Esker Isle",
    "FLX",
    "Unknown",
    "N/A",
)
PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)

CARD_PAYMENT = 1
METERED_RATE = 1


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts, not {self.start} to {self.end}"
            )

    @property
    def hours(self) -> int:
        return (self.end - self.start).days * 24


LOADED_MONTHS = Period(date(2024, 1, 1), date(2024, 4, 1))

# Train/test cutoff: models are trained on trips before this date and score the rest.
TRAINING_END = date(2024, 3, 1)
