"""Column expressions: codes and flags, dates and waits, guarded ratios."""

from tolk.functions import codes, dates, ratios

__all__ = ["codes", "dates", "ratios"]
