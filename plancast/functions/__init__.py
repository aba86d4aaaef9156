"""Column expressions shared by the operators: time steps, cleaning, calendar, errors."""

from plancast.functions.timegrid import DAILY, FIVE_MINUTES, HOURLY, MINUTELY, Freq

__all__ = ["DAILY", "FIVE_MINUTES", "HOURLY", "MINUTELY", "Freq"]
