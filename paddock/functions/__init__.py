"""Column expressions shared by the jobs (all JVM-side built-ins except text folding)."""

from paddock.functions.columns import (age_in_years, clock_to_ms, decade_of, full_name,
                                       is_placeholder, ms_to_clock, race_timestamp)

__all__ = ["age_in_years", "clock_to_ms", "decade_of", "full_name", "is_placeholder",
           "ms_to_clock", "race_timestamp"]
