"""Column expressions for visit records: names, times of day and day parts.

Times of day are whole seconds since midnight held in integer columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-part boundaries, in seconds since midnight: a check-in up to 10:00:00 is
# Morning, one from 10:01:00 to 17:00:00 is Day, and anything else is Evening
# (so 10:00:01 to 10:00:59 falls through to Evening).
MORNING_END = 36000
DAY_START = 36060
DAY_END = 61200

DAY_PARTS = ("Morning", "Day", "Evening")


def name_token(name: Column | str, i: int) -> Column:
    """Token ``i`` (1-based) of a name split on single blanks; '' when missing, NULL for a NULL name."""
    return F.split_part(F.col(name) if isinstance(name, str) else name, F.lit(" "), F.lit(i))


def swap_first_two_tokens(name: Column | str) -> Column:
    """Token 2, a blank, token 1; later tokens are dropped."""
    return F.concat(name_token(name, 2), F.lit(" "), name_token(name, 1))


def last_first(last: Column | str, first: Column | str) -> Column:
    """``last first``; NULL when either part is NULL."""
    return F.concat(F.col(last) if isinstance(last, str) else last, F.lit(" "),
                    F.col(first) if isinstance(first, str) else first)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end`` seconds, rounded half up (150 s -> 3)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor((e - s + F.lit(30)) / F.lit(60)).cast("int")


def day_part(time_in: Column | str, morning_end: int = MORNING_END, day_start: int = DAY_START,
             day_end: int = DAY_END) -> Column:
    t = F.col(time_in) if isinstance(time_in, str) else time_in
    return (F.when(t <= F.lit(morning_end), F.lit("Morning"))
            .when(t.between(F.lit(day_start), F.lit(day_end)), F.lit("Day"))
            .otherwise(F.lit("Evening")))


def interval_invalid(time_in: Column | str, time_out: Column | str) -> Column:
    """True when a time is missing or the visit ends before it starts (equal times pass)."""
    a = F.col(time_in) if isinstance(time_in, str) else time_in
    b = F.col(time_out) if isinstance(time_out, str) else time_out
    return a.isNull() | b.isNull() | (a > b)


DAY_SECONDS = 86400
# Longer visits across midnight are taken for a mix-up of the two times.
LONGEST_NIGHT = 6 * 3600


def overnight(time_in: Column, time_out: Column) -> Column:
    """True for a visit that starts before midnight and ends after it, at most six hours later."""
    in_day = time_in.between(0, DAY_SECONDS - 1) & time_out.between(0, DAY_SECONDS - 1)
    return in_day & (time_in > time_out) & (DAY_SECONDS - time_in + time_out <= LONGEST_NIGHT)
