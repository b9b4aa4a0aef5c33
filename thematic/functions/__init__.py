"""Column expressions shared by the operators: strict dates, lenient numbers, month ends."""

from thematic.functions.dates import as_date, in_range, is_bad_date_text, month_ends, parse_ymd, wall_clock
from thematic.functions.numbers import digits_to_long, finite_double, lenient_double
from thematic.functions.keys import bucket_of

__all__ = [
    "as_date", "in_range", "month_ends", "parse_ymd", "is_bad_date_text", "wall_clock",
    "digits_to_long", "finite_double", "lenient_double", "bucket_of",
]
