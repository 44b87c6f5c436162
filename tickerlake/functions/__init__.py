"""Column-level helpers shared by the operators."""

from tickerlake.functions.arrays import head_mean, head_squared_deviations, newest_first, prepend_trim
from tickerlake.functions.dates import epoch_ms_to_date, epoch_ns_to_date, parse_utc_timestamp, utc_date
from tickerlake.functions.numeric import cents, round_half_up

__all__ = [
    "cents",
    "epoch_ms_to_date",
    "epoch_ns_to_date",
    "head_mean",
    "head_squared_deviations",
    "newest_first",
    "parse_utc_timestamp",
    "prepend_trim",
    "round_half_up",
    "utc_date",
]
