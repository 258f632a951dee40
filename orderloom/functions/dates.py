"""Parsing for order dates, which the billing systems export as ``yyyyMMdd`` strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import as_column

DAY_FORMAT = "yyyyMMdd"

_MIN_YEAR = "0001"


def parse_day(date_str: Column | str) -> Column:
    """Parse exactly eight ASCII digits as a date; return null for malformed or invalid dates.

    Uses a cast because, unlike ``to_date``, it does not depend on the session time zone or parser
    policy. The cast rejects invalid characters in every position but the last, so checking that
    position separately avoids running a regex on every row.
    """
    date_str = as_column(date_str)
    ends_in_digit = date_str.substr(8, 1).between("0", "9")
    is_well_formed = (
        (F.octet_length(date_str) == 8) & (date_str >= _MIN_YEAR) & ends_in_digit
    )
    iso_date = F.concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    return F.when(is_well_formed, iso_date.try_cast("date"))
