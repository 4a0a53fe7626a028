"""Column expressions that turn raw telemetry text into typed values.

Every rule here is a native Spark expression, so cleansing stays inside
whole-stage code generation and never leaves the JVM.  A value that a rule
cannot accept becomes NULL; the row itself survives.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes (all lie below U+3001).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# A number: optional sign, digits with an optional fraction or a bare
# fraction, optional exponent.  Guards casts, since Spark's own string to
# double cast would also take '1d', 'NaN' or 'Infinity'.
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integer text: optional sign and digits only.
INTEGER_RE = r"^[+-]?[0-9]+$"

INT_MIN, INT_MAX = -2147483648, 2147483647
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace (tabs, CR and Unicode spaces too)."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_text(c: Column, keep_single_quote: bool = False) -> Column:
    """Remove CR, LF and double quotes (and single quotes unless kept), then strip."""
    drop = "\r\n\"" if keep_single_quote else "\r\n\"'"
    return strip_ws(F.translate(c, drop, ""))


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_RE)


def number_double(c: Column) -> Column:
    """The number's value as a double, NULL unless the text is a number."""
    return F.when(is_number(c), c.try_cast("double"))


def truncated_int(c: Column, lo: int = INT_MIN, hi: int = INT_MAX,
                  d: Column | None = None) -> Column:
    """A number truncated toward zero, NULL unless it lies in lo..hi.

    d: the text's value as a double when a projection already computed it.
    """
    d = number_double(c) if d is None else d
    return F.when((d > F.lit(lo - 1.0)) & (d < F.lit(hi + 1.0)), d.cast("int"))


def boolean_or_int(c: Column, d: Column | None = None) -> Column:
    """'true'/'false' in any case give 1/0; otherwise a truncated 32-bit number."""
    low = F.lower(c)
    return (
        F.when(low == "true", F.lit(1))
        .when(low == "false", F.lit(0))
        .otherwise(truncated_int(c, d=d))
    )


def strict_int(c: Column, lo: int = INT_MIN, hi: int = INT_MAX) -> Column:
    """Integer text (sign and digits only) within lo..hi, else NULL."""
    v = F.when(c.rlike(INTEGER_RE), c.try_cast("decimal(38,0)"))
    return F.when(v.between(lo, hi), v.cast("int"))


def small_number(c: Column) -> Column:
    """A number truncated toward zero, or 'true'/'false' as 1/0, if it fits a smallint; else NULL.

    Reads the text once.  A filter on the result is copied below other steps by the
    optimizer together with all that the text is made of, so every further use would cost.
    """
    text = F.regexp_replace(F.regexp_replace(c, "(?i)^true$", "1"), "(?i)^false$", "0")
    return F.regexp_extract(text, NUMBER_RE, 0).try_cast("double").try_cast("smallint")


def small_int(c: Column) -> Column:
    """Integer text that fits a smallint, else NULL; reads the text once, as ``small_number`` does."""
    return F.regexp_extract(c, INTEGER_RE, 0).try_cast("smallint")


def rounded_2(c: Column, d: Column | None = None) -> Column:
    """The number rounded half-even to two places on its exact decimal value.

    Values too large for decimal(38,18) fall back to rounding the double.
    """
    d = number_double(c) if d is None else d
    exact = F.bround(c.try_cast("decimal(38,18)"), 2).cast("double")
    finite = ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(d.isNotNull(), F.coalesce(exact, F.when(finite, F.bround(d, 2))))


_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})$"


def parse_timestamp(c: Column) -> Column:
    """'yyyy-M-d H:m:s', else 'M/d/yyyy H:m:s'; unpadded parts allowed, real dates only.

    The text has no zone and the result neither, so it never depends on the session time zone.
    """
    year_first = F.regexp_replace(c, _MDY, "$3-$1-$2 $4")
    return F.regexp_extract(year_first, _YMD, 0).try_cast("timestamp_ntz")


# Most values are plain: they need no cleaning and follow one short notation.  The functions below
# read those at a fraction of the cost of the full rules, and give NULL for any other text.

def plain_int(c: Column) -> Column:
    """The 32-bit integer whose usual notation the text is, such as '12' or '-3'."""
    v = c.try_cast("int")
    return F.when(v.cast("string") == c, v)


def plain_rounded_2(c: Column) -> Column:
    """A decimal without sign or exponent, such as '8.125', rounded half-even to two places."""
    return F.when(c.rlike(r"^[0-9]{1,9}(\.[0-9]{1,9})?$"), F.bround(c.try_cast("decimal(18,9)"), 2).cast("double"))


def plain_timestamp(c: Column) -> Column:
    """A time written as 'yyyy-MM-dd HH:mm:ss'."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), c.try_cast("timestamp_ntz"))


def record_hash(raw_cols: list[str]) -> Column:
    """Lower-case hex MD5 of the raw values in column order, NULL as empty, joined by ';'."""
    return F.md5(F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in raw_cols]))


def raw_record(raw_cols: list[str]) -> Column:
    """The raw values in column order, NULL as empty, joined by ';'."""
    return F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in raw_cols])


def pair_split(c: Column) -> tuple[Column, Column, Column]:
    """(number of ';' parts, first part stripped, second part stripped) of 'X;Y'."""
    parts = F.split(c, ";", -1)
    return F.size(parts), strip_ws(F.get(parts, 0)), strip_ws(F.get(parts, 1))


def pair_parts(n: Column, a: Column, b: Column) -> tuple[Column, Column]:
    """Two smallint parts; both NULL unless there are exactly two numeric parts."""
    ok = (n == 2) & is_number(a) & is_number(b)
    return (
        F.when(ok, truncated_int(a, SMALLINT_MIN, SMALLINT_MAX)).cast("smallint"),
        F.when(ok, truncated_int(b, SMALLINT_MIN, SMALLINT_MAX)).cast("smallint"),
    )


def calendar_date_id(ts: Column) -> Column:
    """yyyymmdd of a timestamp as an int."""
    return F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)


def calendar_date(date_id: Column) -> Column:
    """The day that a calendar key stands for."""
    return F.make_date(F.floor(date_id / 10000).cast("int"), F.floor(date_id / 100).cast("int") % 100, date_id % 100)



def minute_of_day(ts: Column) -> Column:
    """hour*60 + minute; seconds dropped."""
    return F.hour(ts) * 60 + F.minute(ts)


def minute_index(ts: Column) -> Column:
    """Minutes since 1970-01-01 of the timestamp cut to the minute (zone free)."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 1440 + minute_of_day(ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-free timestamp."""
    return (F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600
            + F.minute(ts) * 60 + F.second(ts).cast("bigint"))


def before_second(ts: Column, second: float) -> Column:
    """Whether the whole seconds of a zone-free timestamp are below a number of seconds since 1970-01-01.

    Compares times as they are, which costs far less than taking each apart."""
    limit = datetime(1970, 1, 1) + timedelta(seconds=math.ceil(second))
    return ts < F.lit(limit.isoformat(" ")).cast("timestamp_ntz")
