"""Field extraction from Apache common/combined access-log lines.

A line is read by position after splitting on single spaces:

    client - user [dd/Mon/yyyy:HH:mm:ss +zone] "METHOD path proto" status bytes ...
    token 0          token 3               token 4

Everything here returns a Column built from Spark SQL built-ins, so parsing
stays inside whole-stage code generation and never calls into Python.  No
expression raises on a short, empty or malformed line: missing parts are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The optional dotted-quad pattern of the detector's line filter.  The whole
# group is optional, so it matches the empty string: every non-null
# line passes.
OPTIONAL_IPV4_PATTERN = r"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})?"

# A line that starts with a valid IPv4 address (parts 0-255) and white space.
STRICT_IPV4_PREFIX_PATTERN = (
    r"^(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\s"
)

# English month names, January to December.  Under the strict month rule only
# these exact spellings (case included) give a month.
FULL_MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# English month names as they appear in log time text, three-letter forms,
# January to December.
SHORT_MONTH_NAMES = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# Datetime patterns of the bracketed time text: three-letter or full month
# name.  Spark parses month text case-insensitively and rejects dates that do
# not exist.
SHORT_MONTH_FORMAT = "d/MMM/yyyy:HH:mm:ss"
FULL_MONTH_FORMAT = "d/MMMM/yyyy:HH:mm:ss"

_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_count_at_least(value: Column | str, n: int) -> Column:
    """True when splitting on single spaces gives at least ``n`` tokens.

    Counted with ``substring_index`` (a linear scan): the prefix before the
    (n-1)-th space is shorter than the line only if that space exists.  A
    ``LIKE '% % %'`` test would compile to a backtracking regex that is slow
    on the long query strings floods carry.
    """
    value = _col(value)
    if n <= 1:
        return value.isNotNull()
    return F.octet_length(F.substring_index(value, " ", n - 1)) < F.octet_length(value)


def _token(value: Column, i: int) -> Column:
    """Token ``i`` (0-based) of the line split on single spaces, null if absent."""
    cut = F.substring_index(F.substring_index(value, " ", i + 1), " ", -1)
    return F.when(token_count_at_least(value, i + 1), cut)


def client_of(value: Column | str) -> Column:
    """Text before the first space: whole line if none, empty if it starts with one."""
    return F.substring_index(_col(value), " ", 1)


def time_text(value: Column | str) -> Column:
    """Token 3 without its first character, e.g. ``25/May/2015:23:11:53``."""
    return F.substring(_token(_col(value), 3), 2, 1 << 30)


def _parse_utc(text: Column, fmt: str) -> Column:
    # Appending an explicit +0000 offset makes the result independent of the
    # session time zone: the wall-clock text is read as UTC.
    # The pattern would also take a signed year of more digits.
    year = F.substring_index(F.split_part(text, F.lit("/"), F.lit(3)), ":", 1)
    return F.when(F.length(year) == 4, F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z")))


def event_time(tt: Column | str) -> Column:
    """Parse time text with a three-letter or full month name, any case, as UTC.

    The month word's length picks the one pattern that can match, so each
    row is parsed once; impossible dates (29/Feb/2026, 31/April) give null.
    """
    tt = _col(tt)
    month = F.split_part(tt, F.lit("/"), F.lit(2))
    return F.when(F.length(month) == 3, _parse_utc(tt, SHORT_MONTH_FORMAT)).otherwise(
        _parse_utc(tt, FULL_MONTH_FORMAT)
    )


def event_time_full_month(tt: Column | str) -> Column:
    """Parse time text only when the month is a full English name spelled exactly."""
    tt = _col(tt)
    month = F.split_part(tt, F.lit("/"), F.lit(2))
    return F.when(month.isin(*FULL_MONTH_NAMES), _parse_utc(tt, FULL_MONTH_FORMAT))


def zone_offset(value: Column | str) -> Column:
    """Token 4 without a trailing ``]`` when it is a sign and four digits, else null."""
    raw = F.regexp_extract(_token(_col(value), 4), r"^([+-][0-9]{4})\]?\z", 1)
    return F.when(raw != "", raw)


def event_time_utc(value: Column | str) -> Column:
    """Event time corrected to UTC by the line's zone offset (10:00 -0500 is 15:00).

    The offset is a sign and ``hhmm``; a missing or malformed
    offset gives null.
    """
    value = _col(value)
    zone = zone_offset(value)
    hh, mm = F.substring(zone, 2, 2).cast("int"), F.substring(zone, 4, 2).cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = hh * 60 + mm
    local = event_time(time_text(value))
    shifted = local - F.make_dt_interval(mins=sign * minutes)
    return F.when(zone.isNotNull() & (mm < 60), shifted)


def parse_reason(value: Column | str, event_datetime: Column | str) -> Column:
    """Why a line has no event time: 'empty', 'too_few_tokens', 'bad_time', else 'ok'."""
    value, ts = _col(value), _col(event_datetime)
    return (
        F.when(ts.isNotNull(), F.lit("ok"))
        .when(value == "", F.lit("empty"))
        .when(~token_count_at_least(value, 4), F.lit("too_few_tokens"))
        .otherwise(F.lit("bad_time"))
    )


def status_code(value: Column | str) -> Column:
    """HTTP status: the digits of the first ``" ddd `` in the line, else null."""
    code = F.regexp_extract(_col(value), r'" ([0-9]{3}) ', 1)
    return F.when(code != "", code)


def request_text(value: Column | str) -> Column:
    """Text between the first two double quotes, null if the line has fewer than two."""
    value = _col(value)
    inner = F.substring_index(F.substring_index(value, '"', 2), '"', -1)
    quotes = F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))
    return F.when(quotes >= 2, inner)


def page(value: Column | str) -> Column:
    """The requested path without its query: token 1 of the request text, up to any ``?``; null if missing."""
    return F.substring_index(_token(request_text(value), 1), "?", 1)


def response_size(value: Column | str) -> Column:
    """Bytes sent: the text after the first ``" ddd `` where it is 1 to 12 digits, else 0."""
    digits = F.regexp_extract(_col(value), r'" [0-9]{3} ([^ ]*)', 1)
    return F.when(digits.rlike(r"^[0-9]{1,12}\z"), digits.try_cast("long")).otherwise(F.lit(0))


def is_dotted_quad(ip: Column | str) -> Column:
    """Four dot-separated decimal parts of one to three digits, each 0 to 255."""
    ip = _col(ip)
    parts_ok = F.forall(F.split(ip, r"\."), lambda p: p.try_cast("int") <= 255)
    return ip.rlike(_DOTTED_QUAD) & parts_ok


def ipv4_subnet24(ip: Column | str) -> Column:
    """``a.b.c.0/24`` for a dotted quad (parts without leading zeros), else null."""
    ip = _col(ip)
    parts = F.split(ip, r"\.")
    net = F.concat_ws(".", *[parts.getItem(i).try_cast("int").cast("string") for i in range(3)])
    return F.when(is_dotted_quad(ip), F.concat(net, F.lit(".0/24")))


def ipv4_number(ip: Column | str) -> Column:
    """The address of a dotted quad as a number, else null; leading zeros don't matter."""
    ip = _col(ip)
    number = F.aggregate(F.split(ip, r"\."), F.lit(0).cast("long"), lambda n, part: n * 256 + part.try_cast("long"))
    return F.when(is_dotted_quad(ip), number)


def client_kind(ip: Column | str) -> Column:
    """Kind of client text: 'empty', 'ipv4', 'ipv6', 'hostname' or 'other'."""
    ip = _col(ip)
    colons = F.length(ip) - F.length(F.regexp_replace(ip, ":", ""))
    return (
        F.when(ip == "", F.lit("empty"))
        .when(is_dotted_quad(ip), F.lit("ipv4"))
        .when((colons >= 2) & ip.rlike(r"^[0-9A-Fa-f:]+\z"), F.lit("ipv6"))
        .when(ip.rlike(r"^[A-Za-z0-9.\-]+\z") & ip.rlike(r"[A-Za-z]"), F.lit("hostname"))
        .otherwise(F.lit("other"))
    )
