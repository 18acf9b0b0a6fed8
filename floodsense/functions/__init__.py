"""Column expressions over access-log text; all are Spark built-ins (JVM-side)."""

from floodsense.functions.logline import (
    FULL_MONTH_NAMES,
    OPTIONAL_IPV4_PATTERN,
    STRICT_IPV4_PREFIX_PATTERN,
    client_kind,
    client_of,
    event_time,
    event_time_full_month,
    event_time_utc,
    ipv4_subnet24,
    is_dotted_quad,
    parse_reason,
    request_text,
    status_code,
    time_text,
    token_count_at_least,
    zone_offset,
)

__all__ = [
    "FULL_MONTH_NAMES",
    "OPTIONAL_IPV4_PATTERN",
    "STRICT_IPV4_PREFIX_PATTERN",
    "client_kind",
    "client_of",
    "event_time",
    "event_time_full_month",
    "event_time_utc",
    "ipv4_subnet24",
    "is_dotted_quad",
    "parse_reason",
    "request_text",
    "status_code",
    "time_text",
    "token_count_at_least",
    "zone_offset",
]
