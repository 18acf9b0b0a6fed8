"""From raw lines to typed requests.

Topic records carry the line as UTF-8 bytes; log files carry it as text.  Both
end up as ``value STRING`` and are parsed by the same expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.functions import logline as L


def messages_to_lines(records: DataFrame) -> DataFrame:
    """Topic records -> ``value STRING``; key and broker fields dropped, nulls kept.

    A plain cast never fails on bytes that are not valid UTF-8 (``decode``
    would under ANSI mode).
    """
    return records.select(F.col("value").cast("string").alias("value"))


def topic_lines(records: DataFrame) -> DataFrame:
    """Decoded lines of every record that has a value; repeated records kept."""
    return messages_to_lines(records.where(F.col("value").isNotNull()))


def key_by_client(lines: DataFrame) -> DataFrame:
    """``value`` -> ``key, value`` with key = text before the first space; nothing dropped."""
    return lines.select(L.client_of("value").alias("key"), F.col("value"))


def pattern_filter(lines: DataFrame, pattern: str = L.OPTIONAL_IPV4_PATTERN) -> DataFrame:
    """Keep lines containing a match of ``pattern`` (unanchored).

    With the default optional pattern this keeps every non-null line.
    """
    return lines.where(F.col("value").rlike(pattern))


def strict_ipv4_filter(lines: DataFrame) -> DataFrame:
    """Keep lines starting with a valid dotted quad followed by white space."""
    return pattern_filter(lines, L.STRICT_IPV4_PREFIX_PATTERN)


def request_fields(lines: DataFrame) -> DataFrame:
    """Add ``ip`` (token 0) and ``time_text`` (token 3 minus its first character)."""
    return lines.withColumns(
        {"ip": L.client_of("value"), "time_text": L.time_text("value")}
    )


def with_computed_once(df: DataFrame, columns: dict) -> DataFrame:
    """Add computed columns that later filters and joins cannot duplicate.

    Catalyst pushes filters on derived columns (``event_datetime IS NOT NULL``
    added by windows and joins) below the projection that defines them and
    inlines the defining expression there, so the line would be parsed again
    for every such filter.  Passing the row through ``inline(array(struct))``
    evaluates the expressions once per row; filters on the generated columns
    stay above it.
    """
    fields = [F.col(c) for c in df.columns] + [c.alias(n) for n, c in columns.items()]
    return df.select(F.inline(F.array(F.struct(*fields))))


def parse_requests(lines: DataFrame, full_month_only: bool = False) -> DataFrame:
    """Add ``ip`` and ``event_datetime``; unparsable lines keep a null time.

    ``full_month_only`` applies the strict month rule: only exactly spelled
    full English month names give a time.
    """
    tt = L.time_text("value")
    ts = L.event_time_full_month(tt) if full_month_only else L.event_time(tt)
    return with_computed_once(lines, {"ip": L.client_of("value"), "event_datetime": ts})


def parse_requests_utc(lines: DataFrame) -> DataFrame:
    """Add ``ip`` and ``event_datetime_utc``: local time shifted by the line's offset."""
    return with_computed_once(
        lines, {"ip": L.client_of("value"), "event_datetime_utc": L.event_time_utc("value")}
    )


def with_parse_reason(requests: DataFrame) -> DataFrame:
    """Add ``reason``: 'ok' or why the line has no event time."""
    return requests.withColumn("reason", L.parse_reason("value", "event_datetime"))


def quarantine(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into (parsed rows, quarantined rows with a reason)."""
    tagged = with_parse_reason(requests)
    good = tagged.where(F.col("reason") == "ok").drop("reason")
    bad = tagged.where(F.col("reason") != "ok")
    return good, bad


def access_log_fields(lines: DataFrame) -> DataFrame:
    """Add the typed parts of common and combined log lines, and ``fits``: whether the whole line has that form.

    The form is ``ip identity user [time zone] "method path protocol" status bytes``, where
    ``"referer" "agent"`` may follow, with one space between parts.  As no part holds a
    double quote, a line is cut at the quotes first and then at spaces.  Only path, referer
    and agent may hold spaces, and only the last two may be empty.  A ``-`` as user, bytes,
    referer or agent is null.  All parts of a line that does not fit are null.
    """
    value = F.col("value")
    cut = with_computed_once(lines, {"quoted": F.split(value, '"', -1), "zoned": F.split(F.substring_index(value, '"', 1), " ", -1)})
    request = F.get("quoted", F.lit(1))
    method, protocol = F.substring_index(request, " ", 1), F.substring_index(request, " ", -1)
    tail = F.split(F.get("quoted", F.lit(2)), " ", -1)
    time = F.substring(F.get("zoned", F.lit(3)), 2, 1 << 30)
    parts = with_computed_once(cut, {
        "method": method, "protocol": protocol, "tail": tail, "event_datetime": L.event_time(time),
        # What lies between the first and the last space; null where these are one.
        "path": F.when(F.char_length(request) > F.char_length(method) + F.char_length(protocol) + 2, F.substring(
            request, F.char_length(method) + 2, F.char_length(request) - F.char_length(method) - F.char_length(protocol) - 2)),
    })
    head = [F.get("zoned", F.lit(i)) for i in range(6)]
    combined = F.size("quoted") == 7
    zone = F.regexp_extract(head[4], r"^([+-][0-9]{4})\]\z", 1)
    status, sent = F.get("tail", F.lit(1)), F.get("tail", F.lit(2))
    fits = (
        (F.size("zoned") == 6) & (head[0] != "") & (head[1] != "") & (head[2] != "") & head[3].startswith("[") & (zone != "") & (head[5] == "")
        & F.col("event_datetime").isNotNull() & (F.col("method") != "") & (F.col("protocol") != "") & F.col("path").isNotNull()
        & (F.get("tail", F.lit(0)) == "") & status.rlike(r"^[0-9]{3}\z") & sent.rlike(r"^(-|[0-9]{1,18})\z")
        & F.when(combined, (F.size("tail") == 4) & (F.get("tail", F.lit(3)) == "") & (F.get("quoted", F.lit(4)) == " ") & (F.get("quoted", F.lit(6)) == ""))
        .otherwise((F.size("quoted") == 3) & (F.size("tail") == 3))
    )
    checked = parts.withColumn("fits", F.coalesce(fits, F.lit(False)))
    typed = {
        "ip": head[0], "user": F.nullif(head[2], F.lit("-")), "event_datetime": F.col("event_datetime"), "zone": zone, "method": F.col("method"),
        "path": F.col("path"), "protocol": F.col("protocol"), "status": status.try_cast("int"), "bytes": sent.try_cast("bigint"),
        "referer": F.nullif(F.get("quoted", F.lit(3)), F.lit("-")), "agent": F.nullif(F.get("quoted", F.lit(5)), F.lit("-")),
    }
    return checked.select(*lines.columns, "fits", *[F.when(F.col("fits"), part).alias(name) for name, part in typed.items()])
