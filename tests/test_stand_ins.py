"""Stand-ins keep what networks share and hide the rest."""

import ipaddress
import os
import random

from floodsense.operators.stand_ins import with_stand_ins
from floodsense.plans import file_reports
from tests.compare import data_dir


def number(text):
    """The address of a dotted quad without leading zeros, else None."""
    try:
        return int(ipaddress.IPv4Address(text))
    except ValueError:
        return None


def check_pairs(pairs):
    """pairs: {client: stand-in}."""
    assert len(set(pairs.values())) == len(pairs)
    assert all((number(ip) is None) == (number(hidden) is None) for ip, hidden in pairs.items())
    # In order, the neighbours decide what any two addresses share.
    addresses = sorted((number(ip), number(hidden)) for ip, hidden in pairs.items() if number(ip) is not None)
    for (a, x), (b, y) in zip(addresses, addresses[1:], strict=False):
        assert (a ^ b).bit_length() == (x ^ y).bit_length()


def test_stand_ins_share_the_same_leading_bits(spark):
    draw = random.Random(8)
    near = [f"198.51.{draw.randrange(4)}.{draw.randrange(256)}" for _ in range(300)]
    far = [str(ipaddress.IPv4Address(draw.getrandbits(32))) for _ in range(300)]
    odd = ["", "-", "::1", "010.0.0.1", "10.0.0.1\n", "10.0.0.256", "0.0.0.0", "255.255.255.255", "o'neil.example", "1.2.3", "1.2.3.00"]
    rows = spark.createDataFrame([(ip,) for ip in {*near, *far, *odd}] + [(None,)], "ip string")
    one, again, other = (dict(map(tuple, with_stand_ins(rows, secret).collect())) for secret in ("a", "a", "b"))
    assert one == again and one.pop(None) is None and other.pop(None) is None
    check_pairs(one)
    assert sum(one[ip] == other[ip] for ip in one) < 5 and sum(one[ip] == ip for ip in one) < 5


def test_shareable_requests_of_the_log_files(spark):
    for scale in ("odd", "sf0.01"):
        folder = os.path.join(data_dir(), scale)
        shared = file_reports.shareable_requests(spark, folder, "made up for the test")
        timed = file_reports.file_requests(spark, folder).where("event_datetime IS NOT NULL").select("file_name", "line_no", "ip", "event_datetime")
        joined = timed.join(shared, ["file_name", "line_no", "event_datetime"])
        assert joined.count() == timed.count() == shared.count()
        pairs = [tuple(r) for r in joined.select("ip", "client").distinct().collect()]
        assert len(dict(pairs)) == len(pairs)
        check_pairs(dict(pairs))
