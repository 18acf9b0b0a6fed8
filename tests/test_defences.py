"""The replayed rate limit and the block list against plain Python, on small made-up inputs and the shared tables."""

import datetime as dt
import ipaddress
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

from floodsense.operators import block_list
from floodsense.operators.rate_limit import refused_requests
from floodsense.plans import topic_reports
from floodsense.sources import tables as T
from tests.compare import data_dir

START = dt.datetime(2026, 3, 1)


def expected_refusals(requests):
    """requests: (ip, time).  One request after the other, with exact fractions."""
    allowance, last, total, refused = {}, {}, Counter(), Counter()
    for ip, time in sorted(r for r in requests if r[1] is not None):
        since = Fraction(int((time - last.get(ip, time)).total_seconds()), 60)
        allowance[ip] = min(Fraction(100), allowance.get(ip, Fraction(100)) + 100 * since)
        last[ip] = time
        minute = (time.replace(second=0), ip)
        total[minute] += 1
        if allowance[ip] >= 1:
            allowance[ip] -= 1
        else:
            refused[minute] += 1
    return sorted((start, ip, total[start, ip], n) for (start, ip), n in refused.items())


def test_rate_limit_equals_a_replay_of_single_requests(spark):
    draw = random.Random(4)
    rows = [(None if draw.random() < 0.01 else "steady", START + dt.timedelta(seconds=s)) for s in range(600) for _ in range(draw.choice([0, 1, 2, 5]))]
    rows = [(ip or "other", time) for ip, time in rows]
    rows += [("burst", START + dt.timedelta(seconds=s)) for s in [0] * 100 + [59] * 99 + [119] * 101 + [120] * 3 + [5000] * 250]
    rows += [("within", START + dt.timedelta(seconds=60 * m)) for m in range(5) for _ in range(100)] + [("timeless", None)] * 200
    got = refused_requests(spark.createDataFrame(rows, "ip string, event_datetime timestamp"))
    assert sorted(map(tuple, got.collect())) == expected_refusals(rows)


def test_rate_limit_on_the_topic(spark):
    for scale in ("odd", "sf0.01"):
        folder = os.path.join(data_dir(), scale)
        rows = [tuple(r) for r in topic_reports.topic_requests(spark, folder).select("ip", "event_datetime").collect()]
        assert sorted(map(tuple, topic_reports.rate_limit_replay(spark, folder).collect())) == expected_refusals(rows)


def expected_networks(hostile):
    """hostile: whether each address is.  Halves every /24 until a part holds one kind only."""
    found = []

    def split(network, inside):
        if all(hostile[a] for a in inside):
            while network.prefixlen < 32:
                half = next((h for h in network.subnets() if all(ipaddress.ip_address(a) in h for a in inside)), None)
                if half is None:
                    break
                network = half
            found.append((str(network), len(inside)))
        elif any(hostile[a] for a in inside):
            for half in network.subnets():
                part = [a for a in inside if ipaddress.ip_address(a) in half]
                if part:
                    split(half, part)

    blocks = defaultdict(list)
    for address in hostile:
        blocks[address >> 8].append(address)
    for prefix, inside in blocks.items():
        split(ipaddress.ip_network((prefix << 8, 24)), inside)
    return sorted(found)


def test_block_list_has_the_fewest_networks(spark):
    draw = random.Random(6)
    hostile = {(net << 8) + draw.randrange(256): draw.random() < share for net, share in [(0, 0.9), (0xC63364, 0.7), (0xFFFFFF, 0.95), (0xC00002, 1)] for _ in range(60)}
    clients = spark.createDataFrame(list(hostile.items()), "address long, hostile boolean")
    assert sorted(map(tuple, block_list.block_list(clients).collect())) == expected_networks(hostile)


def test_block_list_of_the_topic(spark):
    def number(ip):
        parts = (ip or "").split(".")
        fits = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
        return int.from_bytes(bytes(map(int, parts)), "big") if fits else None

    for scale in ("odd", "sf0.01"):
        folder = os.path.join(data_dir(), scale)
        votes, counts, known = Counter(), Counter(), set()
        for r in T.verdicts(spark, folder).collect():
            known.add(number(r.ip))
            votes[number(r.ip)] += {True: 1, False: -1, None: 0}[r.is_attack]
        for r in topic_reports.topic_requests(spark, folder).select("ip", "event_datetime").collect():
            known.add(number(r.ip))
            counts[number(r.ip), r.event_datetime and r.event_datetime.replace(second=0)] += 1
        flooding = {address for (address, minute), n in counts.items() if minute and n > 100}
        hostile = {a: votes[a] > 0 or (votes[a] == 0 and a in flooding) for a in known if a is not None}
        assert any(hostile.values())
        assert sorted(map(tuple, topic_reports.block_list(spark, folder).collect())) == expected_networks(hostile)
