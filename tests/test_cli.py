"""The command line's backfill writes the alert table."""

import os
import tempfile

from floodsense import cli
from floodsense.sources import topic
from floodsense.sources.alert_table import ParquetAlertTable


def test_backfill_command(spark):
    root = tempfile.mkdtemp(prefix="cli-", dir=os.environ.get("TMPDIR", "/tmp"))
    os.makedirs(os.path.join(root, "in"))
    # Made-up log lines for the test: one client with 150 requests in a minute.
    line = '192.0.2.1 - - [25/May/2015:23:11:53 +0000] "GET / HTTP/1.1" 200 512'
    with open(os.path.join(root, "in", "a.log"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([line] * 150 + ["garbage"]) + "\n")
    table_path = os.path.join(root, "table")
    assert cli.main(["backfill", "--lines", os.path.join(root, "in"), "--table", table_path]) == 0
    rows = ParquetAlertTable(spark, table_path).read().collect()
    assert [(r["ip"], r["count"]) for r in rows] == [("192.0.2.1", 150)]
