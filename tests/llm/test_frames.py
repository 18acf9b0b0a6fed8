"""Intermediate tables in the shared folder."""

import time

from floodsense.llm.frames import checkpointed


def shuffle_files(spark):
    files = spark._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in files.split("\n") if "shuffle_" in name}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    stored = checkpointed(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert stored.count() == 7
