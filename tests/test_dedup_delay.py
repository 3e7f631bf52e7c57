"""Removal of redelivered messages with a memory of limited length."""

import datetime as dt
import os
import random

import pytest

from reviewflow.sources.topics import TOPIC_SCHEMA
from reviewflow.streaming.dedup import run_dedup_within_delay

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def expected(rows, hours):
    last, passed = {}, []
    for key, value, topic, _, _, at, _ in sorted(rows, key=lambda r: r[5]):
        copy = (topic, key, value)
        if copy not in last or at > last[copy] + dt.timedelta(hours=hours):
            last[copy] = at
            passed.append((*copy, at))
    return sorted(passed, key=str)


@pytest.mark.parametrize("batches", [2, 9])
def test_copies_pass_again_after_the_delay(spark, tmp_path, batches):
    pick = random.Random(4)
    rows = [(pick.choice([None, b"", b"k"]), pick.choice([None, b"", b"v", f"v{i // 40}".encode()]), pick.choice(["a", "b"]), 0, i,
             START + dt.timedelta(hours=i // 3), 0) for i in range(900)]
    source, out = tmp_path / "topic", str(tmp_path / "out")
    sizes = []
    for n in range(batches):
        part = rows[n * 900 // batches:(n + 1) * 900 // batches]
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
        run_dedup_within_delay(spark, str(source), out, hours=24)
        sizes.append(spark.read.parquet(os.path.join(out, "checkpoint", "remembered", str(n))).count())
    # A job that stops before saving its progress repeats its last batch, which adds nothing.
    commits = os.path.join(out, "checkpoint", "dedup", "commits")
    for name in (str(batches - 1), f".{batches - 1}.crc"):
        os.remove(os.path.join(commits, name))
    found = run_dedup_within_delay(spark, str(source), out, hours=24).collect()
    bare = [(r["topic"], r["key"] and bytes(r["key"]) if r["key"] is not None else None,
             bytes(r["value"]) if r["value"] is not None else None, r["timestamp"].replace(tzinfo=dt.timezone.utc)) for r in found]
    assert sorted([(t, b"" if k == bytearray() else k, v, at) for t, k, v, at in bare], key=str) == expected(rows, 24)
    assert max(sizes) <= 30
