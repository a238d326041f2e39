"""Merged stream output holds every record once: before, during and after a merge, and after a killed one."""

import datetime as dt

import pytest

from comparing import multiset
from quoteflow.sources.topics import Topic
from quoteflow.streaming.archive import archive_files, compacted_days, read_archive, start_archive


@pytest.fixture
def archive(spark, scratch):
    topic, out = Topic("send-crypto", format="parquet", path=f"{scratch}/topic"), f"{scratch}/archive"
    sent = []

    def write(batches):
        for _ in range(batches):
            n = len(sent)
            rows = [(n + i, f"m{n + i}".encode() if i else None, dt.datetime(2025, 3, 1 + (n + i) % 3, 5)) for i in range(4)]
            sent.extend(rows)
            spark.createDataFrame(rows, "offset bigint, value binary, timestamp timestamp").coalesce(1).write.parquet(f"{topic.path}/{n:04d}")
        start_archive(spark, topic, out, f"{scratch}/checkpoint", "availableNow", maxFilesPerTrigger="1").awaitTermination()

    check = lambda: multiset(read_archive(spark, out).select("offset", "value", "timestamp").collect()) == multiset(sent)
    return out, write, check


def test_readers_and_the_stream_go_on(spark, archive):
    out, write, check = archive
    write(6)
    files = archive_files(out)
    reader = files.read(spark)
    rows = reader.count()
    days = {r["day"].day: r for r in compacted_days(spark, out).collect()}
    assert check() and reader.count() == rows == 24
    assert {d: (r["records"], r["files_before"], r["files_after"]) for d, r in days.items()} == {d: (8, 6, 1) for d in (1, 2, 3)}
    assert days[1]["first_offset"] == 0 and days[1]["last_offset"] == 21 and days[1]["value_bytes"] == len("m3m6m9m15m18m21")
    write(2)
    assert check() and sum(map(len, files.files_by_partition(spark).values())) == 3 + 6
    assert files.compact(spark) == 9 and check() and files.compact(spark) == 0 and check()


def test_a_killed_merge_changes_nothing(spark, archive, monkeypatch):
    out, write, check = archive
    write(3)
    files = archive_files(out)
    before = files.files(spark)

    def killed(*_):
        raise RuntimeError("killed")

    with monkeypatch.context() as patched:
        patched.setattr(type(files), "_commit", killed)
        with pytest.raises(RuntimeError, match="killed"):
            files.compact(spark)
    assert files.files(spark) == before and check()
    assert files.compact(spark) == 9 and check()


def test_large_partitions_keep_several_files(spark, archive):
    out, write, check = archive
    write(6)
    files = archive_files(out)
    size = sum(len(open(p.removeprefix("file://"), "rb").read()) for p in files.files(spark)) // 3
    files.compact(spark, target_bytes=size * 2 // 3)
    counts = [len(paths) for paths in files.files_by_partition(spark).values()]
    assert check() and all(1 <= n <= 2 for n in counts) and max(counts) == 2
    assert read_archive(spark, f"{out}-absent").count() == 0
