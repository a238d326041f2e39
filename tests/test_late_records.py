"""Late records kept by a running stream are those that the audit of hourly runs finds."""

from pyspark.sql import functions as F

from comparing import multiset
from quoteflow.plans import stream_jobs
from quoteflow.sources.topics import Topic
from quoteflow.streaming.late_records import read_late_records, start_late_records


def test_hourly_runs_match_the_audit(spark, data_dir, scratch):
    ticks = spark.read.parquet(f"{data_dir}/sf0.01/quote_ticks.parquet").withColumn("hour", F.date_trunc("hour", "timestamp"))
    hours = [r[0] for r in ticks.select("hour").distinct().orderBy("hour").limit(30).collect()]
    some = ticks.where(F.col("hour").isin(hours)).persist()
    some.drop("hour").write.parquet(f"{scratch}/tables/quote_ticks.parquet")
    topic = Topic("send-crypto", format="parquet", path=f"{scratch}/topic")
    run = lambda: start_late_records(spark, topic, f"{scratch}/out", f"{scratch}/checkpoint", maxFilesPerTrigger="1").awaitTermination()
    for i, hour in enumerate(hours):
        some.where(F.col("hour") == hour).drop("hour").coalesce(1).write.parquet(f"{topic.path}/{i:03d}")
        if i in (9, 10):
            run()
    run()
    run()
    expected = stream_jobs.late_rows_dropped(spark, f"{scratch}/tables").collect()
    assert multiset(read_late_records(spark, f"{scratch}/out").collect()) == multiset(expected) and len(expected) > 5
