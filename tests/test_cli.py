"""The command line, run in-process on the test session."""

import json

from quoteflow.__main__ import main
from quoteflow.schemas import QUOTE
from quoteflow.sources.topics import Topic


def last_json(capsys):
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_batch_report_command(spark, data_dir, scratch, capsys):
    main(["batch-report", "--tables", f"{data_dir}/sf0.001", "--out", f"{scratch}/r"], stop=False)
    assert last_json(capsys)["assets"] > 0
    assert spark.read.parquet(f"{scratch}/r/vol_max").count() > 0


def test_window_report_command(spark, scratch, capsys):
    topic = Topic("in", format="parquet", path=f"{scratch}/in")
    messages = [(json.dumps({"Date": f"2024-03-01 10:{m:02d}:00", "Cryptomonnaie": "A", "PrixCloture": 1.0}),)
                for m in (1, 2, 45)]
    topic.publish(spark.createDataFrame(messages, "value string"))
    main(["window-report", "--source", f"{scratch}/in", "--sink", f"{scratch}/out", "--checkpoint", f"{scratch}/ck"],
         stop=False)
    assert last_json(capsys)["input_rows"] == 3
    assert Topic("out", format="parquet", path=f"{scratch}/out").read(spark).count() == 1


def test_file_export_command(spark, scratch, capsys):
    import datetime as dt

    from quoteflow.sources import fs
    from quoteflow.streaming.export import read_export

    args = ["file-export", "--watched", f"{scratch}/watched", "--target", f"{scratch}/target",
            "--overflow", f"{scratch}/overflow", "--checkpoint", f"{scratch}/ck"]
    main(args, stop=False)
    assert last_json(capsys)["batches_with_rows"] == 0
    rows = [(dt.date(2024, 3, 1), "AAA", 1.0, 2.0, 3.0)]
    spark.createDataFrame(rows, QUOTE).coalesce(1).write.parquet(f"{scratch}/staging")
    (part,) = [n for n in fs.list_names(spark, f"{scratch}/staging") if n.endswith(".parquet")]
    fs.rename(spark, f"{scratch}/staging/{part}", f"{scratch}/watched/drop-1.parquet")
    main(args, stop=False)
    assert last_json(capsys)["batches_with_rows"] == 1
    exported = read_export(spark, f"{scratch}/target", f"{scratch}/overflow").collect()
    assert [(r.Cryptomonnaie, r.destination) for r in exported] == [("AAA", "target")]
