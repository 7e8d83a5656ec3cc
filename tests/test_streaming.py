"""Streams restarted part-way deliver each record exactly once."""

from pyspark.sql import functions as F

from feedconform.plans import feeds
from feedconform.sources import tables as T
from feedconform.streaming import jobs


def test_json_stream_with_restart_equals_batch(spark, odd_dir, tmp_path):
    contract = T.contract(spark, odd_dir, T.ACTIVITY_JSON_CONTRACT)
    table = T.table(spark, odd_dir, "activity_json")
    landing = str(tmp_path / "landing")
    halves = table.randomSplit([0.5, 0.5], seed=7)
    valid, rejected, ck = str(tmp_path / "valid"), str(tmp_path / "rejected"), str(tmp_path / "ck")

    def start():
        src = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        src = src.where(F.col("body").isNotNull() & ~F.col("body").rlike(T.BLANK))
        return jobs.validate_json_stream(src, "body", contract, ["record_id"], valid, rejected, ck)

    halves[0].repartition(2).write.mode("append").parquet(landing)
    start().awaitTermination()
    halves[1].repartition(2).write.mode("append").parquet(landing)
    start().awaitTermination()
    start().awaitTermination()
    cols = ["record_id", *contract.names, "_valid"]
    got = jobs.read_sink(spark, valid).select(*cols).unionByName(jobs.read_sink(spark, rejected).select(*cols))
    want = feeds.activity_json_validate(spark, odd_dir).select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_one_landed_file_is_validated_by_several_tasks(spark, odd_dir, tmp_path):
    contract = T.contract(spark, odd_dir, T.ACTIVITY_JSON_CONTRACT)
    landing, valid = str(tmp_path / "landing"), str(tmp_path / "valid")
    table = T.activity_json_records(spark, odd_dir)
    table.coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema(table.schema).parquet(landing)
    jobs.validate_json_stream(stream, "body", contract, ["record_id"], valid, str(tmp_path / "rejected"), str(tmp_path / "ck")) \
        .awaitTermination()
    assert len(list((tmp_path / "valid").rglob("part-*.parquet"))) > 1
