"""Test table writes from a streaming query, which runs in a cloned SparkSession."""

from noontable.sources import files, tables
from tests.comparing import assert_same_rows


def test_streaming_append_writes_interleaved_partitions_sequentially(
    spark, tmp_path, monkeypatch
):
    max_writer_settings = []

    def spy_append_parquet(writer, path):
        max_writer_settings.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        files.append_parquet(writer, path)

    monkeypatch.setattr(tables, "append_parquet", spy_append_parquet)
    log_table = tables.Table(spark, str(tmp_path), "log", "id bigint, day date", "day")
    df = (
        spark.range(0, 60, 1, 1)
        .selectExpr("id", "date_add(date'2025-04-01', int(id % 6)) AS day")
        .repartition(1)
    )
    spark.range(1).write.parquet(f"{tmp_path}/source")
    writer = (
        spark.readStream.schema("id bigint").parquet(f"{tmp_path}/source").writeStream
    )
    writer = writer.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(
        availableNow=True
    )
    writer.foreachBatch(lambda *_: log_table.append(df)).start().awaitTermination()
    assert_same_rows(log_table.read().select("id"), [(n,) for n in range(60)])
    assert max_writer_settings == ["0"]
