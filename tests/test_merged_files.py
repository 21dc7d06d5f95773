"""Merging the small files of landed tables."""

import pytest

from compare import assert_same_rows, rows_of
from fleetstream.sources import merged
from fleetstream.sources.merged import merge_files, most_files, table_files
from fleetstream.streaming.landing import AVAILABLE_NOW, land, read_landed

SCHEMA = "id long, text string, day string"


@pytest.fixture(params=[(), ("day",)], ids=["plain", "in folders"])
def landing(request, spark, scratch):
    """Lands further rows, repeated and empty ones among them, and returns the table's folder."""
    data = f"{scratch}/data"

    def more(start, count=40):
        rows = [(i // 2, None if i % 5 == 0 else f"text {i % 7}", None if i % 11 == 0 else f"d {i % 2}")
                for i in range(start, start + count)]
        spark.createDataFrame(rows, SCHEMA).repartition(4).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        land(stream, data, f"{scratch}/checkpoint", AVAILABLE_NOW, partition_by=request.param).awaitTermination()
        return data

    return more


def _table(spark, data):
    return read_landed(spark, data, spark.createDataFrame([], SCHEMA).schema).select("id", "text", "day")


def test_a_merged_table_keeps_its_rows_and_goes_on_landing(spark, landing):
    schema = spark.createDataFrame([], SCHEMA).schema
    for start in (0, 40, 40):
        data = landing(start)
    rows = rows_of(_table(spark, data))
    assert len(rows) == 120
    before, after = merge_files(spark, data, schema)
    assert before >= 3 and after == 1
    assert_same_rows(rows_of(_table(spark, data)), rows)
    assert merge_files(spark, data, schema) == (1, 1)

    landing(80)
    everything = rows_of(spark.read.parquet(data).select("id", "text", "day"))
    assert len(everything) == 160 and len(table_files(spark, data)) > 1
    assert_same_rows(rows_of(_table(spark, data)), everything)
    assert merge_files(spark, data, schema)[1] == 1
    assert_same_rows(rows_of(_table(spark, data)), everything)


def test_a_merge_that_breaks_off_changes_nothing(spark, landing, monkeypatch):
    landing(0)
    data = landing(40)
    files, rows = table_files(spark, data), rows_of(_table(spark, data))

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(merged, "write_version", fail)
        with pytest.raises(OSError):
            merge_files(spark, data, spark.createDataFrame([], SCHEMA).schema)
    assert table_files(spark, data) == files
    assert_same_rows(rows_of(_table(spark, data)), rows)


def test_large_files_stay_and_only_small_ones_are_merged(spark, landing):
    schema = spark.createDataFrame([], SCHEMA).schema
    for start in range(0, 200, 40):
        data = landing(start)
    rows, target = rows_of(_table(spark, data)), 3000
    merge_files(spark, data, schema, target)
    files = table_files(spark, data)
    assert len(files) <= most_files(sum(files.values()), target)
    assert_same_rows(rows_of(_table(spark, data)), rows)
    large = {file for file, size in files.items() if size >= target * 3 // 4}
    landing(200)
    merge_files(spark, data, schema, target)
    again = table_files(spark, data)
    assert len(again) <= most_files(sum(again.values()), target)
    assert large <= set(again) or sum(again.values()) < target
