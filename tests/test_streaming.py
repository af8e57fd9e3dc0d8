"""Streaming jobs: the final result equals the batch result, and restarts neither lose nor
double-count rows."""

import os
import shutil

from docfold import jobs
from docfold.sources.staging import read_staging
from docfold.streaming import release_stream
from tests.support import assert_same_bag, duck
from docfold.plans.reference_sql import reference_sql


def test_restart_picks_up_only_new_files(spark, sf0001, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    rows = spark.read.parquet(f"{sf0001}/ar_file_info.parquet")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(scratch, "part1"))
    second.write.parquet(os.path.join(scratch, "part2"))

    def drop(name):
        for f in os.listdir(os.path.join(scratch, name)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(scratch, name, f), os.path.join(incoming, name + f))

    file = read_staging(spark, sf0001).file
    work = os.path.join(scratch, "work")

    def run():
        stream = release_stream.release_row_stream(spark, incoming)
        return release_stream.stream_daily_load_counts(stream, f"{work}/landed",
                                                       f"{work}/checkpoint")

    drop("part1")
    run().collect()
    run().collect()  # a restart with nothing new must not count anything twice
    drop("part2")
    result = run()
    assert_same_bag(result, duck(sf0001), reference_sql("stream_daily_load_counts"))
    counts = release_stream.stream_release_file_counts(
        release_stream.release_row_stream(spark, incoming), file, f"{work}/result",
        f"{work}/checkpoint2")
    assert_same_bag(counts, duck(sf0001), reference_sql("release_file_counts"))


def test_stream_reads_a_table_folder_named_like_a_file(spark, sf0001, scratch):
    catalogue = os.path.join(scratch, "catalogue")
    for name in ["data_file", "ar_file_info"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(
            f"{catalogue}/{name}.parquet")
    file = spark.read.parquet(f"{catalogue}/data_file.parquet")
    stream = release_stream.release_row_stream(spark, f"{catalogue}/ar_file_info.parquet")
    counts = release_stream.stream_release_file_counts(
        stream, file, f"{scratch}/result", f"{scratch}/checkpoint")
    assert_same_bag(counts, duck(sf0001), reference_sql("release_file_counts"))


def test_release_counts_survive_a_restart(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/ar_file_info.parquet")
    file = spark.read.parquet(f"{sf0001}/data_file.parquet")
    incoming = os.path.join(scratch, "incoming")

    def run():
        stream = release_stream.release_row_stream(spark, incoming)
        return release_stream.stream_release_file_counts(
            stream, file, f"{scratch}/result", f"{scratch}/checkpoint").collect()

    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(incoming)
    counts = run()
    assert counts and sorted(run(), key=str) == sorted(counts, key=str)
    second.write.mode("append").parquet(incoming)
    run()
    assert_same_bag(spark.read.parquet(f"{scratch}/result"), duck(sf0001),
                    reference_sql("release_file_counts"))
