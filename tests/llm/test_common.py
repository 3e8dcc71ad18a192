import os

from pyspark.sql import functions as F

from medalla.llm import common


def test_stored_rows_leave_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f"{d}/{f}" for top in blocks.localDirsString() for d, _, names in os.walk(top) for f in names if f.startswith("shuffle_")}
    old = files()
    kept = common.stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    for _ in range(50):  # files go shortly after the job
        if not files() - old:
            break
        spark.range(1).count()
    assert not files() - old
    assert sorted(map(tuple, kept.collect())) == [(k, 100) for k in range(10)]
    assert spark.conf.get(setting) == before
