"""Hashed splits and samples do not depend on partitioning."""

import os

from compare import rows_of_spark
from fleetwatch.operators import sampling
from fleetwatch.sources import tables


def test_split_and_sample_ignore_partitioning(spark, data_root):
    df = tables.drive_days(spark, os.path.join(data_root, "sf0.001"))
    for a, b in ((df, df.repartition(3, "date")), (df, df.coalesce(1))):
        assert rows_of_spark(sampling.split_drives(a)) == rows_of_spark(sampling.split_drives(b))
        assert rows_of_spark(sampling.sample_per_drive(a)) == rows_of_spark(sampling.sample_per_drive(b))


def test_train_and_test_drives_are_disjoint(spark, data_root):
    s = sampling.split_drives(tables.drive_days(spark, os.path.join(data_root, "sf0.01")))
    assert s.count() == s.select("serial_number", "model").distinct().count()
    share = s.filter(s.part == "train").count() / s.count()
    assert 0.6 < share < 0.8
