"""Streaming jobs over record files arriving in several batches, with a restart in between."""
from lakestrata.plans import models as M
from lakestrata.sources.raw import land_raw, scan_raw
from tests.helpers import frame, multiset
from tests.test_incremental import batch_rows


def drop_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/incoming-{i}")


def test_a_named_batch_lands_once(spark, scratch):
    for _ in range(3):
        land_raw(frame(spark, batch_rows()), f"{scratch}/raw", batch="stream-7")
    assert multiset(scan_raw(spark, f"{scratch}/raw").collect()) == multiset(batch_rows())
