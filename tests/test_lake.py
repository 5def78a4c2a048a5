"""Tables are replaced without a gap."""

from __future__ import annotations

import threading

import pytest

from blotter.plans.lake import Lake


def test_readers_always_find_the_table(spark):
    lake = Lake(spark, root=f"{spark.conf.get('spark.blotter.lake')}-gap")
    publish = lambda n: lake.publish(spark.range(n).repartition(1), "gapless")
    publish(1)
    seen, failed, done = set(), [], threading.Event()

    def read() -> None:
        while not done.is_set():
            try:
                seen.add(spark.table("blotter.gapless").count())
            except Exception as error:
                failed.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(2, 12):
        publish(n)
    done.set()
    reader.join()
    assert not failed and seen <= set(range(1, 12)) and spark.table("blotter.gapless").count() == 11


def test_a_failed_registration_keeps_the_old_table(spark):
    lake = Lake(spark, root=f"{spark.conf.get('spark.blotter.lake')}-failed")
    lake.publish(spark.range(3), "kept")
    with pytest.raises(Exception):
        lake.register("kept", lake.new_version_path("kept"), "id no_such_type")
    assert spark.table("blotter.kept").count() == 3


def test_a_changed_file_changes_the_fingerprint(spark):
    lake = Lake(spark, root=f"{spark.conf.get('spark.blotter.lake')}-prints")
    path = lake.write_version(spark.range(10).repartition(2), "prints")
    before = lake.fingerprint(path)
    assert lake.fingerprint(path) == before
    spark.range(5).write.mode("append").parquet(path)
    assert lake.fingerprint(path) != before
