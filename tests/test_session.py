import os

from roadcast import session


def test_staged_copies_are_removed_and_outputs_stay(spark, monkeypatch):
    monkeypatch.setattr(session, "_staged", [])  # copies of other tests stay in use
    numbers = spark.range(5)
    output = session.fresh_dir(spark, "output")
    copy = session.materialize(numbers, "copy")
    copy.write.parquet(output)
    folder = os.path.dirname(copy.inputFiles()[0].removeprefix("file://"))
    assert session.remove_staged_copies(spark) == 1 and session.remove_staged_copies(spark) == 0
    assert not os.path.exists(folder)
    assert spark.read.parquet(output).count() == 5
