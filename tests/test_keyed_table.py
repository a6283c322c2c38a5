"""The keyed table keeps every stored row through replays and new checkpoints."""

import os

import pytest

from marketpulse.sinks import keyed_table as K

SCHEMA = "day string, id string, v int"


def stored(spark, path):
    return sorted(map(tuple, K.read_keyed(spark, path, SCHEMA, ["id"], ["v"]).collect()), key=str)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_replays_and_new_checkpoints_lose_nothing(spark, scratch):
    path = f"{scratch}/t"
    K.append(frame(spark, ("A", "a", 1), ("A", "b", 2)), path, ["day"], "query=x/batch=0")
    K.append(frame(spark, ("B", "c", 3)), path, ["day"], "query=x/batch=1")
    before = stored(spark, path)
    K.append(frame(spark, ("B", "c", 3)), path, ["day"], "query=x/batch=1")
    assert stored(spark, path) == before
    K.append(frame(spark, ("B", "d", 4)), path, ["day"], "query=y/batch=0")  # batch numbers start again
    assert stored(spark, path) == sorted([*before, ("B", "d", 4)], key=str)


def test_the_best_row_of_a_key_counts_and_rows_without_day_or_key_stay(spark, scratch):
    path = f"{scratch}/t"
    K.append(frame(spark, ("A", "a", 2), (None, "n", 1), ("A", None, 5), ("A", None, 5)), path, ["day"], "query=x/batch=0")
    K.append(frame(spark, ("B", "a", 1), ("B", "n", 9)), path, ["day"], "query=x/batch=1")
    assert stored(spark, path) == sorted([("B", "a", 1), (None, "n", 1), ("A", None, 5), ("A", None, 5)], key=str)


def test_a_recomputed_group_replaces_the_old_one_even_when_empty(spark, scratch):
    path, read = f"{scratch}/g", lambda: sorted(map(tuple, K.read_groups(spark, path, SCHEMA, ["day"]).collect()))
    K.append_groups(frame(spark, ("A", "a", 1), ("B", "b", 1)), frame(spark, ("A", "", 0), ("B", "", 0)).select("day"), path, ["day"], "query=x/batch=0")
    K.append_groups(frame(spark, ("B", "c", 2)), frame(spark, ("A", "", 0), ("B", "", 0)).select("day"), path, ["day"], "query=x/batch=1")
    assert read() == [("B", "c", 2)]


def days_table(spark, path):
    """Three batches over two finished days and an open one, with a restated day."""
    for n, rows in enumerate(([("2024-03-01", "a", 5), ("2024-03-02", "b", 1), ("2024-03-09", "c", 1)],
                              [("2024-03-01", "a", 2), ("2024-03-01", "d", 1), ("2024-03-09", "c", 0)], [("2024-03-02", "b", 0)])):
        K.append(frame(spark, *rows), path, ["day"], f"query=x/batch={n}")
    K.append_groups(frame(spark, ("2024-03-02", "e", 1)), frame(spark, ("2024-03-02", "", 0)).select("day"), path, ["day"], "query=r/batch=0")


def read_days(spark, path, days=None):
    return sorted(map(tuple, K.read_keyed(spark, path, SCHEMA, ["day", "id"], ["v"], ["day"], "day", days).collect()))


def merge(spark, path, before="2024-03-05"):
    K.merge_days(spark, path, SCHEMA, ["day", "id"], ["v"], "day", before, ["day"])


def test_merged_days_keep_their_rows_in_one_folder(spark, scratch):
    path = f"{scratch}/t"
    days_table(spark, path)
    before, open_reader = read_days(spark, path), K.read_keyed(spark, path, SCHEMA, ["day", "id"], ["v"], ["day"], "day")
    assert before == [("2024-03-01", "a", 2), ("2024-03-01", "d", 1), ("2024-03-02", "e", 1), ("2024-03-09", "c", 0)]
    merge(spark, path)
    assert read_days(spark, path) == before == sorted(map(tuple, open_reader.collect()))
    assert {d: len(f) for d, f in K.batch_folders(spark, path, "day").items()} == {"2024-03-01": 1, "2024-03-02": 1, "2024-03-09": 2}
    folders = K.batch_folders(spark, path, "day")
    merge(spark, path)
    assert K.batch_folders(spark, path, "day") == folders
    K.remove_replaced(spark, path)
    assert read_days(spark, path) == before and len(os.listdir(f"{path}/day=2024-03-01")) == 2  # the query's empty folder stays
    K.append(frame(spark, ("2024-03-01", "a", 1)), path, ["day"], "query=x/batch=3")  # late, and better
    K.append_groups(frame(spark), frame(spark, ("2024-03-02", "", 0)).select("day"), path, ["day"], "query=r/batch=1")
    assert read_days(spark, path) == [("2024-03-01", "a", 1), ("2024-03-01", "d", 1), ("2024-03-09", "c", 0)]
    merge(spark, path)
    assert read_days(spark, path, ["2024-03-01"]) == [("2024-03-01", "a", 1), ("2024-03-01", "d", 1)]


@pytest.mark.parametrize("step", ["append", "createDataFrame", "remove"])
def test_a_merge_may_stop_anywhere(spark, scratch, monkeypatch, step):
    path = f"{scratch}/t"
    days_table(spark, path)
    before = read_days(spark, path)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if step == "append":
            patch.setattr(K, "append", stop)  # nothing written yet
        elif step == "createDataFrame":
            patch.setattr(type(spark), "createDataFrame", stop)  # rows are there twice
        else:
            patch.setattr(K, "_made", {(path, "query=x/batch=1")})  # only some folders removed
        try:
            merge(spark, path)
            K.remove_replaced(spark, path)
        except KeyboardInterrupt:
            pass
    assert read_days(spark, path) == before
    merge(spark, path)
    K.remove_replaced(spark, path)
    assert read_days(spark, path) == before


def test_folders_of_other_runs_are_skipped_but_stay(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    days_table(spark, path)
    monkeypatch.setattr(K, "_made", set())
    merge(spark, path)
    K.remove_replaced(spark, path)
    assert os.path.isdir(f"{path}/day=2024-03-01/query=x/batch=0") and len(K.batch_folders(spark, path, "day")["2024-03-01"]) == 1
