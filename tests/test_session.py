"""Helpers for the shared folder and small driver-side files."""

from __future__ import annotations

import os

import pytest

from contrail import session


def test_fresh_dirs_are_new_and_below_the_shared_folder(spark):
    a, b = session.fresh_dir(spark, "x"), session.fresh_dir(spark, "x")
    assert a != b
    assert a.startswith(session.shared_dir(spark) + "/contrail/x-")
    assert not session.path_exists(spark, a)


def test_small_files_and_listing(spark, scratch):
    path = f"{scratch}/notes/a.json"
    assert session.read_small_text(spark, path) is None
    session.write_small_text(spark, path, '{"n": 1}\n')
    session.write_small_text(spark, path, '{"n": 2}\n')
    assert session.read_small_text(spark, path) == '{"n": 2}\n'
    session.write_small_text(spark, f"{scratch}/notes/b.json", "é\n")
    assert sorted(session.list_names(spark, f"{scratch}/notes/*.json")) == ["a.json", "b.json"]
    assert session.list_names(spark, f"{scratch}/none/*") == []
    session.delete_path(spark, f"{scratch}/notes/a.json")
    assert session.list_names(spark, f"{scratch}/notes/*.json") == ["b.json"]


def test_publish_single_file(spark, scratch):
    spark.createDataFrame([("only line",)], "value string").coalesce(1).write.text(f"{scratch}/stage")
    session.publish_single_file(spark, f"{scratch}/stage", f"{scratch}/out.txt")
    assert open(f"{scratch}/out.txt", encoding="utf-8").read() == "only line\n"
    assert not os.path.exists(f"{scratch}/stage")
    spark.createDataFrame([("again",)], "value string").coalesce(1).write.text(f"{scratch}/stage2")
    with pytest.raises(FileExistsError):
        session.publish_single_file(spark, f"{scratch}/stage2", f"{scratch}/out.txt")
