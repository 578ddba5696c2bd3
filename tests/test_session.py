"""Where intermediate data and files written by Python may go."""

import pytest

from farelens.session import local_path, runs_on_one_machine


def test_only_local_masters_may_use_a_local_folder():
    assert all(map(runs_on_one_machine, ["local", "local[*]", "local[4,2]"]))
    assert not any(map(runs_on_one_machine, ["yarn", "spark://host:7077", "local-cluster[2,1,1024]", "k8s://host"]))


@pytest.mark.parametrize("path,expected", [("file:///data/x", "/data/x"), ("file:/data/x", "/data/x"), ("/data/x", "/data/x")])
def test_file_paths(path, expected):
    assert local_path(path) == expected


@pytest.mark.parametrize("path", ["hdfs://host/data/x", "s3a://bucket/x"])
def test_other_stores_are_refused(path):
    with pytest.raises(ValueError):
        local_path(path)
