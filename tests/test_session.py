import os

from shelfline.session import checkpoint_root, fresh_workspace, shuffle_partitions_for


def test_shuffle_partitions_for_sizes_by_input():
    assert shuffle_partitions_for(0, cores=8) == 16
    assert shuffle_partitions_for(100 * 1024 ** 4, cores=8000) == 409600


def test_fresh_workspaces_are_new_folders_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    a, b = fresh_workspace(spark, "t"), fresh_workspace(spark, "t")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert os.path.isdir(a) and os.listdir(a) == []
