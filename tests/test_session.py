"""Shared folders of a session."""

from lakestrata.session import checkpoint_root, fresh_workspace


def test_workspaces_are_new_folders_under_the_checkpoint_folder(spark):
    first, second = fresh_workspace(spark, "job"), fresh_workspace(spark, "job")
    assert first != second and first.startswith(checkpoint_root(spark) + "/job-")
