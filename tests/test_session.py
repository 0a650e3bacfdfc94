from quaylake.session import ensure_checkpoint_dir, new_run_dir, shared_root


def test_run_folders_are_unique_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/quaylake/job/") and b.startswith(f"{root}/quaylake/job/")


def test_checkpoint_folder_is_set_once(spark):
    first = ensure_checkpoint_dir(spark)
    assert first and ensure_checkpoint_dir(spark) == first
