from quarry.session import run_dir, shared_dir


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/quarry/job/") and b.startswith(f"{root}/quarry/job/")
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
