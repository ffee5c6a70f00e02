from carteira.session import run_dir, run_table_name, shared_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    expected = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == expected.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/carteira/job-")


def test_run_table_names_are_identifiers():
    name = run_table_name("refined")
    assert name.startswith("refined_") and name.replace("_", "").isalnum()
