"""Work folders."""

from feedmart.session import job_folder, work_root


def test_job_folder_is_stable_per_input(spark):
    a = job_folder(spark, "merge", "/data/feed")
    assert a == job_folder(spark, "merge", "/data/feed/")
    assert a != job_folder(spark, "merge", "/data/other")
    assert a.startswith(work_root(spark))
