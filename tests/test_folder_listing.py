"""Tables spread over many folders."""

from tablewright.session import configure


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    configure(spark)
    for i in range(150):
        (tmp_path / f"d{i}").mkdir()
        (tmp_path / f"d{i}/rows.csv").write_text(f"{i}\n")
    sc = spark.sparkContext
    sc.setJobGroup("list-folders", "list many folders")
    try:
        rows = spark.read.schema("n int").option("recursiveFileLookup", "true").csv(str(tmp_path))
        tracker = sc.statusTracker()
        stages = [s for j in tracker.getJobIdsForGroup("list-folders") for s in tracker.getJobInfo(j).stageIds]
        assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 64
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows.count() == 150
