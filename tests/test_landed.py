import os

from pyspark.sql import functions as F

from tidepool.plans import landed


def test_table_keeps_padded_partitions_and_reads_lines(spark, tiny):
    table = landed.landed_quotes_table(spark, tiny, database="landing_test", table="lq_all")
    src = spark.read.parquet(f"{tiny}/landed_quotes.parquet")
    nonempty = src.dropDuplicates(["object_key", "line_no"]).where(F.length(F.trim("line")) > 0).count()
    assert table.count() == nonempty
    assert table.where(F.length("hour") != 2).count() == 0
    assert set(r.db for r in spark.sql("SHOW DATABASES").select(F.col("namespace").alias("db")).collect()) >= {"landing_test"}


def test_scan_prunes_hours(spark, tiny):
    scanned = landed.scan_landed_quotes(spark, tiny, "2024-03-04T00:00:00Z", "2024-03-05T23:00:00Z",
                                        database="landing_test", table="lq_scan")
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan
    rows = scanned.collect()
    assert all("2024-03-04" <= f"{r.year}-{r.month}-{r.day}" <= "2024-03-05" for r in rows)


def test_expire_reports_and_removes(spark, tiny):
    report = landed.expire_landed_quotes(spark, tiny, database="landing_test", table="lq_retention").collect()
    assert report and any(r.expired for r in report) and any(not r.expired for r in report)
    location = spark.sql("DESCRIBE TABLE EXTENDED landing_test.lq_retention").where("col_name = 'Location'").first()[1]
    local = location.replace("file:", "")
    for r in report:
        folder = os.path.join(local, f"year={r.year}", f"month={r.month}", f"day={r.day}", f"hour={r.hour}")
        assert os.path.isdir(folder) != r.expired
    remaining = spark.table("landing_test.lq_retention").select("year", "month", "day", "hour").distinct().count()
    assert remaining == sum(1 for r in report if not r.expired)


def test_folder_scan_prunes_without_catalog(spark, tiny, scratch):
    from tidepool.sources.landed import scan_landed_folder
    landed.land_quote_objects(spark, tiny, scratch)
    df = scan_landed_folder(spark, f"{scratch}/data", "2024-03-04 00", "2024-03-05 23")
    assert "PartitionFilters: [" in df._jdf.queryExecution().executedPlan().toString()
    assert df.count() > 0 and df.where(F.length("hour") != 2).count() == 0


def test_split_valid_partitions_rows(spark):
    from tidepool.operators.records import split_valid
    df = spark.createDataFrame([(1, True), (2, False), (3, True)], "seq long, valid boolean")
    good, bad = split_valid(df)
    assert sorted(r.seq for r in good.collect()) == [1, 3] and [r.seq for r in bad.collect()] == [2]


def test_refuses_to_replace_a_foreign_table(spark, tiny):
    import pytest
    spark.sql("CREATE DATABASE IF NOT EXISTS landing_test")
    spark.sql("CREATE TABLE IF NOT EXISTS landing_test.someone_elses (x INT) USING parquet")
    with pytest.raises(ValueError):
        landed.landed_quotes_table(spark, tiny, database="landing_test", table="someone_elses")
    assert spark.catalog.tableExists("landing_test.someone_elses")


def test_rerun_replaces_own_registration(spark, tiny):
    first = landed.landed_quotes_table(spark, tiny, database="landing_test", table="lq_twice").count()
    assert landed.landed_quotes_table(spark, tiny, database="landing_test", table="lq_twice").count() == first
