import os
import uuid

from pyspark.sql import functions as F

from clickatlas.__main__ import main
from clickatlas.schemas import PERSON, RECORD, geography_report_schema
from clickatlas.sources.reports import ReportStore


def test_geography_job_from_the_command_line(spark, small_root, scratch):
    store = os.path.join(scratch, "cli-reports-" + uuid.uuid4().hex)
    main(["geography", "--tables", small_root, "--store", store])
    continent = ReportStore(spark, store).read("continent", geography_report_schema("continent_name"))
    clicks = spark.read.parquet(os.path.join(small_root, "page_clicks.parquet")).count()
    assert continent.agg(F.sum("count")).first()[0] >= clicks


def test_scheduled_landing_from_the_command_line(spark, small_root, scratch):
    base = os.path.join(scratch, "cli-landing-" + uuid.uuid4().hex)
    records = os.path.join(small_root, "click_records.parquet")
    main(["land", "--records", records, "--out", base + "/lines", "--checkpoint", base + "/ckpt", "--available-now"])
    main(["land", "--tables", small_root, "--out", base + "/lines", "--checkpoint", base + "/ckpt",
          "--available-now"])
    landed = spark.read.text(base + "/lines").count()
    assert landed == spark.read.parquet(records).count()
