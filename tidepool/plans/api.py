"""Jobs over API request bodies (``api_requests``) and their JSON models (``json_models``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import validation
from tidepool.runtime import read_table, spread, use_utc


def validate_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request body checked against the JSON model it names; failing paths listed."""
    use_utc(spark)
    rules = validation.model_rules(read_table(spark, data_dir, "json_models"))
    requests = spread(read_table(spark, data_dir, "api_requests").select("request_id", "model_name", "body"))
    checked = validation.validate_documents(requests, rules)
    return checked.select("request_id", "model_name", "valid", "violations")


def validation_summary_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model name (NULL included): requests checked, passed, failed and unchecked."""
    checked = validate_api_requests(spark, data_dir)
    return checked.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid").isNull()).alias("unchecked"),
    )
