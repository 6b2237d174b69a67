import json

from tests import brute_force as ref
from tidepool.operators import validation
from tidepool.plans import api

TRANSFORM_REQUEST = {"type": "object", "properties": {"transform": {"type": "object"}, "data": {"type": "object"}}}


def test_examples(spark):
    # Made-up request bodies for the test.
    docs = spark.createDataFrame([("1", "m", "{}"), ("2", "m", '{"data":[]}'), ("3", "m", '{"a":1,"a":2}'),
                                  ("4", "other", "{}"), ("5", None, "{}"), ("6", "m", "")],
                                 "request_id string, model_name string, body string")
    got = {r.request_id: r for r in validation.validate_documents(docs, {"m": TRANSFORM_REQUEST}).collect()}
    assert got["1"].violations == [] and got["1"].valid
    assert got["2"].violations == ["$.data"] and got["2"].valid is False
    assert got["3"].violations == ["$"] and got["6"].violations == ["$"]
    assert got["4"].valid is None and got["5"].violations is None


def test_matches_brute_force_validator(spark, small):
    models = {r.model_name: json.loads(r.schema_json) for r in spark.read.parquet(f"{small}/json_models.parquet").collect()}
    requests = spark.read.parquet(f"{small}/api_requests.parquet").collect()
    got = {r.request_id: r for r in api.validate_api_requests(spark, small).collect()}
    for q in requests:
        r = got[q.request_id]
        if q.model_name not in models:
            assert r.valid is None and r.violations is None
            continue
        doc = ref.parse_body(q.body)
        want = ["$"] if ref.is_invalid(doc) else sorted(ref.validate(doc, models[q.model_name]))
        assert r.violations == want, (q.body, r.violations, want)
        assert r.valid == (want == [])


def test_summary_law(spark, tiny):
    for r in api.validation_summary_by_model(spark, tiny).collect():
        assert r.valid + r.invalid + r.unchecked == r.requests
