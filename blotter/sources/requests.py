"""Parse logged scoring requests and validate them against the scoring service's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cluster import checkpoint
from blotter.columns import SERVING_FEATURES
from blotter.functions.json_text import parse_object, parse_objects
from blotter.functions.parsing import parse_json_number
from blotter.sources.tables import ValidationResult

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
MAX_BATCH_INSTANCES = 1000

# Matches a JSON string starting with "[", which would be mistaken for an array once read as text.
_STRING_LIKE_ARRAY = r'"(?=\[|\\u005[bB])'


def with_request_status(requests: DataFrame) -> DataFrame:
    """Add a validation `status` and, for 'ok' requests, the parsed `instances` as feature structs.

    Any other status names the first failed check: 'unknown_endpoint', 'bad_json', 'bad_shape'
    (a batch without an array), 'too_many' or 'bad_feature' (missing, or not a finite number).
    """
    is_single = F.col("endpoint") == SINGLE_ENDPOINT
    is_batch = F.col("endpoint") == BATCH_ENDPOINT
    body = F.regexp_replace("body", _STRING_LIKE_ARRAY, '" ')
    instances_json = F.col("payload.instances")
    raw_instances = F.when(
        is_single, F.array(F.col("payload").dropFields("instances"))
    ).when(is_batch, parse_objects(instances_json, SERVING_FEATURES))
    parsed = requests.withColumn(
        "payload", parse_object(body, [*SERVING_FEATURES, "instances"])
    ).withColumn("instances", F.transform(raw_instances, _parse_instance_features))

    has_all_features = " AND ".join(
        f"instance.{name} IS NOT NULL" for name in SERVING_FEATURES
    )
    status = (
        F.when(~(is_single | is_batch), "unknown_endpoint")
        .when(F.isnull("payload"), "bad_json")
        .when(is_batch & ~instances_json.startswith("[").eqNullSafe(True), "bad_shape")
        .when(
            is_batch & (F.json_array_length(instances_json) > MAX_BATCH_INSTANCES),
            "too_many",
        )
        .when(F.expr(f"forall(instances, instance -> {has_all_features})"), "ok")
        .otherwise("bad_feature")
    )
    return parsed.withColumn("status", status).select(
        *requests.columns,
        "status",
        F.expr("if(status = 'ok', instances, NULL) AS instances"),
    )


def validate_requests(requests: DataFrame) -> ValidationResult:
    """Split the output of `with_request_status` into accepted and rejected, parsing only once."""
    validated = checkpoint(with_request_status(requests))
    return ValidationResult(
        accepted=validated.filter("status = 'ok'"),
        rejected=validated.filter("status != 'ok'").drop("instances"),
    )


def explode_instances(accepted: DataFrame) -> DataFrame:
    """Return one feature row per instance, with its index and its request's instance count."""
    return accepted.selectExpr(
        "request_id",
        "array_size(instances) AS instance_count",
        "posexplode(instances) AS (instance_index, instance)",
    ).selectExpr(
        "request_id", "instance_index", "instance_count AS instances", "instance.*"
    )


def _parse_instance_features(instance: Column) -> Column:
    return F.struct(
        *[parse_json_number(instance[name]).alias(name) for name in SERVING_FEATURES]
    )
