"""Schema and data quality checks for feature sets before scaling, balancing, training or scoring."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from blotter.columns import INCIDENT_ID, LABEL, ROW_ID, RUN_DATE, SPLIT
from blotter.errors import DataQualityError
from blotter.functions.numeric import all_finite
from blotter.functions.sql_text import quoted

log = logging.getLogger(__name__)

_NON_FEATURE_COLUMNS = {ROW_ID, INCIDENT_ID, RUN_DATE, SPLIT, LABEL}


def require_feature_columns(
    rows: DataFrame, features: Sequence[str], label: str | None = None
) -> None:
    """Raise if the label or a feature is missing, or a feature is not numeric. Reads no data."""
    column_types = {field.name: field.dataType for field in rows.schema}
    if label is not None and label not in column_types:
        raise DataQualityError(f"the label column {label} is missing")
    if missing := [name for name in features if name not in column_types]:
        raise DataQualityError(f"missing feature columns: {', '.join(missing)}")
    if non_numeric := [
        name for name in features if not isinstance(column_types[name], NumericType)
    ]:
        raise DataQualityError(
            f"feature columns that are not numeric: {', '.join(non_numeric)}"
        )


def warn_on_extra_columns(rows: DataFrame, features: Sequence[str]) -> None:
    """Log a warning for columns other than the features, the standard keys and the label."""
    if extra := [
        name for name in rows.columns if name not in {*features, *_NON_FEATURE_COLUMNS}
    ]:
        log.warning("ignoring extra columns: %s", ", ".join(extra))


def build_missing_value_report(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count nulls, NaNs and infinities per group and column. `passed` is true if there are none."""
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    return (
        rows.selectExpr(
            *map(quoted, by), f"posexplode(array({cast_exprs})) AS (position, value)"
        )
        .groupBy(*by, "position")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count_if(isnan(value)) AS nan_count"),
            F.expr("count_if(abs(value) = double('inf')) AS infinite_count"),
        )
        .withColumn("position", F.get(F.lit(list(columns)), "position"))
        .withColumnRenamed("position", "column_name")
        .withColumn("passed", F.expr("null_count + nan_count + infinite_count = 0"))
    )


def require_complete(
    rows: DataFrame, features: Sequence[str], label: str | None = None
) -> None:
    """Validate the schema, then raise an error listing any columns with a null, NaN or infinity."""
    require_feature_columns(rows, features, label)
    cols_to_check = [*features, label] if label else features
    report_df = build_missing_value_report(
        rows.filter(~all_finite(cols_to_check)), cols_to_check
    )
    if failed_cols := sorted(
        row.column_name for row in report_df.collect() if not row.passed
    ):
        raise DataQualityError(f"columns with gaps: {', '.join(failed_cols)}")


def validate_features(
    rows: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Validate the schema and return the report from `build_missing_value_report`.

    With `strict`, raise on any null, NaN or infinity instead.
    """
    (require_complete if strict else require_feature_columns)(rows, features, label)
    warn_on_extra_columns(rows, features)
    return build_missing_value_report(rows, [*features, label], by)
