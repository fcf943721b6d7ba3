"""The model registry: latest versions, tag parsing, leaderboards and RMSE history.

The registry is append-only: one row per registration, versions counting up
per model name. The latest version is resolved with a grouped ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TAG_KEYS = {"family": "type", "target": "target", "horizon": "horizon", "country": "country"}


def tag_value(tags: Column, key: str) -> Column:
    """Text after the first '=' of the first ``key=...`` tag, NULL when absent."""
    first = F.try_element_at(F.filter(tags, lambda t: t.startswith(f"{key}=")), F.lit(1))
    return F.substring(first, len(key) + 2, 1 << 20)


def parse_rmse(rmse: Column) -> Column:
    """Registered RMSE text as a double; NULL for NULL, 'nan' in any case or non-numbers."""
    value = F.trim(rmse).try_cast("double")
    return F.when(~F.isnan(value), value)


def _ordering() -> Column:
    return F.struct("version", "registered_at", "model_id")


def latest_models(registry: DataFrame) -> DataFrame:
    """The latest registered version of every model name, tags and RMSE parsed."""
    latest = registry.groupBy("model_name").agg(
        F.max_by(F.struct("model_id", "version", "registered_at", "path", "tags", "rmse"),
                 _ordering()).alias("r"),
        F.count("*").alias("n_versions"))
    return latest.select(
        "model_name", "r.model_id", "r.version", "r.registered_at", "r.path",
        tag_value(F.col("r.tags"), TAG_KEYS["family"]).alias("family"),
        tag_value(F.col("r.tags"), TAG_KEYS["target"]).alias("target"),
        tag_value(F.col("r.tags"), TAG_KEYS["horizon"]).try_cast("int").alias("horizon"),
        tag_value(F.col("r.tags"), TAG_KEYS["country"]).alias("country"),
        parse_rmse(F.col("r.rmse")).alias("rmse_value"),
        "n_versions")


def model_leaderboard(latest: DataFrame) -> DataFrame:
    """Best family per scope, target and horizon by test RMSE, with the runner-up."""
    rows = latest.where(F.col("rmse_value").isNotNull() & F.col("family").isNotNull()
                        & F.col("target").isNotNull() & F.col("horizon").isNotNull())
    scoped = rows.withColumn("scope", F.regexp_extract("model_name", "_month_(.*)$", 1))
    keys = ["scope", "target", "horizon"]
    per_family = scoped.groupBy(*keys, "family").agg(F.min("rmse_value").alias("rmse"))
    w = Window.partitionBy(*keys).orderBy("rmse", "family")
    ranked = per_family.withColumn("__r", F.row_number().over(w))
    return ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("__r") == 1, F.col("family"))).alias("best_family"),
        F.max(F.when(F.col("__r") == 1, F.col("rmse"))).alias("best_rmse"),
        F.max(F.when(F.col("__r") == 2, F.col("rmse"))).alias("runner_up_rmse"),
        F.count("*").cast("int").alias("n_families"))


def rmse_history(registry: DataFrame) -> DataFrame:
    """Each registration's RMSE against the previous version of the same model."""
    latest_ids = latest_models(registry).select("model_id", F.lit(True).alias("__latest"))
    # all rows of lower versions; of those that share a version number the last registered counts
    lower = (Window.partitionBy("model_name").orderBy("version")
             .rangeBetween(Window.unboundedPreceding, -1))
    previous = F.max(F.struct("version", "registered_at", "model_id",
                              parse_rmse(F.col("rmse")).alias("value"))).over(lower)
    rows = registry.select("model_id", "model_name", "version",
                           parse_rmse(F.col("rmse")).alias("rmse_value"), previous.alias("__prev"))
    prev = F.col("__prev.value")
    return (rows.join(latest_ids, "model_id", "left")
            .select("model_id", "model_name", "version", "rmse_value",
                    prev.alias("previous_rmse"), (F.col("rmse_value") - prev).alias("change"),
                    F.coalesce("__latest", F.lit(False)).alias("is_latest")))
