"""Train/holdout splits and cross-validation fold assignment."""

from pyspark.sql import DataFrame, SparkSession

from bidsift.constants import TRAIN
from bidsift.learning.tasks import TASKS
from bidsift.operators import sampling
from bidsift.operators.labels import USER_COLUMN, propagate_label
from bidsift.queries.common import read_repaired_requests
from bidsift.sources.storage import checkpoint
from bidsift.sources.tables import read_table


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repaired_requests(spark, data_dir).select("id", *sampling.LABEL_STRATA)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of requests, stratified by HCP flag and taxonomy class."""
    return sampling.stratified_split(checkpoint(_labels(spark, data_dir)))


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of requests by hashing the id, so that assignments stay stable as the log grows."""
    return sampling.split_by_hash(_labels(spark, data_dir))


def split_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of users with all their requests, so that no user appears in both train and holdout."""
    requests = propagate_label(read_table(spark, data_dir, "bid_requests"))
    return sampling.split_by_user(requests.select("id", USER_COLUMN, "is_h"))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each task's training rows into an inner holdout set and five stratified folds."""
    unpivot_args = ", ".join(f"'{task.name}', {task.target}" for task in TASKS)
    train_df = stratified_split(spark, data_dir).filter(f"dataset = '{TRAIN}'")
    targets_df = train_df.selectExpr(
        "id", f"stack({len(TASKS)}, {unpivot_args}) AS (task, target)"
    ).filter("target IS NOT NULL")
    return sampling.assign_folds(
        targets_df.select("task", "id", "target"), ["task", "target"]
    )
