"""The two classification tasks and their input features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bidsift.constants import SCORING
from bidsift.operators.agents import AGENT_FEATURES
from bidsift.operators.encoders import ENCODED_COLUMNS
from bidsift.operators.enrichment import URL_FEATURES
from bidsift.operators.labels import HAS_SPECIALTY, USER_COLUMN

FEATURE_COLUMNS = (
    "ip_class",
    *URL_FEATURES,
    *(
        f"{column}_top"
        for column in (
            "platformtype",
            "usercity",
            "userzipcode",
            *AGENT_FEATURES,
            "base_path",
        )
    ),
    *(f"{column}_mee" for column in ENCODED_COLUMNS),
)

# Passthrough columns that identify a row and are never used as features.
KEY_COLUMNS = ("dataset", "id", USER_COLUMN)


@dataclass(frozen=True)
class Task:
    """A classification task. `target` is a SQL expression over the feature table, null for rows it cannot train on."""

    name: str
    target: str
    is_binary: bool

    def model_input(
        self, features_df: DataFrame, feature_cols: Sequence[str] = FEATURE_COLUMNS
    ) -> DataFrame:
        """Select the keys, `target`, features and `terms` for the task's labelled rows and all scoring rows."""
        input_df = features_df.selectExpr(
            *KEY_COLUMNS, f"{self.target} AS target", *feature_cols, "terms"
        )
        return input_df.filter(f"target IS NOT NULL OR dataset = '{SCORING}'")


HCP_TASK = Task("hcp", "CAST(is_h AS STRING)", is_binary=True)
SPECIALTY_TASK = Task(
    "specialty", f"if({HAS_SPECIALTY}, taxonomy_pred, NULL)", is_binary=False
)
TASKS = (HCP_TASK, SPECIALTY_TASK)
