"""A task's named models and their shared vectorizer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.errors import InputError
from bidsift.functions.sql import arg_max, double, json_literal, with_columns
from bidsift.learning.classifiers import Classifier
from bidsift.learning.families import Candidate
from bidsift.learning.vectors import Vectorizer
from bidsift.session import run_concurrently
from bidsift.sources.storage import read_json, write_json


def score_vectors(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Add a score column named after each model. Ensembles must be listed after their members."""
    score_cols: dict[int, str] = {}
    for name, model in models.items():
        score_col = score_cols.setdefault(id(model), name)
        df = (
            model.score(df, name)
            if score_col == name
            else with_columns(df, **{name: score_col})
        )
    return df


@dataclass(frozen=True)
class ModelSet:
    """Models keyed by name. Ensembles reference members by name, so each member is stored and evaluated once.

    Attributes:
        candidates: Model family and hyperparameters of each non-ensemble model.
        n_fitted: Number of rows the models were trained on.
    """

    vectorizer: Vectorizer
    models: Mapping[str, Classifier]
    final: str
    candidates: Mapping[str, Candidate] = field(default_factory=dict)
    n_fitted: int = 0

    def only_final(self) -> ModelSet:
        """Return a copy containing only the final model and its ensemble members."""
        required = {self.final, *self.models[self.final].inputs}
        models = {
            name: model for name, model in self.models.items() if name in required
        }
        return replace(
            self,
            models=models,
            candidates={n: c for n, c in self.candidates.items() if n in required},
        )

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score the model input, returning `keep_cols` and one array of class scores per model."""
        return score_vectors(
            self.vectorizer.transform(df, keep_cols), self.models
        ).select(*keep_cols, *self.models)

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and the final model's prediction for each input row."""
        return self.predictions(self.only_final().score(df, keep_cols), keep_cols)

    def predictions(self, scored_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Convert scores to the most likely class (`prediction_label`) and its probability (`prediction_score`)."""
        label = F.get(
            json_literal(self.vectorizer.classes, "array<string>"),
            F.expr(arg_max(self.final)),
        )
        score = (
            double(None)
            if self.models[self.final].gives_margins
            else f"round(array_max({self.final}), 4)"
        )
        return scored_df.select(
            *keep_cols,
            label.alias("prediction_label"),
            F.expr(f"{score} AS prediction_score"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model set with one directory per model, overwriting existing ones."""
        artifacts = {"vectorizer": self.vectorizer, **self.models}
        run_concurrently(
            spark,
            [
                partial(obj.save, spark, f"{path}/{name}")
                for name, obj in artifacts.items()
            ],
        )
        candidates = {
            name: asdict(candidate) for name, candidate in self.candidates.items()
        }
        meta = {
            "names": list(self.models),
            "final": self.final,
            "candidates": candidates,
            "n_fitted": self.n_fitted,
        }
        write_json(spark, f"{path}/models.json", meta)

    @classmethod
    def load(cls, spark: SparkSession, path: str, name: str | None = None) -> ModelSet:
        """Load the named model and its ensemble members. Defaults to the final model."""
        meta = read_json(spark, f"{path}/models.json")
        final_name = name or meta["final"]
        if final_name not in meta["names"]:
            raise InputError(
                f"{path} has no model {final_name}, only {', '.join(meta['names'])}"
            )
        final_model = Classifier.load(spark, f"{path}/{final_name}")
        member_names = [
            member for member in final_model.inputs if member in meta["names"]
        ]
        loaders = [
            partial(Classifier.load, spark, f"{path}/{member}")
            for member in member_names
        ]
        vectorizer, *members = run_concurrently(
            spark, [partial(Vectorizer.load, spark, f"{path}/vectorizer"), *loaders]
        )
        models = {**dict(zip(member_names, members)), final_name: final_model}
        candidates = {
            name: Candidate(
                fields["family"], fields["trial"], tuple(map(tuple, fields["settings"]))
            )
            for name in models
            if (fields := meta["candidates"].get(name))
        }
        return cls(vectorizer, models, final_name, candidates, meta["n_fitted"])
