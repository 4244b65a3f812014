"""Build predictions, evaluation data and ensemble blends from logged model scores.

A binary log has `p_hcp` or, for a model without probabilities, a signed `margin`. A specialty log
has one `probability` per class. Logs may contain exact duplicate rows, which are counted once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import (
    max_by_score,
    json_literal,
    aliased_columns,
    with_columns,
)


def _vote(p_hcp: str, margin: str) -> str:
    return f"CAST(coalesce({p_hcp} > 0.5, {margin} > 0) AS INT)"


def _soft_vote_expr(mean_expr: str) -> str:
    # Round to nine decimals so floating-point summation error cannot make a mean of exactly 0.5 a positive prediction.
    return f"CAST(round({mean_expr}, 9) > 0.5 AS INT)"


def get_binary_predictions(scores: DataFrame) -> DataFrame:
    """Filter to rows with a probability or margin, and add `score` and the 0/1 `predicted` label."""
    scored_df = scores.filter("p_hcp IS NOT NULL OR margin IS NOT NULL")
    return with_columns(
        scored_df, score="coalesce(p_hcp, margin)", predicted=_vote("p_hcp", "margin")
    )


def binary_predictions(scores: DataFrame) -> DataFrame:
    """Return the output of `get_binary_predictions`, deduplicated by id and model."""
    return get_binary_predictions(scores).dropDuplicates(["id", "model"])


def get_specialty_predictions(scores: DataFrame) -> DataFrame:
    """Return one row per model and id with the `predicted` class, its `probability` and all class `scores`."""
    return scores.groupBy("id", "model").agg(
        *aliased_columns(
            predicted=max_by_score("specialty", "probability"),
            probability="max(probability)",
            scores="collect_set(struct(specialty AS class, probability + 0D AS score))",
        )
    )


def join_ground_truth(
    predictions: DataFrame, audit_df: DataFrame, label_col: str
) -> DataFrame:
    """Inner join predictions to non-null audit labels on id, adding `cv_fold` and `label_col` as `actual`."""
    ground_truth = audit_df.filter(f"{label_col} IS NOT NULL").selectExpr(
        "id", "cv_fold", f"{label_col} AS actual"
    )
    return predictions.join(ground_truth, "id")


def compute_consensus_label(scores: DataFrame) -> DataFrame:
    """Return each id's `prediction_label` by soft voting across all models that logged a probability."""
    probabilities = binary_predictions(scores.filter("p_hcp IS NOT NULL"))
    return probabilities.groupBy("id").agg(
        *aliased_columns(prediction_label=_soft_vote_expr("avg(p_hcp)"))
    )


def consensus_specialty(scores: DataFrame) -> DataFrame:
    """Return each id's `taxonomy`, the specialty with the highest total probability. Input must be deduplicated."""
    totals = scores.groupBy("id", "specialty").agg(
        *aliased_columns(total="round(sum(probability), 9)")
    )
    return totals.groupBy("id").agg(
        *aliased_columns(taxonomy=max_by_score("specialty", "total"))
    )


def _with_member_index(scores: DataFrame, members: Sequence[str]) -> DataFrame:
    """Add `member`, the model's 1-based index in `members`, or 0 if it is not listed."""
    return scores.withColumn(
        "member",
        F.array_position(json_literal(list(members), "array<string>"), F.col("model")),
    )


def pivot_member_scores(scores: DataFrame, members: Sequence[str]) -> DataFrame:
    """Pivot a binary log to one row per id, with `probabilities` and `margins` arrays in member order."""

    def build_pivot_expr(column: str) -> str:
        elements = ", ".join(
            f"max(if(member = {n}, {column}, NULL))" for n in range(1, len(members) + 1)
        )
        return f"CAST(array({elements}) AS ARRAY<DOUBLE>)"

    indexed_df = _with_member_index(scores, members)
    return indexed_df.groupBy("id").agg(
        *aliased_columns(
            probabilities=build_pivot_expr("p_hcp"), margins=build_pivot_expr("margin")
        )
    )


def _stack_blends_expr(blend_sizes: Mapping[str, int]) -> str:
    stack_args = ", ".join(f"'{name}', {size}" for name, size in blend_sizes.items())
    return f"stack({len(blend_sizes)}, {stack_args}) AS (blend, size)"


def blend_binary(
    scores: DataFrame, members: Sequence[str], blend_sizes: Mapping[str, int]
) -> DataFrame:
    """Blend the top k of the ranked `members` for each (name, k) entry in `blend_sizes`.

    Use soft voting (mean probability) when every member that scored the id logged a probability.
    Otherwise fall back to hard (majority) voting, with ties resolved to the negative class.
    """

    def sum_over_members(template: str) -> str:
        indices = range(max(blend_sizes.values()))
        return " + ".join(
            f"if({i} < size, coalesce({template.format(i=i)}, 0), 0)" for i in indices
        )

    probability = "get(probabilities, {i})"
    margin = "get(margins, {i})"
    totals = with_columns(
        pivot_member_scores(
            scores.filter(F.col("model").isin(list(members))), members
        ).selectExpr("*", _stack_blends_expr(blend_sizes)),
        n_members=sum_over_members(
            f"CAST(coalesce({probability}, {margin}) IS NOT NULL AS INT)"
        ),
        n_probabilities=sum_over_members(f"CAST({probability} IS NOT NULL AS INT)"),
        n_votes=sum_over_members(_vote(probability, margin)),
        total=sum_over_members(probability),
    ).filter("n_members > 0")
    means = with_columns(
        totals,
        p_hcp="if(n_probabilities = n_members, try_divide(total, n_members), NULL)",
    )
    return means.selectExpr(
        "blend",
        "id",
        "n_members",
        "if(p_hcp IS NULL, 'hard', 'soft') AS method",
        "p_hcp",
        f"coalesce({_soft_vote_expr('p_hcp')}, CAST(2 * n_votes > n_members AS INT)) AS prediction_label",
    )


def blend_specialty(
    scores: DataFrame, members: Sequence[str], blend_sizes: Mapping[str, int]
) -> DataFrame:
    """Predict a specialty from the top k of the ranked `members` for each (name, k) entry in `blend_sizes`.

    Select the class with the highest mean probability. A class missing from a member's scores counts
    as 0 for that member.
    """
    indices = range(1, max(blend_sizes.values()) + 1)
    pivoted_df = (
        _with_member_index(scores.filter(F.col("model").isin(list(members))), members)
        .groupBy("id", "specialty")
        .agg(
            *aliased_columns(
                **{
                    f"p{n}": f"max(if(member = {n}, probability, NULL))"
                    for n in indices
                }
            )
        )
    )
    flagged_df = with_columns(
        pivoted_df,
        **{f"has{n}": f"max(p{n}) OVER (PARTITION BY id) IS NOT NULL" for n in indices},
    )
    blended_df = with_columns(
        flagged_df.selectExpr("*", _stack_blends_expr(blend_sizes)).filter(
            " OR ".join(f"({n} <= size AND p{n} IS NOT NULL)" for n in indices)
        ),
        n_members=" + ".join(f"CAST({n} <= size AND has{n} AS INT)" for n in indices),
        total=" + ".join(f"if({n} <= size, coalesce(p{n}, 0D), 0D)" for n in indices),
    )
    argmax_expr = "min(struct(-round(total / n_members, 9) AS rank, specialty, total / n_members AS score))"
    return (
        blended_df.groupBy("blend", "id", "n_members")
        .agg(*aliased_columns(best=argmax_expr))
        .selectExpr(
            "blend",
            "id",
            "n_members",
            "best.specialty AS prediction_label",
            "best.score AS prediction_score",
        )
    )
