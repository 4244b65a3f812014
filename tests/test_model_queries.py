"""The model queries: their invariants, what they store, and their accuracy on held-out rows."""

import hashlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pytest import approx

from bidsift import cli
from bidsift.learning.experiment import ModelSettings
from bidsift.learning.model_set import ModelSet
from bidsift.learning.tasks import FEATURE_COLUMNS, HCP_TASK
from bidsift.learning.training_set import TrainingBudget
from bidsift.plans.modelling import get_task_input
from bidsift.queries.catalog import all_queries
from bidsift.queries.feature_tables_sql import BUILD_FEATURE_TABLES, MODEL_INPUT
from bidsift.queries.splits_sql import ASSIGN_FOLDS
from bidsift.queries.streams_sql import STREAM_USER_LABELS
from bidsift.sources import schemas
from bidsift.sources.tables import read_result, read_table
from tests.support import run_sql, list_saved_models

# By how much a model's accuracy must exceed the share of the commonest class.
MIN_ACCURACY_GAINS = {"hcp": 0.10, "specialty": 0.20}

# The whole search fits about 300 models per task, so the queries that take settings get a small one here.
SMALL_SEARCH_SETTINGS = ModelSettings(
    families=("logistic", "ridge", "svm", "bayes", "tree"),
    folds=3,
    tuning_draws=1,
    budget=TrainingBudget(max_iterations=10),
)
WORKFLOW_QUERIES = (
    "classify_requests_end_to_end",
    "export_classifier",
    "refit_chosen_stacks",
)


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, tmp_path_factory):
    """Start the selected queries a few at a time; each yields its rows and its output folder."""

    def run(name, folder):
        query = all_queries()[name]
        if name in WORKFLOW_QUERIES[1:]:
            folder = started[WORKFLOW_QUERIES[0]].result()[1]
        options = (
            {"settings": SMALL_SEARCH_SETTINGS}
            if "settings" in inspect.signature(query).parameters
            else {}
        )
        return query(spark, sample_dir, str(folder), **options).toArrow(), folder

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    started, pool = {}, ThreadPoolExecutor(3)
    for name in dict.fromkeys(
        [*(WORKFLOW_QUERIES[0] for name in names if name in WORKFLOW_QUERIES), *names]
    ):
        started[name] = pool.submit(run, name, tmp_path_factory.mktemp(name))
    yield started
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(runs, name):
    return runs[name].result()[0].to_pandas()


@pytest.fixture
def folder(runs, name):
    return runs[name].result()[1]


@pytest.fixture(scope="module")
def inputs(sample_dir):
    return run_sql(
        f"SELECT task, dataset, id, target FROM ({MODEL_INPUT})", sample_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def folds(sample_dir):
    return run_sql(
        f"FROM ({ASSIGN_FOLDS}) WHERE cv_fold IS NOT NULL", sample_dir
    ).to_pandas()


def beats_majority_baseline(accuracy, targets, task):
    return (
        accuracy
        >= targets.value_counts(normalize=True).max() + MIN_ACCURACY_GAINS[task]
    )


def assert_job_artifacts_saved(folder, accuracy, n_holdout):
    reports = {
        path.name: pd.read_parquet(path) for path in (folder / "reports").iterdir()
    }
    metrics = reports["holdout_metrics"].set_index("model")
    assert (
        set(metrics.index) == list_saved_models(folder / "models")
        and len(metrics) == 14
    )
    assert metrics.accuracy["stack5"] == approx(accuracy)
    assert (
        reports["confusion_matrix"].query("dataset == 'holdout'").n_rows.sum()
        == n_holdout
    )
    assert all(
        len(reports[name])
        for name in (
            "leaderboard",
            "tuning",
            "roc_curves",
            "roc_areas",
            "feature_ranking",
        )
    )
    return reports


def join_users(rows, sample_dir):
    requests = (
        f"scoring_requests LEFT JOIN ({STREAM_USER_LABELS}) USING (userplatformuid)"
    )
    users = run_sql(
        f"SELECT id, userplatformuid, is_h AS known, tax1 FROM {requests}", sample_dir
    )
    assert sorted(rows.id) == sorted(users["id"].to_pylist())
    joined = rows.merge(users.to_pandas())
    assert (joined.is_hcp == joined.prediction_label | (joined.known == 1)).all()
    return joined


def assert_consistent_with_user_labels(rows, inputs, sample_dir):
    joined = join_users(rows, sample_dir)
    assert (joined.taxonomy.isna() == (joined.is_hcp == 0)).all()
    assert set(joined.taxonomy.dropna()) <= set(
        inputs[inputs.task == "specialty"].target
    )

    known = joined.dropna(subset="known")
    assert beats_majority_baseline(
        (known.prediction_label == known.known).mean(), known.known, "hcp"
    )
    named = known[known.known == 1].dropna(subset="tax1")
    assert (named.taxonomy == named.tax1).groupby(
        named.userplatformuid
    ).mean().mean() >= 0.35


@pytest.mark.parametrize("name", ["model_search_scorecard"])
def test_the_scorecard_has_every_model_on_every_fold_and_the_holdout(
    rows, folder, folds, inputs
):
    for task, card in rows.groupby("task"):
        holdout = inputs.query("task == @task and dataset == 'holdout'")
        accuracies = card.pivot(index="model", columns="cv_fold", values="accuracy")
        models = card.drop_duplicates("model").set_index("model").sort_index()
        assert (
            accuracies.shape == (14, SMALL_SEARCH_SETTINGS.folds + 1)
            and len(list_saved_models(folder / task / "models")) == 14
        )
        assert set(card.groupby("model").n_rows.sum()) == {
            (folds.task == task).sum() + len(holdout)
        }
        assert models.mean_accuracy.to_numpy() == approx(
            accuracies.drop(columns=-1).mean(axis=1).to_numpy()
        )

        base, tuned = (
            models.loc[[f"{kind}{place}" for place in range(1, 6)]]
            for kind in ("base", "tuned")
        )
        assert base.mean_accuracy.is_monotonic_decreasing and list(base.family) == list(
            tuned.family
        )
        assert (tuned.mean_accuracy.to_numpy() >= base.mean_accuracy.to_numpy()).all()
        assert set(models[models.family.isna()].index) == {
            "blend2",
            "blend5",
            "stack2",
            "stack5",
        }
        assert beats_majority_baseline(
            accuracies.loc[["stack2", "stack5"], -1].min(), holdout.target, task
        )


@pytest.mark.parametrize("name", ["compare_models_by_user"])
def test_folds_of_whole_users_take_the_optimism_away(rows, inputs):
    ids = inputs.query("task == 'hcp' and dataset == 'train'").id
    expected = ids.map(
        lambda id_: int(hashlib.md5(f"101:{id_}".encode()).hexdigest()[:8], 16)
        % SMALL_SEARCH_SETTINGS.folds
    )
    best = rows.query("task == 'hcp' and split == 'request' and position == 1")
    by_user = rows[
        (rows.task == "hcp") & (rows.split == "user") & rows.model.isin(best.model)
    ]
    assert dict(zip(best.cv_fold, best.n_rows)) == expected.value_counts().to_dict()
    assert by_user.n_rows.sum() == len(ids)
    assert best.optimism.to_numpy() == approx(
        best.accuracy.mean() - by_user.accuracy.mean()
    )
    assert best.optimism.min() > 0.02


@pytest.mark.parametrize("name", ["compare_feature_variants"])
def test_each_variant_is_judged_on_its_own_values(rows, inputs, sample_dir):
    train = run_sql(
        f"FROM ({BUILD_FEATURE_TABLES}) WHERE dataset = 'train'", sample_dir
    ).to_pandas()
    assert sorted(rows.position) == [1, 1, 2, 2, 3, 3, 4, 4]
    for row in rows.itertuples():
        (encoder, terms), task = row.variant.split("_"), inputs[inputs.task == row.task]
        own = train[train.id.isin(task[task.dataset == "train"].id)]
        holdout = task[task.dataset == "holdout"]
        assert (row.n_train, row.n_holdout) == (len(own), len(holdout))
        assert row.encoding_sum == approx(own.filter(regex=f"_{encoder}$").sum().sum())
        assert row.term_sum == approx(
            own["tfidf_sum" if terms == "tf" else "term_count_sum"].sum()
        )
        assert beats_majority_baseline(row.accuracy, holdout.target, row.task)


@pytest.mark.parametrize("name", ["classify_hcp"])
def test_the_binary_job_is_accurate_and_stores_everything(rows, folder, sample_dir):
    holdout = rows[rows.dataset == "holdout"]
    accuracy = (holdout.prediction_label == holdout.is_h).mean()
    assert beats_majority_baseline(accuracy, holdout.is_h, "hcp")
    assert rows.prediction_score.between(0.5, 1).all()
    join_users(rows[rows.dataset == "scoring"], sample_dir)

    reports = assert_job_artifacts_saved(folder / "hcp", accuracy, len(holdout))
    areas = reports["roc_areas"].set_index(["dataset", "class"])
    metrics = reports["holdout_metrics"].set_index("model")
    assert areas.auc["holdout", "1"] == approx(metrics.auc["stack5"])


@pytest.mark.parametrize("name", ["classify_requests_end_to_end"])
def test_the_specialty_job_is_accurate_and_stores_everything(folder):
    holdout = pd.read_parquet(folder / "specialty/predictions/holdout")
    accuracy = (holdout.prediction_label == holdout.target).mean()
    assert beats_majority_baseline(accuracy, holdout.target, "specialty")
    assert_job_artifacts_saved(folder / "specialty", accuracy, len(holdout))


@pytest.mark.parametrize("name", ["compare_models_hcp", "compare_models_specialty"])
def test_leaderboards_share_folds_and_beat_the_baseline(rows, folder, folds, name):
    task = name.split("_")[-1]
    sizes = folds[folds.task == task].cv_fold.value_counts().to_dict()
    for _, model in rows.groupby("model"):
        assert dict(zip(model.cv_fold, model.n_rows)) == sizes
        assert model.mean_accuracy.tolist() == approx([model.accuracy.mean()] * 5)

    ranking = rows.drop_duplicates("model").sort_values(
        ["mean_accuracy", "model"], ascending=[False, True]
    )
    baseline = rows[rows.model == "majority"]
    assert ranking.position.tolist() == list(range(1, len(ranking) + 1))
    assert (baseline.kappa == 0).all() and (baseline.mcc == 0).all()
    assert (
        ranking.mean_accuracy.max()
        >= baseline.accuracy.mean() + MIN_ACCURACY_GAINS[task]
    )
    assert list_saved_models(folder / "models") == set(ranking.model[:5])


@pytest.mark.parametrize("name", ["tune_model_hcp", "tune_model_specialty"])
def test_tuning_chooses_the_first_best_trial(rows, folder, folds, name):
    task = name.split("_")[-1]
    assert len(rows) == 55 and rows.settings.nunique() == 11
    best = rows.sort_values(["mean_accuracy", "trial"], ascending=[False, True]).iloc[0]
    assert (rows.chosen == (rows.trial == best.trial)).all()
    assert beats_majority_baseline(
        best.mean_accuracy, folds[folds.task == task].target, task
    )
    assert list_saved_models(folder / "models") == {best.model}


@pytest.mark.parametrize("name", ["ensemble_models_hcp"])
def test_binary_ensembles(spark, rows, folder, sample_tables):
    p_hcp = rows.pivot(index="id", columns="model", values="p_hcp")
    assert p_hcp.shape[1] == 9 and p_hcp.notna().all().all()
    for size in (2, 5):
        members = [f"member{place}" for place in range(1, size + 1)]
        assert p_hcp[f"blend{size}"].to_numpy() == approx(
            p_hcp[members].mean(axis=1).to_numpy()
        )
        stack = rows[rows.model == f"stack{size}"]
        assert beats_majority_baseline(
            (stack.prediction_label == stack.is_h).mean(), stack.is_h, "hcp"
        )

    stored = ModelSet.load(spark, f"{folder}/models", "blend2").score(
        get_task_input(sample_tables, HCP_TASK, "holdout"), ["id"]
    )
    assert {row.id: row.blend2[1] for row in stored.collect()} == approx(
        p_hcp.blend2.to_dict()
    )


@pytest.mark.parametrize("name", ["ensemble_models_specialty"])
def test_specialty_ensembles(rows, inputs):
    task = inputs[inputs.task == "specialty"]
    assert (
        len(rows)
        == 9
        * (task.dataset == "holdout").sum()
        * task[task.dataset == "train"].target.nunique()
    )
    assert rows.groupby(["model", "id"]).probability.sum().to_numpy() == approx(1)
    likeliest = rows.sort_values(
        ["probability", "specialty"], ascending=[False, True]
    ).drop_duplicates(["model", "id"])
    assert set(likeliest.index) == set(rows[rows.predicted].index)
    for size in (2, 5):
        stack = likeliest[likeliest.model == f"stack{size}"]
        assert beats_majority_baseline(
            (stack.specialty == stack.target).mean(), stack.target, "specialty"
        )


@pytest.mark.parametrize("name", ["score_with_saved_models"])
def test_saved_models_score_raw_requests_as_the_originals_did(rows, inputs):
    assert len(rows) == len(rows.merge(inputs)) == (inputs.dataset != "train").sum()
    assert (rows.prediction_label == rows.label_before).all() and (
        rows.prediction_score == rows.score_before
    ).all()
    for task, holdout in rows[rows.dataset == "holdout"].groupby("task"):
        assert beats_majority_baseline(
            (holdout.prediction_label == holdout.target).mean(), holdout.target, task
        )


@pytest.mark.parametrize("name", ["permutation_importance"])
def test_permutation_importance_covers_every_feature(rows):
    for _, task in rows.groupby("task"):
        ranking = task.sort_values(["importance", "feature"], ascending=[False, True])
        assert set(ranking.feature) == {*FEATURE_COLUMNS, "keywords"}
        assert (
            ranking.position.tolist() == list(range(1, 32))
            and ranking.importance.max() > 0
        )
        assert task.importance.to_numpy() == approx(
            (task.baseline_accuracy - task.permuted_accuracy).to_numpy()
        )
    assert rows.set_index(["task", "feature"]).position["specialty", "keywords"] <= 3


@pytest.mark.parametrize("name", ["tree_feature_importance"])
def test_tree_importance_names_columns_and_terms(rows):
    for _, task in rows.sort_values("position").groupby("task"):
        assert task.position.tolist() == list(range(1, 11))
        assert (
            task.importance.is_monotonic_decreasing and 0 < task.importance.sum() <= 1
        )
    assert set(rows.kind) == {"column", "term"}


@pytest.mark.parametrize("name", ["export_classifier"])
def test_the_export_reproduces_the_workflow_s_result(rows, inputs, sample_dir):
    assert_consistent_with_user_labels(rows, inputs, sample_dir)
    assert rows.prediction_score.to_numpy() == approx(
        rows.workflow_score.to_numpy(), abs=1e-4
    )
    for own, stored in [
        ("prediction_label", "label"),
        ("is_hcp", "is_hcp"),
        ("taxonomy", "taxonomy"),
    ]:
        assert rows[own].equals(rows[f"workflow_{stored}"])


@pytest.mark.parametrize("name", ["refit_chosen_stacks"])
def test_the_chosen_stacks_are_refitted_with_their_settings_on_all_rows(
    spark, rows, folder, inputs, sample_dir
):
    assert_consistent_with_user_labels(rows, inputs, sample_dir)
    assert (rows.prediction_score != rows.workflow_score).any()
    for task, labelled in inputs[inputs.dataset != "scoring"].groupby("task"):
        refitted = ModelSet.load(spark, f"{folder}/refit/classifier/{task}")
        chosen = pd.read_parquet(folder / task / "reports/tuning").query("chosen")
        settings = {
            candidate.family: candidate.description
            for candidate in refitted.candidates.values()
        }
        assert (
            settings == dict(zip(chosen.model, chosen.settings))
            and refitted.final == "stack5"
        )
        assert {refitted.n_fitted, *rows[f"n_fitted_{task}"]} == {len(labelled)}


@pytest.mark.parametrize("name", ["classify_requests_end_to_end"])
def test_the_specialty_command_names_only_what_a_given_file_flags(
    spark, rows, folder, tmp_path, monkeypatch
):
    trained = ModelSet.load(spark, f"{folder}/specialty/models")
    monkeypatch.setattr(
        "bidsift.plans.modelling._train_and_evaluate", lambda *_: (trained, None)
    )
    rows.assign(is_hcp=rows.id % 2)[["id", "is_hcp"]].to_csv(
        tmp_path / "flags.csv", index=False
    )

    cli.main(
        [
            "specialty",
            str(folder),
            "--binary-result",
            f"{tmp_path}/flags.csv",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    result = read_result(
        spark, f"{tmp_path}/out/result", schemas.FINAL_RESULT
    ).collect()
    assert {row.id: row.taxonomy is not None for row in result} == {
        id_: id_ % 2 == 1 for id_ in rows.id
    }
