"""Classifier jobs: fit on the prepared training rows, score the holdout loans.

Inputs are the features chosen by forward selection, standardised with the
training rows' own mean and population deviation. The forest, the regularised
boosting and the SVM learn from the rebalanced set; the gradient-boosted trees from
the plain training part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import hashlib

from pyspark.ml.functions import vector_to_array

from loanlens.operators.boosting import BoostedModel, fit_boosted_trees, predict_boosted
from loanlens.operators.forest import ForestParams, forest_accuracies, forest_predictions, grow_forest
from loanlens.operators.kernel_svm import KernelSvmModel, fit_kernel_svm, fit_kernel_svms
from loanlens.operators.metrics import roc_auc, roc_curve
from loanlens.operators.models import gradient_boosting, ml_frame, scored
from loanlens.operators.sampling import stratified_folds
from loanlens.operators.search import Candidate, accuracy_of, log_folder, params_text, run_search
from loanlens.operators.scaling import apply_standard_scaler, fit_standard_scaler
from loanlens.plans.features import FEATURES
from loanlens.plans.selection import selected_features
from loanlens.plans.training import SEED, evaluation, feature_array, holdout_rows, rebalanced, training_rows
from loanlens.runtime import new_work_dir, stable_work_dir, write_table
from loanlens.sources.bank import BankTables


def model_inputs(spark: SparkSession, tables: BankTables, rebalance: bool = True) -> dict:
    """MLlib frames ``train`` and ``holdout`` on the selected, scaled features.

    ``score`` makes the frame of the loans to be scored when called; ``names`` has the features.
    """
    def build():
        names = selected_features(spark, tables)
        if rebalance:
            base = rebalanced(spark, tables)
            train = base.select(
                F.col("row_id").alias("loan_id"), "status",
                *[F.col("features")[FEATURES.index(n)].alias(n) for n in names],
            )
        else:
            train = training_rows(spark, tables).select("loan_id", "status", *names)
        stats = fit_standard_scaler(train, names)

        def prep(df):
            x = apply_standard_scaler(df.select("loan_id", "status", *names), stats)
            return ml_frame(x.select("loan_id", "status", feature_array(names).alias("features")), "loan_id")

        out = {
            "train": write_table(prep(train), new_work_dir(spark, "model_train")),
            "holdout": prep(holdout_rows(spark, tables)),
            "score": lambda: prep(evaluation(spark, tables)),
            "names": names,
        }
        return out
    return tables.memo(f"model_inputs_{rebalance}", build)


def _holdout_rows(pred: DataFrame) -> DataFrame:
    return pred.select(F.col("id").alias("loan_id"), "status", "predicted", "score")


FOREST_DEFAULT = ForestParams(max_depth=20, min_leaf=1, min_split=8, trees=1600)


def forest_scorer(spark: SparkSession, tables: BankTables, params: ForestParams | None = None):
    """Function that adds a forest's predictions to a frame of loans."""
    params = params or FOREST_DEFAULT
    data = model_inputs(spark, tables, rebalance=True)
    forest = tables.memo(f"forest_{params}", lambda: grow_forest(data["train"], [params], SEED))
    return lambda loans: forest_predictions(forest, loans, params)


def random_forest_predictions(spark: SparkSession, tables: BankTables) -> DataFrame:
    data = model_inputs(spark, tables, rebalance=True)
    return _holdout_rows(forest_scorer(spark, tables)(data["holdout"]))


def random_forest_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_forest_predictions(spark, BankTables(spark, data_dir))


def boosted_trees_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = BankTables(spark, data_dir)
    data = model_inputs(spark, tables, rebalance=False)
    model = gradient_boosting().fit(data["train"])
    return _holdout_rows(scored(model, data["holdout"]))


# ------------------------------------------------------------------ forest scores as a ROC curve

def forest_holdout_roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(random_forest_predictions(spark, BankTables(spark, data_dir)), "status", "score")


def forest_holdout_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(random_forest_predictions(spark, BankTables(spark, data_dir)), "status", "score")


# ------------------------------------------------------------------ regularised boosting and kernel SVM

BOOSTING_SETTINGS = dict(rounds=100, max_depth=6, eta=0.3, lam=1.0, min_child_hessian=1.0, base_score=0.5)


def _array_frame(df: DataFrame) -> DataFrame:
    """(id, status, label, features array) from an MLlib frame."""
    return df.select("id", "status", "label", vector_to_array("vec").alias("features"))


def fitted_boosting(spark: SparkSession, tables: BankTables) -> BoostedModel:
    data = model_inputs(spark, tables, rebalance=True)
    return tables.memo("boosting", lambda: fit_boosted_trees(_array_frame(data["train"]), **BOOSTING_SETTINGS))


def regularized_boosting_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = BankTables(spark, data_dir)
    model = fitted_boosting(spark, tables)
    hold = _array_frame(model_inputs(spark, tables, rebalance=True)["holdout"])
    return predict_boosted(model, hold).select(
        F.col("id").alias("loan_id"), "status", "predicted", "score"
    )


def fitted_svm(spark: SparkSession, tables: BankTables, kernel: str = "rbf", C: float = 1.0,
               gamma: float | None = None) -> KernelSvmModel:
    data = model_inputs(spark, tables, rebalance=True)
    return tables.memo(
        f"svm_{kernel}_{C}_{gamma}",
        lambda: fit_kernel_svm(_array_frame(data["train"]), "id", kernel, C, gamma, seed=SEED),
    )


def kernel_svm_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = BankTables(spark, data_dir)
    model = fitted_svm(spark, tables)
    hold = _array_frame(model_inputs(spark, tables, rebalance=True)["holdout"])
    return model.predict(hold).select(F.col("id").alias("loan_id"), "status", "predicted", "score")


# ------------------------------------------------------------------ searches

FOREST_GRID = dict(max_depth=[20, 80, 90, 100, 110], min_leaf=[1, 2, 3], min_split=[8, 10, 12],
                   trees=[1600, 1700, 1800, 1900])
SVM_GRID = dict(kernel=["rbf", "sigmoid"], gamma=[0.01, 1, 0.1, 0.001], C=[100, 0.1, 1, 10])
FOREST_SPACE = dict(trees=list(range(200, 2001, 200)), max_features=["auto", "sqrt"],
                    max_depth=list(range(10, 111, 10)) + [None], min_split=[2, 5, 10], min_leaf=[1, 2, 4],
                    bootstrap=[True, False])
SVM_SPACE = dict(kernel=["rbf", "sigmoid", "poly"], gamma=[0.01, 1, 0.1, 0.001], C=[100, 0.1, 1, 10])

#: A fit is a long row of short jobs, most of them of one task, so several share the cores.
SVM_FITS_AT_ONCE = 8


def _grid(spec: dict) -> list[list[tuple[str, object]]]:
    combos: list[list[tuple[str, object]]] = [[]]
    for name, values in spec.items():
        combos = [c + [(name, v)] for c in combos for v in values]
    return combos


def _sample_space(spec: dict, n: int, seed: int, tag: str) -> list[list[tuple[str, object]]]:
    """``n`` distinct settings drawn uniformly from the full grid with a seeded hash."""
    grid = _grid(spec)
    keyed = sorted(range(len(grid)), key=lambda i: hashlib.md5(f"{seed}:{tag}:{i}".encode()).hexdigest())
    return [grid[i] for i in keyed[: min(n, len(grid))]]


def _folds(spark: SparkSession, tables: BankTables, n_folds: int) -> DataFrame:
    def build():
        data = model_inputs(spark, tables, rebalance=True)
        f = stratified_folds(data["train"], "id", "status", n_folds, SEED)
        return write_table(f, new_work_dir(spark, f"folds{n_folds}"))
    return tables.memo(f"folds_{n_folds}", build)


def _forest_candidate(pairs) -> tuple:
    params = ForestParams(**{"max_features": "sqrt", **dict(pairs)})
    return params.growth, params


def _forest_fold_scorer(spark: SparkSession, tables: BankTables, n_folds: int):
    folds = _folds(spark, tables, n_folds)

    def score(growth, fold, settings):
        forest = grow_forest(folds.filter(F.col("fold") != fold), settings, SEED)
        return forest_accuracies(forest, folds.filter(F.col("fold") == fold), settings)

    return score


def _svm_candidate(pairs) -> tuple:
    p = dict(pairs)
    return (p["kernel"], float(p["gamma"])), float(p["C"])


def _svm_fold_scorer(spark: SparkSession, tables: BankTables, n_folds: int):
    folds = _array_frame_with_fold(_folds(spark, tables, n_folds))

    def score(key, fold, costs):
        kernel, gamma = key
        fitted = fit_kernel_svms(folds.filter(F.col("fold") != fold), "id", kernel, costs, gamma, seed=SEED)
        return [accuracy_of(model.predict(folds.filter(F.col("fold") == fold))) for model in fitted]

    return score


def _array_frame_with_fold(df: DataFrame) -> DataFrame:
    return df.select("id", "status", "label", "fold", vector_to_array("vec").alias("features"))


#: Tables that the training rows come from.
TRAINING_TABLES = ["loan_train", "trans_train", "disp", "client", "district"]


def _search(spark, tables, name, settings, candidate, scorer, n_folds, parallelism=4):
    cands = [Candidate(i + 1, params_text(s), *candidate(s)) for i, s in enumerate(settings)]
    names = selected_features(spark, tables)
    # new data under an old path must not find old scores
    log = log_folder(stable_work_dir(spark, "search-logs"), name,
                     f"{tables.fingerprint(TRAINING_TABLES)}|{names}|{[c.params for c in cands]}|{SEED}")
    return run_search(spark, cands, n_folds, scorer(spark, tables, n_folds), log, parallelism)


def forest_grid_search(spark: SparkSession, tables: BankTables) -> DataFrame:
    return tables.memo("forest_grid", lambda: _search(
        spark, tables, "forest_grid", _grid(FOREST_GRID), _forest_candidate, _forest_fold_scorer, 3))


def svm_grid_search(spark: SparkSession, tables: BankTables) -> DataFrame:
    return tables.memo("svm_grid", lambda: _search(
        spark, tables, "svm_grid", _grid(SVM_GRID), _svm_candidate, _svm_fold_scorer, 5, SVM_FITS_AT_ONCE))


def forest_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_grid_search(spark, BankTables(spark, data_dir))


def svm_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return svm_grid_search(spark, BankTables(spark, data_dir))


def forest_random_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 settings drawn from the wide forest space, scored by three-fold accuracy."""
    tables = BankTables(spark, data_dir)
    settings = _sample_space(FOREST_SPACE, 100, SEED, "forest-space")
    return _search(spark, tables, "forest_random", settings, _forest_candidate, _forest_fold_scorer, 3)


def svm_random_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 settings drawn from the SVM space (polynomial kernel included), five folds."""
    tables = BankTables(spark, data_dir)
    settings = _sample_space(SVM_SPACE, 10, SEED, "svm-space")
    return _search(spark, tables, "svm_random", settings, _svm_candidate, _svm_fold_scorer, 5, SVM_FITS_AT_ONCE)


def best_settings(search: DataFrame) -> list[tuple[str, str]]:
    row = search.filter("is_best").first()
    return [tuple(kv.split("=", 1)) for kv in row["params"].split(";")]
