"""Hyperparameter search spaces, and builders that turn a trial's params into preprocessing steps and models."""

from collections.abc import Callable
from functools import partial

from ratemill.models.ensembles import Bagging, Boosting, SingleTree, TreeModel
from ratemill.models.kernels import KERNELS, Kernel
from ratemill.models.knn import WEIGHTINGS, Vote
from ratemill.models.logistic import Logistic
from ratemill.models.naive_bayes import NaiveBayes
from ratemill.models.svm import Svm
from ratemill.models.trees import CRITERIA, SPLITTERS, Growth
from ratemill.operators.impute import STRATEGIES
from ratemill.plans.records import FEATURES
from ratemill.tuning import steps
from ratemill.tuning.recipe import grid
from ratemill.tuning.study import Trial

METRICS = ("euclidean", "manhattan", "chebyshev")
NAIVE_BAYES_SCALERS = ("standard", "unit_norm", "quantile", "power")
SQRT_FEATURE_OFFSETS = (-2, -1, 0, 1, 2)
OUTLIER_NEIGHBORS = (10, 30)

SMALL_SVM_GRID = grid(
    C=(0.1, 1, 10, 100, 1000),
    gamma=(0.1, 1, 10, 100, 1000),
    kernel=("linear", "rbf", "sigmoid"),
)
LARGE_SVM_GRID = grid(
    C=(0.1, 1, 10, 100, 1000, 10_000),
    gamma=(0.0001, 0.001, 0.01, 0.1, 1),
    kernel=KERNELS,
    balanced=(False, True),
)


def knn_grid(weightings: tuple[str, ...] = WEIGHTINGS) -> list[Vote]:
    """Build the k-NN grid over three metrics and every odd k up to 31, in tie-breaking order."""
    return [
        Vote(**params)
        for params in grid(metric=METRICS, k=range(1, 32, 2), weighting=weightings)
    ]


def _suggest_filters(trial: Trial) -> None:
    if trial.switch("feature_selection"):
        trial.integer(
            (
                "top_k"
                if trial.choice("selection", ("top", "percent")) == "top"
                else "top_percent"
            ),
            5,
            25,
        )
    if trial.switch("drop_collinear"):
        trial.uniform("collinear_threshold", 0.5, 0.8)


def _suggest_resampler(trial: Trial, max_neighbors: int) -> None:
    if trial.switch("resample"):
        trial.choice("resampler", ("smote", "near_miss"))
        trial.integer("resampler_neighbors", 2, max_neighbors)


def naive_bayes_space(trial: Trial) -> None:
    """Suggest a scaler, optional outlier removal, feature filters, PCA and resampling, and the naive Bayes variant."""
    trial.choice("scaler", NAIVE_BAYES_SCALERS)
    if trial.switch("drop_outliers"):
        trial.integer("outlier_neighbors", *OUTLIER_NEIGHBORS)
    _suggest_filters(trial)
    if trial.switch("pca"):
        trial.uniform("variance_share", 0.5, 0.95)
    _suggest_resampler(trial, 10)
    if trial.choice("model", ("gaussian", "categorical")) == "categorical":
        trial.integer("bins", 10, 20)
        trial.choice("bin_strategy", ("uniform", "quantile"))
        trial.choice("bin_encoding", ("ordinal", "one_hot"))


def naive_bayes_model(params: dict) -> NaiveBayes:
    if params["model"] == "gaussian":
        return NaiveBayes()
    return NaiveBayes(
        params["bins"], params["bin_strategy"], params["bin_encoding"] == "one_hot"
    )


def knn_space(trial: Trial) -> None:
    """Suggest optional feature filters and resampling, then the k-NN hyperparameters."""
    _suggest_filters(trial)
    _suggest_resampler(trial, 31)
    trial.integer("n_neighbors", 1, 33)
    trial.choice("weights", WEIGHTINGS)
    trial.choice("metric", METRICS)


def knn_model(params: dict) -> Vote:
    return Vote(params["n_neighbors"], params["metric"], params["weights"])


def filter_steps(params: dict) -> list:
    """Build the preprocessing steps that follow scaling in a naive Bayes or k-NN trial."""

    def optional_step(factory: Callable, param_name: str) -> object | None:
        return factory(params[param_name]) if param_name in params else None

    reduction = steps.Reduce.of(
        optional_step(steps.TopFeatures, "top_k"),
        optional_step(steps.TopPercent, "top_percent"),
        optional_step(steps.DropCollinear, "collinear_threshold"),
        optional_step(steps.PrincipalComponents, "variance_share"),
    )
    resampler = steps.Smote if params.get("resampler") == "smote" else steps.NearMiss
    drop_outliers = partial(steps.DropOutliers, widest=max(OUTLIER_NEIGHBORS))
    return [
        optional_step(drop_outliers, "outlier_neighbors"),
        reduction,
        optional_step(resampler, "resampler_neighbors"),
    ]


def logistic_space(trial: Trial) -> None:
    """Suggest the multiclass strategy, class weighting, intercept and penalty for logistic regression."""
    trial.choice("multi_class", ("softmax", "one_vs_rest"))
    trial.switch("balanced")
    trial.switch("intercept")
    if penalty := trial.choice("penalty", (None, "l2", "elastic_net")):
        trial.log_uniform("C", 0.01, 2)
    if penalty == "elastic_net":
        trial.choice("l1_ratio", [percent / 100 for percent in range(1, 100)])


def logistic_model(params: dict) -> Logistic:
    one_vs_rest = params["multi_class"] == "one_vs_rest"
    return Logistic(
        params.get("C"),
        params.get("l1_ratio", 0.0),
        one_vs_rest,
        params["intercept"],
        params["balanced"],
    )


def logistic_preparation_space(trial: Trial) -> None:
    """Suggest a scaler, an imputer, optional feature elimination and a resampler, then the model hyperparameters."""
    trial.choice("scaler", ("minmax", "robust", "standard"))
    if trial.choice("imputer", ("neighbors", *STRATEGIES)) == "neighbors":
        trial.integer("imputer_neighbors", 3, 15)
    trial.switch("eliminate_features")
    trial.choice("resampler", ("smote", "tomek", "smote_tomek"))
    logistic_space(trial)


def logistic_preparation_steps(params: dict) -> list:
    n_neighbors = params.get("imputer_neighbors")
    resampler = params["resampler"]
    return [
        steps.Scale(params["scaler"]),
        (
            steps.ImputeFromNeighbors(n_neighbors)
            if n_neighbors
            else steps.Impute(params["imputer"])
        ),
        steps.EliminateFeatures() if params["eliminate_features"] else None,
        steps.Smote() if resampler != "tomek" else None,
        (
            steps.Tomek(spare_minority=resampler == "tomek")
            if resampler != "smote"
            else None
        ),
    ]


def svm_space(trial: Trial) -> None:
    """Suggest a kernel and its parameters, the regularisation parameter C, and whether to balance class weights."""
    trial.log_uniform("C", 0.001, 10_000)
    trial.log_uniform("gamma", 0.001, 10_000)
    trial.choice("kernel", KERNELS)
    trial.integer("degree", 1, 10)
    trial.uniform("offset", 0, 10)
    trial.switch("balanced")


def svm_selection_space(trial: Trial) -> None:
    """Suggest the number of top-ranked features to select, then the SVM hyperparameters."""
    trial.integer("top_k", 1, len(FEATURES))
    svm_space(trial)


def svm_model(params: dict, columns: tuple[int, ...] | None = None) -> Svm:
    kernel = Kernel(
        params["kernel"],
        params["gamma"],
        params.get("degree", 3),
        params.get("offset", 0.0),
    )
    return Svm(params["C"], kernel, params.get("balanced", False), columns=columns)


def _suggest_tree_preparation(trial: Trial) -> None:
    if trial.choice("imputer_type", ("KNN", "SI")) == "KNN":
        trial.integer("n_neighbors", 2, 10)
    else:
        trial.choice("strategy", STRATEGIES)
    trial.switch("removing_outlier")
    if trial.switch("scaling"):
        trial.choice("scaling_method", ("STANDARD", "MINMAX"))
    trial.switch("resampling")
    n_features = (
        trial.integer("n_components", 2, len(FEATURES))
        if trial.switch("PCA_decomposition")
        else len(FEATURES)
    )
    if trial.switch("select_features"):
        if trial.choice("feature_selector_type", ("KBEST", "KPERCENTILE")) == "KBEST":
            trial.integer("k", 2, n_features)
        else:
            trial.integer("percentile", 10, 90, step=10)


def tree_space(trial: Trial) -> None:
    """Suggest preprocessing and boosting params in the saved parameter file format, so any trial can be replayed."""
    _suggest_tree_preparation(trial)
    trial.integer("n_trees", 100, 1000, step=100)
    trial.integer("depth", 2, 6)
    trial.params |= {
        "model": "BOOSTING",
        "criterion": "gini",
        "splitter": "best",
        "balance_weights": None,
    }


def tree_family_space(trial: Trial) -> None:
    """Like :func:`tree_space`, for a single tree, bagging, or a random forest using about sqrt(n_features) features."""
    _suggest_tree_preparation(trial)
    if trial.choice("model", ("SIMPLE", "BAGGING", "RF")) != "SIMPLE":
        trial.integer("n_trees", 100, 1000, step=100)
    if trial.params["model"] == "RF":
        trial.choice("features_from_root", SQRT_FEATURE_OFFSETS)
    trial.integer("depth", 2, 6)
    trial.choice("criterion", ("gini", "entropy"))
    trial.choice("splitter", SPLITTERS)
    trial.choice("balance_weights", ("balanced", None))


class _ParamValidator:
    """Reads saved params, raising ValueError for a missing key or an invalid value."""

    def __init__(self, params: dict):
        self._params = params

    def _get(self, name: str, is_valid: Callable[[object], bool]):
        if name not in self._params:
            raise ValueError(f"{name} is missing")
        if not is_valid(self._params[name]):
            raise ValueError(f"{name} can't be {self._params[name]!r}")
        return self._params[name]

    def choice[T](self, name: str, options: tuple[T, ...]) -> T:
        return self._get(name, lambda value: value in options)

    def switch(self, name: str) -> bool:
        return self.choice(name, (True, False))

    def count(self, name: str, max_value: float = float("inf")) -> int:
        return self._get(
            name, lambda value: type(value) is int and 1 <= value <= max_value
        )


def tree_steps(params: dict) -> list:
    """Build the preprocessing steps enabled by saved tree params."""
    validator = _ParamValidator(params)
    if validator.choice("imputer_type", ("KNN", "SI")) == "KNN":
        imputer = steps.ImputeFromNeighbors(validator.count("n_neighbors"))
    else:
        imputer = steps.Impute(validator.choice("strategy", STRATEGIES))
    pca = (
        steps.PrincipalComponents(validator.count("n_components"))
        if validator.switch("PCA_decomposition")
        else None
    )
    selector = None
    if validator.switch("select_features"):
        use_k_best = (
            validator.choice("feature_selector_type", ("KBEST", "KPERCENTILE"))
            == "KBEST"
        )
        selector = (
            steps.TopFeatures(validator.count("k"))
            if use_k_best
            else steps.TopPercent(validator.count("percentile", 100))
        )
    return [
        imputer,
        steps.DropOutliers() if validator.switch("removing_outlier") else None,
        (
            steps.Scale(
                validator.choice("scaling_method", ("STANDARD", "MINMAX")).lower()
            )
            if validator.switch("scaling")
            else None
        ),
        steps.NominalSmote() if validator.switch("resampling") else None,
        steps.Reduce.of(pca, selector),
    ]


def tree_model(params: dict) -> TreeModel:
    """Build the model described by saved tree params."""
    validator = _ParamValidator(params)
    model_type = validator.choice("model", ("SIMPLE", "BAGGING", "RF", "BOOSTING"))
    balanced = validator.choice("balance_weights", ("balanced", None)) is not None
    criterion = validator.choice("criterion", CRITERIA)
    splitter = validator.choice("splitter", SPLITTERS)
    tree_config = Growth(validator.count("depth"), criterion, splitter, balanced)
    if model_type == "SIMPLE":
        return SingleTree(tree_config)
    if model_type == "BOOSTING":
        return Boosting(tree_config, validator.count("n_trees"))
    if model_type == "RF" and "features_from_root" in params:
        return Bagging(
            tree_config,
            validator.count("n_trees"),
            validator.choice("features_from_root", SQRT_FEATURE_OFFSETS),
            from_root=True,
        )
    return Bagging(
        tree_config,
        validator.count("n_trees"),
        validator.count("n_features") if model_type == "RF" else None,
    )
