"""Feature pipeline and convergence check shared by the models."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler


class NotConverged(Exception):
    """Raised when training reaches its iteration limit without converging."""


def require_converged(model_name: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise NotConverged(
            f"{model_name} has not converged after {max_iterations} iterations"
        )


def build_trip_pipeline(
    numeric_features: Mapping[str, str],
    categorical_features: Mapping[str, str],
    num_buckets: int,
    estimator: Estimator,
) -> Pipeline:
    """Build a pipeline of feature stages and ``estimator``, so a saved model can score trips directly.

    Features map names to SQL expressions. Categorical features are hashed into ``num_buckets`` buckets,
    which needs no pass over the data, bounds the model size and handles null and unseen values.
    """
    feature_exprs = [
        *(f"{expression} AS {name}" for name, expression in numeric_features.items()),
        *(
            f"string({expression}) AS {name}"
            for name, expression in categorical_features.items()
        ),
    ]
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
            ),
            FeatureHasher(
                inputCols=list(categorical_features),
                outputCol="hashed",
                numFeatures=num_buckets,
            ),
            VectorAssembler(
                inputCols=[*numeric_features, "hashed"], outputCol="features"
            ),
            estimator,
        ]
    )
