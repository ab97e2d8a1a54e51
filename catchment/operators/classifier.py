"""Device-level logistic regression models, trained with MLlib on a subset of devices and used to score all of them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64

from catchment.functions.columns import ColumnOrName
from catchment.sources.paths import SharedPath

# Devices whose id ends in one of these suffixes are excluded from training and held out for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")

_NUM_CATEGORY_BUCKETS = 1_024
# L2 penalty strength as an equivalent number of examples, so regularization weakens as the training set grows.
_PRIOR_EXAMPLES = 30
_MIN_EXAMPLES_PER_TASK = 50_000
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-3


def hash_category(*cols: ColumnOrName) -> Column:
    """Hash a combination of column values into a fixed range of category codes to bound cardinality."""
    return pmod(xxhash64(*cols), lit(_NUM_CATEGORY_BUCKETS**2))


@dataclass(frozen=True)
class Classifier:
    """Predicts the boolean ``label`` from the numeric columns in ``numbers`` and the code array ``categories``."""

    label: str
    numbers: Sequence[str]
    categories: str

    def train(self, examples_df: DataFrame, model_path: SharedPath) -> None:
        """Fit the model on devices outside the holdout set and save it, overwriting any existing model."""
        train_df = self._encode(examples_df).filter(~col("held_out"))
        n_examples = train_df.count()
        if n_examples == 0:
            raise ValueError(f"there are no examples to learn {self.label} from")
        estimator = LogisticRegression(
            family="binomial",
            regParam=_PRIOR_EXAMPLES / n_examples,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        labelled_df = train_df.select(
            "features", col(self.label).cast("double").alias("label")
        )
        model = estimator.fit(
            labelled_df.coalesce(math.ceil(n_examples / _MIN_EXAMPLES_PER_TASK))
        )
        with model_path.replacement() as staging_path:
            model.save(str(staging_path))

    def score(
        self, examples_df: DataFrame, model_path: SharedPath, output_col: str
    ) -> DataFrame:
        """Add ``held_out`` and ``output_col``, the positive-class probability predicted by the saved model."""
        scored_df = LogisticRegressionModel.load(str(model_path)).transform(
            self._encode(examples_df)
        )
        return scored_df.select(
            *examples_df.columns,
            "held_out",
            vector_to_array("probability")[1].alias(output_col),
        )

    def _encode(self, examples_df: DataFrame) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol=self.categories,
            outputCol="one_hot",
            numFeatures=_NUM_CATEGORY_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "one_hot"], outputCol="features"
        )
        is_held_out = substring("device_id", -1, 1).isin(*HOLDOUT_SUFFIXES)
        return assembler.transform(hashing_tf.transform(examples_df)).withColumn(
            "held_out", is_held_out
        )
