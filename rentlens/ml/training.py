"""Shared training utilities: hold-out split, feature hashing, model storage and error reports."""

from collections.abc import Callable

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from rentlens.files import Folder
from rentlens.sinks.tables import Table

HOLDOUT_MODULUS = 5
MAX_AMENITY_TERMS = 1 << 18


def is_held_out(id_col: str) -> Column:
    """Return whether a row is in the hold-out set. The split depends only on the id."""
    return col(id_col) % HOLDOUT_MODULUS == 0


def collect_amenity_terms(mentions: DataFrame) -> DataFrame:
    """Collect each property's distinct amenities into a `terms` array.

    Ids are hashed into a fixed range before aggregation, which bounds the row size even for a hot
    property with arbitrarily many distinct ids.
    """
    term = pmod(xxhash64("amenity"), lit(MAX_AMENITY_TERMS)).alias("term")
    hashed = mentions.dropna().select("property", term)
    terms = sort_array(collect_set("term")).cast("array<string>")
    return hashed.groupBy("property").agg(terms.alias("terms"))


def build_vectorizer_stages(num_features: int) -> list[Transformer]:
    """Build pipeline stages that hash `terms` into L2-normalized `features`.

    Hashing needs no pass over the data and bounds the model size regardless of vocabulary size.
    """
    return [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=num_features),
        Normalizer(inputCol="counts", outputCol="features"),
    ]


def compute_holdout_error(
    predictions: DataFrame,
    label_col: str,
    baseline: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate the absolute errors of `predicted` and of a constant baseline into one row."""
    holdout_df = predictions.where(isnotnull(label_col)).withColumn(
        "baseline", baseline
    )
    return holdout_df.agg(
        count("*").alias("held_out"),
        agg_func(F.abs(col("predicted") - col(label_col))).alias("model_error"),
        agg_func(F.abs(col("baseline") - col(label_col))).alias("baseline_error"),
    )


class ModelStore:
    """A folder holding the numbered versions of one model and its report tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def save(self, model: PipelineModel) -> PipelineModel:
        """Save a new version and return it reloaded, so evaluation uses the model as served."""
        version = f"model-{self._folder.count('model-*') + 1:06d}"
        model.save(f"{self._folder.path}/{version}")
        self._folder.write_text(f"{version}/_COMMITTED", "")
        return self.load()

    def load(self) -> PipelineModel:
        """Load the latest committed version."""
        commit_markers = self._folder.glob("model-*/_COMMITTED")
        if not commit_markers:
            raise FileNotFoundError(f"no model is stored at {self._folder.path}")
        return PipelineModel.load(commit_markers[-1].rpartition("/")[0])

    def report(self, name: str) -> Table:
        """Return the named report table stored alongside the model."""
        return Table(self._spark, f"{self._folder.path}/{name}")
