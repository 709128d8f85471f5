import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ledgerlens.primitives.counts import write_with_counts
from ledgerlens.primitives.storage import materialize
from tests.support import collect_rows


@pytest.mark.parametrize("size", [0, 10])
def test_write_with_counts_returns_row_count_and_totals(spark, size):
    written_df, counts = write_with_counts(
        spark.range(size), materialize, total=F.sum("id")
    )
    assert (
        counts == {"rows": size, "total": sum(range(size))}
        and written_df.count() == size
    )


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (RandomForestClassifier, {"numTrees": 1, "bootstrap": False}),
        (LogisticRegression, {"maxIter": 3}),
    ],
    ids=["forest", "logistic"],
)
def test_models_with_training_summary_score_after_write_with_counts(
    spark, kind, settings
):
    label = (F.col("id") % 2).cast("double")
    df = spark.range(0, 10, 1, 1).select(
        label.alias("label"), array_to_vector(F.array(label)).alias("features")
    )
    written_df, _ = write_with_counts(df, materialize)
    model = kind(**settings).fit(written_df)
    assert model.hasSummary
    assert set(
        collect_rows(model.transform(written_df).select("label", "prediction"))
    ) == {(0, 0), (1, 1)}
