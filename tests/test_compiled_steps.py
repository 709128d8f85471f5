"""Test that code generated for long chains of row-level transformations fits the JIT method size limit."""

import re

from ledgerlens.functions.features import CATEGORICAL_FEATURES
from ledgerlens.ml.models import TrainingSet, boosted_trees
from ledgerlens.ml.split import prepare_labelled_rows
from ledgerlens.plans import end_to_end
from ledgerlens.primitives.small import create_local_df
from ledgerlens.queries.protection import sample_key
from ledgerlens.schema import TRANSACTION_SCHEMA
from ledgerlens.sources.tables import publish

JIT_METHOD_SIZE_LIMIT = 8000
NUMERIC_COLUMNS = [
    name for name, data_type in TRANSACTION_SCHEMA.items() if data_type != "string"
]


def test_scoring_and_encryption_fit_jit_limit_without_shuffle(
    spark, configure, monkeypatch, capsys, tmp_path
):
    run = end_to_end.FraudRun(
        spark, str(tmp_path / "deliveries"), str(tmp_path), sample_key(1)
    )
    # Synthetic test transactions.
    categories = dict.fromkeys(CATEGORICAL_FEATURES, "some")
    rows = [
        dict.fromkeys(NUMERIC_COLUMNS, n)
        | categories
        | {"transaction_id": str(n), "is_fraud": n % 2}
        for n in range(40)
    ]
    dated_rows = [
        row | {"transaction_date": f"2024-{1 + n % 12}-{1 + n % 28}"}
        for n, row in enumerate(rows)
    ]
    transactions_df = publish(
        create_local_df(spark, dated_rows, TRANSACTION_SCHEMA), run.path("transactions")
    )
    TrainingSet.of(prepare_labelled_rows(transactions_df)).fit(
        boosted_trees(1, 1)
    ).save(spark, run.path("models", "gbt"))

    def explain_and_publish(df, path):
        df.explain("codegen")
        df.explain()
        return publish(df, path)

    # Disable AQE because an adaptive plan shows no generated code until it has executed.
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(end_to_end, "publish", explain_and_publish)
    run.predict()
    plans = capsys.readouterr().out
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plans)))
        <= JIT_METHOD_SIZE_LIMIT
    )
    assert "Exchange" not in plans
