"""The toxic text and credential in these tests are synthetic."""

import re
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from spendmill.llm import queries
from spendmill.sources.scratch import stage
from tests.support import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TOXIC_TEXT = "blaggard dafthead cadface"


def write_tables(spark, output_dir, rows, labels) -> str:
    docs = [(doc_id, text, None, "site", len(text or "")) for doc_id, text in rows]
    make_df(spark, SCHEMA, docs).write.parquet(str(output_dir / "documents.parquet"))
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [queries.secret_report, queries.template_free_documents, queries.quality_report],
)
def test_native_operator_plans_contain_no_python_udfs(spark, small_dir, query):
    df_class = type(spark.range(0))
    with (
        patch.object(
            df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
        ) as checkpoint_spy,
        patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as parquet_spy,
    ):
        dfs = [query(spark, small_dir)]
    dfs += [call.args[0] for call in checkpoint_spy.mock_calls] + [
        call.args[0]._df for call in parquet_spy.mock_calls
    ]
    for df in dfs:
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
