from pyspark.sql import functions as F

from tallymill.llm.rows import (
    SHUFFLE_CLEANUP_SETTING,
    join_findings,
    document_key,
    store,
)
from tests.llm.support import documents
from tests.support import measured


def test_join_spreads_hot_key_without_replicating_null_id_rows(spark, as_at_scale):
    docs_df = documents(
        spark, [(1, "same")] * 400 + [(None, str(n)) for n in range(400)]
    ).repartition(16)
    findings_df = store(docs_df.select(document_key(), "text").distinct())
    joined_df, finding = join_findings(store(docs_df), findings_df)
    with measured(spark) as metrics:
        rows = joined_df.select(
            "doc_id", finding.text == F.col("text"), F.spark_partition_id()
        ).collect()
    assert len(rows) == 800 and all(text_matches for _, text_matches, _ in rows)
    assert len({partition_id for doc_id, _, partition_id in rows if doc_id == 1}) > 1
    assert metrics["shuffled"] < 800 + 401 + 40


def test_store_restores_session_config(spark):
    store(spark.range(1))
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
