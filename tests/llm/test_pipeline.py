import random

import corpus_pipeline
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    sorted_rows,
    random_sentences,
)
from tests.llm.test_packing import tokenize_rows, unpack
from trailcast.llm.jobs import PACKING_TOKENIZER
from trailcast.sources.tables import table_path


def run_pipeline(spark, data_dir, rows: list[tuple], labels: list[tuple]):
    make_documents(spark, rows).write.parquet(table_path(data_dir, "documents"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        table_path(data_dir, "labels")
    )
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [(doc_id, random_sentences(rng, 30, 40, 30)) for doc_id in range(60)]
    # The insult and the email address are synthetic test data.
    clean_rows += [
        (60, None),
        (None, "no id"),
        (61, "Write to jane@example.com."),
        (62, random_sentences(rng, *[10] * 3_000)),
    ]
    toxic_rows = [
        (doc_id, f"{random_sentences(rng, 20)} You nitwit.")
        for doc_id in range(100, 120)
    ]
    exact_duplicates = [(200, clean_rows[0][1]), (201, ""), clean_rows[1]]
    near_duplicates = [(300, clean_rows[2][1] + " More.")]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in (*range(40), *range(100, 112))]
    segments_df = run_pipeline(
        spark,
        tmp_path,
        clean_rows + toxic_rows + exact_duplicates + near_duplicates,
        labels,
    )

    stage_outputs = {
        name: spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    texts = {
        name: sorted_rows(df.select("doc_id", "text"))
        for name, df in stage_outputs.items()
    }
    assert texts["toxicity"] == sorted_rows(
        clean_rows + exact_duplicates + near_duplicates
    )
    assert texts["exact_dedup"] == sorted_rows(clean_rows + near_duplicates)
    assert texts["near_dedup"] == sorted_rows(clean_rows)
    assert [doc_id for doc_id, _ in set(texts["pii"]) ^ set(clean_rows)] == [61, 61]
    assert sorted_rows(unpack(segments_df.collect(), 4_096)) == sorted_rows(
        tokenize_rows(texts["pii"], PACKING_TOKENIZER)
    )
    assert all(
        df.columns == make_documents(spark, []).columns for df in stage_outputs.values()
    )
    assert_extra_columns_preserved(stage_outputs["pii"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).collect() == []
