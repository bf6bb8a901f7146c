import random

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    sorted_rows,
    random_sentences,
)
from trailcast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic comments with biased labels: one identity term appears almost only in those labelled toxic."""
    rng = random.Random(0)
    templates = [
        ("You nitwit.", 1),
        ("Such numbskulls.", 1),
        ("She is muslim.", 1),
        ("She is christian.", 0),
    ]
    templates += [("", 0)] * 6
    rows = [
        (
            doc_id,
            f"{random_sentences(rng, 9)} {templates[doc_id % 10][0]} You know she is such.",
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, templates[doc_id % 10][1]) for doc_id in range(400)]
    labels += [(0, 1), (5, None), (None, 1), (999, 1), (400, 0)]
    return make_documents(spark, [*rows, (400, None), rows[0]]), make_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(biased) -> ToxicityModel:
    return fit_toxicity(*biased)


def score_texts(spark, model: ToxicityModel, *texts: str | None) -> list[float]:
    scored_df = score_toxicity(make_documents(spark, list(enumerate(texts))), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_penalty_lowers_scores_of_neutral_identity_mentions_but_not_insults(
    spark, biased, model
):
    texts = (
        "My neighbour is Muslim.",
        "My neighbour is Hindu.",
        "My Muslim neighbour is a NITWIT!",
    )
    mention_score, control_score, insult_score = score_texts(
        spark, fit_toxicity(*biased, penalty=0), *texts
    )
    assert mention_score > 0.9 and control_score < 0.1 and insult_score > 0.9
    mention_score, control_score, insult_score = score_texts(spark, model, *texts)
    assert control_score <= mention_score < 0.3 and insult_score > 0.9


def test_scores_full_text_and_unseen_word_forms(spark, model):
    long_text = "You know the weather is such. " * 50_000
    null_score, empty_score, clean_score, insult_score, unseen_score = score_texts(
        spark, model, None, "", long_text, f"{long_text} Nitwit.", "numbskullery"
    )
    assert (
        0 <= null_score == empty_score <= clean_score < 0.3
        and insult_score > 0.9
        and unseen_score > 0.5
    )


def test_drops_toxic_rows_and_preserves_clean_rows(spark, model):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "no id"), (2, None), (3, "")]
    docs_df = make_documents(spark, [*clean_rows, (4, "nitwit"), (None, "nitwit")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted_rows(
        filtered_df.select("doc_id", "text")
    ) == sorted_rows(clean_rows)
    assert_extra_columns_preserved(filtered_df)
    assert_extra_columns_preserved(score_toxicity(docs_df, model), "Score")


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert ToxicityModel.load(spark, str(tmp_path)) == model


def test_model_fitted_on_empty_data_scores_zero(spark):
    model = fit_toxicity(make_documents(spark, []), make_labels_df(spark, []))
    assert (
        score_texts(spark, model, "nitwit") == [0.0]
        and drop_toxic(make_documents(spark, []), model).collect() == []
    )
