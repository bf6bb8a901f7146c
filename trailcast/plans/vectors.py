"""Jobs that compute user vectors with saved models and prepare stored vectors for downstream models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.arrays import first_n, last_n, one_hot
from trailcast.functions.draws import DeterministicRandom
from trailcast.functions.vectors import noise_vector
from trailcast.models.layers import WIDTH
from trailcast.models.recurrent import LSTM_CONTEXT_EVENTS
from trailcast.operators.examples import (
    SHORT_HISTORY,
    SPLITS,
    attach_vectors,
    label_vectors,
    leave_last_out,
    unpivot_splits,
)
from trailcast.operators.normalization import (
    compute_column_moments,
    standardize_vectors,
)
from trailcast.operators.numbering import assign_dense_ids
from trailcast.operators.scoring import (
    embed_cell,
    encode_history,
    build_node_features,
    rank_cells_for_vector,
)
from trailcast.operators.sequences import MAX_EVENTS, Vocabulary, explode_events
from trailcast.sources.tables import read_table
from trailcast.sources.weights import load_saved_model, save_model
from trailcast.workspace import (
    resolve_output_folder,
    repartition_if_small,
    write_and_reload,
)

__all__ = [
    "embed_events",
    "encode_sequences",
    "embed_sequences",
    "build_node_table",
    "fuse_user_features",
    "noise_user_vectors",
    "normalize_user_vectors",
    "label_user_vectors",
    "score_user_vectors",
]


def embed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each event's cell embedding in the saved next-cell model, as input for external encoders."""
    events = explode_events(
        repartition_if_small(read_table(spark, data_dir, "user_sequences"))
    )
    vector = embed_cell(load_saved_model(spark, data_dir, "rec"), "rec", "cell")
    return events.select("user_id", "event_no", "cell", vector.alias("vec"))


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's first 100 events as the final hidden state of the saved recurrent model."""
    sequences = read_table(spark, data_dir, "user_sequences")
    histories = repartition_if_small(
        sequences.select("user_id", first_n("cells", MAX_EVENTS).alias("cells"))
    )
    vector = encode_history(load_saved_model(spark, data_dir, "rec"), "rec", "cells")
    return histories.select(
        "user_id", F.size("cells").alias("seq_len"), vector.alias("vec")
    )


def embed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder_path: str | None = None,
) -> DataFrame:
    """Embed each user's history with a saved LSTM encoder (from ``data_dir`` by default) and write the ``vectors``."""
    sequences = read_table(spark, data_dir, "user_sequences")
    histories = repartition_if_small(
        sequences.select("user_id", last_n("cells", LSTM_CONTEXT_EVENTS).alias("cells"))
    )
    vector = encode_history(
        load_saved_model(spark, data_dir, "lstm", path=encoder_path), "lstm", "cells"
    )
    vectors = histories.select(
        "user_id", F.size("cells").alias("seq_len"), vector.alias("vec")
    )
    return write_and_reload(
        vectors, f"{resolve_output_folder(spark, output_dir, 'lstm-vectors')}/vectors"
    )


def build_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph node table with IDs, labels, sequence lengths and standardised train and test features."""
    examples = leave_last_out(
        read_table(spark, data_dir, "user_sequences"), SHORT_HISTORY
    )
    nodes = assign_dense_ids(examples, "node_id").rows.join(examples, "user_id")
    nodes = nodes.select(
        "user_id",
        "node_id",
        F.size("train_cells").alias("seq_len"),
        *examples.columns[1:],
    )
    return build_node_features(nodes, load_saved_model(spark, data_dir, "rec"))


def fuse_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each user's encoded history and stored vector, filling missing vectors with zeros."""
    examples = leave_last_out(
        read_table(spark, data_dir, "user_sequences"), SHORT_HISTORY
    )
    with_vectors = attach_vectors(
        repartition_if_small(examples),
        read_table(spark, data_dir, "user_vectors"),
        WIDTH,
    )
    unpivoted = unpivot_splits(
        with_vectors,
        ["user_id", "has_vector"],
        cells="cells",
        label_cell="label",
        vec="vec",
    )
    hidden_state = encode_history(
        load_saved_model(spark, data_dir, "rec"), "rec", "cells", normalized=True
    )
    features = F.concat(hidden_state, F.col("vec").cast("array<double>"))
    return unpivoted.select(
        "user_id", "split_name", "label_cell", "has_vector", features.alias("features")
    )


def noise_user_vectors(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate uniform noise shaped like ``user_vectors``, as a random baseline for jobs that read stored vectors."""
    vectors = [
        noise_vector(
            WIDTH, DeterministicRandom(f"{split} noise", seed), "user_id"
        ).alias(f"{split}_vec")
        for split in SPLITS
    ]
    return repartition_if_small(
        read_table(spark, data_dir, "user_sequences").select("user_id")
    ).select("user_id", *vectors)


def normalize_user_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise train and test vectors with the train mean and variance, and save those ``statistics``."""
    vectors = read_table(spark, data_dir, "user_vectors")
    model = load_saved_model(spark, data_dir, "rec")
    moments = compute_column_moments(vectors, ["train_vec"])["train_vec"]
    statistics = {"vectors.mean": moments.mean, "vectors.var": moments.variance}
    save_model(
        spark,
        statistics,
        f"{resolve_output_folder(spark, output_dir, 'normalization')}/statistics",
    )
    scaling_params = moments, model["rec.scale"], model["rec.shift"]
    return repartition_if_small(vectors, "user_id").select(
        "user_id",
        *[
            standardize_vectors(f"{split}_vec", *scaling_params).alias(f"{split}_norm")
            for split in SPLITS
        ],
    )


def label_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each stored vector with its next-cell target, one-hot encoded over the vocabulary of observed cells."""
    sequences = read_table(spark, data_dir, "user_sequences")
    vocabulary = Vocabulary(sequences)
    labelled = label_vectors(
        read_table(spark, data_dir, "user_vectors"), leave_last_out(sequences)
    )
    unpivoted = unpivot_splits(labelled, ["user_id"], vec="vec", target_cell="label")
    indexed = unpivoted.withColumn("class_no", vocabulary.number("target_cell"))
    return indexed.withColumn("one_hot", one_hot(F.col("class_no"), len(vocabulary)))


def score_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all cells from each user's stored test vector with the saved linear head, and return the top ten."""
    vectors = repartition_if_small(
        read_table(spark, data_dir, "user_vectors").select("user_id", "test_vec"),
        "user_id",
    )
    ranked = vectors.withColumn(
        "ranking",
        rank_cells_for_vector(load_saved_model(spark, data_dir, "probe"), "test_vec"),
    )
    top_cells = ranked.select(
        "user_id", F.posexplode(F.arrays_zip("ranking.top_cells", "ranking.top_scores"))
    )
    return top_cells.selectExpr(
        "user_id",
        "pos + 1 AS rank_no",
        "col.top_cells AS cell",
        "col.top_scores AS score",
    )
