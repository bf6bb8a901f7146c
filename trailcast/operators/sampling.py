"""Reproducible random splits, shuffles and permutations of whole tables, with exact sample sizes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.functions.draws import DeterministicRandom
from trailcast.functions.numbers import int_div
from trailcast.operators.numbering import assign_dense_ids, number_rows
from trailcast.session import run_concurrently

TRAINING_FRACTION = 0.8

_HISTOGRAM_BITS = 12
# Maximum number of candidates to sort when selecting the row at the target rank.
_MAX_CANDIDATES = 50_000


def build_exact_sample_filter(
    df: DataFrame,
    keys: Sequence[str],
    share: float | Fraction,
    rng: DeterministicRandom,
) -> Column:
    """Return a predicate matching exactly floor(share * n) random rows of ``df``. ``keys`` must be unique.

    Each row gets a random sort key. Histograms of its leading bits narrow the search for the first excluded
    row (radix selection), so the full table is only scanned, never shuffled or sorted.
    """
    bits = F.shiftrightunsigned(rng.bits(*keys), 1)
    candidates = df.select(bits.alias("bits"), *keys)
    shift = 63
    rank = None
    while True:
        shift = max(shift - _HISTOGRAM_BITS, 0)
        prefix = F.shiftright("bits", shift)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if rank is None:
            rank = int(
                Fraction(str(share)) * sum(bucket_size for _, bucket_size in histogram)
            )
        for bucket, bucket_size in histogram:
            if rank < bucket_size:
                candidates = candidates.filter(prefix == bucket)
                break
            rank -= bucket_size
        else:
            return F.lit(True)
        if bucket_size <= _MAX_CANDIDATES or shift == 0:
            first_excluded_row = candidates.orderBy("bits", *keys).offset(rank).first()
            threshold = F.struct(*map(F.lit, first_excluded_row)).cast(
                candidates.schema.toNullable()
            )
            return F.struct(bits.alias("bits"), *keys) < threshold


def allocate_round_robin(
    users: DataFrame, budget: int, rng: DeterministicRandom
) -> tuple[Column, int]:
    """Allocate exactly ``budget`` units round-robin in random order. Return the per-user count and its maximum."""
    user_count = users.count()
    base_count, remainder = divmod(budget, user_count) if user_count else (1, 0)
    has_extra = build_exact_sample_filter(
        users, ["user_id"], Fraction(remainder, max(user_count, 1)), rng
    )
    return base_count + has_extra.cast("bigint"), base_count + (remainder > 0)


def with_distinct_samples(
    df: DataFrame,
    keys: Sequence[str],
    bound_col: str,
    count: int,
    rng: DeterministicRandom,
    name: str,
) -> DataFrame:
    """Add the array ``name`` of ``count`` distinct random integers below ``bound_col``, or all if there are fewer.

    Floyd's algorithm samples subsets uniformly with one draw per element, regardless of the bound. It is
    unrolled into plain column expressions so that Spark can generate code for it.
    """
    sample_size = F.least(bound_col, F.lit(count))
    sample_cols = []
    for draw_no in range(count):
        max_value = F.col(bound_col) - sample_size + draw_no
        candidate = rng.below(max_value + 1, *keys, F.lit(draw_no))
        is_duplicate = candidate.isin(*map(F.col, sample_cols))
        sample_cols.append(f"_draw{draw_no}")
        df = df.withColumn(
            sample_cols[-1], F.when(is_duplicate, max_value).otherwise(candidate)
        )
    return df.withColumn(name, F.slice(F.array(*sample_cols), 1, sample_size)).drop(
        *sample_cols
    )


def sample_distinct_integers(
    df: DataFrame,
    keys: Sequence[str],
    bound_col: str,
    count: int,
    rng: DeterministicRandom,
    name: str,
) -> DataFrame:
    """Explode the result of ``with_distinct_samples`` into one row per ``keys`` and sampled integer."""
    return with_distinct_samples(df, keys, bound_col, count, rng, name).select(
        *keys, F.explode(name).alias(name)
    )


def assign_batches(
    df: DataFrame, keys: Sequence[str], size: int, epochs: int, rng: DeterministicRandom
) -> DataFrame:
    """Reshuffle the rows for each ``epoch_no`` and assign each a ``batch_no`` and ``slot_no``."""
    replicated_df = df.withColumn(
        "epoch_no", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )
    # The first sort key is the cheapest to compare, so pack the epoch and the leading random bits into it.
    epoch_bits = epochs.bit_length() + 1
    random_bits = F.shiftrightunsigned(rng.bits("epoch_no", *keys), epoch_bits)
    sort_key = (
        F.shiftleft(F.col("epoch_no").cast("bigint"), 64 - epoch_bits) + random_bits
    )
    numbered_df, total = number_rows(replicated_df, [sort_key, *keys], "_position")
    position = F.col("_position") % max(total // epochs, 1)
    batch_cols = {
        "batch_no": int_div(position, size),
        "slot_no": (position % size).cast("int"),
    }
    return numbered_df.withColumns(batch_cols).drop("_position")


def assign_random_donors(users: DataFrame, rng: DeterministicRandom) -> DataFrame:
    """Pair each ``user_id`` with a ``donor_id`` from a uniformly random permutation of the users."""
    donors = users.select(F.col("user_id").alias("donor_id"))
    sorted_users, shuffled_donors = run_concurrently(
        users.sparkSession,
        lambda: assign_dense_ids(users).rows,
        lambda: number_rows(
            donors, [rng.bits("donor_id"), "donor_id"], "dense_id"
        ).rows,
    )
    return sorted_users.join(shuffled_donors, "dense_id").select("user_id", "donor_id")


def is_training_user(users: DataFrame, seed: int) -> Column:
    """Return a predicate that selects exactly ``TRAINING_FRACTION`` of the users for model training."""
    return build_exact_sample_filter(
        users,
        ["user_id"],
        TRAINING_FRACTION,
        DeterministicRandom("training users", seed),
    )
