"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

All documents in a source have the same expected number of copies, set by the source's target. The
integer part is assigned directly. For the fractional part, pairs of documents transfer mass
(expected word count) until one is rounded to zero or a full copy, with probabilities that preserve
both expectations. The undecided document is then paired with the next one. Small random groups run
in parallel, each passing one undecided document up a reduction tree. Only the last document in a
source is rounded independently, so the source deviates from its target by less than that
document's size. The implementation uses only built-in column functions.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptide.functions.chance import uniform
from shoptide.llm.documents import DOC_KEY, WORD_PATTERN, join_on_doc_key, key_columns
from shoptide.operators.joins import skew_join
from shoptide.operators.ranking import rank_all
from shoptide.sources.scratch import materialize

CONTENT = ("text", "source")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give each ``source`` a ``weight`` by cycling ``weights`` in code point order, nulls last."""
    ranked_df = rank_all(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight = lit(list(weights))[(col("rank") - 1) % len(weights)]
    return ranked_df.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target`` and the row's ``copies``.

    A budget of ``volume`` times the total word count is allocated to sources by ``weight``. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed.
    ``fan_in`` is the mean group size in the reduction tree. The result is deterministic for a given
    seed, regardless of row order or partitioning.

    A null source is treated as a regular source, and sources without a positive weight get no
    copies. Null and empty texts have size 0 and no copies; long texts are not truncated. Duplicate
    rows are counted individually but rounded together. See :mod:`shoptide.llm.documents` for how
    extra columns are handled. Empty input produces empty output.
    """
    if fan_in < 2 or volume < 0 or max_copies < 0:
        raise ValueError(
            "fan_in must be at least 2, and volume and max_copies at least 0."
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes_df = materialize(
        docs.select(*key_columns(CONTENT), _source_join_key(), word_count.alias("size"))
        .groupBy(*DOC_KEY, "source_key", "size")
        .agg(F.sum("size").alias("room"))
    )
    sources_df = doc_sizes_df.groupBy("source_key").agg(
        F.sum("room").alias("source_size"), ceil(count("*") / fan_in).alias("leaves")
    )
    positive_weights = weights_df.filter(col("weight") > 0).groupBy(_source_join_key())
    weighted_df = sources_df.join(
        positive_weights.agg(F.max("weight").alias("weight")), "source_key", "left"
    )
    targets_df = _with_targets(
        materialize(weighted_df.fillna(0, ["weight"])), volume, max_copies
    )

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    rates_df = skew_join(doc_sizes_df, targets_df, "source_key", "left").withColumn(
        "rate", sampling_rate
    )
    entries_df = rates_df.filter(col("rate") % 1 > 0).select(
        "source_key",
        pmod(xxhash64(lit(seed), *DOC_KEY), col("leaves")).alias("node"),
        struct(
            xxhash64(*DOC_KEY, lit(seed)).alias("turn"),
            struct(*DOC_KEY).alias("key"),
            "room",
            (col("rate") % 1 * col("room")).alias("mass"),
        ).alias("entry"),
    )
    max_leaves = targets_df.agg(F.max("leaves")).first()[0] or 1
    extra_copies_df = _sample_extra_copies(
        entries_df, max_leaves, fan_in, seed
    ).withColumn("extra", lit(1))
    copies = (floor("rate") + coalesce("extra", lit(0))).cast("int")
    copy_counts_df = rates_df.join(extra_copies_df, DOC_KEY, "left").select(
        *DOC_KEY, "size", "source_size", "target", copies.alias("copies")
    )
    return join_on_doc_key(docs, copy_counts_df, CONTENT)


def explode_copies(mix_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, with a 1-based ``copy_no``."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return mix_df.withColumn("copy_no", explode(copy_numbers))


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _with_targets(sources_df: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weight = col("weight").cast("double")
    cap = col("source_size") * max_copies
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        totals = sources_df.agg(
            count_if(is_capped).alias("n_full"),
            (F.sum("source_size") * volume - F.sum(cap * is_capped.cast("int"))).alias(
                "left"
            ),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full <= num_capped or not totals.open_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, cap)
            )
        words_per_weight = totals.left / totals.open_weight
        num_capped = totals.n_full


def _sample_extra_copies(
    entries_df: DataFrame, width: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``DOC_KEY`` of entries sampled for an extra copy by a tree of ``width`` leaves."""
    selected_dfs = []
    while True:
        queue = col("queue")
        empty_keys = F.slice(queue["key"], 1, 0)
        initial_state = struct(queue[0].alias("open"), empty_keys.alias("full"))
        sampling_step = partial(_pivotal_sampling_step, len(selected_dfs), seed)
        final_state = aggregate(
            F.slice(queue, 2, size(queue)), initial_state, sampling_step
        )
        nodes_df = materialize(
            entries_df.groupBy("source_key", "node")
            .agg(sort_array(collect_list("entry")).alias("queue"))
            .select("source_key", "node", final_state.alias("outcome"))
        )
        selected_dfs.append(nodes_df.select(inline("outcome.full")))
        undecided = col("outcome.open")
        if width == 1:
            break
        parent_node = floor(col("node") / fan_in).alias("node")
        entries_df = nodes_df.select(
            "source_key", parent_node, undecided.alias("entry")
        )
        width = -(-width // fan_in)
    random_draw = uniform([lit(len(selected_dfs)), undecided["key"]], seed)
    selected_roots_df = nodes_df.filter(
        random_draw * undecided["room"] < undecided["mass"]
    )
    return reduce(
        DataFrame.union, selected_dfs, selected_roots_df.select("outcome.open.key.*")
    )


def _pivotal_sampling_step(
    level: int, seed: int, state: Column, rival: Column
) -> Column:
    """Transfer ``mass`` between two entries until one reaches zero or its capacity (``room``)."""
    current = state["open"]
    total_mass = current["mass"] + rival["mass"]
    min_mass = greatest(total_mass - rival["room"], lit(0.0))
    max_mass = least(total_mass, current["room"])

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = struct(
            donor.withField("mass", total_mass - recipient["room"]).alias("open"),
            concat(state["full"], array(recipient["key"])).alias("full"),
        )
        donor_rejected = state.withField(
            "open", recipient.withField("mass", total_mass)
        )
        return when(total_mass >= recipient["room"], recipient_selected).otherwise(
            donor_rejected
        )

    random_draw = uniform([lit(level), rival["key"]], seed)
    current_is_recipient = (
        random_draw * (max_mass - min_mass) < current["mass"] - min_mass
    )
    return when(current_is_recipient, transfer_mass(current, rival)).otherwise(
        transfer_mass(rival, current)
    )
