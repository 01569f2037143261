"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

For each sample, a term of weight ``w`` draws ``r`` and ``c`` from Gamma(2, 1) and ``beta`` from
Uniform(0, 1), all seeded by the term. With ``t = floor(ln(w) / r + beta)``, the term with the
lowest ``a = c / exp(r * (t - beta + 1))`` is selected. The probability that two documents select
the same term and ``t`` equals their generalised Jaccard similarity: the sum of the per-term minimum
weights divided by the sum of the per-term maximum weights.

The implementation uses only built-in column functions and shuffles only the aggregated samples.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    get,
    inline_outer,
    length,
    lit,
    log,
    lower,
    lpad,
    nullif,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptide.llm.documents import WORD_PATTERN, let

# The standard error of a similarity estimate is at most 0.5 / sqrt(NUM_SAMPLES).
NUM_SAMPLES = 48
# Samples computed per row. Banding keeps the generated code small enough to be fast.
BAND_SIZE = 4
# With four hex digits, different samples collide with probability 1 / 65,536.
HEX_DIGITS = 4
FRACTION_BITS = 52


def text_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` of the full, untruncated ``text``.

    Terms are lowercased words, weighted by term frequency. Null, empty and blank texts share one
    fingerprint that differs from all others. Null keys are treated as regular values. Rows with the
    same keys are merged into one, using each term's maximum count. Other columns are ignored, and
    empty input produces empty output.
    """
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    term_counts = _count_terms(
        sort_array(transform(words, lambda word: xxhash64(word)))
    )
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms_df = (
        docs.select(*keys, term_counts)
        .toDF(*key_aliases, "terms")
        .select(*key_aliases, inline_outer("terms"))
        .fillna({"term": 0, "weight": 1})
    )
    return weighted_fingerprints(terms_df, key_aliases, samples).toDF(
        *keys, "fingerprint"
    )


def weighted_fingerprints(
    terms_df: DataFrame, keys: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """Compute a ``fingerprint`` per ``keys`` group from ``term`` rows with positive ``weight``."""
    if samples < 1 or samples % BAND_SIZE:
        raise ValueError(f"samples must be a positive multiple of {BAND_SIZE}.")
    weight = col("weight").cast("double")
    seeded_df = (
        terms_df.filter(weight > 0)
        .select(*keys, "term", nullif(weight, lit(1.0)).alias("weight"))
        .withColumn("band", explode(lit(list(range(samples // BAND_SIZE)))))
        .withColumn("term", xxhash64("term", "band"))
    )
    sample_hashes = (
        pmod(xxhash64(F.max(_minhash_sample_score(i))), 16**HEX_DIGITS)
        for i in range(BAND_SIZE)
    )
    band_hex = concat(*(lpad(F.hex(value), HEX_DIGITS, "0") for value in sample_hashes))
    bands = sort_array(collect_list(struct("band", "digits")))
    return (
        seeded_df.groupBy(*keys, "band")
        .agg(band_hex.alias("digits"))
        .groupBy(*keys)
        .agg(lower(array_join(bands["digits"], "")).alias("fingerprint"))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    sample_pattern = lit("." * HEX_DIGITS)
    samples = (
        regexp_extract_all(column, sample_pattern, 0) for column in (left, right)
    )
    matches = F.filter(
        zip_with(*samples, lambda a, b: a == b), lambda is_match: is_match
    )
    return array_size(matches) * HEX_DIGITS / length(left)


def _minhash_sample_score(sample_index: int) -> Column:
    """Return ``exp(-a)``, which is highest for the selected term and identifies it and its ``t``.

    A Gamma(2, 1) variate is the sum of two exponential variates, and the ratio of the first to that
    sum is uniform and independent of the sum. Deriving ``r`` and ``beta`` from this ratio for ``c``
    keeps all three independent and reduces ``a`` to ``-ln(u) * exp(-r * t)``. Most terms have
    weight 1, so ``t = 0`` and the score is ``u``. Their weight is passed as null to skip the
    logarithms.
    """
    u, v, z = (_open_uniform(3 * sample_index + i) for i in range(3))
    weight = col("weight")
    weighted_u = when(weight.isNotNull(), u)
    first_exponential = -log(weighted_u)
    c = first_exponential - log(v)
    r = -log(first_exponential / c * z)
    # Here beta is -ln(z) / r.
    t = floor(log(weight / z) / r)
    return coalesce(F.pow(weighted_u, exp(-r * t)), u)


def _open_uniform(draw_index: int) -> Column:
    """Hash the term and ``draw_index`` to a uniform value in the open interval (0, 1)."""
    bits = shiftrightunsigned(
        xxhash64(col("term").bitwiseXOR(draw_index)), 64 - FRACTION_BITS
    )
    return (bits + 0.5) * 2.0**-FRACTION_BITS


def _count_terms(sorted_terms: Column) -> Column:
    """Run-length encode a sorted array into structs of ``term`` and its count as ``weight``."""

    def encode_runs(terms: Column) -> Column:
        positions = when(size(terms) > 0, sequence(lit(1), size(terms)))
        run_ends = F.filter(
            positions, lambda end: ~terms[end - 1].eqNullSafe(get(terms, end))
        )
        return let(run_ends, lambda ends: build_term_counts(terms, ends))

    def build_term_counts(terms: Column, run_ends: Column) -> Column:
        def build_entry(end: Column, run_index: Column) -> Column:
            count = end - coalesce(get(run_ends, run_index - 1), lit(0))
            return struct(terms[end - 1].alias("term"), count.alias("weight"))

        return transform(run_ends, build_entry)

    return let(sorted_terms, encode_runs)
