"""Document quality scoring with boosted trees trained on text-only features."""

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, udf, xxhash64

from shoptide.llm.boosting import DEFAULT_BOOSTING, BoostedTrees, BoostingSettings
from shoptide.llm.documents import text_or_empty
from shoptide.llm.stop_words import STOP_WORDS

MAX_TRAINING_ROWS = 100_000
SENTENCE_ENDS = (".", "!", "?", '"', "”", "。")
CHARACTER_CLASSES = [
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "comma",
    "punctuation",
    "symbol",
]
TEXT_FEATURE_NAMES = [
    "characters",
    "words",
    "word_length",
    "longest_word",
    "short_word_share",
    "long_word_share",
    "alphabetic_word_share",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "repeated_four_word_share",
    "words_per_line",
    "repeated_line_share",
    "sentence_line_share",
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> BoostedTrees:
    """Train a classifier for ``labels.quality`` (1 is good) on documents joined by ``doc_id``.

    At most ``max_rows`` labelled documents are sampled by id hash. This bounds both the broadcast
    labels and the feature matrix used for training on the driver.

    Labels with a null field or no matching document are ignored. An id with several labels uses the
    minimum, and an id with several texts counts once. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg((F.min("quality") == 1).cast("double").alias("label"))
        .filter(col("label").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    features = udf(text_statistics, "array<double>", useArrow=True)(text_or_empty())
    training_data = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "label", features.alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    flat_features = training_data["statistics"].combine_chunks().flatten().to_numpy()
    feature_matrix = flat_features.reshape(-1, len(TEXT_FEATURE_NAMES))
    return BoostedTrees.fit(feature_matrix, training_data["label"].to_numpy(), settings)


def quality_score(model: BoostedTrees, text: str = "text") -> Column:
    """Return the predicted probability that the full text in a column is high quality.

    Rows are scored independently, so other columns, ties and duplicate rows need no special
    handling. Null text is scored as an empty string, whose features are all 0.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = np.array([text_statistics(text.as_py()) for text in texts])
        return pa.array(
            model.probabilities(features.reshape(-1, len(TEXT_FEATURE_NAMES)))
        )

    return score(text_or_empty(text))


def text_statistics(text: str) -> list[float]:
    """Compute the feature vector of a text, in ``TEXT_FEATURE_NAMES`` order."""
    words = text.lower().split()
    counts = Counter(words)
    frequencies = np.fromiter(counts.values(), int, len(counts))
    lengths = np.fromiter(map(len, counts), int, len(counts))
    word_to_id = dict(zip(counts, range(len(counts)), strict=True))
    word_ids = np.fromiter(map(word_to_id.get, words), np.uint64, len(words))
    bigrams = word_ids[:-1] * len(counts) + word_ids[1:]
    four_grams = bigrams[:-2] * (len(counts) ** 2 | 1) + bigrams[2:]
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    char_classes = _CHARACTER_CLASS_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    features = [
        len(text),
        len(words),
        frequencies @ lengths / n_words,
        lengths.max(initial=0),
        frequencies @ (lengths <= 3) / n_words,
        frequencies @ (lengths >= 12) / n_words,
        frequencies
        @ np.fromiter(map(str.isalpha, counts), bool, len(counts))
        / n_words,
        sum(map(counts.get, STOP_WORDS.intersection(counts))) / n_words,
        len(counts) / n_words,
        frequencies.max(initial=0) / n_words,
        _count_adjacent_duplicates(word_ids) / n_words,
        _count_adjacent_duplicates(np.sort(bigrams)) / n_words,
        _count_adjacent_duplicates(np.sort(four_grams)) / n_words,
        len(words) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / n_lines,
        *(
            np.bincount(char_classes, minlength=len(CHARACTER_CLASSES))
            / max(len(text), 1)
        ),
    ]
    return [float(value) for value in features]


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    if character.isspace():
        return "space"
    if character in ".,":
        return "stop" if character == "." else "comma"
    major_category = unicodedata.category(character)[0]
    return {"M": "lower", "N": "digit", "P": "punctuation"}.get(
        major_category, "symbol"
    )


# Character class of each code point in the Basic Multilingual Plane. Higher code points are clipped
# to the last entry, which is "symbol".
_CHARACTER_CLASS_LOOKUP = np.array(
    [CHARACTER_CLASSES.index(_classify_character(chr(code))) for code in range(2**16)],
    np.uint8,
)
