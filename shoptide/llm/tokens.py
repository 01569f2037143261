"""Token counting for a unigram tokenizer, without materialising the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a text, ordered by end position. A Viterbi
pass tracks only the best score and its token count at each position, so no backtracking is needed.
The rules match the unigram decoders in ``sentencepiece`` and ``tokenizers``:

- Ties between paths are broken in favour of the longer last piece.
- An out-of-vocabulary character scores 10 below the lowest-scoring piece. With byte fallback, it
  counts as one token per UTF-8 byte. Otherwise a run of such characters is one unknown token.
- Control token strings are treated as ordinary text, and no BOS or EOS token is added.

Scores are summed in double precision, as in ``tokenizers``. ``sentencepiece`` uses single
precision, so it can miss the best path, and often does if some pieces score as low as -1e9.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import merge
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from shoptide.llm.documents import text_or_empty

# The symbol for a space in a SentencePiece vocabulary.
SPACE_MARKER = "▁"
SPACED_WORD_PATTERN = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
UNKNOWN_PENALTY = 10.0
WORD_CACHE_SIZE = 2**18

# A lattice edge for one piece: (index of its last character, (length, score, token count)).
Edge = tuple[int, tuple[int, float, int]]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the length of the best-scoring segmentation of the whole ``text``.

    ``model_path`` is a SentencePiece model file on the driver that provides the normaliser, pieces
    and scores. It is treated as a unigram model regardless of how it was trained, so counts for a
    BPE vocabulary do not follow its merge rules.

    Rows are counted independently, so null ids, ties and duplicates need no special handling. Null
    and empty texts have 0 tokens. An existing ``n_tokens`` column is overwritten, and other columns
    pass through. Empty input gives an empty result.
    """
    # Safe to broadcast: the vocabulary has a fixed size of a few megabytes at most.
    proto = SentencePieceProcessor(model_file=model_path).serialized_model_proto()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(proto)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(broadcast_model.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))


class TokenCounter:
    """Token counter for a serialised SentencePiece model, with an LRU cache of per-word counts."""

    def __init__(self, proto: bytes) -> None:
        model = SentencePieceProcessor(model_proto=proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = dict(
            zip(model.id_to_piece(normal_ids), model.get_score(normal_ids), strict=True)
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._normalise = model.normalize
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._has_bytes = model.is_byte(model.piece_to_id("<0x00>"))
        # If no token can span a word boundary, words can be counted independently.
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self._by_word = SPACE_MARKER in scores and not spans_words
        self._count_word = lru_cache(WORD_CACHE_SIZE)(self._viterbi)

    def count(self, text: str) -> int:
        text = self._normalise(text)
        if self._by_word:
            return sum(map(self._count_word, SPACED_WORD_PATTERN.findall(text)))
        return self._viterbi(text)

    def _viterbi(self, text: str) -> int:
        """Return the token count of the best-scoring segmentation.

        In ``scores`` and ``counts``, index i is the prefix ending at character i, and index -1 is
        the empty prefix.
        """
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score, n_tokens) in self._edges(text):
            score += scores[end - length]
            if score > scores[end]:
                if not n_tokens:
                    n_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                scores[end] = score
                counts[end] = counts[end - length] + n_tokens
        return counts[len(text) - 1]

    def _edges(self, text: str) -> Iterable[Edge]:
        """Return the lattice edges ordered by end position, then longest first.

        An unknown character that may be merged into a run has a token count of 0.
        """
        piece_edges = self._automaton.iter(text)
        if self._alphabet.issuperset(text):
            return piece_edges
        unknown_edges = (
            (
                end,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._has_bytes else 0,
                ),
            )
            for end, character in enumerate(text)
            if character not in self._alphabet
        )
        return merge(piece_edges, unknown_edges, key=itemgetter(0))
