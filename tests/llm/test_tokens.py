"""Test token counts against the SentencePiece and Hugging Face unigram tokenizers."""

import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from shoptide.llm import queries
from shoptide.llm.tokens import TokenCounter, count_tokens
from tests.llm.corpus import prose, stored
from tests.support import rows


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic SentencePiece model with no byte pieces, serialised as protobuf."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        encoded = text.encode()
        body = bytes(
            [
                0x0A,
                len(encoded),
                *encoded,
                0x15,
                *struct.pack("<f", score),
                0x18,
                piece_type,
            ]
        )
        return bytes([0x0A, len(body), *body])

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*entry, 1) for entry in scores.items()
    )


@pytest.fixture(scope="module")
def model_path():
    return str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def decode(model_path):
    """Return a function that counts tokens by running the reference tokenizer on the full text."""
    model = SentencePieceProcessor(model_file=model_path)
    piece_ids = [i for i in range(len(model)) if not model.is_control(i)]
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in piece_ids]
    tokenizer = Tokenizer(Unigram(vocabulary, unk_id=0, byte_fallback=True))
    return lambda text: len(tokenizer.encode(model.normalize(text or "")))


@pytest.mark.parametrize("letters", ["ab", "ab▁"], ids=["within words", "across words"])
@pytest.mark.parametrize("seed", range(10))
def test_ties_and_unknown_characters_match_sentencepiece(seed, letters):
    rng = random.Random(seed)
    pieces = {"▁", "a", "b", "▁a", "▁▁", "xa", "bx"}
    pieces |= {"".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(10)}
    scores = {piece: -len(piece) - rng.choice([0, 0, 1]) for piece in sorted(pieces)}
    proto = build_unigram_model(scores)
    counter = TokenCounter(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    for _ in range(300):
        text = "".join(rng.choices("aaabbb xé", k=rng.randrange(25)))
        assert counter.count(text) == len(reference.encode(text)), text


def test_real_vocabulary_counts_match_sentencepiece(sample_data, model_path):
    """Both tokenizers use -5e4 in place of the model's -1e9 scores to avoid float32 precision loss."""
    unigram_override = bytes([0x12, 2, 0x18, 1])
    model_bytes = Path(model_path).read_bytes()
    proto = (
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -5e4))
        + unigram_override
    )
    counter = TokenCounter(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    for (text,) in stored(sample_data, "documents", "text"):
        assert counter.count(text) == len(reference.encode(text))


def test_counts_tokens_in_sample_corpus(spark, sample_data, decode):
    docs = stored(sample_data, "documents", "doc_id", "text")
    expected = [(doc_id, decode(text)) for doc_id, text in sorted(docs)]
    assert rows(queries.token_counts(spark, sample_data)) == expected


def test_handles_edge_case_rows(documents, model_path, decode):
    texts = [None, "", " ", "a   b\n\tc ", "<s> 🦑 漢字\0", "x", "x"]
    texts += ["ab" * 50_000, prose(50_000, 1)]
    counts_df = count_tokens(
        documents([(None, text) for text in texts], clashing=True), model_path
    )
    assert [row.n_tokens for row in counts_df.collect()] == list(map(decode, texts))
    assert decode(None) == 0 and count_tokens(documents([]), model_path).collect() == []
