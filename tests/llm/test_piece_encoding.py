"""Piece ids and spans against the library's own."""

import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from aqspark.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces, read_model

TEXTS = ["", " ", "   ", "a", " two  spaces ", "tab\there\n", "é漢字\U0001F9FF!", "▁mark ▁▁ x", " ﬁne ①② ｶﾞ ㍿ x",
         "é combined ​", "x" * 5000, "<s> </s> <unk> <0x41>", "　wide　　", "ends  "]


def _variant(model, **changes):
    """The model with other rules for rewriting text, and without training."""
    proto = ModelProto.FromString(model)
    if changes.pop("map_characters", False):
        rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        proto.normalizer_spec.CopyFrom(ModelProto.FromString(rules).normalizer_spec)
    if changes.pop("no_bytes", False):
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            if piece.type == 6:
                piece.type = 5
    if fixed := changes.pop("fixed", None):
        proto.pieces[31000].piece, proto.pieces[31000].type = fixed, 4
    if changes.pop("space_last", False):
        proto.trainer_spec.treat_whitespace_as_suffix = True
    for name, value in changes.items():
        setattr(proto.normalizer_spec, name, value)
    return proto.SerializeToString()


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("changes", [
    {}, {"map_characters": True}, {"map_characters": True, "add_dummy_prefix": False},
    {"remove_extra_whitespaces": True}, {"map_characters": True, "no_bytes": True},
    {"map_characters": True, "fixed": "ﬁne"}, {"space_last": True}], ids=str)
def test_ids_and_spans_equal_the_library(model, changes):
    model = _variant(model, **changes)
    library, rng = SentencePieceProcessor(model_proto=model), random.Random(1)
    parts = [*TEXTS, "the", "river", " ", ",", "ＡＢＣ", "½", "\r\n"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(12)) for _ in range(40)]
    for text, (ids, starts, ends) in zip(texts, PieceEncoder(model).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text), text
        expected = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(starts.tolist(), ends.tolist(), strict=True)) == expected, text


def test_documents_round_trip(model, odd_documents, no_documents):
    docs = odd_documents.withColumnRenamed("n_words", "piece_ids")
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        assert row.decoded == text
        assert (row.piece_ends[-1] if text else 0) == len(text.encode())
        assert row.piece_starts[1:] == row.piece_ends[:-1]
    assert decode_pieces(encode_pieces(no_documents, model), model).collect() == []
