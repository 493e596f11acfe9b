"""SentencePiece ids and spans against the library itself, with and without normalisation rules."""

from __future__ import annotations

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from paystar.llm import jobs, pieces
from tests.llm.samples import documents, words

# Made up: white space of all kinds, the model's own marks, letters outside its vocabulary, and long runs.
TEXTS = [None, "", " ", "  a", "a  b ", " \t a\n\nb", "▁a", " ▁ a ▁▁", "a\x00b", "<s>a</s>", "�", "ｶﾞ ㍿ ﬁ x", "é é", "日本語 テキスト" * 40,
         "x" * 300_000, " " * 5000, " ".join(words(500, 3)), "a b", "a b"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def with_rules(model: bytes, squeeze: bool) -> bytes:
    """The model with the library's own compiled compatibility rules in place of none."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    proto.normalizer_spec.CopyFrom(rules.normalizer_spec)
    proto.normalizer_spec.add_dummy_prefix, proto.normalizer_spec.remove_extra_whitespaces = True, squeeze
    return proto.SerializeToString()


@pytest.mark.parametrize("rules,squeeze", [(False, False), (True, False), (True, True)])
def test_ids_and_spans_match_the_library(spark, model, rules, squeeze):
    model = with_rules(model, squeeze) if rules else model
    library = SentencePieceProcessor(model_proto=model)
    rows = {r["doc_id"]: r for r in pieces.encoded(documents(spark, TEXTS), model).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        row, ids = rows[i], library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids)
        spans = [(p.begin, p.end) for p in library.encode(text or "", return_type="proto").pieces]
        if squeeze:  # dropped white space at the end of a text counts to the last piece here
            assert row["starts"] == [s for s, _ in spans] and row["ends"][:-1] == [e for _, e in spans][:-1]
        else:
            assert list(zip(row["starts"], row["ends"])) == spans
            raw = (text or "").encode()
            assert b"".join(raw[s:e] for s, e in zip(row["starts"], row["ends"])) == raw


def test_whole_table_round_trips(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.document_pieces(spark, folder).collect()
    assert len(rows) == len(texts)
    assert all(r["spanned_bytes"] == len((texts[r["doc_id"]] or "").encode()) and r["n_tokens"] >= 2 for r in rows)


def test_empty_table(spark, model):
    assert pieces.encoded(documents(spark, ["a"]).limit(0), model).count() == 0
