"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from permitflow.llm.token_counts import PieceVocabulary, WordCounts, count_tokens, token_counts

ODD = ["", " ", "   ", "\n", "a\n  b ", "▁", "a▁b", "\x00", "<s> </s> <unk> <0x0A>", "日本語 テスト", "😀😀 x", "²." , "a" * 3000, "__init__(self, _x)->y", "x_1_,y\r\n"]


def test_counts_equal_the_library(documents, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = [*enumerate(ODD), (None, None), (3, "again"), (3, "again")]
    rows = token_counts(documents(docs), model_path, limit=10).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in docs]
    assert sorted(((r.id, r.n_bytes, r.n_tokens) for r in rows), key=repr) == sorted(want, key=repr)
    assert all(r.over_limit == (r.n_tokens > 10) for r in rows)


def test_any_text(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    counts = WordCounts(PieceVocabulary.load(model_path).ranks)

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs"])) | st.text("the of_²(). \n1", max_size=40))
    def same(text):
        assert count_tokens(text, counts) == len(library.encode(text))

    same()


def test_empty_table(documents, model_path):
    assert token_counts(documents([]), model_path).collect() == []
