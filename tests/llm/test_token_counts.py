import random

import pytest

from reelhouse.llm.token_counts import SegmentTree, count_after_edits, segments, token_trees
from reelhouse.llm.token_encoder import TextEncoder, tokenizer_json
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents

EDITS = "array<struct<start:int,size:int,replacement:string>>"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_after_random_edits(name):
    encoder, rng = TextEncoder(tokenizer_json(name)), random.Random(2)
    alphabet = ["a", "b", "é", " ", " ", "  ", "\n", ".", "'s", "12", " the", " word", "\x1c"]
    for _ in range(40):
        text = "".join(rng.choices(alphabet, k=rng.randrange(0, 2500)))
        tree = SegmentTree(text, encoder)
        assert "".join(segments(text)) == text
        for _ in range(12):
            start, size, new = rng.randrange(len(text) + 1), rng.choice([0, 1, 3, 900]), "".join(rng.choices(alphabet, k=rng.randrange(4)))
            text = text[:start] + new + text[start + size :]
            tree.replace(start, size, new)
            assert "".join(tree.parts) == text
            assert tree.tokens == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_edit_of_a_long_text_encodes_little_of_it(spark):
    text = "some words of a long text " * 4000
    docs = spark.createDataFrame([(1, text, [(50_000, 4, "other"), (10, 0, "new "), None]), (2, text, None), (3, None, [(5, 5, "one")])], f"doc_id long, text string, edits {EDITS}")
    rows = {r.doc_id: r for r in count_after_edits(token_trees(docs)).collect()}
    assert rows[1].encoded_chars < 2500 and rows[1].n_tokens_edited >= rows[1].n_tokens == rows[2].n_tokens_edited
    assert (rows[3].n_tokens, rows[3].n_tokens_edited) == (0, 1)


def test_odd_texts(spark):
    encoder = TextEncoder(tokenizer_json("byte_bpe_50k.json"))
    counts = sorted(r.n_tokens for r in token_trees(odd_documents(spark)).collect())
    texts = [*ODD_TEXTS, "no id", "same text"]
    assert counts == sorted(len(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts)
    assert token_trees(no_documents(spark)).collect() == []
