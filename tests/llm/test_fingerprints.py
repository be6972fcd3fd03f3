import hashlib

from reelhouse.llm.fingerprints import Powers, PrefixHashes, fingerprint, fingerprint_with_next, joined_fingerprint, likeness
from tests.llm.samples import no_documents, odd_documents


def test_spans_and_common_extensions():
    powers = Powers()
    a, b = PrefixHashes("the old cat sat down", powers), PrefixHashes("an old cat sat up", powers)
    assert a.span(4, 11) == b.span(3, 10) and a.span(4, 11) != b.span(4, 11)
    assert a.common_extension(3, b, 2) == len(" old cat sat ")
    assert a.common_extension(0, b, 0) == 0


def test_joined_text_has_the_fingerprint_of_the_text_itself():
    powers = Powers()
    one, other = "".join(chr(97 + i * i % 23) for i in range(400)), "zyx é 👩 " * 30
    for kept, taken in ((200, 200), (0, 240), (400, 0), (13, 200), (5, 3)):
        whole = fingerprint(PrefixHashes(one[:kept] + other[:taken], powers))
        assert joined_fingerprint(PrefixHashes(one, powers), kept, PrefixHashes(other, powers), taken) == whole


def test_documents_are_compared_with_the_next(spark):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [(r.doc_id, r.text or "") for r in docs.orderBy("doc_id").collect()]
    got = {r.doc_id: r for r in fingerprint_with_next(docs).collect()}
    assert len(got) == len(texts)
    for (doc_id, text), (next_id, following) in zip(texts, texts[1:] + texts[:1]):
        half, row = len(text) // 2, got[doc_id]
        edited = text[: len(text) - half] + following[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.edited_fingerprint == fingerprint(PrefixHashes(edited, Powers()))
        assert row.near_next == likeness(row.fingerprint, got[next_id].fingerprint)
        assert (row.near_next == 1.0) >= (text == following)
        assert 0 <= row.near_edited <= 1
    one = docs.where("doc_id = 12")
    assert [r.near_next for r in fingerprint_with_next(one).collect()] == [1.0]
    assert fingerprint_with_next(no_documents(spark)).collect() == []
    assert fingerprint_with_next(odd_documents(spark)).count() == odd_documents(spark).count()
