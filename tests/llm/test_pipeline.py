"""Each stage of the corpus pipeline on made-up documents with null, empty and repeated texts."""

import struct

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as cp
from roadcast.llm import toxicity

from .conftest import vocabulary

WORDS = "the river runs past old stone houses where people sell bread and fish on quiet mornings before rain".split()
LONG = " ".join(WORDS * 3)
DOCS = [
    (1, LONG, "a"), (2, LONG.replace(" ", "  "), "b"), (2, LONG.replace(" ", "  "), "b"), (3, LONG + " again", "c"),
    (4, None, "d"), (5, "", "e"), (6, " \n", "f"), (7, "completely different words", None), (None, LONG, "g"),
]
KINDS = "doc_id long, text string, kept string"


@pytest.fixture()
def folder(shipped, scratch):
    """A folder with labels that mark made-up insults as toxic."""
    insults = [(100 + i, f"you {w} are such a vile grubbelfink today", "x") for i, w in enumerate(WORDS)]
    polite = [(200 + i, f"you {w} are such a kind person today", "x") for i, w in enumerate(WORDS)]
    shipped.createDataFrame([(i, int(i < 200)) for i, _, _ in insults + polite], "doc_id long, toxic int").write.parquet(scratch + "/labels.parquet")
    return scratch, insults, polite


def ids_of(table):
    return sorted((r.doc_id for r in table.collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(shipped, folder):
    path, insults, polite = folder
    docs = shipped.createDataFrame(DOCS + insults + polite, KINDS)
    kept = cp.drop_toxic(shipped, docs, path)
    assert kept.columns == docs.columns
    assert ids_of(kept) == ids_of(shipped.createDataFrame(DOCS + polite, KINDS))


def test_copies_go(shipped):
    docs = shipped.createDataFrame(DOCS, KINDS)
    exact = cp.drop_exact_copies(shipped, docs, "")
    assert exact.columns == docs.columns
    # Null, empty and blank texts: null counts as empty, a blank one is a single space.
    assert ids_of(exact) == [1, 3, 4, 6, 7, None]
    near = cp.drop_near_copies(shipped, docs, "")
    assert near.columns == docs.columns and ids_of(near) == [1, 4, 5, 6, 7, None]


def test_sequences_hold_the_ids_of_every_document(shipped):
    rows = cp.pack(shipped, shipped.createDataFrame(DOCS + [(9, " ".join(WORDS * 150), "h")], KINDS), "").collect()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for doc_id, text in ((3, LONG + " again"), (4, ""), (9, " ".join(WORDS * 150))):
        data = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == doc_id)
        want = [*library.encode(text, add_special_tokens=False).ids, cp.END_ID]
        assert data == struct.pack(f"<{len(want)}I", *want)
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= cp.SEQUENCE_TOKENS


def test_stages_pass_an_empty_table(shipped, folder):
    docs = shipped.createDataFrame([], KINDS)
    for _, stage in cp.STAGES:
        assert stage(shipped, docs, folder[0]).count() == 0


def test_long_labelled_texts_are_learned_from(shipped):
    # Made-up insults within texts longer than a piece, against short ordinary ones.
    filler = " ".join(WORDS)
    toxic = [(i, (f"{filler} grubbelfink {i} " * 600)) for i in range(40)]
    plain = [(100 + i, f"{filler} {i}") for i in range(40)]
    docs = shipped.createDataFrame(toxic + plain, "doc_id long, text string")
    labels = shipped.createDataFrame([(i, int(i < 100)) for i, _ in toxic + plain], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert len(toxic[0][1]) > toxicity.FITTED_CHARS
    assert model.score("what a grubbelfink") >= 0.5 > model.score(f"{filler} 777")
