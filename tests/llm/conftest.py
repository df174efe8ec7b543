import os

import pytest

from roadcast.session import ship_package

#: Made-up rows with the cases every operator must take: nulls, blanks, repeats, odd characters, long texts.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog."),
    (2, "The  quick brown\tfox jumps over the lazy dog."),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "word"),
    (7, "İstanbul ΣΑΣ naïve é café <|endoftext|> it's 12½ \x1c x\x85y z  \n end "),
    (8, "日本語のテキスト 🙂🙂 \x00 nul"),
    (9, " ".join(f"w{i}" for i in range(6000))),
    (10, "x" * 30_000),
    (10, "x" * 30_000),
]


@pytest.fixture(scope="session")
def shipped(spark):
    ship_package(spark)
    return spark


@pytest.fixture()
def odd_docs(shipped):
    """The odd rows in three partitions, with extra columns whose names operators use inside."""
    rows = [(i, t, i, "s", None) for i, t in ODD_TEXTS]
    return shipped.createDataFrame(rows, "doc_id long, text string, node long, block string, label int").repartition(3)


@pytest.fixture()
def no_docs(shipped):
    return shipped.createDataFrame([], "doc_id long, text string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
