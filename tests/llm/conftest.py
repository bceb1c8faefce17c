import os
import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, bits string, part string, `range` string"


def sentence(rng, n):
    """Made-up words, so that texts repeat only where a test copies them."""
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randrange(1, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: plain, copied, nearly copied, with shared passages, null, empty, blank and long ones."""
    rng = random.Random(4)
    plain = [". ".join(sentence(rng, rng.randrange(3, 20)) for _ in range(8)) for _ in range(20)]
    passage = sentence(rng, 70)
    shared = [f"{sentence(rng, 30)} {passage}\n{sentence(rng, 9)}" for _ in range(5)]
    near = [plain[0] + " " + w for w in ("one", "two", "three")]
    long = ["x" * 30000, sentence(rng, 9000), "wörd " * 6000]
    return [*plain, *plain[:3], *near, *shared, *long, None, "", " \n\t", "A b", "1.2.3.4 a@b.co +49 (30) 123-4567\n"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), "k", "b", "p", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def odd_docs(spark, docs):
    """The documents with repeated rows, a repeated id and rows without an id."""
    more = [(1, "other text", None, None, None, None, None, None, None), (None, "no id", None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return docs.union(docs.where("doc_id < 5")).union(spark.createDataFrame(more, COLUMNS))


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def labels(spark, texts):
    """Made-up labels."""
    return spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(len(texts))], "doc_id bigint, quality int, toxic int")


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
