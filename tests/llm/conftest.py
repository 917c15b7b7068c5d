import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).parents[2])


@pytest.fixture(scope="session", autouse=True)
def module_path():
    """Python workers import the library from the repository."""
    os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark(module_path, request):
    import tempfile

    from reachcast.session import build_session

    session = build_session("corpus-tests", master="local[*]", shuffle_partitions=8, extra_conf={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="corpus-test-"), "spark.driver.memory": "8g"})
    yield session


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up documents: copies, near copies, repeats, nulls, empty and very long texts, clashing columns."""
    base = [f"word{k} other{k % 7} text{k % 11}" for k in range(40)]
    prose = [" ".join(base[k:k + 30]) + f".\nSecond line {k}.\nThird line {k}.\nLast line of {k}." for k in range(8)]
    texts = [*prose, prose[0], prose[0], prose[1].replace("word5", "changed"), None, "", " \n\t ", "one", "one two",
             "é́ ÀB ½ 日本 語\n\n x", "no", "very long text " * 40_000, prose[2] + "\n" + prose[3]]
    rows = [(k, text, "en" if k % 2 else None, None if k % 5 == 0 else f"s{k % 3}", 0, "clash", 7) for k, text in enumerate(texts)]
    rows += [rows[0], (None, prose[4], "en", "s1", 0, "clash", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, code string, row int").repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
