"""Every document is accounted for in every stage of the pipeline, also where ids are null or repeated."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = ["harbour", "lantern", "meadow", "copper", "winter", "engine", "garden", "signal", "marble", "thread", "canyon", "velvet"]


def prose(seed):
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choice(WORDS) + draw.choice("abcdefg") for _ in range(12)).capitalize() + "." for _ in range(8))


def junk(seed):
    draw = random.Random(seed)
    return "\n".join("".join(draw.choice("#$%&*=|~ 0123456789") for _ in range(70)) for _ in range(8))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: prose and junk, some without an id, some that share one, copies and near copies."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(k) if k % 3 else junk(k) for k in range(300)]
    texts += [texts[1]] * 5 + [texts[2].replace("a ", "b ", 1)] * 2 + [texts[4].replace("\n", " \n")]
    rows = [(None if k % 10 == 1 else 999 if k % 10 == 2 else k, text, "en", None if k % 4 == 0 else f"s{k % 3}", len(text)) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{path}/documents.parquet")
    labelled = [(k, int(k % 3 > 0), 0) for k in range(300) if k % 10 not in (1, 2)]
    spark.createDataFrame(labelled, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_account_for_every_row(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tables = [docs]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, tables[-1], folder).write.parquet(str(tmp_path / str(k)))
        tables.append(spark.read.parquet(str(tmp_path / str(k))))
    raw, good, distinct, far, mixed = (Counter(map(tuple, table.select(docs.columns).collect())) for table in tables[:5])
    assert good == Counter({row: n for row, n in raw.items() if row[1][0].isalpha()})
    plain = {re.sub(r"\s", "", row[1]) for row in good}
    assert sorted(re.sub(r"\s", "", row[1]) for row in distinct.elements()) == sorted(plain) and not distinct - good
    assert not far - distinct and distinct.total() - far.total() == 1  # one near copy is left once exact ones are gone
    assert not set(mixed) - set(far) and max(mixed.values()) <= 3
    sizes = Counter()
    for row, n in mixed.items():
        sizes[row[3]] += n * len(row[1].split())
    total = sum(n * len(row[1].split()) for row, n in far.items())
    assert sizes.total() == pytest.approx(total, rel=0.05)
    assert any(row[0] is None for row in mixed)
    assert Counter(r.doc_id for r in tables[5].collect()) == Counter(row[0] for row in mixed.elements())
    digests = {r.d for r in tables[4].select(F.sha2("text", 256).alias("d")).collect()}
    assert {r.decoded_sha256 for r in tables[5].collect()} == digests


def test_pipeline_runs_over_a_folder(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"] and found.count() > 150
