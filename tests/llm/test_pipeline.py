"""The corpus pipeline and its stages on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import packing

WORDS = """the people of this town have always known that winter comes early and stays for a long time near our quiet lake
    so every family keeps some dry wood under its roof while children play outside with old wooden boats until evening
    when their mothers call them home to eat warm bread soup and apples from last summer before they sleep""".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows():
    draw = random.Random(1)
    texts = [" ".join(draw.sample(WORDS, 50)) for _ in range(12)]
    near = " ".join("river" if i == 20 else w for i, w in enumerate(texts[3].split()))
    texts += [texts[0], texts[0].upper(), near, None, "", "too short"]
    found = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return found + [found[1], found[1]]  # a row that comes three times


def run_stages(docs):
    """What each stage returns, by name."""
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialized(stage(docs.sparkSession, docs, ""), name.replace(" ", "-"))
        out[name] = docs
    return out


def test_each_stage_drops_what_it_should(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).withColumn("kept", F.lit("x"))
    found = run_stages(docs)
    ids = {name: sorted(r.doc_id for r in df.select("doc_id").collect()) for name, df in found.items()}
    good = ids["quality rules"]
    assert not {15, 16, 17} & set(good) and good.count(1) == 3
    exact = ids["exact duplicates"]
    assert exact.count(1) == 1 and len({0, 12, 13} & set(exact)) == 1
    assert set(good) - set(exact) <= {0, 12, 13}
    near = ids["near duplicates"]
    assert len({3, 14} & set(near)) == 1 and set(near) <= set(exact)
    assert set(ids["packing"]) == set(ids["source mix"]) <= set(near)
    assert all(df.columns == docs.columns for name, df in found.items() if name != "packing")


def test_empty_table(spark):
    assert all(df.count() == 0 for df in run_stages(spark.createDataFrame([], SCHEMA)).values())


def test_many_empty_documents_are_packed_in_bounded_blocks(spark, monkeypatch):
    """Texts of one token each: no block spreads more than its share, and every document has its place."""
    sizes, spread = [], packing.spread
    monkeypatch.setattr(packing, "spread", lambda lengths, windows: sizes.append(len(lengths)) or spread(lengths, windows))
    packer, done = packing._Packer(4096, 128, 0), []
    one = packing.np.array([2], "<u4")
    for i in range(100_000):
        packer.add(i, one, done)
    packer.flush(done)
    assert max(sizes) <= packing.BLOCK_ITEMS
    assert len({(piece[4], piece[5]) for piece in done}) == 100_000


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_names_are_plain(name):
    assert name == name.strip().lower()
