"""How text filters interact: what each removes in every order that they could run in.

Whether a filter removes a document depends only on the set of filters that the
document fails, its mask.  Each mask is mapped to one wide integer with a 64-bit
field for every step of every order; the field is 1 if the document goes at that
step.  The sum of these integers over a part of the corpus then holds all step
counts of the part at once.  A field counts documents, so it can't run over into
the next one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.plans.storage import materialized

WORD = r"[^\x20\x09-\x0D]+"
FILTERS = "ABCDE"
FIELD = 64  # bits


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of the filters A to D.

    A: fewer than 200 words.  B: under half of the words are distinct.  C: more
    than 2 percent capitals A-Z.  D: any of the symbols # $ % & * |.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


@lru_cache(maxsize=1)
def orders() -> list[str]:
    """All orders of the filters."""
    return ["".join(p) for p in permutations(FILTERS)]


@lru_cache(maxsize=1)
def step_outcomes() -> list[int]:
    """For each mask, the wide integer with a 1 at the step of each order that removes its documents."""
    out = []
    for mask in range(2 ** len(FILTERS)):
        failed = {f for i, f in enumerate(FILTERS) if mask >> i & 1}
        gone = ((o, next((s for s, f in enumerate(order) if f in failed), None)) for o, order in enumerate(orders()))
        out.append(sum(1 << FIELD * (len(FILTERS) * o + s) for o, s in gone if s is not None))
    return out


def unpacked(total: int) -> np.ndarray:
    """The fields of a wide integer: a row per order, a column per step."""
    fields = len(orders()) * len(FILTERS)
    return np.frombuffer(total.to_bytes(fields * FIELD // 8, "little"), "<u8").astype(np.int64).reshape(-1, len(FILTERS))


def _audit(key: tuple[pa.Scalar, ...], counts: pa.Table) -> pa.Table:
    """All step counts of one part from its documents per mask and label: at most 128 rows."""
    masks, n, good, toxic = (counts.column(c).to_pylist() for c in ("mask", "n", "good", "toxic"))
    outcomes = step_outcomes()
    removed = unpacked(sum(k * outcomes[m] for m, k in zip(masks, n)))
    lost_good = unpacked(sum(k * outcomes[m] for m, k, g in zip(masks, n, good) if g))
    lost_toxic = unpacked(sum(k * outcomes[m] for m, k, t in zip(masks, n, toxic) if t))
    failing = np.array([sum(k for m, k in zip(masks, n) if m >> i & 1) for i in range(len(FILTERS))])
    alone = np.array([sum(k for m, k in zip(masks, n) if m == 1 << i) for i in range(len(FILTERS))])
    at = np.array([[FILTERS.index(f) for f in order] for order in orders()])
    overall = np.array([int(removed[at == i].sum()) for i in range(len(FILTERS))])
    return pa.table(
        {
            "part": pa.array([key[0].as_py()] * at.size, pa.string()),
            "filter_order": np.repeat(orders(), len(FILTERS)),
            "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(orders())), pa.int32()),
            "kept": (sum(n) - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[at] - removed).ravel(),
            "unique_fails": alone[at].ravel(),
            "good_lost": lost_good.ravel(),
            "toxic_lost": lost_toxic.ravel(),
            "shapley": overall[at].ravel(),
        }
    )


AUDIT_SCHEMA = """part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint,
    unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"""


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source"
) -> DataFrame:
    """Per part of the corpus, order of the filters and step: what the step's filter does there.

    The filters are those of ``text_failures`` and E: a document fails it if one
    with a smaller id has the same text, wherever it lies and whether or not an
    earlier step removed it.  ``labels`` says which documents are good (quality
    1) and toxic (toxic 1).

    Columns: kept (documents left after the step), removed (at it), redundant
    (fail its filter but went earlier), unique_fails (fail no other filter),
    good_lost and toxic_lost (of the removed ones), and shapley (what its filter
    removes, summed over all orders).  Steps that remove nothing are listed too.

    A null text counts as empty, a null part as the empty part.  Of rows that
    share id and text, all but one fail E.  A document without an id comes after
    all others.  Where labels repeat an id, one mark of either kind is enough.
    Other columns are ignored.  No documents give no rows.

    Only a digest of each text is shuffled, and equal ones are combined before
    the shuffle, so a text with very many copies does no harm.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    part = F.coalesce(docs[part_column].cast("string"), F.lit(""))
    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), part.alias("part"), text.alias("text"))
    bits = sum(failed.cast("int") * (1 << i) for i, failed in enumerate(text_failures(F.col("text"))))
    rows = rows.select("doc_id", "part", bits.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy(labels["doc_id"].cast("bigint").alias("doc_id")).agg(
        F.max(F.coalesce(labels["quality"] == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(labels["toxic"] == 1, F.lit(False))).alias("toxic"),
    )
    rows = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    rows = materialized(rows, "audited")

    group = ["part", "mask", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *group)).alias("first"))
    first = first.select("first.*").groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    # All documents as copies, less the first of each text, which doesn't fail E.
    copy = F.col("mask").bitwiseOR(1 << FILTERS.index("E")).alias("mask")
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select("part", copy, "good", "toxic", "n")
    counts = counts.union(first.select("part", copy, "good", "toxic", -F.col("n"))).union(first.select(*group, "n"))
    counts = counts.groupBy(*group).agg(F.sum("n").alias("n"))
    return counts.groupBy("part").applyInArrow(_audit, AUDIT_SCHEMA)
