"""What texts and conversations share, and how filters interact, against brute force on made-up rows."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import filter_audit, ngram_join, prefix_trie, set_links

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(seed=3):
    """Families of texts that differ in a few words, of many lengths, with copies, nulls and a very long text."""
    draw = random.Random(seed)
    texts = [None, "", " \n", "a", "A", "a b", "a b c", "a  B", "one two three four", "x" * 200_000, " ".join(f"w{i}" for i in range(30_000))]
    for length in [*range(5, 45), 60, 100, 150, 300, 700]:
        base = [draw.choice("abcdefgh") + str(draw.randrange(500)) for _ in range(length)]
        for _ in range(7):
            words = list(base)
            for _ in range(draw.randrange(0, 2 + length // 40)):
                at = draw.randrange(len(words))
                words[at : at + draw.randrange(2)] = [str(draw.randrange(9))] * draw.randrange(2)
            texts.append(" ".join(words))
        texts.append(" ".join(base).upper())
    return texts


def shingles(text, width):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def linked_components(sets, percent):
    parent = {k: k for k in sets}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    return {k: find(k) for k in sets}


@pytest.mark.parametrize("percent", [75, 90])
def test_similarity_join_matches_all_pairs(spark, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    docs = docs.withColumns({c: F.lit("x") for c in ("id", "keys", "cluster", "members", "digest", "component")})
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, percent).collect()}
    sets = {i: shingles(t, 3) for i, t in enumerate(texts)}
    roots = linked_components(sets, percent)
    assert got == {i: (len(s), roots[i]) for i, s in sets.items()}


def test_light_and_heavy_sets_meet_every_partner():
    """Every similar pair shares a key, whichever sizes count as light."""
    draw = np.random.default_rng(4)
    for light in (0, 12, 19, 25):
        for _ in range(300):
            n = int(draw.integers(2, 60))
            base = draw.integers(0, 2**63, n + 6).astype(np.uint64)
            a, b = np.sort(base[: n - draw.integers(0, 2)]), np.sort(base[draw.integers(0, 3) : n + draw.integers(0, 3)])
            shared = len(np.intersect1d(a, b))
            if (a.tolist() == b.tolist()) or 100 * shared < 90 * (len(a) + len(b) - shared):
                continue
            keys = []
            for s in (a, b):
                own = set(ngram_join.block_keys(s, np.array([0, len(s)]), 90)[0].tolist()) if 100 * len(s) >= 90 * (light + 1) else set()
                keys.append(own | (set(ngram_join.subset_keys(s, 90, light).tolist()) if len(s) <= light else set()))
            assert keys[0] & keys[1]


def test_large_cluster_is_compared_over_blocks(spark):
    """A cluster far beyond one block gives the same components, from links that don't grow with its pairs."""
    draw = np.random.default_rng(2)
    base = draw.integers(0, 2**63, 40).astype(np.uint64)
    sets = {i: np.unique(np.concatenate([draw.choice(base, 37, replace=False), draw.integers(0, 2**63, 1).astype(np.uint64)])) for i in range(400)}
    rows = [(i, 7, s.tobytes()) for i, s in sets.items()]
    written = spark.createDataFrame(rows, "id long, cluster long, members binary")
    links = set_links.cluster_links(written, 90, block_sets=50).collect()
    joined = linked_components({i: set(s.tolist()) for i, s in sets.items()}, 90)
    assert len(set(joined.values())) > 1
    parent = {i: {i} for i in sets}
    for r in links:
        whole = parent[r.a] | parent[r.b]
        for i in whole:
            parent[i] = whole
    assert {i: min(parent[i]) for i in sets} == joined
    assert len(links) < 20 * len(sets)


def test_filter_audit_matches_running_every_order(spark):
    draw = random.Random(8)
    pool = ["word " * 250, "Word " * 10, " ".join(f"w{i}" for i in range(260)), " ".join(f"W{i}" for i in range(260)), " ".join(f"${i}" for i in range(300)), "", None, " ".join(f"u{i}" for i in range(9000))]
    rows = [(i, draw.choice(pool), draw.choice(["s", "t", None, ""])) for i in range(80)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 80, 2)] + [(500, 1, 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit(1) for c in ("part", "mask", "good", "toxic", "n", "digest")})
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(docs, marks).collect()}

    first, seen = {}, defaultdict(lambda: (0, 0), {i: (q == 1, t == 1) for i, q, t in labels})
    for i, text, _ in rows:
        first.setdefault(text or "", i)
    failed = {}
    for i, text, source in rows:
        text = text or ""
        words = WORD.findall(text)
        capitals = sum("A" <= c <= "Z" for c in text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text), re.search("[#$%&*|]", text), first[text] < i]
        failed.setdefault(source or "", {})[i] = {f for f, no in zip("ABCDE", fails) if no}
    expected, overall = {}, Counter()
    for part, own in failed.items():
        for order in itertools.permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in own[i]}
                left -= gone
                overall[part, f] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(f in own[i] for i in own) - len(gone),
                    sum(own[i] == {f} for i in own),
                    sum(seen[i][0] for i in gone),
                    sum(seen[i][1] for i in gone),
                )
    assert got == {k: (*v, overall[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_two_fattest():
    for low, high in itertools.combinations(range(70), 2):
        assert prefix_trie.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda k: k & -k)


def test_prefix_tree_matches_dictionaries(spark):
    # Made-up turns: shared beginnings, equal turn numbers, nulls and one very long conversation.
    draw = random.Random(6)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["a", "é", None])) for c in range(60) for t in range(draw.randrange(1, 7))]
    rows += [(100 + c, t, "user", "same") for c in range(3) for t in range(700 + c)] + [(3, None, "user", "first"), (3, 0, "user", "a"), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({c: F.lit("x") for c in ("node", "path", "depth", "size")})
    everyone = spark.createDataFrame([(3,), (900,), (None,)], "conv_id long")
    said = defaultdict(list, {900: []})
    for c, t, role, text in rows:
        if c is not None:
            said[c].append((t is not None, t or 0, role or "", text or ""))
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, own in said.items():
        own = tuple(t[2:] for t in sorted(own))
        ends[own].append(c)
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
            if d:
                children[own[: d - 1]].add(own[:d])
    expected = sorted(
        (min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, own in members.items()
    )
    got = prefix_trie.prefix_tree(turns, everyone).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.ends_sha256) for r in got) == expected
    root = next(r for r in got if r.depth == 0)
    assert root.n_leaves == sum(not children[node] for node in members)
    assert root.saved_tokens == sum((len(own) - 1) * len(node[-1][1].encode()) for node, own in members.items() if node)


OPERATORS = {
    "similarity join": lambda d: ngram_join.similar_documents(d),
    "filter audit": lambda d: filter_audit.audit_filters(d, d.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))),
    "prefix tree": lambda d: prefix_trie.prefix_tree(d.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.col("source").alias("role"), "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    """Null ids, an id given twice with equal and with other texts, and rows repeated whole."""
    odd = spark.createDataFrame([(None, "a b", None), (None, None, None), (5, "a b", "s"), (5, "a b", "s"), (5, "c", "s")], DOCS)
    rows = OPERATORS[name](odd).collect()
    assert len(rows) == {"similarity join": 5, "filter audit": 1200, "prefix tree": 4}[name]
    assert OPERATORS[name](odd.limit(0)).collect() == []
