"""Contact roots by pointer doubling against a plain walk of the links."""

import random


from pnlcast.operators.hierarchy import contact_roots
from pnlcast.schemas import CONTACT


def walk(rows):
    ids = {i for i, _ in rows}
    links = {}
    for i, m in rows:
        if m is not None and m != "" and m != i and m in ids:
            links[i] = min(links.get(i, m), m)
    out = {}
    for start in ids:
        path, seen, cur = [], {}, start
        while cur in links and cur not in seen:
            seen[cur] = len(path)
            path.append(cur)
            cur = links[cur]
        if cur in seen:
            cycle = path[seen[cur]:]
            out[start] = (min(cycle), seen[cur], True)
        else:
            out[start] = (cur, len(path), False)
    return out


def build(seed):
    rnd = random.Random(seed)
    ids = [f"c{i:03d}" for i in range(120)]
    rows = []
    for i, cid in enumerate(ids):
        kind = rnd.random()
        if kind < 0.3:
            rows.append((cid, None))
        elif kind < 0.35:
            rows.append((cid, ""))
        elif kind < 0.4:
            rows.append((cid, cid))
        elif kind < 0.45:
            rows.append((cid, "missing"))
        else:
            rows.append((cid, rnd.choice(ids)))
        if rnd.random() < 0.1:
            rows.append((cid, rnd.choice(ids)))  # a conflicting second version
    # a long chain and a long cycle
    chain = [f"k{i:03d}" for i in range(40)]
    rows += [(chain[i], chain[i + 1]) for i in range(39)] + [(chain[-1], None)]
    ring = [f"r{i:02d}" for i in range(9)]
    rows += [(ring[i], ring[(i + 1) % 9]) for i in range(9)] + [("tail", "r04")]
    return rows


def test_matches_plain_walk(spark):
    for seed in (1, 2):
        rows = build(seed)
        got = {r.id: (r.root, r.depth, r.in_cycle) for r in contact_roots(spark.createDataFrame(rows, CONTACT)).collect()}
        assert got == walk(rows)


def test_two_account_cycle(spark):
    rows = [("a", "b"), ("b", "a"), ("c", "a"), ("d", None)]
    got = {r.id: (r.root, r.depth, r.in_cycle) for r in contact_roots(spark.createDataFrame(rows, CONTACT)).collect()}
    assert got == {"a": ("a", 0, True), "b": ("a", 0, True), "c": ("a", 1, True), "d": ("d", 0, False)}


def test_account_chains(spark):
    from pnlcast.operators.hierarchy import account_chains

    rows = build(3)
    roots = walk(rows)
    want = {}
    for _, (root, depth, cyc) in roots.items():
        n, d, c = want.get(root, (0, 0, False))
        want[root] = (n + 1, max(d, depth), c or cyc)
    got = account_chains(contact_roots(spark.createDataFrame(rows, CONTACT))).collect()
    assert {r.root: (r.contacts, r.max_depth, r.in_cycle) for r in got} == want
