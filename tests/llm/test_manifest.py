"""The Merkle manifest against trees built level by level in plain Python, on small made-up rows."""

from hashlib import sha256

from knightwatch.llm.manifest import merkle_manifest, verified_rows

SCHEMA = "id long, name string, team string, position int, witness string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of digests and, for each, its siblings on every level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for proof, at in zip(proofs, places):
            run = runs[at // 8]
            proof.append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
        places = [at // 8 for at in places]
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    teams = sorted({r[2] for r in rows}, key=lambda t: (t is not None, (t or "").encode()))
    members = {t: sorted((r for r in rows if r[2] == t), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3]))) for t in teams}
    built = {t: tree([leaf(r[:3]) for r in members[t]]) for t in teams}
    root, above = tree([built[t][0] for t in teams])
    return sorted((str(r[0]), leaf(r[:3]), built[t][0], root, str(proof + upper))
                  for t, upper in zip(teams, above) for r, proof in zip(members[t], built[t][1]))


def got(spark, rows):
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA), ["id", "name", "team"], "id", "team")
    assert found.columns == ["team", "id", "leaf", "subroot", "root", "witness"]
    return sorted((str(r.id), r.leaf, r.subroot, r.root, str([(w.left, w.right) for w in r.witness])) for r in found.collect())


def test_witnesses_equal_a_tree_built_at_once(spark):
    """Teams of one, eight, nine and 4,700 rows (two blocks), a null and an empty name, null and repeated rows."""
    rows = [(i * 7 % 5000, f"näme {i % 13}" if i % 11 else None, team, 1, "x")
            for team, size in ((None, 9), ("", 1), ("b", 8), ("é", 65), ("B", 4700)) for i in range(size)]
    rows += [(None, None, None, None, None), (3, "", "b", 2, "y"), (3, "", "b", 2, "y"), (None, "again", "b", 0, "z")]
    assert got(spark, rows) == expected(rows)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    assert got(spark, [(1, "a", "b", 1, "x")]) == [("1", *[leaf((1, "a", "b"))] * 3, "[]")]
    assert got(spark, []) == []


def test_altered_rows_do_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, f"Name {i}", f"Name {i}" if i % 3 else f"name {i}", "ab"[i % 2]) for i in range(90)],
                                 "id long, name string, now string, team string")
    found = verified_rows(rows, ["id", "name"], ["id", "now"], "id", "team").collect()
    assert len(found) == 90 and len({r.root for r in found}) == 1
    assert all(r.verified == (r.folded_root == r.root) == (r.id % 3 > 0) for r in found)
    root, proofs = tree([leaf((i, f"Name {i}")) for i in range(0, 90, 2)])
    other, _ = tree([leaf((i, f"Name {i}")) for i in range(1, 90, 2)])
    first = next(r for r in found if r.id == 0)
    assert first.proof_sha256 == digest("".join(a + b for a, b in [*proofs[0], ("", other)])) and first.subroot == root
