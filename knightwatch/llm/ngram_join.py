"""Similarity join of documents by the Jaccard index of their word shingles.

1. Shingles are counted over all documents. Each block of documents sends every
   shingle once, however many of its documents hold it, so a passage found
   everywhere costs one entry a block. What comes back are the shingles that
   also occur elsewhere; a document links with nothing unless at least the
   threshold's share of its shingles does.
2. Shingles have one global order, rarest first. Two sets that link share one of
   the first ``n - ceil(t * n) + 1`` shingles of each; those found nowhere else
   come first and can be left out.
3. Sets are stored in prefix trees of ordered shingles. One walk compares a tree
   with many documents: sets with a common beginning share its overlaps, and a
   subtree whose remaining length cannot reach the required overlap is cut.
   A first walk compares documents with the pivots of a few of their shingles,
   which joins families of near copies at once. A second walk compares all that
   share a shingle of step 2, but for pairs within a group's largest family.

Equal sets are one class throughout, so copies never meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.components import connected_components, saved, spread_labels
from knightwatch.llm.text import blocks, packed, shingle_sets, unpacked

KEYS_PER_BUCKET = 1_500_000
GRAMS_PER_GROUP = 1_000_000
GRAMS_PER_CELL = 3_000_000
KEY_BITS = 48
FIRST_KEYS = 4

_KEY_TYPE = ("bucket long, block long, doc_id array<long>, n array<long>, total array<long>, odd array<long>, "
             "class array<int>, keys binary, times binary, owner binary")
_KEY_ARROW = pa.schema([("bucket", pa.int64()), ("block", pa.int64()),
                        *((c, pa.list_(pa.int64())) for c in ("doc_id", "n", "total", "odd")),
                        ("class", pa.list_(pa.int32())), *((c, pa.binary()) for c in ("keys", "times", "owner"))])
_PROFILE_TYPE = "doc_id long, n long, total long, odd long, grams array<long>, first_keys array<long>"


def _key_rows(width: int, buckets: int):
    """Per block of documents: its sizes, signatures and who holds which key; and its distinct keys by bucket."""
    edges = np.array([(b << KEY_BITS) // buckets for b in range(1, buckets)], dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for first, last in blocks(texts):
                sets = shingle_sets(texts.slice(first, last - first), width)
                n = np.array([len(s) for s in sets], dtype=np.int64)
                total = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                odd = np.array([np.bitwise_xor.reduce(s) if len(s) else 0 for s in sets], dtype=np.uint64).view(np.int64)
                _, one, where = np.unique(np.stack([n, total, odd]), axis=1, return_index=True, return_inverse=True)
                keys = np.concatenate([sets[i] for i in one]) >> np.uint64(64 - KEY_BITS)
                order = np.argsort(keys, kind="stable")
                owner = np.repeat(np.arange(len(one)), n[one])[order]
                keys, times = np.unique(keys[order], return_counts=True)
                rows = [{"bucket": block % buckets, "block": block, "doc_id": ids.slice(first, last - first).to_pylist(),
                         "n": n, "total": total, "odd": odd, "class": where.ravel().astype(np.int32),
                         "times": packed(times), "owner": packed(owner)}]
                ends = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                for b in np.flatnonzero(np.diff(ends)).tolist():
                    part = slice(ends[b], ends[b + 1])
                    rows.append({"bucket": b, "block": block, "keys": packed(np.diff(keys[part], prepend=np.uint64(0))),
                                 "times": packed(times[part])})
                yield pa.RecordBatch.from_pylist(rows, schema=_KEY_ARROW)
                block += 1

    return run


def _ranked_keys(table: pa.Table) -> pa.Table:
    """For one bucket: per block, how common each of its keys is (0: held once), and the keys held more than once."""
    table = table.combine_chunks()
    rows = table.filter(table["keys"].is_valid())
    rest = table.filter(table["keys"].is_null())
    if not rows.num_rows:
        return rest
    keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in rows["keys"].to_pylist()]
    times = np.concatenate([unpacked(t) for t in rows["times"].to_pylist()])
    _, where = np.unique(np.concatenate(keys), return_inverse=True)
    held = np.bincount(where, weights=times)
    level = np.where(held > 1, np.minimum(2 * np.log2(held), 127), 0).astype(np.uint64)[where]
    done, at = [], 0
    for bucket, block, own in zip(rows["bucket"].to_pylist(), rows["block"].to_pylist(), keys, strict=True):
        ranks = level[at : at + len(own)]
        at += len(own)
        done.append({"bucket": bucket, "block": block, "times": packed(ranks),
                     "keys": packed(np.diff(own[ranks > 0], prepend=np.uint64(0)))})
    return pa.concat_tables([rest, pa.Table.from_pylist(done, schema=_KEY_ARROW)])


def _profiles(share: int):
    """Put a block's documents and its ranked keys together.

    The first document of each class that could link carries the class's
    shared shingles, rarest first, and those with the smallest hashes.
    """

    def run(table: pa.Table) -> pa.Table:
        docs = table.filter(table["doc_id"].is_valid()).to_pylist()[0]
        parts = table.filter(table["doc_id"].is_null()).select(["bucket", "keys", "times"]).sort_by("bucket").to_pylist()
        n, of = np.array(docs["n"]), np.array(docs["class"])
        grams, heads = [None] * len(n), [None] * len(n)
        if parts:
            level = np.concatenate([unpacked(p["times"]) for p in parts])
            keys = np.concatenate([np.cumsum(unpacked(p["keys"]), dtype=np.uint64) for p in parts])
            times = unpacked(docs["times"]).astype(np.int64)
            owner = unpacked(docs["owner"])[np.repeat(level > 0, times)].astype(np.int64)
            ranked = np.repeat((level[level > 0] << np.uint64(KEY_BITS)) | keys, times[level > 0]).view(np.int64)
            order = np.argsort(owner, kind="stable")
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=of.max() + 1))))
            ranked = ranked[order]
            classes, firsts = np.unique(of, return_index=True)
            for c, i in zip(classes.tolist(), firsts.tolist(), strict=True):
                held = ranked[ends[c] : ends[c + 1]]
                if len(held) and 100 * len(held) >= share * n[i]:
                    grams[i], heads[i] = np.sort(held), held[:FIRST_KEYS]
        return pa.table({"doc_id": pa.array(docs["doc_id"], pa.int64()), "n": n, "total": docs["total"], "odd": docs["odd"],
                         "grams": pa.array(grams, pa.list_(pa.int64())), "first_keys": pa.array(heads, pa.list_(pa.int64()))})

    return run


def tree_links(probes: list[np.ndarray], probe_sizes: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray,
               share: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) where ``probes[i]`` and ``sets[j]`` have a Jaccard index of at least ``share`` percent.

    Arrays are ascending and distinct. They may leave out values that no other
    set holds; the sizes count those too. ``sets`` form the tree: a node is a
    run of sorted sets with a common beginning, and it is entered with the
    probes that can still link there and their overlaps so far.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    sets = [sets[i] for i in order]
    length = np.array([len(s) for s in sets])
    common = np.zeros(len(sets), dtype=np.int64)
    for i in range(1, len(sets)):
        short = min(length[i - 1], length[i])
        differ = sets[i - 1][:short] != sets[i][:short]
        common[i] = differ.argmax() if differ.any() else short
    lacking = share * sizes[order] - (100 + share) * length
    values = np.concatenate(probes)
    by_value = np.argsort(values, kind="stable")
    values, holder = values[by_value], np.repeat(np.arange(len(probes)), [len(p) for p in probes])[by_value]
    found_i, found_j = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    stack = [(0, len(sets), 0, np.arange(len(probes)), np.zeros(len(probes), dtype=np.int64))]
    while stack:
        first, last, depth, live, overlap = stack.pop()
        end = int(common[first + 1 : last].min()) if last - first > 1 else int(length[first])
        segment = sets[first][depth:end]
        low, high = np.searchsorted(values, segment, "left"), np.searchsorted(values, segment, "right")
        count = high - low
        if count.any():
            at = np.repeat(high - np.cumsum(count), count) + np.arange(count.sum())
            overlap = overlap + np.bincount(holder[at], minlength=len(probes))[live]
        reach = (100 + share) * (overlap - end) - share * probe_sizes[live]
        may = reach >= lacking[first:last].min()
        if not may.any():
            continue
        live, overlap, reach = live[may], overlap[may], reach[may]
        cuts = [first, *(first + 1 + np.flatnonzero(common[first + 1 : last] == end)).tolist(), last]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if length[a] == end:
                hits = live[reach >= lacking[a]]
                found_i.append(hits)
                found_j.append(np.full(len(hits), order[a]))
            else:
                stack.append((a, b, end, live, overlap))
    return np.concatenate(found_i), np.concatenate(found_j)


def _arrays(table: pa.Table) -> list[np.ndarray]:
    return [np.asarray(g.values) for g in table["grams"].combine_chunks()]


def _check_pairs(share: int):
    """Links among the candidate pairs of one group of sets."""

    def run(table: pa.Table) -> pa.Table:
        ids, n, sets = table["doc_id"].to_pylist(), np.asarray(table["n"]), _arrays(table)
        row = {d: i for i, d in enumerate(ids)}
        partners: dict[int, list[int]] = {}
        for i, others in enumerate(table["pivots"].to_pylist()):
            for other in others or ():
                partners.setdefault(row[other], []).append(i)
        a, b = [], []
        for pivot, rows in partners.items():
            _, hits = tree_links([sets[pivot]], n[[pivot]], [sets[i] for i in rows], n[rows], share)
            a += [ids[pivot]] * len(hits)
            b += [ids[rows[i]] for i in hits.tolist()]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links(pairs: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """The pairs (a, b) whose sets link, each compared in the group of its document b."""
    total = pairs.join(sets.select(F.col("doc_id").alias("b"), "shared"), "b").agg(F.sum("shared")).first()[0] or 0
    group = F.pmod(F.xxhash64("b"), F.lit(1 + total // GRAMS_PER_GROUP)).alias("part")
    placed = pairs.select("a", "b", group)
    wanted = (placed.select("part", F.col("b").alias("doc_id"), F.col("a").alias("pivot"))
              .unionByName(placed.select("part", F.col("a").alias("doc_id"), F.lit(None).cast("long").alias("pivot")))
              .groupBy("part", "doc_id").agg(F.collect_set("pivot").alias("pivots")))
    return (wanted.join(sets, "doc_id").select("part", "doc_id", "pivots", "n", "grams")
            .groupBy("part").applyInArrow(_check_pairs(share), "a long, b long"))


def _pivots(keys: DataFrame) -> DataFrame:
    """Each gram that several families hold, with its pivot.

    The pivot is the document with the largest share of shingles found
    elsewhere: an original rather than one of its edited copies.
    """
    rank = F.struct(-F.col("shared") / F.col("n"), F.xxhash64("doc_id"), "doc_id")
    return (keys.groupBy("gram").agg(F.min_by("doc_id", rank).alias("pivot"), F.min("family").alias("low"),
                                     F.max("family").alias("high")).filter("low < high").select("gram", "pivot"))


def _check_cells(share: int):
    """Links within cells of pivot groups, thinned to as many as connect the same documents."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        pivot, i, j, probe, target, ids, n = (
            np.asarray(table[c]) for c in ("pivot", "i", "j", "probe", "target", "doc_id", "n"))
        sets = _arrays(table)
        order = np.lexsort((j, i, pivot))
        cut = np.flatnonzero((np.diff(pivot[order]) != 0) | (np.diff(i[order]) != 0) | (np.diff(j[order]) != 0)) + 1
        a, b = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for rows in np.split(order, cut):
            left, right = np.flatnonzero(probe[rows] == i[rows]), np.flatnonzero(target[rows] == j[rows])
            if not len(left) or not len(right):
                continue
            x, y = tree_links([sets[k] for k in rows[left]], n[rows[left]], [sets[k] for k in rows[right]], n[rows[right]], share)
            label = spread_labels(len(rows), left[x], right[y])
            moved = np.flatnonzero(label != np.arange(len(rows)))
            a.append(ids[rows[label[moved]]])
            b.append(ids[rows[moved]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def _links_within_groups(members: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """Links in each pivot's group (pivot, doc_id, shared, family) between all its documents and those outside its largest family.

    A large group is dealt into cells of bounded size: the documents outside
    the largest family by rows, all documents by columns.
    """
    families = members.groupBy("pivot", "family").agg(F.sum("shared").alias("grams"))
    groups = families.groupBy("pivot").agg(
        F.max_by("family", F.struct("grams", "family")).alias("main"),
        F.expr(f"1 + (sum(grams) - max(grams)) div {GRAMS_PER_CELL}").alias("rows"),
        F.expr(f"1 + sum(grams) div {GRAMS_PER_CELL}").alias("columns"))
    total = members.agg(F.sum("shared")).first()[0] or 0
    place = F.xxhash64("doc_id")
    row = F.when(F.col("family") != F.col("main"), F.pmod(place, F.col("rows"))).otherwise(-1)
    cells = F.expr("""array_union(transform(sequence(0, rows - 1), r -> struct(r as i, target as j)),
        if(probe < 0, array(), transform(sequence(0, columns - 1), c -> struct(probe as i, c as j))))""")
    placed = (members.join(groups, "pivot").withColumn("probe", row)
              .withColumn("target", F.pmod(place, F.col("columns")))
              .select("pivot", "doc_id", "probe", "target", F.inline(cells)))
    part = F.pmod(F.xxhash64("pivot", "i", "j"), F.lit(1 + total // GRAMS_PER_GROUP)).alias("part")
    return (placed.join(sets.select("doc_id", "n", "grams"), "doc_id").select("*", part)
            .groupBy("part").applyInArrow(_check_cells(share), "a long, b long"))


def _merged(family: DataFrame, links: DataFrame) -> DataFrame:
    """Families after joining each one to the smallest family it has a link with.

    Documents of one family are always connected; connected documents may
    still be in different families.
    """
    of = family.toDF("a", "family_a")
    ends = links.join(of, "a").join(family.toDF("b", "family_b"), "b").filter("family_a <> family_b")
    to = ends.groupBy(F.greatest("family_a", "family_b").alias("family")).agg(
        F.min(F.least("family_a", "family_b")).alias("to"))
    return family.join(to, "family", "left").select("doc_id", F.coalesce("to", "family").alias("family"))


def similarity_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      share: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard index of at least ``share`` percent.

    Returns one row per document: doc_id, n_shingles, component_id (the
    smallest id reachable by links, itself included). Null, empty and blank
    texts have no shingles and link with nothing. Rows with a null id are left
    out; ids must be distinct. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter(
        "doc_id is not null")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + volume // (6 * KEYS_PER_BUCKET)
    profile = saved(
        docs.mapInArrow(_key_rows(width, buckets), _KEY_TYPE)
        .groupBy("bucket").applyInArrow(_ranked_keys, _KEY_TYPE)
        .groupBy("block").applyInArrow(_profiles(share), _PROFILE_TYPE), "shingles")
    classes = saved(profile.groupBy("n", "total", "odd").agg(
        F.min("doc_id").alias("first_id"), F.min(F.when(F.col("grams").isNotNull(), F.col("doc_id"))).alias("holder")), "shingles")
    holders = classes.filter("holder is not null").select(F.col("holder").alias("doc_id"), "first_id")
    sets = saved(profile.filter("grams is not null").join(holders, "doc_id").select(
        F.col("first_id").alias("doc_id"), "n", F.size("grams").alias("shared"), "grams", "first_keys"), "shingles")

    early = sets.select("doc_id", "n", "shared", F.col("doc_id").alias("family"), F.explode("first_keys").alias("gram"))
    pairs = (early.join(_pivots(early), "gram").filter("doc_id <> pivot")
             .groupBy(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).agg(F.count(F.lit(1)).alias("hits"))
             .groupBy("b").agg(F.max_by("a", F.struct("hits", "a")).alias("a")))
    links = saved(_links(saved(pairs, "shingles"), sets, share), "shingles")
    family = saved(_merged(sets.select("doc_id", F.col("doc_id").alias("family")).distinct(), links), "shingles")

    prefix = F.expr(f"slice(grams, 1, cast(shared - ({share} * n + 99) div 100 + 1 as int))")
    keys = saved(sets.select("doc_id", "n", "shared", F.explode(prefix).alias("gram")).join(family, "doc_id"), "shingles")
    members = saved(keys.join(_pivots(keys), "gram").select("pivot", "doc_id", "shared", "family").distinct(), "shingles")
    links = links.unionByName(_links_within_groups(members, sets, share))
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    member = classes.join(groups, "first_id", "left").select(
        "n", "total", "odd", F.coalesce("component_id", "first_id").alias("component_id"))
    return profile.join(member, ["n", "total", "odd"]).select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
