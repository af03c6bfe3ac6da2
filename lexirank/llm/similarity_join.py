"""Link documents whose sets of word n-grams are similar, using relations between sets.

Documents with the same set are one node of the link graph.  Two sets can reach the
threshold only if their prefixes share an n-gram: the first quarter (for 0.75) of
each set in a common order, rare n-grams first.  An index lists the sets by prefix
n-gram.  Three relations keep the work on a list well below all its pairs:

* Places.  Entries with the same set size and the same place of the n-gram form a
  block.  Size and place bound the overlap, so blocks are skipped as a whole.
* Computed answers.  Every set is first compared with a few leaders of its list.  What a
  set shares with the first leader bounds what it can share with other sets of the list, so
  the answers of sets much like the leader follow from the leader's.  Sets that stay outside
  the largest group of their list are then tried against some members of that group.
* Differences.  A bitmap of each set, with the parity of how many members fall on each
  bit, shows at least how many members two sets don't share.
* Components.  The result is the linked groups, so sets that links connect already
  needn't be compared again.

Pairs that remain are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .code_counts import Levels, count_levels
from .tables import saved
from .wordstream import WHITE_SPACE, Words, mix, small_batches, windows, word_blocks

_ENTRIES_PER_PART = 1_000_000
#: Sizes of the levels' bitmaps, as powers of two; fewer n-grams reach the higher levels.
_LEVEL_BITS = (26, 23, 23)
_PAIRS_AT_ONCE = 4_000_000
_LEADERS = 6
#: Members of a list's largest group that sets outside it are tried against.
_TRIALS = 24


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram codes of each text, and where each text's begin.

    A text of fewer than n words, but not none, has one: its whole word sequence.
    """
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    codes = windows(words.codes, n)
    inside = text[:len(codes)] == text[n - 1:] if len(codes) else np.empty(0, bool)
    codes, text = codes[inside], text[:len(inside)][inside]
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        if len(short):
            codes = np.concatenate([codes, windows(words.codes, k)[words.first[short]]])
            text = np.concatenate([text, short])
            order = np.argsort(text, kind="stable")
            codes, text = codes[order], text[order]
    first = np.searchsorted(text, np.arange(len(counts) + 1))
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        codes[begin:end].sort()
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return codes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _nodes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One code for each set, made of its members' codes and its size."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    sizes = np.diff(first)
    return mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _parities(codes: np.ndarray) -> bytes:
    """For each of 64 or more bits, about one a member: do oddly many members fall on it?"""
    bits = 1 << max(6, (len(codes) - 1).bit_length())
    counts = np.bincount((codes & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many members are in one set only; a and b are the sets' parities."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), 0)
    return int(np.bitwise_count(x ^ y).sum())


def _batch_sets(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, set sizes and nodes of all texts of a batch."""
    codes, sizes, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for _, _, words in word_blocks(batch.column("text"), WHITE_SPACE, True):
        found, first = ngram_sets(words, n)
        codes.append(found)
        sizes.append(np.diff(first))
        nodes.append(_nodes(found, first))
    return np.concatenate(codes), np.concatenate(sizes), np.concatenate(nodes)


def _distinct_sets(batch: pa.RecordBatch, n: int, wanted=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``_batch_sets``, but each set once, and none that is empty or not wanted."""
    codes, sizes, nodes = _batch_sets(batch, n)
    keep = np.zeros(len(nodes), bool)
    keep[np.unique(nodes, return_index=True)[1]] = True
    keep &= sizes > 0
    if wanted is not None:
        keep &= _among(nodes, wanted)
    return codes[np.repeat(keep, sizes)], sizes[keep], nodes[keep]


def set_nodes(documents: DataFrame, n: int) -> DataFrame:
    """``doc_id, node, n_shingles, parities`` of each row."""

    def run(batches):
        for batch in small_batches(batches):
            codes, sizes, nodes = _batch_sets(batch, n)
            ends = np.cumsum(sizes).tolist()
            parities = [_parities(codes[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes), pa.array(sizes), pa.array(parities, pa.binary())],
                ["doc_id", "node", "n_shingles", "parities"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, node long, n_shingles long, parities binary")


def prefix_entries(documents: DataFrame, n: int, threshold: float, levels: Broadcast, parts: int) -> DataFrame:
    """The index: lists of at least two sets by prefix n-gram.

    Returns ``ngram, node, size, place, leader`` and, as ``leader0`` and so on, those of the list's
    first sets that the set may link with, or itself.  Nodes are hashes, so lists share leaders.  Entries
    travel as packed arrays, so that shuffling them costs few bytes each.  N-grams of
    which the levels say that only one set has them aren't sent.
    """

    def pack(batches):
        common = Levels(*levels.value)
        for batch in small_batches(batches):
            codes, sizes, nodes = _distinct_sets(batch, n)
            owner = np.repeat(np.arange(len(nodes)), sizes)
            level = common.of(codes)
            order = np.argsort((len(_LEVEL_BITS) + 1) * owner + level, kind="stable")
            place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            inside = place < np.repeat(sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1, sizes)
            inside &= level[order] > 0
            codes, place, owner = codes[order][inside], place[inside], owner[inside]
            part = (codes % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p in np.flatnonzero(np.diff(ends)):
                at = order[ends[p]:ends[p + 1]]
                of, index = np.unique(owner[at], return_inverse=True)
                rows.append((int(p), codes[at].tobytes(), index.astype(np.uint32).tobytes(), place[at].astype(np.uint32).tobytes(),
                             nodes[of].tobytes(), sizes[of].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, [pa.int32()] + [pa.binary()] * 5)],
                ["part", "codes", "owners", "places", "nodes", "sizes"])

    def lists(rows: pd.DataFrame) -> pd.DataFrame:
        """Put the lists together; a list of two sets that can't link is left out."""
        def column(name, kind):
            return np.concatenate([np.frombuffer(x, kind) for x in rows[name]])

        sets = np.array([len(x) // 8 for x in rows["nodes"]])
        shift = np.repeat(np.cumsum(sets) - sets, [len(x) // 8 for x in rows["codes"]])
        owner = column("owners", np.uint32) + shift
        codes, place = column("codes", np.uint64), column("places", np.uint32).astype(np.int64)
        node, size = column("nodes", np.int64)[owner], column("sizes", np.uint32).astype(np.int64)[owner]
        order = np.lexsort((node, codes))
        codes, node, size, place = codes[order], node[order], size[order], place[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (node[1:] != node[:-1])
        codes, node, size, place = codes[new], node[new], size[new], place[new]
        begin = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        lengths = np.diff(np.append(begin, len(codes)))
        two = begin[lengths == 2]
        apart = np.minimum(size[two] - place[two], size[two + 1] - place[two + 1]) < _needed(size[two], size[two + 1], threshold)
        lengths_kept = lengths.copy()
        lengths_kept[np.flatnonzero(lengths == 2)[apart]] = 0
        several, leader = np.repeat(lengths_kept, lengths) > 1, np.repeat(begin, lengths)
        rows = {"ngram": codes.view(np.int64), "node": node, "size": size, "place": place, "leader": node[leader]}
        for k in range(_LEADERS):
            other = np.minimum(leader + k, len(node) - 1)
            may = (codes[other] == codes) & (np.minimum(size - place, size[other] - place[other]) >= _needed(size, size[other], threshold))
            rows[f"leader{k}"] = np.where(may, node[other], node)
        return pd.DataFrame(rows)[several]

    packed = documents.select("text").mapInArrow(
        pack, "part int, codes binary, owners binary, places binary, nodes binary, sizes binary")
    return packed.groupBy("part").applyInPandas(
        lists, "ngram long, node long, size long, place long, leader long, " + ", ".join(f"leader{k} long" for k in range(_LEADERS)))


def _needed(a, b, threshold: float):
    """The least overlap of linked sets of sizes a and b, less a hair for rounding."""
    return (a + b) * (threshold / (1 + threshold)) - 1e-6


def not_too_different(pairs: DataFrame, rows: DataFrame, threshold: float) -> DataFrame:
    """Leave out pairs ``(a, b)`` whose parities already show that they can't link."""
    sets = rows.groupBy("node").agg(F.any_value("n_shingles").alias("size"), F.any_value("parities").alias("parities"))

    def run(batches):
        for batch in batches:
            size = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            apart = np.array([least_difference(a, b) for a, b in zip(
                batch.column("parities_a").to_pylist(), batch.column("parities_b").to_pylist())], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((size - apart) / 2 >= size * (threshold / (1 + threshold)) - 1e-6))

    return (
        pairs.join(sets.toDF("a", "size_a", "parities_a"), "a").join(sets.toDF("b", "size_b", "parities_b"), "b")
        .select("a", "b", "size_a", "size_b", "parities_a", "parities_b").mapInArrow(run, "a long, b long")
    )


def overlaps(documents: DataFrame, pairs: DataFrame, n: int, screened: int = 2_000_000) -> DataFrame:
    """Count the common n-grams of each pair of sets ``pairs(a, b)``.

    Up to ``screened`` sets, tasks get the list of those wanted and drop others at
    once; beyond it all sets go into the join.
    """
    nodes = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "similarity_nodes")
    wanted = np.sort(nodes.toArrow().column("node").to_numpy()) if nodes.count() <= screened else None
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        for batch in small_batches(batches):
            codes, sizes, found = _distinct_sets(batch, n, shared.value)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.ListArray.from_arrays(offsets, pa.array(codes.view(np.int64)))],
                                             ["node", "codes"])

    sets = documents.select("text").mapInArrow(run, "node long, codes array<long>").join(nodes, "node", "left_semi")
    sets = saved(sets.groupBy("node").agg(F.any_value("codes").alias("codes")), "similarity_sets")
    shared.destroy()
    return (
        pairs.join(sets.toDF("a", "codes_a"), "a").join(sets.toDF("b", "codes_b"), "b")
        .select("a", "b", F.size("codes_a").alias("size_a"), F.size("codes_b").alias("size_b"),
                F.size(F.array_intersect("codes_a", "codes_b")).alias("common"))
    )


def _trial_pairs(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs of sets outside the largest component of their list with some sets of that component.

    Lists that similar sets share offer mostly the same sets, so few pairs come of many lists.
    """
    rows = rows.assign(order=mix(rows["node"].to_numpy().view(np.uint64))).sort_values(["ngram", "component", "order"], ignore_index=True)
    ngram, component, node, size, place = (rows[k].to_numpy() for k in ("ngram", "component", "node", "size", "place"))
    begin = np.flatnonzero(np.concatenate([[True], (ngram[1:] != ngram[:-1]) | (component[1:] != component[:-1])]))
    members = np.diff(np.append(begin, len(rows)))
    by_size = np.lexsort((members, ngram[begin]))
    lists = ngram[begin[by_size]]
    largest = by_size[np.append(lists[1:] != lists[:-1], True)]
    of = np.searchsorted(ngram[begin[largest]], ngram)
    first, count = begin[largest][of], members[largest][of]
    outside = np.flatnonzero(component != component[first])
    pairs = [np.empty((0, 2), np.int64)]
    for k in range(_TRIALS):
        x = outside[count[outside] > k]
        y = first[x] + k
        may = np.minimum(size[x] - place[x], size[y] - place[y]) >= _needed(size[x], size[y], threshold)
        a, b = node[x[may]], node[y[may]]
        pairs.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0))
    return pd.DataFrame(np.unique(np.concatenate(pairs), axis=0), columns=["a", "b"])


def _unconnected_pairs(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs of the lists' sets that no link connects yet and that may reach the threshold."""
    keys = ["ngram", "component", "size", "place", "common"]
    rows = rows.sort_values([*keys, "node"], ignore_index=True)
    node = rows["node"].to_numpy()
    values = {k: rows[k].to_numpy() for k in keys}
    new = np.ones(len(rows), bool)
    new[1:] = np.any([v[1:] != v[:-1] for v in values.values()], axis=0)
    begin = np.flatnonzero(new)
    members = np.diff(np.append(begin, len(rows)))
    ngram, component, size, place, common = (values[k][begin] for k in keys)
    # Each block meets the blocks of later components in its list.
    last = np.searchsorted(ngram, ngram, "right")
    change = np.flatnonzero(np.concatenate([(ngram[1:] != ngram[:-1]) | (component[1:] != component[:-1]), [True]])) + 1
    after = change[np.searchsorted(change, np.arange(len(begin)), "right")]
    partners = np.maximum(last - after, 0)
    pairs = [np.empty((0, 2), np.int64)]
    total = np.concatenate([[0], np.cumsum(partners)])
    low = 0
    while low < len(begin):
        high = max(low + 1, int(np.searchsorted(total, total[low] + _PAIRS_AT_ONCE, "right")) - 1)
        count = partners[low:high]
        x = np.repeat(np.arange(low, high), count)
        y = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(after[low:high], count)
        most = np.minimum(size[x] - place[x], size[y] - place[y])
        told = (common[x] >= 0) & (common[y] >= 0)
        by_leader = np.minimum(common[x], common[y]) + np.minimum(size[x] - common[x], size[y] - common[y])
        most = np.where(told, np.minimum(most, by_leader), most)
        may = most >= _needed(size[x], size[y], threshold)
        x, y = x[may], y[may]
        count = members[x] * members[y]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        a = node[np.repeat(begin[x], count) + nth // np.repeat(members[y], count)]
        b = node[np.repeat(begin[y], count) + nth % np.repeat(members[y], count)]
        pairs.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0))
        low = high
    return pd.DataFrame(np.unique(np.concatenate(pairs), axis=0), columns=["a", "b"])


def similar_groups(documents: DataFrame, threshold: float = 0.75, n: int = 5) -> DataFrame:
    """Group the rows of ``documents(doc_id, text)`` by links between similar texts.

    Words are split at white space and ASCII case is ignored.  Two rows link when the
    Jaccard similarity of their sets of ``n``-word shingles is at least ``threshold``.
    Returns ``doc_id, n_shingles, component_id``: the smallest doc_id that links reach.

    A text of fewer words has one shingle, all its words.  Null, empty and blank texts
    have none and link with nothing.  Rows with a null doc_id take part in links, and
    are part of their group.
    """
    spark = documents.sparkSession
    rows = saved(set_nodes(documents, n), "similarity_rows")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    parts = int(total * (1 - threshold)) // _ENTRIES_PER_PART + 1
    levels = spark.sparkContext.broadcast(tuple(
        count_levels(documents, lambda batch: _distinct_sets(batch, n)[0], total, _LEVEL_BITS)))
    entries = saved(prefix_entries(documents, n, threshold, levels, parts), "similarity_index")
    levels.destroy()

    leaders = F.array_distinct(F.array(*(f"leader{k}" for k in range(_LEADERS))))
    with_leader = entries.select(F.col("node").alias("a"), F.explode(leaders).alias("b")).where("a != b").distinct()
    linked = F.col("common") >= _needed(F.col("size_a"), F.col("size_b"), threshold)

    def answered(pairs):
        pairs = saved(not_too_different(pairs, rows, threshold), "similarity_pairs")
        return saved(overlaps(documents, pairs, n), "similarity_answers")

    def links(answers):
        return answers.where(linked).select(F.col("a").alias("src"), F.col("b").alias("dst"))

    answers = answered(with_leader)
    known = answers.select(F.col("a").alias("node"), F.col("b").alias("leader"), "common")
    itself = F.when(F.col("node") == F.col("leader"), F.col("size"))
    lists = saved(entries.join(known, ["node", "leader"], "left").select(
        "ngram", "node", "size", "place", F.coalesce(itself, "common", F.lit(-1)).cast("long").alias("common")), "similarity_lists")

    def between_components(find):
        """Pairs that ``find`` makes of the lists, given the links so far."""
        groups = connected_components(found, spark)
        grouped = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        return grouped.groupBy(F.pmod("ngram", F.lit(parts)).alias("part")).applyInPandas(
            lambda part: find(part, threshold), "a long, b long").distinct()

    found = links(answers)
    for find in (_trial_pairs, _unconnected_pairs):
        found = found.union(links(answered(between_components(find))))
    groups = connected_components(found, spark)

    grouped = rows.drop("parities").join(groups, "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
