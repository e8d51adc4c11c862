"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

A document is the set of its word shingles, and 128 minwise tokens sketch the
set: two sets agree in each token with a chance equal to their similarity.
Independent trees branch the documents by these tokens.  At every node the
node itself chooses the token to branch by, and now and then a second one;
documents with the same value stay together.  Nodes that have become small are
compared exhaustively, larger ones branch on.  A pair at the threshold meets in
one tree with a chance of about 0.6, so ten trees miss fewer than one in a
thousand.  Each further round parts more pairs, so documents in large nodes
enter further trees, which keep the miss below one in a thousand at any depth.
Large groups are linked beforehand: a node of one linked group has no more links
to give, so its documents branch no further.

Documents with equal sets are merged first, so that a group of copies enters
the trees once.  Candidates found on sketches are confirmed on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bytescan import lower_ascii, mix, ngram_hashes, substring_hashes, text_slices, word_bounds
from quarry.llm.components import connected_components
from quarry.llm.tables import stored
from quarry.operators.joins import bounded_broadcast

TOKENS = 128
TREES = 10
FURTHER_TREES = 5
LEVELS = 3
ROUNDS = 5
NODE_ROWS = 1024
ANCHORS = 32
FIRST_TREES = 2  # these link their documents before all trees are built
BROADCAST_IDS = 1_000_000

_RNG = np.random.default_rng(97)
_FACTORS = _RNG.integers(1, 1 << 32, (TOKENS, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, (TOKENS, 1), dtype=np.uint32)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The minwise tokens (16 bits each) of a set of 64-bit shingle hashes."""
    least = np.full(TOKENS, np.iinfo(np.uint32).max, dtype=np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 8192):
        np.minimum(least, (low[at:at + 8192] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return (mix(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype("<u2")


def hashed_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each whole text's shingles; empty without words."""
    for _, data, offsets in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, firsts = word_bounds(data, offsets)
        hashes = substring_hashes(data, starts, ends)
        grams, at = ngram_hashes(hashes, firsts, words)
        cuts = np.searchsorted(at, firsts)
        for i in range(len(offsets) - 1):
            own = grams[cuts[i]:cuts[i + 1]]
            if not len(own) and firsts[i] < firsts[i + 1]:  # too few words: all of them as one
                few = hashes[firsts[i]:firsts[i + 1]]
                own = ngram_hashes(few, np.array([0, len(few)]), len(few))[0]
            yield np.unique(own)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, tokens): set size, 128-bit set key and sketch of each whole text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, key_a, key_b, tokens = [], [], [], []
            for own in hashed_sets(batch.column(1), words):
                size.append(len(own))
                key_a.append(int(own.sum(dtype=np.uint64).astype(np.int64)))
                key_b.append(int(mix(own + np.uint64(77)).sum(dtype=np.uint64).astype(np.int64)))
                tokens.append(sketch(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(key_a, pa.int64()),
                 pa.array(key_b, pa.int64()), pa.array(tokens, pa.binary())],
                names=["doc_id", "n_shingles", "key_a", "key_b", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_shingles long, key_a long, key_b long, tokens binary")


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, TOKENS)


def branch(tokens: np.ndarray, row: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move rows down ``LEVELS`` levels: each node picks the tokens that its rows branch by."""
    for _ in range(LEVELS):
        picks = [(row, node, mix(node + np.uint64(1)))]
        twice = mix(node + np.uint64(2)) % np.uint64(4) == 0
        picks.append((row[twice], node[twice], mix(node[twice] + np.uint64(3))))
        row, node, pick = (np.concatenate(part) for part in zip(*picks, strict=True))
        token = pick % np.uint64(TOKENS)
        value = tokens[row, token.astype(np.int64)].astype(np.uint64)
        node = mix(node * np.uint64(31) + (token << np.uint64(16)) + value)
    return row, node


def branched(rows: DataFrame, trees: range = range(0)) -> DataFrame:
    """(doc_id, node) some levels below the nodes of (doc_id, tokens, node), or the roots of ``trees`` for (doc_id, tokens)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens, row = _tokens(batch.column(1)), np.arange(batch.num_rows)
            if batch.num_columns == 3:
                node = batch.column(2).to_numpy().astype(np.uint64)
            else:
                node = np.repeat(mix(np.array(trees, dtype=np.uint64) + np.uint64(1)), len(row))
                row = np.tile(row, len(trees))
            row, node = branch(tokens, row, node)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(node.astype(np.int64))], names=["doc_id", "node"])

    return rows.mapInArrow(scan, "doc_id long, node long")


def spanning_links(a: np.ndarray, b: np.ndarray, rows: int) -> np.ndarray:
    """Indices of links that connect what all links connect: a forest, made of the first ones where it can."""
    tree, chosen, left = np.arange(rows), [], np.arange(len(a))
    while True:
        left = left[tree[a[left]] != tree[b[left]]]
        if not len(left):
            return np.concatenate([*chosen, left])
        first = np.full(rows, len(a))
        np.minimum.at(first, tree[a[left]], left)
        np.minimum.at(first, tree[b[left]], left)
        links = np.unique(first[first < len(a)])
        chosen.append(links)
        ends = tree[a[links]], tree[b[links]]
        name = np.arange(rows)
        while (name[ends[0]] != name[ends[1]]).any():
            least = np.minimum(name[ends[0]], name[ends[1]])
            np.minimum.at(name, ends[0], least)
            np.minimum.at(name, ends[1], least)
            name = name[name]
        tree = name[tree]


def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by (node, chunk) so that no node's chunk is split."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        node, chunk = held.column("node").to_numpy(), held.column("chunk").to_numpy()
        before = np.flatnonzero((node != node[-1]) | (chunk != chunk[-1]))
        if len(before):
            yield held.slice(0, int(before[-1]) + 1)
            held = held.slice(int(before[-1]) + 1)
    if held is not None:
        yield held


def _link_batch(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], names=["a", "b"])


def similar_rows(held: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of one node, but of different components, whose sketches agree in ``least`` or more."""
    node, chunk, component = (held.column(c).to_numpy() for c in ("node", "chunk", "component"))
    tokens = _tokens(held.column("tokens"))
    found, at, lag = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], np.arange(len(node)), 0
    while len(at):
        lag += 1
        at = at[at + lag < len(node)]
        at = at[(node[at] == node[at + lag]) & (chunk[at] == chunk[at + lag])]
        apart = at[component[at] != component[at + lag]]
        for part in range(0, len(apart), 16384):
            one = apart[part:part + 16384]
            alike = (tokens[one] == tokens[one + lag]).mean(axis=1)
            near = alike >= least
            found.append((one[near], one[near] + lag, alike[near]))
    a, b, alike = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort(-alike, kind="stable")
    return a[order], b[order], alike[order]


def common_counts(sets: list[np.ndarray], block: int = 4096) -> np.ndarray:
    """How many elements every two of the sets share."""
    sizes = [len(s) for s in sets]
    _, token, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)[uses[token] > 1]
    token = np.unique(token[uses[token] > 1], return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, block):
        part = slice(*np.searchsorted(token, [first, first + block]))
        has = np.zeros((len(sets), block), dtype=np.float32)
        has[row[part], token[part] - first] = 1
        common += has @ has.T
    return common


def _exact_links(held: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """A forest of the true links in each node, from whole shingle sets."""
    node, chunk, ids, component = (held.column(c).to_numpy() for c in ("node", "chunk", "doc_id", "component"))
    cuts = np.flatnonzero(np.diff(node, prepend=node[0] - 1).astype(bool) | np.diff(chunk, prepend=-1).astype(bool))
    sets = [np.frombuffer(s, dtype="<u8") for s in held.column("shingles").to_pylist()]
    for first, last in zip(cuts, [*cuts[1:], len(node)], strict=True):
        size = np.array([len(s) for s in sets[first:last]])
        common = common_counts(sets[first:last])
        alike = (100 * common >= percent * (size + size[:, None] - common)) & (
            component[first:last] != component[first:last, None])
        a, b = np.nonzero(np.triu(alike, 1))
        keep = spanning_links(a, b, last - first)
        yield _link_batch(ids[first:last], a[keep], b[keep])


def shared_nodes(rows: DataFrame, name: str) -> DataFrame:
    """(node, rows): the nodes with two rows or more."""
    return stored(rows.groupBy("node").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), name)


def tree_nodes(sketches: DataFrame) -> DataFrame:
    """The last nodes of all trees with two documents or more, as (node, rows, doc_id).

    They have at most ``NODE_ROWS`` rows, but for groups that all rounds couldn't part
    and nodes where each row has so few of other components to meet.  ``sketches`` has
    (doc_id, tokens) and may name the ``component`` of each document; nodes of a single
    component are then left out once they are large.
    """
    components = sketches.select("doc_id", "component") if "component" in sketches.columns else None
    sketches = sketches.select("doc_id", "tokens")
    rows, trees, found = branched(sketches, range(TREES)), TREES, None
    for turn in range(ROUNDS):
        rows = stored(rows, f"branches_{turn}")
        sizes = shared_nodes(rows, f"nodes_{turn}")
        last = turn == ROUNDS - 1
        large = sizes.where(F.col("rows") > NODE_ROWS)
        if components is not None and not large.isEmpty():
            grouped = rows.join(large, "node").join(components, "doc_id").groupBy("node", "rows", "component").count()
            others = grouped.groupBy("node", "rows").agg((F.col("rows") - F.max("count")).alias("others"))
            large = stored(others.where("others > 0"), f"mixed_nodes_{turn}")
            few = F.col("others") <= NODE_ROWS
            sizes = sizes.where(F.col("rows") <= NODE_ROWS).unionAll(large.where(F.lit(last) | few).select("node", "rows"))
            large = large.where(~few)
        elif not last:
            sizes = sizes.where(F.col("rows") <= NODE_ROWS)
        members = rows.join(sizes, "node").select("node", "rows", "doc_id")
        found = members if found is None else found.unionByName(members)
        if last or large.isEmpty():
            return stored(found, "tree_nodes")
        crowded = rows.join(large, "node", "left_semi")
        rows = branched(crowded.join(sketches, "doc_id").select("doc_id", "tokens", "node"))
        if turn < ROUNDS - 2:  # trees begun in the last round would end in the largest nodes
            again = sketches.join(crowded.select("doc_id").distinct(), "doc_id", "left_semi")
            rows = rows.unionAll(branched(again, range(trees, trees + FURTHER_TREES)))
            trees += FURTHER_TREES


def first_nodes(sketches: DataFrame) -> DataFrame:
    """(node, rows, doc_id): the nodes of a few trees after one round, whatever their size."""
    rows = stored(branched(sketches.select("doc_id", "tokens"), range(FIRST_TREES)), "first_branches")
    return rows.join(shared_nodes(rows, "first_nodes"), "node").select("node", "rows", "doc_id")


def sampled_chunks(nodes: DataFrame) -> DataFrame:
    """(node, chunk, doc_id): large nodes in chunks, with some rows in every chunk to connect them.

    Each node deals its rows anew, so two rows that one node parts meet in others.
    """
    chunks = F.ceil(F.col("rows") / NODE_ROWS)
    anchor = (chunks > 1) & (F.pmod(F.xxhash64("doc_id", "node"), F.lit(1 << 30)) < F.lit(ANCHORS * (1 << 30)) / F.col("rows"))
    return nodes.select("node", "doc_id", F.explode(
        F.when(anchor, F.sequence(F.lit(0).cast("long"), chunks - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("node", "doc_id"), chunks)))).alias("chunk"))


def crossed_chunks(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """(node, chunk, doc_id) such that any two rows of a node and of different components share a chunk.

    The rows of a large node are dealt into parts, those of its largest
    component apart from the others, and a chunk holds two parts.  Two parts of
    the largest component need no chunk, so a group that is mostly linked costs
    little more than its rows.
    """
    small = nodes.where(F.col("rows") <= NODE_ROWS).select("node", "doc_id", F.lit(0).cast("long").alias("chunk"))
    large = stored(nodes.where(F.col("rows") > NODE_ROWS).join(components, "doc_id"), "large_nodes")
    if large.isEmpty():
        return small
    sizes = large.groupBy("node", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed = (sizes.groupBy("node").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all"))
             .where("main.size < all")
             .select("node", F.col("main.component").alias("main"),
                     F.ceil(F.col("main.size") * 2 / NODE_ROWS).alias("main_parts"),
                     F.ceil((F.col("all") - F.col("main.size")) * 2 / NODE_ROWS).alias("other_parts")))
    in_main, parts = F.col("component") == F.col("main"), F.col("main_parts") + F.col("other_parts")
    draw = F.xxhash64("node", "doc_id")
    part = F.when(in_main, F.col("other_parts") + F.pmod(draw, "main_parts")).otherwise(F.pmod(draw, "other_parts"))
    partners = F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("other_parts")).otherwise(parts) - 1)
    crossed = (large.join(bounded_broadcast(stored(mixed, "mixed_nodes"), BROADCAST_IDS), "node")
               .select("node", "doc_id", parts.alias("parts"), part.alias("part"), F.explode(partners).alias("partner"))
               .where("part <> partner")
               .select("node", "doc_id", (F.least("part", "partner") * F.col("parts")
                                          + F.greatest("part", "partner")).alias("chunk")))
    return small.unionByName(crossed)


def least_agreement(percent: int) -> float:
    """What sketches of a pair at the threshold agree in, less three standard deviations."""
    share = percent / 100
    return share - 3 * np.sqrt(share * (1 - share) / TOKENS)


def by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node", "chunk").sortWithinPartitions("node", "chunk")


def strongest_pairs(nodes: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b): in each node, a forest of the most similar sketches of different components.

    ``sketches`` has (doc_id, component, tokens).
    """
    least = least_agreement(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in whole_nodes(batches):
            a, b, _ = similar_rows(held, least)
            keep = spanning_links(a, b, held.num_rows)
            yield _link_batch(held.column("doc_id").to_numpy(), a[keep], b[keep])

    rows = sampled_chunks(nodes).join(sketches, "doc_id")
    return by_node(rows.select("node", "chunk", "doc_id", "component", "tokens")).mapInArrow(
        compare, "a long, b long").distinct()


def remaining_links(nodes: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """True links (a, b) between components, from whole sets compared inside the nodes, however large.

    ``sketches`` has (doc_id, component, tokens).  Only rows with a similar
    sketch in another component get their sets, so the output and the rows
    moved grow with the documents and not with their pairs.
    """
    least = least_agreement(percent)

    def doubtful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in whole_nodes(batches):
            a, b, _ = similar_rows(held, least)
            rows = held.select(["node", "chunk", "doc_id", "component"]).take(pa.array(np.union1d(a, b).astype(np.int64)))
            yield from rows.to_batches()

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.astype("<u8").tobytes() for s in hashed_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in whole_nodes(batches):
            yield from _exact_links(held, percent)

    chunks = crossed_chunks(nodes, sketches.select("doc_id", "component"))
    rows = chunks.join(sketches, "doc_id").select("node", "chunk", "doc_id", "component", "tokens")
    rows = stored(by_node(rows).mapInArrow(doubtful, "node long, chunk long, doc_id long, component long"), "doubtful_rows")
    sets = texts_of(docs, rows.select("doc_id")).mapInArrow(to_sets, "doc_id long, shingles binary")
    return by_node(rows.join(sets, "doc_id")).mapInArrow(compare, "a long, b long").distinct()


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in ``ids``."""
    ids = stored(ids.distinct(), "wanted_ids")
    return docs.select("doc_id", "text").join(bounded_broadcast(ids, BROADCAST_IDS), "doc_id", "left_semi")


def text_shingles(text: str, words: int) -> set:
    """The exact shingles of a text; one shorter than ``words`` is a single shingle."""
    all_words = text.encode().lower().split()
    return set(zip(*(all_words[k:] for k in range(words)), strict=False)) or {tuple(all_words)}


def confirm_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are at least ``percent`` % alike."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, set()
        for batch in batches:
            good = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                text = a.as_py()
                if text != last:
                    last, known = text, text_shingles(text, words)
                other = text_shingles(b.as_py(), words)
                common = len(known & other)
                good.append(100 * common >= percent * (len(known) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    with_a = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_a.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` % or more.

    Words are white-space separated, with A-Z in lower case.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id of the group) and kept (true
    for that document) per input row.  Texts without words, NULL ones included,
    have no shingles and no links.  Rows with the same doc_id count as one
    document and should have one text; rows without doc_id have no group and
    are not kept.  Other columns are ignored.
    """
    sets = stored(shingle_sets(docs, words), "shingle_sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    # Copies have equal sketches, so grouping by them too costs nothing.
    classes = stored(filled.groupBy("key_a", "key_b", "tokens").agg(F.min("doc_id").alias("doc_id")), "set_classes")
    apart, links = classes.select("doc_id", F.col("doc_id").alias("component"), "tokens"), None
    # The strongest candidates join most of each group.  A few trees come first: they link a large group
    # once, and not again in every tree.  What all these links leave apart is compared once more, exactly.
    for turn in range(2):
        nodes = tree_nodes(apart) if turn else first_nodes(classes)
        pairs = stored(strongest_pairs(nodes, apart, percent), f"strongest_pairs_{turn}")
        found = stored(confirm_pairs(pairs, docs, words, percent), f"strongest_links_{turn}")
        links = found if links is None else links.unionAll(found)
        groups = connected_components(links).withColumnRenamed("node", "doc_id")
        apart = classes.join(groups, "doc_id", "left").select(
            "doc_id", F.coalesce("component", "doc_id").alias("component"), "tokens")
    links = links.unionAll(stored(remaining_links(nodes, apart, docs, words, percent), "remaining_links"))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    named = classes.join(groups, "doc_id", "left").select(
        F.col("key_a").alias("class_a"), F.col("key_b").alias("class_b"),
        F.coalesce("component", "doc_id").alias("component"))
    found = sets.join(named, (F.col("key_a") == F.col("class_a")) & (F.col("key_b") == F.col("class_b"))
                      & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), "left")
    group = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", group.alias("component_id"),
                        F.coalesce(F.col("doc_id") == group, F.lit(False)).alias("kept"))
