"""Near duplicates: documents whose word shingles have a Jaccard similarity at or above a limit.

1. Each document's set of shingles becomes a SuperMinHash signature: every shingle visits the
   places of the signature in an order of its own with ranks 0, 1, 2, ..., and a place keeps the
   least rank and fraction. Once every place is filled below the next rank, the rest is skipped.
2. Documents with equal sets form classes; only the smallest doc_id of a class goes on.
3. Signatures are cut into bands. Documents that share a band and whose signatures agree in at
   least ``ROUGH`` of their places are joined into rough clusters, by union-find.
4. Inside each cluster links are confirmed on the full sets. A member is compared with those not
   reached yet only, so a group of n near copies needs about n comparisons, not all pairs.
5. Confirmed links are joined into components by union-find.

Clusters above ``UNIT_DOCUMENTS`` are split. All parts hold the same few pivots; members that no
part connects with the cluster's main component then meet every other part.

At a similarity of exactly 0.8 a link shares no band with a probability of 5e-5, and less above.

Defined cases: words are runs of characters other than ASCII white space, with A-Z in lower
case. A document of fewer words than a shingle has its whole sequence as its one shingle. Null
texts and texts without words are linked with nothing. Rows that repeat a doc_id count as one
document if their sets are equal, else as linked. A row with a null doc_id stands alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from effortlens.llm.byte_text import Texts, byte_hashes, mixed, span_hashes, text_blocks
from effortlens.llm.components import components, stars
from effortlens.llm.staging import staged

#: Places of a signature: a prime, so that steps of any width visit all of them.
PLACES = 127
BANDS, BAND_PLACES = 25, 5
#: Signature agreement from which documents of one band share a rough cluster; a link of
#: similarity 0.8 agrees in less with a probability of 1e-7.
ROUGH = 0.6
#: Members of a cluster that are compared in one piece, and pivots that all pieces share.
UNIT_DOCUMENTS, PIVOTS = 4000, 16
#: Rows of one band value whose signatures are compared; a larger group is one cluster.
BAND_ROWS = 20_000
#: Rows or documents in one task.
TASK_ROWS, TASK_DOCUMENTS = 200_000, 4000

_FRACTION = np.uint64(40)


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Per text, the ascending 64-bit hashes of its distinct shingles."""
    texts = texts.lowered()
    starts, ends, first = texts.words()
    hashes = byte_hashes(texts.data, starts, ends)
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    before = np.cumsum(shingles) - shingles
    begins = np.arange(shingles.sum()) + np.repeat(first[:-1] - before, shingles)
    found = span_hashes(hashes, begins, np.minimum(begins + words, np.repeat(first[1:], shingles)))
    return [np.unique(found[a : a + n]) for a, n in zip(before, shingles)]


def superminhash(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PLACES`` values per set; two rows agree in a place as often as the sets overlap."""
    sizes = np.array([len(s) for s in sets])
    values = np.full((len(sets), PLACES), np.uint64(2**64 - 1))
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    place = (mixed(elements) % np.uint64(PLACES)).astype(np.int64)
    step = 1 + (mixed(elements + np.uint64(1)) % np.uint64(PLACES - 1)).astype(np.int64)
    for rank in range(PLACES):
        fraction = mixed(elements ^ mixed(np.array([rank + 2], np.uint64))) >> np.uint64(64 - int(_FRACTION))
        np.minimum.at(values.reshape(-1), owner * PLACES + place, fraction + (np.uint64(rank) << _FRACTION))
        full = values.max(axis=1) < np.uint64(rank + 1) << _FRACTION
        going = ~full[owner]
        if not going.any():
            break
        elements, owner, step = elements[going], owner[going], step[going]
        place = (place[going] + step) % PLACES
    return values


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, two hashes of its whole set, band values and a short signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                sets = shingle_sets(texts, words)
                values = superminhash(sets)
                cuts = (np.arange(len(sets))[:, None] * PLACES + np.arange(BANDS) * BAND_PLACES).ravel()
                bands = span_hashes(mixed(values.ravel()), cuts, cuts + BAND_PLACES) + np.tile(np.arange(BANDS, dtype=np.uint64), len(sets))
                ends = np.arange(len(sets) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mixed(~s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(ends * BANDS, pa.array(mixed(bands).view(np.int64))),
                        pa.array([row.tobytes() for row in mixed(values).astype(np.uint8)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
                )

    return _columns(documents).mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def _columns(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _star_table(first: list[int], second: list[int]) -> pa.Table:
    ids, roots = stars(first, second)
    return pa.table({"id": pa.array(ids, pa.int64()), "root": pa.array(roots, pa.int64())})


def _rough_links(table: pa.Table) -> pa.Table:
    """Stars of the documents that share a band value and agree in ``ROUGH`` of their signatures."""
    table = table.sort_by([("band", "ascending"), ("doc_id", "ascending")])
    bands, ids = table.column("band").to_numpy(), table.column("doc_id").to_numpy()
    rows = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, PLACES)
    first: list[int] = []
    second: list[int] = []
    bounds = np.flatnonzero(np.append(True, np.append(bands[1:] != bands[:-1], True)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        rest, reached = np.arange(a + 1, b), [a]
        while len(rest) and reached:
            member = reached.pop()
            # Two unlike places show the same byte once in 256.
            alike = (rows[rest] == rows[member]).sum(axis=1) >= PLACES * (ROUGH + (1 - ROUGH) / 256)
            found = rest[alike].tolist()
            first += [int(ids[member])] * len(found)
            second += ids[found].tolist()
            reached += found
            rest = rest[~alike]
            if not reached and len(rest):
                reached, rest = [int(rest[0])], rest[1:]
    return _star_table(first, second)


def linked_pairs(sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever sets of similarity ``percent`` or more connect."""
    sizes = np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(int(terms.max(initial=0)) + 1, bool)
    first: list[int] = []
    second: list[int] = []
    rest = np.arange(1, len(sets))
    rest_terms, rest_owner = terms[ends[0] :], np.repeat(np.arange(len(rest)), sizes[rest])
    reached = [0]
    while len(rest):
        member = reached.pop()
        own = terms[ends[member] - sizes[member] : ends[member]]
        marked[own] = True
        shared = np.bincount(rest_owner[marked[rest_terms]], minlength=len(rest))
        marked[own] = False
        alike = 100 * shared >= percent * (sizes[rest] + sizes[member] - shared)
        found = rest[alike].tolist()
        first += [member] * len(found)
        second += found
        reached += found
        gone = alike
        if not reached and not alike.all():
            start = int(np.flatnonzero(~alike)[0])
            reached, gone = [int(rest[start])], alike.copy()
            gone[start] = True
        if gone.any():
            stay = ~gone[rest_owner]
            rest_terms = rest_terms[stay]
            rest_owner = (np.cumsum(~gone) - 1)[rest_owner[stay]]
            rest = rest[~gone]
    return first, second


def _confirmed(members: DataFrame, sized: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links among ``members`` (doc_id, unit); units of one task are read together."""
    tasks = max(sized.sparkSession.sparkContext.defaultParallelism, math.ceil(members.count() / TASK_DOCUMENTS))

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("unit", "ascending"), ("doc_id", "ascending")])
        sets = [s for _, texts in text_blocks(table.column("text")) for s in shingle_sets(texts, words)]
        units, ids = table.column("unit").to_numpy(), table.column("doc_id").to_numpy()
        first: list[int] = []
        second: list[int] = []
        bounds = np.flatnonzero(np.append(True, np.append(units[1:] != units[:-1], True)))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            one, other = linked_pairs(sets[a:b], percent)
            first += ids[a:b][one].tolist()
            second += ids[a:b][other].tolist()
        return _star_table(first, second)

    # Members grow with the corpus, so they are never broadcast, small as they may be here.
    texts = sized.join(members.withColumnRenamed("doc_id", "member").hint("merge"), F.col("doc_id") == F.col("member"))
    return texts.select("doc_id", "text", "unit", F.pmod("unit", F.lit(tasks)).alias("task")).groupBy("task").applyInArrow(confirm, "id long, root long")


def near_duplicate_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id reachable), kept."""
    columns = _columns(documents)
    signed = staged(signatures(columns, words), "signatures")
    # One row per distinct set, that of its smallest doc_id.
    first = F.min(F.struct("doc_id", "bands", "signature")).alias("first")
    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles").agg(first)
    classes = staged(classes.select("set_a", "set_b", "n_shingles", "first.*"), "classes")

    rows = classes.select("doc_id", F.explode("bands").alias("band"))
    groups = rows.groupBy("band").agg(F.count("*").alias("band_rows"), F.min("doc_id").alias("least")).filter("band_rows > 1")
    shared = staged(rows.join(groups, "band"), "shared-bands")
    tasks = max(columns.sparkSession.sparkContext.defaultParallelism, math.ceil(shared.count() / TASK_ROWS))
    compared = shared.filter(F.col("band_rows") <= BAND_ROWS).join(classes.select("doc_id", "signature"), "doc_id")
    compared = compared.select("doc_id", "band", "signature", F.pmod("band", F.lit(tasks)).alias("task")).groupBy("task").applyInArrow(_rough_links, "id long, root long")
    whole = shared.filter((F.col("band_rows") > BAND_ROWS) & (F.col("doc_id") > F.col("least"))).select(F.col("doc_id").alias("id"), F.col("least").alias("root"))
    hung = components(compared.union(whole))
    members = hung.union(hung.select("root", "root").distinct()).toDF("doc_id", "cluster")

    links = _cluster_links(staged(members, "clusters"), columns, words, percent)
    classes = classes.join(components(links), F.col("doc_id") == F.col("id"), "left")
    classes = classes.select("set_a", "set_b", "n_shingles", F.coalesce("root", "doc_id").alias("component"))
    found = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _cluster_links(members: DataFrame, columns: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links inside all rough clusters, given as (doc_id, cluster)."""
    part_count = F.ceil(F.count("*") / UNIT_DOCUMENTS).alias("parts")
    sizes = staged(members.groupBy("cluster").agg(part_count, F.min("doc_id").alias("pivot")).filter("parts > 1"), "large-clusters")
    if sizes.isEmpty():
        return _confirmed(members.withColumnRenamed("cluster", "unit"), columns, words, percent)
    placed = members.join(sizes, "cluster", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))))
    unit = F.xxhash64("cluster", "part").alias("unit")
    small = placed.select("doc_id", unit)
    large = placed.filter("parts > 1")
    # Pivots: of each large cluster the documents with the smallest hashes, about PIVOTS of them.
    share = F.lit(float(PIVOTS)) / (F.col("parts") * UNIT_DOCUMENTS)
    is_pivot = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < share * (1 << 30)) | (F.col("doc_id") == F.col("pivot"))
    everywhere = large.filter(is_pivot).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    links = staged(_confirmed(small.union(everywhere.select("doc_id", unit)).distinct(), columns, words, percent), "links")
    # A link that was missed has an end outside its cluster's largest component so far.
    labelled = staged(large.join(components(links), F.col("doc_id") == F.col("id"), "left").withColumn("label", F.coalesce("root", "doc_id")), "labels")
    main = labelled.groupBy("cluster", "label").count().groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    stray = labelled.join(main, "cluster").filter("label <> main").select("cluster", "doc_id", "parts")
    groups = stray.groupBy("cluster").agg(F.ceil(F.count("*") / UNIT_DOCUMENTS).alias("groups"))
    met = F.xxhash64("cluster", "part", "group").alias("unit")
    number = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    all_parts = labelled.select("cluster", "doc_id", "part").join(groups, "cluster").withColumn("group", number("groups")).select("doc_id", met)
    strays = stray.join(groups, "cluster").withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("groups"))).withColumn("part", number("parts"))
    return links.union(_confirmed(all_parts.union(strays.select("doc_id", met)).distinct(), columns, words, percent))


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with the smallest doc_id of each component, all columns unchanged."""
    dropped = near_duplicate_components(documents, words, percent).filter("not kept").select(F.col("doc_id").alias("dropped_id")).distinct().hint("merge")
    return documents.join(dropped, documents["doc_id"].eqNullSafe(dropped["dropped_id"]), "left_anti")
