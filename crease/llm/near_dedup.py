"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each document becomes the set of its distinct shingles (runs of five words), and two
documents are linked when their sets share at least three quarters of their union.

1. Documents with equal sets collapse into one class, however many copies there are.
2. Each class gets a signature of 60 symbols of 16 bits. The signature is split into 12
   chunks of 5 symbols. Two signatures that differ in at most 23 symbols have, by the
   pigeonhole principle, a chunk with at most one wrong symbol. So each chunk is indexed
   five times, each time without one symbol, and such pairs always meet under a key.
   Sets at exactly the similarity bound fail to meet with a chance of about 6 in a million.
3. Under each key everyone is first compared with one centre, on the full sets.
4. Only documents that are not yet connected are compared with each other. A key's documents
   are dealt into blocks of bounded size and each two blocks meet in one task, which compares
   the full sets and returns links only. So neither a large group of copies nor one of
   documents just under the bound ever yields all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import connected_components, kept_in_worker, map_batches, rows_with_ids, store

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
CHUNKS, CHUNK_SYMBOLS = 12, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Signatures further apart than this can't belong to similar sets (chance under 1 in a million).
MAX_DISTANCE = 33
#: Documents and shingles in a block, on average.
BLOCK_ROWS, BLOCK_SHINGLES = 2_000, 1_000_000
#: Distinct words whose hashes a worker remembers; beyond it, it starts anew.
REMEMBERED_WORDS = 500_000

_MULTIPLIERS = np.random.default_rng(20240229).integers(0, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known = kept_in_worker("word hashes", _WordHashes)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = _mix(total + hashes[i : i + n])
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The 16-bit symbols of the smallest hash under each of the permutations."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 2048):
        least = np.minimum(least, (hashes[i : i + 2048, None] * _MULTIPLIERS).min(axis=0))
    return (_mix(least) >> np.uint64(48)).astype("<u2")


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            hashes = shingle_set(text.as_py())
            rows.append((
                len(hashes), int(hashes.sum(dtype=np.uint64).view(np.int64)),
                int(_mix(hashes ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)),
                signature(hashes).tobytes() if len(hashes) else None,
            ))
        n, f1, f2, sig = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(f1, pa.int64()), pa.array(f2, pa.int64()), pa.array(sig, pa.binary())],
            ["id", "n", "f1", "f2", "sig"],
        )


def _chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """The keys of signatures: each chunk without each of its symbols in turn."""
    keys = np.empty((len(symbols), CHUNKS, CHUNK_SYMBOLS), np.uint64)
    for gap in range(CHUNK_SYMBOLS):
        rest = np.ascontiguousarray(np.delete(symbols, gap, axis=2)).view("<u8")[..., 0]
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(gap + 1)
        keys[:, :, gap] = _mix(_mix(rest) + place * np.uint64(0xD1342543DE82EF95))
    return keys.reshape(-1, SYMBOLS).view(np.int64)


def _symbols(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(-1, CHUNKS, CHUNK_SYMBOLS)


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and key."""
    for batch in batches:
        if not batch.num_rows:
            continue
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(_chunk_keys(_symbols(batch.column(2))).reshape(-1)),
                pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), SYMBOLS)),
                pa.array(np.repeat(batch.column(1).to_numpy(zero_copy_only=False), SYMBOLS)),
            ],
            ["key", "id", "n"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "hashes"])


def _hashes(scalar: pa.Scalar) -> np.ndarray:
    return np.frombuffer(scalar.as_buffer(), np.uint64)


def _are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets reach the similarity bound."""
    for batch in batches:
        x, y = (map(_hashes, batch.column(i)) for i in (2, 3))
        keep = list(map(_are_similar, x, y))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures differ in at most MAX_DISTANCE symbols."""
    for batch in batches:
        if batch.num_rows:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, SYMBOLS) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((x != y).sum(axis=1) <= MAX_DISTANCE))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, which the first three columns name; they come one after another."""
    held, tile = [], None
    for batch in batches:
        names = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        first = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]).any(axis=1)])) if len(names) else names
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(names)]):
            if held and tile != tuple(names[a]):
                yield pa.Table.from_batches(held)
                held = []
            tile = tuple(names[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _links_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the documents of each tile as all its similar pairs do.

    A pair is compared only under the first key that it shares, and only while the links
    found so far do not connect it.
    """
    for tile in _tiles(batches):
        key, one, two = (tile.column(i)[0].as_py() for i in range(3))
        ids, component, block, n = (tile.column(name).to_numpy().copy() for name in ("id", "component", "block", "n"))
        symbols, sets = _symbols(tile.column("sig")), tile.column("hashes")
        place = int((_chunk_keys(symbols[:1])[0] == key).argmax())
        links = []
        for i in range(len(ids) - 1):
            able = component[i + 1 :] != component[i]
            able &= 100 * np.minimum(n[i + 1 :], n[i]) >= SIMILARITY_PERCENT * np.maximum(n[i + 1 :], n[i])
            if one != two:
                able &= block[i + 1 :] != block[i]
            others = np.flatnonzero(able) + i + 1
            equal = symbols[others] == symbols[i]
            right = equal.sum(axis=2)
            chunk = (right >= CHUNK_SYMBOLS - 1).argmax(axis=1)
            first = chunk * CHUNK_SYMBOLS + equal[np.arange(len(others)), chunk].argmin(axis=1)
            own = _hashes(sets[i])
            for j in others[(first == place) & (right.sum(axis=1) >= SYMBOLS - MAX_DISTANCE)].tolist():
                if component[j] != component[i] and _are_similar(own, _hashes(sets[j])):
                    links.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*links)], ["a", "b"])


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    first = table.select(F.col("id").alias("a"), F.col(column).alias("x"))
    second = table.select(F.col("id").alias("b"), F.col(column).alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y")


def _confirm(pairs: DataFrame, signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough, stored."""
    near = store(map_batches(_with_both(pairs, signatures, "sig"), _near_signatures, "a long, b long"), "near-pairs")
    return store(map_batches(_with_both(near, sets, "hashes"), _similar, "a long, b long"), "similar-pairs")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its group of near duplicates.

    Returns the id, n_shingles (size of the shingle set), component_id (smallest id reachable
    over links, itself included) and kept (the id is its component_id). Documents with a null,
    empty or blank text have no shingles and stay alone; so do rows whose id is null, whose
    component_id is null and which are kept. Rows that repeat an id are one document. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    features = store(map_batches(texts, _features, "id long, n long, f1 long, f2 long, sig binary"), "minhash")
    known = features.where("n > 0 and id is not null")
    classes = store(known.groupBy("f1", "f2", "n").agg(F.min("id").alias("rep")), "set-classes")
    signatures = store(
        known.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"]).select("id", "n", "sig"),
        "signatures",
    )

    keys = map_batches(signatures, _index_keys, "key long, id long, n long")
    shared = keys.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    shared = store(shared.select("key", "centre"), "shared-keys")
    buckets = store(keys.join(shared, "key"), "buckets")
    stars = store(buckets.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), "stars")
    met = rows_with_ids(texts, buckets.select(F.col("id").alias("_wanted")).distinct(), "id").dropDuplicates(["id"])
    sets = store(map_batches(met, _full_sets, "id long, hashes binary"), "shingle-sets")
    links = _confirm(stars, signatures, sets)
    components = store(connected_components(links), "components")

    labelled = buckets.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("component")
    )
    labelled = store(labelled, "labelled")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    mixed = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), blocks.alias("blocks"))
    open_rows = store(labelled.join(store(mixed.where("x < y").select("key", "blocks"), "mixed-keys"), "key"), "open-buckets")
    tiles = open_rows.withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    tiles = tiles.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).join(signatures.select("id", "sig"), "id")
    tiles = tiles.join(sets, "id").select(
        "key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "id", "component", "n", "sig", "hashes"
    )
    tiles = tiles.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two")
    more = store(map_batches(tiles, _links_in_tiles, "a long, b long"), "further-links")
    if not more.isEmpty():
        components = store(connected_components(links.union(more)), "components")

    groups = classes.join(components.withColumnRenamed("node", "rep"), "rep", "left")
    groups = store(groups.select("f1", "f2", "n", F.coalesce("component", "rep").alias("group")), "groups")
    found = features.join(groups, ["f1", "f2", "n"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("group", "id"))
    return found.select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
