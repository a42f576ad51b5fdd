"""Groups of documents with nearly the same text, by a size-aware join of their sets of word sequences.

Two sets link when their Jaccard similarity is high enough. Small sets are joined by subsets: two similar sets share
two of the first few elements in a common order, so every pair of those is a key. For large sets that would be too many
keys; they are joined by inverted lists of single elements. The size that separates them is the one that costs least.

Lists can be long where many documents are near copies of each other. No list is expanded into all its pairs: each
document is first compared with one other per list, which joins nearly all such documents into one group, and after
that only with documents of other groups.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.shared import mapped, new_folder, staged, write_file, written
from playledger.llm.textbatch import mix, sequence_hashes, slices, words

SEQUENCE = 5
#: Least similarity, in percent.
SIMILAR = 80
#: A set's smallest hashes; for larger sets they are a random sample that any similar set shares for the most part.
SKETCH = 64
#: Two similar sets miss each other with at most this probability; only sets above the sketch's size can.
MISSED = 1e-10
#: Elements in more sketches than this are common, however many documents there are.
COMMON = 32
#: So many documents are compared with one other by the same task.
COMPARED = 256
#: Into so many parts the members of one list and group are dealt before they are compared with other groups.
PARTS = 256
#: Sets meet by size: a band's largest set has so many times the elements of its smallest, a little more than similar sets can.
BAND = 1.001 * 100 / SIMILAR


def shingle_sets(hashes: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's 5-word sequences; fewer words are one sequence, no words none."""
    sequences = sequence_hashes(hashes, SEQUENCE)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= SEQUENCE:
            yield np.unique(sequences[a : b - SEQUENCE + 1])
        else:
            yield sequence_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the whole set, and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                sets = list(shingle_sets(*words(some["text"])))
                columns = [
                    some["doc_id"],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                    pa.array([x[:SKETCH].view(np.int64) for x in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "sketch"])

    return _plain(docs).mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _needed(n: int) -> int:
    """Elements that a set of ``n`` shares with any similar set."""
    return -(-SIMILAR * n // 100)


def subset_count(n: int) -> int:
    """Keys of a small set: the pairs of its first elements."""
    first = n - _needed(n) + 2
    return first * (first - 1) // 2 if _needed(n) < n or n >= 4 else 0


def cheapest_boundary(sizes: dict[int, int], list_length: float) -> int:
    """The largest size of small sets for which subsets and lists together make the fewest keys and comparisons.

    ``sizes`` counts the sets of each size up to the sketch's, beyond which elements are unknown, and
    ``list_length`` is the mean length of a list: what a set's key costs in comparisons.
    """
    largest = SKETCH * SIMILAR // 100

    def cost(boundary: int) -> float:
        subsets = sum(n * subset_count(size) for size, n in sizes.items() if size * SIMILAR <= boundary * 100)
        return subsets + sum(n * (size - _needed(size) + 1) * list_length for size, n in sizes.items() if size > boundary)

    return min(range(largest + 1), key=cost)


class CommonElements:
    """The common elements of a collection, in sorted files that workers map into memory; so their number has no limit."""

    _mapped: dict[str, np.ndarray] = {}

    def __init__(self, elements: DataFrame):
        folder = new_folder(elements.sparkSession, "common")

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # unsigned and signed order differ, so the files are sorted and found by signed numbers
            sizes, path = [], f"{folder}/{uuid.uuid4().hex}"
            first = None

            def chunks() -> Iterator[bytes]:
                nonlocal first
                for batch in (x for x in batches if x.num_rows):
                    found = batch["element"].to_numpy()
                    first = int(found[0]) if first is None else first
                    sizes.append(len(found))
                    yield found.tobytes()

            write_file(path, chunks())
            if sizes:
                yield pa.RecordBatch.from_pydict({"first": [first], "n": [sum(sizes)], "path": [path]}, pa.schema([("first", pa.int64()), ("n", pa.int64()), ("path", pa.string())]))

        ordered = elements.select("element").repartitionByRange("element").sortWithinPartitions("element")
        self.files = sorted((x.first, x.n, x.path) for x in ordered.mapInArrow(write, "first long, n long, path string").collect())

    def among(self, elements: np.ndarray) -> np.ndarray:
        """Which of the elements are common."""
        found, elements = np.zeros(len(elements), bool), elements.view(np.int64)
        file = np.searchsorted([x[0] for x in self.files], elements, "right") - 1
        for k in np.unique(file[file >= 0]):
            _, n, path = self.files[k]
            if path not in self._mapped:
                self._mapped[path] = mapped(path, "<i8", n)
            some, common = np.flatnonzero(file == k), self._mapped[path]
            found[some] = common[np.minimum(np.searchsorted(common, elements[some]), n - 1)] == elements[some]
        return found


def first_elements(elements: np.ndarray, often: np.ndarray, many: int) -> np.ndarray:
    """The first of sorted ``elements`` in the order that all sets share: by hash, but common ones last."""
    return np.concatenate([elements[~often], elements[often]])[:many]


Keys = tuple[np.ndarray, np.ndarray]


def set_keys(sketch: np.ndarray, n: int, often: np.ndarray, boundary: int) -> Keys | None:
    """The keys of one set; two similar sets share one. None if they can't be told from the sketch alone.

    ``often`` tells which elements of the sketch are common.
    With each key comes its place: how many elements of the set come before it and so, if this is the first key
    that two sets share, aren't in both. It is 0 where only a sample of them is known.
    """
    if n < 4:  # only an equal set is similar
        return sketch[:0], np.empty(0, np.int64)
    spare = n - _needed(n)  # elements that a similar set may lack
    keys, places = [], []
    if n * SIMILAR <= boundary * 100:
        first = first_elements(sketch, often, spare + 2)
        a, b = np.triu_indices(len(first), 1)
        keys.append(mix(mix(np.minimum(first[a], first[b])) + np.maximum(first[a], first[b])))
        places.append(b - 1)
    if n > SKETCH:
        rare = sketch[~often]
        # a similar set differs by a quarter of this one at most; if that is all among the rare elements, each
        # of them is shared with the remaining probability
        apart = (100 / SIMILAR - 1) * len(sketch) / max(1, len(rare))
        many = math.ceil(math.log(MISSED) / math.log(apart)) if apart < 1 else n
        if many > len(rare):
            return None
        keys.append(rare[:many])
        places.append(np.zeros(many, np.int64))
    elif n > boundary:
        keys.append(first_elements(sketch, often, spare + 1))
        places.append(np.arange(len(keys[-1])))
    return np.concatenate(keys), np.concatenate(places)


def _own_share(often: np.ndarray) -> float:
    """Share of the elements that aren't common; the text that others were copied from has fewest among them."""
    return 1 - float(often.mean()) if len(often) else 1.0


def _with_common(sets: list[np.ndarray], common: CommonElements) -> list[np.ndarray]:
    """For each set, which of its elements are common."""
    return np.split(common.among(np.concatenate([np.empty(0, np.uint64), *sets])), np.cumsum([len(x) for x in sets])[:-1]) if sets else []


def _key_rows(ids: np.ndarray, sizes: np.ndarray, own: list[float], keys: list[Keys | None]) -> pa.RecordBatch:
    """A row per key; a set without known keys has one that is null."""
    none = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    known = [none if x is None else x for x in keys]
    many = [len(x) for x, _ in known]
    every, places = (np.concatenate([empty[:0], *(x[k] for x in known)]) for k, empty in enumerate(none))
    unknown = np.repeat([x is None for x in keys], many).astype(bool)
    columns = [pa.array(every.view(np.int64), mask=unknown), *map(pa.array, (np.repeat(ids, many), np.repeat(sizes, many), places, np.repeat(own, many)))]
    return pa.RecordBatch.from_arrays(columns, ["key", "id", "n", "place", "own"])


def common_elements(elements: DataFrame) -> tuple[DataFrame, float]:
    """The elements that occur more than COMMON times, and how many rows an element shares with on average."""
    counts = staged(elements.groupBy("element").count().where("count > 1"))
    total, squares = counts.agg(F.sum("count"), F.sum(F.least("count", F.lit(COMMON)) * F.col("count"))).first()
    return counts.where(F.col("count") > COMMON).select("element"), (squares or 0) / (total or 1)


def _sketch_list(column: pa.Array) -> list[np.ndarray]:
    return [] if not len(column) else np.split(column.flatten().to_numpy().view(np.uint64), np.cumsum(column.value_lengths().to_numpy())[:-1])


def _mostly_common(sets: DataFrame, common: CommonElements) -> DataFrame:
    """doc_id of the sets whose keys can't be told from their sketches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _sketch_list(batch["sketch"])
            unknown = [set_keys(x, n, often, 0) is None for x, n, often in zip(sketches, batch["n"].to_pylist(), _with_common(sketches, common))]
            yield pa.RecordBatch.from_arrays([batch["id"].filter(pa.array(unknown, pa.bool_()))], ["doc_id"])

    return sets.select("id", "n", "sketch").mapInArrow(find, "doc_id long")


def _whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, elements) of the documents with these ids."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                sets = pa.array([x.view(np.int64) for x in shingle_sets(*words(some["text"]))], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([some["doc_id"], sets], ["id", "elements"])

    return _plain(docs).join(ids, "doc_id", "left_semi").mapInArrow(whole, "id long, elements array<long>")


def _keyed(sets: DataFrame, docs: DataFrame, common: CommonElements, boundary: int) -> DataFrame:
    """(key, id, n, place, own) for every key of every set."""

    def from_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, n = _sketch_list(batch["sketch"]), batch["n"].to_numpy()
            often = _with_common(sketches, common)
            keys = [set_keys(x, size, y, boundary) for x, size, y in zip(sketches, n.tolist(), often)]
            yield _key_rows(batch["id"].to_numpy(), n, list(map(_own_share, often)), keys)

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                whole = list(shingle_sets(*words(some["text"])))
                often = _with_common(whole, common)
                keys = [first_elements(x, y, len(x) - _needed(len(x)) + 1) for x, y in zip(whole, often)]
                sizes = np.array([len(x) for x in whole], np.int64)
                yield _key_rows(some["doc_id"].to_numpy(), sizes, list(map(_own_share, often)), [(x, np.arange(len(x))) for x in keys])

    fields = "key long, id long, n long, place long, own double"
    keys = written(sets.select("id", "n", "sketch").mapInArrow(from_sketches, fields), "keys")
    mostly_common = keys.where("key is null").select(F.col("id").alias("doc_id"))
    more = _plain(docs).join(mostly_common, "doc_id", "left_semi").mapInArrow(from_texts, fields)
    return keys.where("key is not null").union(written(more, "keys"))


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose whole sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    sets = written(_whole_sets(docs, ids), "sets")
    sets = sets.dropDuplicates(["id"]) if _repeats(sets) else sets

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, of = None, None
        for batch in batches:
            keep = []
            for a, part, b, y in zip(batch["a"].to_pylist(), batch["part"].to_pylist(), batch["b"].to_pylist(), batch["elements"]):
                y = y.values.to_numpy().view(np.uint64)
                if b is None:
                    x, of = y.copy(), (a, part)
                keep.append(b is not None and of == (a, part) and _alike(x, y))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # The set that many are compared with goes once to each of its parts, ahead of the others.
    oriented = pairs.select("a", "b").union(pairs.select("b", "a")).groupBy("a").count()
    first, second = (oriented.select(F.col("a").alias(k), F.col("count").alias(f"n_{k}")) for k in "ab")
    met = pairs.join(first, "a").join(second, "b").withColumn("many", F.greatest("n_a", "n_b"))
    often = F.col("n_a") >= F.col("n_b")
    met = met.select(F.when(often, F.col("a")).otherwise(F.col("b")).alias("a"), F.when(often, F.col("b")).otherwise(F.col("a")).alias("b"), "many")
    met = staged(met.select("a", F.pmod(F.xxhash64("b"), F.ceil(F.col("many") / COMPARED)).alias("part"), "b"))
    heads = met.select("a", "part").distinct().join(sets.withColumnRenamed("id", "a"), "a").select("a", "part", F.lit(None).cast("long").alias("b"), "elements")
    others = met.join(sets.withColumnRenamed("id", "b"), "b").select("a", "part", "b", "elements")
    found = heads.union(others).repartition("a", "part").sortWithinPartitions("a", "part", "b").mapInArrow(check, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _alike(x: np.ndarray, y: np.ndarray) -> bool:
    small, large = (x, y) if len(x) < len(y) else (y, x)
    both = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    return 100 * both >= SIMILAR * (len(x) + len(y) - both)


def _repeats(sets: DataFrame) -> bool:
    return not sets.groupBy("id").count().where("count > 1").isEmpty()


def _can_link(n: str, place: str, m: str, other_place: str) -> Column:
    """Whether sets of ``n`` and ``m`` elements whose first shared key has these places can be similar enough."""
    most = F.least(F.col(n) - F.col(place), F.col(m) - F.col(other_place))
    return most * (100 + SIMILAR) >= (F.col(n) + F.col(m)) * SIMILAR


def _by_size(keys: DataFrame) -> DataFrame:
    """Each key once for the band of the set's size and once, as a guest, for the next: similar sets meet in the larger one's."""
    band = F.floor(F.log("n") / F.lit(math.log(BAND)))
    last = F.floor(F.log("largest") / F.lit(math.log(BAND)))
    guest = F.explode(F.when(band < last, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    both = keys.select("key", "id", "n", "place", "own", guest.alias("guest"))
    return both.withColumn("key", F.xxhash64("key", band + F.col("guest").cast("long")))


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id that it reaches."""
    edges = staged(links.union(links.select("b", "a")).toDF("id", "other").distinct())
    labels = staged(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    total = None
    while total != (total := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]):  # labels only ever fall
        near = edges.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        nearer = labels.join(near, "id").select("id", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        labels = staged(nearer.join(jump, "next").select("id", F.least("next", "further").alias("component")))
    return labels


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """The group of near copies that each row of ``docs`` belongs to.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that is reached over links, its own included.
    Texts without words link with nothing. A null doc_id belongs to the group of equal sets, if another one has an id.
    Rows that repeat a doc_id with other texts are each grouped by their own text.
    """
    rows = written(_sketches(docs), "sketches")
    full = rows.where("n_shingles > 0 and doc_id is not null")
    sets = full.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles")).alias("s"), F.min("sketch").alias("sketch"))
    sets = staged(sets.select("digest", F.col("s.doc_id").alias("id"), F.col("s.n_shingles").alias("n"), "sketch"))

    often, list_length = common_elements(sets.select(F.explode("sketch").alias("element")))
    # sketches hold only small hashes; texts that are mostly common show which others are common too
    more, _ = common_elements(_whole_sets(docs, _mostly_common(sets, CommonElements(often))).select(F.explode("elements").alias("element")))
    common = CommonElements(often.union(more).distinct())
    sizes = dict(sets.where(F.col("n") <= SKETCH).groupBy("n").count().collect())
    boundary = cheapest_boundary(sizes, list_length)

    keys = _keyed(sets, docs, common, boundary)
    shared = keys.groupBy("key").agg(F.min("n").alias("least"), F.max("n").alias("largest"), F.count("*").alias("many")).where("many > 1")
    # the smallest set of the list that is large enough bears the latest place
    keys = keys.join(shared.drop("many"), "key").withColumn("other", F.greatest("least", F.ceil(F.col("n") * SIMILAR / 100)))
    keys = keys.withColumn("no_place", F.lit(0)).where(_can_link("n", "place", "other", "no_place"))
    keys = _by_size(written(keys.select("key", "id", "n", "place", "own", "largest"), "shared"))
    centre = F.min(F.when(~F.col("guest"), F.struct("own", "id", "n", "place")))  # guests meet each other in their own band
    lists = keys.groupBy("key").agg(centre.alias("centre"), F.count("*").alias("many")).where("many > 1 and centre is not null")
    keys = written(keys.join(lists, "key").select("key", "id", "n", "place", "guest", "centre"), "lists")
    stars = keys.where("id <> centre.id").where(_can_link("n", "place", "centre.n", "centre.place"))
    stars = staged(stars.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct())
    links = staged(_similar(stars, docs))

    groups = components(links)
    grouped = keys.join(groups, "id", "left").select("key", "id", "n", "place", "guest", F.coalesce("component", "id").alias("component"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    chunks = grouped.join(mixed, "key", "left_semi").groupBy("key", "component", "guest", F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part"))
    bounds = F.min("n").alias("n"), F.max(F.col("n") - F.col("place")).alias("most")
    chunks = staged(chunks.agg(F.collect_list(F.struct("id", "n", "place")).alias("members"), *bounds))
    a, b = (chunks.select("key", F.col("component").alias(f"c{x}"), F.col("guest").alias(f"guest_{x}"), F.col("n").alias(f"n_{x}"), F.col("most").alias(f"most_{x}"), F.col("members").alias(x)) for x in "ab")
    some_can_link = F.least("most_a", "most_b") * (100 + SIMILAR) >= (F.col("n_a") + F.col("n_b")) * SIMILAR
    across = a.join(b, "key").where("ca < cb and not (guest_a and guest_b)").where(some_can_link).select("b", F.explode("a").alias("a")).select("a", F.explode("b").alias("b"))
    across = across.where(_can_link("a.n", "a.place", "b.n", "b.place")).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
    across = staged(across.distinct().join(stars, ["a", "b"], "left_anti"))
    groups = components(links.union(_similar(across, docs)))

    found = sets.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return rows.join(found, "digest", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id; rows without a doc_id all stay."""
    others = near_copy_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
