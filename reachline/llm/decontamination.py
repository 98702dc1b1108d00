"""Finding benchmark passages in training documents, even with words substituted, by spaced seeds.

A spaced seed hashes the words under the ones of a mask and ignores those under its zeros (Ma, Tromp
and Li, "PatternHunter", 2002). The masks are checked to be lossless: wherever the substitutions
fall in a window, some mask fits between them. Seeds of both sides are joined, and the words around
each hit are compared to verify it. Everything is a built-in function.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from reachline.llm.documents import (
    DOC_KEY_COLUMNS,
    with_columns_evaluated_once,
    index_sequence,
    with_doc_keys,
    text_or_empty,
)
from reachline.llm.findings import join_findings
from reachline.operators.skew import salted_join
from reachline.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20

# What a row and a word take in a hash table, besides the letters.
_ROW_BYTES, _WORD_BYTES = 128, 16


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is ``window`` words in a row, of which at most ``substitutions`` differ.

    A shorter item, down to ``shortest_item`` words, is its own window. It is seeded with
    ``short_masks``, and at most one of its words may differ.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")
    shortest_item: int = 8
    short_masks: tuple[str, ...] = ("111111", "1101011")

    def __post_init__(self):
        self._check_lossless(self.masks, self.window, self.substitutions)
        # Masks that miss nothing in the shortest item miss nothing in a longer one.
        self._check_lossless(
            self.short_masks, self.shortest_item, self.short_substitutions
        )

    def _check_lossless(
        self, masks: tuple[str, ...], length: int, substitutions: int
    ) -> None:
        placed = [
            {shift + step for step in self.steps(mask)}
            for mask in masks
            for shift in range(length - len(mask) + 1)
        ]
        for changed in combinations(range(length), substitutions):
            if not any(seed.isdisjoint(changed) for seed in placed):
                raise ValueError(
                    f"the masks {masks} miss {length} words of which {changed} differ"
                )

    @staticmethod
    def steps(mask: str) -> list[int]:
        return [step for step, bit in enumerate(mask) if bit == "1"]

    @property
    def short_substitutions(self) -> int:
        return min(self.substitutions, 1)

    @property
    def all_masks(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.masks, *self.short_masks)))

    @property
    def margin(self) -> int:
        """How many words before a seed a window that holds it can begin."""
        return self.window - min(map(len, self.all_masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``(doc_id, start, item_id, substitutions)`` for each window of a document that overlaps.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, in lower case,
    and ``start`` counts them from 0. An item shorter than a window matches whole, with at most one
    word substituted, and never if it is shorter than ``seeds.shortest_item``. Items that share a
    stretch of words, such as an instruction, are searched for it once and all reported. Null and
    empty texts match nothing, and odd rows follow ``documents``.

    A benchmark whose seeds take up to ``broadcast_bytes`` is broadcast, and the corpus is scanned
    without a shuffle. A larger one meets the corpus in a shuffle of hashes, with the same result.
    """
    index = _index(benchmark, seeds)
    window = [*DOC_KEY_COLUMNS, "doc_id", "start"]
    fewest = F.min("substitutions").alias("substitutions")
    overlaps = _match_windows(with_doc_keys(docs), index, seeds, broadcast_bytes)
    overlaps = materialize(overlaps.groupBy(*window, "item_set").agg(fewest))
    return (
        _explode_item_ids(overlaps, index)
        .groupBy(*window, "item_id")
        .agg(fewest)
        .drop(*DOC_KEY_COLUMNS)
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``(doc_id, contaminated, n_windows, item_ids)`` per document; see ``find_overlaps``."""
    rows = with_doc_keys(docs)
    index = _index(benchmark, seeds)
    found = _match_windows(rows, index, seeds, broadcast_bytes).groupBy(
        *DOC_KEY_COLUMNS
    )
    found = found.agg(
        F.size(collect_set("start")).cast("long").alias("n_windows"),
        collect_set("item_set").alias("item_sets"),
    )
    found = materialize(
        found.select(
            *DOC_KEY_COLUMNS, "n_windows", explode("item_sets").alias("item_set")
        )
    )
    found = _explode_item_ids(found, index).groupBy(*DOC_KEY_COLUMNS, "n_windows")
    found = found.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    flagged = rows.select("doc_id", *DOC_KEY_COLUMNS).join(
        materialize(found), DOC_KEY_COLUMNS, "left"
    )
    return flagged.select(
        "doc_id",
        col("n_windows").isNotNull().alias("contaminated"),
        coalesce("n_windows", lit(0)).alias("n_windows"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The rows of ``docs`` in which ``find_overlaps`` finds nothing."""
    rows = with_doc_keys(docs)
    found = (
        _match_windows(rows, _index(benchmark, seeds), seeds, broadcast_bytes)
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
    )
    return (
        join_findings(rows.select(*DOC_KEY_COLUMNS, "row"), found)
        .where("count IS NULL")
        .select("row.*")
    )


def _index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Each distinct seeded stretch, the ``items`` that hold it, and their digest ``item_set``."""
    worded = _split_into_words(benchmark.select("item_id", "text"))
    short = F.size("words") < seeds.window
    items = _explode_seeds(worded.where(~short), seeds.masks)
    items = items.unionByName(_explode_seeds(worded.where(short), seeds.short_masks))
    items = items.where(F.size("words") >= seeds.shortest_item).select(
        "seed",
        "item_id",
        _context_words(seeds).alias("expected"),
        least(F.size("words"), lit(seeds.window)).alias("length"),
    )
    # Inside a struct, a null id is collected too.
    holders = sort_array(collect_set(struct("item_id"))).alias("items")
    index = items.groupBy("seed", "expected", "length").agg(holders)
    return materialize(index.withColumn("item_set", unhex(sha2(to_json("items"), 256))))


def _explode_item_ids(found: DataFrame, index: DataFrame) -> DataFrame:
    """Repeat each row for every ``item_id`` of its ``item_set``."""
    members = materialize(index.select("item_set", inline("items")).distinct())
    return salted_join(found, members, ["item_set"])


def _match_windows(
    rows: DataFrame, index: DataFrame, seeds: SpacedSeeds, broadcast_bytes: int
) -> DataFrame:
    index = index.drop("items")
    letters = octet_length(array_join("expected", ""))
    row_bytes = letters + F.size("expected") * _WORD_BYTES + _ROW_BYTES
    size, any_short = index.agg(
        F.sum(row_bytes), F.min("length") < seeds.window
    ).first()
    masks = seeds.all_masks if any_short else seeds.masks

    worded = _split_into_words(rows.select("doc_id", *DOC_KEY_COLUMNS, "text"))
    if (size or 0) <= broadcast_bytes:
        hits = _explode_seeds(worded, masks).join(broadcast(index), "seed")
        hits = hits.withColumn("found", _context_words(seeds))
    else:
        hits = _find_hits_by_shuffle_join(worded, index, seeds, masks)
    return _verify_hits(hits.drop("words"), seeds)


def _find_hits_by_shuffle_join(
    worded: DataFrame, index: DataFrame, seeds: SpacedSeeds, masks: tuple[str, ...]
) -> DataFrame:
    """Match bare hashes first, and fetch the words around only those that the benchmark has."""
    known = materialize(index.select("seed").distinct())
    probes = _explode_seeds(worded, masks).select(*DOC_KEY_COLUMNS, "at", "seed")
    matched = salted_join(probes, known, ["seed"], "left_semi").groupBy(
        *DOC_KEY_COLUMNS
    )
    matched = materialize(matched.agg(collect_set(struct("at", "seed")).alias("hits")))
    hits = worded.join(matched, DOC_KEY_COLUMNS).select(
        "doc_id", *DOC_KEY_COLUMNS, "words", inline("hits")
    )
    hits = materialize(hits.withColumn("found", _context_words(seeds)).drop("words"))
    return salted_join(hits, index, ["seed"])


def _split_into_words(rows: DataFrame) -> DataFrame:
    words = array_remove(split(lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"), "")
    return with_columns_evaluated_once(rows, words=words).drop("text")


def _explode_seeds(worded: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """One row for each word position ``at`` and mask, with its ``seed``; null past the end."""
    words, at = col("words"), col("at")

    def seed(mask: str) -> Column:
        chosen = (get(words, at + step) for step in SpacedSeeds.steps(mask))
        return when(at + len(mask) <= F.size(words), xxhash64(lit(mask), *chosen))

    positions = worded.select("*", explode(index_sequence(F.size(words))).alias("at"))
    hashes = array(*map(seed, masks))
    return positions.select("*", explode(hashes).alias("seed")).where(
        "seed IS NOT NULL"
    )


def _context_words(seeds: SpacedSeeds) -> Column:
    """The words that any window with the seed ``at`` could cover; null outside the text."""
    steps = range(-seeds.margin, seeds.window)
    return array(*(get("words", col("at") + step) for step in steps))


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Slide a window over the two aligned stretches of each hit, and keep it where few differ."""
    differs = zip_with(
        "found", "expected", lambda one, other: (one != other).cast("int")
    )
    shifts = explode(sequence(lit(0), lit(seeds.margin))).alias("shift")
    windows = with_columns_evaluated_once(hits, differs=differs).select("*", shifts)

    # The sum is null if the window leaves either text.
    inside = F.slice("differs", col("shift") + 1, col("length"))
    substitutions = aggregate(inside, lit(0), lambda total, one: total + one)
    short = col("length") < seeds.window
    allowed = when(short, seeds.short_substitutions).otherwise(seeds.substitutions)
    start = (col("at") - seeds.margin + col("shift")).alias("start")
    windows = windows.withColumn("substitutions", substitutions)
    close = windows.where(col("substitutions") <= allowed)
    return close.select("doc_id", *DOC_KEY_COLUMNS, start, "item_set", "substitutions")
