"""Removal of repeated runs of lines, found by winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(SIGMOD 2003). The least line hash in every window of ``min_run`` lines is a fingerprint, so two
equal runs of that length always share one. Positions with the same fingerprint are extended both
ways, and a run is deleted wherever it is not the first of its kind. The default window is one line,
so every line is a fingerprint and no repeat is too short to be found.

Positions are never paired. Equal extensions meet in an aggregate, so a footer in a third of the
corpus costs no more than other lines. Everything is a built-in function, and a text is shuffled at
most once, if it may have to be rewritten.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reachline.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE,
    with_columns_evaluated_once,
    index_sequence,
    with_doc_keys,
)
from reachline.llm.findings import join_findings
from reachline.operators.skew import salted_join
from reachline.sources.scratch import materialize

MIN_RUN_LINES = 1


def dedup_lines(docs: DataFrame, min_run: int = MIN_RUN_LINES) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)`` per document, without its later repeated runs.

    A line goes if it lies in a run of at least ``min_run`` lines that also starts in an earlier
    document, or earlier in the same one; by default, only the first copy of each line stays. Lines
    end at ``\\n`` and compare by a 64-bit hash, without surrounding white space. Blank lines
    neither count towards a run nor interrupt it, and go only from inside one. Odd rows follow
    ``documents``; a null or empty text has no lines and comes back as it is.
    """
    rewritten = _remove_duplicate_runs(docs, min_run)
    return rewritten.select(
        "doc_id", col("row.text").alias("text"), "n_lines", "n_removed"
    )


def drop_repeated_lines(docs: DataFrame, min_run: int = MIN_RUN_LINES) -> DataFrame:
    """The rows of ``docs`` with the texts of ``dedup_lines``, but for those it left blank."""
    emptied = (col("n_removed") > 0) & (btrim("row.text", lit(WHITESPACE)) == "")
    return _remove_duplicate_runs(docs, min_run).where(~emptied).select("row.*")


def _remove_duplicate_runs(docs: DataFrame, min_run: int) -> DataFrame:
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    rows = with_doc_keys(docs)
    positions = materialize(_select_fingerprints(rows, min_run))
    doomed = _find_duplicate_lines(
        _extend_to_runs(_filter_shared_fingerprints(positions), min_run)
    )

    lines = col("lines")
    doomed_lines = col("doomed")
    rows = join_findings(rows.select("doc_id", "row", *DOC_KEY_COLUMNS), doomed)
    text = col("row.text").cast("string")
    rows = with_columns_evaluated_once(
        rows, lines=when(text != "", split(text, "\n")).otherwise(array())
    )
    kept = transform(
        array_except(index_sequence(size(lines)), doomed_lines), lambda n: lines[n]
    )
    rows = with_columns_evaluated_once(
        rows, text=when(doomed_lines.isNull(), text).otherwise(array_join(kept, "\n"))
    )
    return rows.select(
        "doc_id",
        col("row").withField("text", col("text")).alias("row"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(doomed_lines), lit(0)).cast("long").alias("n_removed"),
    )


def _base_run_lengths(min_run: int) -> list[int]:
    """The lengths of run that chain into all longer ones. Only a pair can enclose blank lines."""
    return [1, 2] if min_run == 1 else [min_run]


def _select_fingerprints(rows: DataFrame, min_run: int) -> DataFrame:
    """Each window minimum, with the numbers and hashes of the lines within reach ``around`` it."""

    def hashed(line: Column, number: Column) -> Column:
        content = btrim(line, lit(WHITESPACE))
        described = struct(number.alias("number"), xxhash64(content).alias("hash"))
        return when(content != "", described)

    rows = with_columns_evaluated_once(
        rows, lines=array_compact(transform(split("text", "\n"), hashed))
    )
    lines = col("lines")
    longest = max(_base_run_lengths(min_run))

    def least(start: Column) -> Column:
        places = [start + step for step in range(min_run)]
        ranked = [
            struct(lines[at]["hash"].alias("hash"), at.alias("at")) for at in places
        ]
        return array_min(array(*ranked))["at"]

    def with_surroundings(at: Column) -> Column:
        reach = array(*(get(lines, at + step) for step in range(1 - longest, longest)))
        fingerprint = lines[at]["hash"].alias("fingerprint")
        return struct(fingerprint, array_compact(reach).alias("around"))

    minima = array_distinct(transform(index_sequence(size(lines) - min_run + 1), least))
    return rows.select(*DOC_KEY_COLUMNS, inline(transform(minima, with_surroundings)))


def _filter_shared_fingerprints(positions: DataFrame) -> DataFrame:
    """The positions whose fingerprint was also selected somewhere else."""
    repeated = (
        positions.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    repeated = _hint_shuffle_hash(materialize(repeated))
    return salted_join(positions, repeated, ["fingerprint"], "left_semi")


def _extend_to_runs(positions: DataFrame, min_run: int) -> DataFrame:
    """Grow each position to the left and right into the full runs whose minimum it is.

    Longer matches come out as chains of overlapping runs.
    """
    length = explode(lit(_base_run_lengths(min_run))).alias("length")
    start = explode(index_sequence(size("around") - col("length") + 1)).alias("start")
    runs = positions.select("*", length).select("*", start)
    runs = runs.withColumn("run", F.slice("around", col("start") + 1, "length"))
    return runs.where(array_min("run.hash") == col("fingerprint")).select(
        *DOC_KEY_COLUMNS,
        col("run.hash").alias("hashes"),
        array_min("run.number").alias("first_line"),
        array_max("run.number").alias("last_line"),
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Per document, the ``doomed`` line numbers: those of runs that first occur elsewhere."""
    place = [*DOC_KEY_COLUMNS, "first_line", "last_line"]
    firsts = (
        runs.groupBy("hashes")
        .agg(F.min(struct(*place)).alias("first"))
        .select("first.*")
    )
    later = runs.join(_hint_shuffle_hash(firsts), place, "left_anti")
    lines = later.select(
        *DOC_KEY_COLUMNS, explode(sequence("first_line", "last_line")).alias("line")
    )
    return lines.groupBy(*DOC_KEY_COLUMNS).agg(collect_set("line").alias("doomed"))


def _hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """A narrow side that grows with the corpus: never broadcast, and the other is not sorted."""
    return lookup.hint("shuffle_hash")
