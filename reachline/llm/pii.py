"""PII detection using fixed formats, plus further identifiers bootstrapped from their context.

Email addresses, IP addresses, card numbers and phone numbers that pass validation are the seeds.
The words adjacent to them are context patterns, which form a bipartite graph with identifier-like
tokens. Confidence is propagated iteratively over this graph: a pattern is scored by the tokens it
extracts, and a token by its best pattern (Agichtein and Gravano, "Snowball", 2000). For example,
"reach me at" can be learned from email addresses and then detect an account name that matches no
format. Generic phrases like "of the", which mostly precede ordinary words, are filtered out by
their frequency in the whole corpus.

Only built-in Spark functions are used, and only mentions are shuffled, never full texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    inline,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reachline.llm.documents import (
    DOC_KEY_COLUMNS,
    with_columns_evaluated_once,
    index_sequence,
    with_doc_keys,
)
from reachline.operators.frames import aggregate
from reachline.operators.skew import HotKeys, salted_join
from reachline.sources.scratch import materialize

LEARNED_KIND = "identifier"

# Regexes by format, in span output order. Lookbehinds and possessive quantifiers do not change the
# matches; they keep the search linear and avoid stack overflows on long runs of letters or digits.
FORMAT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# A token of six or more characters with a digit or an @, which a context pattern may flag as PII.
_CANDIDATE_PATTERN = r"(?<![\w.@/+-])(?=[A-Za-z_./+-]*+[0-9@])[\w.@/+-]{5,}\w"

_PATTERNS_BY_KIND = FORMAT_PATTERNS | {LEARNED_KIND: _CANDIDATE_PATTERN}
_NON_LETTER_PATTERN = r"\P{L}+"
_CONTEXT_CHARACTERS = 80
_MAX_BROADCAST_PHRASES = 1_000_000


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a context pattern, and limits on confidence propagation.

    A pattern's confidence is the total score of its distinct tokens divided by (token count + 1),
    so the default requires at least three seeds. Its specificity is the fraction of its phrase's
    occurrences that are adjacent to such a token. A learned token scores ``decay`` times the
    confidence of its best pattern.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_specificity: float = 0.1
    decay: float = 0.95


def find_pii(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``(doc_id, spans)`` per document, where a span is ``(kind, start, end, confidence)``.

    Offsets are in code points, and the end is exclusive. Spans are ordered by kind, as in
    ``FORMAT_PATTERNS`` with "identifier" last, and then by start. Each format is matched
    independently, leftmost first and without overlap, and matches that fail validation are dropped.
    Learned spans never overlap format spans. ``known`` can supply extra seeds in a ``value``
    column, such as account numbers on file. Edge cases follow the rules in ``documents``, so a null
    or empty text has no spans.
    """
    df = with_doc_keys(docs)
    joined_df = df.select("doc_id", *DOC_KEY_COLUMNS).join(
        _find_spans(df, known, settings), DOC_KEY_COLUMNS, "left"
    )
    return joined_df.select("doc_id", coalesce("spans", array()).alias("spans"))


def _find_spans(
    df: DataFrame, known: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    mentions = materialize(_extract_mentions(df))
    format_mentions = mentions.where(col("kind") != LEARNED_KIND).withColumn(
        "confidence", lit(1.0)
    )
    seeds = format_mentions.select("token")
    if known is not None:
        seeds = seeds.union(known.select(xxhash64(col("value").cast("string"))))
    seeds = materialize(seeds.distinct().withColumn("confidence", lit(1.0)))
    scores = _propagate_confidence(
        _build_pattern_graph(df, mentions, settings), seeds, settings
    )
    learned_mentions = salted_join(
        mentions.where(col("kind") == LEARNED_KIND), scores, ["token"]
    )

    rank = array_position(lit(list(_PATTERNS_BY_KIND)), col("kind")).alias("rank")
    span = struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = sort_array(collect_list(struct(rank, span)))["span"]
    return materialize(
        format_mentions.unionByName(learned_mentions)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sorted_spans.alias("spans"))
    )


def _extract_mentions(df: DataFrame) -> DataFrame:
    """Extract valid format matches and candidates that do not overlap them, with their context."""

    def extract_matches(kind: str, pattern: str) -> Column:
        values = regexp_extract_all("text", lit(pattern), 0).alias("values")
        return struct(
            lit(kind).alias("kind"), values, split("text", pattern).alias("gaps")
        )

    def build_mention(value: Column, index: Column) -> Column:
        before = col("gaps")[index]
        after = col("gaps")[index + 1]
        return struct(
            index.alias("number"),
            xxhash64(value).alias("token"),
            F.length(value).alias("length"),
            F.length(before).alias("gap"),
            _is_valid_match(col("kind"), value).alias("valid"),
            right(before, lit(_CONTEXT_CHARACTERS)).alias("before"),
            left(after, lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    search_df = df.where(col("text").rlike("[0-9@]"))
    search_df = search_df.select(
        *DOC_KEY_COLUMNS,
        inline(
            array(*map(extract_matches, _PATTERNS_BY_KIND, _PATTERNS_BY_KIND.values()))
        ),
    )
    matches = search_df.select(
        *DOC_KEY_COLUMNS, "kind", inline(transform("values", build_mention))
    ).distinct()

    # Spark does not return match offsets, so derive them as a running sum of match and gap lengths.
    def cumulative_window(
        *order_by: Column | str, partition_by: tuple[str, ...] = ()
    ) -> Window:
        window = Window.partitionBy(*DOC_KEY_COLUMNS, *partition_by).orderBy(*order_by)
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    end = F.sum(col("gap") + col("length")).over(
        cumulative_window("number", partition_by=("kind",))
    )
    spans = matches.repartition(*DOC_KEY_COLUMNS).withColumn("end", end).where("valid")
    spans = spans.withColumn("start", col("end") - col("length"))

    is_format_match = col("kind") != LEARNED_KIND
    max_previous_end = F.max(when(is_format_match, col("end"))).over(
        cumulative_window("start")
    )
    next_start = F.min(when(is_format_match, col("start"))).over(
        cumulative_window(desc("start"))
    )
    overlaps = coalesce(
        (max_previous_end > col("start")) | (next_start < col("end")), lit(False)
    )
    mentions = spans.withColumn("clear", is_format_match | ~overlaps).where("clear")
    return mentions.select(
        *DOC_KEY_COLUMNS, "kind", "start", "end", "token", "before", "after"
    )


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), luhn_term)
    passes_luhn = F.aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return (
        when(kind == "ip", value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & passes_luhn)
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _words(text: Column) -> Column:
    return array_remove(split(lower(text), _NON_LETTER_PATTERN), "")


def _hash_phrases(words: Column, *slices: tuple[Column, int]) -> list[Column]:
    """Hash each ``(start, length)`` slice of ``words``; out-of-bounds slices yield null."""
    return [
        when(
            (start >= 0) & (start + length <= size(words)),
            xxhash64(*(get(words, start + offset) for offset in range(length))),
        )
        for start, length in slices
    ]


def _build_pattern_graph(
    df: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build ``(pattern, token)`` edges. A pattern is one or two words on one side of a mention."""
    tokenized_df = with_columns_evaluated_once(
        mentions, left=_words(col("before")), right=_words(col("after"))
    )
    phrases = array(
        *_hash_phrases(col("left"), (size("left") - 1, 1), (size("left") - 2, 2)),
        *_hash_phrases(col("right"), (lit(0), 1), (lit(0), 2)),
    )
    occurrences = tokenized_df.select(
        "token", posexplode(phrases).alias("side", "phrase")
    ).dropna()
    occurrences = occurrences.withColumn("pattern", xxhash64("side", "phrase"))
    edges = materialize(occurrences.groupBy("pattern", "phrase", "token").count())

    # Prune patterns with too few tokens to reach min_confidence even if all of them were seeds.
    patterns = aggregate(
        edges, ["pattern", "phrase"], hits="sum(count)", tokens="count(*)"
    )
    patterns = materialize(
        patterns.where(f"tokens / (tokens + 1) >= {settings.min_confidence}")
    )
    pattern_counts = patterns.join(
        _count_phrases(df, patterns.select("phrase")), "phrase"
    )
    specific_patterns = pattern_counts.where(
        col("hits") >= settings.min_specificity * col("count")
    )
    filtered_edges = salted_join(
        edges,
        materialize(specific_patterns.select("pattern")),
        ["pattern"],
        "left_semi",
    )
    return materialize(filtered_edges.select("pattern", "token"))


def _count_phrases(df: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Return corpus-wide ``(phrase, count)`` rows for ``target_phrases``, and possibly others."""
    tokenized_df = with_columns_evaluated_once(
        df.select("text"), words=_words(col("text"))
    )
    positions = tokenized_df.select(
        "words", explode(index_sequence(size("words"))).alias("at")
    )
    phrases = array(*_hash_phrases(col("words"), (col("at"), 1), (col("at"), 2)))
    phrases = positions.select(explode(phrases).alias("phrase"))
    if target_phrases.count() <= _MAX_BROADCAST_PHRASES:
        phrases = phrases.join(broadcast(target_phrases), "phrase", "left_semi")
    return phrases.groupBy("phrase").count()


def _propagate_confidence(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return ``(token, confidence)`` for the seeds and all tokens extracted by trusted patterns."""
    hot_keys = {
        join_key: HotKeys.of(edges, [join_key]) for join_key in ("token", "pattern")
    }
    scores = seeds
    for _ in range(settings.iterations):
        scored_edges = salted_join(edges, scores, ["token"], "left", hot_keys["token"])
        # Decimal sums are order-independent, so the trusted patterns are the same on every run.
        total_confidence = F.sum(col("confidence").cast("decimal(7, 6)")).cast("double")
        patterns = scored_edges.groupBy("pattern").agg(
            (total_confidence / (count("*") + 1)).alias("trust")
        )
        trusted_patterns = materialize(
            patterns.where(col("trust") >= settings.min_confidence)
        )
        if trusted_patterns.isEmpty():
            break
        trusted_edges = salted_join(
            edges, trusted_patterns, ["pattern"], hot=hot_keys["pattern"]
        )
        candidate_scores = trusted_edges.select(
            "token", (settings.decay * col("trust")).alias("confidence")
        )
        max_scores = aggregate(
            candidate_scores.union(seeds), ["token"], confidence="max(confidence)"
        )
        scores = materialize(max_scores)
    return scores
