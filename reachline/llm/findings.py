"""Joining what was found about some documents back to a corpus, leaving the other texts in place.

A plain join would shuffle every text in order to change a few. Here the keys of the findings are
folded into a Bloom filter of bounded size, in which a key sets a few bits of one 64-bit word
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Only the rows
that pass it go through the exact join. Everything is a built-in function.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from reachline.llm.documents import DOC_KEY_COLUMNS, with_columns_evaluated_once
from reachline.sources.scratch import materialize

BLOOM_FILTER_WORDS = 2**21

# At this load about one row in 200 passes the filter without having a finding.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# From this load on, most rows would pass.
_MAX_KEYS_PER_WORD = 32


def join_findings(
    rows: DataFrame, findings: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """The left join on ``KEY`` of wide ``rows`` to narrow ``findings``, which have one row per key.

    ``findings`` is computed once and ``rows`` is read twice. At most ``filter_words`` words are
    broadcast. If the findings would fill them, all rows are joined instead, with the same result.
    """
    findings = materialize(findings)
    count = findings.count()
    # The findings grow with the corpus, so they are never broadcast, and texts are never sorted.
    lookup = findings.hint("shuffle_hash")
    if count > filter_words * _MAX_KEYS_PER_WORD:
        return rows.join(lookup, DOC_KEY_COLUMNS, "left")

    word = pmod(
        xxhash64(*DOC_KEY_COLUMNS), lit(min(count // _KEYS_PER_WORD + 1, filter_words))
    )
    places = (
        f"int(xxhash64({salt}, {', '.join(DOC_KEY_COLUMNS)}) & 63)"
        for salt in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {place})" for place in places))
    bloom = broadcast(
        findings.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )

    probes = with_columns_evaluated_once(rows, _home=word, _mask=mask)
    passes = expr("_home = _word AND (_bits & _mask) = _mask")
    suspects = probes.join(bloom, passes, "left_semi").select(*rows.columns)
    cleared = probes.join(bloom, passes, "left_anti").select(*rows.columns)
    return suspects.join(lookup, DOC_KEY_COLUMNS, "left").unionByName(
        cleared, allowMissingColumns=True
    )
