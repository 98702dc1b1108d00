"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from reachline.operators.frames import literal_table

type Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc_key text_key words lines kept rule bad count hash start starts fingerprint first seed"
    " at spans kind size shard slot rank axis_0 ids n_words n_removed doomed item_id _salt _slice"
).split()


def make_random_text(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate random text whose word sequence is unique to the seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas ou vé der an sul pi the".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def make_edge_case_docs() -> list[Doc]:
    """Return documents with null, empty, blank or very long text, null ids, and duplicate ids, texts and rows."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        (9003, "Word"),
        (9004, "ÀB  çD e f \U0001f600\r\n\n日本語 \x00 x\x1cy "),
        (9005, make_random_text(9005, 60_000)),
        (9006, make_random_text(9006, 80)),
        (9006, make_random_text(9006, 80)),
        (9006, make_random_text(9007, 80)),
        (9008, make_random_text(9006, 80)),
        (None, make_random_text(9006, 80)),
        (None, make_random_text(9009, 80)),
        (None, None),
        (-(2**63), make_random_text(9010, 70)),
    ]


def make_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to test name collisions."""
    df = literal_table(spark, docs, "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def place(doc: Doc) -> tuple:
    """Return the sort key for the documented order: by id, nulls last, then by Spark's hash of the text."""
    doc_id, text = doc
    return (
        doc_id is None,
        doc_id or 0,
        xxh64_intdigest((text or "").encode(), 42) ^ 2**63,
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
