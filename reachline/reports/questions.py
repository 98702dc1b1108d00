"""Answer stakeholders' plain-English questions from the star schema.

Whole-word matching maps a question to a subject (a filter on fact rows, optionally limited to one
tier) and at most one breakdown. Each answer includes both, so the reader can see how the question
was parsed. A question with any out-of-vocabulary word gets an empty answer rather than a guess,
since that word may be a negation or a filter. The fact table counts people, not e-mails, so
questions about e-mail counts are also unsupported.
"""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reachline.functions.statuses import IS_EXCLUDED, IS_FAILED, IS_LOST
from reachline.model.checkpoints import Checkpoint, Reason
from reachline.operators.frames import aggregate, literal_table
from reachline.transforms.star import IS_KNOWN, Star


class VocabularyTerm(NamedTuple):
    """A vocabulary entry: its display name, keyword regex and SQL expression."""

    name: str
    keywords: str
    sql: str


# Terms are tried in order and the first match is used, so specific terms come first.
SUBJECTS = (
    VocabularyTerm(
        "opted out",
        "opt(ed)?[ -]?outs?|unsubscribe[ds]?",
        f"reason_key = {Reason.OPTED_OUT}",
    ),
    VocabularyTerm(
        "bounced", "bounce[ds]?|undeliver(ed|able)", f"reason_key = {Reason.BOUNCED}"
    ),
    VocabularyTerm("clicked", "click(ed|s)?", "event_status = 'CLICKED'"),
    VocabularyTerm("opened", "open(ed|s)?", "event_status = 'OPENED'"),
    VocabularyTerm(
        "excluded", "excluded?|exclusions?|filtered( out)?|ineligible", IS_EXCLUDED
    ),
    VocabularyTerm("failed", "fail(ed|ures?)?", IS_FAILED),
    VocabularyTerm("lost", "los(e|t|s|ses|ing)|drop(ped|s)?([ -]?outs?)?", IS_LOST),
    VocabularyTerm(
        "in the funnel", "(reach(ed)? )?(each|every) (stage|step|checkpoint)", "true"
    ),
    VocabularyTerm("reached", "reach(ed)?|delivered", "event_status = 'REACHED'"),
    VocabularyTerm(
        "send-ready",
        "(send[ -])?ready|eligible",
        f"checkpoint_key = {Checkpoint.SUPPRESSION} AND event_status = 'PASSED'",
    ),
    VocabularyTerm(
        "in a journey", "journeys?", f"checkpoint_key = {Checkpoint.JOURNEY}"
    ),
    VocabularyTerm(
        "sent to",
        "sen[dt]|e?mailed|contacted",
        f"checkpoint_key = {Checkpoint.ATTEMPT}",
    ),
    VocabularyTerm(
        "in the audience",
        "audience|enter(ed)?|start(ed)?|in (the|our) funnel",
        f"checkpoint_key = {Checkpoint.ENTRY}",
    ),
)
BREAKDOWNS = (
    VocabularyTerm("reason", "reasons?|why|causes?", "reason_description"),
    VocabularyTerm("team", "teams?|own(s|ers?)?|responsible", "responsible_party"),
    VocabularyTerm("specialty", "specialt(y|ies)", "specialty"),
    VocabularyTerm("tier", "tiers?", "hcp_tier"),
    VocabularyTerm("state", "states?", "license_state"),
    VocabularyTerm("institution", "institutions?|hospitals?", "institution_name"),
    VocabularyTerm("brand", "brands?", "brand_id"),
    VocabularyTerm("business unit", "business units?", "business_unit_id"),
    VocabularyTerm(
        "checkpoint", "checkpoints?|stages?|steps?|where", "checkpoint_name"
    ),
)
TOTAL = VocabularyTerm("total", "total|overall", "'all'")

_TIER_PATTERN = re.compile(r"\btier[ -]?([0-9])\b")

# Words that do not affect the meaning of a question.
_STOP_WORDS = frozenset(
    """a all an and are at been by count did do does each every for from funnel has have hcp hcps
    how in is it main many me most number of our people per providers show subscribers the there
    they to top was we were what which who""".split()
)


def interpret(question: str) -> tuple[VocabularyTerm, VocabularyTerm] | None:
    """Parse a question into a subject and breakdown; return None unless it parses completely."""
    text = re.sub(r"\ban email\b", "", question.lower().replace("e-mail", "email"))
    tiers = _TIER_PATTERN.findall(text)
    text = _TIER_PATTERN.sub("", text)
    subject = _find_first_matching_term(SUBJECTS, text)
    if subject is None or len(tiers) > 1:
        return None
    for tier in tiers:
        tier_predicate = f"({subject.sql}) AND hcp_tier = 'Tier{tier}'"
        subject = subject._replace(
            name=f"{subject.name}, Tier{tier}", sql=tier_predicate
        )
    breakdown = _find_first_matching_term(BREAKDOWNS, text) or TOTAL
    unmatched = re.sub(rf"\b({subject.keywords}|{breakdown.keywords})\b", "", text)
    return (
        (subject, breakdown)
        if _STOP_WORDS.issuperset(re.findall(r"\w+", unmatched))
        else None
    )


def answer_questions(star: Star, questions: Iterable[str]) -> DataFrame:
    """Count known ``hcps`` and ``fact_rows`` per question and group, largest ``hcps`` first.

    All questions are answered in one pass over the fact table.
    """
    parsed_questions = {question: interpret(question) for question in questions}
    question_table = literal_table(
        star.subscribers.sparkSession,
        [
            (question, *_get_term_names(terms))
            for question, terms in parsed_questions.items()
        ],
        "question string, subject string, breakdown string",
    )
    term_pairs = sorted(set(filter(None, parsed_questions.values()))) or [
        (SUBJECTS[-1], TOTAL)
    ]
    structs = ", ".join(
        f"struct('{subject.name}' AS subject, '{breakdown.name}' AS breakdown,"
        f" {breakdown.sql} AS label, {subject.sql} AS applies)"
        for subject, breakdown in term_pairs
    )
    facts = star.labels.attach(star.counts_by_subscriber())
    answers = aggregate(
        facts.selectExpr(
            "subscriber_sk", "row_count", f"inline(array({structs}))"
        ).where("applies"),
        ["subject", "breakdown", "label"],
        hcps=f"count(DISTINCT if({IS_KNOWN}, subscriber_sk, NULL))",
        fact_rows="sum(row_count)",
    )
    default_count = "if(subject IS NULL, NULL, 0)"
    return (
        question_table.join(answers, ["subject", "breakdown"], "left")
        .selectExpr(
            *question_table.columns,
            "label",
            f"coalesce(hcps, {default_count}) AS hcps",
            f"coalesce(fact_rows, {default_count}) AS fact_rows",
        )
        .orderBy("question", desc("hcps"), "label")
    )


def _get_term_names(
    terms: tuple[VocabularyTerm, VocabularyTerm] | None,
) -> list[str | None]:
    return [term.name for term in terms] if terms else [None, None]


def _find_first_matching_term(
    terms: Sequence[VocabularyTerm], text: str
) -> VocabularyTerm | None:
    return next(
        (term for term in terms if re.search(rf"\b({term.keywords})\b", text)), None
    )
