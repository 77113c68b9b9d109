"""Normalize free-text job titles to a small set of standard titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    get,
    lit,
    lower,
    split,
    try_element_at,
)

from loanrisk.functions.numeric import nested_literal
from loanrisk.functions.parsing import parse_text
from loanrisk.schema import UNKNOWN

# Maps keywords to standard titles. Later keywords take precedence.
STANDARD_TITLES = {
    "manager": "Manager",
    "driver": "Driver",
    "teacher": "Teacher",
    "owner": "Owner",
    "nurse": "Nurse",
    "rn": "Nurse",
    "engineer": "Engineer",
    "analyst": "Analyst",
    "director": "Director",
    "supervisor": "Supervisor",
    "admin": "Administrator",
    "assistant": "Assistant",
    "sales": "Sales",
    "accountant": "Accountant",
    "police": "Police Officer",
    "developer": "Developer",
    "programmer": "Developer",
}

_WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"


def standard_title(
    title: Column, standards: dict[str, str] = STANDARD_TITLES
) -> Column:
    """Return the standard title for the highest-priority keyword among the title's words.

    Unmatched titles are unchanged, and missing titles become 'Unknown'. The title is tokenized
    once, which avoids a separate regex match per keyword.
    """
    keywords_by_priority = nested_literal(list(reversed(standards)), "array<string>")
    matches = array_intersect(
        keywords_by_priority, split(lower(title), _WORD_SEPARATOR)
    )
    mapped_title = try_element_at(
        nested_literal(standards, "map<string,string>"), get(matches, 0)
    )
    return coalesce(mapped_title, parse_text(title), lit(UNKNOWN))
