"""Tests that the documented query list stays in sync with the code."""

import re
from pathlib import Path

from staymart.queries import QUERIES


def test_every_query_is_listed_with_its_docstring():
    markdown = (
        (Path(__file__).parents[1] / "docs" / "queries.md")
        .read_text()
        .partition("## Streams")[0]
    )
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert documented_queries == {
        name: query.__doc__ for name, query in QUERIES.items()
    }
