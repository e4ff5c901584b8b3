import re
from pathlib import Path

import pytest

from orderflow.cli import main
from orderflow.plans.registry import all_queries
from tests.builders import utc
from tests.compare import collect_sorted_tuples


def test_lists_every_query_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented == list(all_queries())


def test_rejects_unsupported_query_argument():
    with pytest.raises(SystemExit, match="takes no --day"):
        main(["query", "orders_by_channel", "anywhere", "--day", "2025-01-01"])
