"""Tests for managing an installation's lifecycle through the CLI."""

import json

from hazeline.cli import main
from hazeline.streaming.spells import AlertIncidents
from tests.rows import values


def test_list_command_prints_each_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("city_cards") for line in lines)
    assert all(line.endswith(".") for line in lines)
