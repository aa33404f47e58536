"""Test that corpus queries are exposed as CLI commands."""

from shelfline.llm import queries
from shelfline.llm.__main__ import build_parser


def test_command_resolves_to_query():
    args = build_parser().parse_args(
        ["near-duplicates", "--data-dir", "in", "--output", "out"]
    )
    assert (args.query, args.data_dir, args.output) == (
        queries.near_duplicates,
        "in",
        "out",
    )
