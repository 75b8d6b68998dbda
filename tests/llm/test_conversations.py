"""Test conversation repair against exhaustive and row-by-row reference searches. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from millrace.llm.block_tables import (
    MUST_DELETE,
    START,
    TRUNCATED,
    BlockTables,
    EditCosts,
)
from millrace.llm.conversations import repair_conversations, transcript_digests
from tests.llm import plain
from tests.support import assert_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHEAP_INSERTS = EditCosts(rerole=2, delete=2, insert=1, truncated=1)


def brute_force_repair(symbols, costs: EditCosts) -> tuple[int, str]:
    """Find the cheapest valid edit script by trying every row edit with every short insertion run in every gap."""
    insertions = [
        (len(roles) * costs.insert, "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    options = [insertions]
    for symbol in symbols:
        penalty = costs.truncated * (symbol >= TRUNCATED)
        keep_edits = [
            (penalty, "K", "suax"[symbol % TRUNCATED]),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
        options += [
            [(costs.delete, "D", ""), *(keep_edits if symbol != MUST_DELETE else [])],
            insertions,
        ]
    scripts = (tuple(zip(*script)) for script in product(*options))
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(edit_costs), "".join(ops))
        for edit_costs, ops, roles in scripts
        if is_valid("".join(roles))
    )


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS, EditCosts(0, 0, 1, 0)])
def test_block_tables_find_lexicographically_first_min_cost_script(costs):
    tables = BlockTables(costs, block_length=2)
    rng = random.Random(0)
    sequences = [
        *product(range(9)),
        *product(range(9), repeat=2),
        *(rng.choices(range(9), k=3) for _ in range(12)),
    ]
    for symbols in sequences:
        bounds = np.array([0, len(symbols)])
        (actual,) = tables.trace(
            np.array(symbols), bounds, [START], [BlockTables.FINAL], [True]
        )
        assert actual[:2] == brute_force_repair(symbols, costs)


def test_rejects_settings_with_unbounded_table_size():
    with pytest.raises(ValueError, match="too large"):
        BlockTables(block_length=7)
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def chat(conv_id, n_rows: int) -> list[tuple]:
    rng, rows = random.Random(f"{conv_id}"), []
    for turn in range(n_rows):
        role = rng.choice(
            ["system", "tool", "user", "agent", *[("user", "assistant")[turn % 2]] * 9]
        )
        text = rng.choice(
            [
                "",
                " \n",
                "Again.",
                "cut",
                f"cut {turn}",
                *[f"Turn {turn}{rng.choice('.!?')} "] * 12,
            ]
        )
        rows += [
            (conv_id, turn - turn % rng.choice([1, 1, 1, 2]), role, text)
        ] * rng.choice([0, 2, *[1] * 14])
    return rows


def assert_repaired(spark, rows, costs=EditCosts(), **kwargs) -> None:
    turns_df = plain.with_conflicting_columns(
        plain.create_dataframe(spark, rows, SCHEMA)
    ).selectExpr("*", "0 AS serial", "0 AS chunk")
    result = repair_conversations(turns_df, costs, **kwargs)
    rows_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(row)
    expected = {
        conv_id: plain.repaired(conv_rows, costs)
        for conv_id, conv_rows in rows_by_conv.items()
    }
    assert_rows(
        result.report(),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    assert_rows(
        result.turns(),
        [
            (conv_id, position, *row)
            for conv_id, (_, turns) in expected.items()
            for position, row in enumerate(turns)
        ],
    )
    assert_rows(
        transcript_digests(result.turns()),
        [
            (conv_id, plain.transcript_digest(turns))
            for conv_id, (_, turns) in expected.items()
            if turns
        ],
    )


@pytest.mark.parametrize(
    ("costs", "rows_per_chunk", "block_length"),
    [(EditCosts(), 4096, 4), (EditCosts(), 7, 3), (CHEAP_INSERTS, 10, 4)],
)
def test_repairs_are_independent_of_chunk_boundaries(
    spark, costs, rows_per_chunk, block_length
):
    rows = [
        row for conv_id in range(150) for row in chat(conv_id, conv_id % 14)
    ] + chat(77_000, 900)
    assert_repaired(
        spark, rows, costs, rows_per_chunk=rows_per_chunk, block_length=block_length
    )


@pytest.mark.parametrize("rows_per_chunk", [1, 4096])
def test_edge_case_rows(spark, rows_per_chunk):
    rows = [
        *(
            (None, None, role, text)
            for role, text in [
                (None, None),
                ("user", "Who?"),
                ("", "Me."),
                (None, "Me."),
            ]
        ),
        (1, None, "assistant", "No turn."),
        (1, 5, "user", "b."),
        (1, 5, "user", "a."),
        (1, 9, "Assistant", "Ends in a no-break space. "),
        (2, 0, "system", "Rules."),
        (2, 1, "user", "long " * 1_000_000 + "end?"),
        (2, 2, "assistant", "kept although it is cut"),
        (3, 0, "user", "\x0b\x0c"),
        *[(4, 0, "user", "One row many times over.")] * 30,
        (5, -(2**62), "user", "Far"),
        (5, 2**62, "😀", "apart!"),
    ]
    assert_repaired(spark, rows, rows_per_chunk=rows_per_chunk)


def test_empty_input(spark):
    assert_repaired(spark, [])
