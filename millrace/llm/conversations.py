"""Detect defects in logged conversations and repair their role order at minimum edit cost.

A row is *blank* if it contains only ASCII whitespace, otherwise a *duplicate* if an earlier row in its
conversation has the same role and text, otherwise *truncated* if its last non-whitespace character is not
``.``, ``!`` or ``?``. A repair keeps (K), deletes (D) or relabels the role of (R) each row, and may insert (I)
empty turns. It deletes all blank and duplicate rows. ``block_tables`` defines the valid role orders and
which repair is chosen.

A conversation does not have to fit in one task. Rows are sorted once and stored in *chunks* of a few thousand;
a *stretch* is the rows of one conversation within one chunk. Stretches at chunk boundaries are summarised,
each conversation's summaries are combined (hierarchically if there are many), and each stretch's edits are
then traced independently. Only a one-byte symbol per row is sent to Python, and the stored text is not reshuffled.

Rows are ordered by turn (nulls first), then by role and text. A role is identified by its first character.
A null role or text is treated as empty, and rows with a null conv_id form one conversation. A repeated row is a
duplicate. Other columns are ignored, and empty input produces empty results.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql import columns, literal
from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.block_tables import (
    BLOCK_LENGTH,
    MUST_DELETE,
    ROLE_INITIALS,
    START,
    TRUNCATED,
    BlockTables,
    EditCosts,
)
from millrace.llm.frames import to_record_batch, settle, store_bucketed
from millrace.llm.text_sql import NON_WHITESPACE
from millrace.runtime import arrow_schema, broadcast_model

ROWS_PER_CHUNK = 4096
DEFECT_TYPES = ("blank", "duplicate", "truncated")

_MIN_FAN_IN = 10
_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_VALID_ROLE_PAIRS = "('su', 'ua', 'au')"
_ENTRY_SCHEMA = "first_row bigint, state int, vector int, is_last boolean"
_TRACE_SCHEMA = "cost bigint, edits string, roles string"
_CONVERSATION_WINDOW = "OVER (PARTITION BY conv_id ORDER BY first_row)"


def _store_ordered_chunks(turns: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Sort the rows, assign an increasing ``serial`` and a ``chunk``, and store them bucketed by group of chunks."""
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
    )
    # Range boundaries are sampled to the driver, so partition on only a prefix of the text.
    partitioned_df = rows.repartitionByRange(
        n_partitions, "conv_id", "turn", "role", F.expr("substr(binary(text), 1, 32)")
    )
    numbered_df = partitioned_df.sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    ).selectExpr(
        "*",
        "monotonically_increasing_id() AS serial",
        "unhex(sha2(text, 256)) AS digest",
        f"NOT text RLIKE {literal(NON_WHITESPACE)} AS is_blank",
        f"text RLIKE {literal(_SENTENCE_END_PATTERN)} AS is_finished",
    )
    # Adjacent chunks share a bucket key (``shelf``), so they are written to the same file.
    chunked_df = numbered_df.selectExpr(
        "*", f"serial DIV {rows_per_chunk} AS chunk", "chunk DIV 8 AS shelf"
    )
    return store_bucketed(chunked_df, "shelf", 2 * n_partitions)


def _stretches(rows: DataFrame) -> DataFrame:
    """Aggregate each stretch's symbols and defect counts, plus the boundary values needed to merge adjacent ones."""
    first_occurrences = rows.groupBy("conv_id", "role", "digest").agg(
        *columns(serial="min(serial)", is_original="TRUE")
    )
    defect_expr = """CASE WHEN is_blank THEN 'blank' WHEN is_original IS NULL THEN 'duplicate'
        WHEN NOT is_finished THEN 'truncated' END"""
    role_index = f"coalesce(nullif(array_position({literal(list(ROLE_INITIALS))}, initial), 0) - 1, {len(ROLE_INITIALS)})"
    symbol_expr = f"CASE WHEN fault IS NULL THEN {role_index} WHEN fault = 'truncated' THEN {role_index} + {TRUNCATED} END"
    chunk_window = "OVER (PARTITION BY chunk ORDER BY serial)"
    return (
        rows.join(first_occurrences.select("serial", "is_original"), "serial", "left")
        .selectExpr(
            "shelf",
            "chunk",
            "conv_id",
            "serial",
            "turn",
            "left(role, 1) AS initial",
            f"{defect_expr} AS fault",
        )
        .selectExpr(
            "*",
            f"tinyint(coalesce({symbol_expr}, {MUST_DELETE})) AS symbol",
            f"if(lag(conv_id) {chunk_window} <=> conv_id, lag(initial) {chunk_window} || initial, NULL) AS pair",
            f"lag(serial) {chunk_window} IS NULL OR lead(serial) {chunk_window} IS NULL AS at_edge",
        )
        .groupBy("shelf", "chunk", "conv_id")
        .agg(
            *columns(
                first_row="min(serial)",
                at_edge="max(at_edge)",
                symbols="sort_array(collect_list(struct(serial, symbol))).symbol",
                first_turn="min(turn)",
                last_turn="max(turn)",
                n_turns="size(collect_set(turn))",
                first_initial="min_by(initial, serial)",
                last_initial="max_by(initial, serial)",
                illegal=f"count_if(pair NOT IN {_VALID_ROLE_PAIRS})",
                **{name: f"count_if(fault = '{name}')" for name in DEFECT_TYPES},
            )
        )
    )


def _entries(
    summaries: DataFrame, get_tables: Callable[[], BlockTables], span: int, fan_in: int
) -> DataFrame:
    """Compute the entry state of each summarised stretch. No stretch may cross a multiple of ``span`` rows.

    A task connects at most ``fan_in`` summaries at once. If a conversation has more, consecutive runs are first
    combined and resolved recursively.
    """
    pa_schema = arrow_schema(_ENTRY_SCHEMA)

    def combine_summaries(runs: pa.Array) -> pa.Array:
        return pa.array(
            map(get_tables().combine, (run.as_py() for run in runs)), pa.binary()
        )

    def compute_entry_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = get_tables()
        for (run,) in (
            batch.slice(i, 1).to_pylist()
            for batch in batches
            for i in range(len(batch))
        ):
            entry_columns = tables.connect(
                run["summaries"], run["state"], run["vector"]
            )
            is_last = [False] * (len(run["first_rows"]) - 1) + [run["is_last"]]
            yield to_record_batch(
                [run["first_rows"], *entry_columns, is_last], pa_schema
            )

    is_top_level = (
        summaries.groupBy("conv_id").count().filter(f"count > {fan_in}").isEmpty()
    )
    members_expr = "sort_array(collect_list(struct(first_row, summary)))"
    span = min(span * fan_in, 2**63 - 1)
    runs = summaries.groupBy(
        "conv_id", *columns(run="TRUE" if is_top_level else f"first_row DIV {span}")
    ).agg(
        *columns(
            first_row="min(first_row)",
            first_rows=f"{members_expr}.first_row",
            summaries=f"{members_expr}.summary",
        )
    )
    if is_top_level:
        runs = runs.selectExpr(
            "*",
            f"{START} AS state",
            f"{BlockTables.FINAL} AS vector",
            "TRUE AS is_last",
        )
    else:
        run_summaries = runs.select(
            "conv_id",
            "first_row",
            F.arrow_udf(combine_summaries, "binary")("summaries").alias("summary"),
        )
        runs = runs.join(
            _entries(settle(run_summaries, "run-summaries"), get_tables, span, fan_in),
            "first_row",
        )
    return runs.mapInArrow(compute_entry_states, _ENTRY_SCHEMA)


def _trace_edits(
    stretches: DataFrame, get_tables: Callable[[], BlockTables], rows_per_chunk: int
) -> DataFrame:
    """Add the edits to each stretch. A stretch that is not at a chunk boundary is a complete conversation."""
    pa_schema = arrow_schema(_TRACE_SCHEMA)

    def summarise(symbols: pa.Array) -> pa.Array:
        return pa.array(
            map(
                get_tables().summarise,
                (sequence.values.to_numpy() for sequence in symbols),
            ),
            pa.binary(),
        )

    def trace(
        symbols: pa.Array, states: pa.Array, vectors: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        traces = get_tables().trace(
            symbols.flatten().to_numpy(),
            lengths_to_offsets(symbols.value_lengths().to_numpy()),
            states.fill_null(START).to_pylist(),
            vectors.fill_null(BlockTables.FINAL).to_pylist(),
            is_last.fill_null(True).to_pylist(),
        )
        return pa.array(traces, pa.struct(pa_schema))

    summary_col = F.arrow_udf(summarise, "binary")("symbols").alias("summary")
    summaries = stretches.filter("at_edge").select("conv_id", "first_row", summary_col)
    entry_states = _entries(
        summaries, get_tables, rows_per_chunk, max(rows_per_chunk, _MIN_FAN_IN)
    )
    trace_col = F.arrow_udf(trace, _TRACE_SCHEMA)(
        "symbols", "state", "vector", "is_last"
    ).alias("trace")
    passthrough_cols = stretches.drop("symbols").columns
    return (
        stretches.join(entry_states, "first_row", "left")
        .select(*passthrough_cols, trace_col)
        .select(*passthrough_cols, "trace.*")
    )


def _steps(stretches: DataFrame, start_positions: DataFrame) -> DataFrame:
    """Explode to one row per edit, with the ``serial`` of its input row and the ``position`` of its output row."""
    cumulative_window = "OVER (PARTITION BY shelf, first_row ORDER BY number)"
    explode_expr = "posexplode(zip_with(split(edits, ''), split(roles, ''), (edit, initial) -> struct(edit, initial)))"
    return (
        stretches.join(start_positions, "first_row")
        .repartition("shelf")
        .selectExpr(
            "shelf",
            "conv_id",
            "first_row",
            "first_position",
            f"{explode_expr} AS (number, step)",
        )
        .selectExpr(
            "shelf",
            "conv_id",
            "step.*",
            f"first_row + count_if(step.edit != 'I') {cumulative_window} - 1 AS serial",
            f"first_position + count_if(step.edit != 'D') {cumulative_window} - 1 AS position",
        )
    )


def _role_from_initial(initial: str) -> str:
    return f"if({initial} = 'u', 'user', 'assistant')"


@dataclass(frozen=True)
class RepairPlan:
    """Stored rows and their planned edits, as returned by ``repair_conversations``."""

    _rows: DataFrame
    _stretches: DataFrame

    def report(self) -> DataFrame:
        """Return one row of defect and repair statistics per conversation.

        - ``gaps``: the number of missing turns between the first and last, or null on 64-bit overflow.
        - ``blank``, ``duplicate``, ``truncated``: the number of rows with each defect.
        - ``illegal``: the number of adjacent role pairs other than system-user, user-assistant or assistant-user.
        - ``cost``, ``audit``: the total repair cost and the edit codes in order.
        """
        turn_span = "CAST(max(last_turn) AS decimal(20)) - min(first_turn) + 1"
        boundary_pair = f"lag(last_initial) {_CONVERSATION_WINDOW} || first_initial"
        adjusted_df = self._stretches.selectExpr(
            "* EXCEPT (n_turns, illegal)",
            f"n_turns - if(lag(last_turn) {_CONVERSATION_WINDOW} = first_turn, 1, 0) AS n_turns",
            f"illegal + if({boundary_pair} NOT IN {_VALID_ROLE_PAIRS}, 1, 0) AS illegal",
        )
        return adjusted_df.groupBy("conv_id").agg(
            *columns(
                gaps=f"try_cast(coalesce({turn_span} - sum(n_turns), 0) AS bigint)",
                **{name: f"sum({name})" for name in (*DEFECT_TYPES, "illegal", "cost")},
                audit="array_join(sort_array(collect_list(struct(first_row, edits))).edits, '')",
            )
        )

    def turns(self) -> DataFrame:
        """Return repaired rows: ``conv_id``, 0-based ``position``, ``role``, ``text``, ``edit`` and original ``turn``."""
        sizes = self._stretches.selectExpr(
            "conv_id", "first_row", "length(replace(edits, 'D')) AS size"
        )
        start_positions = sizes.selectExpr(
            "first_row", f"sum(size) {_CONVERSATION_WINDOW} - size AS first_position"
        )
        edit_plans = (
            _steps(self._stretches, start_positions)
            .filter("edit != 'I'")
            .groupBy("shelf")
            .agg(
                *columns(
                    steps="sort_array(collect_list(struct(serial, position, edit, initial)))"
                )
            )
        )
        edited_df = (
            self._rows.join(edit_plans.hint("shuffle_hash"), "shelf")
            .selectExpr(
                "conv_id",
                "role",
                "text",
                "turn",
                "steps[int(serial - steps[0].serial)] AS step",
            )
            .filter("step.edit != 'D'")
            .selectExpr(
                "conv_id",
                "step.position",
                f"if(step.edit = 'K', role, {_role_from_initial('step.initial')}) AS role",
                "text",
                "step.edit",
                "turn",
            )
        )
        inserted_df = _steps(
            self._stretches.filter("contains(edits, 'I')"), start_positions
        ).filter("edit = 'I'")
        return edited_df.union(
            inserted_df.selectExpr(
                "conv_id",
                "position",
                _role_from_initial("initial"),
                "''",
                "edit",
                "NULL",
            )
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    rows_per_chunk: int = ROWS_PER_CHUNK,
    block_length: int = BLOCK_LENGTH,
) -> RepairPlan:
    """Build a repair plan for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``rows_per_chunk`` and ``block_length`` do not affect the result.
    """
    get_tables = broadcast_model(turns.sparkSession, BlockTables(costs, block_length))
    rows = _store_ordered_chunks(turns, rows_per_chunk)
    stretches = settle(_stretches(rows), "stretches")
    return RepairPlan(
        rows,
        settle(_trace_edits(stretches, get_tables, rows_per_chunk), "traced-stretches"),
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each conversation in ``RepairPlan.turns``, as newline-joined ``role:text`` lines.

    Hashing is order-dependent, so each conversation is streamed through a single task, one batch at a time.
    """
    schema = turns.selectExpr("conv_id", "text AS sha256").schema
    pa_schema = arrow_schema(schema)

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for line, is_last in zip(
                batch["line"].to_pylist(), batch["is_last"].to_pylist(), strict=True
            ):
                hasher.update(line)
                if is_last:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            yield to_record_batch(
                [batch["conv_id"].filter(batch["is_last"]), digests], pa_schema
            )

    return turns.selectExpr(
        "conv_id",
        r"binary(concat(if(position = 0, '', '\n'), role, ':', text)) AS line",
        "lead(position) OVER (PARTITION BY conv_id ORDER BY position) IS NULL AS is_last",
    ).mapInArrow(hash_transcripts, schema)
