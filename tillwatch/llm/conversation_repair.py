"""Detect structural faults in conversations and repair them at minimum edit cost.

Spark sorts the rows and detects faults. The Python planner receives one character per row, never
the text. Long conversations are split into parts, which exchange only small transfer matrices.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    repeat,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from tillwatch.llm import turn_edits
from tillwatch.llm.columns import sanitized_text
from tillwatch.llm.turn_edits import OUTSIDE, EditCosts, EditPlanner
from tillwatch.operators.joins import join_null_safe
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.storage.scratch import materialize

FAULT_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal")
WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SORT_COLUMNS = ("has_turn", "turn", "role", "text")
_PART_KEY = ("conv_id", "part")
# Long conversations are split on a text prefix, which keeps the range boundaries small.
_CUT_CHARACTERS = 64


def _collect_sorted(*columns: str | Column) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _default_route_columns() -> dict[str, Column]:
    return dict.fromkeys(("entry", "exit"), lit(OUTSIDE))


def _summarize_parts(turns: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Aggregate each part's fault counts, usable rows and encoded turns (``spelled``).

    ``turns`` must have a ``part``, a ``position``, a count of identical rows in ``copies``, and a
    ``said_before`` flag marking rows that repeat an earlier role and text.
    """
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    fault = (
        when(col("last") == "", "blank")
        .when(col("said_before"), "duplicate")
        .when(~col("last").isin(*SENTENCE_TERMINATORS), "truncated")
        .otherwise("none")
    )
    turns = turns.withColumns({"last": last_char, "initial": substring("role", 1, 1)})
    turns = groups.shift(
        turns.withColumn("fault", fault),
        turn_before=("turn", -1),
        initial_before=("initial", -1),
        next_position=("position", 1),
    )
    fault = col("fault")
    role_initial = col("initial")
    extra_copies = col("copies") - 1
    is_usable = fault.isin("none", "truncated")
    is_illegal = ~concat("initial_before", role_initial).isin(*VALID_ROLE_TRANSITIONS)
    fault_counts = {
        "gaps": greatest(col("turn") - col("turn_before") - 1, lit(0)),
        "blank": when(fault == "blank", col("copies")).otherwise(0),
        "duplicate": when(fault == "blank", 0).otherwise(
            extra_copies + (~is_usable).cast("long")
        ),
        "truncated": (fault == "truncated").cast("long"),
        "illegal": extra_copies + zeroifnull(is_illegal.cast("long")),
    }
    quality = when(fault == "none", turn_edits.SOUND).when(
        is_usable, turn_edits.TRUNCATED
    )
    encoded = concat(
        turn_edits.encode_turn(role_initial, quality.otherwise(turn_edits.UNUSABLE)),
        repeat(
            turn_edits.encode_turn(role_initial, lit(turn_edits.UNUSABLE)),
            extra_copies.cast("int"),
        ),
        when(col("next_position").isNull(), turn_edits.END).otherwise(""),
    )
    message = when(is_usable, struct("turn", "role", "text"))
    return (
        turns.groupBy(*_PART_KEY)
        .agg(
            *[F.sum(fault_counts[name]).alias(name) for name in FAULT_COUNT_COLUMNS],
            _collect_sorted(
                "position", encoded.alias("spelled"), message.alias("message")
            ).alias("rows"),
        )
        .select(
            *_PART_KEY,
            *FAULT_COUNT_COLUMNS,
            array_join("rows.spelled", "").alias("spelled"),
            array_compact("rows.message").alias("usable"),
        )
    )


def _summarize_short_conversations(turns: DataFrame) -> DataFrame:
    """Summarise conversations that fit in a single part. All steps share one shuffle."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    position_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, _SORT_COLUMNS)
    )
    numbered = (
        turns.repartition("conv_id")
        .withColumn("said_before", row_number().over(duplicate_window) > 1)
        .withColumn("position", row_number().over(position_window))
        .withColumns({"part": lit(0).cast("long"), "copies": lit(1).cast("long")})
    )
    parts = _summarize_parts(numbered, OrderedGroups(("conv_id",), _SORT_COLUMNS))
    return parts.withColumns({"is_whole": lit(True), **_default_route_columns()})


def _split_long_conversations(turns: DataFrame, part_rows: int) -> DataFrame:
    """Split into parts of ``part_rows`` distinct rows, combining duplicates before the shuffle."""
    message_key = ("conv_id", "role", "text")
    deduplicated = materialize(
        turns.groupBy(*turns.columns).agg(count("*").alias("copies")), "turns"
    )
    turn_order = struct("has_turn", "turn")
    first_seen = deduplicated.groupBy(*message_key).agg(
        F.min(turn_order).alias("first"), count("*").alias("turns")
    )
    repeated = materialize(
        first_seen.filter("turns > 1").drop("turns"), "repeated-messages"
    )
    with_prefix = deduplicated.withColumn("head", substring("text", 1, _CUT_CHARACTERS))
    groups = OrderedGroups.measure(
        with_prefix, ["conv_id"], [*_SORT_COLUMNS[:-1], "head"]
    ).then_by("text")
    flagged = join_null_safe(with_prefix, repeated, message_key, "left").select(
        *with_prefix.columns,
        (col("first") < turn_order).eqNullSafe(True).alias("said_before"),
    )
    numbered = groups.accumulate(flagged, sums={"position": lit(1)})
    numbered = numbered.withColumn("part", expr(f"(position - 1) DIV {part_rows}"))
    return materialize(
        _summarize_parts(materialize(numbered, "numbered-turns"), groups), "parts"
    )


def _compute_routes(nodes: DataFrame, max_parts: int, fan_in: int) -> DataFrame:
    """Compute each part's entry and exit state on the optimal path through its conversation.

    Transfer matrices are multiplied bottom-up in a tree with ``fan_in`` children per node, then
    states are propagated top-down.
    """
    if max_parts <= 1:
        return nodes.select(*_PART_KEY).withColumns(_default_route_columns())
    parents = nodes.selectExpr(
        "conv_id", f"part DIV {fan_in} AS parent", "part", "transfer"
    )
    chain = expr("listagg(transfer) WITHIN GROUP (ORDER BY part)").alias("chain")
    parents = materialize(parents.groupBy("conv_id", "parent").agg(chain), "transfers")
    parents = parents.withColumnRenamed("parent", "part")
    parent_transfers = parents.withColumn(
        "transfer", turn_edits.compose_transfers(col("chain"))
    )
    child_routes = turn_edits.find_best_route(col("chain"), col("entry"), col("exit"))
    return (
        join_null_safe(
            parents,
            _compute_routes(parent_transfers, -(-max_parts // fan_in), fan_in),
            _PART_KEY,
            "inner",
        )
        .select(*_PART_KEY, posexplode(child_routes))
        .select("conv_id", (col("part") * fan_in + col("pos")).alias("part"), "col.*")
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = 1024
) -> DataFrame:
    """Return each conversation's fault counts, repaired ``messages``, ``cost`` and ``audit``.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``. Each row is assigned the
    first matching fault: ``blank``, ``duplicate`` (repeats an earlier role and text) or
    ``truncated`` (lacks a final sentence terminator). ``gaps`` counts missing turn numbers and
    ``illegal`` counts invalid role transitions. Roles are identified by their first character.

    Blank and duplicate rows are deleted. Other rows are kept, relabelled as user or assistant, or
    deleted, and empty messages are inserted, so that the result is either empty or an optional
    system message followed by complete exchanges. The audit encodes these edits as K, R, D and I;
    cost ties are broken alphabetically. Inserted messages have a null ``turn``.

    Conversations longer than ``part_rows`` (at least 2) are still repaired optimally, but are
    returned as consecutive rows numbered by ``part``, with ``is_whole`` false.

    Null turns sort first, and ties on turn are broken by role, then text. A null role or text is
    treated as empty, long texts are compared in full, and repeated rows count as duplicates. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives
    empty output.
    """
    if part_rows < 2:
        raise ValueError("a part must be able to hold two rows")
    planner = EditPlanner(costs)
    clean_turns = turns.select(
        "conv_id",
        col("turn").isNotNull().alias("has_turn"),
        col("turn").cast("long"),
        *[sanitized_text(name).alias(name) for name in ("role", "text")],
    )
    sizes = clean_turns.groupBy("conv_id").count().filter(col("count") > part_rows)
    long_conversations = materialize(sizes, "long-conversations")
    if max_rows := long_conversations.agg(F.max("count")).first()[0]:
        short_turns, long_turns = (
            join_null_safe(clean_turns, long_conversations, ["conv_id"], how)
            for how in ("anti", "semi")
        )
        split_parts = _split_long_conversations(long_turns, part_rows)
        transfers = split_parts.select(
            *_PART_KEY, planner.transfer(col("spelled")).alias("transfer")
        )
        routes = _compute_routes(transfers, -(-max_rows // part_rows), part_rows)
        routed = join_null_safe(
            split_parts, materialize(routes, "routes"), _PART_KEY, "inner"
        )
        parts = _summarize_short_conversations(short_turns).unionByName(
            routed.withColumn("is_whole", lit(False))
        )
    else:
        parts = _summarize_short_conversations(clean_turns)

    def build_message(step: Column) -> Column:
        source = get("usable", step.source)
        return struct(
            source.turn.alias("turn"),
            coalesce(step.role, source.role).alias("role"),
            coalesce(source.text, lit("")).alias("text"),
        )

    plan = planner.plan(col("spelled"), col("entry"), col("exit"))
    messages = transform("plan.written", build_message).alias("messages")
    return parts.withColumn("plan", plan).select(
        *_PART_KEY,
        "is_whole",
        *FAULT_COUNT_COLUMNS,
        "plan.cost",
        "plan.audit",
        messages,
    )


def explode_repaired_turns(repaired: DataFrame, first_turn: int = 0) -> DataFrame:
    """Explode ``repair_conversations`` output into ``conv_id``, ``turn``, ``role``, ``text`` rows.

    Turns are renumbered consecutively from ``first_turn``. ``source_turn`` is the original turn
    number, or null for an inserted message. A conversation with no messages left produces no rows.
    Offsets are computed from part sizes alone, so no task holds an entire long conversation.
    """
    parts = materialize(
        repaired.select(*_PART_KEY, "is_whole", "messages"), "repaired-parts"
    )
    split_parts = parts.filter("NOT is_whole")
    sizes = materialize(
        split_parts.select(*_PART_KEY, size("messages").alias("size")), "part-sizes"
    )
    groups = OrderedGroups.measure(sizes, ["conv_id"], ["part"])
    end_offsets = groups.accumulate(sizes, sums={"through": col("size")})
    start_offsets = end_offsets.selectExpr(*_PART_KEY, "through - size AS start")
    unsplit = parts.filter("is_whole").withColumn("start", lit(0))
    with_offsets = unsplit.unionByName(
        join_null_safe(split_parts, start_offsets, _PART_KEY, "inner")
    )
    return with_offsets.select("conv_id", "start", posexplode("messages")).select(
        "conv_id",
        (col("start") + col("pos") + first_turn).cast("long").alias("turn"),
        "col.role",
        "col.text",
        col("col.turn").alias("source_turn"),
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted parts into one row per conversation, hashing one part's text at a time."""
    parts = ((batch.schema, row) for batch in batches for row in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, lambda part: part[1]["conv_id"]):
        totals, audits = dict.fromkeys((*FAULT_COUNT_COLUMNS, "cost"), 0), []
        digest, separator = hashlib.sha256(), ""
        for schema, part in conv_parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            audits.append(part["audit"])
            if part["repaired"]:
                digest.update((separator + part["repaired"]).encode())
                separator = "\n"
        row = {
            "conv_id": conv_id,
            "audit": "".join(audits),
            "repaired": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row | totals], schema)


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation: fault counts, ``cost``, ``audit`` and ``repaired_sha256``.

    The digest covers the ``role:text`` lines. SHA-256 cannot be parallelised, so the parts of a
    long conversation stream through one task. Use the parts directly if that is too slow.
    """
    lines = transform(
        "messages", lambda message: concat_ws(":", message.role, message.text)
    )
    parts = repaired.withColumn("repaired", array_join(lines, "\n"))
    columns = ("conv_id", *FAULT_COUNT_COLUMNS, "cost", "audit", "repaired")
    unsplit = (
        parts.filter("is_whole")
        .withColumn("repaired", sha2("repaired", 256))
        .select(*columns)
    )
    split_parts = (
        parts.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEY)
    )
    merged = split_parts.select(*columns).mapInArrow(
        _digest_parts, unsplit.schema.toNullable()
    )
    return unsplit.union(merged).withColumnRenamed("repaired", "repaired_sha256")
