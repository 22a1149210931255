"""Tests that the turnover rollup counts distinct cards per group at every level."""

from tests.support.frames import (
    assert_tables_equal,
    day,
    make_operation,
    run_sql,
    write_tables,
)
from tests.support.shuffles import count_shuffled_rows
from tillwatch.queries import investigation, investigation_sql


def test_distinct_card_counts_are_exact_without_duplicating_rows_per_level(
    spark, tmp_path
):
    terminal_attributes = {
        "T1": ("Яр", "POS"),
        "T2": ("Яр", None),
        "T3": (None, "POS"),
        "T4": ("Бор", "POS"),
    }
    terminals = [
        {"row_id": 1, "file_date": day("03-01"), "terminal_id": terminal_id}
        | {"terminal_city": city, "terminal_type": terminal_type}
        for terminal_id, (city, terminal_type) in terminal_attributes.items()
    ]
    operations = [
        make_operation("1", "03-01 10:00", card=str(card)) for card in range(1000)
    ] + [
        make_operation("2", time, result, card=card, terminal=terminal)
        for time in ("03-01 11:00", "03-02 11:00", None)
        for result in ("SUCCESS", "REJECT")
        for card in ("1", None)
        for terminal in (*terminal_attributes, "unknown")
    ]
    rows_by_table = {"card_transactions": operations, "terminal_snapshots": terminals}
    data_dir = write_tables(tmp_path, rows_by_table)
    turnover = investigation.turnover_rollup(spark, data_dir)
    assert count_shuffled_rows(turnover) < 2.5 * len(operations)
    assert_tables_equal(
        turnover.toArrow(), run_sql(investigation_sql.TURNOVER_ROLLUP, data_dir)
    )
