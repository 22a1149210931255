"""Helpers for counting the rows shuffled by a query or table write."""

from collections import Counter

from tillwatch.storage.warehouse import PendingCommit


def count_shuffled_rows(df):
    """Execute a DataFrame and sum the records written by all shuffle exchanges in its plan."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        row_count = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node_type == "ShuffleExchangeExec":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def track_write_shuffles(monkeypatch):
    """Patch warehouse writes and return a Counter that accumulates shuffled rows by table name."""
    shuffle_counts = Counter()
    original_write = PendingCommit._write

    def write_with_tracking(commit, table, df, presorted, save):
        def measure_and_save(writer, path):
            shuffle_counts[table.name] += count_shuffled_rows(writer._df)
            save(writer, path)

        return original_write(commit, table, df, presorted, measure_and_save)

    monkeypatch.setattr(PendingCommit, "_write", write_with_tracking)
    return shuffle_counts
