"""Find benchmark passages in a corpus with a prefix-filtered set-similarity join, without UDFs.

Each window of a benchmark item is represented as a set of (shingle, offset) pairs. Its containment
in a document passage of equal length is the fraction of shingles that match at the same offsets.
If at most ``k`` may be missing, a match must include one of the window's ``k + 1`` rarest shingles,
so only those are joined with the corpus (Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from tillwatch.frames import with_parsed_columns
from tillwatch.llm.columns import ascii_lower, document_key, sanitized_text
from tillwatch.llm.sieve import apply_bloom_filter
from tillwatch.storage.scratch import materialize, scratch_scope

# Words consist of ASCII letters, digits and any non-ASCII characters. Separators are listed
# individually because Java regex uses a lookup table for those but tests ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(0x80) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(sanitized_text()), lit(WORD_PATTERN), 0)


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row of ``item_id`` and ``words`` per sliding window of each benchmark item."""
    last_start = greatest(size("item") - window_words + 1, lit(1))
    windows = transform(
        sequence(lit(1), last_start), lambda start: F.slice("item", start, window_words)
    )
    return (
        benchmark.select("item_id", _extract_words().alias("item"))
        .select("item_id", explode(windows).alias("words"))
        .filter(size("words") > 0)
    )


def _explode_shingles(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` hash, with its ``position`` and ``width``."""
    words = [get("words", col("position") + i) for i in range(max(widths))]
    shingles = [
        value for width in widths for value in (lit(width), xxhash64(*words[:width]))
    ]
    return (
        df.select("*", explode(sequence(lit(0), size("words"))).alias("position"))
        .select("*", stack(lit(len(widths)), *shingles).alias("width", "shingle"))
        .filter(col("position") + col("width") <= size("words"))
    )


def _build_prefixes(
    windows: DataFrame, corpus: DataFrame, widths: list[int], containment: float
) -> DataFrame:
    """Return each ``window``'s prefix (its rarest shingles in the corpus) and minimum overlap."""
    window_shingles = materialize(
        _explode_shingles(windows.select("words").distinct(), widths)
        .filter(col("width") == least(size("words"), lit(max(widths))))
        .withColumnsRenamed({"words": "window", "position": "offset"}),
        "window-shingles",
    )
    frequencies = (
        apply_bloom_filter(corpus.select("shingle"), window_shingles, "shingle")
        .groupBy("shingle")
        .count()
    )
    set_size = size("window") - col("width") + 1
    by_frequency = Window.partitionBy("window").orderBy(
        col("count").asc_nulls_first(), "offset"
    )
    return (
        window_shingles.join(
            materialize(frequencies, "shingle-counts"), "shingle", "left"
        )
        .withColumn("needed", ceil(F.round(set_size * containment, 9)))
        .withColumn("rank", row_number().over(by_frequency))
        .filter(
            (col("rank") <= set_size - col("needed") + 1) & col("count").isNotNull()
        )
        .select("shingle", "width", "window", "offset", "needed")
    )


def _find_occurrences(
    corpus: DataFrame, prefixes: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the document ``key``, ``start`` and ``window`` of every verified occurrence.

    Each candidate shingle carries the surrounding words that a window could cover, so it can be
    verified without joining back to the documents.
    """
    position = col("position")
    start = col("start")
    window_size = size("window")
    context_start = greatest(position - window_words + 1, lit(0))
    candidates = apply_bloom_filter(corpus, prefixes, "shingle").select(
        "key",
        "shingle",
        "width",
        "position",
        size("words").alias("n_words"),
        F.slice(
            "words", context_start + 1, position - context_start + window_words
        ).alias("context"),
    )

    def has_shingle(offset: Column) -> Column:
        word_matches = [
            (col("width") <= i)
            | (
                get("context", start - context_start + offset + i)
                == get("window", offset + i)
            )
            for i in range(shingle_words)
        ]
        return reduce(lambda acc, condition: acc & condition, word_matches)

    overlap = size(F.filter(sequence(lit(0), window_size - col("width")), has_shingle))
    return (
        candidates.join(prefixes, ["shingle", "width"])
        .withColumn("start", position - col("offset"))
        .filter(window_size <= col("n_words"))
        .filter(start.between(0, col("n_words") - window_size))
        .filter(overlap >= col("needed"))
        .select("key", "start", "window")
    )


def find_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Return the ``document_key``, ``hit_words`` and ``item_ids`` of each contaminated document.

    Words are runs of letters and digits, with A to Z lowercased. A window is ``window_words``
    consecutive words of an item, or the entire item if shorter. A passage matches if it has at
    least the fraction ``containment`` of the window's shingles; 1 requires an exact match. The
    corpus is scanned twice, for shingle frequencies and the join, and its texts are not shuffled.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    with scratch_scope(documents.sparkSession) as persist_result:
        windows = materialize(
            _build_windows(benchmark, window_words).distinct(), "windows"
        )
        width = least(size("words"), lit(shingle_words))
        widths = sorted(windows.agg(collect_set(width)).first()[0]) or [1]
        tokenized = with_parsed_columns(
            documents.select("doc_id", "text"),
            key=document_key(),
            words=_extract_words(),
        )
        corpus = _explode_shingles(tokenized.select("key", "words"), widths)
        prefixes = materialize(
            _build_prefixes(windows, corpus, widths, containment), "prefixes"
        )
        matches = materialize(
            _find_occurrences(corpus, prefixes, window_words, max(widths)), "found"
        )

        hit_positions = sequence("start", col("start") + size("window") - 1)
        hit_words = matches.select("key", explode(hit_positions).alias("word"))
        matched_windows = materialize(
            matches.select("key", "window").distinct(), "found-windows"
        )
        matched_items = matched_windows.join(
            windows.toDF("item_id", "window"), "window"
        )
        return persist_result(
            hit_words.unionByName(
                matched_items.drop("window"), allowMissingColumns=True
            )
            .groupBy("key")
            .agg(
                sort_array(collect_set("word")).alias("hit_words"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words`` positions and matched ``item_ids``.

    ``benchmark`` has an ``item_id`` and a ``text``; ``options`` go to ``find_benchmark_hits``.

    Null and empty texts have no words, and long texts are read in full. Each document row is
    matched on its own text, even if its id is duplicated or null. Item ids are deduplicated; an
    item with a null id contributes to ``hit_words`` but not ``item_ids``. Shingle frequency ties
    are broken by offset. Other columns are ignored. An empty corpus gives no rows, and an empty
    benchmark gives no hits.
    """
    hits = find_benchmark_hits(documents, benchmark, **options)
    n_words = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")
    return (
        documents.select(
            "doc_id", document_key().alias("key"), n_words.alias("n_words")
        )
        .join(hits, "key", "left")
        .select(
            "doc_id",
            "n_words",
            *[
                coalesce(name, array()).alias(name)
                for name in ("hit_words", "item_ids")
            ],
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents for which ``find_contamination`` reports a hit, preserving all columns."""
    hits = find_benchmark_hits(documents, benchmark, **options)
    keyed_documents = documents.select(
        struct("*").alias("row"), document_key().alias("key")
    )
    return keyed_documents.join(hits, "key", "anti").select("row.*")
