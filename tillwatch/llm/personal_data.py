"""Sanitise personal data and the terms that give it away, with built-in functions only.

Patterns find the protected entities. Removing them is not enough where a name or a place beside
them identifies the same person, so the corpus estimates how much each term tells about each entity
(Sánchez and Batet, "C-sanitized", 2016). A term discloses an entity when their pointwise mutual
information reaches the entity's information content divided by ``alpha``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    decode,
    encode,
    exists,
    explode,
    first,
    floor,
    forall,
    format_string,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    nvl2,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tillwatch.frames import with_parsed_columns
from tillwatch.llm.columns import document_key, sanitized_text
from tillwatch.llm.sieve import apply_bloom_filter
from tillwatch.storage.scratch import materialize, scratch_scope

TERM = "term"
# Three or more letters, digits, marks or underscores.
TERM_PATTERN = r"\p{javaUnicodeIdentifierPart}{3,}"
PLACEHOLDER = "[REMOVED]"
SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, replacement: string>>"
)


@dataclass(frozen=True)
class Detector:
    """A regex-based detector for one kind of PII.

    Detects the leftmost, non-overlapping matches of the Java regex ``pattern`` that pass the
    ``accepts`` validator. ``entity`` normalises each match to a canonical value. ``needs`` is a
    literal substring prefilter: texts that do not contain it are not searched.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull
    entity: Callable[[Column], Column] = lower
    needs: str = ""

    def occurs(self) -> Column:
        """Return a boolean column that is true if the row's text contains a valid match."""
        return sanitized_text().contains(self.needs) & exists(
            _matches(self.pattern), self.accepts
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# runtime and stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, needs="+"
    ),
)


def keep_initials(term: Column) -> Column:
    """Generalise a term to its first two characters followed by ``*``."""
    return concat(substring(term, 1, 2), lit("*"))


def _matches(pattern: str) -> Column:
    return regexp_extract_all(sanitized_text(), lit(pattern), 0)


def _distinct_terms() -> Column:
    return transform(array_distinct(_matches(TERM_PATTERN)), lower)


def _find_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return one row per regex match, with its ``kind``, ``value``, ``start`` and ``end``.

    Offsets come from a running sum of the lengths of the matches and the gaps between them.
    """
    matches_by_kind = [
        struct(
            lit(kind).alias("kind"),
            arrays_zip(_matches(pattern), split(sanitized_text(), pattern))
            .cast("array<struct<value: string, gap: string>>")
            .alias("matches"),
        )
        for kind, pattern in patterns.items()
    ]
    offset_window = Window.partitionBy("key", "kind").orderBy("pos")
    return (
        texts.select("key", "copies", inline(array(*matches_by_kind)))
        .select("key", "copies", "kind", posexplode("matches"))
        .filter("col.value IS NOT NULL")
        .select(
            "key", "copies", "kind", "pos", "col.value", length("col.gap").alias("gap")
        )
        .withColumn("end", F.sum(col("gap") + length("value")).over(offset_window))
        .withColumn("start", col("end") - length("value"))
        .drop("pos", "gap")
    )


def _find_occurrences(documents: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every valid entity match and every term occurrence, with ``value`` normalised."""
    texts = documents.groupBy("key").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    value, kind = col("value"), col("kind")
    normalised = when(kind == TERM, lower(value))
    for detector in detectors:
        is_valid = (kind == detector.kind) & detector.accepts(value)
        normalised = normalised.when(is_valid, detector.entity(value))
    patterns = {detector.kind: detector.pattern for detector in detectors} | {
        TERM: TERM_PATTERN
    }
    return with_parsed_columns(_find_matches(texts, patterns), value=normalised).filter(
        "value IS NOT NULL"
    )


def _count_co_occurrences(
    mentions: DataFrame, terms: DataFrame, reach: int
) -> DataFrame:
    """Count the rows and distinct texts in which each term or generalisation is near each entity.

    The range join uses bins of ``reach`` characters, so the number of candidate pairs per term
    does not grow with text length.
    """
    context_start = col("start") - reach
    context_end = col("end") + reach
    context_bins = mentions.select(
        "key",
        "copies",
        "entity",
        context_start.alias("first"),
        context_end.alias("last"),
        explode(
            sequence(floor(context_start / reach), floor(context_end / reach))
        ).alias("stretch"),
    )
    return (
        terms.select("key", "start", "value", "broader")
        .withColumn("stretch", floor(col("start") / reach))
        .join(context_bins, ["key", "stretch"])
        .filter("start BETWEEN first AND last")
        .select(
            "key", "copies", "entity", explode(array("value", "broader")).alias("form")
        )
        .distinct()
        .groupBy("entity", "form")
        .agg(
            F.sum("copies").alias("with_both"),
            count_distinct("key.text_hash").alias("texts"),
        )
    )


def _find_disclosing_forms(
    documents: DataFrame,
    mentions: DataFrame,
    pairs: DataFrame,
    generalise: Callable[[Column], Column],
    alpha: float,
) -> DataFrame:
    """The terms and generalisations that disclose an entity, by row counts over all documents."""
    forms = documents.select(_distinct_terms().alias("terms")).select(
        explode(array_union("terms", transform("terms", generalise))).alias("form")
    )
    form_counts = (
        apply_bloom_filter(forms, pairs, "form")
        .groupBy("form")
        .agg(count("*").alias("with_form"))
    )
    entity_counts = (
        mentions.select("key", "copies", "entity")
        .distinct()
        .groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"))
    )
    information_content = log(lit(documents.count()) / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_form"))
    return (
        pairs.join(materialize(form_counts, "form-counts"), "form")
        .join(materialize(entity_counts, "entity-counts"), "entity")
        .filter((pmi > 0) & (pmi >= information_content / alpha))
        .select("form")
        .distinct()
    )


def _find_keys_with_any_term(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct keys of the documents that contain any term in ``terms.value``."""
    doc_terms = documents.select("key", explode(_distinct_terms()).alias("value"))
    return (
        apply_bloom_filter(doc_terms, terms, "value")
        .join(terms, "value", "semi")
        .select("key")
        .distinct()
    )


def _build_edits(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Collect each document's sorted spans; ``covered`` is the maximum end of preceding spans."""
    spans = spans.withColumn("rank", array_position(lit(kinds), col("kind")))
    span_window = Window.partitionBy("key").orderBy("start", "rank")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edit = struct("start", "rank", "end", "kind", "replacement", "covered")
    return (
        spans.withColumn("covered", coalesce(max_prev_end, lit(0)))
        .filter((col("kind") != TERM) | (col("end") > col("covered")))
        .groupBy("key")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply edits to the text, using fixed-width UTF-32 to avoid a linear scan for each offset."""

    def rewrite(utf32: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            part = substr(
                utf32, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
            )
            # The decoder strips one leading byte order mark. Prepend one to preserve the text's own.
            return decode(concat(lit(b"\x00\x00\xfe\xff"), part), "UTF-32")

        parts = transform(
            F.filter(edits, lambda edit: edit.start >= edit.covered),
            lambda edit: concat(
                decode_slice(edit.covered, edit.start), edit.replacement
            ),
        )
        return concat(
            array_join(parts, ""), decode_slice(array_max(edits.end), length(text))
        )

    return transform(array(encode(text, "UTF-32")), rewrite)[0]


def sanitise(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    alpha: float = 1.25,
    reach: int = 100,
    min_texts: int = 3,
    generalise: Callable[[Column], Column] = keep_initials,
) -> DataFrame:
    """Redact PII and return each row's ``doc_id``, replaced ``spans`` and sanitised ``text``.

    A span has a ``kind``, a ``start``, an exclusive ``end`` and a ``replacement``. Offsets are in
    code points. Entities are replaced with their kind in brackets, such as ``[EMAIL]``, and
    overlapping entities share the first one's replacement.

    A term co-occurs with an entity when it starts within ``reach`` characters of it. To filter out
    chance associations, they must co-occur in at least ``min_texts`` distinct texts. With
    ``alpha=1``, only terms that never occur without the entity disclose it; larger values are
    stricter. A disclosing term is replaced in every document, even where the entity is absent. The
    replacement is ``generalise(term)``, or a placeholder if that still discloses an entity.

    Null and empty texts are unchanged, and long texts are not truncated. Every row is returned and
    counted, including duplicates and rows with a null id. Spans with the same start are in
    detector order. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    keyed_docs = documents.select("doc_id", "text", document_key().alias("key"))
    has_entity = reduce(or_, [detector.occurs() for detector in detectors])

    with scratch_scope(documents.sparkSession) as materialize_result:
        pii_docs = materialize(keyed_docs.filter(has_entity), "exposed")
        occurrences = materialize(
            _find_occurrences(pii_docs, detectors), "occurrences", compression="zstd"
        )
        mentions = occurrences.filter(col("kind") != TERM).withColumns(
            {
                "entity": concat_ws(":", "kind", "value"),
                "replacement": format_string("[%s]", upper("kind")),
            }
        )
        generalised = generalise(col("value"))
        terms = occurrences.filter(col("kind") == TERM).withColumn(
            "broader", generalised
        )
        pairs = _count_co_occurrences(mentions, terms, reach).filter(
            col("texts") >= min_texts
        )
        forms = _find_disclosing_forms(
            keyed_docs, mentions, materialize(pairs, "pairs"), generalise, alpha
        )
        forms = materialize(forms, "disclosing-forms")
        values = forms.toDF("value")
        if not forms.isEmpty():
            extra_keys = materialize(
                _find_keys_with_any_term(keyed_docs, values).join(
                    pii_docs, "key", "anti"
                ),
                "keys",
            )
            extra_terms = _find_occurrences(
                apply_bloom_filter(keyed_docs, extra_keys, "key").join(
                    extra_keys, "key", "semi"
                ),
                [],
            )
            terms = terms.unionByName(extra_terms.withColumn("broader", generalised))
        disclosing_terms = (
            apply_bloom_filter(terms, values, "value")
            .join(values, "value", "semi")
            .join(forms, col("broader") == col("form"), "left")
            .withColumn("replacement", nvl2("form", lit(PLACEHOLDER), "broader"))
        )
        spans = mentions.unionByName(disclosing_terms, allowMissingColumns=True)
        edits = materialize_result(
            _build_edits(spans, [*(detector.kind for detector in detectors), TERM])
        )

    spans = transform("edits", lambda e: struct(e.kind, e.start, e.end, e.replacement))
    redacted_text = when(
        col("edits").isNotNull(), _apply_edits(sanitized_text(), col("edits"))
    )
    return keyed_docs.join(edits, "key", "left").select(
        "doc_id",
        coalesce(spans.cast(SPANS_SCHEMA), array().cast(SPANS_SCHEMA)).alias("spans"),
        redacted_text.otherwise(col("text")).alias("text"),
    )
