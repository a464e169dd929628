"""Redact personal data (PII) and the terms that could re-identify it, using only built-in functions.

The protected entities are e-mail addresses, IP addresses, card numbers and phone numbers. Redacting them
is not enough if a co-occurring name or street identifies the same person. The disclosure risk of a term t
for an entity c is estimated from the corpus as PMI(c; t) / IC(c): the fraction of the entity's information
content that the term reveals (Sánchez and Batet, 2016). A term that reaches the threshold is generalised
to a prefix if the prefix stays below the threshold, and is redacted otherwise.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.cluster import broadcast_if_small, unique_column_name, store
from lapsewatch.llm.spans import let, find_matches, replace_spans, span

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_ALNUM_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_ALNUM_PATTERN}+"
_SPANS_TYPE = "array<struct<start: int, end: int, value: string, kind: string, replacement: string>>"


class EntityType(NamedTuple):
    """A type of PII entity. `needs` is a character present in every match, used to skip the regex for most texts."""

    name: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def luhn_value(digit: Column, index: Column) -> Column:
            # Map every second digit d to the digit sum of 2 * d.
            return (
                F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        return (
            F.aggregate(
                F.transform(F.split(F.reverse(digits), ""), luhn_value),
                F.lit(0),
                lambda acc, x: acc + x,
            )
            % 10
            == 0
        )

    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers don't change what matches; they keep matching linear and avoid stack overflows.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
        F.lower,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        _is_ip_address,
        F.lower,
    ),
    EntityType(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number, _extract_digits
    ),
    EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
    ),
)


@dataclass(frozen=True)
class DisclosureSettings:
    """Thresholds for deciding whether a term discloses an entity.

    A term and an entity co-occur if they appear in the same document, at any distance. They must co-occur in at
    least `min_contexts` differently worded documents, so that duplicates add no evidence, and the disclosure
    score must be at least `threshold`. A generalised term keeps its first `general_chars` characters.
    """

    threshold: float = 0.9
    min_contexts: int = 3
    general_chars: int = 1


def sanitise(
    documents: DataFrame,
    disclosure: DisclosureSettings = DisclosureSettings(),
    spans: str | None = None,
) -> DataFrame:
    """Replace entities in `text` with `[EMAIL]`, `[IP]`, `[CARD]` and `[PHONE]`, and generalise or redact revealing terms.

    A revealing term is replaced in every document, whether or not that document mentions an entity.

    If `spans` is set, it names an output column for the spans detected in the original text: `start`, `end`,
    `value`, `kind` and `replacement`, ordered by kind and then by start. Entities of different kinds may
    overlap; term spans come last and never overlap other spans.

    Null text stays null and, like empty text, has no spans. Ids do not affect the result, so they may be null
    or duplicated; each duplicate row counts as a separate document. Other columns pass through.
    """
    text = F.col("text").cast("string")
    revealing_terms = find_revealing_terms(documents, disclosure).select(
        "term", "replacement"
    )
    # The join key only fetches candidate terms, which are then matched against the text, so collisions are harmless.
    join_key = F.xxhash64("doc_id", text)
    doc_terms = (
        documents.select(
            join_key.alias("key"),
            F.explode(_distinct_terms(_mask_spans(text, entities(text)))).alias("term"),
        )
        .join(broadcast_if_small(revealing_terms), "term")
        .groupBy("key")
        .agg(
            F.to_json(
                F.map_from_entries(F.collect_set(F.struct("term", "replacement")))
            ).alias("terms")
        )
    )
    lookup_col = unique_column_name(documents, "known")
    spans_col = unique_column_name(documents, "found")
    doc_terms = broadcast_if_small(store(doc_terms)).select(
        F.struct("key", "terms").alias(lookup_col)
    )
    replacements = F.from_json(F.col(lookup_col)["terms"], "map<string, string>")
    all_spans = let(
        entities(text),
        lambda entity_spans: F.concat(
            entity_spans, _find_term_spans(text, entity_spans, replacements)
        ),
    )
    annotated = (
        documents.join(doc_terms, join_key == F.col(lookup_col)["key"], "left")
        .withColumn(spans_col, all_spans)
        .drop(lookup_col)
    )
    redacted = annotated.withColumn(
        "text", replace_spans(text, F.col(spans_col), lambda s: s["replacement"])
    )
    if spans is None:
        return redacted.drop(spans_col)
    return (
        redacted
        if spans == spans_col
        else redacted.drop(spans).withColumnRenamed(spans_col, spans)
    )


def entities(text: Column) -> Column:
    """Return the spans of valid matches for each entity type. Matches that fail validation are dropped, not retried."""

    def find_spans(entity_type: EntityType) -> Column:
        valid_matches = F.filter(
            find_matches(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match["value"]),
        )
        labelled = F.transform(
            valid_matches,
            lambda match: _label_span(
                match, entity_type.name, F.lit(f"[{entity_type.name.upper()}]")
            ),
        )
        return _spans_or_empty(text.contains(entity_type.needs), labelled)

    return _spans_or_empty(
        text.rlike("[0-9@]"), F.concat(*map(find_spans, ENTITY_TYPES))
    )


def find_revealing_terms(
    documents: DataFrame, disclosure: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return each lowercase `term` that reaches the threshold, its maximum `disclosure` score and its `replacement`."""
    text = F.col("text").cast("string")
    num_docs = documents.count()
    entity_docs = store(
        documents.select(
            F.monotonically_increasing_id().alias("row"), text.alias("text")
        ).select(
            "row",
            F.inline(
                let(
                    entities(text),
                    lambda entity_spans: _extract_context(text, entity_spans),
                )
            ),
        )
    )
    mentions = entity_docs.select(
        "row", "wording", F.explode("entities").alias("entity")
    )
    num_contexts = F.count_distinct("wording").alias("contexts")
    has_min_contexts = F.col("contexts") >= disclosure.min_contexts
    entity_counts = store(
        mentions.groupBy("entity")
        .agg(F.count("*").alias("n_entity"), num_contexts)
        .filter(has_min_contexts)
        .drop("contexts")
    )
    frequent_mentions = store(
        mentions.join(broadcast_if_small(entity_counts), "entity")
    )
    max_entity_counts = store(
        frequent_mentions.groupBy("row").agg(F.max("n_entity").alias("n_commonest"))
    )
    context_terms = entity_docs.join(
        broadcast_if_small(max_entity_counts), "row"
    ).select("row", "n_commonest", F.explode("terms").alias("term"))
    corpus_terms = documents.select(
        F.explode(_distinct_terms(_mask_spans(text, entities(text)))).alias("term")
    )
    term_counts = store(corpus_terms.groupBy("term").agg(F.count("*").alias("n_term")))

    # A pair's co-occurrence count is at most min(n_entity, n_term). Prune pairs that miss the threshold even at that bound.
    could_reveal = (
        _disclosure_score(F.least("n_entity", "n_term") / F.col("n_term"), num_docs)
        >= disclosure.threshold
    )
    # A term's score is highest for an entity that co-occurs with it as often as possible and appears nowhere else.
    upper_bounds = context_terms.groupBy("term").agg(
        F.least(F.count("*"), F.max("n_commonest")).alias("n_entity")
    )
    candidates = store(
        upper_bounds.filter(F.col("n_entity") >= disclosure.min_contexts)
        .join(term_counts, "term")
        .filter(could_reveal)
        .select("term", "n_term")
    )
    prefix = F.left("term", F.lit(disclosure.general_chars)).alias("general")
    revealing_pairs = store(
        context_terms.join(broadcast_if_small(candidates), "term")
        .join(broadcast_if_small(frequent_mentions), "row")
        .filter(could_reveal)
        .groupBy("entity", "n_entity", "term", "n_term", prefix)
        .agg(F.count("*").alias("n_both"), num_contexts)
        .withColumn(
            "disclosure", _disclosure_score(F.col("n_both") / F.col("n_term"), num_docs)
        )
        .filter(has_min_contexts & (F.col("disclosure") >= disclosure.threshold))
    )

    # A prefix represents every term that starts with it, so non-revealing terms are counted here too.
    disclosed_mentions = store(
        frequent_mentions.join(
            broadcast_if_small(store(revealing_pairs.select("entity").distinct())),
            "entity",
        )
    )
    prefix_cooccurrences = (
        context_terms.groupBy("row", prefix)
        .agg(F.count("*").alias("n_terms"))
        .join(broadcast_if_small(disclosed_mentions), "row")
        .groupBy("entity", "general")
        .agg(F.sum("n_terms").alias("general_both"))
    )
    prefix_counts = store(
        term_counts.groupBy(prefix).agg(F.sum("n_term").alias("n_general"))
    )
    is_prefix_revealing = (
        _disclosure_score(F.col("general_both") / F.col("n_general"), num_docs)
        >= disclosure.threshold
    )
    must_redact = F.max(is_prefix_revealing) | (F.col("term") == F.col("general"))
    return store(
        revealing_pairs.join(prefix_cooccurrences, ["entity", "general"])
        .join(broadcast_if_small(prefix_counts), "general")
        .groupBy("term", "general")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.when(must_redact, REDACTION_PLACEHOLDER)
            .otherwise(F.concat("general", F.lit("***")))
            .alias("replacement"),
        )
        .drop("general")
    )


def _disclosure_score(p_entity_given_term: Column, num_docs: int) -> Column:
    """Compute PMI / IC from P(entity | term). Adding 1 to the document count keeps the information content positive."""
    return 1 - F.log(p_entity_given_term) / F.log(F.col("n_entity") / (num_docs + 1))


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(_extract_words(text))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(_fold_case(text), F.lit(_TERM_PATTERN), 0)


def _fold_case(text: Column) -> Column:
    """Lowercase `text` independently of context by normalising the Greek final sigma."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _mask_spans(text: Column, spans: Column) -> Column:
    return replace_spans(
        text, spans, lambda s: F.repeat(F.lit(" "), s["end"] - s["start"])
    )


def _extract_context(text: Column, entity_spans: Column) -> Column:
    """Return a one-element array with the distinct hashed `entities`, `wording` hash and `terms`, or null if no spans."""

    def hash_entity(entity_span: Column) -> Column:
        normalised = F.coalesce(
            *(
                F.when(
                    entity_span["kind"] == kind.name,
                    kind.identity(entity_span["value"]),
                )
                for kind in ENTITY_TYPES
            )
        )
        return F.unhex(F.md5(F.concat(entity_span["kind"], normalised)))

    def build_context(words: Column) -> Column:
        entity_hashes = F.array_distinct(F.transform(entity_spans, hash_entity)).alias(
            "entities"
        )
        return F.struct(
            entity_hashes,
            F.xxhash64(words).alias("wording"),
            F.array_distinct(words).alias("terms"),
        )

    return F.when(
        F.size(entity_spans) > 0,
        F.array(let(_extract_words(_mask_spans(text, entity_spans)), build_context)),
    )


def _find_term_spans(
    text: Column, entity_spans: Column, replacements: Column
) -> Column:
    def match_terms(replacement_map: Column) -> Column:
        def label_match(match: Column) -> Column:
            return _label_span(
                match, TERM_KIND, replacement_map[_fold_case(match["value"])]
            )

        terms = F.transform(
            let(
                _mask_spans(text, entity_spans),
                lambda masked: find_matches(masked, _TERM_PATTERN),
            ),
            label_match,
        )
        return _spans_or_empty(
            replacement_map.isNotNull(),
            F.filter(terms, lambda term: term["replacement"].isNotNull()),
        )

    return let(replacements, match_terms)


def _label_span(match: Column, kind: str, replacement: Column) -> Column:
    return span(
        match["start"],
        match["end"],
        value=match["value"],
        kind=F.lit(kind),
        replacement=replacement,
    )


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_TYPE))
