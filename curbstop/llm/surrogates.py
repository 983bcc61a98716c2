"""Pseudonymize personal data (PII) with synthetic values of the same kind, using built-in Spark functions.

The text stays readable and suitable for training: each entity maps to one unique surrogate across the corpus,
and each surrogate preserves the gender, script and format of the original value.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from curbstop.llm.documents import document_key, bind_once, with_lookup_columns
from curbstop.llm.entities import (
    ALNUM,
    GIVEN_NAMES,
    ENTITY_KINDS,
    NAME,
    NAME_WORD_PATTERN,
    REGEX_KINDS,
    TITLES,
    EntityKind,
    interleave_text,
    keyed_hash,
)
from curbstop.operators.joins import lookup_join
from curbstop.operators.tables import with_pushdown_barrier, union_all
from curbstop.sources.scratch import Scratch, materialize

WORD_START = f"(?<![{ALNUM}])"
WORD_END = f"(?![{ALNUM}])"
ANY_ENTITY_PATTERN = "|".join(kind.pattern for kind in REGEX_KINDS)

ENTITIES_SCHEMA = "array<struct<kind: string, surrogate: string>>"


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in `text` and add `entities`, listing the `kind` and `surrogate` of each replacement in order.

    Detects e-mail, IP and street addresses; phone, card, bank account and social security numbers; and names. Names
    are capitalised words that follow a title or start with one of `given_names`, plus other occurrences of those words
    in the document. Listed given names are permuted within their gender and script. Every other surrogate is checked
    against all real values and other surrogates in the corpus; on a collision, the entity that sorts first keeps the
    value. The result is deterministic for a given `secret` and corpus.

    Texts are never truncated. Texts without PII, including null and empty ones, are left unchanged and never shuffled.
    Duplicate rows and rows with a null id are retained and processed like any other. Other columns pass through,
    except that an existing `entities` column is overwritten. Empty input produces empty output.
    """
    name_mapping = _build_name_mapping(given_names.values(), secret)
    full_name_pattern = _build_full_name_pattern(
        chain.from_iterable(given_names.values())
    )
    has_pii = _has_mention(full_name_pattern)
    pii_docs = materialize(docs.filter(has_pii), "personal-documents")
    with Scratch() as scratch:
        mentions = scratch.materialize(
            _extract_mentions(pii_docs, full_name_pattern), "mentions"
        )
        entities = scratch.materialize(
            mentions.select("kind", "identity").distinct(), "entities"
        )
        assigned = lookup_join(
            mentions,
            _assign_surrogates(entities, lit(secret), name_mapping, scratch),
            ["kind", "identity"],
        )
        rendered = _dispatch_by_kind(
            lambda kind: kind.render(col("mention"), col("surrogate"))
        )
        per_document = assigned.groupBy("key").agg(
            sort_array(
                collect_set(struct("position", "kind", rendered.alias("surrogate")))
            ).alias("entities"),
            collect_set(when(col("kind") == NAME.name, col("mention"))).alias("names"),
        )
        replacements = materialize(per_document, "replacements")

    def build_output_columns(row: Column) -> dict[str, Column]:
        return {
            "text": interleave_text(
                split("text", _build_mention_pattern(row["names"])),
                row["entities"]["surrogate"],
            ),
            "entities": transform(
                row["entities"], lambda entity: entity.dropFields("position")
            ),
        }

    unchanged_docs = docs.filter(~has_pii).withColumn(
        "entities", array().cast(ENTITIES_SCHEMA)
    )
    return unchanged_docs.union(
        with_lookup_columns(
            pii_docs, document_key(), replacements, build_output_columns
        )
    )


def _build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches any entity pattern or any of `names` on word boundaries."""
    return concat(
        concat_ws("|", lit(f"{WORD_START}(?:{ANY_ENTITY_PATTERN}"), names),
        lit(f"){WORD_END}"),
    )


def _has_mention(full_name_pattern: str) -> Column:
    """Check whether `text` mentions an entity. Expensive patterns only run if their `telltale` prefilter matches."""
    text = col("text")
    has_match = text.rlike(rf"(?=\p{{Lu}}){WORD_START}{full_name_pattern}{WORD_END}")
    for prefilter in dict.fromkeys(kind.telltale for kind in REGEX_KINDS):
        patterns = "|".join(
            kind.pattern for kind in REGEX_KINDS if kind.telltale == prefilter
        )
        has_match |= text.rlike(prefilter) & text.rlike(
            f"{WORD_START}(?:{patterns}){WORD_END}"
        )
    return has_match.eqNullSafe(True)


def _build_full_name_pattern(given_names: Iterable[str]) -> str:
    prefix = rf"(?=\p{{Lu}})(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?:{'|'.join(given_names)}) )"
    return f"{prefix}{NAME_WORD_PATTERN}(?:[ -]{NAME_WORD_PATTERN}){{0,2}}"


def _extract_mentions(docs: DataFrame, full_name_pattern: str) -> DataFrame:
    """Return one row per mention. Only documents containing a full name are rescanned for its individual words."""

    def rescan_for_name_words(first_pass: Column) -> Column:
        names = array_join(
            F.filter(
                first_pass, lambda mention: mention.rlike(f"^{full_name_pattern}$")
            ),
            " ",
        )
        words = array_except(
            regexp_extract_all(names, lit(NAME_WORD_PATTERN), 0), lit(TITLES)
        )
        case_variants = bind_once(
            words, lambda original: concat(original, transform(original, upper))
        )
        return when(names == "", first_pass).otherwise(
            regexp_extract_all("text", _build_mention_pattern(case_variants), 0)
        )

    matches = bind_once(
        regexp_extract_all("text", _build_mention_pattern(lit(full_name_pattern)), 0),
        rescan_for_name_words,
    )
    mentions = docs.select(
        document_key().alias("key"), posexplode(matches).alias("position", "mention")
    )
    kind = coalesce(
        *(
            when(col("mention").rlike(f"^(?:{kind.pattern})$"), kind.name)
            for kind in REGEX_KINDS
        )
    )
    classified = with_pushdown_barrier(mentions, kind=coalesce(kind, lit(NAME.name)))
    return classified.withColumn(
        "identity", _dispatch_by_kind(lambda kind: kind.identity(col("mention")))
    )


def _assign_surrogates(
    entities: DataFrame, secret: Column, name_mapping: dict[str, str], scratch: Scratch
) -> DataFrame:
    """Assign each entity a `surrogate`. If several generate the same unused value, the first keeps it and the rest retry."""
    name_lookup = create_map(*map(lit, chain.from_iterable(name_mapping.items()))).cast(
        "map<string, string>"
    )
    mapped = entities.withColumn(
        "surrogate", try_element_at(name_lookup, col("identity"))
    )
    accepted = []
    pending = mapped.filter(col("surrogate").isNull())
    for attempt in count():
        seeded = with_pushdown_barrier(
            pending,
            seed=keyed_hash(secret, col("kind"), col("identity"), lit(str(attempt))),
        )
        proposal = _dispatch_by_kind(
            lambda kind: kind.propose(col("identity"), col("seed"), secret, attempt)
        )
        real_values = entities.select("kind", col("identity").alias("surrogate"))
        reserved = union_all([real_values, *accepted]).select(
            "kind", "surrogate", lit(True).alias("taken")
        )
        is_first = (
            row_number().over(
                Window.partitionBy("kind", "surrogate").orderBy("identity")
            )
            == 1
        )
        is_accepted = (
            is_first
            & col("taken").isNull()
            & ~col("surrogate").isin(list(name_mapping))
        )
        candidates = seeded.withColumn("surrogate", proposal).join(
            reserved, ["kind", "surrogate"], "left"
        )
        checked = candidates.select(
            "kind", "identity", "surrogate", is_accepted.alias("won")
        )
        checked, n_rejected = scratch.materialize_counting(
            checked, "surrogates", ~col("won")
        )
        accepted.append(checked.filter("won").drop("won"))
        pending = checked.filter("not won").drop("won")
        if not n_rejected:
            return union_all([mapped.dropna(), *accepted])


def _build_name_mapping(pools: Iterable[Sequence[str]], secret: str) -> dict[str, str]:
    """Map each given name to the next in its pool in HMAC order. The mapping is one-to-one, and no name maps to itself."""
    name_mapping: dict[str, str] = {}
    for pool in pools:
        names = {name.lower() for name in pool} - name_mapping.keys()
        ordered_names = sorted(
            names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        if len(ordered_names) > 1:
            name_mapping |= zip(ordered_names, ordered_names[1:] + ordered_names[:1])
    return name_mapping


def _dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind.name, build_expr(kind)) for kind in ENTITY_KINDS)
    )
