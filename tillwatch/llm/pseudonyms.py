"""Replace personal data (PII) with keyed surrogates, consistently across a corpus.

Every mention of an entity gets the same surrogate, and different entities get different ones. The first pass collects
the distinct entities and resolves surrogate collisions. The second rewrites the texts. Surrogates are derived
deterministically from the key, so only the few entities that needed a retry are joined back to the documents.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.documents import (
    document_key,
    join_document_results,
    get_unique_column_name,
    with_struct_fields,
)
from tillwatch.llm.entities import Mention, find_mentions
from tillwatch.llm.surrogates import (
    RELAX_FORMAT_FROM_ATTEMPT,
    match_mention_format,
    surrogate,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize

_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "surrogates": _SPANS_TYPE})
_ATTEMPTS_PER_PASS = 16


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` and add `surrogates`, the replacement spans (`kind`, `start`, `end`) in the new text.

    Keep `key` secret: anyone who has it can test guesses at the original values. Texts without PII, including null
    and empty ones, are unchanged. Results are deterministic across duplicate rows and reruns.
    """

    @arrow_udf(from_arrow_type(_ENTITIES_TYPE))
    def extract_entities(texts: pa.Array) -> pa.Array:
        entity_sets = (
            {(mention.kind, mention.value) for mention in mentions}
            for mentions in find_mentions(texts)
        )
        return pa.array([sorted(entities) for entities in entity_sets], _ENTITIES_TYPE)

    @arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite(texts: pa.Array, retries: pa.Array) -> pa.Array:
        rows = zip(texts, find_mentions(texts), retries.to_pylist())
        rewritten = (
            _replace_mentions(text.as_py(), mentions, doc_retries or [], key)
            for text, mentions, doc_retries in rows
        )
        return pa.array(rewritten, _REWRITE_RESULT_TYPE, size=len(texts))

    doc_entities = materialize(
        docs.select(document_key(), extract_entities("text").alias("entities"))
    )
    doc_entities = doc_entities.select("document", inline("entities"))
    retried_entities = assign_surrogates(
        doc_entities.select("kind", "value").distinct(), key
    ).where("attempt > 0")
    affected_docs = lookup_join(
        doc_entities, materialize(retried_entities.drop("surrogate")), ["kind", "value"]
    )

    retries_column = get_unique_column_name(docs, "retries")
    retries = affected_docs.groupBy("document").agg(
        collect_set(struct("kind", "value", "attempt")).alias(retries_column)
    )
    return with_struct_fields(
        join_document_results(docs, retries), rewrite("text", retries_column)
    ).drop(retries_column)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct entity (`kind`, `value`) and record the successful `attempt`.

    An attempt fails if its surrogate is already assigned, collides with a candidate that sorts first, or is a real
    value in the corpus. The last check is skipped after so many failures that the type's value space must be nearly
    exhausted, as can happen with IPv4 addresses; the surrogate still differs from the entity's own value.
    """

    @arrow_udf("string")
    def generate_surrogates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([surrogate(key, *row) for row in rows], pa.string())

    # Strip the gender prefix from given-name values.
    original_value = substring_index("value", " ", -1)
    pending = entities = materialize(entities)
    assigned = entities.select(
        "*", lit(0).alias("attempt"), original_value.alias("surrogate")
    ).limit(0)
    attempts = range(1)
    while not pending.isEmpty():
        candidates = pending.withColumn("attempt", explode(lit(list(attempts))))
        candidates = materialize(
            candidates.withColumn(
                "surrogate", generate_surrogates("kind", "value", "attempt")
            )
        )
        reserved = assigned.select("surrogate")
        if attempts.start < 2 * RELAX_FORMAT_FROM_ATTEMPT:
            reserved = reserved.union(entities.select(original_value))
        by_surrogate = candidates.where(col("surrogate") != original_value).groupBy(
            "surrogate"
        )
        deduped_candidates = by_surrogate.agg(
            F.min(struct("attempt", "kind", "value")).alias("claim")
        )
        available = deduped_candidates.join(reserved, "surrogate", "left_anti")
        earliest_attempt = F.min(struct("claim.attempt", "surrogate")).alias("best")
        newly_assigned = materialize(
            available.groupBy("claim.kind", "claim.value")
            .agg(earliest_attempt)
            .select("kind", "value", "best.*")
        )
        assigned = assigned.union(newly_assigned)
        pending = materialize(
            pending.join(newly_assigned, ["kind", "value"], "left_anti")
        )
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_PASS)
    return assigned


def _replace_mentions(
    text: str | None, mentions: list[Mention], retries: list[dict], key: bytes
) -> tuple[str | None, list]:
    if not mentions:
        return text, []
    attempts = {(retry["kind"], retry["value"]): retry["attempt"] for retry in retries}
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        replacement = match_mention_format(
            kind,
            surrogate(key, kind, value, attempts.get((kind, value), 0)),
            text[start:end],
        )
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
