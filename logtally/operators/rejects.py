"""Repair quarantined lines and find recurring patterns among them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions import measures
from logtally.functions.clock import parse_event_time
from logtally.functions.text import DOUBLE_QUOTED, json_members
from logtally.operators.joins import join_lookup
from logtally.operators.parsing import BAD_TS, CORRUPT, UNPARSED, parse_log_json
from logtally.schema import LOG_FIELD_TYPES, LOG_FIELDS
from logtally.sources.scratch import materialize

# Pattern that a quoted value must match to be cast to a number, per numeric field.
QUOTED_NUMBERS = {
    "status": r"-?\d++",
    "latency_ms": r"-?\d++(?:\.\d++)?",
    "bytes": r"-?\d++",
}

_NUMBER = r"-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?"
_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:?\d\d)?"
_TEXT_FIELDS = "|".join(
    name for name, dtype in LOG_FIELD_TYPES.items() if dtype == "string"
)
_VALID_TS_FIELD = rf'"ts"\s*+:\s*+"{_TIME}"'
_VALID_JSON_FIELD = "|".join(
    [
        rf'"(?:{_TEXT_FIELDS})"\s*+:\s*+(?:{DOUBLE_QUOTED}|{_NUMBER}|null)',
        r'"status"\s*+:\s*+-?\d{1,9}+',
        r'"bytes"\s*+:\s*+(?:-?\d{1,18}+|null)',
        rf'"latency_ms"\s*+:\s*+(?:{_NUMBER}|"NaN"|null)',
    ]
)
_TRUNCATED_OBJECT = r"\{[^{}]*+(?=\{|\z)"

# Patterns for the variable parts of a line and their placeholders, applied in this order.
_MASKS = {
    _TIME: "<time>",
    r"\b(?!\d++\b)[0-9a-fA-F]{12,}+\b": "<hex>",
    r"\d++": "<n>",
    r"\s++": " ",
}
WILDCARD = "<*>"


def repair_quoted_numbers(quarantine: DataFrame) -> DataFrame:
    """Add ``request``, a struct of the log fields, where unquoting numbers makes a line valid.

    The column is null for all other lines. Only top-level numeric fields are repaired.
    """
    as_strings = parse_log_json("raw_line", **dict.fromkeys(QUOTED_NUMBERS, "string"))
    unquoted_latency = F.from_json("raw_line", "latency_ms double")["latency_ms"]
    parse_results = F.struct(
        as_strings.alias("_text"), unquoted_latency.alias("_bare_latency")
    )
    parsed = F.col("_text")

    fields = {name: parsed[name] for name in LOG_FIELDS} | {
        "ts": parse_event_time(parsed["ts"])
    }
    for name, pattern in QUOTED_NUMBERS.items():
        numeric_string = F.when(parsed[name].rlike(rf"^{pattern}\z"), parsed[name])
        fields[name] = numeric_string.try_cast(LOG_FIELD_TYPES[name])
    fields["latency_ms"] = F.coalesce("_bare_latency", fields["latency_ms"])

    is_valid = (F.col("reason") == CORRUPT) & parsed[UNPARSED].isNull()
    for name in ("ts", "status"):
        is_valid &= fields[name].isNotNull()
    for name in ("latency_ms", "bytes"):
        is_valid &= parsed[name].isNull() | fields[name].isNotNull()
    request = F.when(
        is_valid, F.struct(*[fields[name].alias(name) for name in LOG_FIELDS])
    )
    return quarantine.select("*", F.inline(F.array(parse_results))).select(
        *quarantine.columns, request.alias("request")
    )


def rejected_line_patterns(
    quarantine: DataFrame, min_token_lines: int = 2, min_token_share: float = 0.001
) -> DataFrame:
    """Group rejected lines into templates, most frequent first, with an example and the top shard.

    Valid JSON fields, timestamps, IDs and numbers are masked to isolate the malformed part of a
    line. Tokens that occur in too few lines are also treated as variable and become wildcards.
    """
    pattern_counts = materialize(
        quarantine.groupBy(
            "reason", _mask_line(F.col("raw_line")).alias("shape"), "shard_id"
        ).agg(
            F.count("*").alias("line_count"),
            F.min(F.struct("line_id", "raw_line")).alias("first"),
        ),
        "line_shapes",
    )
    total = pattern_counts.agg(F.sum("line_count")).first()[0] or 0
    templates = _extract_templates(
        pattern_counts, max(min_token_lines, min_token_share * total)
    )
    top_shard = F.min(F.struct((-F.col("line_count")).alias("depth"), "shard_id"))
    return (
        pattern_counts.join(templates, "shape")
        .groupBy("reason", "template", "shard_id")
        .agg(*measures.sum_columns("line_count"), F.min("first").alias("first"))
        .groupBy("reason", "template")
        .agg(
            *measures.sum_columns("line_count"),
            measures.percent(F.sum("line_count"), F.lit(total)).alias("share_pct"),
            F.count("*").alias("shard_count"),
            top_shard["shard_id"].alias("top_shard_id"),
            F.max("line_count").alias("top_shard_lines"),
            F.min("first")["line_id"].alias("example_line_id"),
            F.min("first")["raw_line"].alias("example"),
        )
        .orderBy(F.desc("line_count"), "reason", "template")
    )


def _mask_line(line: Column) -> Column:
    def mask_fields(regex: str) -> Column:
        return F.regexp_replace(
            line, rf"(?:(?:{regex})\s*+(?:,\s*+|(?=\}})))++", " <fields> "
        )

    # A timestamp can match the pattern and still be invalid, e.g. February 30.
    masked = F.when(
        F.col("reason") == BAD_TS, mask_fields(_VALID_JSON_FIELD)
    ).otherwise(mask_fields(f"{_VALID_TS_FIELD}|{_VALID_JSON_FIELD}"))
    is_malformed = json_members(line).isNull()
    result = F.when(
        is_malformed, F.regexp_replace(masked, _TRUNCATED_OBJECT, "{ <cut> ")
    ).otherwise(masked)
    for pattern, placeholder in _MASKS.items():
        result = F.regexp_replace(result, pattern, placeholder)
    return F.trim(result)


def _extract_templates(pattern_counts: DataFrame, min_lines: float) -> DataFrame:
    """Map each ``shape`` to a ``template``, replacing each run of rare tokens with one wildcard."""
    # Key exploded tokens by a hash of their line to avoid copying a long line once per token.
    distinct_patterns = (
        pattern_counts.groupBy("shape")
        .agg(*measures.sum_columns("line_count"))
        .withColumn("digest", F.unhex(F.sha2("shape", 256)))
    )
    tokens = F.split("shape", " ")
    occurrences = distinct_patterns.select(
        "digest", "line_count", F.explode(F.array_distinct(tokens)).alias("word")
    )
    frequent_tokens = (
        occurrences.groupBy("word")
        .agg(F.sum("line_count").alias("lines"))
        .filter(F.col("lines") >= min_lines)
    )
    rare_tokens = (
        join_lookup(occurrences, frequent_tokens, ["word"], "anti")
        .groupBy("digest")
        .agg(F.collect_list("word").alias("rare"))
    )
    masked = F.transform(
        tokens,
        lambda token: F.when(F.array_contains("rare", token), WILDCARD).otherwise(
            token
        ),
    )
    template = F.regexp_replace(F.array_join(masked, " "), r"<\*>(?: <\*>)++", WILDCARD)
    return distinct_patterns.join(rare_tokens, "digest", "left").select(
        "shape", template.alias("template")
    )
